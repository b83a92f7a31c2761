"""Preparing statements and the panel for modelling: filling, imputation, encodings,
vectors, labels, weights, balancing and splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.labels import label_from_restatement, label_unexplained_restatement
from ledgerlens.operators.features import feature_columns, fill_zero, impute_mean, item_array, l1_normalize, one_hot
from ledgerlens.operators.sampling import balanced_sample, class_weights, split_by_key
from ledgerlens.plans import inputs
from ledgerlens.plans.sql import PANEL_SQL
from ledgerlens.session import run_folder
from ledgerlens.sources.schemas import FIRM_STATEMENTS, STATEMENT_ITEMS
from ledgerlens.sources.writers import write_parquet

SEED = 12345
IMPUTED_ITEMS = ["sale", "cogs", "ni", "rect", "invt", "xrd", "epspi", "epsfi"]
NORMALISED_ITEMS = ["sale", "cogs", "ni", "rect"]


def numeric_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing numeric statement values become 0; text and timestamps are untouched.
    The zero-filled table keeps every input column and type and is written as Parquet."""
    filled = fill_zero(inputs.statements(spark, data_dir))
    out = f"{run_folder(spark, 'zero_filled')}/statements"
    write_parquet(filled, out)
    return spark.read.parquet(out).select(*inputs.STATEMENT_SHOWN)


def _zero_fill_sql() -> str:
    shown = set(inputs.STATEMENT_SHOWN)
    cols = []
    for f in FIRM_STATEMENTS.fields:
        if f.name not in shown:
            continue
        t = f.dataType.simpleString()
        q = f'"{f.name}"'
        if t == "double":
            cols.append(f"CASE WHEN {q} IS NULL OR isnan({q}) THEN 0.0 ELSE {q} END AS {q}")
        elif t in ("int", "bigint"):
            cols.append(f"coalesce({q}, 0) AS {q}")
        else:
            cols.append(q)
    return f"SELECT {', '.join(cols)} FROM firm_statements"


NUMERIC_ZERO_FILL_SQL = _zero_fill_sql()


def mean_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of eight statement items replaced by the column mean."""
    return impute_mean(
        inputs.statements(spark, data_dir), IMPUTED_ITEMS, keep=["gvkey", "datadate", "indfmt", "datafmt", "loaded_at"]
    )


MEAN_IMPUTATION_SQL = "WITH m AS (SELECT " + ", ".join(
    f"avg(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS m_{c}" for c in IMPUTED_ITEMS
) + " FROM firm_statements) SELECT gvkey, datadate, indfmt, datafmt, loaded_at, " + ", ".join(
    f"coalesce(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, m.m_{c}) AS {c}_imputed" for c in IMPUTED_ITEMS
) + " FROM firm_statements, m"


def statement_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel row's accounting items (all but ``rea``, missing as 0) as one array,
    beside the row's keys and label."""
    p = inputs.panel(spark, data_dir)
    return p.select(
        "gvkey", "fyear", "datadate", "datafmt", "loaded_at", "label",
        item_array(feature_columns(p, exclude=("rea",))).alias("features"),
    )


STATEMENT_FEATURE_VECTORS_SQL = (
    "SELECT gvkey, fyear, datadate, datafmt, loaded_at, label, ["
    + ", ".join(
        f'coalesce(CASE WHEN isnan("{c}") THEN 0.0 ELSE "{c}" END, 0.0)' for c in STATEMENT_ITEMS if c != "rea"
    )
    + f"] AS features FROM ({PANEL_SQL}) p"
)


def categorical_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country code indexed by frequency and encoded without its last category."""
    s = inputs.statements(spark, data_dir).select("gvkey", "datadate", "datafmt", "fic")
    return one_hot(s, "fic", "fic_index", "fic_vector")


CATEGORICAL_ONE_HOT_SQL = """
WITH f AS (SELECT fic, count(*) AS n FROM firm_statements GROUP BY fic),
i AS (SELECT fic, CAST(row_number() OVER (ORDER BY n DESC, fic) - 1 AS INTEGER) AS idx,
             CAST(count(*) OVER () AS INTEGER) AS k FROM f)
SELECT s.gvkey, s.datadate, s.datafmt, s.fic, i.idx AS fic_index,
       list_transform(range(i.k - 1), lambda x: CASE WHEN x = i.idx THEN 1.0 ELSE 0.0 END) AS fic_vector
FROM firm_statements s JOIN i ON i.fic IS NOT DISTINCT FROM s.fic
"""


def l1_row_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each statement's [sale, cogs, ni, rect] scaled to unit L1 norm (zero stays zero)."""
    s = inputs.statements(spark, data_dir).select(
        "gvkey", "datadate", "datafmt", "loaded_at", item_array(NORMALISED_ITEMS).alias("_v")
    )
    return l1_normalize(s, "_v", "norm_vector").drop("_v")


def _l1_sql() -> str:
    vals = [f"coalesce(CASE WHEN isnan({c}) THEN 0.0 ELSE {c} END, 0.0)" for c in NORMALISED_ITEMS]
    total = " + ".join(f"abs({v})" for v in vals)
    return (
        f"SELECT gvkey, datadate, datafmt, loaded_at, "
        f"CASE WHEN ({total}) = 0 THEN [0.0, 0.0, 0.0, 0.0] ELSE [{', '.join(f'({v}) / ({total})' for v in vals)}] END "
        f"AS norm_vector FROM firm_statements"
    )


L1_ROW_NORMALIZATION_SQL = _l1_sql()


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel row a weight that gives both label classes the same total weight.
    The panel is written once: its rows and its class totals both read that table."""
    p = inputs.written_panel(spark, data_dir, columns=[*inputs.ROW_ID, "label"])
    return class_weights(p, "label", "weight")


CLASS_BALANCE_WEIGHTS_SQL = f"""
WITH p AS (SELECT gvkey, fyear, datafmt, loaded_at, label FROM ({PANEL_SQL}) x),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1.0) AS pos FROM p)
SELECT gvkey, fyear, datafmt, loaded_at, label,
       CASE WHEN label = 1.0 THEN (t.n - t.pos) / t.n ELSE t.pos / t.n END AS weight
FROM p, t
"""


def proxy_restatement_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """1.0 when a statement reports a non-zero retained-earnings restatement."""
    return inputs.statements(spark, data_dir).select(
        "gvkey", "datadate", "datafmt", "loaded_at", "rea", label_from_restatement("rea").alias("rea_label")
    )


_Z = "coalesce(CASE WHEN isnan({0}) THEN 0.0 ELSE {0} END, 0.0)"

PROXY_RESTATEMENT_LABEL_SQL = (
    "SELECT gvkey, datadate, datafmt, loaded_at, rea, "
    f"CASE WHEN {_Z.format('rea')} <> 0 THEN 1.0 ELSE 0.0 END AS rea_label FROM firm_statements"
)


def unexplained_restatement_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """1.0 for a non-zero restatement not explained by an accounting change or an acquisition."""
    return inputs.statements(spark, data_dir).select(
        "gvkey", "datadate", "datafmt", "loaded_at", label_unexplained_restatement("rea", ("acchg", "acq")).alias("label")
    )


UNEXPLAINED_RESTATEMENT_LABEL_SQL = (
    "SELECT gvkey, datadate, datafmt, loaded_at, "
    f"CASE WHEN {_Z.format('rea')} <> 0 AND {_Z.format('acchg')} = 0 AND {_Z.format('acq')} = 0 "
    "THEN 1.0 ELSE 0.0 END AS label FROM firm_statements"
)


def balanced_training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every misstated panel row and as many others, chosen by a seeded hash of the row."""
    p = inputs.written_panel(spark, data_dir)
    return balanced_sample(p, "label", SEED, inputs.delivered(p)).select(*inputs.ROW_ID, "label")


def seeded_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firms assigned 70/30 to training and test by a seeded hash of ``gvkey``."""
    p = inputs.panel(spark, data_dir).select(*inputs.ROW_ID, "label")
    return split_by_key(p, "gvkey", 0.3, SEED, "split")


SEEDED_HOLDOUT_SPLIT_SQL = f"""
SELECT gvkey, fyear, datafmt, loaded_at, label,
       CASE WHEN CAST(('0x' || substr(md5('{SEED}:' || CAST(gvkey AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.3
            THEN 'test' ELSE 'train' END AS split
FROM ({PANEL_SQL}) p
"""
