"""Screens of the labelled panel that need no trained model: unusual statements, unnatural
figures, telling items and totals per fiscal year."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import present
from ledgerlens.operators.evaluate import area_under_roc_by
from ledgerlens.operators.features import feature_columns, item_array, l1_normalize
from ledgerlens.plans import inputs
from ledgerlens.plans.sql import PANEL_SQL
from ledgerlens.session import run_folder
from ledgerlens.sources.readers import read_parquet
from ledgerlens.sources.schemas import STATEMENT_ITEMS
from ledgerlens.sources.writers import write_csv, write_parquet

LEAST_INDUSTRY_ROWS = 20


def distances_from_group_means(rows: DataFrame, group: str, vector: str, names: list[str]) -> DataFrame:
    """``rows`` with ``distance``, the Euclidean distance of the array ``vector`` from the mean
    of its group, and ``top_item``, the name of the element that differs most.

    Means are summed up on the map side, so a group may hold any share of the rows."""
    means = rows.groupBy(F.col(group).alias("_group")).agg(Summarizer.mean(array_to_vector(F.col(vector))).alias("_mean"))
    means = means.select("_group", vector_to_array("_mean").alias("_mean"))
    joined = rows.join(means, F.col(group).eqNullSafe(F.col("_group")))
    away = joined.withColumn("_away", F.zip_with(vector, "_mean", lambda a, b: F.abs(a - b)))
    squares = F.aggregate("_away", F.lit(0.0), lambda total, d: total + d * d)
    top = F.array_position("_away", F.array_max("_away")).cast("int")
    return away.select(*rows.columns, F.sqrt(squares).alias("distance"), F.element_at(F.array(*map(F.lit, names)), top).alias("top_item"))


def industry_outlier_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each statement's mix of items lies from the mean of its industry, and whether
    that is over three standard deviations above the industry's mean distance.  The share of
    misstated statements among outliers and others is written beside the result."""
    panel = inputs.panel(spark, data_dir)
    items = feature_columns(panel)
    out = run_folder(spark, "industry_outliers")
    rows = panel.select(*inputs.ROW_ID, "sic", "label", item_array(items).alias("_items"))
    write_parquet(l1_normalize(rows, "_items", "_mix").drop("_items"), f"{out}/vectors")
    away = distances_from_group_means(read_parquet(spark, f"{out}/vectors"), "sic", "_mix", items).drop("_mix")
    write_parquet(away, f"{out}/distances")
    away = read_parquet(spark, f"{out}/distances")
    usual = away.groupBy(F.col("sic").alias("_sic")).agg(
        F.count("*").alias("_n"), (F.avg("distance") + 3 * F.stddev_pop("distance")).alias("_limit"))
    # Equal distances differ from their mean in the last bits, which makes no outlier.
    outlier = (F.col("_n") >= LEAST_INDUSTRY_ROWS) & (F.col("distance") > F.col("_limit") + 1e-12)
    write_parquet(away.join(usual, F.col("sic").eqNullSafe(F.col("_sic"))).select(
        *inputs.ROW_ID, "sic", "label", F.round("distance", 6).alias("distance"), outlier.alias("outlier"), "top_item"), f"{out}/statements")
    screened = read_parquet(spark, f"{out}/statements")
    write_parquet(screened.groupBy("outlier").agg(
        F.count("*").alias("statements"), F.count_if(F.col("label") == 1.0).alias("misstated"), F.avg("label").alias("misstated_share")), f"{out}/shares")
    return screened


def first_digits(amounts: Column) -> Column:
    """The first digits other than 0 of an array of doubles, as one text.  Missing, infinite and
    zero values have none."""
    written = F.transform(F.filter(amounts, lambda x: (F.abs(x) > 0) & (F.abs(x) < float("inf"))), lambda x: F.translate(x.cast("string"), "-0.", ""))
    return F.array_join(F.transform(written, lambda x: F.substring(x, 1, 1)), "")


def digit_law_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the first digits of a statement's amounts are from those of natural figures, where
    digit d leads log10(1 + 1/d) of them.  The mean per fiscal year and label is written too."""
    panel = inputs.panel(spark, data_dir)
    digits = panel.select(*inputs.ROW_ID, "label", first_digits(F.array(*[present(c) for c in STATEMENT_ITEMS])).alias("_digits"))
    n = F.length("_digits")
    off = [F.abs((n - F.length(F.translate("_digits", str(d), ""))) / n - F.log10(F.lit(1 + 1 / d))) for d in range(1, 10)]
    out = run_folder(spark, "digit_law")
    write_parquet(digits.select(*inputs.ROW_ID, "label", n.cast("bigint").alias("amounts"), F.when(n > 0, sum(off) / 9).alias("divergence")), f"{out}/statements")
    screened = read_parquet(spark, f"{out}/statements")
    write_parquet(screened.groupBy("fyear", "label").agg(F.avg("divergence").alias("mean_divergence"), F.count("divergence").alias("statements")), f"{out}/years")
    return screened


def _digit_law_sql() -> str:
    amounts = ", ".join(f'"{c}"' for c in STATEMENT_ITEMS)
    shares = " + ".join(f"abs(len(list_filter(d, lambda x: x = '{d}')) / len(d) - log10(1 + 1 / {d}))" for d in range(1, 10))
    return f"""
WITH p AS (
  SELECT gvkey, fyear, datafmt, loaded_at, label,
         list_transform(list_filter([{amounts}], lambda x: x IS NOT NULL AND isfinite(x) AND x <> 0),
                        lambda x: substr(translate(CAST(x AS VARCHAR), '-0.', ''), 1, 1)) AS d
  FROM ({PANEL_SQL}) t)
SELECT gvkey, fyear, datafmt, loaded_at, label, len(d) AS amounts, CASE WHEN len(d) > 0 THEN ({shares}) / 9 END AS divergence FROM p
"""


DIGIT_LAW_SCREEN_SQL = _digit_law_sql()


def item_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every item, how often a misstated statement has the greater value than another one.

    Rows are counted per item and value first; the counts are then added up in the order of
    the values, bucket by bucket.  The items are also written as CSV, most telling first."""
    panel = inputs.panel(spark, data_dir)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("item"), present(c).alias("value")) for c in STATEMENT_ITEMS]))
    values = panel.select("label", pairs.alias("p")).select("label", "p.item", "p.value").where("value is not null")
    found = area_under_roc_by(values, ["item"], "value", max_groups=len(STATEMENT_ITEMS))
    every = spark.createDataFrame([(c,) for c in STATEMENT_ITEMS], "item string")
    rows = lambda c: F.coalesce(c, F.lit(0))
    out = run_folder(spark, "item_separation")
    write_parquet(every.join(found, "item", "left").select(
        "item", rows("positives").alias("misstated_rows"), rows("negatives").alias("other_rows"), "auc"), f"{out}/items")
    found = read_parquet(spark, f"{out}/items")
    write_csv(found.orderBy(F.abs(F.col("auc") - 0.5).desc_nulls_last(), "item"), f"{out}/items_csv", single_file=True)
    return found


def _item_separation_sql() -> str:
    items = ", ".join(f'\'{c}\': "{c}"' for c in STATEMENT_ITEMS)
    return f"""
WITH v AS (SELECT label, unnest(map_entries(MAP {{{items}}})) AS i FROM ({PANEL_SQL}) p),
c AS (SELECT i.key AS item, CASE WHEN NOT isnan(i.value) THEN i.value + 0.0 END AS value,
             count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg FROM v GROUP BY 1, 2),
r AS (SELECT *, sum(neg) OVER (PARTITION BY item ORDER BY value) - neg / 2 AS below FROM c WHERE value IS NOT NULL),
s AS (SELECT item, sum(pos) AS p, sum(neg) AS n, sum(pos * below) AS wins FROM r GROUP BY 1)
SELECT i.item, CAST(coalesce(p, 0) AS BIGINT) AS misstated_rows, CAST(coalesce(n, 0) AS BIGINT) AS other_rows,
       CASE WHEN p > 0 AND n > 0 THEN wins / p / n END AS auc
FROM (SELECT DISTINCT item FROM c) i LEFT JOIN s ON s.item = i.item
"""


ITEM_SEPARATION_SQL = _item_separation_sql()


def statements_by_fiscal_year_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements, firms, misstatements and sales per fiscal year, from the panel as written in
    one folder per year and read back with declared types."""
    panel = inputs.panel(spark, data_dir)
    path = f"{run_folder(spark, 'yearly_panel')}/panel"
    write_parquet(panel, path, partition_by=["fyear"])
    return yearly_totals(read_parquet(spark, path, panel.schema).select(*panel.columns))


def yearly_totals(panel: DataFrame) -> DataFrame:
    firms = panel.groupBy("fyear", "gvkey").agg(
        F.count("*").alias("n"), F.count_if(F.col("label") == 1.0).alias("misstated"), F.sum(present("sale")).alias("sale"))
    return firms.groupBy("fyear").agg(
        F.sum("n").alias("statements"), F.count("gvkey").alias("firms"), F.sum("misstated").alias("misstated"), F.sum("sale").alias("total_sale"))


STATEMENTS_BY_FISCAL_YEAR_PARTITION_SQL = f"""
SELECT fyear, count(*) AS statements, count(DISTINCT gvkey) AS firms, count(*) FILTER (label = 1) AS misstated,
       sum(sale) FILTER (NOT isnan(sale)) AS total_sale
FROM ({PANEL_SQL}) p GROUP BY fyear
"""
