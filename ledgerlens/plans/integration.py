"""Integration jobs: the enforcement table, the consensus, the labelled panel and the
checks around its joins.  Each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import period_month_day, period_year
from ledgerlens.operators.integrate import (
    analyst_consensus,
    enforcement_keys,
    build_panel,
    match_case_history,
)
from ledgerlens.operators.joins import audit_join
from ledgerlens.plans import inputs
from ledgerlens.plans.sql import CONSENSUS_SQL, ENFORCEMENT_SQL, PANEL_SQL, column_list
from ledgerlens.session import run_folder
from ledgerlens.sources.readers import read_parquet
from ledgerlens.sources.schemas import STATEMENT_KEY
from ledgerlens.sources.versioned import KeyedTable
from ledgerlens.operators.upsert import upsert_latest
from ledgerlens.sources.writers import write_csv, write_parquet


def enforcement_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the case sheet, the statement-name map and the detail sheet; the merged
    table is written below the shared work folder and returned."""
    out = f"{run_folder(spark, 'enforcement')}/enforcement"
    write_parquet(inputs.enforcement(spark, data_dir), out)
    return read_parquet(spark, out)


ENFORCEMENT_MERGE_SQL = ENFORCEMENT_SQL


def analyst_eps_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean analyst EPS per exchange ticker and forecast period-end year."""
    return analyst_consensus(inputs.estimates(spark, data_dir))


ANALYST_EPS_CONSENSUS_SQL = CONSENSUS_SQL


def forecast_period_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each estimate's forecast period end split into its year and its month-day text."""
    return inputs.estimates(spark, data_dir).select(
        "ticker",
        "measure",
        "fpedats",
        period_year("fpedats").alias("fpe_year"),
        period_month_day("fpedats").alias("fpe_month_day"),
    )


FORECAST_PERIOD_PARTS_SQL = """
SELECT ticker, measure, fpedats,
       TRY_CAST(substr(CAST(fpedats AS VARCHAR), 1, 4) AS INTEGER) AS fpe_year,
       substr(CAST(fpedats AS VARCHAR), 5, 4) AS fpe_month_day
FROM eps_estimates
"""


def check_panel_joins(statements: DataFrame, keys: DataFrame, consensus: DataFrame) -> None:
    """Raise if a panel join would change the number of statement rows: counts per key of
    both sides tell the rows after each join."""
    audits = audit_join(statements, keys, ["conm", "fyear"], ["_enf_name", "_enf_year"], "enforcement").unionByName(
        audit_join(statements, consensus, ["tic", "fyear"], ["oftic", "fiscal_year"], "consensus"))
    wrong = [r.asDict() for r in audits.where("joined_rows <> left_rows").collect()]
    if wrong:
        raise ValueError(f"panel joins would change the row count: {wrong}")


def labelled_panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled panel from the declared-schema inputs, check that neither join
    multiplies rows, and write it as Parquet partitioned by ``fyear`` and as CSV with a
    header.  Returns the written panel."""
    statements = inputs.statements(spark, data_dir)
    enforcement, estimates = inputs.enforcement(spark, data_dir), inputs.estimates(spark, data_dir)
    check_panel_joins(statements, enforcement_keys(enforcement), analyst_consensus(estimates))
    panel = build_panel(statements, enforcement, estimates)
    out = run_folder(spark, "labelled_panel")
    write_parquet(panel, f"{out}/panel_parquet", partition_by=["fyear"])
    written = read_parquet(spark, f"{out}/panel_parquet", panel.schema).select(*panel.columns)
    write_csv(written, f"{out}/panel_csv")
    return written.select(*inputs.PANEL_SHOWN)


LABELLED_PANEL_BUILD_SQL = f"SELECT {column_list(inputs.PANEL_SHOWN)} FROM ({PANEL_SQL}) p"


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row multiplication the two panel joins would cause without de-duplicating keys."""
    statements = inputs.statements(spark, data_dir)
    enforcement = inputs.enforcement(spark, data_dir)
    eps = inputs.estimates(spark, data_dir).where(F.col("measure") == "EPS")
    a = audit_join(statements, enforcement, ["conm", "fyear"], ["compustat_name", "yeara"], "enforcement")
    b = audit_join(
        statements, eps, ["tic", F.col("fyear").cast("string")],
        ["oftic", F.substring(F.col("fpedats").cast("string"), 1, 4)], "consensus",
    )
    return a.unionByName(b)


JOIN_FANOUT_AUDIT_SQL = f"""
WITH enf AS ({ENFORCEMENT_SQL}),
eps AS (SELECT oftic, substr(CAST(fpedats AS VARCHAR), 1, 4) AS y FROM eps_estimates WHERE measure = 'EPS'),
a AS (
  SELECT 'enforcement' AS join_name,
         (SELECT count(*) FROM firm_statements) AS left_rows,
         (SELECT count(*) FROM enf) AS right_rows,
         (SELECT count(*) FROM firm_statements s
           WHERE EXISTS (SELECT 1 FROM enf e WHERE e.compustat_name = s.conm AND e.yeara = s.fyear)) AS matched_left_rows,
         (SELECT count(*) FROM firm_statements s
           LEFT JOIN enf e ON e.compustat_name = s.conm AND e.yeara = s.fyear) AS joined_rows),
b AS (
  SELECT 'consensus' AS join_name,
         (SELECT count(*) FROM firm_statements) AS left_rows,
         (SELECT count(*) FROM eps) AS right_rows,
         (SELECT count(*) FROM firm_statements s
           WHERE EXISTS (SELECT 1 FROM eps e WHERE e.oftic = s.tic AND e.y = CAST(s.fyear AS VARCHAR))) AS matched_left_rows,
         (SELECT count(*) FROM firm_statements s
           LEFT JOIN eps e ON e.oftic = s.tic AND e.y = CAST(s.fyear AS VARCHAR)) AS joined_rows)
SELECT join_name, left_rows, right_rows, matched_left_rows, joined_rows, joined_rows - left_rows AS fanout_rows FROM a
UNION ALL
SELECT join_name, left_rows, right_rows, matched_left_rows, joined_rows, joined_rows - left_rows AS fanout_rows FROM b
"""


def case_history_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enforcement row matched to all statements of its company name, any year."""
    return match_case_history(inputs.enforcement(spark, data_dir), inputs.statements(spark, data_dir))


CASE_HISTORY_MATCH_SQL = f"""
SELECT e.case_id, e.yeara, e.compustat_name, s.gvkey, s.fyear, s.datafmt, (s.fyear = e.yeara) AS same_year
FROM ({ENFORCEMENT_SQL}) e LEFT JOIN firm_statements s ON s.conm = e.compustat_name
"""


def latest_statement_per_firm(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per firm: latest fiscal year (NULL lowest), then the standard format, then
    the latest delivery."""
    s = inputs.statements(spark, data_dir)
    shown = ["gvkey", "fyear", "datadate", "datafmt", "conm", "tic", "sic", "at", "sale", "ni", "loaded_at"]
    order = F.struct(F.col("fyear"), (F.col("datafmt") == "STD").alias("std"), F.col("loaded_at"))
    picked = s.groupBy("gvkey").agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in shown[1:]]), order).alias("r"))
    return picked.select("gvkey", *[F.col(f"r.`{c}`").alias(c) for c in shown[1:]])


LATEST_STATEMENT_PER_FIRM_SQL = """
SELECT gvkey, fyear, datadate, datafmt, conm, tic, sic, "at", sale, ni, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY gvkey
      ORDER BY fyear DESC NULLS LAST, (datafmt = 'STD') DESC, loaded_at DESC) AS rn
  FROM firm_statements) t
WHERE rn = 1
"""


def eps_forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported basic and diluted EPS beside the consensus and the label, for every
    ticker and fiscal year, ordered by ticker and year (a distributed range sort)."""
    p = inputs.panel(spark, data_dir)
    return (
        p.where(F.col("tic").isNotNull() & F.col("fyear").isNotNull())
        .select("tic", "fyear", "epspi", "epsfi", "eps_avg_ibes", "label")
        .orderBy("tic", "fyear")
    )


EPS_FORECAST_SERIES_SQL = f"""
SELECT tic, fyear, epspi, epsfi, eps_avg_ibes, label FROM ({PANEL_SQL}) p
WHERE tic IS NOT NULL AND fyear IS NOT NULL ORDER BY tic, fyear
"""


def panel_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows and distinct firms per label value."""
    p = inputs.panel(spark, data_dir)
    return p.groupBy("label").agg(
        F.count(F.lit(1)).alias("statements"), F.countDistinct("gvkey").alias("firms")
    )


PANEL_LABEL_COUNTS_SQL = f"""
SELECT label, count(*) AS statements, count(DISTINCT gvkey) AS firms FROM ({PANEL_SQL}) p GROUP BY label
"""


def statements_restatement_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the statement deliveries into a persistent current-statements table that
    keeps, per statement key, the most recently loaded row."""
    table = KeyedTable(spark, f"{run_folder(spark, 'current_statements')}/table", STATEMENT_KEY)
    current = upsert_latest(table, inputs.statements(spark, data_dir), "loaded_at")
    return current.select(*inputs.STATEMENT_SHOWN)


STATEMENTS_RESTATEMENT_UPSERT_SQL = """
SELECT gvkey, datadate, fyear, indfmt, consol, popsrc, datafmt, tic, conm, fyr, sic, "at", sale, ni, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY gvkey, datadate, indfmt, datafmt, consol, popsrc
                                   ORDER BY loaded_at DESC) AS rn FROM firm_statements) t
WHERE rn = 1
"""
