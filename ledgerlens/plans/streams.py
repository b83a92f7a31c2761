"""Streaming jobs over the delivery feeds.  Each job treats the data folder as the
landing folder of its feed, processes every available delivery in micro-batches with
checkpointed progress and state below the shared work folder, and returns the
maintained table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import inputs
from ledgerlens.plans.sql import CONSENSUS_SQL, ENFORCEMENT_SQL, column_list
from ledgerlens.session import run_folder
from ledgerlens.streaming.consensus import consensus_stream as run_consensus
from ledgerlens.streaming.consensus import late_estimates_stream
from ledgerlens.streaming.panel import panel_refresh_stream
from ledgerlens.streaming.statements import current_statements_stream

STATEMENTS_FEED = "firm_statements.parquet"
ESTIMATES_FEED = "eps_estimates.parquet"


def consensus_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean analyst EPS per ticker and period-end year, kept current from the feed."""
    return run_consensus(spark, data_dir, run_folder(spark, "consensus_stream"), ESTIMATES_FEED).select(
        "oftic", "fiscal_year", "eps_avg_ibes", "estimates"
    )


CONSENSUS_STREAM_SQL = CONSENSUS_SQL


def statements_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every statement, maintained from the delivery feed."""
    current = current_statements_stream(spark, data_dir, run_folder(spark, "statements_stream"), STATEMENTS_FEED)
    return current.select(*inputs.STATEMENT_SHOWN)


_CURRENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY gvkey, datadate, indfmt, datafmt, consol, popsrc
                               ORDER BY loaded_at DESC) AS rn FROM firm_statements) t
WHERE rn = 1
"""

STATEMENTS_STREAM_DEDUP_SQL = f"SELECT {column_list(inputs.STATEMENT_SHOWN)} FROM ({_CURRENT_SQL}) c"


def panel_stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled panel of the current statements, kept current as statements and
    estimates arrive."""
    panel = panel_refresh_stream(
        spark, data_dir, data_dir, inputs.enforcement(spark, data_dir), run_folder(spark, "panel_stream"),
        STATEMENTS_FEED, ESTIMATES_FEED,
    )
    return panel.select(*inputs.PANEL_SHOWN)


PANEL_STREAM_REFRESH_SQL = f"""
SELECT {column_list(inputs.STATEMENT_SHOWN, 's.')}, c.eps_avg_ibes,
       CAST(CASE WHEN e.yeara IS NULL THEN 0 ELSE 1 END AS DOUBLE) AS label
FROM ({_CURRENT_SQL}) s
LEFT JOIN (SELECT DISTINCT compustat_name, yeara FROM ({ENFORCEMENT_SQL}) x
           WHERE compustat_name IS NOT NULL AND yeara IS NOT NULL) e
       ON e.compustat_name = s.conm AND e.yeara = s.fyear
LEFT JOIN ({CONSENSUS_SQL}) c ON c.oftic = s.tic AND c.fiscal_year = s.fyear
"""


def late_estimates_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measure, estimates reaching the feed more than 30 days after activation."""
    return late_estimates_stream(spark, data_dir, run_folder(spark, "late_estimates"), ESTIMATES_FEED)


LATE_ESTIMATES_AUDIT_SQL = """
WITH d AS (
  SELECT measure,
         (epoch_us(received_at) - epoch_us(CAST(CASE WHEN length(CAST(actdats AS VARCHAR)) = 8
              THEN try_strptime(CAST(actdats AS VARCHAR), '%Y%m%d') END AS TIMESTAMP))) / 86400000000.0 AS delay
  FROM eps_estimates)
SELECT measure, count(*) AS rows, count(*) FILTER (WHERE delay > 30) AS late_rows,
       count(*) FILTER (WHERE delay > 30) / count(*) AS late_share, max(delay) AS max_delay_days
FROM d GROUP BY measure
"""
