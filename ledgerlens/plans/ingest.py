"""Ingest jobs: declared-schema reads, row validation with quarantine, and cleaned
enforcement sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans import inputs
from ledgerlens.session import run_folder
from ledgerlens.sources.ingest import clean_sheet, estimate_checks, name_map_junk, statement_checks, validate
from ledgerlens.sources.readers import read_parquet, read_table
from ledgerlens.sources.schemas import EPS_ESTIMATES, FIRM_STATEMENTS
from ledgerlens.sources.writers import write_parquet


def statements_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the statement extract: valid rows go to a Parquet table partitioned by
    ``fyear`` (every input column kept), rejected rows to a quarantine table with the
    first failed check.  Returns the valid table."""
    valid, rejected = validate(inputs.statements(spark, data_dir), statement_checks())
    out = run_folder(spark, "statements_ingest")
    write_parquet(valid.sortWithinPartitions("fyear"), f"{out}/valid", partition_by=["fyear"])
    write_parquet(rejected, f"{out}/quarantine")
    written = read_parquet(spark, f"{out}/valid", FIRM_STATEMENTS).select(*FIRM_STATEMENTS.names)
    return written.select(*inputs.STATEMENT_SHOWN)


def _statement_valid_sql() -> str:
    d = "try_strptime(CAST(datadate AS VARCHAR), '%Y%m%d')"
    return f"""
SELECT gvkey, datadate, fyear, indfmt, consol, popsrc, datafmt, tic, conm, fyr, sic, "at", sale, ni, loaded_at
FROM firm_statements
WHERE gvkey IS NOT NULL AND datadate IS NOT NULL AND indfmt IS NOT NULL AND datafmt IS NOT NULL
  AND conm IS NOT NULL AND length(CAST(datadate AS VARCHAR)) = 8 AND {d} IS NOT NULL
  AND fyr BETWEEN 1 AND 12
  AND (fyear IS NULL OR fyear = year({d}) OR fyear = year({d}) - 1)
"""


STATEMENTS_INGEST_SQL = _statement_valid_sql()


def estimates_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the estimate feed: valid rows go to a Parquet table partitioned by
    ``measure_folder``, a copy of ``measure``, rejected rows to a quarantine table with the first failed check."""
    valid, rejected = validate(inputs.estimates(spark, data_dir), estimate_checks())
    out = run_folder(spark, "estimates_ingest")
    # Folder names cannot tell an empty text from NULL, so the column itself is kept as well.
    by_measure = valid.withColumn("measure_folder", F.col("measure"))
    write_parquet(by_measure.sortWithinPartitions("measure"), f"{out}/valid", partition_by=["measure_folder"])
    write_parquet(rejected, f"{out}/quarantine")
    return read_parquet(spark, f"{out}/valid", EPS_ESTIMATES).select(*EPS_ESTIMATES.names)


ESTIMATES_INGEST_SQL = """
SELECT * FROM eps_estimates
WHERE ticker IS NOT NULL AND measure IS NOT NULL AND fpi IS NOT NULL
  AND length(CAST(anndats AS VARCHAR)) = 8 AND try_strptime(CAST(anndats AS VARCHAR), '%Y%m%d') IS NOT NULL
  AND fpedats IS NOT NULL AND length(CAST(fpedats AS VARCHAR)) = 8
  AND try_strptime(CAST(fpedats AS VARCHAR), '%Y%m%d') IS NOT NULL
"""


def enforcement_sheets_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the three enforcement sheets (sub-header, empty map rows and exact repeats
    removed; values untouched), write each as a table and report rows read and written."""
    out = run_folder(spark, "enforcement_sheets")
    sheets = {
        "aaer_cases": (read_table(spark, data_dir, "aaer_cases"), None),
        "aaer_reasons": (read_table(spark, data_dir, "aaer_reasons"), None),
        "aaer_name_links": (read_table(spark, data_dir, "aaer_name_links"), name_map_junk()),
    }
    counts = []
    for name, (df, junk) in sheets.items():
        write_parquet(clean_sheet(df, junk), f"{out}/{name}")
        counts.append((name, df.count(), read_parquet(spark, f"{out}/{name}").count()))
    return spark.createDataFrame(counts, "sheet string, rows_read bigint, rows_written bigint").select(
        "sheet", F.col("rows_read"), F.col("rows_written")
    )


ENFORCEMENT_SHEETS_INGEST_SQL = """
SELECT 'aaer_cases' AS sheet, (SELECT count(*) FROM aaer_cases) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM aaer_cases) t) AS rows_written
UNION ALL
SELECT 'aaer_reasons', (SELECT count(*) FROM aaer_reasons),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM aaer_reasons) t)
UNION ALL
SELECT 'aaer_name_links', (SELECT count(*) FROM aaer_name_links),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM aaer_name_links
         WHERE aaer_name IS NOT NULL AND compustat_name IS NOT NULL
           AND NOT (aaer_name = 'AAER DATABASE IDENTIFIER' AND compustat_name = 'COMPUSTAT IDENTIFIER')) t)
"""
