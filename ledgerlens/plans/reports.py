"""Reports on industries, enforcement cases and the statement extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.reports import (
    case_count_distribution,
    industry_report,
    reason_totals,
    table_census,
    top_keys_by_rows,
)
from ledgerlens.plans import inputs
from ledgerlens.plans.sql import ENFORCEMENT_SQL
from ledgerlens.session import run_folder
from ledgerlens.sources.readers import read_table
from ledgerlens.sources.schemas import DOMAIN_TABLES
from ledgerlens.sources.writers import write_csv


def industry_misstatement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which industry has the most misstatements: firms and enforcement cases per listed
    industry, written as a CSV report with a header."""
    report = industry_report(
        inputs.statements(spark, data_dir), inputs.enforcement(spark, data_dir), inputs.industries(spark, data_dir)
    )
    write_csv(report, f"{run_folder(spark, 'industry_report')}/industry_counts_csv", single_file=True)
    return report


INDUSTRY_MISSTATEMENT_COUNTS_SQL = f"""
WITH ranked AS (
  SELECT coalesce(tic, conm) AS firm, conm, sic,
         row_number() OVER (PARTITION BY coalesce(tic, conm)
                            ORDER BY fyear DESC NULLS LAST, conm DESC, sic DESC NULLS LAST) AS rn
  FROM firm_statements),
firms AS (SELECT firm, conm, sic FROM ranked WHERE rn = 1),
matches AS (
  SELECT DISTINCT e.case_id, f.firm, f.sic
  FROM ({ENFORCEMENT_SQL}) e JOIN firms f ON f.conm = e.compustat_name),
case_industry AS (
  SELECT case_id, sic FROM (
    SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY firm DESC) AS rn FROM matches) m
  WHERE rn = 1),
fc AS (SELECT sic, count(*) AS n FROM firms GROUP BY sic),
cc AS (SELECT sic, count(*) AS n FROM case_industry GROUP BY sic),
ind AS (SELECT sic_code, industry_name,
               CASE WHEN regexp_full_match(sic_code, '[0-9]{{4}}') THEN CAST(sic_code AS INTEGER) END AS code
        FROM sic_industries)
SELECT ind.sic_code, ind.industry_name, coalesce(fc.n, 0) AS firms, coalesce(cc.n, 0) AS misstated_firms
FROM ind LEFT JOIN fc ON fc.sic = ind.code LEFT JOIN cc ON cc.sic = ind.code
"""


def industry_statement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement rows and distinct firms per industry code as filed."""
    return inputs.statements(spark, data_dir).groupBy("sic").agg(
        F.count(F.lit(1)).alias("statements"), F.countDistinct("gvkey").alias("firms")
    )


INDUSTRY_STATEMENT_COUNTS_SQL = """
SELECT sic, count(*) AS statements, count(DISTINCT gvkey) AS firms FROM firm_statements GROUP BY sic
"""


def input_table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and columns of every input table."""
    return table_census({t: read_table(spark, data_dir, t) for t in DOMAIN_TABLES})


def repeat_case_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many case ids have one, two, three or more rows in the case sheet."""
    return case_count_distribution(inputs.cases(spark, data_dir))


REPEAT_CASE_DISTRIBUTION_SQL = """
WITH per AS (SELECT case_id, count(*) AS n FROM aaer_cases GROUP BY case_id),
dist AS (SELECT n, count(*) AS firms FROM per GROUP BY n)
SELECT n AS num_aaer_per_firm, firms AS num_of_firms,
       firms / (SELECT count(*) FROM per) AS firm_share, n * firms AS total_aaers
FROM dist
"""


def top_firms_by_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty case ids with the most rows in the case sheet."""
    return top_keys_by_rows(inputs.cases(spark, data_dir), "case_id", 20)


TOP_FIRMS_BY_CASES_SQL = """
SELECT case_id, n AS num_aaer_per_firm, CAST(row_number() OVER (ORDER BY n DESC, case_id) AS INTEGER) AS rank
FROM (SELECT case_id, count(*) AS n FROM aaer_cases GROUP BY case_id) t
ORDER BY n DESC, case_id LIMIT 20
"""


def misstatement_reason_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total of each misstatement reason over the enforcement table, ranked."""
    return reason_totals(inputs.enforcement(spark, data_dir))


def _reason_total_sql() -> str:
    from ledgerlens.operators.reports import REASONS

    parts = [
        f"SELECT '{r}' AS reason, coalesce(sum(CASE WHEN isnan(CAST({r} AS DOUBLE)) THEN NULL "
        f"ELSE CAST({r} AS DOUBLE) END), 0.0) AS total FROM enf"
        for r in REASONS
    ]
    return (
        f"WITH enf AS ({ENFORCEMENT_SQL}), t AS ({' UNION ALL '.join(parts)}) "
        "SELECT reason, total, CAST(row_number() OVER (ORDER BY total DESC, reason) AS INTEGER) AS rank FROM t"
    )


MISSTATEMENT_REASON_TOTALS_SQL = _reason_total_sql()


def enforcement_firm_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct case ids and distinct regulator names (NULL counting once)."""
    c = inputs.cases(spark, data_dir)
    return c.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("case_id").alias("cases"),
        (F.countDistinct("coname") + F.max(F.col("coname").isNull().cast("int"))).cast("bigint").alias("conames"),
    )


ENFORCEMENT_FIRM_COUNT_SQL = """
SELECT count(*) AS rows, count(DISTINCT case_id) AS cases,
       count(DISTINCT coname) + max(CASE WHEN coname IS NULL THEN 1 ELSE 0 END) AS conames
FROM aaer_cases
"""


def enforcement_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest misstated year and the rows with and without a year."""
    c = inputs.cases(spark, data_dir)
    return c.agg(
        F.min("yeara").alias("earliest_yeara"),
        F.max("yeara").alias("latest_yeara"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("yeara").isNull()).alias("rows_without_year"),
    )


ENFORCEMENT_YEAR_RANGE_SQL = """
SELECT min(yeara) AS earliest_yeara, max(yeara) AS latest_yeara, count(*) AS total_rows,
       count(*) - count(yeara) AS rows_without_year
FROM aaer_cases
"""


def statement_format_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry-format and data-format values present, with row counts."""
    return inputs.statements(spark, data_dir).groupBy("indfmt", "datafmt").agg(
        F.count(F.lit(1)).alias("statements")
    )


STATEMENT_FORMAT_VALUES_SQL = """
SELECT indfmt, datafmt, count(*) AS statements FROM firm_statements GROUP BY indfmt, datafmt
"""


def _census_sql() -> str:
    parts = [
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
        f"(SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = '{t}') AS column_count, "
        f"(SELECT string_agg(column_name, ',' ORDER BY ordinal_position) FROM information_schema.columns "
        f"WHERE table_name = '{t}') AS column_names"
        for t in DOMAIN_TABLES
    ]
    return " UNION ALL ".join(parts)


INPUT_TABLE_CENSUS_SQL = _census_sql()
