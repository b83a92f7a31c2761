"""Reports over the enforcement table and the statements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Reasons a case can cite: account flags, then the other indicators.
REASONS = [
    "rev", "rec", "cogs", "inv", "res", "debt", "mkt_sec", "inc_exp_se", "asset", "pay", "liab",
    "audit", "bribes", "disclosure", "nodates", "other",
]


def value_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per key value (NULL forms its own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def case_count_distribution(cases: DataFrame, key: str = "case_id") -> DataFrame:
    """For each number n of rows per case id: case ids with n rows, their share of all
    case ids and the rows they hold.  The number of case ids is a scalar subquery."""
    per_case = cases.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    dist = per_case.groupBy("n").agg(F.count(F.lit(1)).alias("num_of_firms"))
    total = per_case.agg(F.count(F.lit(1))).scalar()
    return dist.select(
        F.col("n").cast("bigint").alias("num_aaer_per_firm"),
        F.col("num_of_firms").cast("bigint").alias("num_of_firms"),
        (F.col("num_of_firms") / total).alias("firm_share"),
        (F.col("n") * F.col("num_of_firms")).cast("bigint").alias("total_aaers"),
    )


def top_keys_by_rows(df: DataFrame, key: str = "case_id", k: int = 20, count_name: str = "num_aaer_per_firm") -> DataFrame:
    """The ``k`` keys with the most rows, by count descending then key ascending, ranked.
    The limit is a distributed top-k (each task keeps its best ``k``)."""
    top = (
        df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.desc(count_name), F.asc(key))
        .limit(k)
    )
    return top.select(
        key, count_name,
        F.row_number().over(Window.orderBy(F.desc(count_name), F.asc(key))).cast("int").alias("rank"),
    )


def reason_totals(enforcement: DataFrame, reasons: Sequence[str] = REASONS) -> DataFrame:
    """Sum of each reason flag over the enforcement rows (NULL and NaN ignored, 0.0 when
    nothing is summed), ranked from the largest total; ties by reason name."""
    sums = enforcement.agg(*[
        F.coalesce(F.sum(F.nanvl(F.col(r).cast("double"), F.lit(None).cast("double"))), F.lit(0.0)).alias(r)
        for r in reasons
    ])
    long = sums.unpivot([], list(reasons), "reason", "total")
    return long.select(
        "reason", "total",
        F.row_number().over(Window.orderBy(F.desc("total"), F.asc("reason"))).cast("int").alias("rank"),
    )


def firm_identifier(ticker: str = "tic", name: str = "conm"):
    """A firm is its ticker, or its name when it has no ticker."""
    return F.coalesce(F.col(ticker), F.col(name))


def industry_report(statements: DataFrame, enforcement: DataFrame, industries: DataFrame) -> DataFrame:
    """Per listed industry: firms filing statements and enforcement cases of its firms.

    Each firm takes one statement row (greatest fiscal year, then name, then code); a
    case belongs to the firms whose chosen name equals its statement name and is counted
    once, in the industry of the matching firm with the greatest identifier.  Codes that
    are not four digits match nothing; firms with unlisted codes appear nowhere.
    """
    firms = (
        statements.select(firm_identifier().alias("firm"), "fyear", "conm", "sic")
        .groupBy("firm")
        .agg(F.max_by(F.struct("conm", "sic"), F.struct("fyear", "conm", "sic")).alias("r"))
        .select("firm", F.col("r.conm").alias("conm"), F.col("r.sic").alias("sic"))
    )
    case_names = enforcement.select("case_id", "compustat_name").where(F.col("compustat_name").isNotNull()).distinct()
    case_industry = (
        case_names.join(firms, case_names["compustat_name"] == firms["conm"], "inner")
        .groupBy("case_id")
        .agg(F.max_by("sic", "firm").alias("sic"))
    )
    firm_counts = firms.groupBy("sic").agg(F.count(F.lit(1)).alias("firms"))
    case_counts = case_industry.groupBy("sic").agg(F.count(F.lit(1)).alias("misstated_firms"))
    listed = industries.select(
        "sic_code", "industry_name",
        F.when(F.col("sic_code").rlike("^[0-9]{4}$"), F.col("sic_code").cast("int")).alias("_code"),
    )
    return (
        listed.join(firm_counts, listed["_code"] == firm_counts["sic"], "left").drop("sic")
        .join(case_counts, listed["_code"] == case_counts["sic"], "left")
        .select(
            "sic_code", "industry_name",
            F.coalesce(F.col("firms"), F.lit(0)).cast("bigint").alias("firms"),
            F.coalesce(F.col("misstated_firms"), F.lit(0)).cast("bigint").alias("misstated_firms"),
        )
    )


def table_census(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, column count and comma-joined column names of each table."""
    rows = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count").cast("bigint"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.lit(",".join(df.columns)).alias("column_names"),
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows
