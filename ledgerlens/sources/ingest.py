"""Validating ingest: keep valid rows, quarantine the rest with the first failed check.

Each check is a named predicate; a row's reason is the name of the first check it
fails, so valid and quarantined rows partition the input exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import yyyymmdd_date

Check = tuple[str, Column]


def first_failure(checks: Sequence[Check]) -> Column:
    """Name of the first check whose predicate is not true (NULL counts as failing),
    NULL when every check passes."""
    reason = F.lit(None).cast("string")
    for name, ok in reversed(list(checks)):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def statement_checks() -> list[Check]:
    d = yyyymmdd_date("datadate")
    year = F.year(d)
    return [
        ("gvkey is null", F.col("gvkey").isNotNull()),
        ("datadate is null", F.col("datadate").isNotNull()),
        ("indfmt is null", F.col("indfmt").isNotNull()),
        ("datafmt is null", F.col("datafmt").isNotNull()),
        ("conm is null", F.col("conm").isNotNull()),
        ("datadate is not a calendar date", d.isNotNull()),
        ("fyr is not a month", F.col("fyr").between(1, 12)),
        ("fyear does not match datadate",
         F.col("fyear").isNull() | (F.col("fyear") == year) | (F.col("fyear") == year - 1)),
    ]


def estimate_checks() -> list[Check]:
    return [
        ("ticker is null", F.col("ticker").isNotNull()),
        ("measure is null", F.col("measure").isNotNull()),
        ("fpi is null", F.col("fpi").isNotNull()),
        ("anndats is not a calendar date", yyyymmdd_date("anndats").isNotNull()),
        ("fpedats is null", F.col("fpedats").isNotNull()),
        ("fpedats is not an eight-digit calendar date", yyyymmdd_date("fpedats").isNotNull()),
    ]


def validate(df: DataFrame, checks: Sequence[Check], reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """(valid rows with their columns unchanged, rejected rows plus ``reason``)."""
    tagged = df.withColumn(reason, first_failure(checks))
    valid = tagged.where(F.col(reason).isNull()).drop(reason)
    rejected = tagged.where(F.col(reason).isNotNull())
    return valid, rejected


def clean_sheet(df: DataFrame, drop_when: Column | None = None) -> DataFrame:
    """One copy of each exactly repeated row (NULLs equal), without rows matching
    ``drop_when`` (e.g. a sub-header or an empty row)."""
    kept = df if drop_when is None else df.where(~F.coalesce(drop_when, F.lit(False)))
    return kept.distinct()


def name_map_junk() -> Column:
    """Rows of the name-map sheet that are not data: a missing name on either side, or
    the sheet's sub-header."""
    return (
        F.col("aaer_name").isNull()
        | F.col("compustat_name").isNull()
        | ((F.col("aaer_name") == "AAER DATABASE IDENTIFIER") & (F.col("compustat_name") == "COMPUSTAT IDENTIFIER"))
    )
