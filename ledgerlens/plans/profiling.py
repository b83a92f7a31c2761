"""Profiles of the statement extract and the estimate feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.columns import double_columns, numeric_columns
from ledgerlens.operators.profile import (
    approx_distinct_by,
    approx_quantiles,
    complete_column_decision,
    describe_columns,
    missing_profile,
    sparse_column_decision,
)
from ledgerlens.plans import inputs
from ledgerlens.sources.schemas import FIRM_STATEMENTS

_FLOATING = {"double", "float"}


def _missing_expr(name: str, type_name: str) -> str:
    q = f'"{name}"'
    return f"({q} IS NULL OR isnan({q}))" if type_name in _FLOATING else f"({q} IS NULL)"


def _statement_fields() -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in FIRM_STATEMENTS.fields]


def statement_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of every statement column, counted in one pass."""
    return missing_profile(inputs.statements(spark, data_dir))


def _missing_sql(select_tail: str) -> str:
    parts = [
        f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE {_missing_expr(n, t)}) AS missing, "
        f"count(*) AS n FROM firm_statements"
        for n, t in _statement_fields()
    ]
    return f"WITH m AS ({' UNION ALL '.join(parts)}) SELECT {select_tail} FROM m"


STATEMENT_MISSING_PROFILE_SQL = _missing_sql("column_name, missing, missing / n AS missing_share")


def sparse_column_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep statement columns whose missing share is strictly below 40 percent."""
    return sparse_column_decision(inputs.statements(spark, data_dir), 0.4)


SPARSE_COLUMN_DROP_SQL = _missing_sql("column_name, missing / n AS missing_share, missing / n < 0.4 AS kept")


def complete_column_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep complete statement columns, and always the restatement amount ``rea``."""
    return complete_column_decision(inputs.statements(spark, data_dir), ("rea",))


COMPLETE_COLUMN_SELECTION_SQL = _missing_sql("column_name, missing, (missing = 0 OR column_name = 'rea') AS kept")


def statement_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of every numeric
    statement column."""
    s = inputs.statements(spark, data_dir)
    return describe_columns(s, numeric_columns(s))


def _summary_sql() -> str:
    numeric = {"bigint", "int", "double", "float", "smallint", "tinyint"}
    parts = []
    for n, t in _statement_fields():
        if t not in numeric:
            continue
        v = f'CAST("{n}" AS DOUBLE)'
        cond = f"NOT {_missing_expr(n, t)}"
        parts.append(
            f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE {cond}) AS count, "
            f"avg({v}) FILTER (WHERE {cond}) AS mean, stddev_samp({v}) FILTER (WHERE {cond}) AS stddev, "
            f"min({v}) FILTER (WHERE {cond}) AS min, "
            f"quantile_cont({v}, 0.25) FILTER (WHERE {cond}) AS q1, "
            f"quantile_cont({v}, 0.5) FILTER (WHERE {cond}) AS median, "
            f"quantile_cont({v}, 0.75) FILTER (WHERE {cond}) AS q3, "
            f"max({v}) FILTER (WHERE {cond}) AS max FROM firm_statements"
        )
    return " UNION ALL ".join(parts)


STATEMENT_COLUMN_SUMMARY_SQL = _summary_sql()


def approx_item_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of every double item, rank error at most 1/10,000 of n."""
    s = inputs.statements(spark, data_dir)
    return approx_quantiles(s, double_columns(s), (0.25, 0.5, 0.75), accuracy=10_000)


def approx_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tickers and analysts per estimate measure."""
    e = inputs.estimates(spark, data_dir)
    out = approx_distinct_by(e, "measure", ["oftic", "analys"])
    return out.withColumnsRenamed({"oftic": "tickers", "analys": "analysts"})
