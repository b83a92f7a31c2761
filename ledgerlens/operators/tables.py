"""Small table operators: segment filters, sheet trimming, distinct values, totals,
ordered caps, unions, vector unpacking and code decoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_segment(df: DataFrame, **equals) -> DataFrame:
    """Rows where every named column equals its value (e.g. ``sic=7372, fyr=12``)."""
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def drop_columns(df: DataFrame, columns: Sequence[str], side: DataFrame | None = None) -> DataFrame:
    """Drop columns by name, or only ``side``'s copy of a name that both join sides carry."""
    if side is None:
        return df.drop(*columns)
    out = df
    for c in columns:
        out = out.drop(side[c])
    return out


def trim_sheet(df: DataFrame, keep_first: int | None = None, junk: Column | None = None) -> DataFrame:
    """Keep a sheet's first ``keep_first`` columns and drop non-data rows (such as a
    sub-header) by predicate rather than by position."""
    out = df.select(*df.columns[:keep_first]) if keep_first else df
    return out if junk is None else out.where(~F.coalesce(junk, F.lit(False)))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()


def count_entities(df: DataFrame, key: str) -> DataFrame:
    """Exact number of distinct values of ``key``, NULL counting as one value."""
    return df.agg(
        (F.countDistinct(key) + F.max(F.col(key).isNull().cast("int"))).cast("bigint").alias("entities")
    )


def column_totals(df: DataFrame, aggregates: Mapping[str, Sequence[str]]) -> DataFrame:
    """Global aggregates by name, e.g. ``{"yeara": ["min", "max"], "cases": ["sum"]}``."""
    funcs = {"min": F.min, "max": F.max, "sum": F.sum, "avg": F.avg, "count": F.count}
    return df.agg(*[funcs[f](c).alias(f"{f}_{c}") for c, fs in aggregates.items() for f in fs])


def take_rows(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows in a total order (a distributed top-k, never an arbitrary cap)."""
    return df.orderBy(*order_by).limit(n)


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def unpack_vector(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """One double column per element of an ML vector column."""
    arr = vector_to_array(F.col(column))
    return df.select("*", *[arr[i].alias(n) for i, n in enumerate(names)])


def decode_codes(df: DataFrame, column: str, mapping: Mapping, out: str) -> DataFrame:
    """Look codes (class or cluster numbers) up in a small literal map; unknown codes
    give NULL."""
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn(out, F.try_element_at(lookup, F.col(column)))


def magnitudes(df: DataFrame, columns: Sequence[str], suffix: str = "_abs") -> DataFrame:
    """Absolute values for ranking and log axes."""
    return df.select("*", *[F.abs(F.col(c)).alias(f"{c}{suffix}") for c in columns])
