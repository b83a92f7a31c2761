"""Profiles of wide tables: missing values, summaries, quantiles, distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import FLOATING, field_types, numeric_columns
from ledgerlens.session import cut_lineage


def missing_profile(df: DataFrame) -> DataFrame:
    """Missing values (NULL, or NaN in a floating column) of every column, in one pass:
    a single aggregate of conditional counts, unpivoted to one row per column."""
    types = field_types(df)
    names = list(types)

    def missing(n: str) -> str:
        q = _quote(n)
        return f"({q} IS NULL OR isnan({q}))" if isinstance(types[n], FLOATING) else f"{q} IS NULL"

    counts = df.selectExpr("count(1) AS _rows", *[f"count_if({missing(n)}) AS c{i}" for i, n in enumerate(names)])
    pairs = ", ".join(f"{_literal(n)}, c{i}" for i, n in enumerate(names))
    return counts.selectExpr(
        f"stack({len(names)}, {pairs}) AS (column_name, missing)", "_rows"
    ).selectExpr("column_name", "CAST(missing AS BIGINT) AS missing", "missing / _rows AS missing_share")


def sparse_column_decision(df: DataFrame, max_missing: float = 0.4) -> DataFrame:
    """Keep a column when its missing share is strictly below ``max_missing``."""
    return missing_profile(df).select(
        "column_name", "missing_share", (F.col("missing_share") < F.lit(max_missing)).alias("kept")
    )


def complete_column_decision(df: DataFrame, always: Sequence[str] = ("rea",)) -> DataFrame:
    """Keep columns with nothing missing, plus the ``always`` columns (matched by name)."""
    keep = [a.lower() for a in always]
    return missing_profile(df).select(
        "column_name", "missing",
        ((F.col("missing") == 0) | F.lower(F.col("column_name")).isin(keep)).alias("kept"),
    )


def kept_columns(decision: DataFrame) -> list[str]:
    """Names of the kept columns (one small row per column comes back to the driver)."""
    return [r["column_name"] for r in decision.where("kept").select("column_name").collect()]


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _as_double(name: str, data_type) -> str:
    """SQL text of a column as a double with NaN read as NULL."""
    if isinstance(data_type, FLOATING):
        return f"nanvl(CAST({_quote(name)} AS DOUBLE), CAST(NULL AS DOUBLE))"
    return f"CAST({_quote(name)} AS DOUBLE)"


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) for every present value of the given columns, as doubles.

    One ``stack`` generator turns the wide row into (name, value) pairs; NaN is read
    as NULL and NULLs are dropped.  Written as one SQL expression, the plan stays
    small however many columns a statement extract has."""
    types = field_types(df)
    pairs = ", ".join(f"{_literal(c)}, {_as_double(c, types[c])}" for c in columns)
    return df.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, value)").where("value IS NOT NULL")


# The rank error of a quantile sketch is at most one in so many rows.
SKETCH_ACCURACY = 10_000
# Ranks on either side of a quantile within which its value must lie, as a share of the rows.
SKETCH_MARGIN = 0.001


def column_moments(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample deviation, min and max per column over its present values, and
    ``ranges``: for each of ``probs`` a lower and an upper bound of that quantile.

    One pass with aggregates merged across tasks; no value is shuffled."""
    around = [min(max(p + d, 0.0), 1.0) for p in probs for d in (-SKETCH_MARGIN, SKETCH_MARGIN)]
    bounds = F.percentile_approx("value", around, SKETCH_ACCURACY)
    # A column of few values is looked at whole.
    few = F.count("value") < SKETCH_ACCURACY
    ranges = F.array(*[
        F.struct(F.lit(float(p)).alias("p"), F.when(~few, bounds[2 * i]).alias("low"), F.when(~few, bounds[2 * i + 1]).alias("high"))
        for i, p in enumerate(probs)])
    return _long_values(df, columns).groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"), ranges.alias("ranges"))


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], moments: DataFrame | None = None) -> DataFrame:
    """Exact percentiles with linear interpolation between the values at zero-based
    positions floor(p(n-1)) and ceil(p(n-1)) of each column's sorted present values.

    A selection, not a sort: only values between the bounds of a quantile are shuffled and
    ranked, some thousandths of the rows, while those below are merely counted.
    Returns (column_name, p, value).
    """
    moments = cut_lineage(column_moments(df, columns, probs)) if moments is None else moments
    targets = moments.select("column_name", "count", F.explode("ranges").alias("r")).select(
        "column_name", "r.*", (F.col("r.p") * (F.col("count") - 1)).alias("pos"))
    # One row per column and quantile: broadcast.
    near = _long_values(df, columns).join(F.broadcast(targets), "column_name").where("high IS NULL OR value <= high")
    counts = near.groupBy("column_name", "p", "pos", F.when(F.expr("low IS NULL OR value >= low"), F.col("value")).alias("value")).agg(F.count("*").alias("cnt"))
    upto = F.sum("cnt").over(Window.partitionBy("column_name", "p").orderBy(F.asc_nulls_first("value")))
    ranked = counts.withColumn("_end", upto).withColumn("_start", F.col("_end") - F.col("cnt"))
    at = lambda k: F.max(F.when((k >= F.col("_start")) & (k < F.col("_end")), F.col("value")))
    ends = ranked.groupBy("column_name", "p", "pos").agg(at(F.floor("pos")).alias("v_lo"), at(F.ceil("pos")).alias("v_hi"))
    return ends.select("column_name", "p", (F.col("v_lo") + (F.col("pos") - F.floor("pos")) * (F.col("v_hi") - F.col("v_lo"))).alias("value"))


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count of present values, mean, sample deviation, min, exact quartiles and max of
    each numeric column (NULL and NaN are missing)."""
    columns = list(columns) if columns is not None else numeric_columns(df)
    moments = cut_lineage(column_moments(df, columns))
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75], moments)
    qwide = q.groupBy("column_name").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        names.join(moments, "column_name", "left").join(qwide, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            "mean", "stddev", "min", "q1", "median", "q3", "max",
        )
    )


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per column with a rank error of at most n/accuracy
    (Greenwald-Khanna sketches merged across tasks), plus the exact present count."""
    long = _long_values(df, columns)
    agg = long.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", list(probs), accuracy).alias("q"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(agg, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        *[F.col("q")[i].alias(nm) for i, nm in enumerate(["q1", "median", "q3"][: len(probs)])],
    )


def approx_distinct_by(
    df: DataFrame, key: str, columns: Sequence[str], rsd: float = 0.01, exact_below: int = 1000
) -> DataFrame:
    """Exact rows and estimated distinct non-NULL values per key.

    Estimates are HyperLogLog++ sketches merged across tasks (relative standard error
    ``rsd``).  Small cardinalities, where a sketch's absolute error matters most, are
    counted exactly: only keys and columns whose estimate falls below ``exact_below`` are
    counted again, and their distinct values are few by definition.
    """
    est = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.approx_count_distinct(c, rsd).alias(c) for c in columns],
    )
    small = est.where(F.least(*[F.col(c) for c in columns], F.lit(exact_below)) < exact_below).select(
        key, *[(F.col(c) < exact_below).alias(f"_few_{c}") for c in columns]
    )
    exact = (
        df.join(small, key)
        .groupBy(key)
        .agg(*[F.countDistinct(F.when(F.col(f"_few_{c}"), F.col(c))).alias(f"_exact_{c}") for c in columns])
    )
    out = est.join(exact, key, "left")
    return out.select(
        key, "rows",
        *[F.when(F.col(c) < exact_below, F.col(f"_exact_{c}")).otherwise(F.col(c)).cast("bigint").alias(c)
          for c in columns],
    )


def floating_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, FLOATING)]
