"""Fan-out audits of joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def audit_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence,
    right_keys: Sequence,
    name: str,
) -> DataFrame:
    """Row counts before and after a left join without removing duplicates.

    Both sides are reduced to one row per key before they meet, so a hot key costs one
    row and the audit never materialises the multiplied join.  NULL keys never match.
    Returns one row: join_name, left_rows, right_rows, matched_left_rows, joined_rows,
    fanout_rows.
    """
    lk = [f"_lk{i}" for i in range(len(left_keys))]
    rk = [f"_rk{i}" for i in range(len(right_keys))]

    def _keyed(df: DataFrame, keys: Sequence, names: list[str], count: str) -> DataFrame:
        cols = [(F.col(k) if isinstance(k, str) else k).alias(a) for k, a in zip(keys, names)]
        return df.select(*cols).groupBy(*names).agg(F.count(F.lit(1)).alias(count))

    cond = None
    for a, b in zip(lk, rk):
        c = F.col(a) == F.col(b)
        cond = c if cond is None else cond & c
    # A full outer join of the per-key counts keeps unmatched keys of both sides (NULL
    # keys never match), so one aggregate yields every total.
    joined = _keyed(left, left_keys, lk, "n_left").join(_keyed(right, right_keys, rk, "n_right"), cond, "full")
    has_left = F.col("n_left").isNotNull()
    totals = joined.agg(
        F.coalesce(F.sum("n_left"), F.lit(0)).alias("left_rows"),
        F.coalesce(F.sum("n_right"), F.lit(0)).alias("right_rows"),
        F.coalesce(F.sum(F.when(has_left & F.col("n_right").isNotNull(), F.col("n_left"))), F.lit(0))
        .alias("matched_left_rows"),
        F.coalesce(F.sum(F.when(has_left, F.col("n_left") * F.coalesce(F.col("n_right"), F.lit(1)))), F.lit(0))
        .alias("joined_rows"),
    )
    return totals.select(
        F.lit(name).alias("join_name"),
        F.col("left_rows").cast("bigint").alias("left_rows"),
        F.col("right_rows").cast("bigint").alias("right_rows"),
        F.col("matched_left_rows").cast("bigint").alias("matched_left_rows"),
        F.col("joined_rows").cast("bigint").alias("joined_rows"),
        (F.col("joined_rows") - F.col("left_rows")).cast("bigint").alias("fanout_rows"),
    )


def keys_at_fault(left: DataFrame, right: DataFrame, left_keys: Mapping, right_keys: Mapping) -> DataFrame:
    """The keys of ``left`` that several rows of ``right`` hold, with ``left_rows``, ``right_rows``
    and ``added_rows``, the rows that a left join would add for them.

    Keys map each key column's name to a column of that side.  Both sides are counted per key
    before they meet; NULL keys never match."""
    def counted(df: DataFrame, keys: Mapping, count: str) -> DataFrame:
        named = [(F.col(c) if isinstance(c, str) else c).alias(k) for k, c in keys.items()]
        return df.select(*named).groupBy(*keys).agg(F.count("*").alias(count))

    repeated = counted(right, right_keys, "right_rows").where("right_rows > 1")
    return counted(left, left_keys, "left_rows").join(repeated, list(left_keys)).withColumn(
        "added_rows", F.col("left_rows") * (F.col("right_rows") - 1))
