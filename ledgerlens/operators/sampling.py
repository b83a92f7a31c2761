"""Seeded, repeatable splitting, balancing and class weighting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.hashing import row_hash, unit_hash


def split_by_key(df: DataFrame, key: str | Sequence[str], test_share: float = 0.3, seed: int = 12345,
                 out: str = "split") -> DataFrame:
    """Assign every key (e.g. a firm) to ``train`` or ``test``; all rows of a key fall on
    the same side.  The choice depends only on the key and the seed."""
    keys = [key] if isinstance(key, str) else list(key)
    h = unit_hash(seed, *keys)
    return df.withColumn(out, F.when(h < F.lit(test_share), F.lit("test")).otherwise(F.lit("train")))


def split_rows_by_key(df: DataFrame, key: str | Sequence[str], weights: Sequence[float], seed: int) -> list[DataFrame]:
    """Split into len(weights) parts by ranges of the key hash (keys never straddle parts)."""
    keys = [key] if isinstance(key, str) else list(key)
    h = unit_hash(seed, *keys)
    total = float(sum(weights))
    parts, lo = [], 0.0
    for i, w in enumerate(weights):
        hi = 1.0 if i == len(weights) - 1 else lo + w / total
        parts.append(df.where((h >= F.lit(lo)) & (h < F.lit(hi)) if i < len(weights) - 1 else (h >= F.lit(lo))))
        lo = hi
    return parts


def class_weights(df: DataFrame, label: str = "label", out: str = "weight") -> DataFrame:
    """With N rows and P positives, a positive weighs (N-P)/N and any other row P/N, so
    both classes carry the same total weight.  The totals are scalar subqueries,
    computed once."""
    totals = df.agg(F.struct(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1.0).alias("p"))).scalar()
    with_totals = df.withColumn("_totals", totals)
    n, p = F.col("_totals.n"), F.col("_totals.p")
    w = F.when(F.col(label) == 1.0, (n - p) / n).otherwise(p / n)
    return with_totals.withColumn(out, w.cast("double")).drop("_totals")


def smallest_by_hash(df: DataFrame, n: int, seed: int, columns: Sequence[str] | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows of ``df`` without replacement: those with the smallest
    seeded hash of their values.

    Rows are counted by the first 16 bits of their hash, which tells the one prefix that the
    cut falls into; only hashes of that prefix are ranked.  The sample is then a filter over
    ``df``, without a sort or join of its rows.  Of rows equal to the one at the cut, as many
    as are still missing are taken.  The choice depends only on the rows and the seed.
    """
    hashed = df.withColumn("_h", row_hash(seed, list(columns or df.columns)))
    if n <= 0:
        return hashed.limit(0).drop("_h")
    prefix = F.shiftright("_h", 48)
    before, cut = 0, None
    for first, rows in sorted(map(tuple, hashed.groupBy(prefix).count().collect())):
        if before + rows > n:
            cut = first
            break
        before += rows
    if cut is None:
        return df
    within = hashed.where(prefix == cut).groupBy("_h").agg(F.count("*").alias("rows"))
    upto = F.sum("rows").over(Window.partitionBy(F.lit(cut)).orderBy("_h"))
    edge = within.withColumn("before", upto - F.col("rows") + before).where(F.col("before") <= n).orderBy(F.desc("_h")).first()
    below, at = hashed.where(F.col("_h") < edge["_h"]), hashed.where(F.col("_h") == edge["_h"])
    return (below.unionByName(at.limit(n - edge["before"])) if n > edge["before"] else below).drop("_h")


def balanced_sample(df: DataFrame, label: str = "label", seed: int = 12345,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Every positive row, plus as many negatives as there are positives (all of them
    when there are fewer), chosen by :func:`smallest_by_hash`."""
    counts = {r[0]: r[1] for r in df.groupBy(F.col(label) == 1.0).count().collect()}
    positives = int(counts.get(True, 0))
    pos = df.where(F.col(label) == 1.0)
    neg = df.where(F.col(label) == 0.0)
    return pos.unionByName(smallest_by_hash(neg, positives, seed, columns))
