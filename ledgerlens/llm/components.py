"""Connected components of links, and comparison of large groups block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b); a component is its smallest id.

    Every id takes over its neighbours for the smallest of them, in turn among larger and
    among smaller ones, until each is linked with its component's smallest alone.  Links
    lie in files between rounds."""
    spark, folder, k = links.sparkSession, run_folder(links.sparkSession, "components"), 0
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links.write.parquet(f"{folder}/0")
    links, state = spark.read.parquet(f"{folder}/0"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        state, k = now, k + 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = links.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        links.select("l.*").filter("a <> b").distinct().write.parquet(f"{folder}/{k}")
        links = spark.read.parquet(f"{folder}/{k}")


def in_block_pairs(members: DataFrame, group: str, parts: str) -> DataFrame:
    """``members`` once for each pair of blocks to compare: a ``group`` falls into as many
    blocks as ``parts`` says, by ``id``, and any two of its members meet in one pair.

    Adds ``left`` and ``right``, the pair's blocks, and ``block``, the member's own."""
    own = members.withColumn("block", F.pmod(F.xxhash64("id"), F.col(parts)))
    each = own.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1)))
    return each.select("*", F.least("block", "_other").alias("left"), F.greatest("block", "_other").alias("right")).drop("_other", parts)


def over_groups(rows: DataFrame, keys: list[str], compare: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``compare`` of the rows of each combination of ``keys``, which must fit in memory; many
    small groups cost little more than their rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, out, size = None, [], 0
        for batch in batches:
            batch = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            values = [batch[k].to_numpy() for k in keys]
            cuts = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
            cuts = [0, *cuts.tolist()]
            for start, end in zip(cuts, cuts[1:]):
                if len(found := compare(batch.iloc[start:end])):
                    out.append(found)
                    size += len(found)
                if size > 10_000:
                    yield pd.concat(out, ignore_index=True)
                    out, size = [], 0
            kept = batch.iloc[cuts[-1] :]
        if kept is not None and len(kept) and len(found := compare(kept)):
            out.append(found)
        if out:
            yield pd.concat(out, ignore_index=True)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


class Forest:
    """Joins members of a group into sets, keeping the links that did it."""

    def __init__(self, size: int, root: np.ndarray | None = None):
        self.root = np.arange(size) if root is None else root
        self.links: list[tuple[int, int]] = []

    def join(self, i: int, j: int) -> None:
        a, b = self.root[i], self.root[j]
        if a != b:
            self.root[self.root == b] = a
            self.links.append((i, j))
