"""A table of rows by key, of which an update rewrites only the parts that it touches.

A hash of its key puts each row into one of a fixed number of parts.  An update writes the
parts that its rows fall into below ``<root>/v=<version>`` and then appends these parts to the
log ``<root>/_commits``; a part is read from the newest version that the log names for it.
A run stopped half-way leaves an unlogged folder that the next run overwrites, so restarts
never expose partial or duplicated rows.  A version is merged from the versions below it, so
doing it again gives the same rows.  All reads and writes go through Spark, so the root may lie
on any shared file system.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


class KeyedTable:
    """``parts`` is fixed for a table's life: enough for a part to be a few GB at most."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], parts: int = 16):
        self.spark, self.root, self.keys, self.parts = spark, root.rstrip("/"), list(keys), parts

    def files(self, below: int | None = None) -> dict[int, str]:
        """The folder of each part in the newest state, or in the one before version ``below``."""
        try:
            log = self.spark.read.schema("version bigint, part int").parquet(f"{self.root}/_commits")
            newest = log.where(F.lit(True) if below is None else F.col("version") < below).groupBy("part").agg(F.max("version")).collect()
        except AnalysisException:  # nothing is committed yet
            return {}
        return {part: f"{self.root}/v={version}/part={part}" for part, version in newest}

    def read(self) -> DataFrame | None:
        """All rows; ``None`` before the first update with rows."""
        folders = self.files()
        return self.spark.read.parquet(*folders.values()) if folders else None

    def next_version(self) -> int:
        try:
            log = self.spark.read.schema("version bigint, part int").parquet(f"{self.root}/_commits")
            return log.agg(F.coalesce(F.max("version") + 1, F.lit(0))).first()[0]
        except AnalysisException:
            return 0

    def update(self, rows: DataFrame, merge: Merge, version: int | None = None) -> None:
        """Replace the parts that ``rows`` fall into by ``merge(current, rows)`` of their current
        rows (``None`` if there are none) and ``rows``, as ``version`` (by default the next)."""
        version = self.next_version() if version is None else version
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = [r[0] for r in rows.select(part).distinct().collect()]
            if not touched:
                return
            before = self.files(below=version)
            folders = [before[p] for p in touched if p in before]
            merged = merge(self.spark.read.parquet(*folders) if folders else None, rows)
            merged.withColumn("part", part).hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(f"{self.root}/v={version}")
            log = self.spark.createDataFrame([(version, p) for p in touched], "version bigint, part int")
            log.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        finally:
            rows.unpersist()
