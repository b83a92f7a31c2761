"""Reading delivery feeds as streams and running streaming jobs to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet landing folder as a stream with a declared schema.  Each new file is
    picked up once (progress lives in the query's checkpoint); ``file_glob`` selects one
    feed when several share a folder, be it files or folders of files.  Columns may be kept
    in the names of subfolders (``fyear=2001``); the stream has the columns of ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        # Spark takes a path without a pattern for a folder; braces make a pattern of any name.
        # Below a pattern it finds the columns in subfolder names only from a base path.
        reader, folder = reader.option("basePath", folder), f"{folder}/{{{file_glob}}}"
    return reader.parquet(folder).select(*schema.names)


def run_batches(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, name: str) -> None:
    """Process everything available in micro-batches, then stop.  ``process`` receives
    each micro-batch and its epoch id; progress is checkpointed so a restarted run
    resumes after the last committed batch."""
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_update_stream(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, name: str) -> None:
    """As :func:`run_batches`, for a streaming aggregation in update mode: each
    micro-batch holds the current value of every key it changed."""
    query = (
        stream.writeStream.queryName(name)
        .outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
