"""The current version of every statement, kept up to date as deliveries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.upsert import upsert_latest
from ledgerlens.sources.schemas import FIRM_STATEMENTS, STATEMENT_KEY
from ledgerlens.sources.versioned import KeyedTable
from ledgerlens.streaming.feeds import read_feed, run_batches


def current_statements_stream(
    spark: SparkSession,
    feed_folder: str,
    work_folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge each micro-batch of statement deliveries into the current-statements table
    (latest ``loaded_at`` per statement key) and return the current table.

    Every micro-batch rewrites the parts of the table that it touches, as the version of its
    epoch; a replayed epoch gives the same rows, and a restart resumes from the stream
    checkpoint.
    A delivery older than the current row of its key never replaces it.
    """
    table = KeyedTable(spark, f"{work_folder}/current_statements", STATEMENT_KEY)

    def merge(batch: DataFrame, epoch: int) -> None:
        upsert_latest(table, batch, "loaded_at", version=epoch)

    stream = read_feed(spark, feed_folder, FIRM_STATEMENTS, file_glob, max_files_per_trigger)
    run_batches(stream, merge, f"{work_folder}/_checkpoints/statements", "current_statements")
    current = table.read()
    return spark.createDataFrame([], FIRM_STATEMENTS) if current is None else current
