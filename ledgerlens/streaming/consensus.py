"""The analysts' consensus and the late-arrival audit, kept current as estimates arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import period_year, yyyymmdd_date
from ledgerlens.operators.upsert import replace_rows
from ledgerlens.sources.schemas import EPS_ESTIMATES
from ledgerlens.sources.versioned import KeyedTable
from ledgerlens.streaming.feeds import read_feed, run_update_stream

DAY_MICROS = 86_400_000_000.0


def consensus_stream(
    spark: SparkSession,
    feed_folder: str,
    work_folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Mean EPS estimate per exchange ticker and period-end year, maintained by a
    streaming aggregation.

    Sums and counts live in the checkpointed state store (no watermark, so late
    estimates are never dropped); each micro-batch replaces the keys it changed in
    the output table.  Restarts neither lose nor double-count estimates."""
    table = KeyedTable(spark, f"{work_folder}/consensus", ["oftic", "fiscal_year"])
    stream = read_feed(spark, feed_folder, EPS_ESTIMATES, file_glob, max_files_per_trigger)
    agg = (
        stream.where(F.col("measure") == "EPS")
        .select("oftic", period_year("fpedats").alias("fiscal_year"), "value")
        .groupBy("oftic", "fiscal_year")
        .agg(F.avg("value").alias("eps_avg_ibes"), F.count("value").alias("estimates"))
    )

    run_update_stream(agg, lambda changed, epoch: replace_rows(table, changed, epoch), f"{work_folder}/_checkpoints/consensus", "consensus")
    out = table.read()
    if out is None:
        return spark.createDataFrame([], "oftic string, fiscal_year int, eps_avg_ibes double, estimates bigint")
    return out


def estimate_delay_days(received: str = "received_at", activated: str = "actdats"):
    """Days from midnight of the activation date to arrival in the feed, computed on
    wall-clock (time-zone free) values so no daylight-saving shift enters the delay."""
    start = yyyymmdd_date(activated).cast("timestamp_ntz")
    arrival = F.col(received).cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", start, arrival) / F.lit(DAY_MICROS)


def late_estimates_stream(
    spark: SparkSession,
    feed_folder: str,
    work_folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    late_after_days: float = 30.0,
) -> DataFrame:
    """Per measure: estimates received, those arriving more than ``late_after_days``
    after activation, their share and the longest delay, as a streaming aggregation
    with checkpointed state."""
    table = KeyedTable(spark, f"{work_folder}/late_estimates", ["measure"])
    stream = read_feed(spark, feed_folder, EPS_ESTIMATES, file_glob, max_files_per_trigger)
    delay = estimate_delay_days()
    agg = stream.select("measure", delay.alias("delay")).groupBy("measure").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay") > late_after_days).alias("late_rows"),
        F.max("delay").alias("max_delay_days"),
    )

    run_update_stream(agg, lambda changed, epoch: replace_rows(table, changed, epoch), f"{work_folder}/_checkpoints/late_estimates", "late_estimates")
    out = table.read()
    if out is None:
        return spark.createDataFrame([], "measure string, rows bigint, late_rows bigint, late_share double, max_delay_days double")
    return out.select(
        "measure",
        F.col("rows").cast("bigint"),
        F.col("late_rows").cast("bigint"),
        (F.col("late_rows") / F.col("rows")).alias("late_share"),
        "max_delay_days",
    )
