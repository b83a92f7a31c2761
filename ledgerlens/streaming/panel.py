"""The labelled panel kept current as statements and estimates arrive."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import period_year
from ledgerlens.operators.integrate import attach_consensus, attach_enforcement, build_panel
from ledgerlens.operators.upsert import replace_rows, upsert_latest
from ledgerlens.sources.schemas import EPS_ESTIMATES, FIRM_STATEMENTS, STATEMENT_KEY
from ledgerlens.sources.versioned import KeyedTable
from ledgerlens.streaming.feeds import read_feed, run_batches


def add_consensus_sums(table: KeyedTable, estimates: DataFrame, version: int) -> DataFrame:
    """Add a batch's EPS value sums and counts per (ticker, period-end year) to the running
    totals and return these.  NULL keys form their own groups."""
    part = (
        estimates.where(F.col("measure") == "EPS")
        .select("oftic", period_year("fpedats").alias("fiscal_year"), "value")
        .groupBy("oftic", "fiscal_year")
        .agg(F.sum("value").alias("value_sum"), F.count("value").alias("value_count"))
    )

    def merge(current: DataFrame | None, rows: DataFrame) -> DataFrame:
        both = rows if current is None else current.unionByName(rows)
        return both.groupBy(*table.keys).agg(F.sum("value_sum").alias("value_sum"), F.sum("value_count").alias("value_count"))

    table.update(part, merge, version)
    totals = table.read()
    return part if totals is None else totals


def consensus_from_sums(sums: DataFrame) -> DataFrame:
    return sums.select(
        "oftic", "fiscal_year",
        F.when(F.col("value_count") > 0, F.col("value_sum") / F.col("value_count")).alias("eps_avg_ibes"),
    )


def panel_refresh_stream(
    spark: SparkSession,
    statements_folder: str,
    estimates_folder: str,
    enforcement: DataFrame,
    work_folder: str,
    statements_glob: str | None = None,
    estimates_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the labelled panel of the current statements up to date.

    Both feeds arrive in one stream.  Each micro-batch (1) merges statement deliveries
    into the current-statements table, (2) adds the estimates to the consensus totals,
    (3) recomputes the panel rows of the affected statements only - those delivered in
    the batch and those whose ticker and year gained estimates - and (4) upserts them by
    statement key.  Each table rewrites only the parts that a batch touches, and a replayed
    batch gives the same rows.  An estimate arriving after its statement still updates the row.
    """
    current_t = KeyedTable(spark, f"{work_folder}/current_statements", STATEMENT_KEY)
    sums_t = KeyedTable(spark, f"{work_folder}/consensus_sums", ["oftic", "fiscal_year"])
    panel_t = KeyedTable(spark, f"{work_folder}/panel", STATEMENT_KEY)
    stmt_type = F.struct(*[F.col(f"`{f.name}`") for f in FIRM_STATEMENTS.fields]).alias("stmt")
    est_type = F.struct(*[F.col(f"`{f.name}`") for f in EPS_ESTIMATES.fields]).alias("est")
    s = read_feed(spark, statements_folder, FIRM_STATEMENTS, statements_glob, max_files_per_trigger).select(
        stmt_type, F.lit(None).cast(EPS_ESTIMATES).alias("est")
    )
    e = read_feed(spark, estimates_folder, EPS_ESTIMATES, estimates_glob, max_files_per_trigger).select(
        F.lit(None).cast(FIRM_STATEMENTS).alias("stmt"), est_type
    )
    feed = s.unionByName(e)
    keys = enforcement.persist(StorageLevel.MEMORY_AND_DISK)

    def process(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            stmts = batch.where(F.col("stmt").isNotNull()).select("stmt.*")
            ests = batch.where(F.col("est").isNotNull()).select("est.*")
            current = upsert_latest(current_t, stmts, "loaded_at", version=epoch)
            sums = add_consensus_sums(sums_t, ests, epoch)
            delivered = stmts.select(*STATEMENT_KEY).distinct()
            touched = ests.where(F.col("measure") == "EPS").select(
                F.col("oftic").alias("_tic"), period_year("fpedats").alias("_year")
            ).distinct()
            by_key = current.join(delivered, [current[k].eqNullSafe(delivered[k]) for k in STATEMENT_KEY], "left_semi")
            by_eps = current.join(touched, (current["tic"] == touched["_tic"]) & (current["fyear"] == touched["_year"]), "left_semi")
            affected = by_key.unionByName(by_eps).distinct()
            rows = attach_consensus(attach_enforcement(affected, keys), consensus_from_sums(sums))
            rows = rows.select(*current.columns, "eps_avg_ibes", "label")
            replace_rows(panel_t, rows, epoch)
        finally:
            batch.unpersist()

    try:
        run_batches(feed, process, f"{work_folder}/_checkpoints/panel", "panel_refresh")
    finally:
        keys.unpersist()
    panel = panel_t.read()
    if panel is None:
        return build_panel(spark.createDataFrame([], FIRM_STATEMENTS), enforcement, spark.createDataFrame([], EPS_ESTIMATES))
    return panel
