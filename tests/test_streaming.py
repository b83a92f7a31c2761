"""Streaming jobs give the batch answer for any micro-batch split, and resume after a
stop without losing or double-counting deliveries."""

from __future__ import annotations

import tempfile
from math import isclose

from pyspark.sql import functions as F

from ledgerlens.operators.integrate import analyst_consensus
from ledgerlens.operators.upsert import merge_latest
from ledgerlens.plans import inputs
from ledgerlens.sources.schemas import STATEMENT_KEY
from ledgerlens.streaming.consensus import consensus_stream, late_estimates_stream
from ledgerlens.streaming.panel import panel_refresh_stream
from ledgerlens.streaming.statements import current_statements_stream
from tests.oracle import _norm


def _rows(df, cols):
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=str)


def _same_means(got, expected, cols, mean):
    """Equal rows, but for last bits of ``mean``, which depend on the order of adding up."""
    rest = [c for c in cols if c != mean]
    a, b = ({} for _ in range(2))
    for out, df in ((a, got), (b, expected)):
        for r in df.select(*cols).collect():
            out.setdefault(tuple(r[c] for c in rest), []).append(r[mean])
    assert a.keys() == b.keys()
    for key, means in a.items():
        both = zip(sorted(means, key=lambda v: (v is None, v)), sorted(b[key], key=lambda v: (v is None, v)), strict=True)
        assert all(x == y or x is not None and y is not None and isclose(x, y, rel_tol=1e-9, abs_tol=1e-12) for x, y in both), key


def _stage(df, order_col, parts, folder, mode="overwrite"):
    """Write ``df`` as several files in ``order_col`` order, like a sequence of deliveries."""
    df.repartitionByRange(parts, order_col).sortWithinPartitions(order_col).write.mode(mode).parquet(folder)


def test_current_statements_any_batches_and_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    s = inputs.statements(spark, sf001)
    cut = s.agg(F.percentile_approx("datadate", 0.5)).first()[0]
    early, late = s.where(F.col("datadate") <= cut), s.where(F.col("datadate") > cut)
    _stage(early, "loaded_at", 3, f"{work}/feed")
    current_statements_stream(spark, f"{work}/feed", f"{work}/out", max_files_per_trigger=1)
    _stage(late, "loaded_at", 3, f"{work}/feed", mode="append")
    got = current_statements_stream(spark, f"{work}/feed", f"{work}/out", max_files_per_trigger=1)
    expected = merge_latest(None, s, STATEMENT_KEY, "loaded_at")
    cols = inputs.STATEMENT_SHOWN
    assert got.count() == expected.count()
    assert _rows(got, STATEMENT_KEY) == _rows(expected, STATEMENT_KEY)
    assert _rows(got, cols + ["rea"]) == _rows(expected, cols + ["rea"])


def test_merging_the_same_rows_again_changes_nothing(spark, sf001):
    s = inputs.statements(spark, sf001)
    once = merge_latest(None, s, STATEMENT_KEY, "loaded_at")
    twice = merge_latest(once, s, STATEMENT_KEY, "loaded_at")
    assert _rows(once, inputs.STATEMENT_SHOWN) == _rows(twice, inputs.STATEMENT_SHOWN)


def test_consensus_stream_matches_batch_over_many_batches(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    e = inputs.estimates(spark, sf001)
    _stage(e, "received_at", 5, f"{work}/feed")
    got = consensus_stream(spark, f"{work}/feed", f"{work}/out", max_files_per_trigger=2)
    expected = analyst_consensus(e)
    _same_means(got, expected, ["oftic", "fiscal_year", "eps_avg_ibes", "estimates"], "eps_avg_ibes")


def test_late_estimates_restart_does_not_double_count(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    e = inputs.estimates(spark, sf001)
    _stage(e, "received_at", 4, f"{work}/feed")
    first = _rows(late_estimates_stream(spark, f"{work}/feed", f"{work}/out", max_files_per_trigger=1), ["measure", "rows"])
    again = _rows(late_estimates_stream(spark, f"{work}/feed", f"{work}/out", max_files_per_trigger=1), ["measure", "rows"])
    assert first == again
    assert sum(r[1] for r in first) == e.count()


def test_panel_refresh_updates_rows_when_estimates_arrive_late(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    s, e = inputs.statements(spark, sf001), inputs.estimates(spark, sf001)
    _stage(s, "loaded_at", 2, f"{work}/statements")
    half = e.where(F.col("received_at") < F.lit("2005-01-01").cast("timestamp"))
    rest = e.where(~(F.col("received_at") < F.lit("2005-01-01").cast("timestamp")))
    _stage(half, "received_at", 2, f"{work}/estimates")
    enforcement = inputs.enforcement(spark, sf001)
    panel_refresh_stream(spark, f"{work}/statements", f"{work}/estimates", enforcement, f"{work}/out")
    _stage(rest, "received_at", 2, f"{work}/estimates", mode="append")
    got = panel_refresh_stream(spark, f"{work}/statements", f"{work}/estimates", enforcement, f"{work}/out")
    from ledgerlens.operators.integrate import build_panel

    current = merge_latest(None, s, STATEMENT_KEY, "loaded_at")
    expected = build_panel(current, enforcement, e)
    _same_means(got, expected, STATEMENT_KEY + ["loaded_at", "eps_avg_ibes", "label"], "eps_avg_ibes")


def test_delay_ignores_daylight_saving(spark):
    from ledgerlens.streaming.consensus import estimate_delay_days

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Activation before, arrival after the March clock change: exactly 10 days on the wall clock.
        df = spark.createDataFrame([(20200305, "2020-03-15 00:00:00")], "actdats int, r string").select(
            "actdats", F.to_timestamp("r").alias("received_at"))
        assert df.select(estimate_delay_days().alias("d")).first().d == 10.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_upsert_in_batches_and_replayed_versions_match_one_merge(spark, sf001):
    from ledgerlens.operators.upsert import upsert_latest
    from ledgerlens.sources.versioned import KeyedTable

    s = inputs.statements(spark, sf001)
    table = KeyedTable(spark, f"{tempfile.mkdtemp(prefix='upsert-')}/current", STATEMENT_KEY)
    years = F.year("loaded_at")
    batches = [s.where(years < 2000), s.where(years.between(2000, 2007)), s.where((years > 2007) | years.isNull())]
    for v, b in enumerate(batches):
        upsert_latest(table, b, "loaded_at", version=v)
    # A run stopped after committing version 1 and restarted replays version 1, then 2.
    upsert_latest(table, batches[1], "loaded_at", version=1)
    final = upsert_latest(table, batches[2], "loaded_at", version=2)
    expected = merge_latest(None, s, STATEMENT_KEY, "loaded_at")
    cols = inputs.STATEMENT_SHOWN
    assert final.count() == expected.count()
    assert _rows(final, cols) == _rows(expected, cols)


def test_an_update_rewrites_only_the_parts_it_touches(spark):
    import os

    from ledgerlens.operators.upsert import upsert_latest
    from ledgerlens.sources.versioned import KeyedTable

    root = tempfile.mkdtemp(prefix="upsert-")
    table = KeyedTable(spark, root, ["k"], parts=8)
    assert table.read() is None
    rows = spark.range(200).select(F.col("id").alias("k"), F.lit(1).alias("at"), F.lit("first").alias("v"))
    upsert_latest(table, rows, "at")
    before = table.files()
    stamps = {p: sorted((f, os.stat(f"{d}/{f}").st_mtime_ns) for f in os.listdir(d)) for p, d in before.items()}
    one = spark.createDataFrame([(5, 2, "second"), (None, 1, "no key")], "k long, at int, v string")
    for _ in range(2):  # the second time is a replay
        got = upsert_latest(table, one, "at", version=1)
        assert {r.k: r.v for r in got.collect()} == {k: "first" for k in range(200)} | {5: "second", None: "no key"}
        assert got.count() == 201
    kept = {p for p, d in table.files().items() if before.get(p) == d}
    assert len(before) == 8 and len(kept) >= 6
    assert all(sorted((f, os.stat(f"{before[p]}/{f}").st_mtime_ns) for f in os.listdir(before[p])) == stamps[p] for p in kept)
    upsert_latest(table, one.limit(0), "at")
    assert table.read().count() == 201


def _in_folders(spark, data_dir, names):
    """A data folder whose tables are folders of several files each."""
    root = tempfile.mkdtemp(prefix="folders-")
    for name in names:
        spark.read.parquet(f"{data_dir}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_panel_refresh_reads_tables_that_are_folders(spark, sf0001):
    from ledgerlens.plans import streams

    tables = ["firm_statements", "eps_estimates", "aaer_cases", "aaer_reasons", "aaer_name_links"]
    got = streams.panel_stream_refresh(spark, _in_folders(spark, sf0001, tables))
    expected = streams.panel_stream_refresh(spark, sf0001)
    assert got.count() > 0
    _same_means(got, expected, inputs.PANEL_SHOWN, "eps_avg_ibes")


def test_current_statements_and_estimates_read_tables_that_are_folders(spark, sf0001):
    from ledgerlens.plans import streams

    folders = _in_folders(spark, sf0001, ["firm_statements", "eps_estimates"])
    got, expected = (streams.statements_stream_dedup(spark, d) for d in (folders, sf0001))
    assert got.count() > 0
    assert _rows(got, inputs.STATEMENT_SHOWN) == _rows(expected, inputs.STATEMENT_SHOWN)
    assert streams.late_estimates_audit(spark, folders).agg(F.sum("rows")).first()[0] == inputs.estimates(spark, sf0001).count()


def test_streams_read_tables_with_columns_in_folder_names(spark, sf0001):
    from ledgerlens.plans import streams

    root = _in_folders(spark, sf0001, ["aaer_cases", "aaer_reasons", "aaer_name_links"])
    inputs.statements(spark, sf0001).write.partitionBy("fyear").parquet(f"{root}/firm_statements.parquet")
    # A column that the table does not declare.
    inputs.estimates(spark, sf0001).withColumn("copy", F.col("value") > 1).write.partitionBy("copy").parquet(f"{root}/eps_estimates.parquet")
    got, expected = (streams.statements_stream_dedup(spark, d) for d in (root, sf0001))
    assert got.count() > 0
    assert _rows(got, inputs.STATEMENT_SHOWN) == _rows(expected, inputs.STATEMENT_SHOWN)
    panel, expected = (streams.panel_stream_refresh(spark, d) for d in (root, sf0001))
    _same_means(panel, expected, inputs.PANEL_SHOWN, "eps_avg_ibes")


def test_streams_of_empty_tables_give_empty_tables(spark, sf0001):
    from ledgerlens.plans import streams

    root = _in_folders(spark, sf0001, ["aaer_cases", "aaer_reasons", "aaer_name_links"])
    for name, rows in (("firm_statements", inputs.statements(spark, sf0001)), ("eps_estimates", inputs.estimates(spark, sf0001))):
        rows.limit(0).write.parquet(f"{root}/{name}.parquet")
    for job in (streams.statements_stream_dedup, streams.panel_stream_refresh):
        got, full = job(spark, root), job(spark, sf0001)
        assert got.count() == 0
        assert got.dtypes == full.dtypes
