"""The command-line entry point runs a job and saves its result."""

from __future__ import annotations

import os
import tempfile

from ledgerlens.__main__ import main


def test_cli_writes_a_report(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "years")
    main(["reports.enforcement_year_range", sf001, "--out", out, "--format", "csv"])
    rows = spark.read.option("header", True).csv(out).collect()
    assert len(rows) == 1 and int(rows[0].total_rows) > 0
