"""Text files give back exactly what was written, and a session needs no settings."""

from __future__ import annotations

import os
import random
import subprocess
import sys
from datetime import date, datetime

import pytest

from ledgerlens.plans import inputs
from ledgerlens.plans.deliveries import enforcement_delivery, estimates_delivery
from ledgerlens.plans.screens import yearly_totals
from ledgerlens.sources import read_csv_exactly, read_parquet, write_csv_exactly, write_parquet

SCHEMA = "a string, n int, b string, x double, d date, t timestamp"


def _same(df, expected):
    assert sorted(map(repr, map(tuple, df.collect()))) == sorted(map(repr, map(tuple, expected)))


@pytest.mark.parametrize("header", [True, False])
@pytest.mark.parametrize("breaks", [True, False])
def test_csv_keeps_every_character(spark, tmp_path, header, breaks):
    # Texts made up to upset a CSV reader.
    parts = ['"', ",", "'", "\\", " ", "NULL", "é", "”", "#", "0", "\t", *(["\n", "\r", "\r\n"] if breaks else [])]
    rng = random.Random(6)
    text = lambda: rng.choice([None, "", "".join(rng.choices(parts, k=rng.randint(1, 6)))])
    rows = [(text(), rng.choice([None, 7]), text(), rng.choice([None, float("nan"), 0.1, -1e300, float("inf")]), rng.choice([None, date(1999, 12, 31)]),
             rng.choice([None, datetime(2001, 2, 3, 4, 5, 6, 789)])) for _ in range(500)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    path = write_csv_exactly(df, str(tmp_path / "csv"), header)
    _same(read_csv_exactly(spark, path, df.schema, header), rows)


def test_csv_columns_are_found_by_name(spark, tmp_path):
    df = spark.createDataFrame([("007", 1, "x"), (None, 2, "")], "code string, n int, more string")
    path = write_csv_exactly(df.select("more", "n", "code"), str(tmp_path / "csv"))
    _same(read_csv_exactly(spark, path, df.select("code", "n").schema), [("007", 1), (None, 2)])
    with pytest.raises(ValueError, match="other"):
        read_csv_exactly(spark, path, spark.createDataFrame([], "code string, other int").schema).collect()
    with pytest.raises(Exception, match="(?i)malformed|parse|cast"):
        read_csv_exactly(spark, path, spark.createDataFrame([], "more int").schema).collect()


def test_deliveries_equal_their_tables(spark, odd_dir, tmp_path):
    enforcement, estimates = inputs.enforcement(spark, odd_dir), inputs.estimates(spark, odd_dir)
    shuffled = enforcement.select(*reversed(enforcement.columns))
    got = enforcement_delivery(spark, write_csv_exactly(shuffled, str(tmp_path / "enforcement")))
    assert got.dtypes == enforcement.dtypes
    _same(got, enforcement.collect())
    got = estimates_delivery(spark, write_csv_exactly(estimates, str(tmp_path / "estimates"), header=False))
    assert got.dtypes == estimates.dtypes and got.exceptAll(estimates).isEmpty() and got.count() == estimates.count()


def test_one_fiscal_year_reads_one_folder(spark, sf001, tmp_path):
    panel = inputs.panel(spark, sf001)
    path = write_parquet(panel, str(tmp_path / "panel"), partition_by=["fyear"])
    back = read_parquet(spark, path, panel.schema).select(*panel.columns)
    assert back.dtypes == panel.dtypes
    year = back.where("fyear = 2005")
    assert {f.split("/")[-2] for f in year.inputFiles()} >= {"fyear=2005"}
    plan = year._jdf.queryExecution().executedPlan()
    assert "PartitionFilters: [isnotnull(fyear" in plan.toString()
    year.count()
    assert year.selectExpr("input_file_name() f").distinct().where("f not like '%fyear=2005%'").isEmpty()
    assert year.drop("eps_avg_ibes").exceptAll(panel.where("fyear = 2005").drop("eps_avg_ibes")).isEmpty()
    assert yearly_totals(back).where("fyear is null").count() == 1


def test_a_local_session_needs_no_settings(tmp_path, sf001):
    code = f"""
from ledgerlens.session import local_session
from ledgerlens.plans import integration
print(integration.enforcement_merge(local_session(2, 2), {sf001!r}).count(), "rows")
"""
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, cwd=tmp_path)
    assert "rows" in done.stdout, done.stderr[-2000:]
