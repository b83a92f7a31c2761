"""Readers and writers round-trip, and the plans keep work JVM-side and pushed down."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.ml.linalg import Vectors

from ledgerlens.plans import evaluation, integration, preparation, profiling, reports
from ledgerlens.sources import (
    read_csv,
    read_csv_positional,
    read_csv_strings,
    read_libsvm,
    read_parquet,
    write_csv,
    write_metrics,
    write_parquet,
)


def test_csv_round_trips(spark):
    out = tempfile.mkdtemp(prefix="io-")
    df = spark.createDataFrame([("0100", " padded ", 1.5), ("7372", None, None)], "code string, name string, x double")
    write_csv(df, f"{out}/with_header")
    back = read_csv(spark, f"{out}/with_header", schema=df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert read_csv_strings(spark, f"{out}/with_header").where("code = '0100'").count() == 1
    write_csv(df, f"{out}/no_header", header=False)
    pos = read_csv_positional(spark, f"{out}/no_header", ["code", "name", "x"])
    assert pos.columns == ["code", "name", "x"] and pos.count() == 2


def test_parquet_partitioned_and_metrics_folders(spark):
    out = tempfile.mkdtemp(prefix="io-")
    df = spark.createDataFrame([(2001, 1.0), (2002, 2.0), (None, 3.0)], "fyear int, v double")
    write_parquet(df, f"{out}/t", partition_by=["fyear"])
    assert sorted(r.v for r in read_parquet(spark, f"{out}/t").collect()) == [1.0, 2.0, 3.0]
    m = spark.createDataFrame([("forest", 0.8), ("logistic", 0.7)], "model_used string, accuracy double")
    write_metrics(m, f"{out}/m")
    assert sorted(d for d in os.listdir(f"{out}/m") if d.startswith("model_used=")) == [
        "model_used=forest", "model_used=logistic"]


def test_libsvm_round_trip(spark):
    out = tempfile.mkdtemp(prefix="io-")
    df = spark.createDataFrame(
        [(1.0, Vectors.sparse(4, [0, 2], [1.0, 2.0])), (0.0, Vectors.dense([0.0, 1.0, 0.0, 3.0]))],
        ["label", "features"],
    )
    df.write.format("libsvm").save(f"{out}/s")
    back = read_libsvm(spark, f"{out}/s", 4).orderBy("label").collect()
    assert [r.label for r in back] == [0.0, 1.0]
    assert back[1].features.toArray().tolist() == [1.0, 0.0, 2.0, 0.0]


PLANS = [
    integration.analyst_eps_consensus,
    integration.join_fanout_audit,
    integration.case_history_match,
    integration.latest_statement_per_firm,
    integration.eps_forecast_series,
    reports.industry_statement_counts,
    reports.repeat_case_distribution,
    reports.misstatement_reason_totals,
    profiling.statement_missing_profile,
    profiling.statement_column_summary,
    evaluation.roc_curve_points,
    evaluation.roc_auc,
    evaluation.confusion_metrics_by_industry,
    preparation.class_balance_weights,
    preparation.seeded_holdout_split,
    preparation.l1_row_normalization,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLANS, ids=[j.__name__ for j in PLANS])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = integration.analyst_eps_consensus(spark, sf001)
    df.collect()
    plan = _plan(df)
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "EqualTo(measure,EPS)" in scan
    schema = scan.split("ReadSchema: ")[1]
    assert set(schema.removeprefix("struct<").split(">")[0].replace(":", ",").split(",")[::2]) == {
        "oftic", "measure", "value", "fpedats"}
