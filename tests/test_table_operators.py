"""Small table operators."""

from __future__ import annotations

import math

from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from ledgerlens.functions.columns import normalize_names, select_by_type, select_known
from ledgerlens.operators.evaluate import mark_correct, multiclass_metrics
from ledgerlens.operators.tables import (
    column_totals,
    count_entities,
    decode_codes,
    filter_segment,
    magnitudes,
    take_rows,
    trim_sheet,
    union_tables,
    unpack_vector,
)


def test_selection_and_names(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "`Fyear` int, `SIC Code` string, sale double")
    assert select_known(df, ["fyear", "SALE", "missing"]).columns == ["Fyear", "sale"]
    assert select_by_type(df, "double").columns == ["sale"]
    assert normalize_names(df).columns == ["fyear", "sic_code", "sale"]


def test_segments_sheets_and_counts(spark):
    df = spark.createDataFrame(
        [("HEADER", None, 1), ("x", 7372, 12), ("y", 7372, 6), (None, 100, 12)], "name string, sic int, fyr int"
    )
    assert filter_segment(df, sic=7372, fyr=12).count() == 1
    assert trim_sheet(df, 2, F.col("name") == "HEADER").columns == ["name", "sic"]
    assert trim_sheet(df, 2, F.col("name") == "HEADER").count() == 3
    assert count_entities(df, "name").first().entities == 4
    t = column_totals(df, {"fyr": ["min", "max", "sum"]}).first()
    assert (t.min_fyr, t.max_fyr, t.sum_fyr) == (1, 12, 31)
    assert [r.fyr for r in take_rows(df, 2, ["fyr", "name"]).collect()] == [1, 6]
    assert union_tables(df, df).count() == 8


def test_vectors_codes_and_magnitudes(spark):
    df = spark.createDataFrame([(Vectors.dense([1.5, -2.0]), 0), (Vectors.dense([0.0, 3.0]), 5)], ["v", "k"])
    out = decode_codes(unpack_vector(df, "v", ["a", "b"]), "k", {0: "not misstated", 1: "misstated"}, "name")
    rows = magnitudes(out, ["b"]).orderBy("k").collect()
    assert [(r.a, r.b, r.name, r.b_abs) for r in rows] == [(1.5, -2.0, "not misstated", 2.0), (0.0, 3.0, None, 3.0)]


def test_multiclass_metrics(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (2.0, 1.0)], "label double, prediction double")
    assert mark_correct(df).where("correct").count() == 2
    m = multiclass_metrics(df).first()
    assert math.isclose(m.accuracy, 0.5)
    # class 0: p=1, r=.5; class 1: p=1/3, r=1; class 2: p=None (no predictions), r=0
    assert math.isclose(m.weighted_precision, (2 * 1.0 + 1 * (1 / 3)) / 4)
    assert math.isclose(m.weighted_recall, (2 * 0.5 + 1 * 1.0) / 4)
