"""Exact quantiles and sampling cuts on tables large enough for their sketches."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.operators.profile import SKETCH_ACCURACY, describe_columns


def test_quartiles_of_many_values_are_exact(spark):
    n = 7 * SKETCH_ACCURACY
    spread = (F.xxhash64("id") % 1_000_003).cast("double")
    df = spark.range(n).select(
        spread.alias("distinct"), F.when(F.col("id") % 3 == 0, 0.0).otherwise(spread).alias("a_third_0"),
        F.when(F.col("id") < 5, spread).alias("few"), F.when(F.col("id") % 2 == 0, float("nan")).otherwise(F.col("id") % 7).alias("ties"))
    got = {r.column_name: r for r in describe_columns(df).collect()}
    expected = df.replace(float("nan"), None).toPandas().describe()
    for c in df.columns:
        r, e = got[c], expected[c]
        assert (r["count"], r.min, r.q1, r.median, r.q3, r.max) == (e["count"], e["min"], e["25%"], e["50%"], e["75%"], e["max"])
        assert abs(r.stddev - e["std"]) < 1e-9 * e["std"]
