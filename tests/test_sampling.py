"""Properties of the seeded sampling, splitting and running-sum operators."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from ledgerlens.operators.sampling import balanced_sample, smallest_by_hash, split_by_key
from ledgerlens.plans import inputs, preparation


def test_balanced_sample_keeps_positives_and_as_many_negatives(spark, sf001):
    panel = inputs.panel(spark, sf001)
    out = preparation.balanced_training_sample(spark, sf001)
    p = panel.where("label = 1.0").count()
    q = panel.where("label = 0.0").count()
    got = Counter(r["label"] for r in out.collect())
    assert got[1.0] == p
    assert got[0.0] == min(p, q)


def test_balanced_sample_ignores_partitioning(spark, sf001):
    panel = inputs.panel(spark, sf001).select(*inputs.ROW_ID, "label")
    a = sorted(map(tuple, balanced_sample(panel, "label", 12345).collect()), key=str)
    b = sorted(map(tuple, balanced_sample(panel.repartition(5), "label", 12345).collect()), key=str)
    assert a == b


def test_fewer_negatives_than_positives_keeps_every_row(spark):
    rows = [(i, 1.0) for i in range(5)] + [(10, 0.0), (11, 0.0), (11, 0.0)]
    df = spark.createDataFrame(rows, "k long, label double")
    out = balanced_sample(df, "label", 7)
    assert sorted(map(tuple, out.collect())) == sorted(rows)


def test_smallest_by_hash_takes_exact_count_with_repeated_rows(spark):
    rows = [(1,)] * 50 + [(2,)] * 3 + [(i,) for i in range(3, 40)]
    df = spark.createDataFrame(rows, "k long").repartition(4)
    for n in (0, 1, 10, 52, 60, 200):
        assert smallest_by_hash(df, n, 3).count() == min(n, len(rows))


def test_split_by_firm_is_disjoint_and_stable(spark, sf001):
    s = preparation.seeded_holdout_split(spark, sf001)
    sides = s.groupBy("gvkey").agg(F.countDistinct("split").alias("n")).where("n > 1").count()
    assert sides == 0
    again = split_by_key(inputs.panel(spark, sf001).repartition(3).select(*inputs.ROW_ID, "label"), "gvkey", 0.3, 12345)
    assert sorted(map(tuple, s.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
