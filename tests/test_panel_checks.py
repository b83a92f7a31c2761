"""The panel's join checks, samples that ignore file layout, and rates of large classes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.evaluate import area_under_roc
from ledgerlens.operators.integrate import analyst_consensus, build_panel, enforcement_keys
from ledgerlens.operators.sampling import balanced_sample
from ledgerlens.plans import inputs
from ledgerlens.plans.integration import check_panel_joins


def test_repeated_keys_on_either_right_side_are_refused(spark, sf001):
    statements = inputs.statements(spark, sf001)
    keys, consensus = enforcement_keys(inputs.enforcement(spark, sf001)), analyst_consensus(inputs.estimates(spark, sf001))
    check_panel_joins(statements, keys, consensus)
    for right in ((keys.unionByName(keys), consensus), (keys, consensus.unionByName(consensus))):
        with pytest.raises(ValueError):
            check_panel_joins(statements, *right)


def test_sample_does_not_depend_on_how_estimates_lie_in_files(spark, sf001):
    statements, enforcement, e = inputs.statements(spark, sf001), inputs.enforcement(spark, sf001), inputs.estimates(spark, sf001)
    samples = []
    for estimates in (e, e.repartition(7, F.col("value")), e.orderBy(F.col("value").desc())):
        panel = build_panel(statements, enforcement, estimates)
        rows = balanced_sample(panel, "label", 12345, inputs.delivered(panel)).select(*inputs.ROW_ID, "label").collect()
        samples.append(sorted(map(tuple, rows), key=str))
    assert samples[0] == samples[1] == samples[2]


def test_area_under_roc_of_a_perfect_score(spark):
    scored = spark.createDataFrame([(0.9, 1.0), (0.8, 1.0), (0.1, 0.0)], "score double, label double")
    assert area_under_roc(scored).first().auc == 1.0
