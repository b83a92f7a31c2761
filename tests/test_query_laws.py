"""Queries without reference SQL, checked against brute force or their stated laws."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.functions.columns import double_columns
from ledgerlens.operators.features import item_array
from ledgerlens.plans import inputs, modelling, profiling, segments


def test_approx_quartiles_within_rank_error(spark, sf001):
    out = {r.column_name: r for r in profiling.approx_item_quartiles(spark, sf001).collect()}
    s = inputs.statements(spark, sf001)
    cols = double_columns(s)
    pdf = s.select(*cols).toPandas().astype(float)
    assert set(out) == set(cols)
    for c in cols:
        v = np.sort(pdf[c].dropna().to_numpy())
        n = len(v)
        r = out[c]
        assert r.n == n
        if n == 0:
            assert r.q1 is None and r.median is None and r.q3 is None
            continue
        assert r.q1 <= r.median <= r.q3
        for p, got in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            lo, hi = math.floor(p * n - 0.01 * n), math.ceil(p * n + 0.01 * n)
            ranks = np.nonzero(v == got)[0] + 1
            assert len(ranks) and ranks.max() >= lo and ranks.min() <= hi, (c, p)


def test_approx_entity_counts_within_five_percent(spark, sf001):
    out = {r.measure: r for r in profiling.approx_entity_counts(spark, sf001).collect()}
    pdf = inputs.estimates(spark, sf001).select("measure", "oftic", "analys").toPandas()
    for m, g in pdf.groupby("measure", dropna=False):
        r = out[m]
        assert r.rows == len(g)
        for got, exact in ((r.tickers, g.oftic.dropna().nunique()), (r.analysts, g.analys.dropna().nunique())):
            if exact < 100:
                assert got == exact
            else:
                assert abs(got - exact) <= 0.05 * exact


def test_cluster_silhouette_matches_numpy(spark, sf001):
    got = segments.cluster_silhouette(spark, sf001).first()
    rows = inputs.panel(spark, sf001).where("sic = 7372").select(
        item_array(segments.SILHOUETTE_ITEMS).alias("v"), "label").collect()
    x = np.array([r.v for r in rows])
    s_ = np.abs(x).sum(axis=1, keepdims=True)
    x = np.divide(x, s_, out=np.zeros_like(x), where=s_ != 0)
    lab = np.array([r.label for r in rows])
    assert got.rows == len(rows)
    if len(set(lab)) < 2:
        assert got.silhouette is None
        return
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = d[i, ~own].mean()
        m = max(a, b)
        s.append(0.0 if m == 0 else (b - a) / m)
    assert math.isclose(got.silhouette, float(np.mean(s)), rel_tol=1e-9, abs_tol=1e-12)


def test_classifier_comparison_counts_cover_the_test_rows(spark, sf001):
    out = modelling.classifier_comparison(spark, sf001).collect()
    assert sorted(r.model_used for r in out) == sorted([
        "random forest", "logistic regression", "logistic regression with best threshold",
        "logistic_with_validation", "rf_with_validation"])
    test_rows = len(modelling.random_forest_holdout(spark, sf001).collect())
    assert all(r.tp + r.fp + r.fn + r.tn == test_rows for r in out)


def test_forest_tuning_marks_the_best_candidate(spark, sf001):
    rows = modelling.forest_grid_tuning(spark, sf001).collect()
    assert len(rows) == 24
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1
    key = lambda r: (r.validation_auc if r.validation_auc is not None else -1.0, -r.num_trees, -r.max_depth)
    assert key(chosen[0]) == max(key(r) for r in rows)


def test_scoring_covers_every_panel_row(spark, sf001):
    scores = modelling.misstatement_scoring(spark, sf001)
    panel_rows = inputs.panel(spark, sf001).count()
    assert scores.count() == panel_rows
    assert scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_industry_models_count_their_test_rows(spark, sf001):
    from ledgerlens.operators.sampling import split_by_key

    rows = inputs.statements(spark, sf001).where("sic = 7372")
    test_rows = split_by_key(rows, "gvkey", 0.3, 12345).where("split = 'test'").count()
    for job in (segments.industry_weighted_logistic, segments.industry_pca_weighted_logistic):
        r = job(spark, sf001).first()
        assert r.tp + r.fp + r.fn + r.tn == test_rows
