"""Properties of the trained models and their reports."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from ledgerlens.operators.evaluate import area_under_roc, silhouette
from ledgerlens.operators.features import item_array
from ledgerlens.operators.models import fit_forest, training_layout
from ledgerlens.plans import inputs, modelling, segments


def test_forest_holdout_scores_test_firms(spark, sf001):
    out = modelling.random_forest_holdout(spark, sf001)
    rows = out.collect()
    split = inputs.panel(spark, sf001).select("gvkey").distinct()
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    assert all(r.prediction == (1.0 if r.probability > 0.5 else 0.0) for r in rows)
    test_firms = {r.gvkey for r in rows}
    assert test_firms <= {r.gvkey for r in split.collect()}
    auc = area_under_roc(out.select("label", F.col("probability").alias("score"))).first().auc
    assert auc is None or auc > 0.5


def test_logistic_reports(spark, sf001):
    top = modelling.logistic_top_coefficients(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    assert len({r.feature for r in top}) == 5
    assert all(math.isclose(r.abs_coefficient, abs(r.coefficient)) for r in top)
    assert all(a.abs_coefficient >= b.abs_coefficient for a, b in zip(top, top[1:]))
    hist = modelling.logistic_objective_history(spark, sf001).orderBy("iteration").collect()
    assert [r.iteration for r in hist] == list(range(len(hist)))
    assert 0 < len(hist) <= 101
    assert hist[-1].objective <= hist[0].objective
    assert all(math.isfinite(r.objective) and r.objective >= 0 for r in hist)


def test_logistic_tuning_chooses_best_auc(spark, sf001):
    rows = modelling.logistic_grid_tuning(spark, sf001).collect()
    assert sorted(r.reg_param for r in rows) == sorted(modelling.LOGISTIC_GRID)
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1
    best = max((r.validation_auc or -1.0, r.reg_param) for r in rows)
    assert (chosen[0].validation_auc or -1.0, chosen[0].reg_param) == best
    assert chosen[0].threshold in modelling.THRESHOLD_GRID
    assert all(r.threshold is None for r in rows if not r.chosen)


def test_pca_components_are_orthonormal_and_match_numpy(spark, sf001):
    loadings = segments.pca_loadings(spark, sf001).collect()
    comps = {}
    for r in loadings:
        comps.setdefault(r.component, {})[r.feature] = r.loading
    m = np.array([[comps[c][f] for f in segments.PCA_ITEMS] for c in (1, 2)])
    assert np.allclose(m @ m.T, np.eye(2), atol=1e-9)
    rows = inputs.panel(spark, sf001).where("sic = 7372").select(item_array(segments.PCA_ITEMS).alias("v")).collect()
    x = np.array([r.v for r in rows])
    w, v = np.linalg.eigh(np.cov(x, rowvar=False))
    for j, c in enumerate((1, 2)):
        ref = v[:, np.argsort(w)[::-1][j]]
        ref = ref if ref[np.argmax(np.abs(ref))] > 0 else -ref
        assert np.allclose(m[j], ref, atol=1e-6)
    shares = [r.variance_share for r in segments.pca_variance_explained(spark, sf001).orderBy("component").collect()]
    assert math.isclose(sum(shares), 1.0, rel_tol=1e-9)
    assert all(a >= b - 1e-12 for a, b in zip(shares, shares[1:]))


def test_kmeans_rows_are_nearest_their_own_centre(spark, sf001):
    rows = segments._clustered(inputs.panel(spark, sf001).where("sic = 7372")).select("norm", "cluster").collect()
    x = np.array([r.norm for r in rows])
    c = np.array([r.cluster for r in rows])
    assert set(c) == {0, 1}
    centres = {k: x[c == k].mean(axis=0) for k in (0, 1)}
    for xi, ci in zip(x, c):
        own = ((xi - centres[ci]) ** 2).sum()
        other = ((xi - centres[1 - ci]) ** 2).sum()
        assert own <= other + 1e-12


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(40, 3))
    lab = (pts[:, 0] > 0).astype(int)
    lab[0] = 2  # a cluster of one row scores 0
    df = spark.createDataFrame([(p.tolist(), int(k)) for p, k in zip(pts, lab)], "v array<double>, k int")
    got = silhouette(df, "v", "k").first().silhouette
    d = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(pts)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == k].mean() for k in set(lab) if k != lab[i])
        s.append((b - a) / max(a, b))
    assert math.isclose(got, float(np.mean(s)), rel_tol=1e-9)


def test_ols_matches_least_squares(spark, sf001):
    coefs = {r.term: r.coefficient for r in segments.regression_coefficients(spark, sf001).collect()}
    rows = segments._regression_rows(spark, sf001).select("rea", *segments.REGRESSION_ITEMS).collect()
    y = np.array([r.rea for r in rows])
    x = np.column_stack([np.ones(len(rows))] + [[r[c] for r in rows] for c in segments.REGRESSION_ITEMS])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    fitted = x @ np.array([coefs["intercept"]] + [coefs[c] for c in segments.REGRESSION_ITEMS])
    assert np.allclose(fitted, x @ beta, rtol=1e-6, atol=1e-6 * max(1.0, float(np.abs(y).max())))
    res = segments.regression_residuals(spark, sf001).agg(F.sum("residual").alias("s"), F.count("*").alias("n")).first()
    assert res.n == len(rows)
    assert abs(res.s) <= 1e-6 * max(1.0, float(np.abs(y).sum()))
    m = segments.regression_fit_metrics(spark, sf001).first()
    assert m.rows == len(rows) and m.rmse >= 0 and m.r2 <= 1


def test_neural_and_regression_counts(spark, sf001):
    mlp = segments.restatement_mlp_classifier(spark, sf001).first()
    assert mlp.tp + mlp.fp + mlp.fn + mlp.tn > 0
    emb = segments.embedding_mlp_classifier(spark, sf001).first()
    assert emb.train_rows + emb.test_rows == spark.read.parquet(f"{sf001}/embeddings.parquet").count()
    reg = segments.restatement_amount_regression(spark, sf001).first()
    assert 0 <= reg.iterations <= 10 and reg.features > 0 and reg.rmse >= 0 and (reg.r2 is None or reg.r2 <= 1)


def test_balancing_before_the_split_balances_the_test_side(spark, sf001):
    panel = inputs.written_panel(spark, sf001)
    h = modelling.holdout(panel, balance="before_split")
    try:
        counts = {r.label: r["count"] for r in h.test.groupBy("label").count().collect()}
        total = {r.label: r["count"] for r in panel.groupBy("label").count().collect()}
        assert sum(counts.values()) <= 2 * total[1.0]
    finally:
        h.release()


def test_silhouette_of_many_clusters_matches_brute_force(spark):
    rows = [([float(7 * i % 11), float(5 * i % 13)], i % 12) for i in range(72)]
    got = silhouette(spark.createDataFrame(rows, "v array<double>, k int"), "v", "k").first().silhouette
    total = 0.0
    for v, k in rows:
        sums = [sum((v[0] - w[0]) ** 2 + (v[1] - w[1]) ** 2 for w, j in rows if j == c) for c in range(12)]
        a, b = sums[k] / 5, min(s / 6 for c, s in enumerate(sums) if c != k)
        total += (b - a) / max(a, b)
    assert math.isclose(got, total / len(rows), rel_tol=1e-9)


def test_clustered_rows_are_not_moved(spark, sf001):
    rows = inputs.statements(spark, sf001).where(F.col("sic") == segments.SOFTWARE_SIC)
    clustered = segments._clustered(rows)
    assert "Exchange" not in clustered._jdf.queryExecution().executedPlan().toString()
    assert clustered.count() == rows.count() > 0
    assert {r.cluster for r in clustered.select("cluster").distinct().collect()} == {0, 1}


def test_mapped_clusters_are_not_moved(spark, sf001):
    rows = inputs.statements(spark, sf001).where(F.col("sic") == segments.SOFTWARE_SIC)
    mapped = segments._projected(segments._clustered(rows))
    assert "Exchange" not in mapped._jdf.queryExecution().executedPlan().toString()
    assert mapped.where("pc1 is null or pc2 is null or cluster is null").count() == 0


def test_no_task_holds_a_large_share_of_a_training_set(spark):
    rows = spark.range(60_000).select(array_to_vector(F.array(F.col("id").cast("double"))).alias("features"))
    laid = training_layout(rows)
    try:
        sizes = [r["count"] for r in laid.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        laid.unpersist()
    assert sum(sizes) == 60_000
    assert max(sizes) < 25_000


def test_forests_keep_the_node_of_each_row_and_their_trees(spark):
    x = F.array(*[F.rand(i) for i in range(4)])
    rows = spark.range(400).select(array_to_vector(x).alias("features"), (F.rand(1) > 0.5).cast("double").alias("label")).persist()
    plain = RandomForestClassifier(numTrees=5, maxDepth=8, seed=42).fit(rows)
    kept = fit_forest(rows, 5, 8, 42)
    trees = [m.toDebugString.split("\n", 1)[1] for m in (kept, plain)]
    rows.unpersist()
    assert kept.getCacheNodeIds()
    assert trees[0] == trees[1]


def test_forest_tuning_starts_the_largest_forests_first(monkeypatch):
    started = []

    def measured(fit, candidates, train, valid):
        started.extend(candidates)
        return [(c, 0.5) for c in candidates]

    monkeypatch.setattr(modelling, "validation_split", lambda train: (train, train))
    monkeypatch.setattr(modelling, "fit_candidates", measured)
    table, best = modelling.tune_forest(None)
    assert started[0] == (200, 20) and started[-1] == (50, 4)
    assert [c for c, _ in table] == [(n, d) for n in modelling.FOREST_TREES_GRID for d in modelling.FOREST_DEPTH_GRID]
    assert best == (50, 4)
