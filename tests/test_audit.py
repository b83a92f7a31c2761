"""Laws of the classifier reports, and screens against plain arithmetic."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.columns import double_columns
from ledgerlens.operators.features import feature_columns, item_array
from ledgerlens.plans import audit, inputs, integration, modelling, screens, segments


@pytest.fixture
def partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_the_forest_does_not_depend_on_partitions(spark, sf001, partitions):
    scores = []
    for n in (8, 31):
        partitions(n)
        scores.append(sorted(map(tuple, modelling.random_forest_holdout(spark, sf001).collect()), key=str))
    assert scores[0] == scores[1]


def test_every_firm_is_ranked_with_its_score(spark, sf001):
    firms = audit.firm_risk_ranking(spark, sf001).orderBy("rank").collect()
    latest = {r.gvkey: r for r in integration.latest_statement_per_firm(spark, sf001).collect()}
    assert [r["rank"] for r in firms] == list(range(1, len(latest) + 1)) and {r.gvkey for r in firms} == latest.keys()
    assert [(-r.probability, r.gvkey) for r in firms] == sorted((-r.probability, r.gvkey) for r in firms)
    scores = defaultdict(set)
    for r in modelling.misstatement_scoring(spark, sf001).collect():
        scores[r.gvkey, r.fyear, r.loaded_at].add((r.probability, r.label))
    assert all((r.probability, r.label) in scores[r.gvkey, r.fyear, latest[r.gvkey].loaded_at] for r in firms)
    assert all(r.correct == (r.prediction == r.label) and r.prediction == float(r.probability > 0.5) for r in firms)


def test_both_sides_agree_with_the_holdout_jobs(spark, sf001):
    rows = {(r.model_used, r.side): r for r in audit.train_test_accuracy(spark, sf001).collect()}
    assert len(rows) == 4
    for name, job in (("random forest", modelling.random_forest_holdout), ("logistic regression", modelling.logistic_holdout)):
        held_out = job(spark, sf001).collect()
        assert rows[name, "test"].rows == len(held_out)
        assert rows[name, "test"].correct == sum(r.prediction == r.label for r in held_out)
        pairs = [(p.probability > q.probability) + (p.probability == q.probability) / 2 for p in held_out if p.label for q in held_out if not q.label]
        assert math.isclose(rows[name, "test"].auc, sum(pairs) / len(pairs))
        assert rows[name, "train"].auc > 0.5


def test_contributions_add_up_to_the_odds(spark, sf001):
    firms = defaultdict(list)
    for r in audit.statement_risk_explanation(spark, sf001).collect():
        firms[r.gvkey].append(r)
    constants = []
    for some in firms.values():
        some.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in some] == [1, 2, 3, 4, 5]
        assert all(a.contribution >= b.contribution for a, b in zip(some, some[1:]))
        p = some[0].probability
        if 1e-9 < p < 1 - 1e-9:
            constants.append(math.log(p / (1 - p)) - sum(r.contribution for r in some) - some[0].other_items)
    assert len(constants) > 5 and max(constants) - min(constants) < 1e-4


def test_later_knowledge_changes_no_earlier_score(spark, sf001, tmp_path):
    import shutil

    for t in ("eps_estimates", "aaer_name_links", "aaer_reasons"):
        shutil.copy(f"{sf001}/{t}.parquet", tmp_path)
    cut = datetime(2010, 1, 1)
    s, c = inputs.statements(spark, sf001), inputs.cases(spark, sf001)
    s.where((F.col("loaded_at") < cut) | (F.col("fyear") == 2010)).write.parquet(f"{tmp_path}/firm_statements.parquet")
    c.where(F.col("release_date") < cut.date()).write.parquet(f"{tmp_path}/aaer_cases.parquet")
    of_year = lambda d: {(r.gvkey, r.datafmt, r.loaded_at): (r.train_rows, r.train_misstated, r.probability)
                         for r in audit.walk_forward_scores(spark, d).where("fyear = 2010").collect()}
    whole, known = of_year(sf001), of_year(str(tmp_path))
    assert whole.keys() == known.keys() and whole
    for k, (rows, misstated, p) in whole.items():
        assert known[k][:2] == (rows, misstated)
        assert p is known[k][2] is None or 0 <= p <= 1 and math.isclose(p, known[k][2], rel_tol=1e-3, abs_tol=1e-6)


def test_industry_outliers_match_numpy(spark, sf001, monkeypatch):
    monkeypatch.setattr(screens, "LEAST_INDUSTRY_ROWS", 5)
    panel = inputs.panel(spark, sf001)
    items = feature_columns(panel)
    rows = panel.select(*inputs.ROW_ID, "sic", item_array(items).alias("v")).collect()
    industries, expected = defaultdict(list), defaultdict(list)
    for r in rows:
        industries[r.sic].append(r)
    for some in industries.values():
        v = np.array([r.v for r in some])
        v = v / np.maximum(np.abs(v).sum(axis=1, keepdims=True), 1e-300)
        off = np.abs(v - v.mean(axis=0))
        d = np.sqrt((off**2).sum(axis=1))
        for r, x, o in zip(some, d, off):
            expected[r.gvkey, r.fyear, r.datafmt, r.loaded_at].append((x, len(d) >= 5 and x > d.mean() + 3 * d.std() + 1e-12, o))
    got = screens.industry_outlier_screen(spark, sf001).collect()
    assert len(got) == len(rows)
    for r in got:
        assert any(abs(r.distance - x) < 2e-6 and r.outlier == out and o[items.index(r.top_item)] >= o.max() - 1e-9
                   for x, out, o in expected[r.gvkey, r.fyear, r.datafmt, r.loaded_at])


def test_clusters_are_explained_and_mapped(spark, sf001):
    clusters = segments.kmeans_statement_clusters(spark, sf001).collect()
    mapped = segments.software_cluster_map(spark, sf001)
    places = segments.pca_projection(spark, sf001)
    assert len(clusters) == mapped.count() == places.count()
    key = inputs.ROW_ID
    close = mapped.select(*key, "pc1").join(places.select(*key, F.col("pc1").alias("other")), [*key]).where("abs(pc1 - other) > 1e-6 * (1 + abs(pc1))")
    assert close.isEmpty()
    profile = defaultdict(dict)
    for r in segments.cluster_item_profile(spark, sf001).collect():
        profile[r.cluster][r.item] = r
    assert {k: next(iter(v.values())).statements for k, v in profile.items()} == {k: sum(r.cluster == k for r in clusters) for k in (0, 1)}
    for item, r in profile[0].items():
        s = profile[1][item]
        assert math.isclose((r.mean_share * r.statements + s.mean_share * s.statements) / len(clusters), r.overall_share, abs_tol=1e-12)
    assert all(sum(abs(r.mean_share) for r in v.values()) <= 1 + 1e-9 for v in profile.values())


def test_rejected_rows_are_quarantined_with_a_reason(spark, odd_dir, monkeypatch):
    from ledgerlens.plans import ingest

    written = {}
    keep = ingest.write_parquet
    monkeypatch.setattr(ingest, "write_parquet", lambda df, path, **k: written.setdefault(path.split("/")[-1], keep(df, path, **k)))
    for job, table in ((ingest.estimates_ingest, inputs.estimates), (ingest.statements_ingest, inputs.statements)):
        written.clear()
        valid = job(spark, odd_dir)
        rejected = spark.read.parquet(written["quarantine"])
        assert valid.count() + rejected.count() == table(spark, odd_dir).count()
        reason = next(c for c in rejected.columns if c not in table(spark, odd_dir).columns)
        assert rejected.where(F.col(reason).isNull()).isEmpty()


def test_doubles_are_the_items(spark, sf001):
    assert len(double_columns(inputs.statements(spark, sf001), ["rea"])) == len(feature_columns(inputs.panel(spark, sf001)))
