"""Name matching and firm-year changes on small rows with known answers."""

from __future__ import annotations

import random
import re

from ledgerlens.operators.similar_names import similar_names
from ledgerlens.plans import changes
from ledgerlens.sources.schemas import FIRM_STATEMENTS, STATEMENT_ITEMS, STATEMENT_KEY


def _names(spark, names):
    return spark.createDataFrame([(n,) for n in names], "name string").repartition(3)


def test_no_pair_of_similar_names_is_missed(spark):
    rng = random.Random(5)
    words = ["INC", "CORP", "Co", "the", "ÉCLAIR", "3m", *("w" + c for c in "abcdefghijklmnop")]

    def name():
        some = rng.choices(words, weights=[60, 40, 30, 20] + [2] * (len(words) - 4), k=rng.randint(1, 11))
        return rng.choice([" ", ", ", "-", "/"]).join(w.upper() if rng.random() < 0.5 else w for w in some)

    left, right = ([name() for _ in range(n)] + ["", "...", None] for n in (120, 400))
    sets = {n: {w.upper() for w in re.findall(r"[^\W_]+", n)} for n in {*left, *right} if n is not None}
    got = {r.name: r for r in similar_names(_names(spark, left + left[:9]), _names(spark, right + right)).collect()}
    assert got.keys() == {n for n in left if n is not None}
    for n, r in got.items():
        a = sets[n]
        alike = [(-len(a & sets[m]) / len(a | sets[m]), m) for m in {*right} - {None} if 10 * len(a & sets[m]) >= 7 * len(a | sets[m]) > 0]
        assert r.candidates == len(alike)
        assert (r.match, r.similarity) == ((min(alike)[1], -min(alike)[0]) if alike else (None, None))
    plan = similar_names(_names(spark, left), _names(spark, right))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def _statements(spark, folder, rows):
    """A table of statements with only the given columns filled."""
    base = dict.fromkeys(FIRM_STATEMENTS.names)
    spark.createDataFrame([tuple((base | r).values()) for r in rows], FIRM_STATEMENTS).write.parquet(f"{folder}/firm_statements.parquet")
    return folder


def test_gaps_between_years_are_not_bridged(spark, tmp_path):
    from datetime import datetime

    year = lambda y, at, ib, loaded=2000, fmt="STD": {
        "gvkey": 1, "fyear": y, "datafmt": fmt, "at": at, "ib": ib, "oancf": 1.0, "rect": at / 10, "sale": at, "loaded_at": datetime(loaded, 1, 1)}
    rows = [year(2000, 10.0, 2.0), year(2001, 30.0, 4.0), year(2001, 30.0, 4.0), year(2001, 99.0, 9.0, 1999), year(2002, float("nan"), 3.0),
            year(2004, 50.0, 5.0), year(2005, -50.0, 5.0), year(2001, 77.0, 7.0, 2005, "SUMM_STD"), year(None, 1.0, 1.0)]
    got = {r.fyear: r for r in changes.accrual_change_features(spark, _statements(spark, str(tmp_path), rows)).collect()}
    assert got.keys() == {2000, 2001, 2002, 2004, 2005}
    assert got[2001].accruals == (4.0 - 1.0) / 20.0 and got[2001].receivables_change == 2.0 / 20.0
    assert all(got[y].accruals is None for y in (2000, 2002, 2004, 2005))  # no year before, a missing value, a gap, a mean of 0
    assert all(got[y].return_change is None for y in got)


def test_first_values_replaced_by_current_ones_give_the_current_row(spark, sf001):
    rows = {}
    for r in spark.read.parquet(f"{sf001}/firm_statements.parquet").collect():
        rows.setdefault(tuple(r[k] for k in STATEMENT_KEY), []).append(r)
    changed = {}
    for r in changes.restatement_revisions(spark, sf001).collect():
        changed.setdefault(tuple(r[k] for k in STATEMENT_KEY), {})[r["item"]] = r.current_value
    clean = lambda v: None if v is None or v != v else v
    for key, some in rows.items():
        first, last = min(some, key=lambda r: r.loaded_at), max(some, key=lambda r: r.loaded_at)
        assert {c: clean(first[c]) for c in STATEMENT_ITEMS} | changed.get(key, {}) == {c: clean(last[c]) for c in STATEMENT_ITEMS}
    assert changed


def test_only_forecasts_before_the_period_end_count(spark, sf001, tmp_path):
    import shutil

    for t in ("firm_statements", "aaer_cases", "aaer_name_links", "aaer_reasons"):
        shutil.copy(f"{sf001}/{t}.parquet", tmp_path)
    e = spark.read.parquet(f"{sf001}/eps_estimates.parquet")
    late = e.where("measure = 'EPS'").selectExpr("* except (anndats, value)", "fpedats + 1 anndats", "1e6 value").select(*e.columns)
    e.unionByName(e).unionByName(late).write.parquet(f"{tmp_path}/eps_estimates.parquet")
    kept = ["gvkey", "datadate", "analysts", "analysts_met"]
    plain, more = (sorted(map(tuple, changes.year_end_eps_expectation(spark, d).select(*kept).collect()), key=str) for d in (sf001, str(tmp_path)))
    assert plain == more and sum(r[2] for r in plain) > 0
