"""Hand-built inputs for the edge cases of joins, labels, profiles and metrics.

Company names, tickers and amounts below are made up for the tests."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerlens.functions.dates import period_month_day, period_year
from ledgerlens.functions.scores import receivables_ratio_score
from ledgerlens.operators.evaluate import (
    apply_threshold,
    area_under_roc,
    best_threshold,
    class_metrics,
    confusion_metrics,
    f1_by_threshold,
)
from ledgerlens.operators.features import fill_zero, impute_mean, l1_normalize, one_hot
from ledgerlens.operators.integrate import analyst_consensus, attach_enforcement, merge_enforcement
from ledgerlens.operators.profile import missing_profile, sparse_column_decision
from ledgerlens.operators.reports import industry_report, reason_totals
from ledgerlens.sources.schemas import AAER_CASES, AAER_NAME_LINKS, AAER_REASONS, REASON_FLAGS, REASON_INDICATORS


def _statements(spark, rows):
    return spark.createDataFrame(rows, "conm string, tic string, fyear int, sic int, cogs double")


def test_repeated_enforcement_rows_label_once(spark):
    s = _statements(spark, [("ACME CORP", "ACM", 2001, 7372, 1.0), ("ACME CORP", "ACM", 2002, 7372, 2.0),
                            (None, "NUL", 2001, 7372, 3.0)])
    enf = spark.createDataFrame(
        [("ACME CORP", 2001, 5.0), ("ACME CORP", 2001, 6.0), (None, 2001, 7.0)],
        "compustat_name string, yeara int, cogs double",
    )
    out = {(r.conm, r.fyear): (r.label, r.cogs) for r in attach_enforcement(s, enf).collect()}
    assert out == {("ACME CORP", 2001): (1.0, 1.0), ("ACME CORP", 2002): (0.0, 2.0), (None, 2001): (0.0, 3.0)}


def test_consensus_ignores_nulls_other_measures_and_malformed_periods(spark):
    e = spark.createDataFrame(
        [("ACM", "EPS", 20011231, 1.0), ("ACM", "EPS", 20011231, 3.0), ("ACM", "EPS", 20011231, None),
         ("ACM", "SAL", 20011231, 100.0), ("ACM", "EPS", None, 9.0), ("ACM", "eps", 20011231, 50.0)],
        "oftic string, measure string, fpedats int, value double",
    )
    out = {(r.oftic, r.fiscal_year): (r.eps_avg_ibes, r.estimates) for r in analyst_consensus(e).collect()}
    assert out == {("ACM", 2001): (2.0, 2), ("ACM", None): (9.0, 1)}


def test_period_parts_never_fail(spark):
    df = spark.createDataFrame([(20171231,), (2017123,), (99999999,), (None,), (123,)], "d int")
    got = [(r.y, r.md) for r in df.select(period_year("d").alias("y"), period_month_day("d").alias("md")).collect()]
    assert got == [(2017, "1231"), (2017, "123"), (9999, "9999"), (None, None), (123, "")]


def test_enforcement_merge_keeps_unmapped_and_drops_undetailed(spark):
    cases = spark.createDataFrame(
        [(1, 10, "Acme Corp", 2001, 12, None, None), (1, 10, "Acme Corp", 2001, 12, None, None),
         (2, 11, "Nomap Inc", 2002, 12, None, None), (3, 12, "Nodetail", 2003, 12, None, None)],
        AAER_CASES,
    )
    links = spark.createDataFrame(
        [("AAER DATABASE IDENTIFIER", "COMPUSTAT IDENTIFIER"), ("Acme Corp", "ACME CORP"), ("Acme Corp", "ACME CORP"),
         (None, None), ("Acme Corp", "ACME CORP /DE/")],
        AAER_NAME_LINKS,
    )
    blank = [None] * (len(REASON_FLAGS) + len(REASON_INDICATORS) + 2)
    reasons = spark.createDataFrame([(1, *blank), (2, *blank), (2, *blank), (99, *blank)], AAER_REASONS)
    out = sorted((r.case_id, r.compustat_name or "") for r in merge_enforcement(cases, links, reasons).collect())
    assert out == [(1, "ACME CORP"), (1, "ACME CORP /DE/"), (2, "")]


def test_industry_report_counts_empty_industries_and_nameless_tickers(spark):
    s = _statements(spark, [("A", None, 2001, 7372, 0.0), ("B", None, 2001, 7372, 0.0), ("C", "CC", 2001, 9999, 0.0)])
    enf = spark.createDataFrame([(1, "A")], "case_id long, compustat_name string")
    ind = spark.createDataFrame(
        [("7372", "Software", "I"), ("0100", "Farms", "A"), ("73-2", "Bad", None)],
        "sic_code string, industry_name string, division string",
    )
    out = {r.sic_code: (r.firms, r.misstated_firms) for r in industry_report(s, enf, ind).collect()}
    assert out == {"7372": (2, 1), "0100": (0, 0), "73-2": (0, 0)}


def test_missing_profile_counts_null_and_nan_beside_text_and_dates(spark):
    df = spark.createDataFrame(
        [(1.0, "a", None), (float("nan"), None, "2001-01-01"), (None, "c", "2001-01-02"), (4.0, "d", "2001-01-03"),
         (5.0, "e", "2001-01-04")],
        "x double, t string, d string",
    ).withColumn("d", F.to_date("d"))
    out = {r.column_name: r.missing for r in missing_profile(df).collect()}
    assert out == {"x": 2, "t": 1, "d": 1}
    kept = {r.column_name: r.kept for r in sparse_column_decision(df, 0.4).collect()}
    assert kept == {"x": False, "t": True, "d": True}


def test_fill_zero_only_touches_numbers(spark):
    df = spark.createDataFrame([(None, float("nan"), None, None)], "i int, x double, t string, d date")
    r = fill_zero(df).first()
    assert (r.i, r.x, r.t, r.d) == (0, 0.0, None, None)
    assert fill_zero(df).dtypes == df.dtypes


def test_mean_imputation_widens_and_leaves_all_missing_null(spark):
    df = spark.createDataFrame([(1, None), (2, None), (None, None)], "i int, e double")
    out = [(r.i_imputed, r.e_imputed) for r in impute_mean(df, ["i", "e"]).collect()]
    assert out == [(1.0, None), (2.0, None), (1.5, None)]


def test_one_hot_and_l1_known_answers(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("c",), ("c",), ("b",)], "f string")
    out = {r.f: (r.f_index, r.f_vector) for r in one_hot(df, "f").collect()}
    assert out == {"a": (0, [1.0, 0.0]), "c": (1, [0.0, 1.0]), "b": (2, [0.0, 0.0])}
    v = spark.createDataFrame([([-1.0, 3.0],), ([0.0, 0.0],)], "v array<double>")
    assert [r.n for r in l1_normalize(v, "v", "n").collect()] == [[-0.25, 0.75], [0.0, 0.0]]


def test_reason_totals_ignore_nan(spark):
    df = spark.createDataFrame([(1.0, 1), (float("nan"), None), (1.0, 0)], "rev double, audit int")
    out = {r.reason: (r.total, r.rank) for r in reason_totals(df, ["rev", "audit"]).collect()}
    assert out == {"rev": (2.0, 1), "audit": (1.0, 2)}


def _expand(tp, fp, fn, tn):
    return [(1.0, 1.0)] * tp + [(0.0, 1.0)] * fp + [(1.0, 0.0)] * fn + [(0.0, 0.0)] * tn


def test_known_confusion_matrix_gives_its_ratios(spark):
    df = spark.createDataFrame(_expand(432, 105, 69, 428), "label double, prediction double")
    r = confusion_metrics(df).first()
    assert (round(r.accuracy, 4), round(r.misstatement_precision, 4), round(r.misstatement_recall, 4)) == (0.8317, 0.8045, 0.8623)


def test_no_predicted_positives_gives_null_precision(spark):
    df = spark.createDataFrame(_expand(0, 0, 3, 5), "label double, prediction double")
    assert confusion_metrics(df).first().misstatement_precision is None
    per = {r.class_label: r for r in class_metrics(df).collect()}
    assert per[1.0].precision is None and per[1.0].f1 is None


def test_threshold_equal_score_is_positive_and_ties_pick_highest(spark):
    df = spark.createDataFrame([(0.5, 1.0), (0.5, 0.0), (0.2, 1.0), (0.9, 0.0)], "score double, label double")
    best = best_threshold(f1_by_threshold(df))
    t = best.first().threshold
    out = {r.score: r.prediction for r in apply_threshold(df, best).collect()}
    assert out[t] == 1.0
    auc = area_under_roc(df).first()
    # Positive-negative pairs: (0.5, 0.5) ties for one half, the other three pairs lose.
    assert math.isclose(auc.auc, 0.5 / 4)


def test_receivables_ratio_rule(spark):
    df = spark.createDataFrame(
        [(50.0, 100.0), (500.0, 100.0), (-1.0, 100.0), (1.0, 0.0), (None, 1.0), (float("nan"), 1.0)],
        "rect double, sale double",
    )
    assert [r.s for r in df.select(receivables_ratio_score().alias("s")).collect()] == [0.5, 1.0, 0.0, 0.0, 0.0, 0.0]
