"""Evaluation of the receivables-ratio rule on the labelled panel.

The rule scores each statement by receivables over sales (capped at 1) and flags it at
0.2.  It needs no training, so these jobs exercise and document every evaluation step
(confusion metrics, curves, threshold choice, export) with exactly known answers; the
same operators evaluate the trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.scores import RECEIVABLES_THRESHOLD, predict_at, receivables_ratio_score
from ledgerlens.operators.evaluate import (
    apply_threshold,
    area_under_roc,
    best_threshold,
    class_metrics,
    confusion_metrics,
    f1_by_threshold,
    roc_curve,
)
from ledgerlens.plans import inputs
from ledgerlens.plans.sql import SCORED_PANEL_SQL
from ledgerlens.session import run_folder
from ledgerlens.sources.readers import read_csv
from ledgerlens.sources.writers import write_metrics


def score_rule(panel: DataFrame) -> DataFrame:
    """Add the rule's ``score`` and its ``prediction`` at 0.2."""
    return panel.withColumn("score", receivables_ratio_score()).withColumn(
        "prediction", predict_at("score", RECEIVABLES_THRESHOLD)
    )


def scored_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lazily built panel with the rule's score and prediction."""
    return score_rule(inputs.panel(spark, data_dir))


def confusion_metrics_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy and per-class precision and recall per industry code."""
    return confusion_metrics(scored_panel(spark, data_dir), by=["sic"])


_PRED = f"CASE WHEN score >= {RECEIVABLES_THRESHOLD} THEN 1.0 ELSE 0.0 END"


def _confusion_sql(pred: str, by: str = "", source: str = f"({SCORED_PANEL_SQL})") -> str:
    group = f"GROUP BY {by}" if by else ""
    sel = f"{by}, " if by else ""
    return f"""
WITH c AS (
  SELECT {sel}count(*) FILTER (WHERE label = 1.0 AND {pred} = 1.0) AS tp,
         count(*) FILTER (WHERE label = 0.0 AND {pred} = 1.0) AS fp,
         count(*) FILTER (WHERE label = 1.0 AND {pred} = 0.0) AS fn,
         count(*) FILTER (WHERE label = 0.0 AND {pred} = 0.0) AS tn
  FROM {source} s {group})
SELECT {sel}tp, fp, fn, tn,
       CASE WHEN tp + fp + fn + tn <> 0 THEN (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
       CASE WHEN tp + fp <> 0 THEN tp / (tp + fp) END AS misstatement_precision,
       CASE WHEN tp + fn <> 0 THEN tp / (tp + fn) END AS misstatement_recall,
       CASE WHEN tn + fn <> 0 THEN tn / (tn + fn) END AS non_misstatement_precision,
       CASE WHEN tn + fp <> 0 THEN tn / (tn + fp) END AS non_misstatement_recall
FROM c
"""


CONFUSION_METRICS_BY_INDUSTRY_SQL = _confusion_sql(_PRED, "sic")


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of each class."""
    return class_metrics(scored_panel(spark, data_dir))


PER_CLASS_METRICS_SQL = f"""
WITH s AS (SELECT label, {_PRED} AS prediction FROM ({SCORED_PANEL_SQL}) x),
k AS (SELECT * FROM (VALUES (0.0), (1.0)) v(c)),
m AS (SELECT CAST(k.c AS DOUBLE) AS class_label,
             (SELECT count(*) FROM s WHERE label = k.c) AS support,
             (SELECT count(*) FROM s WHERE prediction = k.c) AS predicted,
             (SELECT count(*) FROM s WHERE label = k.c AND prediction = k.c) AS hits
      FROM k),
r AS (SELECT class_label, support,
             CASE WHEN predicted <> 0 THEN hits / predicted END AS precision,
             CASE WHEN support <> 0 THEN hits / support END AS recall FROM m)
SELECT class_label, support, precision, recall,
       CASE WHEN precision + recall <> 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""


_CURVE_SQL = f"""
WITH s AS (SELECT score, label FROM ({SCORED_PANEL_SQL}) x),
t AS (SELECT DISTINCT score AS threshold FROM s),
tot AS (SELECT count(*) FILTER (WHERE label = 1.0) AS P, count(*) FILTER (WHERE label = 0.0) AS N FROM s),
c AS (SELECT t.threshold,
             (SELECT count(*) FROM s WHERE label = 1.0 AND score >= t.threshold) AS tp,
             (SELECT count(*) FROM s WHERE label = 0.0 AND score >= t.threshold) AS fp
      FROM t)
SELECT c.threshold, c.tp, c.fp, tot.P - c.tp AS fn, tot.P, tot.N,
       CASE WHEN tot.P <> 0 THEN c.tp / tot.P END AS tpr,
       CASE WHEN tot.N <> 0 THEN c.fp / tot.N END AS fpr,
       CASE WHEN 2 * c.tp + c.fp + (tot.P - c.tp) <> 0
            THEN 2 * c.tp / (2 * c.tp + c.fp + (tot.P - c.tp)) END AS f1
FROM c, tot
"""


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """False- and true-positive rates at every distinct score threshold."""
    return roc_curve(scored_panel(spark, data_dir))


ROC_CURVE_POINTS_SQL = f"SELECT threshold, tp, fp, tpr, fpr FROM ({_CURVE_SQL}) c"


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve, with the class counts."""
    return area_under_roc(scored_panel(spark, data_dir))


ROC_AUC_SQL = f"""
WITH s AS (SELECT score, label FROM ({SCORED_PANEL_SQL}) x),
p AS (SELECT score FROM s WHERE label = 1.0), n AS (SELECT score FROM s WHERE label = 0.0),
cnt AS (SELECT (SELECT count(*) FROM p) AS positives, (SELECT count(*) FROM n) AS negatives),
w AS (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins
      FROM p, n)
SELECT CASE WHEN positives > 0 AND negatives > 0 THEN wins / (positives * negatives) END AS auc,
       positives, negatives
FROM cnt, w
"""


def f1_by_threshold_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of the misstated class at every distinct score threshold."""
    return f1_by_threshold(scored_panel(spark, data_dir))


F1_BY_THRESHOLD_SQL = f"SELECT threshold, tp, fp, fn, f1 FROM ({_CURVE_SQL}) c"


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The threshold with the highest F1 (ties to the highest threshold)."""
    return best_threshold(f1_by_threshold(scored_panel(spark, data_dir)))


BEST_F1_THRESHOLD_SQL = f"""
SELECT threshold, f1 FROM ({_CURVE_SQL}) c WHERE f1 IS NOT NULL ORDER BY f1 DESC, threshold DESC LIMIT 1
"""


def _rescored(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = score_rule(inputs.written_panel(spark, data_dir))
    best = best_threshold(f1_by_threshold(scored))
    return apply_threshold(scored.drop("prediction"), best, "score", "prediction")


def threshold_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict again at the best-F1 threshold, without refitting anything."""
    return _rescored(spark, data_dir).select("gvkey", "fyear", "datafmt", "loaded_at", "label", "score", "prediction")


THRESHOLD_RESCORE_SQL = f"""
WITH b AS ({BEST_F1_THRESHOLD_SQL})
SELECT gvkey, fyear, datafmt, loaded_at, label, score,
       CASE WHEN score >= (SELECT threshold FROM b) THEN 1.0 ELSE 0.0 END AS prediction
FROM ({SCORED_PANEL_SQL}) s
"""


def metrics_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision and recall of the misstated class per named model, saved as
    CSV files in one folder per model; the saved files are read back and returned."""
    fixed = confusion_metrics(scored_panel(spark, data_dir)).withColumn("model_used", F.lit("receivables ratio"))
    best = confusion_metrics(_rescored(spark, data_dir)).withColumn(
        "model_used", F.lit("receivables ratio best threshold")
    )
    cols = ["model_used", "accuracy", "misstatement_precision", "misstatement_recall"]
    metrics = fixed.select(*cols).unionByName(best.select(*cols))
    out = f"{run_folder(spark, 'metrics')}/metrics"
    write_metrics(metrics, out)
    saved = read_csv(spark, out, schema=None)
    return saved.select(
        "model_used",
        *[F.col(c).cast("double").alias(c) for c in cols[1:]],
    )


METRICS_EXPORT_SQL = f"""
SELECT 'receivables ratio' AS model_used, accuracy, misstatement_precision, misstatement_recall
FROM ({_confusion_sql(_PRED)}) a
UNION ALL
SELECT 'receivables ratio best threshold' AS model_used, accuracy, misstatement_precision, misstatement_recall
FROM ({_confusion_sql("prediction", source=f"({THRESHOLD_RESCORE_SQL})")}) b
"""
