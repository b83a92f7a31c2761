"""Evaluation of scored tables: confusion metrics, curves, thresholds, regression and
clustering quality.  Every function accepts any table with label / score / prediction
columns, so fixed scoring rules and trained models are evaluated the same way."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordered import ordered_running_sums
from ledgerlens.session import cut_lineage


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def confusion_metrics(
    scored: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Confusion counts, accuracy and precision and recall of both classes, in one
    conditional aggregate (optionally per group).  Undefined ratios are NULL."""
    lab, pred = F.col(label), F.col(prediction)
    counts = scored.groupBy(*by).agg(
        F.count_if((lab == 1.0) & (pred == 1.0)).alias("tp"),
        F.count_if((lab == 0.0) & (pred == 1.0)).alias("fp"),
        F.count_if((lab == 1.0) & (pred == 0.0)).alias("fn"),
        F.count_if((lab == 0.0) & (pred == 0.0)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        *by,
        *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")],
        _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _ratio(tp, tp + fp).alias("misstatement_precision"),
        _ratio(tp, tp + fn).alias("misstatement_recall"),
        _ratio(tn, tn + fn).alias("non_misstatement_precision"),
        _ratio(tn, tn + fp).alias("non_misstatement_recall"),
    )


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return scored.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def class_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                  classes: Sequence[float] = (0.0, 1.0)) -> DataFrame:
    """Precision, recall, F1 and support of each class."""
    lab, pred = F.col(label), F.col(prediction)
    aggs = []
    for i, c in enumerate(classes):
        aggs += [
            F.count_if(lab == c).alias(f"s{i}"),
            F.count_if(pred == c).alias(f"p{i}"),
            F.count_if((lab == c) & (pred == c)).alias(f"h{i}"),
        ]
    wide = scored.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(float(c)).alias("class_label"), F.col(f"s{i}").alias("support"),
                 F.col(f"p{i}").alias("predicted"), F.col(f"h{i}").alias("hits"))
        for i, c in enumerate(classes)
    ]))
    long = wide.select(rows.alias("r")).select("r.*")
    precision = _ratio(F.col("hits"), F.col("predicted"))
    recall = _ratio(F.col("hits"), F.col("support"))
    return long.select(
        "class_label", F.col("support").cast("bigint").alias("support"),
        precision.alias("precision"), recall.alias("recall"),
    ).withColumn(
        "f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )


def score_counts(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Positives and negatives per distinct score (the sufficient statistic of every
    threshold curve).  One row per score, however many rows share it."""
    return scored.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1.0).alias("pos"), F.count_if(F.col(label) == 0.0).alias("neg")
    )


def threshold_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Per distinct score t (rows with score >= t predicted positive): tp, fp, fn, the
    class totals P and N, tpr, fpr and F1 of the positive class."""
    counts = cut_lineage(score_counts(scored, score, label))
    running = ordered_running_sums(counts, "threshold", ["pos", "neg"], descending=True, materialize=False)
    # Class totals: one uncorrelated scalar subquery, attached once as a column.
    totals = counts.agg(F.struct(F.sum("pos").alias("P"), F.sum("neg").alias("N"))).scalar()
    curve = running.withColumn("_totals", totals)
    tp, fp, P, N = F.col("cum_pos"), F.col("cum_neg"), F.col("_totals.P"), F.col("_totals.N")
    return curve.select(
        "threshold",
        tp.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        (P - tp).cast("bigint").alias("fn"),
        P.cast("bigint").alias("P"),
        N.cast("bigint").alias("N"),
        _ratio(tp, P).alias("tpr"),
        _ratio(fp, N).alias("fpr"),
        _ratio(2 * tp, 2 * tp + fp + (P - tp)).alias("f1"),
        "pos", "neg",
    )


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    return threshold_curve(scored, score, label).select("threshold", "tp", "fp", "tpr", "fpr")


def f1_by_threshold(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    return threshold_curve(scored, score, label).select("threshold", "tp", "fp", "fn", "f1")


def area_under_roc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Probability that a positive outscores a negative, ties counting one half: the
    trapezoid area under the exact ROC curve.  NULL when a class is absent."""
    curve = threshold_curve(scored, score, label)
    # Each score's negatives are outscored by the positives above it and tie half of its own.
    agg = curve.agg(
        F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0)).alias("_area"),
        F.max("P").alias("P"),
        F.max("N").alias("N"),
    )
    return agg.select(
        _ratio(F.col("_area"), F.col("P").cast("double") * F.col("N")).alias("auc"),
        F.coalesce(F.col("P"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("N"), F.lit(0)).cast("bigint").alias("negatives"),
    )


def area_under_roc_by(scored: DataFrame, by: Sequence[str], score: str = "score", label: str = "label",
                      max_groups: int | None = None) -> DataFrame:
    """Per group of ``by``: positives, negatives and the probability ``auc`` that a positive
    outscores a negative, ties counting one half; NULL when a class is absent.  Rows without
    a score are left out.  Rows are counted per score before these are put in order."""
    counts = scored.where(F.col(score).isNotNull()).groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1.0).alias("pos"), F.count_if(F.col(label) == 0.0).alias("neg"))
    running = ordered_running_sums(counts, score, ["neg"], by, max_groups=max_groups)
    outscored = F.col("cum_neg") - F.col("neg") / 2
    sums = running.groupBy(*by).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(F.col("pos") * outscored).alias("_wins"))
    p, n = F.col("positives"), F.col("negatives")
    return sums.select(*by, p, n, F.when((p > 0) & (n > 0), F.col("_wins") / p / n).alias("auc"))


def best_threshold(curve: DataFrame) -> DataFrame:
    """The threshold with the greatest F1, the highest threshold winning ties; no row
    when every F1 is NULL."""
    best = curve.where(F.col("f1").isNotNull()).agg(
        F.max_by(F.struct("threshold", "f1"), F.struct("f1", "threshold")).alias("b")
    )
    return best.where(F.col("b").isNotNull()).select("b.threshold", "b.f1")


def apply_threshold(scored: DataFrame, threshold: DataFrame, score: str = "score", out: str = "prediction") -> DataFrame:
    """Predict again at the threshold of the one-row ``threshold`` table, without refitting:
    a score equal to the threshold is positive.  Rows get 0.0 when there is no threshold."""
    t = threshold.agg(F.max("threshold")).scalar()
    return scored.withColumn(out, F.coalesce((F.col(score) >= t).cast("double"), F.lit(0.0)))


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows, root mean squared error and R-squared (1 - MSE / population variance)."""
    e = F.col(label) - F.col(prediction)
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(e * e).alias("_mse"),
        F.var_pop(F.col(label)).alias("_var"),
    )
    return agg.select(
        F.col("rows").cast("bigint"),
        F.sqrt("_mse").alias("rmse"),
        F.when(F.col("_var") != 0, 1 - F.col("_mse") / F.col("_var")).alias("r2"),
    )


def residuals(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return scored.withColumn("residual", F.col(label) - F.col(prediction))


def _dot(x: Column, coeffs: Sequence[float]) -> Column:
    lit = F.array(*[F.lit(float(v)) for v in coeffs])
    return F.aggregate(F.zip_with(x, lit, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def silhouette(df: DataFrame, features: str, cluster: str) -> DataFrame:
    """Mean silhouette with squared Euclidean distance; ``features`` is an array column.

    With squared distances the mean distance from x to a cluster C is
    |x|^2 - 2 x.mean(C) + mean(|y|^2 for y in C), so one pass of per-cluster sums (k
    small rows that come back to the driver) replaces all pairwise distances.  s is 0
    for a row alone in its cluster or when max(a, b) is 0.  Returns (rows, silhouette);
    silhouette is NULL when fewer than two clusters are present.
    """
    first = df.select(F.size(features).alias("d")).where(F.col("d").isNotNull()).first()
    d = 0 if first is None else int(first["d"])
    x = F.col(features)
    stats = df.groupBy(cluster).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v * v)).alias("sq"),
        *[F.sum(x[i]).alias(f"s{i}") for i in range(d)],
    ).collect()
    rows_total = sum(int(r["n"]) for r in stats)
    spark = df.sparkSession
    if len(stats) < 2:
        return spark.createDataFrame([(rows_total, None)], "rows bigint, silhouette double")
    norm2 = F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v * v)
    dist = {}
    for r in stats:
        n = int(r["n"])
        mean = [(r[f"s{i}"] or 0.0) / n for i in range(d)]
        dist[r[cluster]] = (n, norm2 - 2 * _dot(x, mean) + F.lit((r["sq"] or 0.0) / n))
    own_n = F.lit(None).cast("bigint")
    a = F.lit(None).cast("double")
    for c, (n, dc) in dist.items():
        mine = F.col(cluster) == F.lit(c)
        own_n = F.when(mine, F.lit(n)).otherwise(own_n)
        a = F.when(mine, dc * n / max(n - 1, 1)).otherwise(a)
    b = F.least(*[F.when(F.col(cluster) != F.lit(c), dc) for c, (_, dc) in dist.items()])
    m = F.greatest(a, b)
    s = F.when((own_n <= 1) | (m == 0), F.lit(0.0)).otherwise((b - a) / m)
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg(s).alias("silhouette"))


def mark_correct(scored: DataFrame, label: str = "label", prediction: str = "prediction", out: str = "correct") -> DataFrame:
    """Flag rows whose prediction equals the label."""
    return scored.withColumn(out, F.col(label) == F.col(prediction))


def multiclass_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Overall accuracy and support-weighted precision, recall and F1 over all classes,
    from one (label, prediction) count table."""
    pairs = scored.groupBy(F.col(label).alias("l"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    per_label = pairs.groupBy(F.col("l").alias("c")).agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("l") == F.col("p"), F.col("n")).otherwise(0)).alias("hits")
    )
    per_pred = pairs.groupBy(F.col("p").alias("c")).agg(F.sum("n").alias("predicted"))
    per_class = per_label.join(per_pred, "c", "full").select(
        "c",
        F.coalesce("support", F.lit(0)).alias("support"),
        F.coalesce("hits", F.lit(0)).alias("hits"),
        F.coalesce("predicted", F.lit(0)).alias("predicted"),
    ).withColumn("precision", _ratio(F.col("hits"), F.col("predicted"))).withColumn(
        "recall", _ratio(F.col("hits"), F.col("support"))
    ).withColumn(
        "f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )
    return per_class.agg(
        _ratio(F.sum("hits"), F.sum("support")).alias("accuracy"),
        _ratio(F.sum(F.col("support") * F.coalesce("precision", F.lit(0.0))), F.sum("support")).alias("weighted_precision"),
        _ratio(F.sum(F.col("support") * F.coalesce("recall", F.lit(0.0))), F.sum("support")).alias("weighted_recall"),
        _ratio(F.sum(F.col("support") * F.coalesce("f1", F.lit(0.0))), F.sum("support")).alias("weighted_f1"),
    )
