"""Training, tuning, evaluating and applying the misstatement classifiers.

Firms are split 70/30 by a seeded hash of ``gvkey``, so no firm's years straddle the
split; only the training side is balanced (every misstated row and as many others), and
the test side keeps the real class ratio.  Features are the accounting items except the
restatement amount, with missing values as 0."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.hashing import unit_hash
from ledgerlens.operators.evaluate import best_threshold, confusion_metrics, f1_by_threshold
from ledgerlens.operators.features import assemble, feature_columns
from ledgerlens.operators.models import (
    fit_candidates,
    fit_forest,
    fit_logistic,
    positive_probability,
    score,
    training_layout,
)
from ledgerlens.operators.sampling import balanced_sample, split_by_key
from ledgerlens.plans import inputs
from ledgerlens.session import run_folder
from ledgerlens.sources.writers import write_metrics, write_parquet

SEED = 12345
FOREST_TREES, FOREST_DEPTH, FOREST_SEED = 100, 16, 42
LOGISTIC_REG = 0.1
LOGISTIC_GRID = [0.2, 0.15, 0.1, 0.01]
THRESHOLD_GRID = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 1.0]
FOREST_TREES_GRID = [50, 100, 150, 200]
FOREST_DEPTH_GRID = [4, 8, 12, 16, 18, 20]
VALIDATION_SHARE = 0.2
METRIC_COLUMNS = ["model_used", "tp", "fp", "fn", "tn", "accuracy", "misstatement_precision", "misstatement_recall"]


@dataclass
class Holdout:
    train: DataFrame
    test: DataFrame
    features: list[str]

    def release(self) -> None:
        self.train.unpersist()


def holdout(panel: DataFrame, label: str = "label", exclude: tuple[str, ...] = ("rea",),
            balance: str = "train") -> Holdout:
    """Firm-level 70/30 split; the training side balanced; both sides vectorised.  The
    training rows are persisted for the iterative fits until :meth:`Holdout.release`.

    ``balance="before_split"`` balances the whole panel first, so the test side is
    balanced too.  Accuracy measured that way is comparable with figures reported on
    balanced test sets, but it overstates precision at the real class ratio."""
    feats = feature_columns(panel, exclude)
    if balance == "before_split":
        panel = balanced_sample(panel, label, SEED, inputs.delivered(panel))
    elif balance != "train":
        raise ValueError(f"balance must be 'train' or 'before_split', not {balance!r}")
    split = split_by_key(panel, "gvkey", 0.3, SEED)
    train = split.where(F.col("split") == "train").drop("split")
    if balance == "train":
        train = balanced_sample(train, label, SEED, inputs.delivered(train))
    test = split.where(F.col("split") == "test").drop("split")
    train_v = training_layout(assemble(train, feats))
    test_v = assemble(test, feats)
    if train_v.where(F.col(label) == 1.0).limit(1).count() == 0:
        train_v.unpersist()
        raise ValueError("no training firm has a misstated statement; a classifier cannot be trained")
    return Holdout(train_v, test_v, feats)


def validation_split(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """80/20 split of training rows by a seeded hash of each row's statement key and
    delivery time (repeatable, independent of partitioning)."""
    h = unit_hash(SEED, "gvkey", "datadate", "indfmt", "datafmt", "consol", "popsrc", "loaded_at")
    return train.where(h >= VALIDATION_SHARE), train.where(h < VALIDATION_SHARE)


def _panel_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    return holdout(inputs.written_panel(spark, data_dir))


def random_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline random forest (100 trees, depth 16) scored on held-out firms."""
    h = _panel_holdout(spark, data_dir)
    try:
        model = fit_forest(h.train, FOREST_TREES, FOREST_DEPTH, FOREST_SEED)
    finally:
        h.release()
    return score(model, h.test, inputs.ROW_ID + ["label"])


def logistic_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (0.1) scored on held-out firms."""
    h = _panel_holdout(spark, data_dir)
    try:
        model = fit_logistic(h.train, LOGISTIC_REG)
    finally:
        h.release()
    return score(model, h.test, inputs.ROW_ID + ["label"])


def tune_logistic(train: DataFrame) -> tuple[list[tuple[float, float | None]], float, float]:
    """Regularisation by validation AUC (ties to the larger value), then the threshold by
    validation F1 (ties to the higher).  Returns (candidates, reg, threshold)."""
    fit_part, valid = validation_split(train)
    table = fit_candidates(fit_logistic, LOGISTIC_GRID, fit_part, valid)
    best_reg, _ = max(table, key=lambda r: (-1.0 if r[1] is None else r[1], r[0]))
    if fit_part.isEmpty() or valid.isEmpty():
        # Nothing to validate on: every threshold ties, and ties go to the highest.
        return table, best_reg, max(THRESHOLD_GRID)
    fit_part = training_layout(fit_part)
    try:
        best_model = fit_logistic(fit_part, best_reg)
    finally:
        fit_part.unpersist()
    probs = positive_probability(best_model.transform(valid)).select("label", "probability")
    f1s = probs.agg(*[
        F.struct(
            F.count_if((F.col("label") == 1.0) & (F.col("probability") > t)).alias("tp"),
            F.count_if((F.col("label") == 0.0) & (F.col("probability") > t)).alias("fp"),
            F.count_if((F.col("label") == 1.0) & ~(F.col("probability") > t)).alias("fn"),
        ).alias(f"t{i}")
        for i, t in enumerate(THRESHOLD_GRID)
    ]).first()
    scores = []
    for i, t in enumerate(THRESHOLD_GRID):
        c = f1s[f"t{i}"]
        den = 2 * c["tp"] + c["fp"] + c["fn"]
        scores.append((-1.0 if den == 0 else 2 * c["tp"] / den, t))
    best_t = max(scores)[1]
    return table, best_reg, best_t


def tune_forest(train: DataFrame) -> tuple[list[tuple[tuple[int, int], float | None]], tuple[int, int]]:
    """Forest size and depth by validation AUC (ties: fewer trees, then smaller depth).

    The largest forests are started first, so that none of them runs on alone at the end."""
    fit_part, valid = validation_split(train)
    grid = sorted(((n, d) for n in FOREST_TREES_GRID for d in FOREST_DEPTH_GRID), key=lambda c: c[0] * c[1], reverse=True)
    table = fit_candidates(lambda t, c: fit_forest(t, c[0], c[1], FOREST_SEED), grid, fit_part, valid)
    table.sort(key=lambda r: r[0])
    best = max(table, key=lambda r: (-1.0 if r[1] is None else r[1], -r[0][0], -r[0][1]))[0]
    return table, best


def logistic_grid_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC of each regularisation candidate; the chosen one carries the
    threshold chosen by validation F1."""
    h = _panel_holdout(spark, data_dir)
    try:
        table, reg, t = tune_logistic(h.train)
    finally:
        h.release()
    rows = [(float(r), auc, r == reg, float(t) if r == reg else None) for r, auc in table]
    return spark.createDataFrame(rows, "reg_param double, validation_auc double, chosen boolean, threshold double")


def forest_grid_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC of each (trees, depth) candidate and the chosen one."""
    h = _panel_holdout(spark, data_dir)
    try:
        table, best = tune_forest(h.train)
    finally:
        h.release()
    rows = [(n, d, auc, (n, d) == best) for (n, d), auc in table]
    return spark.createDataFrame(rows, "num_trees int, max_depth int, validation_auc double, chosen boolean")


def _metrics(scored: DataFrame, name: str) -> DataFrame:
    return confusion_metrics(scored).withColumn("model_used", F.lit(name)).select(*METRIC_COLUMNS)


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five classifiers on held-out firms: the forest, the logistic regression, the same
    at its best training-F1 threshold, and the tuned logistic and forest.  One metrics
    CSV per model is written."""
    h = _panel_holdout(spark, data_dir)
    keep = inputs.ROW_ID + ["label"]
    try:
        forest = fit_forest(h.train, FOREST_TREES, FOREST_DEPTH, FOREST_SEED)
        logistic = fit_logistic(h.train, LOGISTIC_REG)
        train_scores = positive_probability(logistic.transform(h.train)).select("label", F.col("probability").alias("score"))
        best = best_threshold(f1_by_threshold(train_scores)).first()
        t_best = 0.5 if best is None else best["threshold"]
        _, reg, t_tuned = tune_logistic(h.train)
        tuned_logistic = fit_logistic(h.train, reg, threshold=t_tuned)
        _, (n, d) = tune_forest(h.train)
        tuned_forest = fit_forest(h.train, n, d, FOREST_SEED)
        parts = [
            _metrics(score(forest, h.test, keep), "random forest"),
            _metrics(score(logistic, h.test, keep), "logistic regression"),
            _metrics(score(logistic, h.test, keep, threshold=t_best, strict=False), "logistic regression with best threshold"),
            _metrics(score(tuned_logistic, h.test, keep), "logistic_with_validation"),
            _metrics(score(tuned_forest, h.test, keep), "rf_with_validation"),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        path = f"{run_folder(spark, 'classifier_metrics')}/metrics"
        write_parquet(out.coalesce(1), path)
        result = spark.read.parquet(path)
        write_metrics(result, f"{path}_csv")
        return result.select(*METRIC_COLUMNS)
    finally:
        h.release()


def misstatement_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every statement with the headline forest (trained as in the holdout job):
    the model is saved and the scores are written as a Parquet table."""
    panel = inputs.written_panel(spark, data_dir)
    h = holdout(panel)
    try:
        model = fit_forest(h.train, FOREST_TREES, FOREST_DEPTH, FOREST_SEED)
        out = run_folder(spark, "scoring")
        model.write().overwrite().save(f"{out}/forest_model")
        scored = score(model, assemble(panel, h.features), inputs.ROW_ID + ["label"])
        write_parquet(scored, f"{out}/scores")
        return spark.read.parquet(f"{out}/scores")
    finally:
        h.release()


def logistic_top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five features with the largest absolute coefficients of the logistic model."""
    h = _panel_holdout(spark, data_dir)
    try:
        model = fit_logistic(h.train, LOGISTIC_REG)
    finally:
        h.release()
    coefs = [(f, float(w)) for f, w in zip(h.features, model.coefficients.toArray())]
    top = sorted(coefs, key=lambda x: (-abs(x[1]), x[0]))[:5]
    rows = [(i + 1, f, w, abs(w)) for i, (f, w) in enumerate(top)]
    return spark.createDataFrame(rows, "rank int, feature string, coefficient double, abs_coefficient double")


def logistic_objective_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularised training loss per iteration of the logistic model."""
    h = _panel_holdout(spark, data_dir)
    try:
        model = fit_logistic(h.train, LOGISTIC_REG)
    finally:
        h.release()
    history = model.summary.objectiveHistory
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)], "iteration int, objective double")
