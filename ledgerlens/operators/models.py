"""Model fitting and scoring with Spark ML.

Fits run on executors (tree statistics, gradients and covariance are distributed
aggregates); only model-sized results (coefficients, loadings, centres) reach the
driver.  Training inputs are persisted for the iterative fits and released after."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.ml.evaluation import BinaryClassificationEvaluator


# Rows per partition of a persisted training set: iterative fits run one job per
# iteration, and each job pays a fixed cost per partition.  At some 135 items a row, a
# task reads about 20 MB, however large the set.
ROWS_PER_TRAINING_PARTITION = 20_000


def training_layout(df: DataFrame, partitions: int | None = None, features: str = "features") -> DataFrame:
    """Persist a training set in ``partitions`` partitions, by default one per
    ``ROWS_PER_TRAINING_PARTITION`` rows, so per-iteration jobs stay cheap on small sets and
    wide on large ones.

    Rows are dealt out and ordered by a hash of their features.  Forests draw their samples by
    partition and place, so the same rows give the same trees whatever partitions they came
    in.  Unpersist the returned frame when done."""
    cached = df.withColumn("_order", F.xxhash64(vector_to_array(features))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts = partitions or max(1, -(-cached.count() // ROWS_PER_TRAINING_PARTITION))
        ties = [c for c in ("label", "weight") if c in df.columns]
        laid = cached.repartition(parts, "_order").sortWithinPartitions("_order", *ties).drop("_order").persist(StorageLevel.MEMORY_AND_DISK)
        laid.count()
    finally:
        cached.unpersist()
    return laid


def fit_forest(train: DataFrame, trees: int = 100, depth: int = 16, seed: int = 42,
               features: str = "features", label: str = "label"):
    """The headline classifier: a random forest.

    The node that each row has reached is kept with the row, so deep trees are not sent to
    every task and walked from the root at each level; the trees are the same."""
    return RandomForestClassifier(
        featuresCol=features, labelCol=label, numTrees=trees, maxDepth=depth, seed=seed, cacheNodeIds=True
    ).fit(train)


def fit_logistic(train: DataFrame, reg: float = 0.1, threshold: float = 0.5, weight: str | None = None,
                 features: str = "features", label: str = "label", max_iter: int = 100):
    """L2-regularised logistic regression (optionally with per-row weights)."""
    lr = LogisticRegression(
        featuresCol=features, labelCol=label, regParam=reg, elasticNetParam=0.0, threshold=threshold, maxIter=max_iter
    )
    if weight:
        lr = lr.setWeightCol(weight)
    return lr.fit(train)


def fit_linear(train: DataFrame, reg: float = 0.0, elastic_net: float = 0.0, max_iter: int = 100,
               features: str = "features", label: str = "label", solver: str = "auto"):
    """Linear regression; with ``reg=0`` ordinary least squares from the distributed
    normal equations."""
    return LinearRegression(
        featuresCol=features, labelCol=label, regParam=reg, elasticNetParam=elastic_net, maxIter=max_iter, solver=solver
    ).fit(train)


def fit_mlp(train: DataFrame, layers: Sequence[int], max_iter: int = 100, block_size: int = 128, seed: int = 1234,
            features: str = "features", label: str = "label"):
    """Feed-forward network (sigmoid hidden layers, softmax output, L-BFGS)."""
    return MultilayerPerceptronClassifier(
        featuresCol=features, labelCol=label, layers=list(layers), maxIter=max_iter, blockSize=block_size, seed=seed
    ).fit(train)


def fit_kmeans(df: DataFrame, k: int = 2, seed: int = 0, features: str = "features", max_iter: int = 300):
    """k-means run to a fixed point (tolerance 0): every row ends nearest to the mean of
    its own cluster."""
    return KMeans(featuresCol=features, k=k, seed=seed, maxIter=max_iter, tol=0.0).fit(df)


def fit_scaler(train: DataFrame, features: str = "features", out: str = "scaled"):
    """Unit-variance scaling fitted on training rows only."""
    return StandardScaler(inputCol=features, outputCol=out, withStd=True, withMean=False).fit(train)


def fit_pca(train: DataFrame, k: int, features: str = "features", out: str = "pca"):
    return PCA(k=k, inputCol=features, outputCol=out).fit(train)


def positive_probability(scored: DataFrame, probability: str = "probability", out: str = "probability") -> DataFrame:
    """Replace the probability vector by the probability of class 1.0."""
    return scored.withColumn(out, vector_to_array(F.col(probability))[1])


def score(model, df: DataFrame, keep: Sequence[str], threshold: float | None = None, strict: bool = True) -> DataFrame:
    """Probability of the positive class and a 0/1 prediction per row.

    By default the prediction is the model's own (probability above its threshold);
    with ``threshold`` it is recomputed without refitting, ``>`` when ``strict`` and
    ``>=`` otherwise."""
    scored = positive_probability(model.transform(df))
    if threshold is not None:
        p = F.col("probability")
        cond = p > F.lit(threshold) if strict else p >= F.lit(threshold)
        scored = scored.withColumn("prediction", cond.cast("double"))
    return scored.select(*keep, "probability", "prediction")


def validation_auc(model, valid: DataFrame, label: str = "label") -> float | None:
    """Exact area under ROC of the model's positive probability on ``valid``
    (``BinaryClassificationEvaluator`` without binning: one curve point per distinct
    score, ties counting one half).  ``None`` when a class is missing."""
    scored = model.transform(valid)
    classes = scored.agg(F.countDistinct(label).alias("k")).first()["k"]
    if classes < 2:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=label, metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(scored))


def fit_candidates(fit, candidates: Sequence, train: DataFrame, valid: DataFrame, parallelism: int = 8) -> list[tuple]:
    """Fit each candidate on ``train`` and measure its validation AUC; candidates run
    concurrently (each fit is itself a distributed job).  Only the measures are kept, as
    models of many deep trees would fill the driver."""
    train = training_layout(train)
    valid = training_layout(valid)
    try:
        # With no rows to fit on, or none to validate on, no candidate can be compared.
        usable = not train.isEmpty() and not valid.isEmpty()
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            return list(pool.map(lambda c: (c, validation_auc(fit(train, c), valid) if usable else None), candidates))
    finally:
        train.unpersist()
        valid.unpersist()
