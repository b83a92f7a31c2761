"""Models of one industry (software, SIC 7372) and of the restatement amount: weighted
logistic models of restatement proxies, principal components, k-means clusters,
silhouettes, regressions and neural classifiers."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import is_missing
from ledgerlens.functions.labels import label_from_restatement, label_unexplained_restatement
from ledgerlens.operators.evaluate import confusion_metrics, regression_metrics, silhouette
from ledgerlens.operators.features import assemble, feature_columns, item_array, l1_normalize
from ledgerlens.operators.models import (
    fit_kmeans,
    fit_linear,
    fit_logistic,
    fit_mlp,
    fit_pca,
    fit_scaler,
    training_layout,
)
from ledgerlens.operators.profile import kept_columns, sparse_column_decision
from ledgerlens.operators.tables import unpack_vector
from ledgerlens.operators.sampling import class_weights, split_by_key, split_rows_by_key
from ledgerlens.plans import inputs
from ledgerlens.plans.modelling import METRIC_COLUMNS
from ledgerlens.session import run_folder
from ledgerlens.sources.readers import read_parquet, read_table
from ledgerlens.sources.writers import write_parquet

SOFTWARE_SIC = 7372
SEED = 12345
PCA_ITEMS = ["sale", "cogs", "ni", "rect", "invt", "at", "lt", "epspi"]
SILHOUETTE_ITEMS = ["sale", "cogs", "ni", "rect"]
REGRESSION_ITEMS = ["sale", "ni", "rect", "at"]


def _confusion(scored: DataFrame, name: str) -> DataFrame:
    return confusion_metrics(scored).withColumn("model_used", F.lit(name)).select(*METRIC_COLUMNS)


def _weighted_industry_model(statements: DataFrame, label, exclude: tuple[str, ...], name: str, pca_k: int | None) -> DataFrame:
    rows = statements.where(F.col("sic") == SOFTWARE_SIC).withColumn("label", label)
    feats = feature_columns(rows, exclude)
    split = split_by_key(rows, "gvkey", 0.3, SEED)
    train = class_weights(split.where(F.col("split") == "train"), "label", "weight")
    cached = training_layout(assemble(train, feats))
    train, test = cached, assemble(split.where(F.col("split") == "test"), feats)
    if cached.limit(1).count() == 0:
        # An industry without training rows has no model; its test rows (if any) are
        # reported unscored, so every count is 0.
        cached.unpersist()
        return _confusion(test.withColumn("prediction", F.lit(None).cast("double")), name)
    try:
        features = "features"
        if pca_k:
            pca = fit_pca(train, pca_k, "features", "pca")
            train, test = pca.transform(train), pca.transform(test)
            features = "pca"
        model = fit_logistic(train, 0.1, weight="weight", features=features)
    finally:
        cached.unpersist()
    return _confusion(model.transform(test), name)


def industry_weighted_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted logistic model of the restatement proxy within the software
    industry, evaluated on held-out firms."""
    return _weighted_industry_model(
        inputs.statements(spark, data_dir), label_from_restatement("rea"), ("rea",), "weighted logistic 7372", None
    )


def industry_pca_weighted_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted industry model on eight principal components (fitted on training
    rows) with the unexplained-restatement label."""
    return _weighted_industry_model(
        inputs.statements(spark, data_dir), label_unexplained_restatement("rea", ("acchg", "acq")),
        ("rea", "acchg", "acq"), "weighted logistic pca8 7372", 8,
    )


def _software_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.written_panel(spark, data_dir, F.col("sic") == SOFTWARE_SIC)


def principal_components(df: DataFrame, items: list[str], k: int):
    """Fit PCA on the zero-filled items (Spark ML: distributed covariance, eigenvectors on
    the driver) and return (components as lists ordered by eigenvalue, variance shares).
    Each component is signed so that its element of largest magnitude is positive."""
    vec = df.select(array_to_vector(item_array(items)).alias("features"))
    if vec.limit(1).count() == 0:
        return [], []
    model = fit_pca(vec, k)
    pc = model.pc.toArray()
    comps = []
    for j in range(pc.shape[1]):
        col = [float(v) for v in pc[:, j]]
        lead = max(col, key=abs)
        comps.append([-v for v in col] if lead < 0 else col)
    return comps, [float(v) for v in model.explainedVariance.toArray()]


def _dot(values, weights) -> F.Column:
    return F.aggregate(
        F.zip_with(values, F.array(*[F.lit(w) for w in weights]), lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v
    )


def _projected(rows: DataFrame) -> DataFrame:
    comps, _ = principal_components(rows, PCA_ITEMS, 2)
    if not comps:
        return rows.withColumn("pc1", F.lit(None).cast("double")).withColumn("pc2", F.lit(None).cast("double"))
    vec = item_array(PCA_ITEMS)
    return rows.withColumn("pc1", _dot(vec, comps[0])).withColumn("pc2", _dot(vec, comps[1]))


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Software-industry statements projected on their two principal components (not
    centred, not scaled)."""
    return _projected(_software_panel(spark, data_dir)).select(*inputs.ROW_ID, "label", "pc1", "pc2")


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of each item in each of the two leading principal components."""
    comps, _ = principal_components(_software_panel(spark, data_dir), PCA_ITEMS, 2)
    rows = [(f, j + 1, comps[j][i]) for j in range(len(comps)) for i, f in enumerate(PCA_ITEMS)]
    return spark.createDataFrame(rows, "feature string, component int, loading double")


def pca_variance_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of variance of each of eight components and whether it exceeds 0.001."""
    _, shares = principal_components(_software_panel(spark, data_dir), PCA_ITEMS, 8)
    rows = [(i + 1, s, s > 0.001) for i, s in enumerate(shares)]
    return spark.createDataFrame(rows, "component int, variance_share double, above_floor boolean")


def _clustered(rows: DataFrame) -> DataFrame:
    """L1-normalised item vectors split into two k-means clusters (seed 0).

    Only the vectors are dealt out for the fit; the rows get their cluster where they are."""
    feats = feature_columns(rows, ("rea",))
    normed = l1_normalize(rows.withColumn("_items", item_array(feats)), "_items", "norm").drop("_items")
    vectors = array_to_vector("norm").alias("features")
    vec = training_layout(normed.select(vectors))
    if vec.limit(1).count() == 0:
        vec.unpersist()
        return normed.withColumn("cluster", F.lit(None).cast("int"))
    try:
        model = fit_kmeans(vec, 2, 0)
    finally:
        vec.unpersist()
    return model.transform(normed.select("*", vectors)).withColumn("cluster", F.col("prediction").cast("int")).drop("prediction", "features")


def kmeans_statement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two k-means clusters of the software industry's L1-normalised statement vectors."""
    return _clustered(_software_panel(spark, data_dir)).select(*inputs.ROW_ID, "label", "cluster")


def cluster_item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean share of every item in each of the two statement clusters and over both.  The
    clustered vectors are written as a table with one column per item."""
    rows = _software_panel(spark, data_dir)
    items = feature_columns(rows, ("rea",))
    vectors = _clustered(rows).select(*inputs.ROW_ID, "label", "cluster", array_to_vector("norm").alias("_vector"))
    path = f"{run_folder(spark, 'cluster_items')}/vectors"
    write_parquet(unpack_vector(vectors, "_vector", items).drop("_vector"), path)
    table = read_parquet(spark, path)
    means = F.array(*[F.avg(f"`{c}`") for c in items]).alias("means")
    overall = table.agg(means).scalar()
    profile = table.groupBy("cluster").agg(F.count("*").alias("statements"), means).withColumn("overall", overall)
    pairs = F.arrays_zip(F.array(*map(F.lit, items)).alias("item"), F.col("means").alias("mean_share"), F.col("overall").alias("overall_share"))
    return profile.select("cluster", "statements", F.explode(pairs).alias("p")).select("cluster", "p.item", "statements", "p.mean_share", "p.overall_share")


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette (squared Euclidean) of the software industry's normalised
    [sale, cogs, ni, rect] vectors grouped by their true label."""
    rows = _software_panel(spark, data_dir).withColumn("_v", item_array(SILHOUETTE_ITEMS))
    return silhouette(l1_normalize(rows, "_v", "norm"), "norm", "label")


def software_cluster_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per software-industry statement: k-means cluster, true label, two principal
    coordinates and the clustering's silhouette, written as Parquet, ready to plot."""
    rows = _software_panel(spark, data_dir)
    clustered = _projected(_clustered(rows))
    sil = silhouette(clustered.where(F.col("cluster").isNotNull()), "norm", "cluster").first()["silhouette"]
    out = clustered.select(
        *inputs.ROW_ID, "label",
        F.when(F.col("label") == 1.0, "misstated").otherwise("not misstated").alias("label_name"),
        "cluster", "pc1", "pc2", F.lit(sil).cast("double").alias("silhouette"),
    )
    path = f"{run_folder(spark, 'cluster_map')}/clusters"
    write_parquet(out, path)
    return spark.read.parquet(path)


def restatement_amount_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net regression of the restatement amount on the double columns of which less
    than 40% is missing, fitted on 60% of firms and evaluated on the rest.

    Without any such column the model has only its intercept; a constant zero feature
    keeps the same Spark ML path."""
    s = inputs.statements(spark, data_dir)
    kept = set(kept_columns(sparse_column_decision(s, 0.4)))
    feats = [c for c in feature_columns(s, ("rea",)) if c in kept]
    rows = s.withColumn("label", F.coalesce(F.nanvl("rea", F.lit(0.0)), F.lit(0.0)))
    if feats:
        rows = assemble(rows, feats)
    else:
        rows = rows.withColumn("features", array_to_vector(F.array(F.lit(0.0))))
    train, test = split_rows_by_key(rows, "gvkey", [0.6, 0.4], 12)
    train = training_layout(train)
    try:
        model = fit_linear(train, reg=0.3, elastic_net=0.8, max_iter=10)
        train_rows = train.count()
    finally:
        train.unpersist()
    metrics = regression_metrics(model.transform(test), "label", "prediction")
    return metrics.select(
        F.lit(len(feats)).cast("int").alias("features"),
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.col("rows").alias("test_rows"),
        F.lit(int(model.summary.totalIterations)).cast("int").alias("iterations"),
        "rmse", "r2",
    )


def _regression_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    s = inputs.statements(spark, data_dir)
    present = None
    for c in ["rea"] + REGRESSION_ITEMS:
        cond = ~is_missing(c, s.schema[c].dataType)
        present = cond if present is None else present & cond
    return s.where((F.col("datafmt") == "STD") & present)


def _ols(spark: SparkSession, data_dir: str):
    rows = _regression_rows(spark, data_dir)
    vec = rows.withColumn("features", array_to_vector(F.array(*[F.col(c) for c in REGRESSION_ITEMS]))) \
        .withColumn("label", F.col("rea"))
    vec = training_layout(vec)
    try:
        model = fit_linear(vec, reg=0.0, solver="normal")
    finally:
        vec.unpersist()
    return model, vec


def regression_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares of the restatement amount on sale, ni, rect and at."""
    model, _ = _ols(spark, data_dir)
    rows = [("intercept", float(model.intercept))] + [
        (c, float(w)) for c, w in zip(REGRESSION_ITEMS, model.coefficients.toArray())
    ]
    return spark.createDataFrame(rows, "term string, coefficient double")


def regression_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted value and residual of every row used in the restatement regression."""
    model, vec = _ols(spark, data_dir)
    fitted = model.transform(vec)
    return fitted.select(
        "gvkey", "datadate", "loaded_at", "rea", F.col("prediction").alias("fitted"),
        (F.col("rea") - F.col("prediction")).alias("residual"),
    )


def regression_fit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows used, RMSE and R-squared of the restatement regression."""
    model, vec = _ols(spark, data_dir)
    return regression_metrics(model.transform(vec), "label", "prediction")


def restatement_mlp_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-forward network (one hidden layer of 18) for the restatement proxy label,
    features scaled to unit variance on training rows; evaluated on 40% of firms."""
    s = inputs.statements(spark, data_dir).withColumn("label", label_from_restatement("rea"))
    feats = feature_columns(s, ("rea",))
    rows = assemble(s, feats)
    train, test = split_rows_by_key(rows, "gvkey", [0.6, 0.4], 1234)
    train = training_layout(train)
    try:
        scaler = fit_scaler(train, "features", "scaled")
        model = fit_mlp(scaler.transform(train), [len(feats), 18, 2], 100, 128, 1234, features="scaled")
    finally:
        train.unpersist()
    return _confusion(model.transform(scaler.transform(test)), "mlp restatement")


def embedding_mlp_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiclass feed-forward network (64-5-4-10) on labelled embedding vectors,
    evaluated on a 40% holdout of vector ids."""
    e = read_table(spark, data_dir, "embeddings").where(F.col("embedding").isNotNull() & F.col("label").isNotNull())
    rows = e.select(
        "vec_id",
        array_to_vector(F.col("embedding").cast("array<double>")).alias("features"),
        F.col("label").cast("double").alias("label"),
    )
    train, test = split_rows_by_key(rows, "vec_id", [0.6, 0.4], 1234)
    train = training_layout(train)
    try:
        model = fit_mlp(train, [64, 5, 4, 10], 100, 128, 1234)
        correct = F.avg((F.col("label") == F.col("prediction")).cast("double"))
        train_rows, train_accuracy = model.transform(train).agg(F.count(F.lit(1)), correct).first()
    finally:
        train.unpersist()
    scored = model.transform(test)
    return scored.agg(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.count(F.lit(1)).cast("bigint").alias("test_rows"),
        F.lit(train_accuracy).cast("double").alias("train_accuracy"),
        correct.alias("accuracy"),
        F.countDistinct("label").cast("int").alias("classes"),
    )
