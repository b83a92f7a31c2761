"""What the misstatement classifiers say about firms and years: rankings, explanations,
overfitting and scores with only the knowledge of the time."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.evaluate import area_under_roc_by
from ledgerlens.operators.features import assemble, feature_columns, item_array
from ledgerlens.operators.models import fit_forest, fit_logistic, positive_probability, score
from ledgerlens.operators.ordered import number_rows
from ledgerlens.operators.tables import take_rows
from ledgerlens.plans import inputs
from ledgerlens.plans.modelling import FOREST_DEPTH, FOREST_SEED, FOREST_TREES, LOGISTIC_REG, holdout
from ledgerlens.session import run_folder
from ledgerlens.sources.readers import read_parquet
from ledgerlens.sources.writers import write_csv, write_parquet

LISTED_FIRMS = 100
SHOWN_ITEMS = 5


def latest_per_firm(panel: DataFrame) -> DataFrame:
    """Each firm's row of the latest fiscal year, the standard format and the latest delivery first."""
    order = F.struct("fyear", (F.col("datafmt") == "STD").alias("std"), "loaded_at")
    columns = [F.col(f"`{c}`") for c in panel.columns if c != "gvkey"]
    return panel.groupBy("gvkey").agg(F.max_by(F.struct(*columns), order).alias("row")).select("gvkey", "row.*")


def firm_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every firm by how likely its latest statement is misstated, as the headline forest sees
    it; the first hundred are written as CSV for auditors."""
    panel = inputs.written_panel(spark, data_dir)
    h = holdout(panel)
    try:
        forest = fit_forest(h.train, FOREST_TREES, FOREST_DEPTH, FOREST_SEED)
    finally:
        h.release()
    shown = ["gvkey", "conm", "tic", "fyear", "sic", "label"]
    scored = score(forest, assemble(latest_per_firm(panel), h.features), shown)
    ranked = number_rows(scored, [F.desc("probability"), F.asc("gvkey")])
    out = run_folder(spark, "firm_risk")
    write_parquet(ranked.select(
        F.col("rank").cast("int"), *shown[:-1], "probability", "prediction", "label", (F.col("prediction") == F.col("label")).alias("correct")), f"{out}/firms")
    firms = read_parquet(spark, f"{out}/firms")
    write_csv(take_rows(firms, LISTED_FIRMS, ["rank"]), f"{out}/first_firms", single_file=True)
    return firms


def train_test_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and area under ROC of the two main classifiers on the rows they learned from
    and on held-out firms."""
    h = holdout(inputs.written_panel(spark, data_dir))
    try:
        models = {"random forest": fit_forest(h.train, FOREST_TREES, FOREST_DEPTH, FOREST_SEED), "logistic regression": fit_logistic(h.train, LOGISTIC_REG)}
        scored = None
        for name, model in models.items():
            for side, rows in (("train", h.train), ("test", h.test)):
                part = score(model, rows, ["label"]).select(F.lit(name).alias("model_used"), F.lit(side).alias("side"), "*")
                scored = part if scored is None else scored.unionByName(part)
        path = f"{run_folder(spark, 'train_test')}/scores"
        write_parquet(scored, path)
    finally:
        h.release()
    scored, by = read_parquet(spark, path), ["model_used", "side"]
    counts = scored.groupBy(*by).agg(F.count("*").alias("rows"), F.count_if(F.col("prediction") == F.col("label")).alias("correct"))
    return counts.join(area_under_roc_by(scored, by, "probability", max_groups=4), by, "left").select(
        *by, "rows", "correct", (F.col("correct") / F.col("rows")).alias("accuracy"), "auc")


def statement_risk_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five items that raise the logistic model's score of a firm's latest statement most,
    measured from the item's mean over the training rows."""
    panel = inputs.written_panel(spark, data_dir)
    h = holdout(panel)
    try:
        model = fit_logistic(h.train, LOGISTIC_REG)
        means = h.train.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(h.features)]).first()
    finally:
        h.release()
    latest = positive_probability(model.transform(assemble(latest_per_firm(panel), h.features)))
    parts = F.array(*[
        F.struct((F.lit(-float(w)) * (F.col(f"`{c}`") - F.lit(float(m)))).alias("less"), F.lit(c).alias("item"), F.col(f"`{c}`").alias("value"))
        for c, w, m in zip(h.features, model.coefficients.toArray(), means)])
    ranked = latest.select("gvkey", "fyear", "probability", F.array_sort(parts).alias("parts"))
    others = F.aggregate(F.slice("parts", SHOWN_ITEMS + 1, len(h.features)), F.lit(0.0), lambda total, p: total - p["less"])
    rows = ranked.select("gvkey", "fyear", "probability", others.alias("other_items"), F.posexplode(F.slice("parts", 1, SHOWN_ITEMS)).alias("place", "p"))
    return rows.select(
        "gvkey", "fyear", (F.col("place") + 1).alias("rank"), "p.item", "p.value", (-F.col("p.less")).alias("contribution"), "other_items", "probability")


def known_misstatements(panel: DataFrame, enforcement: DataFrame) -> DataFrame:
    """``panel`` with ``known``, the date of the first release that tells of a row's misstatement."""
    releases = enforcement.where("compustat_name is not null and yeara is not null").groupBy(
        F.col("compustat_name").alias("_name"), F.col("yeara").alias("_year")).agg(F.min("release_date").alias("known"))
    return panel.join(releases, (F.col("conm") == F.col("_name")) & (F.col("fyear") == F.col("_year")), "left").drop("_name", "_year")


def walk_forward_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each fiscal year with a logistic model of the statements delivered and the
    misstatements known before that year.

    One fit per fiscal year runs over the same persisted rows; the coefficients, one small
    array per year, then meet the statements in a single pass.  Totals and the area under ROC
    per year are written beside the scores."""
    panel = inputs.panel(spark, data_dir)
    items = feature_columns(panel)
    out = run_folder(spark, "walk_forward")
    known = known_misstatements(panel, inputs.enforcement(spark, data_dir)).where("fyear is not null")
    write_parquet(known.select(*inputs.ROW_ID, "label", "known", item_array(items).alias("items")), f"{out}/rows")
    rows = read_parquet(spark, f"{out}/rows")
    years = [r[0] for r in rows.select("fyear").distinct().orderBy("fyear").collect()]
    learned = rows.select("fyear", "loaded_at", "known", array_to_vector("items").alias("features")).persist(StorageLevel.MEMORY_AND_DISK)

    def fit(year: int) -> tuple:
        train = learned.where((F.col("fyear") < year) & (F.col("loaded_at") < F.lit(datetime(year, 1, 1))))
        train = train.withColumn("label", F.coalesce(F.col("known") < F.lit(date(year, 1, 1)), F.lit(False)).cast("double"))
        n, p = train.agg(F.count("*"), F.count_if(F.col("label") == 1.0)).first()
        if p in (0, n):
            return year, n, p, None, None
        weight = F.when(F.col("label") == 1.0, (n - p) / n).otherwise(p / n)
        model = fit_logistic(train.withColumn("weight", weight), LOGISTIC_REG, weight="weight")
        return year, n, p, [float(w) for w in model.coefficients], float(model.intercept)

    try:
        with ThreadPoolExecutor(max_workers=8) as pool:
            fits = list(pool.map(fit, years))
    finally:
        learned.unpersist()
    models = spark.createDataFrame(fits, "fyear int, train_rows bigint, train_misstated bigint, _weights array<double>, _intercept double")
    odds = F.aggregate(F.zip_with("items", "_weights", lambda x, w: x * w), F.col("_intercept"), lambda total, x: total + x)
    write_parquet(rows.join(F.broadcast(models), "fyear").select(
        *inputs.ROW_ID, "label", "train_rows", "train_misstated", (1 / (1 + F.exp(-odds))).alias("probability")), f"{out}/scores")
    scores = read_parquet(spark, f"{out}/scores")
    totals = scores.groupBy("fyear").agg(F.count("probability").alias("scored"), F.count_if(F.col("label") == 1.0).alias("misstated"))
    aucs = area_under_roc_by(scores, ["fyear"], "probability", max_groups=len(years)).select("fyear", "auc")
    write_parquet(totals.join(aucs, "fyear", "left"), f"{out}/years")
    return scores
