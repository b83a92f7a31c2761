"""Deliveries in text files: the enforcement table, the analyst feed and the training vectors."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.preparation import STATEMENT_FEATURE_VECTORS_SQL, statement_feature_vectors
from ledgerlens.operators.features import feature_columns
from ledgerlens.session import run_folder
from ledgerlens.sources.readers import read_csv_exactly, read_libsvm
from ledgerlens.sources.schemas import ENFORCEMENT, EPS_ESTIMATES, FIRM_STATEMENTS
from ledgerlens.sources.writers import write_labelled_vectors, write_parquet


def enforcement_delivery(spark: SparkSession, path: str) -> DataFrame:
    """The enforcement table from its CSV delivery at ``path``, with columns found by name and
    free text as it was written, line breaks included."""
    return read_csv_exactly(spark, path, ENFORCEMENT)


def estimates_delivery(spark: SparkSession, path: str) -> DataFrame:
    """The analyst feed from CSV files without a header, codes kept as text."""
    return read_csv_exactly(spark, path, EPS_ESTIMATES, header=False)


def labelled_vectors_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand the training vectors to other learners as text files of labelled sparse vectors,
    with a table of what each position means, and read them back."""
    out = run_folder(spark, "labelled_vectors")
    vectors = statement_feature_vectors(spark, data_dir)
    write_labelled_vectors(vectors, f"{out}/vectors")
    items = feature_columns(spark.createDataFrame([], FIRM_STATEMENTS))
    write_parquet(spark.createDataFrame(list(enumerate(items, 1)), "position int, item string"), f"{out}/positions")
    features = vector_to_array("features")
    return read_libsvm(spark, f"{out}/vectors", len(items)).select(
        "label", F.size(F.filter(features, lambda x: x != 0)).alias("non_zero"), features.alias("features"))


LABELLED_VECTORS_FILE_SQL = f"""
SELECT label, CAST(len(list_filter(features, lambda x: x <> 0)) AS INTEGER) AS non_zero, features FROM ({STATEMENT_FEATURE_VECTORS_SQL}) v
"""
