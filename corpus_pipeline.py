"""From raw documents to training sequences: each stage takes the documents that the one
before it kept, as read back from the files they were written to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.jobs import surrogate_key, table
from ledgerlens.llm.mixing import mix, write_order
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.packing import pack
from ledgerlens.llm.rules import apply_quality_rules
from ledgerlens.llm.surrogates import replace_personal_data
from ledgerlens.session import run_folder


def passing_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return apply_quality_rules(docs, table(spark, sf_dir, "labels")).filter("rules.kept").drop("rules")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, which are 80 percent alike or more.

    Documents may lack a doc_id or share one: a hash of it and the text tells them apart."""
    path = f"{run_folder(spark, 'near_copies')}/keyed"
    docs.dropDuplicates(["doc_id", "text"]).withColumn("_key", F.xxhash64("doc_id", "text")).write.parquet(path)
    keyed = spark.read.parquet(path)
    kept = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), percent=80, bands=30).filter("kept")
    return keyed.join(kept.select(F.col("doc_id").alias("_key")), "_key", "left_semi").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data."""
    return replace_personal_data(docs, surrogate_key(spark)).drop("n_replaced")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, shuffled."""
    return write_order(mix(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the documents in training sequences."""
    return pack(docs)


STAGES = [
    ("quality rules", passing_rules),
    ("near duplicates", without_near_copies),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs, folder = table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
