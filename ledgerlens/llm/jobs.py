"""Jobs over the tables of a data folder: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.byte_classifier import score_quality, train_network
from ledgerlens.llm.chat_format import conversation_digests, format_conversations, read_turns
from ledgerlens.llm.fill_in_middle import fill_in_middle, restored
from ledgerlens.llm.mixing import mix
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.near_vectors import near_vectors
from ledgerlens.llm.packing import pack
from ledgerlens.llm.repeated_passages import repeated_passages
from ledgerlens.llm.rules import apply_quality_rules
from ledgerlens.llm.secret_scan import scan_secrets
from ledgerlens.llm.spelling import spelling_variants
from ledgerlens.llm.surrogates import replace_personal_data
from ledgerlens.llm.token_files import read_token_files, write_token_files
from ledgerlens.session import run_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates depend on: the setting ``spark.ledgerlens.surrogateKey``."""
    return spark.conf.get("spark.ledgerlens.surrogateKey", "ledgerlens")


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, tokens and keys in every document, by kind and place."""
    return scan_secrets(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into training sequences of at most 2,048 tokens."""
    return pack(table(spark, data_dir, "documents"))


def personal_data_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data."""
    return replace_personal_data(table(spark, data_dir, "documents"), surrogate_key(spark))


def passages_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of over 50 words that stands in several documents, place by place."""
    return repeated_passages(table(spark, data_dir, "documents"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of near copies it belongs to and whether it is kept."""
    return near_duplicates(table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and checksum as read back from the token files written."""
    path = run_folder(spark, "token_files")
    write_token_files(table(spark, data_dir, "documents"), path)
    return read_token_files(spark, path)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, from labels of four fifths of the documents; the
    others, marked as held out, can be used to judge it."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_quality(docs.select("doc_id", "text"), train_network(docs, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vector, its near copies of the same label and the group it belongs to."""
    return near_vectors(table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources at target weights takes."""
    mixed = mix(table(spark, data_dir, "documents")).select("doc_id", "mix.*")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("taken")).alias("taken"), "shards")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts that quality rules use, and whether every document passes them."""
    return apply_quality_rules(table(spark, data_dir, "documents"), table(spark, data_dir, "labels")).select("doc_id", "rules.*")


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut and rearranged to train filling in its middle, with digests of
    the result and of the text that it gives back."""
    cut = fill_in_middle(table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "fim.*")
    return cut.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Writes ``turns`` as token ids with a loss mask, and tells what is read back from there."""
    path = run_folder(turns.sparkSession, "conversations")
    format_conversations(turns).write.parquet(path)
    return conversation_digests(read_turns(turns.sparkSession.read.parquet(path)))


def spelling_groups(docs: DataFrame) -> DataFrame:
    """Every frequent word of ``docs`` with the spelling that it is a variant of."""
    return spelling_variants(docs)
