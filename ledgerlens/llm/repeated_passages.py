"""Passages that repeat across documents, found by chunks whose ends depend on content."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.near_duplicates import WordHashes
from ledgerlens.session import run_folder

FACTOR = 0x9E3779B97F4A7C15


def gear(words: np.ndarray) -> np.ndarray:
    """The rolling hash at each word: the last one shifts by a byte, and the word's value is
    added, so that eight words count."""
    for k in (1, 2, 4):
        words = words.copy() if k > 1 else words.astype(np.uint64)
        words[k:] += words[:-k] << np.uint64(8 * k)
    return words


def lowest(values: np.ndarray, span: int) -> np.ndarray:
    """The places of the lowest value, the last of equal ones, in any ``span`` in a row."""
    span = min(span, len(values))
    windows = np.lib.stride_tricks.sliding_window_view(values[::-1], span)[::-1]
    return np.unique(np.arange(span, len(values) + 1) - windows.argmin(axis=1) - 1)


def chunk_ends(words: np.ndarray, span: int) -> np.ndarray:
    """Where chunks end: after the words with the lowest rolling hash in ``span`` words.  No
    chunk is longer than that, and equal passages are cut alike inside."""
    return np.union1d(lowest(gear(words), span) + 1, [len(words)])


def range_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the words in each range, the same wherever it stands."""
    back = np.uint64(pow(FACTOR, -1, 2**64))
    powers = np.cumprod(np.full(len(words), FACTOR, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])
    inverse = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(len(words), back, np.uint64))])
    mixed = (sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ mixed >> np.uint64(29)).view(np.int64)


def word_values(data: bytes, known: WordHashes) -> np.ndarray:
    words = data.split()
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def repeated_passages(docs: DataFrame, words: int = 51, slack: int = 6, span: int = 16) -> DataFrame:
    """Every passage of ``words`` or more words that occurs in several documents of ``docs``
    (doc_id, text), once for each place: doc_id, ``start_word`` (words before it), ``n_words``, the
    smallest doc_id that has it (``first_doc_id``), and ``removable``, which is false where it
    stands for the first time.

    Chunks that other texts have too show where to look.  There runs of ``words - slack`` words
    are compared, the one of lowest hash in any ``slack + 1``.  So a passage is found whatever
    stands around it, none shorter than a run is, and up to ``slack`` words at either end may be
    left out.  Texts equal as a whole are searched once, and are one passage each.

    White space and its kind do not count.  Texts with fewer words, null ones and rows without
    a doc_id have no passages; rows that share a doc_id are one document."""
    size = words - slack
    if size < 2 * span + 8:
        raise ValueError("a run must hold a chunk and the words that set its ends")
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "repeated_passages")
    texts = docs.filter("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("key"))

    def chunks(batches):
        known = WordHashes()
        for batch in batches:
            counts, found = [], []
            for text in batch["text"]:
                values = word_values(text.encode(), known)
                ends = chunk_ends(values, span) if len(values) >= words else np.empty(0, np.int64)
                counts.append(len(values))
                found.append(np.unique(range_hashes(values, np.concatenate([[0], ends[:-1]]), ends)) if len(ends) else [])
            yield batch[["doc_id", "key"]].assign(n_words=counts, chunks=found)

    texts.mapInPandas(chunks, "doc_id long, key long, n_words long, chunks array<long>").write.parquet(f"{folder}/chunked")
    chunked = spark.read.parquet(f"{folder}/chunked").filter(F.col("n_words") >= words)
    first = chunked.groupBy("key").agg(F.min("doc_id").alias("first_doc_id"), F.count("*").alias("copies")).withColumnRenamed("key", "_key")
    one_each = chunked.join(first, (F.col("key") == F.col("_key")) & (F.col("doc_id") == F.col("first_doc_id")))
    each = one_each.select("doc_id", F.explode("chunks").alias("chunk"))
    shared = each.groupBy("chunk").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).filter("least < most").select("chunk")
    marked = each.join(shared, "chunk").groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("chunk").alias("chunks"))
    marked.write.parquet(f"{folder}/marked")

    def runs(batches):
        known = WordHashes()
        for batch in batches:
            out = []
            for text, own in zip(batch["text"], batch["chunks"]):
                values = word_values(text.encode(), known)
                if len(values) < size:  # another row of the same doc_id
                    out.append((np.empty(0, np.int64), np.empty(0, np.int64)))
                    continue
                ends = chunk_ends(values, span)
                starts = np.concatenate([[0], ends[:-1]])
                hit = np.isin(range_hashes(values, starts, ends), own)
                change = np.zeros(len(values) + 1, np.int64)  # runs that hold a shared chunk
                np.add.at(change, np.maximum(ends[hit] - size, 0), 1)
                np.add.at(change, starts[hit] + 1, -1)
                at = np.arange(len(values) - size + 1)
                hashes = range_hashes(values, at, at + size)
                at = lowest(hashes, slack + 1)
                at = at[np.cumsum(change)[at] > 0]
                out.append((at, hashes[at]))
            yield pd.DataFrame({
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(at) for at, _ in out]),
                "at": np.concatenate([at for at, _ in out] or [[]]).astype(np.int32), "run": np.concatenate([h for _, h in out] or [[]]).astype(np.int64),
            })

    searched = texts.join(spark.read.parquet(f"{folder}/marked"), F.col("doc_id") == F.col("_doc")).select("doc_id", "text", "chunks")
    searched.mapInPandas(runs, "doc_id long, at int, run long").write.parquet(f"{folder}/runs")
    found = spark.read.parquet(f"{folder}/runs")
    again = found.groupBy("run").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("most")).filter("first_doc_id < most").drop("most")
    placed = found.join(again, "run").withColumn("removable", F.col("doc_id") != F.col("first_doc_id"))
    in_order = Window.partitionBy("doc_id", "removable").orderBy("at")
    begins = F.coalesce(F.col("at") - F.lag("at").over(in_order) > slack + 1, F.lit(True))
    passages = placed.withColumn("begins", begins.cast("int")).withColumn("passage", F.sum("begins").over(in_order)) \
        .groupBy("doc_id", "removable", "passage").agg(
            F.min("at").cast("long").alias("start_word"), (F.max("at") - F.min("at") + size).cast("long").alias("n_words"), F.min("first_doc_id").alias("first_doc_id"))
    whole = chunked.join(first.filter("copies > 1"), F.col("key") == F.col("_key")).select(
        "doc_id", F.lit(0).cast("long").alias("start_word"), "n_words", "first_doc_id", (F.col("doc_id") != F.col("first_doc_id")).alias("removable"))
    return passages.select(*whole.columns).unionByName(whole)
