"""Token files: ids in 64-bit words, in the order of their documents."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.encoding import encoder, read_tokenizer

#: Ids in a word and bits of each, by selector.  Selector 15 is the escape: the whole next word is one id.
LAYOUTS = [(1, 60), (2, 30), (3, 20), (4, 15), (5, 12), (6, 10), (7, 8), (8, 7), (10, 6), (12, 5), (15, 4), (20, 3), (30, 2), (60, 1)]
ESCAPE = 15

BLOCKS = "part int, block int, ids_before long, n_ids long, doc_ids array<long>, doc_lengths array<long>, words binary"


def pack_words(ids: np.ndarray) -> np.ndarray:
    """Unsigned ``ids`` as 64-bit words: a selector in the upper four bits, and below it
    as many of the next ids as fit, the first lowest."""
    ids, n = ids if ids.dtype.kind == "u" else ids.astype(np.uint64), len(ids)
    padded = np.concatenate([ids, np.zeros(60, ids.dtype)])
    best = np.full(n, ESCAPE, np.uint8)
    at, joined, seen = np.arange(n), np.zeros(n, ids.dtype), 0
    for selector, (count, bits) in enumerate(LAYOUTS):  # what fits a denser layout fits the ones before it
        for k in range(seen, count):
            joined |= padded[at + k]
        fits, seen = joined < 1 << bits, count
        if not fits.all():
            at, joined = at[fits], joined[fits]
        if not len(at):
            break
        best[at] = selector
    step = np.array([c for c, _ in LAYOUTS] + [0, 1])[best].tolist()
    starts, i = [], 0
    while i < n:
        starts.append(i)
        i += step[i]
    starts = np.array(starts, np.int64)
    chosen = best[starts]
    place = np.arange(len(starts)) + np.cumsum(chosen == ESCAPE) - (chosen == ESCAPE)
    words = np.zeros(len(starts) + int((chosen == ESCAPE).sum()), np.uint64)
    for selector, (count, bits) in enumerate(LAYOUTS):
        own = np.flatnonzero(chosen == selector)
        word = np.full(len(own), selector << 60, np.uint64)
        for k in range(count if len(own) else 0):
            word |= padded[starts[own] + k].astype(np.uint64) << np.uint64(bits * k)
        words[place[own]] = word
    escaped = np.flatnonzero(chosen == ESCAPE)
    words[place[escaped]] = np.uint64(ESCAPE << 60)
    words[place[escaped] + 1] = padded[starts[escaped]]
    return words


def unpack_words(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ids of ``words``."""
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    raw = np.zeros(len(words), bool)
    for i in np.flatnonzero(selectors == ESCAPE).tolist():  # rare: an escaped id may look like an escape itself
        raw[i + 1 : i + 2] = not raw[i]
    counts = np.array([c for c, _ in LAYOUTS] + [0, 0])[selectors]
    counts[raw] = 1
    starts = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint64)
    for selector, (count, bits) in enumerate(LAYOUTS):
        own = np.flatnonzero((selectors == selector) & ~raw)
        for k in range(count if len(own) else 0):
            ids[starts[own] + k] = words[own] >> np.uint64(bits * k) & np.uint64((1 << bits) - 1)
    ids[starts[raw]] = words[raw]
    return ids[:n]


def write_token_files(docs: DataFrame, path: str, end_id: int = 2, tokenizer: str = "byte_bpe_50k.json",
                      folder: str | None = None, block_ids: int = 1 << 17) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids to ``path`` by ascending doc_id.

    Each document is its token ids and ``end_id``; a null or empty text is ``end_id``
    alone, null doc_ids come first, rows with one doc_id follow each other.  Files are
    Parquet: rows of some ``block_ids`` ids in whole documents, with the number of ids
    before the block in its part, the documents' ids and lengths, and the packed words.
    Any block can be decoded by itself."""
    spec = read_tokenizer(tokenizer, folder)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(spec), np.uint32(end_id).tobytes()
        part, block, before = TaskContext.get().partitionId(), 0, 0
        doc_ids, texts, size = [], [], 0

        def row():
            nonlocal block, before, doc_ids, texts, size
            ids = np.frombuffer(b"".join(texts), "<u4")
            words = pack_words(ids).astype("<u8").tobytes()
            out = (part, block, before, len(ids), doc_ids, [len(t) // 4 for t in texts], words)
            block, before, doc_ids, texts, size = block + 1, before + len(ids), [], [], 0
            return pd.DataFrame([out], columns=[c.split()[0] for c in BLOCKS.split(", ")])

        for batch in batches:
            for k in range(0, len(batch), 1000):
                some = batch[k : k + 1000]
                for doc_id, ids in zip(some["doc_id"], encode.encode(some["text"].tolist())):
                    doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                    texts.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= block_ids:
                        yield row()
        if texts:
            yield row()

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(run, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the token files at ``path``: doc_id, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` of their decoded ids.

    Only one total for each part is added up in order; blocks are decoded side by side."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    first, at = {}, 0
    for part, n in totals:
        first[part], at = at, at + n

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                ids = unpack_words(np.frombuffer(b.words, "<u8"), b.n_ids).astype("<u4").tobytes()
                lengths = np.array(b.doc_lengths, np.int64)
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(memoryview(ids)[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(i) else int(i) for i in b.doc_ids], "Int64"),
                    "start": first[b.part] + b.ids_before + ends - lengths, "n_tokens": lengths, "ids_crc32": sums,
                })

    return blocks.mapInPandas(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
