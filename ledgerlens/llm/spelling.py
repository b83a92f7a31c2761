"""Spelling variants: words one edit apart, each led to the most frequent of its kind."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import run_folder

WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: 64-bit words of a filter's segment, and the bits that a value sets in one of them.
SEGMENT, BITS_SET = 1 << 14, 5
SHAPE = np.random.default_rng(13).integers(0, 2**63, 2, np.uint64) * np.uint64(2) + np.uint64(1)


def words_of(text: str | None) -> list[str]:
    """The runs of Latin letters in ``text``, A-Z in lower case."""
    return WORD.findall((text or "").encode().lower().decode())


def word_counts(docs: DataFrame, least_length: int = 5, keep: int = 200_000) -> DataFrame:
    """(word, n) over all texts.  A task adds up its words, and passes its counts on
    whenever it holds more than ``keep`` of them."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(words_of(text))
                if len(total) > keep:
                    yield rows(total)
                    total.clear()
        yield rows(total)

    def rows(total: Counter[str]) -> pd.DataFrame:
        found = [(w, n) for w, n in total.items() if len(w) >= least_length]
        return pd.DataFrame(found, columns=["word", "n"])

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def powers(length: int) -> np.ndarray:
    """A factor for each place of a word."""
    return np.cumprod(np.full(length, SHAPE[0]))


def code_points(words: list[str]) -> np.ndarray:
    """One row for each of ``words``, which are equally long."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64).reshape(len(words), -1)


def letter_values(letters: np.ndarray) -> np.ndarray:
    mixed = (letters.astype(np.uint64) + np.uint64(1)) * SHAPE[1]
    return mixed ^ mixed >> np.uint64(29)


def places(sums: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit word of a filter of ``size`` words that each hash falls in, and its bits there."""
    mixed = (sums ^ sums >> np.uint64(32)) * SHAPE[1]
    mixed ^= mixed >> np.uint64(29)
    bits = np.zeros_like(mixed)
    for k in range(BITS_SET):
        bits |= np.uint64(1) << (mixed >> np.uint64(6 * k) & np.uint64(63))
    return (mixed >> np.uint64(32)) * np.uint64(size) >> np.uint64(32), bits


def bloom_filters(spark: SparkSession, words: DataFrame, bits_each: int = 32, most_bytes: int = 1 << 27) -> dict[int, np.ndarray]:
    """A blocked Bloom filter of ``words`` for each length.

    Tasks fill segments of the filters, and only these reach the driver.  All filters take
    ``bits_each`` bits a word but at most some ``most_bytes``: beyond that they are fuller and
    let more through, which costs time later on but changes no result."""
    length = F.length("word")
    counts = {r[0]: r[1] for r in words.groupBy(length).count().collect()}
    share = min(1.0, most_bytes * 8 / (bits_each * max(1, sum(counts.values()))))
    sizes = {k: max(1, int(n * bits_each * share) // 64) for k, n in counts.items()}

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k, some in batch.groupby(batch["word"].str.len())["word"]:
                at, bits = places((letter_values(code_points(list(some))) * powers(k)).sum(axis=1), sizes[k])
                yield pd.DataFrame({"length": k, "segment": at // SEGMENT, "at": at % SEGMENT, "bits": bits.view(np.int64)}).astype({"segment": int, "at": int})

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filled: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for key, some in batch.groupby(["length", "segment"]):
                into = filled.setdefault(key, np.zeros(SEGMENT, np.int64))
                into[some["at"]] = some["bits"]
        yield pd.DataFrame([(*key, w.tobytes()) for key, w in filled.items()], columns=["length", "segment", "bits"])

    filters = {k: np.zeros(size, np.uint64) for k, size in sizes.items()}
    key = ["length", "segment"]
    slots = words.select("word").mapInPandas(spread, "length int, segment int, at int, bits long").groupBy(*key, "at").agg(F.bit_or("bits").alias("bits"))
    for k, segment, bits in slots.repartition(*key).mapInPandas(fill, "length int, segment int, bits binary").toLocalIterator():
        part = filters[k][segment * SEGMENT :][:SEGMENT]
        part[:] = np.frombuffer(bits, np.uint64)[: len(part)]
    return filters


def close_candidates(words: DataFrame, filters: dict[int, np.ndarray], letters: str, at_once: int = 1 << 20) -> DataFrame:
    """(word, n, other): each string one edit from ``word`` that the filters hold, or seem to.

    Edits are a deleted letter or one replaced by a later of ``letters``: of two words one edit
    apart, one leads to the other so.  An edit changes a word's hash by one term, so strings are
    only built for what the filters let through."""
    spark = words.sparkSession
    shared, alphabet = spark.sparkContext.broadcast(filters), np.array(sorted(map(ord, letters)), np.uint64)

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filters, values = shared.value, letter_values(alphabet)

        def held(sums: np.ndarray, k: int) -> np.ndarray:
            at, bits = places(sums, len(filters[k]))
            return filters[k][at] & bits == bits

        for batch in batches:
            for k, some in batch.groupby(batch["word"].str.len()):
                step = max(1, at_once // (k * len(alphabet)))
                for start in range(0, len(some), step):
                    yield from edits(some[start : start + step], k, values, held)

    def edits(some: pd.DataFrame, k: int, values: np.ndarray, held) -> Iterator[pd.DataFrame]:
        texts, factors, found = list(some["word"]), powers(k), []
        codes = code_points(texts)
        terms = letter_values(codes) * factors
        sums = terms.sum(axis=1)
        width = max(1, at_once // (len(texts) * len(alphabet)))
        for low in range(0, k, width):  # a very long word is taken in stretches
            own = codes[:, low : low + width, None]
            changed = (sums[:, None] - terms[:, low : low + width])[:, :, None] + factors[low : low + width, None] * values
            for row, place, new in zip(*(x.tolist() for x in np.nonzero((alphabet > own) & held(changed, k)))):
                text, place = texts[row], low + place
                found.append((row, text[:place] + chr(int(alphabet[new])) + text[place + 1 :]))
        if k - 1 in filters:
            earlier = np.cumsum(terms, axis=1) - terms
            later = letter_values(codes[:, 1:]) * factors[:-1]  # the letters after the deleted one move up a place
            rest = np.concatenate([np.cumsum(later[:, ::-1], axis=1)[:, ::-1], np.zeros((len(texts), 1), np.uint64)], axis=1)
            once = np.ones(codes.shape, bool)
            once[:, :-1] = codes[:, :-1] != codes[:, 1:]  # of equal letters in a row, the last stands for all
            for row, place in zip(*(x.tolist() for x in np.nonzero(once & held(earlier + rest, k - 1)))):
                found.append((row, texts[row][:place] + texts[row][place + 1 :]))
        if found:
            rows, others = zip(*found)
            yield pd.DataFrame({"word": some["word"].to_numpy()[list(rows)], "n": some["n"].to_numpy()[list(rows)], "other": others})

    return words.select("word", "n").repartition(F.xxhash64("word")).mapInPandas(probe, "word string, n long, other string")


def last_forms(forms: DataFrame, folder: str) -> DataFrame:
    """(word, root) of every row of ``forms`` (word, form) by following forms to the last.

    Each round doubles the steps that a row has taken.  A form is at least twice as frequent
    as its word, so chains are short and a few rounds do."""
    spark, k = forms.sparkSession, 0
    rows = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        rows.write.parquet(f"{folder}/roots-{k}")
        rows, k = spark.read.parquet(f"{folder}/roots-{k}"), k + 1
        if rows.filter("moved").isEmpty():
            return rows.drop("moved")
        further = rows.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        rows = rows.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved"))


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word in ``docs`` (text) that has
    ``least_length`` letters and stands there ``least_count`` times or more.

    Words are near if one letter inserted, deleted or replaced makes one the other.  A word's
    ``form`` is its most frequent near word (ties: the first in code-point order) if that is at
    least ``ratio`` times as frequent, else null; ``root`` is where forms lead in the end, the
    word itself without one.  Null and empty texts have no words; repeated rows count each
    time; without any words there are no rows."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "spelling")
    word_counts(docs, least_length).filter(F.col("n") >= least_count).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    letters = "".join(r[0] for r in words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect())
    found = close_candidates(words, bloom_filters(spark, words), letters)
    pairs = found.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    near = pairs.select("word", "n", "other", "other_n").unionByName(
        pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    frequent = -F.col("best.n") >= ratio * F.col("n")
    words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.other")).alias("form"), F.when(frequent, -F.col("best.n")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = last_forms(forms.filter("form is not null").select("word", "form"), folder)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
