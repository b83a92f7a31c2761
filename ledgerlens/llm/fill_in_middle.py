"""Fill-in-the-middle texts: two cuts between whole units, and the middle moved to the end."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What ends after a character, from nothing to a line: what ends a unit ends all smaller ones too.
UNITS = {"word": 1, "sentence": 2, "line": 3}
SPACES = np.array([32, *range(9, 14)], np.uint32)
MARKS = np.frombuffer(".!?".encode("utf-32-le"), np.uint32)
NEWLINE = 10


def boundary_classes(text: str) -> np.ndarray:
    """For each character of ``text``, the largest unit that ends after it (a value of
    ``UNITS``, or 0).  The text's last character ends a line."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    space = (codes <= 32) & np.isin(codes, SPACES)
    classes = np.zeros(len(codes), np.uint8)
    classes[1:] = space[1:] & ~space[:-1]
    after = np.flatnonzero(classes)
    classes[after[np.isin(codes[after - 1], MARKS)]] = UNITS["sentence"]
    classes[codes == NEWLINE] = UNITS["line"]
    classes[-1:] = UNITS["line"]
    return classes


class WaveletMatrix:
    """Counts of each symbol before any position, from one bit vector for each bit of the
    symbols.  Each level holds the symbols sorted stably by the bits above it."""

    def __init__(self, symbols: np.ndarray, bits: int = 2):
        self.size, self.levels = len(symbols), []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.concatenate([packed, np.zeros(8 + -len(packed) % 8, np.uint8)]).view(np.uint64)
            counts = np.bitwise_count(words)
            before = np.cumsum(counts, dtype=np.int64) - counts
            self.levels.append((bit, words, before, self.size - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, end: int) -> int:
        """How often ``symbol`` stands before position ``end``."""
        start = 0
        for bit, words, before, zeros in self.levels:
            ends = []
            for i in (start, end):
                ones = int(before[i >> 6]) + (int(words[i >> 6]) & (1 << (i & 63)) - 1).bit_count()
                ends.append(zeros + ones if symbol >> bit & 1 else i - ones)
            start, end = ends
        return end - start


class Boundaries:
    """The places between the units of a text."""

    def __init__(self, text: str, unit: str):
        self.matrix = WaveletMatrix(boundary_classes(text))
        self.ending = range(UNITS[unit], max(UNITS.values()) + 1)
        self.units = self.before(self.matrix.size)

    def before(self, end: int) -> int:
        """Units that end within the first ``end`` characters."""
        return sum(self.matrix.rank(c, end) for c in self.ending)

    def after(self, count: int) -> int:
        """The characters in the first ``count`` units, found by bisection on the ranks."""
        low, high = 0, self.matrix.size
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.before(middle) >= count else (middle + 1, high)
        return low


def draws(seed: int, key: str) -> list[Column]:
    """Four unsigned 32-bit numbers that ``seed`` and the column ``key`` decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, unit: str = "line", marks: Sequence[str] = ("<P>", "<S>", "<M>"), rate: int = 100,
                   suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """``docs`` (doc_id, text) with a struct column ``fim``: ``units`` of the text, ``form``,
    ``prefix_chars`` and ``middle_chars``, and the ``output``.

    Two cuts drawn from ``seed`` and doc_id split a text between ``unit``s (line, sentence
    or word) into prefix, middle and suffix, of which any may be empty.  With ``marks`` P, S
    and M, ``form`` psm is P prefix S suffix M middle, and spm, which ``suffix_first``
    percent take, is S suffix P prefix M middle.  A text stays as it is (form plain, null
    lengths) if it is empty or null, if it contains a mark, or if it is not among the
    ``rate`` percent of documents to transform.  Rows with equal doc_id and text get equal
    results; a null doc_id counts as an empty one."""
    if "fim" in docs.columns:
        raise ValueError("docs already has a column fim")

    @F.pandas_udf("units long, prefix_chars long, both_chars long")
    def cuts(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts, one, other in parts:
            found = []
            for text, a, b in zip(texts, one, other):
                places = Boundaries(text, unit)
                ends = sorted((a % (places.units + 1), b % (places.units + 1)))
                found.append((places.units, *map(places.after, ends)))
            yield pd.DataFrame(found, columns=["units", "prefix_chars", "both_chars"], dtype="int64")

    p, s, m = map(F.lit, marks)
    text, (h1, h2, h3, h4) = F.coalesce("text", F.lit("")), draws(seed, "doc_id")
    plain = (text == "") | text.contains(p) | text.contains(s) | text.contains(m) | (h3 % 100 >= rate)
    form = F.when(plain, "plain").when(h4 % 100 < suffix_first, "spm").otherwise("psm")
    cut = docs.withColumn("fim", F.struct(cuts(text, h1, h2).alias("cut"), form.alias("form")))
    first, both, form = F.col("fim.cut.prefix_chars"), F.col("fim.cut.both_chars"), F.col("fim.form")
    prefix, middle = F.substring(text, F.lit(1), first.cast("int")), F.substring(text, (first + 1).cast("int"), (both - first).cast("int"))
    suffix = F.substring(text, (both + 1).cast("int"), F.length(text))
    return cut.withColumn("fim", F.struct(
        F.col("fim.cut.units").alias("units"), form.alias("form"),
        F.when(form != "plain", first).alias("prefix_chars"), F.when(form != "plain", both - first).alias("middle_chars"),
        F.when(form == "psm", F.concat(p, prefix, s, suffix, m, middle))
        .when(form == "spm", F.concat(s, suffix, p, prefix, m, middle)).otherwise(text).alias("output"),
    ))


def restored(output: Column, form: Column, marks: Sequence[str] = ("<P>", "<S>", "<M>")) -> Column:
    """The text that :func:`fill_in_middle` turned into ``output``."""
    parts = F.split(output, "|".join(map(re.escape, marks)), -1)
    in_order = lambda *at: F.concat(*[parts[k] for k in at])
    return F.when(form == "psm", in_order(1, 3, 2)).when(form == "spm", in_order(2, 3, 1)).otherwise(output)
