"""Quality rules whose cutoff is chosen on labelled documents, with a bound on how many good
documents they reject."""

from __future__ import annotations

from math import exp, lgamma, log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlens.session import run_folder

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
#: What the rules bound: the share of the first count in the second.
MEASURES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "repeats": ("n_repeat_words", "n_words"),
    "lines": ("n_dup_lines", "n_words"),
}
#: Documents have a level from 0 to this.
LEVELS = 400


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in three-word windows found twice or more."""
    if len(words) < 4:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    pairs, size = ids[:-1] * len(number) + ids[1:], len(number)
    if size > 1 << 20:  # else a window's number could overflow
        _, pairs = np.unique(pairs, return_inverse=True)
    windows = pairs[:-1] * size + ids[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    again = np.flatnonzero(np.isin(windows, twice))
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[again + k] = True
    return int(covered.sum())


def count_text(text: str | None) -> tuple[int, ...]:
    text = text or ""
    data = text.encode()
    words = data.split()  # at ASCII white space
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(data) - len(data.translate(None, CAPITALS)),
        text.count("!") + text.count("?"),
    )


@F.pandas_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def text_counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([count_text(t) for t in texts], columns=COUNTS)


def chance_of_at_most(k: int, n: int, share: float) -> float:
    """The chance of ``k`` or fewer hits in ``n`` draws that each hit with chance
    ``share``; 1 where ``k`` is no less than expected."""
    if k >= n * share:
        return 1.0
    term = exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(share) + (n - k) * log1p(-share))
    total = 0.0
    while k >= 0 and term > total * 1e-17:
        total += term
        term *= k / (n - k + 1) * (1 - share) / share
        k -= 1
    return total


def choose_cutoff(levels: np.ndarray, good: np.ndarray, bad: np.ndarray, share: float, risk: float) -> int:
    """The level above which to reject: that which rejects most bad less good documents,
    among those proven to reject at most ``share`` of the good ones.

    Cutoffs are tested from the loosest to the tightest until one fails, so that ``risk``
    bounds the chance that any passing one is wrong.  ``LEVELS``, which rejects nothing, if
    not even the loosest passes or no cutoff is of use."""
    n, best, cutoff = int(good.sum()), 0, LEVELS
    for level in range(LEVELS - 1, -1, -1):
        above = levels > level
        rejected = int(good[above].sum())
        if chance_of_at_most(rejected, n, share) > risk:
            break
        gain = int(bad[above].sum()) - rejected
        if gain > best:
            best, cutoff = gain, level
    return cutoff


def base_failed(n_words, n_repeat_words):
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def measures(counts: str) -> dict[str, Column]:
    return {name: F.col(f"{counts}.{a}") / F.greatest(F.col(f"{counts}.{b}"), F.lit(1)) for name, (a, b) in MEASURES.items()}


def level(counts: str, usual: dict[str, tuple[float, float]]) -> Column:
    """How far the most unusual measure lies above its median, in tenths of ``usual``
    (median, spread)."""
    far = [F.ceil(10 * (x - F.lit(usual[name][0])) / F.lit(usual[name][1])) for name, x in measures(counts).items()]
    return F.least(F.greatest(F.lit(0), *far), F.lit(LEVELS)).cast("int")


def fit_cutoffs(docs: DataFrame, labels: DataFrame, stratum: str, share: float,
                risk: float) -> tuple[dict[str, tuple[float, float]], DataFrame, int]:
    """What is usual for each measure, the cutoff of each ``stratum`` (stratum, cutoff) that
    has labels enough to prove one, and the cutoff of all others.

    A fifth of the labelled good documents that pass the base rules says what is usual, which
    makes one level of all measures.  On the rest, exact binomial bounds hold the share of
    good documents above the cutoff below ``share``, in every such stratum and in the others
    taken together, at once with confidence ``1 - risk``.  If the others together are too few
    as well, their cutoff is proven on all strata."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "quality_rules")
    quality = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).filter("quality is not null")
    counts = docs.select("doc_id", F.col(stratum).alias("stratum"), text_counts("text").alias("c")).join(quality, "doc_id")
    counts.filter(~base_failed(F.col("c.n_words"), F.col("c.n_repeat_words"))) \
        .select("stratum", "c", (F.col("quality") == 1).alias("good"), (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("sample")) \
        .write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    middle = counts.filter("good and sample").agg(*(F.percentile_approx(x, [0.5, 0.99], 10_000).alias(name) for name, x in measures("c").items())).first()
    usual = {name: (low, high - low + 0.005) for name in MEASURES for low, high in [middle[name] or (0.0, 0.0)]}

    counts.filter("not (good and sample)").groupBy("stratum", level("c", usual).alias("level")) \
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found").withColumn("n", F.sum("good").over(Window.partitionBy("stratum")))
    least = log(risk) / log1p(-share)  # fewer good documents prove nothing, even if none is rejected
    tests = found.filter(F.col("n") >= least).select("stratum").distinct().count() + 1
    least = log(risk / tests) / log1p(-share)
    others = found.filter(F.col("n") < least)
    if (others.agg(F.sum("good")).first()[0] or 0) < least:
        others = found
    others = others.groupBy("level").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).toPandas()

    def choose(part: pd.DataFrame) -> int:
        return choose_cutoff(*(part[c].to_numpy() for c in ("level", "good", "bad")), share, risk / tests)

    found.filter(F.col("n") >= least).groupBy("stratum").applyInPandas(
        lambda part: part[["stratum"]].head(1).assign(cutoff=choose(part)),
        f"stratum {docs.schema[stratum].dataType.simpleString()}, cutoff int",
    ).write.parquet(f"{folder}/cutoffs")
    return usual, spark.read.parquet(f"{folder}/cutoffs"), choose(others)


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", share: float = 0.02,
                        risk: float = 0.05) -> DataFrame:
    """``docs`` (doc_id, text, and the ``stratum`` column) with a column ``rules``: its
    counts, ``base_failed`` and ``kept``.

    Documents of under 50 words, or with over half their words in repeated three-word
    windows, fail the base rules.  Others are rejected if any measure is further above what is
    usual than the cutoff that :func:`fit_cutoffs` proved on ``labels`` (doc_id, quality) for
    their stratum or, where that has too few labels, for all such strata together.  A null
    text counts as empty, null strata are one stratum, repeated rows are judged alike, and of
    several labels of one document the lowest counts."""
    usual, cutoffs, other = fit_cutoffs(docs, labels, stratum, share, risk)
    cutoffs = cutoffs.select(F.col("stratum").alias("_stratum"), F.col("cutoff").alias("_cutoff"))
    counted = docs.withColumn("_counts", text_counts("text"))
    joined = counted.join(cutoffs, counted[stratum].eqNullSafe(F.col("_stratum")), "left")
    c = {name: F.col(f"_counts.{name}") for name in COUNTS}
    failed = base_failed(c["n_words"], c["n_repeat_words"])
    rejected = failed | (level("_counts", usual) > F.coalesce("_cutoff", F.lit(other)))
    rules = F.struct(*(v.alias(k) for k, v in c.items()), failed.alias("base_failed"), (~rejected).alias("kept"))
    return joined.withColumn("rules", rules).drop("_stratum", "_cutoff", "_counts")
