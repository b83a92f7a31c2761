"""Matching company names by the words they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A word in more than this share of the names counts as common.  A name has few words, so
# there are at most some thousands of them, whatever the number of names.
COMMON_SHARE = 0.001


def name_words(name: str):
    """The distinct words of a name: unbroken runs of letters and digits, upper-cased."""
    runs = F.regexp_extract_all(F.col(name), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(runs, F.upper)))


def _rarest_first(sets: DataFrame, common: DataFrame) -> DataFrame:
    """Order the words of each set alike everywhere, common words last."""
    words = sets.select("words", F.explode("words").alias("word")).join(F.broadcast(common), "word", "left")
    ranked = words.groupBy("words").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("names", F.lit(0)).alias("names"), "word"))).alias("_r"))
    return ranked.select("words", F.size("words").alias("size"), F.col("_r.word").alias("ordered"))


def _at_least(size, percent: int):
    """Words that a name of ``size`` words must share with one as alike as ``percent``."""
    return F.ceil(size * percent / 100).cast("int")


def similar_names(left: DataFrame, right: DataFrame, percent: int = 70) -> DataFrame:
    """For each distinct name of ``left`` (name): ``match``, the name of ``right`` (name) that
    shares most of its words with it, their ``similarity`` (words in both over words in
    either) and the number of ``candidates`` that reach ``percent``.

    Two sets that alike share one of their first words, if each puts its rarest first and
    the last ones (as many as must be shared, less one) are left out.  So only names that
    share such a word and are of fitting lengths meet, and none that should is missed.
    Names of the same words are compared once.  Ties go to the first name in code-point
    order; a name without words matches nothing; NULLs are left out."""
    names = {side: df.where(F.col("name").isNotNull()).select("name").distinct().withColumn("words", name_words("name"))
             for side, df in (("left", left), ("right", right))}
    sets = {side: df.where(F.size("words") > 0).groupBy("words").agg(F.min("name").alias("first"), F.count("*").alias("names"))
            for side, df in names.items()}
    every = sets["left"].select("words").unionByName(sets["right"].select("words"))
    total = every.agg(F.count("*")).scalar()
    common = every.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("names")).where(
        F.col("names") > COMMON_SHARE * total)
    ordered = {side: _rarest_first(df, common) for side, df in sets.items()}

    def prefixes(side: str) -> DataFrame:
        kept = F.slice("ordered", F.lit(1), F.col("size") - _at_least(F.col("size"), percent) + 1)
        return ordered[side].withColumn("prefix", kept).withColumn("word", F.explode("prefix"))

    fitting = F.sequence(_at_least(F.col("size"), percent), F.floor(F.col("size") * 100 / percent).cast("int"))
    a = prefixes("left").select("word", F.explode(fitting).alias("size"), F.col("words").alias("a"), F.col("prefix").alias("pa"))
    b = prefixes("right").select("word", "size", F.col("words").alias("b"), F.col("prefix").alias("pb"))
    both = F.size(F.array_intersect("a", "b"))
    either = F.size("a") + F.size("b") - both
    once = F.array_intersect("pa", "pb")[0] == F.col("word")  # of several shared first words, one makes the pair
    pairs = a.join(b, ["word", "size"]).where(once & (100 * both >= percent * either)).select("a", "b", (both / either).alias("similarity"))
    best = pairs.join(sets["right"], pairs["b"] == sets["right"]["words"]).groupBy("a").agg(
        F.sum("names").alias("candidates"), F.min(F.struct((-F.col("similarity")).alias("s"), "first")).alias("best"))
    return names["left"].join(best, F.col("words") == F.col("a"), "left").select(
        "name", F.col("best.first").alias("match"), (-F.col("best.s")).alias("similarity"), F.coalesce("candidates", F.lit(0)).alias("candidates"))
