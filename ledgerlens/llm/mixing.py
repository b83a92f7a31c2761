"""Mixing of sources to target weights, dealt out to shards of equal make-up."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: list[int], most: int) -> DataFrame:
    """``sizes`` (source, source_size) with the words each source gives to the mix.

    Sources in order of their code points, null last, take the ``weights`` in turn and
    share all words; none gives more than ``most`` times its size, and others share
    what such a source leaves."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limit = most * F.col("source_size")
    tight = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = tight.rowsBetween(Window.unboundedPreceding, -1), tight.rowsBetween(0, Window.unboundedFollowing)
    all_words = F.sum("source_size").over(Window.partitionBy())
    # Words for each unit of weight if exactly the tighter sources are at their limit; the highest is the true one.
    level = (all_words - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(rest)
    return (
        sizes.withColumn("weight", weight).withColumn("limit", limit).withColumn("level", level)
        .withColumn("target", F.least(F.col("limit").cast("double"), F.max("level").over(Window.partitionBy()) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def hypergeometric(own: Column, drawn: Column, others: Column, chance: Column) -> Column:
    """How many of ``own`` balls are among ``drawn`` taken from them and ``others``, for
    a uniform ``chance``; counts further than ten deviations from the mean are left out."""
    total = own + others
    mean = own * drawn / F.greatest(total, F.lit(1))
    reach = 10 * F.sqrt(mean * (1 - own / F.greatest(total, F.lit(1)))) + 2
    low = F.greatest(F.lit(0), drawn - others, F.ceil(mean - reach)).cast("long")
    high = F.least(own, drawn, F.floor(mean + reach)).cast("long")
    step = lambda x: (own - x) * (drawn - x) / ((x + 1.0) * (others - drawn + x + 1))
    start = F.struct(F.lit(1.0).alias("w"), F.lit(1.0).alias("sum"))
    summed = F.aggregate(F.sequence(low, high), start, lambda a, x: F.struct((a["w"] * step(x)).alias("w"), (a["sum"] + a["w"] * step(x)).alias("sum")), lambda a: a["sum"] - a["w"])
    start = F.struct(low.alias("x"), F.lit(1.0).alias("w"), (chance * summed).alias("left"))
    found = F.aggregate(F.sequence(low, high), start, lambda a, x: F.when(
        a["left"] >= a["w"], F.struct((x + 1).alias("x"), (a["w"] * step(x)).alias("w"), (a["left"] - a["w"]).alias("left"))).otherwise(a))
    return F.least(found["x"], high)


def deal_blocks(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """(source, place, shard): where the ``blocks`` (source, n) of each source go.

    A tree halves the shards; at each node the blocks of every source that go left are
    drawn as if all blocks of the node were shuffled, so shards are equal in number of
    blocks and each holds a random share of every source.  A node is one row with a count
    for each source."""
    quota = F.struct("source", F.col("n").alias("n"), F.lit(0).cast("long").alias("first"))
    nodes = blocks.agg(F.sort_array(F.collect_list(quota)).alias("quotas")).select(F.lit(0).cast("long").alias("shard"), "quotas")
    for level in range(ceil(log2(shards))):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q["n"])
        chance = lambda q: F.pmod(F.xxhash64(F.lit(seed), F.lit(level), F.col("shard"), q["source"]), F.lit(1 << 40)) / float(1 << 40)
        start = F.struct(total.alias("open"), F.floor((total + F.pmod("shard", F.lit(2))) / 2).alias("draw"), F.expr("cast(array() as array<bigint>)").alias("left"))

        def take(a: Column, q: Column) -> Column:
            n = hypergeometric(q["n"], a["draw"], a["open"] - q["n"], chance(q))
            return F.transform(F.array(n), lambda n: F.struct(
                (a["open"] - q["n"]).alias("open"), (a["draw"] - n).alias("draw"), F.concat(a["left"], F.array(n)).alias("left")))[0]

        nodes = nodes.select("shard", "quotas", F.aggregate("quotas", start, take, lambda a: a["left"]).alias("left"))
        left = F.zip_with("quotas", "left", lambda q, n: F.struct(q["source"].alias("source"), n.alias("n"), q["first"].alias("first")))
        right = F.zip_with("quotas", "left", lambda q, n: F.struct(q["source"].alias("source"), (q["n"] - n).alias("n"), (q["first"] + n).alias("first")))
        halves = F.array(F.struct((2 * F.col("shard")).alias("shard"), left.alias("quotas")), F.struct((2 * F.col("shard") + 1).alias("shard"), right.alias("quotas")))
        nodes = nodes.select(F.inline(halves))
    return nodes.select("shard", F.inline("quotas")).filter("n > 0").select(
        "source", "shard", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)).alias("place"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 12345,
        block_docs: int = 64, shard_words: int = 1 << 22) -> DataFrame:
    """``docs`` (doc_id, text, source) with the struct ``mix``: the document's ``size`` in
    words, its source's ``source_size`` and ``target``, how often it is ``taken``, and the
    ``shards`` that its copies go to.

    Each source's documents form blocks by a hash.  A source gives whole rounds of all
    its blocks and then blocks in order up to its target; in the last one documents are
    taken while they fit, so a source stays short of its target by less than a document.
    :func:`deal_blocks` deals the blocks out to shards of some ``shard_words`` words.
    The same rows give the same mix in any order.  A null text has no words, null sources are
    one source, and equal rows are taken equally often."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "mixing")
    sized = docs.select(F.col("source").alias("source"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64(F.lit(seed), "doc_id", F.length("text")).alias("key"))
    sized.write.parquet(f"{folder}/sized")
    sized = spark.read.parquet(f"{folder}/sized")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = source_targets(sources.select("source", "source_size"), list(weights), most)
    per = F.pow(F.lit(2), F.ceil(F.log2(F.greatest(F.col("n_docs") / block_docs, F.lit(1))))).cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0).cast("long")
    sources = (
        sources.select(F.col("source").alias("_s"), "n_docs").join(targets, F.col("_s").eqNullSafe(F.col("source"))).drop("_s")
        .withColumn("per", per).withColumn("rounds", rounds)
        .withColumn("rest", F.greatest(F.round(F.col("target") - F.col("rounds") * F.col("source_size")), F.lit(0)).cast("long"))
    )
    sources.write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources").withColumnRenamed("source", "_source")

    keyed = sized.join(sources, sized["source"].eqNullSafe(sources["_source"])).withColumn("block", F.pmod("key", "per"))
    blocks = keyed.groupBy("source", "block").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    # Running sums in two steps, so that no task orders all blocks of a large source.
    blocks = blocks.withColumn("group", F.floor(F.col("block") / 1024))
    groups = blocks.groupBy("source", "group").agg(F.sum("words").alias("words"))
    before = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select(F.col("source").alias("_s"), F.col("group").alias("_g"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("source", "group").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        blocks.withColumn("inner", F.coalesce(F.sum("words").over(within), F.lit(0)))
        .join(groups, F.col("source").eqNullSafe(F.col("_s")) & (F.col("group") == F.col("_g")))
        .withColumn("room", F.col("rest") - F.col("earlier") - F.col("inner"))
        .select("source", "block", "words", "room")
    )
    blocks.write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")

    last = blocks.filter("room > 0 and words > room").select(F.col("source").alias("_s"), F.col("block").alias("_b"), "room")
    alike = keyed.join(last, F.col("source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("_b"))) \
        .groupBy("source", "block", "key").agg(F.sum("size").alias("words"), F.first("room").alias("room"))
    start = F.struct(F.max("room").alias("room"), F.expr("cast(array() as array<bigint>)").alias("keys"))
    fitting = F.aggregate(F.sort_array(F.collect_list(F.struct("key", "words"))), start, lambda a, d: F.when(
        d["words"] <= a["room"], F.struct((a["room"] - d["words"]).alias("room"), F.concat(a["keys"], F.array(d["key"])).alias("keys"))).otherwise(a), lambda a: a["keys"])
    fitting = alike.groupBy("source", "block").agg(fitting.alias("keys")).select(F.col("source").alias("_s"), F.col("block").alias("_b"), "keys")

    used = blocks.filter("room > 0").groupBy("source").agg((F.max("block") + 1).alias("used"))
    quotas = sources.join(used, F.col("_source").eqNullSafe(F.col("source")), "left") \
        .select(F.col("_source").alias("source"), (F.col("rounds") * F.col("per") + F.coalesce("used", F.lit(0))).alias("n"))
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    dealt = deal_blocks(quotas, max(ceil(words / shard_words), 1), seed)
    dealt.write.parquet(f"{folder}/dealt")
    dealt = spark.read.parquet(f"{folder}/dealt")
    # In every round the blocks of a source come in another order: an odd factor permutes a power of two.
    own = dealt.join(sources.select("_source", "per"), F.col("source").eqNullSafe(F.col("_source")))
    turn = F.floor(F.col("place") / F.col("per"))
    full = F.pmod(F.pmod("place", "per") * (2 * turn + 1) + turn, "per")
    shards = own.join(sources.select(F.col("_source").alias("_s"), "rounds"), F.col("source").eqNullSafe(F.col("_s"))) \
        .select("source", F.when(turn < F.col("rounds"), full).otherwise(F.pmod("place", "per")).alias("block"), F.struct(turn.alias("turn"), "shard").alias("to"))
    shards = shards.groupBy("source", "block").agg(F.transform(F.sort_array(F.collect_list("to")), lambda t: t["shard"]).alias("to"))
    plan = (
        blocks.join(shards.select(F.col("source").alias("_s"), F.col("block").alias("_b"), "to"), F.col("source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("_b")), "left").drop("_s", "_b")
        .join(fitting, F.col("source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("_b")), "left").drop("_s", "_b")
        .select(F.col("source").alias("_source2"), F.col("block").alias("_block"), F.col("to").alias("_to"), F.col("keys").alias("_keys"), (F.col("room") > 0).alias("_open"))
    )
    plan.write.parquet(f"{folder}/plan")
    plan = spark.read.parquet(f"{folder}/plan")

    known = [F.col(c).alias(f"_{c}") for c in ("source_size", "target", "per", "rounds")]
    out = docs.withColumn("_key", F.xxhash64(F.lit(seed), "doc_id", F.length("text"))).join(sources.select("_source", *known), docs["source"].eqNullSafe(F.col("_source")))
    out = out.join(plan, docs["source"].eqNullSafe(F.col("_source2")) & (F.pmod("_key", "_per") == F.col("_block")))
    extra = F.col("_open") & F.coalesce(F.array_contains("_keys", F.col("_key")), F.lit(True))
    copies = F.col("_rounds") + extra.cast("long")
    mixed = F.struct(
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), copies.alias("taken"), F.slice(F.coalesce("_to", F.expr("cast(array() as array<bigint>)")), F.lit(1), copies.cast("int")).alias("shards"),
    )
    return out.withColumn("mix", mixed).select(*docs.columns, "mix")


def write_order(mixed: DataFrame, seed: int = 12345) -> DataFrame:
    """One row for each copy that the mix takes, shards together and shuffled within."""
    copies = mixed.withColumn("_shard", F.explode("mix.shards")).drop("mix")
    return copies.repartition("_shard").sortWithinPartitions("_shard", F.xxhash64(F.lit(seed + 1), "doc_id", F.length("text"))).drop("_shard")
