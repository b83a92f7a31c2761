"""Near-duplicate documents: sketches of their word shingles propose pairs, whole sets
confirm them."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import Forest, connected_components, in_block_pairs, over_groups
from ledgerlens.session import run_folder

SHINGLE = 5
FACTORS = np.random.default_rng(5).integers(0, 2**63, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, known: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word shingles of ``text``, A-Z in lower
    case; of fewer words, all are one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    n = min(len(words), SHINGLE)
    mixed = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        mixed += hashes[k : len(words) - n + 1 + k] * FACTORS[k]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


class SetSketch:
    """Registers that hold, on an exponential scale of ``base``, the smallest of a set's
    random values; the larger of two sketches' registers sketches the sets' union."""

    def __init__(self, registers: int, base: float = 1.001, rate: float = 20.0):
        rng = np.random.default_rng(registers)
        self.flips = rng.integers(0, 2**32, (registers, 1), np.uint32)
        self.factors = rng.integers(0, 2**31, (registers, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        self.base, self.rate, self.size = base, rate, registers

    def of(self, shingles: np.ndarray) -> np.ndarray:
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(self.size, 2**32 - 1, np.uint32)
        for k in range(0, len(values), 4096):
            np.minimum(least, ((values[k : k + 4096] ^ self.flips) * self.factors).min(axis=1), out=least)
        spread = -np.log1p(-(least + 0.5) / 2**32) / self.rate
        return np.clip(np.floor(1 - np.log(spread) / np.log(self.base)), 0, 65535).astype(np.uint16)

    def similarity(self, one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
        """The likeliest Jaccard similarity of a set with each of ``others``, given how many
        registers are above, below and equal to theirs, and the sets' sizes."""
        above, below = (one > others).sum(axis=1), (one < others).sum(axis=1)
        u, v = size / (size + sizes), sizes / (size + sizes)
        share = lambda x: -np.log1p(-x * (self.base - 1) / self.base) / np.log(self.base)
        tries = np.linspace(0, 1, 41)[:, None] * np.minimum(u / v, v / u)
        up, down = share(np.maximum(u - v * tries, 1e-9)), share(np.maximum(v - u * tries, 1e-9))
        likelihood = above * np.log(up) + below * np.log(down) + (self.size - above - below) * np.log(np.maximum(1 - up - down, 1e-9))
        return np.take_along_axis(tries, likelihood.argmax(axis=0)[None], 0)[0]


def links_to_first(members: pd.DataFrame, sketch: SetSketch, percent: int, slack: float) -> pd.DataFrame:
    """The links of the member marked ``first`` with the others."""
    first = members["first"].to_numpy()
    one, rest = members[first].iloc[0], members[~first]
    own, sizes = np.frombuffer(one["shingles"], np.uint64), rest["shingles"].str.len().to_numpy() // 8
    registers = np.frombuffer(b"".join(rest["registers"]), np.uint16).reshape(len(rest), -1)
    alike = sketch.similarity(np.frombuffer(one["registers"], np.uint16), registers, len(own), sizes) if len(rest) else np.empty(0)
    found = []
    for k in np.flatnonzero(alike >= percent / 100 - slack).tolist():
        other = np.frombuffer(rest["shingles"].iat[k], np.uint64)
        both = int((own[np.minimum(np.searchsorted(own, other), len(own) - 1)] == other).sum())
        if 100 * both >= percent * (len(own) + len(other) - both):
            found.append(rest["id"].iat[k])
    return pd.DataFrame({"a": one["id"], "b": found}, dtype="int64")


def linked(members: pd.DataFrame, sketch: SetSketch, rows: int, percent: int, slack: float) -> pd.DataFrame:
    """Links that join the members' components wherever a pair is as alike as ``percent``, of
    one block or between two.  Pairs that meet in an earlier band are left to that."""
    ids, n = members["id"].to_numpy(), len(members)
    roots = np.unique(members["component"].to_numpy(), return_inverse=True)[1]
    if n < 2 or not roots.any():
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    sets = [np.frombuffer(s, np.uint64) for s in members["shingles"]]
    sizes, band = np.array([len(s) for s in sets]), members["band"].iat[0]
    registers = np.frombuffer(b"".join(members["registers"]), np.uint16).reshape(n, -1)
    side = members["block"].to_numpy() != members["left"].to_numpy()
    across = members["left"].iat[0] != members["right"].iat[0]
    values, place, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(found > 1) - 1  # what one member has alone is in no intersection
    width, ends = int(shared[-1]) + 1, np.cumsum(sizes)
    bits = np.zeros((n, width // 64 + 1), np.uint64)
    for i in range(n):
        own = place[ends[i] - sizes[i] : ends[i]]
        row = np.zeros(bits.shape[1] * 64, bool)
        row[shared[own[found[own] > 1]]] = True
        bits[i] = np.packbits(row).view(np.uint64)

    forest = Forest(n, roots)
    for i in range(1, n):
        fit = (forest.root[:i] != forest.root[i]) & (100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i]))
        if across:
            fit &= side[:i] != side[i]
        others = np.flatnonzero(fit)
        same = registers[others] == registers[i]
        earlier = same[:, : band * rows].reshape(len(others), band, rows).all(axis=2).any(axis=1)
        others = others[~earlier & (same.mean(axis=1) >= percent / 100 - 2 * slack)]
        if not len(others):
            continue
        alike = sketch.similarity(registers[i], registers[others], sizes[i], sizes[others])
        others = others[np.argsort(-alike)][: int((alike >= percent / 100 - slack).sum())]
        while len(others):  # the likeliest first: what it joins need not be compared
            some, others = others[:16], others[16:]
            both = np.bitwise_count(bits[some] & bits[i]).sum(axis=1).astype(np.int64)
            for j in some[100 * both >= percent * (sizes[some] + sizes[i] - both)]:
                forest.join(int(j), i)
            others = others[forest.root[others] != forest.root[i]]
    links = np.array(forest.links, np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})


def near_duplicates(docs: DataFrame, percent: int = 85, bands: int = 20, rows: int = 6, slack: float = 0.13,
                    block_docs: int = 1024, block_shingles: int = 500_000) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Documents are linked if their sets of five-word shingles have a Jaccard similarity of
    ``percent`` or more; a component is the smallest doc_id that links reach, and the
    document of that id is kept.  Documents with equal sets share one sketch.  Sketches that
    agree in a band of registers meet in a bucket; there the likelihood of the registers
    picks pairs and whole sets confirm them.  First all of a bucket are compared with one of
    it, another in each band, which joins most of a large group of copies.  Only buckets that
    still hold several components are then compared in pairs across these, large ones block
    by block.

    Texts without words are linked with nothing.  Rows without a doc_id belong to the
    component of an equal text, if any, and are not kept.  Rows that share a doc_id count
    as one document."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "near_duplicates")
    sketch = SetSketch(bands * rows)

    def describe(batches):
        known = WordHashes()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                s = shingle_set(text, known)
                if not len(s):
                    out.append((doc_id, 0, None, None, None))
                    continue
                r = sketch.of(s)
                keys = [xxhash.xxh3_64_intdigest(r[k : k + rows].tobytes(), seed=k) - 2**63 for k in range(0, len(r), rows)]
                out.append((doc_id, len(s), xxhash.xxh3_128_digest(s.tobytes()), r.tobytes(), keys))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "digest", "registers", "keys"]).astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    texts.mapInPandas(describe, "doc_id long, n_shingles long, digest binary, registers binary, keys array<long>") \
        .write.parquet(f"{folder}/described")
    described = spark.read.parquet(f"{folder}/described")
    first = described.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    first.write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")

    distinct = described.join(first.select(F.col("digest").alias("_d"), "id"), (F.col("digest") == F.col("_d")) & (F.col("doc_id") == F.col("id")))
    keyed = distinct.select("id", "n_shingles", F.posexplode("keys").alias("band", "key"))
    buckets = keyed.groupBy("band", "key").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("words"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("who"),
        F.min("id").alias("least"), F.min_by("id", F.xxhash64("id", "band")).alias("any")).filter("n > 1")
    parts = F.ceil(F.greatest(F.col("n") / block_docs, F.col("words") / block_shingles)).cast("long")
    # Small buckets of the same documents in several bands then make the same pairs.
    one = F.when(F.col("n") > 16, F.col("any")).otherwise(F.col("least"))
    buckets = buckets.withColumn("parts", parts).withColumn("one", one).drop("least", "any")
    keyed.select("id", "band", "key").join(buckets, ["band", "key"]).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    def sets(batches):
        known = WordHashes()
        for batch in batches:
            yield batch[["id", "registers"]].assign(shingles=[shingle_set(t, known).tobytes() for t in batch["text"]])

    wanted = members.select("id").distinct().join(distinct.select("id", "registers", F.col("digest").alias("_digest")), "id")
    texts = texts.join(wanted, F.col("doc_id") == F.col("id")).select("id", "registers", "text")
    texts.mapInPandas(sets, "id long, registers binary, shingles binary").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    part = F.pmod(F.xxhash64("id"), "parts")
    pairs = members.filter("id <> one").select("one", "id", "parts").distinct()  # whatever the band
    sizes = pairs.groupBy("one").agg(F.max("parts").alias("parts"))
    stars = pairs.drop("parts").join(sizes, "one").select("one", part.alias("part"), "id", F.lit(False).alias("first")).unionByName(
        sizes.select("one", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("one").alias("id"), F.lit(True).alias("first")))
    near = over_groups(stars.join(sets, "id"), ["one", "part"], lambda group: links_to_first(group, sketch, percent, slack), "a long, b long")
    components = connected_components(near)

    joined = members.join(components.withColumnRenamed("id", "_id"), F.col("id") == F.col("_id"), "left") \
        .withColumn("component", F.coalesce("component", "id")).drop("_id")
    open_buckets = joined.filter("n > 2").groupBy("band", "key", "n", "who").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .filter("low < high").groupBy("n", "who").agg(F.min(F.struct("band", "key")).alias("b")).select("b.*")  # of equal buckets, the first
    joined.join(open_buckets, ["band", "key"]).select("id", "band", "key", "parts", "component").write.parquet(f"{folder}/open")
    rest = spark.read.parquet(f"{folder}/open")
    if not rest.isEmpty():
        paired = in_block_pairs(rest, "key", "parts").join(sets, "id")
        more = over_groups(paired, ["band", "key", "left", "right"], lambda group: linked(group, sketch, rows, percent, slack), "a long, b long")
        components = connected_components(more.unionByName(components.select(F.col("id").alias("a"), F.col("component").alias("b"))))

    grouped = first.join(components.withColumnRenamed("id", "_id"), F.col("id") == F.col("_id"), "left") \
        .filter("copies > 1 or component is not null").select(F.col("digest").alias("_d"), F.coalesce("component", "id").alias("_component"))
    component = F.coalesce("_component", "doc_id")
    return (
        described.select("doc_id", "n_shingles", "digest").join(grouped, F.col("digest") == F.col("_d"), "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
    )
