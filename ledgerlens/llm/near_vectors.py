"""Near-duplicate vectors: each label's vectors form graphs on overlapping shards, which
searches from their middle explore."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import Forest, connected_components, in_block_pairs, over_groups
from ledgerlens.session import run_folder


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pruned_lists(units: np.ndarray, reach: float, degree: int) -> list[np.ndarray]:
    """Neighbours of each vector: from the nearest on, one stays unless a neighbour that
    stayed is nearer to it.  Those within ``reach`` are never cut off, so that any two such
    vectors are joined by ever shorter steps; of others at most ``degree`` stay."""
    lists = []
    for k in range(0, len(units), 512):
        for i, row in enumerate(np.sqrt(np.maximum(2 - 2 * units[k : k + 512] @ units.T, 0)), k):
            row[i] = np.inf
            near = np.flatnonzero(row <= reach)
            far = np.argpartition(row, min(4 * degree, len(row) - 1))[: 4 * degree]
            open_ids = np.union1d(near, far[row[far] < np.inf])
            open_ids = open_ids[np.argsort(row[open_ids], kind="stable")]
            kept = []
            while len(open_ids) and (len(kept) < degree or row[open_ids[0]] <= reach):
                best, open_ids = open_ids[0], open_ids[1:]
                kept.append(best)
                between = np.sqrt(np.maximum(2 - 2 * units[open_ids] @ units[best], 0))
                open_ids = open_ids[between >= row[open_ids] - 1e-9]
            lists.append(np.array(kept, np.int64))
    return lists


def search_ranges(units: np.ndarray, lists: list[np.ndarray], reach: float) -> np.ndarray:
    """Which pairs of vectors a search finds within ``reach``.

    Each vector's search walks from the medoid to ever nearer neighbours; where it ends and
    at the vector itself the range grows: neighbours of all found within twice the reach
    are looked at, until nothing new turns up."""
    n = len(units)
    width = max(map(len, lists), default=0)
    table = np.full((n, max(width, 1)), -1)
    for i, found in enumerate(lists):
        table[i, : len(found)] = found
    table = np.where(table < 0, np.arange(n)[:, None], table)
    at = np.full(n, int((units @ units.mean(axis=0)).argmax()))
    cosine = lambda a, b: np.concatenate([
        np.einsum("ij,ij->i", units[a[k : k + (1 << 15)]], units[b[k : k + (1 << 15)]]) for k in range(0, max(len(a), 1), 1 << 15)])
    best, moving = cosine(np.arange(n), at), np.arange(n)
    while len(moving):
        steps = table[at[moving]]
        alike = cosine(steps.ravel(), np.repeat(moving, steps.shape[1])).reshape(steps.shape)
        place = alike.argmax(axis=1)
        value = alike[np.arange(len(moving)), place]
        better = value > best[moving] + 1e-12
        at[moving[better]], best[moving[better]] = steps[better, place[better]], value[better]
        moving = moving[better]
    seen, wide = np.eye(n, dtype=bool), 1 - (2 * reach) ** 2 / 2
    own, found = np.concatenate([np.arange(n), np.arange(n)]), np.concatenate([np.arange(n), at])
    seen[own, found] = True
    while len(own):
        queries, new = [], []
        for k in range(0, len(own), 1 << 14):
            q = np.repeat(own[k : k + (1 << 14)], table.shape[1])
            v = table[found[k : k + (1 << 14)]].ravel()
            fresh = np.unique(q[~seen[q, v]] * n + v[~seen[q, v]])
            q, v = fresh // n, fresh % n
            seen[q, v] = True
            inside = cosine(q, v) >= wide
            queries.append(q[inside])
            new.append(v[inside])
        own, found = np.concatenate(queries), np.concatenate(new)
    return seen


def in_earlier_shards(members: pd.DataFrame) -> np.ndarray:
    """For each member, a 1 for each of its shards before this one, among all such."""
    earlier = [[] if s is None else [t for t in s if t < own] for s, own in zip(members["shards"], members["shard"])]
    place = {t: k for k, t in enumerate(sorted(set().union(*earlier)))}
    table = np.zeros((len(members), len(place)), np.float32)
    for i, some in enumerate(earlier):
        table[i, [place[t] for t in some]] = 1
    return table


def shard_links(members: pd.DataFrame, least: float, degree: int) -> pd.DataFrame:
    """For each vector of a shard, how many vectors it is linked with that no earlier shard
    holds together with it, and one that joins it to the rest of its component here.

    So the counts of all shards add up to the size of a vector's united neighbour lists."""
    units, n = unit_rows(members["embedding"]), len(members)
    reach = np.sqrt(2 - 2 * least) * (1 + 1e-9)
    found = search_ranges(units, pruned_lists(units, reach, degree), reach)
    links = np.zeros((n, n), bool)
    for k in range(0, n, 512):
        links[k : k + 512] = found[k : k + 512] & (units[k : k + 512] @ units.T >= least)
    links |= links.T
    np.fill_diagonal(links, False)
    side = members["block"].to_numpy()
    if members["left"].iat[0] != members["right"].iat[0]:
        links &= side[:, None] != side
    copies, ids, earlier = members["copies"].to_numpy(), members["id"].to_numpy(), in_earlier_shards(members)
    n_links = np.concatenate([
        (links[k : k + 512] & (earlier[k : k + 512] @ earlier.T == 0)) @ copies for k in range(0, n, 512)]).astype(np.int64)
    forest = Forest(n)
    for i in range(n):
        others = np.flatnonzero(links[i])
        while len(others := others[forest.root[others] != forest.root[i]]):
            forest.join(i, int(others[0]))
    joined = np.array(forest.links, np.int64).reshape(-1, 2)
    counts = pd.DataFrame({"a": ids, "b": -1, "n": n_links})
    return pd.concat([counts[counts["n"] > 0], pd.DataFrame({"a": ids[joined[:, 0]], "b": ids[joined[:, 1]], "n": 0})]).astype({"b": "int64"})


def choose_pivots(vectors: DataFrame, limit: int, fan: int, overlap: float) -> dict[int, np.ndarray]:
    """For each label above ``limit``, vectors to cut it around: ``fan`` for every ``limit`` of
    its vectors and 1,024 at most, which is all that the driver sees.

    One of several near copies is enough.  A label whose vectors would go to more shards than
    a comparison of blocks copies them to is left whole."""
    sizes = vectors.groupBy("label").agg(F.count("*").alias("size")).filter(F.col("size") > limit)
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    wanted = F.least(F.col("size") * fan / limit, F.lit(1024))
    sample = vectors.join(F.broadcast(sizes), "label").filter(chance < wanted / F.col("size")).select("id", "label", "size", "embedding").toPandas()
    chosen = {}
    for label, some in sample.sort_values("id").groupby("label"):
        units = unit_rows(some["embedding"])
        kept = []
        for i, row in enumerate(units @ units.T):
            if not kept or row[kept].max() < 0.92:
                kept.append(i)
        pivots = units[kept]
        places = sum(len(shards_of(pivots[i : i + 1], np.delete(pivots, i, axis=0), overlap)[0]) for i in range(min(len(pivots), 64))) if len(pivots) > 1 else 0
        if len(pivots) > 1 and places / min(len(pivots), 64) < 2 * some["size"].iat[0] / limit:
            chosen[int(label)] = pivots
    return chosen


def shards_of(units: np.ndarray, pivots: np.ndarray, overlap: float) -> list[np.ndarray]:
    """The pivots whose shards each vector belongs to: the nearest, and those to whose side it
    has at most ``overlap`` to go."""
    alike, between = units @ pivots.T, np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 1e-12))
    nearest = alike.argmax(axis=1)
    far = (alike.max(axis=1)[:, None] - alike) / between[nearest]
    far[np.arange(len(units)), nearest] = 0
    return [np.flatnonzero(row <= overlap) for row in far]


def in_shards(vectors: DataFrame, pivots: dict[int, np.ndarray], overlap: float) -> DataFrame:
    """``vectors`` with the ``shards`` that each is in; a label without ``pivots`` is one shard."""
    @F.pandas_udf("array<long>")
    def places(label: pd.Series, embedding: pd.Series) -> pd.Series:
        out = [None] * len(label)
        for own, at in label.groupby(label).indices.items():
            for i, some in zip(at, shards_of(unit_rows(embedding.iloc[at]), pivots[own], overlap)):
                out[i] = some
        return pd.Series(out)

    whole = vectors.withColumn("shards", F.array("label"))
    if not pivots:
        return whole
    cut = F.col("label").isin(list(pivots))
    parts = vectors.filter(cut).withColumn("_places", places("label", "embedding"))
    return whole.filter(~cut).unionByName(parts.withColumn("shards", F.transform("_places", lambda k: F.xxhash64("label", k))).drop("_places"))


def audit_recall(vectors: DataFrame, counts: DataFrame, least: float, sample: int) -> float:
    """The share of links of some ``sample`` vectors, compared with all others of their
    label, that ``counts`` (id, n) has."""
    asked = vectors.orderBy(F.xxhash64("id")).limit(sample).select("id", "label", "embedding").toPandas()
    if not len(asked):
        return 1.0
    asked_units = unit_rows(asked["embedding"])

    def count(batches):
        for batch in batches:
            if not len(batch):
                continue
            alike = (asked_units @ unit_rows(batch["embedding"]).T >= least) & (asked["label"].to_numpy()[:, None] == batch["label"].to_numpy())
            alike &= asked["id"].to_numpy()[:, None] != batch["id"].to_numpy()
            yield pd.DataFrame({"id": asked["id"], "true": (alike @ batch["copies"].to_numpy()).astype(np.int64)})

    true = vectors.select("id", "label", "embedding", "copies").mapInPandas(count, "id long, true long").groupBy("id").agg(F.sum("true").alias("true"))
    row = true.join(counts, "id", "left").agg(F.sum("true").alias("true"), F.sum(F.coalesce("n", F.lit(0))).alias("n")).first()
    return row["n"] / row["true"] if row["true"] else 1.0


def near_vectors(vectors: DataFrame, least: float = 0.98, limit: int = 8192, fan: int = 8, degree: int = 16,
                 recall: float = 0.99, audited: int = 500) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding,
    label).

    Vectors of one label are linked if their cosine is ``least`` or more; every link found
    is checked in double precision.  Equal vectors are searched once.  Labels above ``limit``
    are cut into shards that overlap.  If an audit of some vectors against all others finds less
    than ``recall`` of their links, shards overlap more and the search runs again; once they
    overlap by half the distance of linked vectors, any two of these share a shard.

    Vectors that are null, of length zero or with null or non-finite components, and those
    without a label, are linked with nothing.  Rows without a vec_id belong to the component
    of an equal vector and are not kept."""
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "near_vectors")
    exact = F.col("embedding").cast("array<double>")
    finite = F.forall(exact, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists(exact, lambda x: x != 0), F.lit(False))
    digest = F.struct(*[F.xxhash64(F.lit(k), "label", F.size("embedding"), exact).alias(f"h{k}") for k in range(2)])
    vectors = vectors.select(F.col("vec_id").cast("long"), "label", "embedding").withColumn("key", F.when(usable, digest))
    vectors.select("vec_id", "key").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    first = rows.filter("key is not null").groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).filter("id is not null")
    # Few vectors have copies, so that this table is small and the vectors need no shuffle.
    first.filter("copies > 1").withColumnRenamed("key", "_key").write.parquet(f"{folder}/copied")
    copied = spark.read.parquet(f"{folder}/copied")
    found = vectors.filter("key is not null and vec_id is not null").join(copied, F.col("key") == F.col("_key"), "left")
    columns = [F.xxhash64("label", F.size("embedding")).alias("label"), "embedding", F.coalesce("copies", F.lit(1)).alias("copies")]
    single = found.filter("_key is null").select(F.col("vec_id").alias("id"), *columns)
    several = found.filter("vec_id = id").select("id", *columns).dropDuplicates(["id"])
    single.unionByName(several).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    widest = np.sqrt(2 - 2 * least) / 2 * (1 + 1e-9)
    overlap, tries = 0.35 * widest, 0
    while True:
        placed = in_shards(distinct, choose_pivots(distinct, limit, fan, overlap), overlap)
        sizes = placed.select(F.explode("shards").alias("_shard")).groupBy("_shard").agg(F.count("*").alias("size")).filter(F.col("size") > limit)
        sizes.select("_shard", F.ceil(2 * F.col("size") / limit).cast("long").alias("parts")).write.parquet(f"{folder}/{tries}/large")
        large = spark.read.parquet(f"{folder}/{tries}/large")
        members = placed.withColumn("shard", F.explode("shards")).join(large, F.col("shard") == F.col("_shard"), "left").drop("_shard", "label")
        paired = in_block_pairs(members.withColumn("parts", F.coalesce("parts", F.lit(1))), "shard", "parts")
        over_groups(paired, ["shard", "left", "right"], lambda group: shard_links(group, least, degree), "a long, b long, n long") \
            .write.parquet(f"{folder}/{tries}/links")
        links = spark.read.parquet(f"{folder}/{tries}/links")
        counts = links.filter("b = -1").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
        if overlap >= widest or audit_recall(distinct, counts, least, audited) >= recall:
            break
        overlap, tries = min(2 * overlap, widest), tries + 1
    components = connected_components(links.filter("b <> -1").select("a", "b"))
    known = first.join(counts.withColumnRenamed("id", "_i"), F.col("id") == F.col("_i"), "left").join(components.withColumnRenamed("id", "_c"), F.col("id") == F.col("_c"), "left") \
        .select(F.col("key").alias("_key"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("_component"))
    component = F.coalesce("_component", "vec_id")
    return rows.join(known, F.col("key") == F.col("_key"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
