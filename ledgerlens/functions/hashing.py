"""Repeatable, engine-portable hashes for seeded sampling and splitting.

``unit_hash`` reads the first 32 bits of ``md5("<seed>:<key>")`` as a fraction in
[0, 1).  It depends only on the key and the seed, never on partitioning or row order,
and any SQL engine with ``md5`` can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def hash32(seed: int | str, *keys: Column | str) -> Column:
    parts = [F.lit(str(seed))]
    for k in keys:
        parts += [F.lit(":"), (F.col(k) if isinstance(k, str) else k).cast("string")]
    digest = F.md5(F.concat_ws("", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def unit_hash(seed: int | str, *keys: Column | str) -> Column:
    """A repeatable pseudo-uniform value in [0, 1) per key."""
    return hash32(seed, *keys) / F.lit(TWO_POW_32)


def row_hash(seed: int, columns: list[str]) -> Column:
    """64-bit hash of a whole row's values and the seed (xxhash64, JVM-side)."""
    return F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in columns])
