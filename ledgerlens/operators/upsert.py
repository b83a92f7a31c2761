"""Keeping one current row per key as new deliveries arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.versioned import KeyedTable


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` (any one on a tie).

    ``max_by`` over a struct of the row is a partial aggregate, so repeated deliveries
    of one key collapse on the map side before the shuffle."""
    cols = df.columns
    payload = [c for c in cols if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(f"`{c}`") for c in payload]), F.col(order_by)).alias("_row")
    )
    return picked.select(*[F.col(f"`{c}`") if c in keys else F.col(f"_row.`{c}`").alias(c) for c in cols])


def merge_latest(current: DataFrame | None, batch: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Merge a batch into the current table, keeping per key the latest row.  Merging the
    same rows twice, or the rows in any split into batches, gives the same table."""
    combined = batch if current is None else current.select(*batch.columns).unionByName(batch)
    return latest_per_key(combined, keys, order_by)


def upsert_latest(table: KeyedTable, batch: DataFrame, order_by: str, version: int | None = None) -> DataFrame:
    """Merge ``batch`` into ``table``, keeping per key the latest row, and return the table.
    Only the parts that the batch touches are rewritten."""
    table.update(batch, lambda current, rows: merge_latest(current, rows, table.keys, order_by), version)
    found = table.read()
    return batch.limit(0) if found is None else found


def replace_rows(table: KeyedTable, changed: DataFrame, version: int | None = None) -> None:
    """Put ``changed``, one row per key, in place of the rows of the same keys (NULLs equal)."""
    def merge(current: DataFrame | None, rows: DataFrame) -> DataFrame:
        if current is None:
            return rows
        same = [current[k].eqNullSafe(rows[k]) for k in table.keys]
        return current.join(rows, same, "left_anti").unionByName(rows.select(*current.columns))

    table.update(changed, merge, version)
