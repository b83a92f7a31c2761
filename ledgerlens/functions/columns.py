"""Column selection by type and the missing-value test."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING = (T.DoubleType, T.FloatType)
INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def field_types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def is_missing(name: str, data_type: T.DataType) -> Column:
    """NULL, or NaN for a floating column.  Text, integer and date columns only test NULL,
    so the test never fails on a non-numeric type."""
    c = F.col(name)
    if isinstance(data_type, FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(name: str, data_type: T.DataType | None = None) -> Column:
    """The value of ``name`` with NaN read as NULL (for floating columns)."""
    c = F.col(name)
    if data_type is None or isinstance(data_type, FLOATING):
        return F.nanvl(c, F.lit(None).cast("double"))
    return c


def double_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Double (and float) columns in table order."""
    skip = {e.lower() for e in exclude}
    return [f.name for f in df.schema.fields if isinstance(f.dataType, FLOATING) and f.name.lower() not in skip]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Integer and floating columns in table order (decimals included)."""
    skip = {e.lower() for e in exclude}
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name.lower() not in skip
    ]


def select_known(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the whitelisted columns in table order; names match case-insensitively and
    names absent from the table are ignored."""
    wanted = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() in wanted])


def select_by_type(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """Keep non-string columns (``numeric``) or doubles only (``double``)."""
    cols = numeric_columns(df) if kind == "numeric" else double_columns(df)
    return df.select(*[F.col(f"`{c}`") for c in cols])


def normalize_names(df: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Rename columns to lower case with spaces replaced by underscores."""
    overrides = overrides or {}
    mapping = {c: overrides.get(c, c.strip().lower().replace(" ", "_")) for c in df.columns}
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k != v})


def zero_filled(name: str) -> Column:
    """``name`` with NULL and NaN read as 0.0."""
    return F.coalesce(F.nanvl(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0))
