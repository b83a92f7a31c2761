"""Label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.columns import zero_filled


def label_from_match(marker: str) -> Column:
    """1.0 when the joined marker column (e.g. the enforcement year) is not NULL, else 0.0."""
    return F.col(marker).isNotNull().cast("double")


def label_from_restatement(column: str = "rea") -> Column:
    """Proxy label: the restatement amount, NULL and NaN read as 0, is not 0."""
    return (zero_filled(column) != 0).cast("double")


def label_unexplained_restatement(column: str = "rea", explained_by: tuple[str, ...] = ("acchg", "acq")) -> Column:
    """Stricter proxy: a non-zero restatement while every explaining item (accounting
    change, acquisition) is 0, all with NULL and NaN read as 0."""
    cond = zero_filled(column) != 0
    for e in explained_by:
        cond = cond & (zero_filled(e) == 0)
    return cond.cast("double")
