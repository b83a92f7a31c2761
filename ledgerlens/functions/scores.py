"""Fixed scoring rules used as transparent baselines beside the trained models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECEIVABLES_THRESHOLD = 0.2


def receivables_ratio_score(rect: str = "rect", sale: str = "sale") -> Column:
    """Receivables over sales, capped at 1.0: a classic red flag for booked-but-uncollected
    revenue.  0.0 when either item is missing or NaN, sales are not positive or
    receivables are negative."""
    r, s = F.col(rect), F.col(sale)
    usable = r.isNotNull() & s.isNotNull() & ~F.isnan(r) & ~F.isnan(s) & (s > 0) & (r >= 0)
    return F.when(usable, F.least(r / s, F.lit(1.0))).otherwise(F.lit(0.0))


def predict_at(score: Column | str, threshold: float | Column) -> Column:
    """1.0 when ``score >= threshold`` (a score equal to the threshold is positive)."""
    s = F.col(score) if isinstance(score, str) else score
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return (s >= t).cast("double")
