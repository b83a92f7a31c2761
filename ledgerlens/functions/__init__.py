"""Column expressions: missing tests, date parts, hashes, labels and fixed scores."""

from ledgerlens.functions.columns import (
    double_columns,
    is_missing,
    normalize_names,
    numeric_columns,
    present,
    select_by_type,
    select_known,
    zero_filled,
)
from ledgerlens.functions.dates import period_month_day, period_year, yyyymmdd_date
from ledgerlens.functions.hashing import hash32, row_hash, unit_hash
from ledgerlens.functions.labels import label_from_match, label_from_restatement, label_unexplained_restatement
from ledgerlens.functions.scores import predict_at, receivables_ratio_score

__all__ = [
    "double_columns",
    "hash32",
    "is_missing",
    "label_from_match",
    "label_from_restatement",
    "label_unexplained_restatement",
    "normalize_names",
    "numeric_columns",
    "period_month_day",
    "period_year",
    "predict_at",
    "present",
    "receivables_ratio_score",
    "row_hash",
    "select_by_type",
    "select_known",
    "unit_hash",
    "yyyymmdd_date",
    "zero_filled",
]
