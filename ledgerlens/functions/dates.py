"""Date-part expressions on ``yyyymmdd`` integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def period_year(c: Column | str) -> Column:
    """First four characters of the decimal text of ``c`` as an integer; NULL when they
    do not form a number.  20171231 gives 2017."""
    text = F.col(c).cast("string") if isinstance(c, str) else c.cast("string")
    return F.substring(text, 1, 4).try_cast("int")


def period_month_day(c: Column | str) -> Column:
    """Characters five to eight of the decimal text of ``c``.  20171231 gives ``1231``."""
    text = F.col(c).cast("string") if isinstance(c, str) else c.cast("string")
    return F.substring(text, 5, 4)


def yyyymmdd_date(c: Column | str) -> Column:
    """The calendar date written as ``yyyymmdd``; NULL when it is not a real date or not
    written with exactly eight digits."""
    text = F.col(c).cast("string") if isinstance(c, str) else c.cast("string")
    return F.when(F.length(text) == 8, F.try_to_date(text, "yyyyMMdd"))
