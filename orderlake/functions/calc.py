"""Numeric and date expressions shared by the operators.

Spark runs with ANSI mode on, so a plain division by zero raises; every ratio here goes through
``try_divide``, which yields NULL instead.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent(numerator: str | Column, denominator: str | Column, places: int) -> Column:
    """``round(100 * numerator / denominator, places)`` as a double; NULL when the denominator is 0.

    The division is done in decimals so that rounding is half away from zero on the exact
    quotient.
    """
    num = _col(numerator).cast("decimal(38,0)") * F.lit(100)
    ratio = F.try_divide(num, _col(denominator).cast("decimal(38,0)"))
    return F.round(ratio, places).cast("double")


def ts_literal(value: datetime | str) -> Column:
    """A zoneless timestamp literal."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def date_literal(value: date | datetime | str) -> Column:
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if isinstance(value, datetime):
        value = value.date()
    return F.lit(value)


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def year_month_label(year: str | Column, month: str | Column) -> Column:
    """``'yyyy-MM'`` from integer year and month."""
    return F.concat_ws("-", _col(year).cast("string"), F.lpad(_col(month).cast("string"), 2, "0"))
