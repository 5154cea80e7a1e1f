"""Text cleaning expressions.

``F.trim`` removes only leading and trailing U+0020 spaces (tabs and no-break spaces stay), and
``F.initcap`` lower-cases a string and upper-cases the first letter of each space-separated
word. Both run inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DateType, DecimalType, StringType, TimestampNTZType, TimestampType)

# Pattern a cleaned e-mail address must match to count as well formed.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    return F.trim(_col(c))


def trimmed_lower(c: str | Column) -> Column:
    return F.lower(F.trim(_col(c)))


def trimmed_upper(c: str | Column) -> Column:
    return F.upper(F.trim(_col(c)))


def trimmed_title(c: str | Column) -> Column:
    """Trim, then title case each space-separated word (``'PayPal'`` becomes ``'Paypal'``)."""
    return F.initcap(F.trim(_col(c)))


def email_is_valid(c: str | Column) -> Column:
    """True when the address matches ``EMAIL_PATTERN``; NULL stays NULL."""
    return _col(c).rlike(EMAIL_PATTERN)


def sha256_hex(c: str | Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text of a value; NULL stays NULL."""
    return F.sha2(_col(c).cast("string"), 256)


def left_chars(c: str | Column, n: int) -> Column:
    """The first ``n`` characters (code points); NULL stays NULL."""
    return F.substring(_col(c), 1, n)


def sortable_text(rows: DataFrame, columns: Sequence[str]) -> Column:
    """A text per row of ``rows`` that sorts like the tuple of ``columns``, NULLs lowest.

    Takes texts, whole and decimal numbers, dates and times. Texts end with a character lower than any
    other, and numbers have a fixed width.
    """
    def part(column: Column, kind: DataType) -> Column:
        if isinstance(kind, (TimestampType, TimestampNTZType)):
            column = F.unix_micros(column.cast("timestamp"))
        elif isinstance(kind, DateType):
            column = F.unix_date(column)
        elif isinstance(kind, DecimalType):
            column = column.cast("decimal(28,6)") * F.lit(10 ** kind.scale)
        elif isinstance(kind, StringType):
            return F.concat(F.lit("1"), column, F.lit("\0"))
        return F.concat(F.lit("1"), (column.cast("decimal(29,0)") + F.lit(5 * Decimal(10) ** 29)).cast("string"))

    return F.concat(*[F.coalesce(part(rows[c], rows.schema[c].dataType), F.lit("0")) for c in columns])
