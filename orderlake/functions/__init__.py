"""Column expressions shared by the operators."""

from orderlake.functions.calc import (date_literal, percent, ts_literal, whole_seconds_between,
                                      year_month_label)
from orderlake.functions.text import (EMAIL_PATTERN, email_is_valid, left_chars, sha256_hex,
                                      sortable_text, trimmed, trimmed_lower, trimmed_title, trimmed_upper)

__all__ = [
    "EMAIL_PATTERN", "date_literal", "email_is_valid", "left_chars", "percent", "sha256_hex", "sortable_text",
    "trimmed", "trimmed_lower", "trimmed_title", "trimmed_upper", "ts_literal",
    "whole_seconds_between", "year_month_label",
]
