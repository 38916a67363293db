"""Column expressions used by the cleaners, rollups and renderers."""

from skuflow.functions.dates import calendar_columns, file_date, parse_date, quarter_label, utc_date, year_month
from skuflow.functions.numbers import (
    exact,
    money_total,
    parse_dirty_number,
    parse_number,
    positive_zero,
    round_decimal_to_double,
    round_half_even,
    safe_divide,
)
from skuflow.functions.text import (
    ACTIVE_FLAG_TEXTS,
    MISSING_VALUE_TOKENS,
    fill_label,
    is_missing_token,
    normalise_code,
    null_missing_tokens,
    parse_flag,
    strip_unicode,
)

__all__ = [
    "ACTIVE_FLAG_TEXTS",
    "MISSING_VALUE_TOKENS",
    "calendar_columns",
    "exact",
    "file_date",
    "fill_label",
    "is_missing_token",
    "money_total",
    "normalise_code",
    "null_missing_tokens",
    "parse_date",
    "parse_dirty_number",
    "parse_flag",
    "parse_number",
    "positive_zero",
    "quarter_label",
    "round_decimal_to_double",
    "round_half_even",
    "safe_divide",
    "strip_unicode",
    "utc_date",
    "year_month",
]
