"""Numeric parsing, exact sums and banker's rounding on doubles.

Money is carried as DOUBLE, like the source spreadsheets, but every total is summed as a
DECIMAL so the result does not depend on the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skuflow.functions.text import col_of, strip_unicode

# Precision used for exact sums: 28 integer and 10 fractional digits.
SUM_PRECISION = 38
SUM_SCALE = 10
#: Doubles from this size on are summed as doubles: billions of smaller ones still fit the decimal.
EXACT_BELOW = 1e18

_DIRTY_KEEP = r"[^0-9.\-]"
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_dirty_number(c: Column | str) -> Column:
    """Delete all but digits, points and minus signs, then parse; anything else is null.

    Lossy on purpose: '$1,234.50' gives 1234.5, '15%' gives 15 and '1e3' gives 13.
    """
    kept = F.regexp_replace(col_of(c), _DIRTY_KEEP, "")
    # Only digits, points and minus signs remain, so the number parser accepts exactly an
    # optional leading minus and digits with at most one point ('5-', '1.2.3' fail).
    return kept.try_cast("double")


def parse_number(c: Column | str) -> Column:
    """Strict decimal text (sign, digits, point, exponent, edge white space) as a finite double."""
    text = strip_unicode(c)
    value = text.try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(text.rlike(_PLAIN_NUMBER) & finite, value)


def positive_zero(c: Column) -> Column:
    """Turn -0.0 into 0.0 (null and other values pass through)."""
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round a double half to even at `places`, deciding on its binary value.

    Scales, rounds with rint and unscales, so 1.015 gives 1.01 and 2.675 gives 2.68.
    """
    scale = float(10 ** places)
    return positive_zero(F.rint(col_of(c).cast("double") * scale) / scale)


def exact(c: Column | str) -> Column:
    """A double as an exact decimal, so sums are independent of evaluation order.

    Null from `EXACT_BELOW` on; :func:`beyond_exact` has those values.
    """
    return F.when(F.abs(col_of(c)) < EXACT_BELOW, col_of(c)).cast(f"decimal({SUM_PRECISION},{SUM_SCALE})")


def beyond_exact(c: Column | str) -> Column:
    """A double too large for exact sums; null for any other."""
    return F.when(F.abs(col_of(c)) >= EXACT_BELOW, col_of(c))


def rounded_total(exact_part: Column, beyond: Column, places: int | None = 2) -> Column:
    """A total from its exact sum, rounded half to even, and the sum of what was too large for it."""
    near = exact_part.cast("double") if places is None else round_decimal_to_double(exact_part, places)
    return F.when(beyond.isNull(), near).otherwise(F.coalesce(near, F.lit(0.0)) + beyond)


def round_decimal_to_double(c: Column, places: int = 2) -> Column:
    """Round an exact decimal half to even and return it as a double."""
    return positive_zero(F.bround(c, places).cast("double"))


def money_total(c: Column | str, places: int | None = 2, zero_when_empty: bool = True) -> Column:
    """Exact sum of non-null values rounded half to even (not at all if places is None); 0 (or null) when none."""
    total = exact_total(F.sum(exact(c))) if zero_when_empty else F.sum(exact(c))
    return rounded_total(total, F.sum(beyond_exact(c)), places)


def exact_total(c: Column | str) -> Column:
    """An exact sum, 0 when there was nothing to add."""
    return F.coalesce(col_of(c), F.lit(0).cast(f"decimal({SUM_PRECISION},{SUM_SCALE})"))


def exact_product(price: Column | str, units: Column | str) -> Column:
    """A price times an exact number of units as an exact decimal; null where the product is too large for one."""
    fits = (F.abs(col_of(price)) < 1e9) & (F.abs(col_of(units)) < 1e15)
    product = F.when(fits, col_of(price)).cast("decimal(17,7)") * F.when(fits, col_of(units)).cast("decimal(21,5)")
    return product.cast(f"decimal({SUM_PRECISION},{SUM_SCALE})")


def safe_divide(num: Column, den: Column) -> Column:
    """num / den as a double, null when either is null or den is 0."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))
