"""Percentages and means. Division by zero returns null regardless of the session's ANSI mode."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

Operand = Column | str | int

# Fits any 64-bit count and allows two counts to be multiplied without overflow.
_COUNT_TYPE = "decimal(19,0)"


class Ratio(NamedTuple):
    """The numerator and denominator column names of a rate."""

    part: str
    whole: str


def _to_column(operand: Operand) -> Column:
    return F.col(operand) if isinstance(operand, str) else F.lit(operand)


def _rounded_quotient(
    part: Operand, whole: Operand, factor: int, places: int
) -> Column:
    """Compute factor * part / whole by integer division, rounded half away from zero to `places`."""
    part = _to_column(part).cast("bigint")
    whole = F.nullifzero(_to_column(whole))
    scale = F.lit(factor * 10 ** (places + 1))
    # Truncate after one extra digit, which determines the rounding. Fall back to Spark's slow
    # decimal division only when the product overflows 64 bits.
    scaled_quotient = F.coalesce(
        F.call_function("div", F.try_multiply(part, scale), whole),
        F.call_function("div", part.cast(_COUNT_TYPE) * scale, whole),
    )
    return round_decimal(
        scaled_quotient * F.lit(Decimal(1).scaleb(-places - 1)), places
    )


def round_decimal(value: Column, places: int = 2) -> Column:
    """Round a decimal half away from zero to `places` by casting it to the marts' decimal type."""
    return value.cast(f"decimal(18,{places})")


def exact_ratio(part: Operand, whole: Operand, places: int = 2) -> Column:
    """Divide two integers and return a decimal, exactly rounded to `places`."""
    return _rounded_quotient(part, whole, 1, places)


def exact_percent(part: Operand, whole: Operand, places: int = 2) -> Column:
    """Return 100 * part / whole for integer inputs as a decimal, exactly rounded to `places`.

    Floating point can round ties incorrectly: 23 of 160 is 14.38 percent, but 14.37 using doubles.
    """
    return _rounded_quotient(part, whole, 100, places)


def exact_growth(current: Operand, previous: Operand, places: int = 2) -> Column:
    """Return the percentage change from `previous` to `current`, exactly rounded to `places`."""
    return exact_percent(_to_column(current) - _to_column(previous), previous, places)


def exact_mean(column: str) -> Column:
    """Average a two-place decimal column, rounding once. Spark's `avg` would cause double rounding."""
    hundredths = F.sum((F.col(column) * 100).cast("bigint"))
    return exact_ratio(hundredths, F.count(column) * 100)


def percent(part: Operand, whole: Operand) -> Column:
    """Return 100 * part / whole as an unrounded double."""
    return F.try_divide(_to_column(part) * 100.0, _to_column(whole))


def threshold_margin(part: Operand, whole: Operand, threshold_pct: int) -> Column:
    """Return a positive, zero or negative value when part / whole is above, at or below the threshold.

    Avoids division so that the threshold is compared with the exact rate rather than a rounded one.
    """
    return _to_column(part) * 100 - _to_column(whole) * threshold_pct


def is_rate_at_most(left: Ratio, right: Ratio) -> Column:
    """Check whether `left` <= `right` using exact cross-multiplication."""
    left_part, left_whole, right_part, right_whole = (
        F.col(column).cast(_COUNT_TYPE) for column in (*left, *right)
    )
    return left_part * right_whole <= right_part * left_whole
