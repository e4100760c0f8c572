"""Exact decimal arithmetic for money and ratios.

Spark divides decimals to a limited scale and rounds the quotient, so
``round(a / b, 2)`` can round twice and miss a half-cent tie. The helpers here
round a ratio of two exact values once, half away from zero, using only
integer division, so the result equals the exact rational rounded to the
requested number of places.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def as_col(x) -> Column:
    """Accept a Column, a column name or a Python literal."""
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def int_div(a, b) -> Column:
    """Integer quotient ``a div b`` (truncating, bigint result)."""
    return F.call_function("div", as_col(a), as_col(b))


def round_ratio(numerator, denominator, scale: int, precision: int = 38) -> Column:
    """Round ``numerator / denominator`` half away from zero to ``scale`` places.

    Both sides may be integer or decimal columns (or Python numbers). The
    quotient is ``sign * ((2 * 10^s * |a| + |b|) div (2 * |b|)) * 10^-s``,
    exact for any decimal inputs. A null on either side gives null; callers
    guard zero denominators themselves, because what a zero divisor means
    differs between measures.
    """
    a = as_col(numerator)
    b = as_col(denominator)
    sign = (F.signum(a) * F.signum(b)).cast("bigint")
    # Decimal literals keep integer inputs from overflowing 32 or 64 bits.
    magnitude = F.abs(a) * F.lit(Decimal(2 * 10**scale)) + F.abs(b)
    divisor = F.abs(b) * F.lit(Decimal(2))
    # Without its remainder the dividend is a multiple, so decimal division is exact beyond 64 bits too.
    quotient = ((magnitude - magnitude % divisor) / divisor).cast(DecimalType(38, 0))
    unscaled = (sign * quotient).cast(DecimalType(38, 0))
    return (unscaled * F.lit(Decimal(1).scaleb(-scale))).cast(DecimalType(precision, scale))


def round_money(x, scale: int = 2, precision: int = 18) -> Column:
    """Round an exact decimal half away from zero and cast to decimal(precision, scale)."""
    return F.round(as_col(x), scale).cast(DecimalType(precision, scale))


def line_amount(quantity="quantity", unit_price="unit_price") -> Column:
    """Exact line amount ``quantity * unit_price``; null when either is null."""
    return as_col(quantity) * as_col(unit_price)
