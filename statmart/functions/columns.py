"""Scalar and rounding expressions shared by the models."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def moment(at: dt.datetime) -> Column:
    """A point in time as TIMESTAMP_NTZ, whatever time zone this machine is in."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def usable_exposure(exposure: Column | str) -> Column:
    """Exposure (minutes) as a double, NULL for NaN so that the > 0 guard drops it."""
    e = _col(exposure).cast("double")
    return F.when(~F.isnan(e), e)


def per_unit(value: Column | str, exposure: Column | str) -> Column:
    """value / exposure as a real number; NULL unless exposure > 0 (NaN counts as NULL)."""
    e = usable_exposure(exposure)
    return F.when(e > 0, _col(value).cast("double") / e)


def impact_score(plus: list[str], minus: str, exposure: Column | str) -> Column:
    """(sum of plus terms - minus term) / exposure, the sum exact, NULL unless exposure > 0.

    Decimal addition keeps the numerator exact; any NULL term makes it NULL.
    """
    total = reduce(lambda a, b: a + b, [_col(c) for c in plus]) - _col(minus)
    e = usable_exposure(exposure)
    return F.when(e > 0, total.cast("double") / e)


def is_blank(c: Column | str) -> Column:
    """True for NULL or a value that is empty after trimming U+0020 spaces (tabs stay)."""
    v = _col(c)
    return v.isNull() | (F.trim(v) == F.lit(""))


def full_name(first: Column | str, last: Column | str) -> Column:
    """first || ' ' || last; NULL when either part is NULL (``concat`` semantics)."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def null_safe_equal(left, right, keys: list[str]) -> Column:
    """Join condition on ``keys`` where NULL equals NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def rounded_ratio(
    total: Column, count: Column, scale: int, digits: int = 2, factor: int = 1
) -> Column:
    """round(factor * total / count, digits), halves away from zero, exact; a double.

    ``total`` is an exact decimal sum of scale at most ``scale`` (<= 12) and ``count`` a
    positive integer; a NULL or zero count gives NULL. No quotient is ever rounded to a
    working scale: with A = |total| and n = count, the result is
    sign(total) * floor((2 * factor * 10^digits * A + n) / 2n) / 10^digits, and the
    floor division subtracts the remainder first so that it divides a multiple of 2n.
    Each step is typed to stay within 38 digits, so Spark never trims its scale.
    """
    if not 0 <= digits <= 6 or scale > 12:
        raise ValueError("supported: digits 0..6 and a scale of at most 12")
    multiplier = 2 * factor * 10**digits
    a = F.abs(total).cast(T.DecimalType(30, scale))
    b = a * F.lit(multiplier).cast(T.DecimalType(len(str(multiplier)), 0))
    n = count.cast(T.DecimalType(20, 0))
    num = b + n
    den = (n * F.lit(2).cast(T.DecimalType(1, 0))).cast(T.DecimalType(21, 0))
    whole = ((num - F.pmod(num, den)) / den).cast(T.DecimalType(38, 0))
    signed = F.when(total < 0, -whole).otherwise(whole)
    value = signed / F.lit(10**digits).cast(T.DecimalType(7, 0))
    return F.when(count > 0, value.cast("double"))


def rounded_sum(total: Column, digits: int = 2, precision: int = 38) -> Column:
    """round(exact decimal sum, digits), halves away from zero, as DECIMAL(precision, digits)."""
    return F.round(total, digits).cast(T.DecimalType(precision, digits))
