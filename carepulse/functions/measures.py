"""Shared column expressions: visit cost, integer means, exact rounded rates.

Every numeric rule of the analyses lives here once, so that the same measure
means the same thing in every breakdown, ranking and report:

* visit cost is treatment plus medication cost as a 64-bit integer, NULL when
  either part is NULL (coverage and room charges are not part of it);
* integer means truncate toward zero (``sum div count``), never ``floor``;
* rates and shares are rounded half-up exactly, in integer arithmetic, so a
  ratio is rounded once and never through a binary float;
* flags compare ignoring case and trailing spaces (``'yes'`` and ``'Yes '``
  count as ``'Yes'``; ``'Y'`` does not).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def visit_cost() -> Column:
    """treatment_cost + medication_cost, widened to 64 bits before adding."""
    return F.col("treatment_cost").cast("long") + F.col("medication_cost").cast("long")


def int_div(numerator: str | Column, denominator: str | Column) -> Column:
    """Integer division truncated toward zero; NULL when the denominator is 0 or NULL."""
    d = col(denominator)
    return F.when(d != 0, F.call_function("div", col(numerator), d))


def int_mean(total: str | Column, count: str | Column) -> Column:
    """Integer mean from a sum and a count, truncated toward zero (3.5 -> 3, -0.5 -> 0)."""
    return int_div(total, count)


def mean(total: str | Column, count: str | Column) -> Column:
    """Fractional mean from a sum and a count, NULL for an empty group."""
    n = col(count)
    return F.when(n > 0, col(total).cast("double") / n.cast("double"))


def half_up_units(numerator: str | Column, denominator: str | Column, scale: int, factor: int = 1) -> Column:
    """factor * numerator / denominator in units of 10**-scale, rounded half-up.

    Works on whole numbers only: ``(2*k*f*10**s + n) div (2*n)`` for k >= 0,
    mirrored for negative ratios, so the ratio is rounded once and exactly.
    The scaled numerator is a 38-digit decimal so large billed sums cannot
    overflow; the quotient is a 64-bit integer.
    """
    wide = T.DecimalType(38, 0)
    k = col(numerator).cast(wide) * F.lit(factor * 10**scale).cast(wide)
    n = col(denominator).cast(wide)
    magnitude = F.call_function("div", F.abs(k) * 2 + F.abs(n), F.abs(n) * 2)
    return F.when(n != 0, F.when((k < 0) != (n < 0), -magnitude).otherwise(magnitude))


def units_to_decimal(units: Column, scale: int, precision: int) -> Column:
    """A long counted in 10**-scale units as decimal(precision, scale); NULL if it does not fit."""
    exact = units.cast(T.DecimalType(38, 0)) / F.lit(10**scale).cast(T.DecimalType(38, 0))
    return exact.try_cast(T.DecimalType(precision, scale))


def rounded_ratio(
    numerator: str | Column, denominator: str | Column, scale: int, precision: int, factor: int = 1
) -> Column:
    """factor * numerator / denominator rounded half-up to ``scale`` places, as a decimal."""
    return units_to_decimal(half_up_units(numerator, denominator, scale, factor), scale, precision)


def percent(count: str | Column, total: str | Column, scale: int, precision: int = 5) -> Column:
    """100 * count / total rounded half-up (96 of 101 at one place is 95.0)."""
    return rounded_ratio(count, total, scale, precision, factor=100)


def percent_text(count: str | Column, total: str | Column, scale: int) -> Column:
    """A percentage printed with exactly ``scale`` decimals and ``' %'``, e.g. ``'40.01 %'``.

    An undefined share (NULL part or zero whole) prints as ``' %'``.
    """
    value = rounded_ratio(count, total, scale, 38, factor=100)
    return F.concat_ws("", value.cast("string"), F.lit(" %"))


def truncated_decimal_mean(sum_units: str | Column, count: str | Column, in_scale: int, out_scale: int) -> Column:
    """Mean of fixed-point values truncated toward zero to ``out_scale`` places.

    ``sum_units`` is a 64-bit sum of the values counted in 10**-in_scale units.
    The quotient and remainder are split so that nothing overflows 64 bits.
    """
    s, n = col(sum_units).cast("long"), col(count).cast("long")
    whole = F.call_function("div", s, n)
    rest = s - whole * n
    shift = 10 ** (out_scale - in_scale)
    units = whole * F.lit(shift) + F.call_function("div", rest * F.lit(shift), n)
    return F.when(n > 0, units_to_decimal(units, out_scale, 38))


def normalized(c: str | Column) -> Column:
    """Text for comparing a flag: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(col(c)))


def flag_is(c: str | Column, value: str) -> Column:
    """True when the flag equals ``value`` ignoring case and trailing spaces; NULL counts as no."""
    return F.coalesce(normalized(c) == F.lit(value.lower()), F.lit(False))


def count_if(condition: Column) -> Column:
    return F.count(F.when(condition, F.lit(1)))


def month_diff(start: str | Column, end: str | Column) -> Column:
    """Month boundaries crossed from start to end: 31 January to 1 February is 1."""
    a, b = col(start), col(end)
    return (F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)


def stay_days() -> Column:
    """Length of stay in days; NULL unless both dates exist; may be zero or negative."""
    return F.datediff(F.col("discharge_date"), F.col("admitted_date"))


def first_of_month(c: str | Column) -> Column:
    return F.trunc(col(c), "month")
