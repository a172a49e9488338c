"""Tolerant parsing of delivered text fields into typed values.

Bad values become NULL instead of failing the load.  Every parser first
checks the text against the exact shape it accepts, then converts with a
``try_`` cast, so the result never depends on the session's ANSI setting or
on lenient casts (``'12.5'`` is not an integer, ``'1e3'`` is not a decimal).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.functions.measures import col

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
US_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
US_DATE_FORMAT = "M/d/yyyy"

# Values that mean "no room" in the room-type field, compared case-insensitively.
NO_ROOM = ("n/a",)


def strip_carriage_return(c: str | Column) -> Column:
    """Removes exactly one trailing carriage return (files may end lines in CRLF)."""
    v = col(c)
    return F.when(v.endswith("\r"), v.substr(F.lit(1), F.length(v) - 1)).otherwise(v)


def blank_to_null(c: str | Column) -> Column:
    """Empty text becomes NULL; anything else is kept exactly as written."""
    v = col(c)
    return F.when(v != "", v)


def integer(c: str | Column, dtype: T.DataType = T.LongType()) -> Column:
    """Plain base-10 digits with an optional sign, surrounding spaces ignored; NULL if it does not fit."""
    v = F.trim(col(c))
    return F.when(v.rlike(INTEGER_TEXT), v.try_cast(dtype))


def small_count(c: str | Column, low: int = 0, high: int = 255) -> Column:
    """An integer within [low, high] as a 16-bit value, else NULL."""
    v = integer(c, T.IntegerType())
    return F.when(v.between(low, high), v.cast(T.ShortType()))


def decimal(c: str | Column, dtype: T.DecimalType) -> Column:
    """A plain decimal number rounded half-up to the type's scale; NULL unless it fits."""
    v = F.trim(col(c))
    return F.when(v.rlike(DECIMAL_TEXT), v.try_cast(dtype))


def us_date(c: str | Column) -> Column:
    """Month/day/four-digit year, one or two digits each, a real calendar date; else NULL."""
    v = col(c)
    return F.when(v.rlike(US_DATE_TEXT), F.try_to_date(v, US_DATE_FORMAT))


def room_type(c: str | Column) -> Column:
    """Room type as written, NULL when blank or reading N/A in any case."""
    v = col(c)
    return F.when(~F.lower(F.trim(v)).isin(*NO_ROOM), blank_to_null(v))


def typed(c: str | Column, dtype: T.DataType) -> Column:
    """The parser for a declared column type."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return integer(c, dtype)
    if isinstance(dtype, T.ShortType):
        return small_count(c)
    if isinstance(dtype, T.DecimalType):
        return decimal(c, dtype)
    if isinstance(dtype, T.DateType):
        return us_date(c)
    return blank_to_null(c)
