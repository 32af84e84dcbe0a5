"""Column expressions that type the raw text fields of stations and readings.

Raw files deliver every field as text.  Parsing is strict and explicit, so
that a value is either a number in the documented notation or null:
``+68.0``, `` 50.2``, ``1e2`` and ``-0.0`` parse; ``*``, ``1d``, ``NaN`` and
``0x10`` do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# An integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

MISSING_ID = "-1"
# The value delivered in place of a missing temperature; it is kept as a value.
MISSING_TEMPERATURE_MARKER = 9999.9


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c) -> Column:
    """Trimmed text as a double, or null when it is not a decimal number."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_int(c) -> Column:
    """Trimmed text as an int, or null when it is not an integer."""
    text = F.trim(_col(c))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def fill_id(c) -> Column:
    """A missing station id reads as "-1", so that missing matches only missing."""
    return F.coalesce(_col(c), F.lit(MISSING_ID))


def to_celsius(fahrenheit) -> Column:
    """(F - 32) * 5 / 9, evaluated in that order and unrounded."""
    return (_col(fahrenheit) - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def is_leap_year(year) -> Column:
    y = _col(year)
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


def days_in_year(year) -> Column:
    return F.when(is_leap_year(year), F.lit(366)).otherwise(F.lit(365))


def calendar_date(year, month_text, day_text) -> Column:
    """The date from the file year and the row's month and day texts, or null.

    Each text is parsed once, as every reading passes here.  No row can raise
    under ANSI mode, and the session's time zone plays no part.
    """
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(_col(year), parse_int(month_text), parse_int(day_text), zero, zero, zero).cast("date")


def utc_date(moment: Column) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(moment: Column) -> Column:
    """The start of a timestamp's UTC hour, also where the session's zone is half an hour off."""
    micros = F.unix_micros(moment)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
