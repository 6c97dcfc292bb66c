"""Typed conversions of text fields and calendar helpers.

Conversions never raise: text that is not a valid value becomes null, so a
caller can tell which column of a record failed.  They are built from
built-in expressions (regex checks plus ``try_cast``) and stay JVM-side.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from velotrack.schema import UINT32_MAX

# Unsigned decimal integer with optional leading '+' and surrounding spaces.
_UINT = r"^\s*\+?([0-9]+)\s*\z"
# Decimal number with optional sign, fraction and exponent.
_FLOAT = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
# Y-M-D h:m:s.f with a 4-digit year and 1 to 6 fraction digits.
_TIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\.[0-9]{1,6}\z"


def parse_uint32(text: Column) -> Column:
    """Integer 0..4294967295 as bigint, else null.

    The pattern admits only digits with an optional '+' and surrounding
    white space, which ``try_cast`` reads the same way; overflow gives null.
    """
    value = text.try_cast("bigint")
    return F.when(text.rlike(_UINT) & (value <= F.lit(UINT32_MAX)), value)


def parse_float(text: Column) -> Column:
    """Decimal number as double, else null (no NaN or infinity words, no
    type suffixes: the pattern admits plain decimal notation only)."""
    return F.when(text.rlike(_FLOAT), text.try_cast("double"))


def parse_time(text: Column) -> Column:
    """Zone-less timestamp truncated to the second, else null.

    The pattern fixes the shape; the fraction is cut off and the rest cast
    to ``timestamp_ntz``, which gives null for impossible dates and times
    such as 30 February or hour 24.  No session time zone or daylight-saving
    gap can move the wall-clock value.
    """
    return F.when(text.rlike(_TIME), F.substring_index(text, ".", 1).try_cast("timestamp_ntz"))


def year_month(ts: Column) -> Column:
    """Month key YYYYMM as int."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def round_half_even(x: Column) -> Column:
    """Round to a whole number, halves to even, kept as double."""
    return F.bround(x, 0).cast("double")


def clock_text(seconds: Column) -> Column:
    """Whole seconds printed as HH:MM:SS of a clock, wrapping at 24 hours."""
    s = seconds.cast("bigint")
    return F.format_string(
        "%02d:%02d:%02d",
        F.pmod(F.floor(s / 3600), F.lit(24)).cast("int"),
        F.pmod(F.floor(s / 60), F.lit(60)).cast("int"),
        F.pmod(s, F.lit(60)).cast("int"),
    )
