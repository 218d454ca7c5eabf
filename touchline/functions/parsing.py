"""Strict string parsers. Invalid input returns null and never raises, regardless of ANSI mode.

A plain cast is too lenient for source files: it accepts padding, ``NaN`` and suffixes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
MINUTE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"


def split_leading_fields(text: Column | str, separator: str, num_fields: int) -> Column:
    """Split off the first ``num_fields`` fields, leaving any remainder in one final element."""
    return F.split(text, separator, num_fields + 1)


def parse_strict_int(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_strict_double(text: Column) -> Column:
    """Parse a finite double from ASCII digits with an optional sign, decimal point and exponent."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_strict_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-ddTHH:mm`` date and time as ``timestamp_ntz``."""
    return F.when(text.rlike(MINUTE_PATTERN), text.try_cast("timestamp_ntz"))


def is_blank(line: Column | str, padding: str = " ") -> Column:
    """Check whether a line is empty or contains only ``padding`` characters."""
    return F.btrim(line, F.lit(padding)) == ""
