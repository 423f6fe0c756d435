"""Strict validators and parsers for string columns. Malformed input never raises an error."""

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterworks.functions.numeric import is_finite

WHITE_SPACE = r" \t\n\x0B\f\r"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Raw meter formats: the missing-value marker, d/M/yyyy dates and H:mm:ss times.
MISSING_MARKER = "?"
DATE = r"\d\d?/\d\d?/(?!0000)\d{4}"
TIME = r"(?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d"

# Casting validates numeric syntax. This character allowlist rejects other input that the cast would
# accept: hexadecimal numbers, type suffixes such as 1d, and control characters.
DECIMAL_ALPHABET = r"0123456789.eE+\-"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the pattern, or false for null input."""
    return F.coalesce(text.rlike(rf"^{pattern}\z"), F.lit(False))


def is_decimal(text: Column, padding: str = WHITE_SPACE) -> Column:
    """Check for a finite ASCII number with optional sign, exponent and padding."""
    return F.coalesce(is_finite(_number(text, padding)), F.lit(False))


def parse_decimal(text: Column, padding: str = WHITE_SPACE) -> Column:
    """Parse a string as a double, returning null if it fails ``is_decimal``."""
    # The allowlist already excludes NaN. Unlike ``when``, ``nullif`` evaluates its input only once.
    return F.nullif(F.nullif(_number(text, padding), F.lit(math.inf)), F.lit(-math.inf))


def is_integer(text: Column) -> Column:
    """Check for a 32-bit ASCII integer with optional sign and spaces. ``7.0`` is rejected."""
    return matches(text, r" *+[+-]?\d++ *+") & text.try_cast("int").isNotNull()


def to_date(text: Column) -> Column:
    """Parse a string matching ``DATE``, returning null for an invalid calendar date."""
    return _to_year_month_day(text).try_cast("date")


def to_timestamp_ntz(date_text: Column, time_text: Column) -> Column:
    """Parse ``DATE`` and ``TIME`` strings as ``timestamp_ntz``, ignoring the session time zone."""
    return F.concat(_to_year_month_day(date_text), F.lit(" "), time_text).try_cast(
        "timestamp_ntz"
    )


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only whitespace."""
    return text.isNull() | matches(text, r"\s*+")


def is_missing_marker(text: Column) -> Column:
    """Check for the meter's missing-value marker, ignoring surrounding whitespace."""
    return matches(text, rf"\s*+\Q{MISSING_MARKER}\E\s*+")


def split_lines(content: Column) -> Column:
    """Split file content into non-blank lines, stripping any leading byte-order mark."""
    text = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    lines = F.split(F.replace(text, F.lit("\r"), F.lit("\n")), "\n")
    return F.filter(lines, lambda line: F.trim(line) != "")


def parse_header(header: Column, separator: str) -> Column:
    """Split a header line into column names, trimming spaces and lowercasing ASCII letters."""
    lowercase_header = F.translate(
        header, string.ascii_uppercase, string.ascii_lowercase
    )
    return F.transform(F.split(lowercase_header, separator), lambda name: F.trim(name))


def _number(text: Column, padding: str) -> Column:
    return F.when(
        matches(text, f"[{DECIMAL_ALPHABET}{padding}]*"), text.try_cast("double")
    )


def _to_year_month_day(date_text: Column) -> Column:
    day = F.substring_index(date_text, "/", 1)
    month = F.substring_index(F.substring_index(date_text, "/", 2), "/", -1)
    return F.concat_ws("-", F.substring_index(date_text, "/", -1), month, day)
