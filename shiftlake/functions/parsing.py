"""Parse keys, dates and numbers from raw strings. Invalid input yields null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FACILITY_NUMBER_LENGTH = 6

# Casts alone are too lenient: they accept "90d", "NaN" and "Infinity".
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *\z"


def facility_number(provnum: Column) -> Column:
    """Restore leading zeros dropped by spreadsheets and truncate values that are too long."""
    return F.lpad(provnum, FACILITY_NUMBER_LENGTH, "0")


def _bytes_at(text: Column, position: int, length: int) -> Column:
    """Extract a byte range. Spark slices and concatenates binary much faster than strings."""
    return text.cast("binary").substr(position, length)


def _year_and_month(text: Column) -> list[Column]:
    return [_bytes_at(text, 7, 4), F.lit(b"-"), _bytes_at(text, 1, 2)]


def us_date(text: Column) -> Column:
    """Strictly parse an MM/dd/yyyy date, returning null if it is invalid.

    Faster than a date formatter, and independent of the session's parser policy. The cast validates
    the digits and calendar date, but on its own would accept a day such as "5 " and the year 0.
    """
    day_last_byte = _bytes_at(text, 5, 1)
    is_valid_format = (
        (F.octet_length(text) == len("MM/dd/yyyy"))
        & (_bytes_at(text, 3, 1) == b"/")
        & (_bytes_at(text, 6, 1) == b"/")
        & (day_last_byte >= b"0")
        & (day_last_byte <= b"9")
        & ~text.endswith("0000")
    )
    iso_bytes = F.concat(*_year_and_month(text), F.lit(b"-"), _bytes_at(text, 4, 2))
    return F.when(is_valid_format, iso_bytes.cast("string").try_cast("date"))


def us_month(text: Column) -> Column:
    """Extract yyyy-MM from text that ``us_date`` accepts; much faster than formatting the date."""
    return F.concat(*_year_and_month(text)).cast("string")


def whole_number(text: Column) -> Column:
    """Parse an optionally signed integer as bigint, ignoring surrounding spaces."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    """Parse a number with an optional sign and fraction as double, ignoring surrounding spaces."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as one of the source column types: string, bigint or double."""
    parsers = {"string": lambda x: x, "bigint": whole_number, "double": decimal_number}
    return parsers[data_type](text)


def folded(text: Column) -> Column:
    """Trim and lowercase text for name matching, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def prevent_filter_pushdown(parsed_col: Column) -> Column:
    """Wrap a column in a single-row generator so downstream filters on it are not pushed down.

    Spark would otherwise push the filter below the projection and parse the text a second time.
    """
    return F.explode(F.array(parsed_col))
