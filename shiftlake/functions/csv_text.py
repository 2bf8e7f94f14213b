"""Split CSV text into records and fields.

Spark's CSV reader applies one schema to all files by position and pads short records. These
expressions are used instead because source columns vary between files, and short records must be
distinguished from records with empty fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# All repetition uses possessive quantifiers to avoid backtracking and recursion on long fields.
QUOTED_CONTENT = r'(?:[^"]++|"")*+'
QUOTED = f'"{QUOTED_CONTENT}"'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = f"(?:{QUOTED})?+{_UNQUOTED}"
# Quoting can only begin at the start of a field, so commas matter only directly before a quote.
_RECORD = rf'(?!\r?\n|\z)(?:{QUOTED})?+(?:[^"\r\n]++|(?<=,){QUOTED}|"|\r(?!\n))*+'


def _strip_bom(text: Column) -> Column:
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def records(text: Column) -> Column:
    """Split a file into records, header first, skipping empty lines outside quotes."""
    return F.regexp_extract_all(_strip_bom(text), F.lit(_RECORD), 0)


def fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def unquoted(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def header(text: Column) -> Column:
    """Return a file's trimmed, lowercase column names, or null if it has no records."""
    first_record = F.regexp_substr(_strip_bom(text), F.lit(_RECORD))
    return F.transform(
        fields(first_record), lambda name: F.lower(F.trim(unquoted(name)))
    )
