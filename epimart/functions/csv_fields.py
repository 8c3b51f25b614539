"""Strict parsing of individual CSV lines.

Spark's `from_csv` accepts malformed quoting and padded numbers, which is too permissive for an
import that must report line-level errors to senders.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One RFC 4180 field. Possessive quantifiers avoid backtracking and recursion on long lines.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_INTEGER = r"\A[+-]?[0-9]+\z"


def split_record(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD),
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),")),
    )


def field_text(field: Column) -> Column:
    """Unquote a field without trimming it. Return null if it is empty."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_strict_integer(text: Column, sql_type: str) -> Column:
    """Parse optionally signed ASCII digits as `sql_type`. Return null for invalid or out-of-range input."""
    return F.when(text.rlike(_INTEGER), text.try_cast(sql_type))
