"""Parsing of individual CSV lines whose schema is not known in advance.

``from_csv`` requires a single schema for all rows and silently repairs malformed quoting. Here
each file has its own header, and malformed lines must be reported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"),
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),")),
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a CSV field. Return null for empty fields, quoted or not."""
    unquoted = F.substring(field, 2, F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )
