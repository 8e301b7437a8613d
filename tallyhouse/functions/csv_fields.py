"""Strict parsing of a single CSV line.

Spark's CSV reader silently repairs malformed quotes, so an ingestion job that needs to quarantine
such lines has to validate the quoting itself. Backslash is not treated as an escape character.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    char_length,
    concat,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)

# Matches a quoted field with inner quotes doubled, or an unquoted field. Possessive quantifiers keep matching linear.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    has_valid_quoting = line.rlike(
        rf"\A(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z"
    )
    return when(
        has_valid_quoting,
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1),
    )


def unquote_field(field: Column) -> Column:
    inner = substring(field, 2, char_length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
