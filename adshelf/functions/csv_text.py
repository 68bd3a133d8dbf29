"""Expressions for parsing CSV text stored in a column.

``from_csv`` requires one schema for all rows and tolerates malformed quoting, whereas every upload has its own header
and needs strict validation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def split_csv_lines(content: Column) -> Column:
    """Split file content into non-empty lines, stripping line endings and any leading byte order mark."""
    text = when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    return array_remove(split(text, r"\r?\n"), "")


def split_csv_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), quoted_fields
    )


def unquote_csv_field(field: Column) -> Column:
    """Unquote and unescape a field. An empty field becomes null unless it is quoted."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)


def csv_value(field: Column) -> Column:
    """Unquote and unescape a field. An empty field becomes null even if it is quoted."""
    return when(field != '""', unquote_csv_field(field))
