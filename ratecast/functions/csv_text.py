"""Field splitting, header parsing and type inference for raw CSV lines (RFC 4180, one record per line)."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    translate,
    when,
)

from ratecast.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN

# Column types from narrowest to widest; each can represent every value of the preceding types.
COLUMN_TYPES = ("int", "bigint", "double", "string")

_FIELD_AFTER_COMMA_PATTERN = r',((?:"[^"]*+")*+[^,]*+)'
_DOUBLE_PATTERN = rf"^ *+(?:{DECIMAL_PATTERN}|NaN|-?Infinity) *+\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Commas inside quotes are not delimiters."""
    quoted_fields = regexp_extract_all(
        concat(lit(","), line), lit(_FIELD_AFTER_COMMA_PATTERN)
    )
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def unquote_field(field: Column) -> Column:
    """Return the unquoted text of a field, or null if it is empty."""
    return when(~field.isin("", '""'), unquote(field))


def parse_header(line: Column) -> Column:
    """Parse a header line into column names, preserving case and stripping any byte order mark."""
    return transform(
        split_fields(regexp_replace(line, "^\N{BYTE ORDER MARK}", "")), unquote
    )


def column_names(line: Column) -> Column:
    """Return a header line's column names in lowercase, for case-insensitive matching across files."""
    return transform(parse_header(line), _fast_lower)


def _fast_lower(text: Column) -> Column:
    """Lowercase text with an ASCII fast path, as Spark's ``lower`` takes seconds to load Unicode tables per JVM."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, translate(text, ascii_uppercase, ascii_lowercase)).otherwise(
        lower(text)
    )


def header_index(header: Column, name: str) -> Column:
    """Return the zero-based index of ``name`` in a header, or -1 if absent, for which ``F.get`` returns null."""
    return array_position(header, name).cast("int") - 1


def type_rank(value: Column) -> Column:
    """Return the index in ``COLUMN_TYPES`` of the narrowest type that fits a value, or null for null input."""
    as_bigint = value.try_cast("bigint")
    integer_rank = (
        when(as_bigint.between(-(2**31), 2**31 - 1), 0)
        .when(as_bigint.isNotNull(), 1)
        .otherwise(2)
    )
    return (
        when(value.rlike(rf"^{INTEGER_PATTERN}\z"), integer_rank)
        .when(value.rlike(_DOUBLE_PATTERN), 2)
        .when(value.isNotNull(), 3)
    )


def type_name_from_rank(max_rank: Column) -> Column:
    """Return a column's type name from its maximum ``type_rank``. All-null columns default to string."""
    return coalesce(get(lit(list(COLUMN_TYPES)), max_rank), lit("string"))
