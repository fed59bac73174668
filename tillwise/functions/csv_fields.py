"""Column expressions for parsing CSV files whose contents are stored in a table column.

Spark's own CSV parser silently repairs unclosed quotes and short records. These expressions
report them instead, so that malformed records can be quarantined. All quantifiers are possessive,
which keeps matching linear on fields of any length.
"""

import codecs

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

# Strings that point-of-sale systems and crawlers use for a missing value.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "NULL", "null")
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
DECIMAL_PATTERN = r"\A-?[0-9]{1,18}(\.[0-9]+)?\z"
NUMBER_PATTERN = r"\A[-+]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][-+]?+[0-9]++)?\z"

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_WELL_FORMED_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
# Within a file, a line break also ends a field, and an unclosed quote consumes the remaining input.
_FILE_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_FILE_RECORD = rf"({_FILE_FIELD}(?:,{_FILE_FIELD})*+)(?:\r?\n|\z)"

# Maps Python's canonical codec names to Spark charset names.
_CHARSETS = {
    "ascii": "US-ASCII",
    "iso8859-1": "ISO-8859-1",
    "utf-8": "UTF-8",
    "utf-16": "UTF-16",
    "utf-16-be": "UTF-16BE",
    "utf-16-le": "UTF-16LE",
    "utf-32": "UTF-32",
}


def to_spark_charset(encoding: str) -> str:
    """Return the Spark charset name for an encoding name or alias, such as ``latin1``."""
    try:
        return _CHARSETS[codecs.lookup(encoding).name]
    except LookupError:
        raise ValueError(f"unsupported encoding {encoding!r}") from None


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_lines(text: Column) -> Column:
    """Split a file with one record per line into its non-empty lines."""
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")


def split_records(text: Column) -> Column:
    """Split a file into non-empty records, allowing line breaks inside quoted fields."""
    return array_remove(regexp_extract_all(text, lit(_FILE_RECORD), 1), "")


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Like most CSV readers, keep text after the closing quote."""
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    without_quotes = replace(field, lit('"'))
    return (
        when(~field.startswith('"'), field)
        .when(octet_length(field) - octet_length(without_quotes) == 2, without_quotes)
        .otherwise(concat(unescaped, regexp_extract(field, pattern, 2)))
    )


def parse_fields(record: Column) -> Column:
    """Parse a record into an array of unquoted fields, or null if it has an unclosed quote."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~record.contains('"'), split(record, ",")).when(
        record.rlike(_WELL_FORMED_RECORD), transform(raw_fields, unquote)
    )


def replace_null_markers(
    text: Column, markers: tuple[str, ...] = NULL_MARKERS
) -> Column:
    return when(~text.isin(*markers), text) if markers else text
