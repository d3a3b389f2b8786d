"""Column expressions for splitting, validating and parsing CSV records.

Spark's CSV reader can't validate input files: it silently skips blank lines and closes an
unterminated quote at the end of the file. Records are therefore split and validated with
non-backtracking regexes, and only well-formed ones are passed to Spark's parser.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    from_csv,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from linewright.functions.text import full_match

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark quotes a first field that starts with the comment character. A comma is quoted anyway.
WRITE_DIALECT = {**_DIALECT, "comment": ","}

# Spark reads any field equal to `nullValue` as null, which by default includes a quoted empty
# string. Unicode reserves these code points for internal use, so they won't collide with real data.
READ_DIALECT = {
    **_DIALECT,
    "charToEscapeQuoteEscaping": '"',
    "nullValue": "\ufdd0\ufdd1",
}

# `from_csv` stops at this code point unless it is quoted.
_PARSER_LINE_END = "\uffff"

_RECORD = r'(?!\z)((?:[^"\r\n]+|"[^"]*"?|\r(?!\n))*+)(?:\r?\n|\z)'
_QUOTED = r'(?:"[^"]*")++'
# A quote inside an unquoted field is literal, but only a quoted field can span lines.
_FIELD = rf'(?>{_QUOTED}|[^",\n][^,\n]*|)'
_INTEGER = r" *[+-]?[0-9]+ *"


def split_records(content: Column) -> Column:
    """Split file content into records without line terminators. An unclosed quote runs to EOF."""
    return regexp_extract_all(content, lit(_RECORD), 1)


def has_fields(record: Column, count: int) -> Column:
    """Check whether a record consists of exactly `count` well-formed fields."""
    return full_match(record, f"(?:{_FIELD},){{{count - 1}}}+{_FIELD}")


def count_delimiters_in_line(
    line: Column, starts_record: Column, ends_record: Column
) -> Column:
    """Count the field delimiters in one line of a multiline record, or return null if malformed.

    Every line break in a well-formed record is quoted, so lines can be validated independently.
    """
    prefixed = when(starts_record, line).otherwise(concat(lit('"'), line))
    terminated = concat(prefixed, when(ends_record, ",").otherwise('",'))
    is_valid = when(ends_record, full_match(terminated, f"(?:{_FIELD},)++")).otherwise(
        full_match(terminated, f"(?:{_FIELD},(?=.))*+{_QUOTED},")
    )
    return when(is_valid, regexp_count(terminated, lit(f"{_FIELD},")) - 1)


def has_integer_key(record: Column) -> Column:
    """Check whether a record's first field is null or a 64-bit integer."""
    field = substring_index(record, ",", 1)
    is_integer = full_match(field, f'{_INTEGER}|"{_INTEGER}"')
    fits_long = btrim(field, lit('" ')).try_cast("long").isNotNull()
    return (field == "") | (is_integer & fits_long)


def has_odd_quotes(text: Column) -> Column:
    """Check whether `text` contains an odd number of double quotes."""
    return (octet_length(text) - octet_length(replace(text, lit('"')))) % 2 == 1


def parse_record(record: Column, field_names: Sequence[str]) -> Column:
    """Parse a valid record into a struct of strings. An empty field is null, and `""` is empty."""
    all_quoted = regexp_replace(record, r'"((?:[^"]+|"")*+)"|([^,]+)', '"$1$2"')
    escaped = when(record.contains(_PARSER_LINE_END), all_quoted).otherwise(record)
    return from_csv(
        escaped, lit(", ".join(f"{name} string" for name in field_names)), READ_DIALECT
    )
