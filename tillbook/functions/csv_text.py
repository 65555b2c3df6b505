"""Column expressions for parsing RFC 4180 CSV text.

Spark's CSV reader tolerates malformed quoting and assumes the same column order for all files.
Neither suits exports: each file has its own header, and corrupt files must be detected. The
regexes use possessive quantifiers, so matching runs in linear time without growing the stack.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_position,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    rlike,
    split,
    substr,
    transform,
    when,
)

_QUOTED = r'(?:"[^"]*+")++'
_FIELD = rf'(?>{_QUOTED}|[^",\n]*+)'
_FIELD_CONTENT = r'"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?+,'
_RECORD = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte-order mark, if present."""
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def is_well_formed(text: Column, max_fields: Column | None = None) -> Column:
    """Check that quotes only enclose whole fields and no record exceeds ``max_fields`` fields."""
    max_delimiters = lit("") if max_fields is None else (max_fields - 1).cast("string")
    pattern = concat(
        lit(rf"\A(?:{_FIELD}(?:,{_FIELD}){{0,"),
        max_delimiters,
        lit(r"}+(?:\r?\n|\z))*+\z"),
    )
    return rlike(text, pattern)


def has_open_quote(line: Column) -> Column:
    """Check whether a physical line opens or closes a multiline quoted field."""
    return line.contains('"') & ~line.rlike(r'\A[^"]*+(?:"[^"]*+"[^"]*+)*+\z')


def first_record(text: Column) -> Column:
    """Return the first non-empty record of a file, or ``''`` if there is none."""
    return regexp_extract(text, _RECORD, 0)


def split_records(text: Column) -> Column:
    """Split a well-formed file into non-empty records, without line terminators."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a well-formed record into fields, stripping outer quotes; see :func:`field_text`."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_CONTENT), 1)
    return when(record.contains('"'), fields).otherwise(split(record, ","))


def field_text(fields: Column, index: Column) -> Column:
    """Return the field at ``index`` with doubled quotes unescaped, or null if it is missing."""
    return replace(get(fields, index), lit('""'), lit('"'))


def find_header_positions(header: Column, column_names: Iterable[str]) -> Column:
    """Return the zero-based index of each name's first match in the header, or -1 if missing."""
    return transform(
        lit(list(column_names)),
        lambda name: array_position(header, name).cast("int") - 1,
    )


def missing_headings(header: Column, column_names: Iterable[str]) -> Column:
    """Return the column names missing from the header."""
    return array_except(lit(list(column_names)), header)
