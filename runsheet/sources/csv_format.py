"""The CSV dialect of incoming files: its grammar and the mapping of header columns to run fields.

Fields are comma-separated and records end in LF or CRLF. A field that starts with a double quote may
contain commas, line breaks and doubled quotes; any other quote or backslash is a literal. The
patterns use possessive quantifiers, so matching takes linear time and cannot overflow the stack.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from runsheet.functions.text import WHITESPACE_CHARS
from runsheet.schema import RUN_FIELDS, Field

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
OK = "ok"
NO_HEADER = "no_header"
BAD_HEADER = "bad_header"
RAGGED = "ragged"

# Options for files this library writes. Spark's defaults trim values, escape quotes with a
# backslash, end a record at a quoted line break, turn a quoted CRLF into LF and drop some NULs.
VERBATIM_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

OPTIONAL_BOM = f"{BYTE_ORDER_MARK}?+"
INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED_FIELD = r"(?:[^,\r\n]++|\r(?!\n))*+"
WELL_FORMED_FIELD = rf'(?>"{INSIDE_QUOTES}"|(?!"){_UNQUOTED_FIELD})'
# A malformed field (text after the closing quote, or no closing quote) still matches as one field.
ANY_FIELD = rf'(?:"{INSIDE_QUOTES}"?+)?+{_UNQUOTED_FIELD}'
# Fast path: a single-line record in which quotes only enclose whole fields. Java runs an atomic group
# around a greedy class as one tight loop, but a possessive class as a call per character.
_NO_QUOTE = r'(?>[^"\n]*)'
_SIMPLE_RECORD = rf'\A{_NO_QUOTE}(?:(?<![^,])"{_NO_QUOTE}"(?![^,]){_NO_QUOTE})*+\z'
# Matches the bytes of a valid non-ASCII UTF-8 character.
_MULTIBYTE = (
    r"(?:[\xc2-\xdf]|\xe0[\xa0-\xbf]|\xed[\x80-\x9f]|"
    r"(?:[\xe1-\xec\xee\xef]|\xf0[\x90-\xbf]|[\xf1-\xf3][\x80-\xbf]|\xf4[\x80-\x8f])[\x80-\xbf])"
    r"[\x80-\xbf]"
)


def _remove_escaped_quotes(text: Column) -> Column:
    return F.replace(text, F.lit('""'))


def leaves_quote_open(line: Column, starts_in_quotes: bool = False) -> Column:
    """Check whether a line ends inside a quoted field.

    The line is assumed to start a record, or to continue a quoted field if ``starts_in_quotes`` is set.
    Only the last unescaped quote can open such a field, and only after a comma or at the start of
    the line. This pre-check avoids parsing almost every line.
    """
    quote = F.lit('"')
    stripped_line = F.concat(F.lit(","), _remove_escaped_quotes(line))
    may_open_quote = stripped_line.endswith(
        F.concat(F.lit(',"'), F.substring_index(stripped_line, '"', -1))
    )
    open_quote_pattern = rf'\A(?:{ANY_FIELD},)*+"{INSIDE_QUOTES}\z'
    if starts_in_quotes:
        return ~stripped_line.contains(quote) | (
            may_open_quote & F.concat(quote, line).rlike(open_quote_pattern)
        )
    return may_open_quote & line.rlike(open_quote_pattern)


def has_valid_quoting(record: Column) -> Column:
    """Check that a record has no unclosed quote and no text after a field's closing quote."""
    is_well_formed = record.rlike(rf"\A{WELL_FORMED_FIELD}(?:,{WELL_FORMED_FIELD})*+\z")
    return record.rlike(_SIMPLE_RECORD) | ~record.contains('"') | is_well_formed


def _unquote_field(field: Column) -> Column:
    inner = F.regexp_replace(field, rf'\A"({INSIDE_QUOTES})"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _split_simple_record(record: Column) -> Column:
    """Split on unquoted commas, using LF as a temporary delimiter since simple records contain none."""

    def replace_delimiters(part: Column, index: Column) -> Column:
        return F.when(
            index % 2 == 0, F.replace(part, F.lit(","), F.lit("\n"))
        ).otherwise(part)

    parts = F.split(_remove_escaped_quotes(record), '"')
    return F.split(F.concat_ws("", F.transform(parts, replace_delimiters)), "\n")


def parse_field_values(record: Column) -> Column:
    """Parse a record into an array of unquoted field values."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf"\G,({ANY_FIELD})")
    )
    has_quote = record.contains('"')
    return (
        F.when(record.rlike(_SIMPLE_RECORD) & has_quote, _split_simple_record(record))
        .when(has_quote, F.transform(raw_fields, _unquote_field))
        .otherwise(F.split(record, ","))
    )


def parse_field_values_fast(record: Column) -> Column:
    """Parse a record like ``parse_field_values``, using a vectorized Arrow UDF.

    Returns null unless the record is valid UTF-8 and its quotes only enclose whole fields. Such a
    record is well-formed, and a comma is a delimiter exactly when an even number of quotes precede it.
    This also holds across records, so a task can split the bytes of thousands of records at once.
    """
    field = rf'(?:"(?:[^"\x80-\xff]|{_MULTIBYTE})*"|(?:[^",\n\x80-\xff]|{_MULTIBYTE})*)'

    def split_records(records: pa.Array) -> pa.Array:
        is_simple = pc.match_substring_regex(
            records, rf"\A{field}(?:,{field})*\z"
        ).fill_null(False)
        simple_records = pc.if_else(is_simple, records, b"").cast("binary")
        terminated_records = pc.binary_join_element_wise(simple_records, b"", b",")
        _, offsets_buffer, data_buffer = terminated_records.buffers()
        record_offsets = np.frombuffer(
            offsets_buffer, np.int32, len(terminated_records) + 1
        )
        data = np.frombuffer(data_buffer, np.uint8, record_offsets[-1])
        candidate_indices = np.flatnonzero((data == ord('"')) | (data == ord(",")))
        is_quote = data[candidate_indices] == ord('"')
        is_syntax = is_quote | ~np.logical_xor.accumulate(is_quote)
        syntax_indices = candidate_indices[is_syntax]
        is_delimiter = ~is_quote[is_syntax]
        value_offsets = np.r_[
            0, (syntax_indices - np.arange(len(syntax_indices)))[is_delimiter]
        ].astype(np.int32)
        buffers = map(pa.py_buffer, (value_offsets, np.delete(data, syntax_indices)))
        values = pa.StringArray.from_buffers(len(value_offsets) - 1, *buffers)
        list_offsets = np.searchsorted(
            syntax_indices[is_delimiter], record_offsets
        ).astype(np.int32)
        return pa.ListArray.from_arrays(list_offsets, values, mask=pc.invert(is_simple))

    return F.arrow_udf(split_records, "array<string>")(record.cast("binary"))


def parse_header_names(record: Column) -> Column:
    """Parse a header record into trimmed, lowercase column names."""
    whitespace = F.lit(WHITESPACE_CHARS)
    return F.transform(
        parse_field_values(record), lambda name: F.lower(F.btrim(name, whitespace))
    )


def describe_header_error(
    header_names: Column, fields: Sequence[Field] = RUN_FIELDS
) -> Column:
    """Return an error message for unknown, duplicate or missing columns, or null if the header is valid."""
    required_names = F.lit([field.name for field in fields if field.required])
    columns_by_error = {
        "unknown": F.array_except(
            header_names, F.lit([field.name for field in fields])
        ),
        "repeated": F.filter(
            header_names,
            lambda name, index: F.array_position(header_names, name) <= index,
        ),
        "missing": F.array_except(required_names, header_names),
    }
    messages = (
        F.when(
            F.size(column_names) > 0,
            F.format_string(
                f"{error_type} columns in header: %s", F.array_join(column_names, ", ")
            ),
        )
        for error_type, column_names in columns_by_error.items()
    )
    return F.coalesce(*messages)


def find_field_positions(
    header_names: Column, fields: Sequence[Field] = RUN_FIELDS
) -> Column:
    """Return the zero-based header position of each of the ``fields``, or -1 if it is missing."""
    field_names = F.lit([field.name for field in fields])
    return F.transform(
        field_names, lambda name: F.array_position(header_names, name).cast("int") - 1
    )


def extract_fields(
    values_col: str, positions_col: str, fields: Sequence[Field] = RUN_FIELDS
) -> list[Column]:
    """Return one column per field, using an empty string for missing values.

    ``values_col`` and ``positions_col`` hold the output of ``parse_field_values`` and ``find_field_positions``.
    """
    return [
        F.expr(
            f"coalesce(get({values_col}, {positions_col}[{index}]), '') AS {field.name}"
        )
        for index, field in enumerate(fields)
    ]
