"""Validation and parsing of CSV files archived in a table, one per row with the content in ``csv_text``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.schema import BIGINT, RUN_FIELDS, Field
from runsheet.sources.csv_format import (
    ANY_FIELD,
    BAD_HEADER,
    NO_HEADER,
    OK,
    OPTIONAL_BOM,
    RAGGED,
    WELL_FORMED_FIELD,
    extract_fields,
    find_field_positions,
    parse_field_values,
    parse_header_names,
    describe_header_error,
    has_valid_quoting,
)

TEXT = "csv_text"
HEADER = "header"

_EMPTY_LINES = r"(?:\r?\n)*+"
_RECORD_END = r"(?:(?:\r?\n)++|\z)"
_ANY_RECORD = rf"{_EMPTY_LINES}(?!\z)({ANY_FIELD}(?:,{ANY_FIELD})*+)"
_NEXT_RECORD = rf"\G(?:\A{OPTIONAL_BOM})?+{_ANY_RECORD}"


def _extract_header_names() -> Column:
    """Return the column names from the first record, or null if the file has no records."""
    header = F.regexp_extract(TEXT, rf"\A{OPTIONAL_BOM}{_ANY_RECORD}", 1)
    return F.when(header != "", parse_header_names(header))


def _has_uniform_field_count(field_count: Column) -> Column:
    """Check that every record has valid quoting and exactly ``field_count`` fields."""
    pattern = F.concat(
        F.lit(
            rf"\A{OPTIONAL_BOM}{_EMPTY_LINES}(?:(?!\z){WELL_FORMED_FIELD}(?:,{WELL_FORMED_FIELD}){{"
        ),
        (field_count - 1).cast("string"),
        F.lit(rf"}}+{_RECORD_END})*+\z"),
    )
    return F.rlike(TEXT, pattern)


def with_validation_result(
    files_df: DataFrame, fields: Sequence[Field] = RUN_FIELDS
) -> DataFrame:
    """Add each file's ``header`` and ``verdict``: 'no_header', 'bad_header', 'ragged' or 'ok'."""
    header_names = F.col(HEADER)
    validation_result = (
        F.when(header_names.isNull(), NO_HEADER)
        .when(describe_header_error(header_names, fields).isNotNull(), BAD_HEADER)
        .when(~_has_uniform_field_count(F.size(header_names)), RAGGED)
        .otherwise(OK)
    )
    # Wrap in explode so the header is parsed once rather than at every downstream reference.
    with_header_df = files_df.withColumn(
        HEADER, F.explode(F.array(_extract_header_names()))
    )
    return with_header_df.withColumn("verdict", validation_result)


def audit_files(files_df: DataFrame, fields: Sequence[Field] = RUN_FIELDS) -> DataFrame:
    """Validate each file and replace its text with the ``verdict`` and audit metrics.

    The metrics count the data records (for valid files only) and the missing and unknown columns
    in the header.
    """
    header_names = F.col(HEADER)
    field_names = F.lit([field.name for field in fields])
    unknown_names = F.filter(
        header_names, lambda name: ~F.array_contains(field_names, name)
    )
    record_count = F.regexp_count(TEXT, F.lit(_NEXT_RECORD)).cast(BIGINT) - 1
    metrics = {
        "record_count": F.when(F.col("verdict") == OK, record_count),
        "missing_columns": F.array_size(F.array_except(field_names, header_names)),
        "unknown_columns": F.array_size(unknown_names),
    }
    return (
        with_validation_result(files_df, fields).withColumns(metrics).drop(TEXT, HEADER)
    )


def parse_file_records(
    files_df: DataFrame, fields: Sequence[Field] = RUN_FIELDS
) -> DataFrame:
    """Parse files with an 'ok' verdict into one row per data record, keeping their other columns.

    Expects the output of ``with_validation_result``. Values are mapped by header name and are not
    normalized. An empty field or a missing optional column yields an empty string.
    """
    passthrough_cols = [
        name for name in files_df.columns if name not in (TEXT, HEADER, "verdict")
    ]
    records = F.regexp_extract_all(TEXT, F.lit(_NEXT_RECORD))
    return (
        files_df.filter(F.col("verdict") == OK)
        .withColumn("_positions", find_field_positions(F.col(HEADER), fields))
        .select(
            *passthrough_cols,
            "_positions",
            F.posexplode(records).alias("_line", "_record"),
        )
        .filter(F.col("_line") > 0)
        .withColumn("_values", parse_field_values(F.col("_record")))
        .select(*passthrough_cols, *extract_fields("_values", "_positions", fields))
    )


def parse_numbered_records(
    files_df: DataFrame, fields: Sequence[Field] = RUN_FIELDS
) -> DataFrame:
    """Parse all records, including malformed ones, from files that have a valid header.

    Expects the output of ``with_validation_result``. Each row has the file's other columns, the
    fields, ``record_no`` (0 for the header), ``is_sound`` (quoting is valid), ``fits`` (field count
    matches the header), and the number of line feeds since the previous record (``breaks_before``)
    and within the record (``breaks_within``).
    """
    passthrough_cols = [
        name for name in files_df.columns if name not in (TEXT, HEADER, "verdict")
    ]
    matches = F.regexp_extract_all(TEXT, F.lit(_NEXT_RECORD), 0)
    record = F.col("_record")
    bom_pattern = F.when(F.col("record_no") == 0, OPTIONAL_BOM).otherwise("")
    prefix_pattern = F.concat(F.lit(r"\A"), bom_pattern, F.lit(_EMPTY_LINES))
    match_newlines, record_newlines = (
        F.regexp_count(text, F.lit("\n")) for text in ("_match", record)
    )
    return (
        files_df.filter(
            F.isnotnull(HEADER) & describe_header_error(F.col(HEADER), fields).isNull()
        )
        .withColumn("_positions", find_field_positions(F.col(HEADER), fields))
        .select(
            *passthrough_cols,
            HEADER,
            "_positions",
            F.posexplode(matches).alias("record_no", "_match"),
        )
        .withColumn("_record", F.regexp_replace("_match", prefix_pattern, ""))
        .withColumn("_values", parse_field_values(record))
        .select(
            *passthrough_cols,
            "record_no",
            has_valid_quoting(record).alias("is_sound"),
            (F.size("_values") == F.size(HEADER)).alias("fits"),
            (match_newlines - record_newlines).alias("breaks_before"),
            record_newlines.alias("breaks_within"),
            *extract_fields("_values", "_positions", fields),
        )
    )
