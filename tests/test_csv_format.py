"""Exhaustive tests of the CSV parser's fast paths on short synthetic inputs."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F

from runsheet.runtime import materialize
from runsheet.sources import csv_format
from tests.brute_force import parse_csv
from tests.builders import make_df

TEXT_COLUMN = "text"
TYPICAL_CSV_LINE = '2024-06-01,"","Crew, on site",5,""'
NEVER_MATCH_PATTERN = "(?!)"


@pytest.fixture(scope="module")
def short_lines(spark):
    texts = (
        "".join(chars)
        for length in range(1, 9)
        for chars in product('é,"', repeat=length)
    )
    return materialize(make_df(spark, "text string", list(zip(texts))))


def test_field_values_and_quote_validation_match_reference_parser(short_lines):
    text_col = F.col(TEXT_COLUMN)
    result_cols = (
        text_col,
        csv_format.parse_field_values(text_col),
        csv_format.has_valid_quoting(text_col),
    )
    for line, values, is_valid in short_lines.select(*result_cols).collect():
        (expected,), expected_valid = parse_csv(line)
        assert (len(values), is_valid) == (len(expected), expected_valid)
        # Records with invalid quoting are rejected, so only their field count is defined.
        assert values == expected or not is_valid


def test_typical_record_is_split_without_per_field_regex(spark, monkeypatch):
    monkeypatch.setattr(csv_format, "ANY_FIELD", NEVER_MATCH_PATTERN)
    values = (
        spark.range(1)
        .select(csv_format.parse_field_values(F.lit(TYPICAL_CSV_LINE)))
        .first()[0]
    )
    assert values == ["2024-06-01", "", "Crew, on site", "5", ""]


def test_unclosed_quote_detection_matches_reference_parser(short_lines):
    def has_unclosed_quote(line):
        return parse_csv(f"{line}\nnext")[0][-1] != ["next"]

    result_cols = (
        csv_format.leaves_quote_open(F.col(TEXT_COLUMN), in_quotes)
        for in_quotes in (False, True)
    )
    for line, opens_quote, stays_open in short_lines.select(
        TEXT_COLUMN, *result_cols
    ).collect():
        assert (opens_quote, stays_open) == (
            has_unclosed_quote(line),
            has_unclosed_quote(f'"{line}'),
        )


def test_unclosed_quote_detection_skips_full_parse_for_typical_line(spark, monkeypatch):
    monkeypatch.setattr(csv_format, "INSIDE_QUOTES", "|.*")
    assert (
        spark.range(1)
        .select(csv_format.leaves_quote_open(F.lit(TYPICAL_CSV_LINE)))
        .first()[0]
        is False
    )


def test_fast_parser_matches_reference_parser(short_lines):
    for line, values in short_lines.select(
        TEXT_COLUMN, csv_format.parse_field_values_fast(F.col(TEXT_COLUMN))
    ).collect():
        (expected,), is_valid = parse_csv(line)
        assert values == (
            expected if is_valid and '"' not in "".join(expected) else None
        )


def test_fast_parser_returns_null_for_null_and_invalid_utf8(spark):
    texts = [None, b"a,\xe0\x80\x80", b"", b'"a\r\nb",\x00']
    records_df = make_df(spark, "text binary", list(zip(texts))).coalesce(1)
    actual = records_df.select(
        csv_format.parse_field_values_fast(F.col(TEXT_COLUMN).cast("string"))
    ).collect()
    assert [values for (values,) in actual] == [None, None, [""], ["a\r\nb", "\x00"]]
