"""Tests for row-level cleaning. All malformed values are synthetic."""

from __future__ import annotations

import sys
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runsheet.functions.dates import parse_date
from runsheet.functions.provenance import source_year
from runsheet.functions.text import (
    WHITESPACE_PATTERN,
    WHITESPACE_CHARS,
    standardize_field,
)
from runsheet.operators import cleaning
from runsheet.schema import FIELDS, Field, FieldRole
from tests.builders import make_df, raw_run, table
from tests.comparison import assert_same_rows


def evaluate_expression(spark, expression, texts) -> dict:
    df = make_df(spark, "text string", [(text,) for text in texts]).repartition(2)
    return dict(df.select("text", expression(F.col("text"))).collect())


def test_whitespace_definition_matches_between_python_and_spark(spark):
    assert WHITESPACE_CHARS == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )
    characters = [*map(chr, range(0x3100)), "\N{ZERO WIDTH NO-BREAK SPACE}"]
    matches = evaluate_expression(
        spark, lambda text: text.rlike(WHITESPACE_PATTERN), characters
    )
    assert {character for character, matched in matches.items() if matched} == set(
        WHITESPACE_CHARS
    )


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(
        st.text("aB~!ßİéΣǅ\x00\x7f\N{GRINNING FACE} \t\xa0\x1f", max_size=6),
        min_size=40,
    )
)
def test_case_normalization_matches_python(spark, texts):
    def expected(text):
        return (
            text.strip().upper() if len(text.split()) == 1 else text.strip().lower()
        ) or None

    actual = evaluate_expression(
        spark, lambda text: standardize_field(FIELDS["primary_symptom"], text), texts
    )
    assert actual == {text: expected(text) for text in texts}


def test_codes_are_uppercased_and_only_blank_service_level_gets_default(spark):
    county_field = FIELDS["incident_county"]
    level_field = FIELDS["provider_type_service_level"]
    counties = {" elm  vale\t": "ELM  VALE", "\xa0": None, "na": "NA"}
    levels = {None: "NOT RECORDED", " ": "NOT RECORDED", "Not Recorded": "not recorded"}
    assert (
        evaluate_expression(
            spark, lambda text: standardize_field(county_field, text), counties
        )
        == counties
    )
    assert (
        evaluate_expression(
            spark, lambda text: standardize_field(level_field, text), levels
        )
        == levels
    )


def test_parse_date_accepts_all_supported_formats(spark):
    texts = [
        "2024-01-05",
        "\xa02024-1-5\n",
        "2024-01-05 7:08",
        "2024-01-05 23:59:59.999999",
        "2024-1-05T00:00Z",
        "2024-01-05T23:59:59.1",
        "1/5/2024",
        "01/05/2024 9:00:01",
        "2024/1/05",
        "20240105",
    ]
    assert evaluate_expression(spark, parse_date, texts) == dict.fromkeys(
        texts, date(2024, 1, 5)
    )
    edge_cases = {
        "0001-1-1": date.min,
        "99991231": date.max,
        "2/29/2000": date(2000, 2, 29),
    }
    assert evaluate_expression(spark, parse_date, edge_cases) == edge_cases


def test_parse_date_returns_null_for_invalid_dates(spark):
    texts = [
        *(
            "2023-02-29",
            "2/29/1900",
            "0000-01-01",
            "2024-13-01",
            "2024-00-10",
            "2024-01",
        ),
        *(
            "2024-01-05 junk",
            "2024-01-05 24:00",
            "2024-01-05  7:08",
            "2024-01-05 7:08Z",
        ),
        *(
            "2024-01-05T",
            "2024-01-05 7:8",
            "2024-01-05 7:08.5",
            "2024-01-05 1:02:03.1234567",
        ),
        *(
            "1/5/24",
            "1/5/2024 1:02:03.4",
            "2024/1/5 7:08",
            "202415",
            "2024015",
            "202401050",
        ),
        *("+2024-01-05", "２０２４-01-05", "2024-01-05\nx", "$1", "--", "", None),
    ]
    assert evaluate_expression(spark, parse_date, texts) == dict.fromkeys(texts)


def test_date_formats_can_be_overridden(spark):
    expected = {"5.1.2024": date(2024, 1, 5), "1/5/2024": None}
    formats = (r"{D}\.{M}\.{Y}",)
    assert (
        evaluate_expression(spark, lambda text: parse_date(text, formats), expected)
        == expected
    )


def test_non_numeric_minutes_become_null_without_rejecting_the_row(spark):
    expected = {
        "8.0": 8,
        " 12.\t": 12,
        "1E2": 100,
        "+7": 7,
        "-0": 0,
        "32767": 32767,
        "1e-999": 0,
    }
    expected |= dict.fromkeys(
        ["NaN", "5d", "0x1F", "1,200", "1e", ".", "٣", "infinit", ""]
    )
    runs = [
        raw_run(provider_to_scene_mins=text, etl_batch_id=batch_id)
        for batch_id, text in enumerate(expected)
    ]
    valid_df = cleaning.split(table(spark, "run_feed", runs)).valid
    minutes_df = valid_df.select("etl_batch_id", "provider_to_scene_mins")
    assert_same_rows(minutes_df, enumerate(expected.values()))


def test_row_is_rejected_once_by_first_failing_rule(spark):
    scene_col = "provider_to_scene_mins"
    destination_col = "provider_to_destination_mins"
    violations = [
        (destination_col, "1.5", cleaning.FRACTIONAL_MINUTES),
        (scene_col, ".5", cleaning.FRACTIONAL_MINUTES),
        ("incident_county", "\t", cleaning.MISSING_REQUIRED),
        ("incident_dt", None, cleaning.MISSING_REQUIRED),
        (destination_col, "INFINITY", cleaning.OVERSIZED_MINUTES),
        (destination_col, "-0.5", cleaning.NEGATIVE_MINUTES),
        (scene_col, "32767.5", cleaning.OVERSIZED_MINUTES),
        (scene_col, "-inf", cleaning.NEGATIVE_MINUTES),
        ("unit_left_scene_dt", "NA", cleaning.UNPARSEABLE_DATE),
        ("incident_dt", " soon ", cleaning.UNPARSEABLE_DATE),
    ]
    run, runs = raw_run(), []
    for batch_id, (name, value, _) in enumerate(violations):
        run = run | {name: value, "etl_batch_id": batch_id}
        runs.append(run)

    valid_df, rejects_df = cleaning.split(table(spark, "run_feed", runs))
    assert valid_df.isEmpty()
    sorted_rejects = rejects_df.orderBy("etl_batch_id").collect()
    for row, (name, value, reason) in zip(sorted_rejects, violations, strict=True):
        assert row.reject_reason == reason.format(name)
        assert row[name] == (None if name == "incident_county" else value)


def test_cleaning_supports_custom_field_definitions(spark):
    fields = [
        Field("unit", FieldRole.CODE, 9, required=True),
        Field("waited", FieldRole.MINUTES, 9),
    ]
    df = make_df(
        spark, "id int, unit string, waited string", [(1, " a1", "3"), (2, "", "3")]
    )
    valid_df, rejects_df = cleaning.split(df, fields)
    assert_same_rows(valid_df, [(1, "A1", 3)])
    assert_same_rows(rejects_df, [(2, None, "3", "Null in required column: unit")])


def test_source_year_is_extracted_from_file_name(spark):
    expected = {
        "2019/runs 2024.csv": 2024,
        "a_1207_1999.csv": 1999,
        "12034": 2034,
        "2020/x": None,
    }
    assert evaluate_expression(spark, source_year, expected) == expected
