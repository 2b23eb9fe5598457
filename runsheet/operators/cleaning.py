"""Standardize, cast and validate raw rows. Each row is validated independently."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.functions.dates import parse_date
from runsheet.functions.minutes import minutes_error_conditions, parse_number
from runsheet.functions.text import is_non_blank, standardize_field
from runsheet.schema import RUN_FIELDS, Field, FieldRole

REJECT_REASON_COLUMN = "reject_reason"
RAW_VALUES_COLUMN = "as_delivered"

# Reason templates for the reject files; {} is the column name.
UNPARSEABLE_DATE = "Unparseable date in column: {}"
NEGATIVE_MINUTES = "Negative value in column: {}"
OVERSIZED_MINUTES = (
    "Value exceeds SMALLINT range (>32767) in column: {}"
    " — likely a unit error (seconds stored as minutes)"
)
MISSING_REQUIRED = "Null in required column: {}"
FRACTIONAL_MINUTES = "Non-integer value in column: {}"


class Rule(NamedTuple):
    wording: str
    column: str
    broken: Column

    @property
    def reason(self) -> str:
        return self.wording.format(self.column)


class ValidationSplit(NamedTuple):
    """Valid and rejected rows. Every input row appears in exactly one of the two."""

    valid: DataFrame
    rejects: DataFrame


@cache
def _parse_typed_fields(fields: tuple[Field, ...]) -> dict[Field, Column]:
    """Build the parsing expression for each date and duration field.

    A run's milestone dates almost always equal its first date, in which case that parsed value is reused.
    """
    parsed, first_date_field = {}, None
    for field in fields:
        raw_value = F.col(field.name)
        if field.role is FieldRole.MINUTES:
            parsed[field] = parse_number(raw_value)
        elif field.role is FieldRole.DATE and first_date_field is None:
            parsed[field], first_date_field = parse_date(raw_value), field
        elif field.role is FieldRole.DATE:
            is_same_date = raw_value == F.col(first_date_field.name)
            parsed[field] = F.when(is_same_date, parsed[first_date_field]).otherwise(
                parse_date(raw_value)
            )
    return parsed


@cache
def build_row_rules(fields: tuple[Field, ...] = RUN_FIELDS) -> tuple[Rule, ...]:
    """Build the rules for raw string rows, in priority order: dates, ranges, required fields, fractions."""
    parsed = _parse_typed_fields(fields)
    date_rules = []
    range_rules = []
    required_rules = []
    fraction_rules = []
    for field in fields:
        name = field.name
        if field.role is FieldRole.DATE:
            is_unparseable = parsed[field].isNull() & is_non_blank(F.col(name))
            date_rules.append(Rule(UNPARSEABLE_DATE, name, is_unparseable))
        if field.role is FieldRole.MINUTES:
            errors = minutes_error_conditions(parsed[field])
            range_rules.append(Rule(NEGATIVE_MINUTES, name, errors["negative"]))
            range_rules.append(Rule(OVERSIZED_MINUTES, name, errors["overflow"]))
            fraction_rules.append(Rule(FRACTIONAL_MINUTES, name, errors["fraction"]))
        if field.required:
            is_missing = F.isnull(name) | ~is_non_blank(F.col(name))
            required_rules.append(Rule(MISSING_REQUIRED, name, is_missing))
    return (*date_rules, *range_rules, *required_rules, *fraction_rules)


def first_failed_rule_index(rules: Sequence[Rule]) -> Column:
    """Return the index of the first rule a row fails, or ``len(rules)`` if it passes them all."""
    return F.least(
        F.lit(len(rules)), *(F.when(rule.broken, i) for i, rule in enumerate(rules))
    )


@cache
def _standardize_text_fields(fields: tuple[Field, ...]) -> dict[str, Column]:
    return {field.name: standardize_field(field) for field in fields if field.is_text}


def standardize(df: DataFrame, fields: Sequence[Field] = RUN_FIELDS) -> DataFrame:
    """Trim text fields and normalize their case by role. Other columns pass through."""
    return df.withColumns(_standardize_text_fields(tuple(fields)))


def validate(raw: DataFrame, fields: Sequence[Field] = RUN_FIELDS) -> DataFrame:
    """Standardize and cast raw string rows, and flag those that fail a rule.

    An invalid row has its first failed rule in ``reject_reason`` and its raw date and minute values
    in ``as_delivered``. Both are null for a valid row. Other columns pass through.
    """
    parsed = _parse_typed_fields(tuple(fields))
    rules = build_row_rules(tuple(fields))
    temp_cols = {f"_{field.name}": value for field, value in parsed.items()}
    temp_cols["_rule"] = first_failed_rule_index(rules)

    # Parsed values and the rule index share one projection, so Spark parses each value once. The
    # one-element generator blocks predicate pushdown into that projection, which would repeat the
    # parsing, and splits the generated code into methods small enough for the JIT compiler.
    parsed_df = raw.withColumns(temp_cols).select(
        *raw.columns, F.inline(F.array(F.struct(*temp_cols)))
    )

    typed_cols = {
        field.name: F.col(f"_{field.name}").try_cast(field.data_type)
        for field in parsed
    }
    raw_values = (
        F.when(F.col(name) != "", F.col(name)).alias(name) for name in typed_cols
    )
    reject_cols = {
        REJECT_REASON_COLUMN: F.get(F.lit([rule.reason for rule in rules]), "_rule"),
        RAW_VALUES_COLUMN: F.when(F.col("_rule") < len(rules), F.struct(*raw_values)),
    }
    return (
        standardize(parsed_df, fields)
        .withColumns(typed_cols | reject_cols)
        .select(*raw.columns, *reject_cols)
    )


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed ``validate``."""
    return validated_df.filter(F.isnull(REJECT_REASON_COLUMN)).drop(
        REJECT_REASON_COLUMN, RAW_VALUES_COLUMN
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows, with raw dates and minutes restored so the invalid value is visible."""
    names = validated_df.schema[RAW_VALUES_COLUMN].dataType.names
    raw_values = {name: F.col(RAW_VALUES_COLUMN)[name] for name in names}
    return (
        validated_df.filter(F.isnotnull(REJECT_REASON_COLUMN))
        .withColumns(raw_values)
        .drop(RAW_VALUES_COLUMN)
    )


def split(raw: DataFrame, fields: Sequence[Field] = RUN_FIELDS) -> ValidationSplit:
    """Split raw string rows into typed valid rows and rejects with their ``reject_reason``."""
    validated_df = validate(raw, fields)
    return ValidationSplit(
        get_valid_rows(validated_df), get_rejected_rows(validated_df)
    )
