"""Column expressions for parsing dates in mixed formats."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from runsheet.functions.text import WHITESPACE_PATTERN, is_non_blank

_HOUR_MINUTE_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]\d"
_FORMAT_PATTERNS = {
    "Y": r"((?!0000)\d{4})",
    "M": r"(\d\d?)",
    "D": r"(\d\d?)",
    "time": rf"{_HOUR_MINUTE_PATTERN}(?::[0-5]\d)?",
    "fine_time": rf"{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d{{1,6}})?)?",
}

# Accepted formats, as regex templates that contain {Y}, {M} and {D} exactly once each.
ISO_FORMAT = r"{Y}-{M}-{D}(?: {fine_time}|T{fine_time}Z?)?"
OTHER_FORMATS = (
    r"{M}/{D}/{Y}(?: {time})?",
    r"{Y}/{M}/{D}",
    r"(?=\d{{8}}){Y}{M}{D}",
)


def build_fixed_width_format(date_format: str) -> str:
    """Build a regex template from a format such as 'DD.MM.YYYY', with one digit per letter."""
    if sorted(re.findall("D+|M+|Y+|[{}]", date_format)) != ["DD", "MM", "YYYY"]:
        raise ValueError(
            f"{date_format!r} must hold DD, MM and YYYY once each, and no braces"
        )
    escaped = re.escape(date_format)
    lookahead = re.sub("[DMY]", r"\\d", escaped)
    template = re.sub(r"([DMY])\1+", r"{\1}", escaped)
    return f"(?={lookahead}){template}"


def _rewrite_as_iso(text: Column, formats: tuple[str, ...]) -> Column:
    """Rewrite a date string as Y-M-D in one regex pass, or as '--' if no format matches.

    Capture groups of unmatched formats are empty, so the replacement can reference all groups.
    """
    group_refs = {"{Y}": "", "{M}": "", "{D}": ""}
    placeholders = (
        placeholder
        for fmt in formats
        for placeholder in sorted(group_refs, key=fmt.index)
    )
    for group_index, placeholder in enumerate(placeholders, start=1):
        group_refs[placeholder] += f"${group_index}"
    alternatives = "|".join(fmt.format(**_FORMAT_PATTERNS) for fmt in formats)
    pattern = rf"(?s)\A(?:{WHITESPACE_PATTERN}*+(?:{alternatives}){WHITESPACE_PATTERN}*+|.*)\z"
    return F.regexp_replace(text, pattern, "-".join(group_refs.values()))


def parse_date(text: Column, other_formats: tuple[str, ...] = OTHER_FORMATS) -> Column:
    """Parse a string as a date, returning null for unknown formats and invalid dates.

    Matching a regex first rejects input that a plain cast would accept, such as trailing words.
    Surrounding whitespace is ignored, and a time component never shifts the date.
    """
    is_iso = text.rlike(rf"\A{ISO_FORMAT.format(**_FORMAT_PATTERNS)}\z")
    normalized = _rewrite_as_iso(text, (ISO_FORMAT, *other_formats))
    return F.try_to_date(F.when((text == "") | is_iso, text).otherwise(normalized))


def date_parse_status(text: Column) -> Column:
    """Classify a raw date string as 'ok', 'missing' (null or blank) or 'unparseable'."""
    is_parseable = parse_date(text).isNotNull()
    return (
        F.when(is_parseable, "ok")
        .when(is_non_blank(text), "unparseable")
        .otherwise("missing")
    )


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before ``date_col``."""
    return F.date_sub(date_col, F.weekday(date_col))
