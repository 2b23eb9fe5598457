"""Helpers for lineage metadata: source file paths and timestamps."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from runsheet.schema import SMALLINT, TIMESTAMP

FILENAME_YEAR_PATTERN = r"(19|20)[0-9]{2}"


def source_year(path: Column | str) -> Column:
    """Extract the first year in the file name, or null if there is none.

    Directory names are ignored because they can contain unrelated digits.
    """
    filename = F.substring_index(path, "/", -1)
    return F.regexp_substr(filename, F.lit(FILENAME_YEAR_PATTERN)).cast(SMALLINT)


def decode_uri_path(uri: Column) -> Column:
    """Percent-decode a file URI, preserving literal plus signs."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def format_compact_timestamp(timestamp: Column) -> Column:
    """Format a TIMESTAMP_NTZ as YYYYMMDD_HHMMSS, regardless of the session time zone."""
    return F.translate(F.substring(timestamp.cast("string"), 1, 19), " -:", "_")


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a UTC datetime to a TIMESTAMP_NTZ literal.

    Passing the datetime directly to ``lit`` would interpret it in the system time zone.
    """
    return F.lit(timestamp.isoformat()).cast(TIMESTAMP)
