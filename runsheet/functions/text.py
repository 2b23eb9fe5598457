"""Column expressions for trimming whitespace, normalizing case and parsing yes/no flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runsheet.schema import Field, FieldRole

# Unicode White_Space plus the separator controls U+001C to U+001F, in code point order.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same characters as a regular expression.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"

YES = ("YES", "Y")
NO = ("NO", "N")


def last_byte(text: Column) -> Column:
    """Return the last byte of a string, which Spark extracts faster than the last character."""
    return F.substring(text.cast("binary"), -1, 1)


def strip_to_null(value: Column | str) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    text = F.col(value) if isinstance(value, str) else value
    # Fast path: most values start and end with visible ASCII, and checking is far cheaper than trimming.
    is_trimmed = text.between("!", "~") & last_byte(text).between(b"!", b"~")
    trimmed = F.btrim(text, F.lit(WHITESPACE_CHARS))
    return F.when(is_trimmed, text).when(trimmed != "", trimmed)


def is_non_blank(value: Column) -> Column:
    """Return whether the string contains a non-whitespace character, or null for null input."""
    return (value != "") & (
        value.between("!", "~") | value.rlike(f"[^{WHITESPACE_PATTERN}]")
    )


def normalize_case_by_word_count(text: Column) -> Column:
    """Uppercase single-word values and lowercase multi-word values. ``text`` must be trimmed."""
    # The substring check short-circuits the slower regex for most values.
    is_multi_word = text.contains(" ") | text.rlike(WHITESPACE_PATTERN)
    return F.when(is_multi_word, F.lower(text)).otherwise(F.upper(text))


def standardize_field(field: Field, value: Column | str | None = None) -> Column:
    """Trim a value, normalize its case and fill nulls with the field's default, if any.

    Uses the field's own column when ``value`` is omitted.
    """
    text = strip_to_null(field.name if value is None else value)
    text = (
        F.upper(text)
        if field.role is FieldRole.CODE
        else normalize_case_by_word_count(text)
    )
    return text if field.default is None else F.coalesce(text, F.lit(field.default))


def shape(text: Column) -> Column:
    """Mask digits as '9' and letters as 'a', so '15 Jan 24' becomes '99 aaa 99'."""
    return F.regexp_replace(F.regexp_replace(text, r"\p{L}", "a"), "[0-9]", "9")


def is_yes(flag: Column | str) -> Column:
    return F.upper(flag).isin(*YES)


def is_no(flag: Column | str) -> Column:
    return F.upper(flag).isin(*NO)
