"""Column expressions for parsing and validating durations in minutes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runsheet.functions.text import last_byte, strip_to_null

MAX_MINUTES = 32767
# A cast alone would also accept 'NaN', '5d' and hexadecimal floats.
NUMBER = r"\A(?i)[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf|infinity)\z"


def parse_number(value: Column) -> Column:
    """Parse a string as a double, returning null unless it is a decimal number or infinity."""
    trimmed = strip_to_null(value)
    # Fast path: most durations are one or two digits and need neither trimming nor the regex.
    has_digit_ends = value.between("0", "99") & last_byte(value).between(b"0", b"9")
    fast_path = F.when(
        (F.octet_length(value) <= 2) & has_digit_ends, value.try_cast("int")
    )
    return fast_path.when(
        (value != "") & trimmed.rlike(NUMBER), trimmed.try_cast("double")
    )


def minutes_error_conditions(minutes: Column) -> dict[str, Column]:
    """Return the mutually exclusive error conditions for a whole-minute duration, keyed by name."""
    return {
        "negative": minutes < 0,
        "overflow": minutes > MAX_MINUTES,
        "fraction": (minutes != F.rint(minutes)) & minutes.between(0, MAX_MINUTES),
    }


def minutes_parse_status(minutes: Column) -> Column:
    """Classify a ``parse_number`` result as 'ok', 'missing' (null) or the name of its error."""
    errors = (
        F.when(condition, name)
        for name, condition in minutes_error_conditions(minutes).items()
    )
    return F.coalesce(*errors, F.when(minutes.isNull(), "missing").otherwise("ok"))
