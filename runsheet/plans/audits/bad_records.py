"""Bad record reporting, with line numbers so that senders can correct their files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runsheet.operators.cleaning import first_failed_rule_index, build_row_rules
from runsheet.schema import BIGINT, RUN_COLUMNS
from runsheet.sources.csv_texts import (
    TEXT,
    parse_numbered_records,
    with_validation_result,
)

BROKEN_QUOTING = "Broken quoting"
WRONG_FIELD_COUNT = "Wrong field count"


def find_bad_records(files: DataFrame) -> DataFrame:
    """Return each malformed or invalid record in ``files`` with its line number and first error.

    ``files`` holds the archived source files. Record boundaries are unreliable after broken
    quoting, so the rest of that file is not reported. Records are validated in the task that parses
    them, so only validation results and line counts are shuffled.
    """
    rules = build_row_rules()
    rule_index = F.when(F.col("is_sound") & F.col("fits"), F.col("rule"))
    parse_error = F.when(~F.col("is_sound"), BROKEN_QUOTING).when(
        ~F.col("fits"), WRONG_FIELD_COUNT
    )
    column_index = F.get(
        F.lit([RUN_COLUMNS.index(rule.column) for rule in rules]), rule_index
    )
    error_cols = {
        "problem": parse_error.otherwise(
            F.get(F.lit([rule.reason for rule in rules]), rule_index)
        ),
        "column_name": F.get(F.lit(list(RUN_COLUMNS)), column_index),
        "raw_value": F.get(F.array(*RUN_COLUMNS), column_index),
    }
    records = parse_numbered_records(
        with_validation_result(files.select("file_id", "source_file", TEXT))
    )
    validated = records.withColumn("rule", first_failed_rule_index(rules)).withColumns(
        error_cols
    )

    cumulative_window = Window.partitionBy("file_id").orderBy("record_no")
    cumulative_line_breaks = F.sum(
        F.col("breaks_before") + F.col("breaks_within")
    ).over(cumulative_window)
    first_quoting_error = F.min(F.when(~F.col("is_sound"), F.col("record_no"))).over(
        cumulative_window
    )
    return (
        validated.withColumn(
            "line_no", cumulative_line_breaks - F.col("breaks_within") + 1
        )
        .withColumn("last_trusted", F.coalesce(first_quoting_error, "record_no"))
        .filter(
            F.isnotnull("problem")
            & F.col("record_no").between(1, F.col("last_trusted"))
        )
        .select(
            "file_id",
            "source_file",
            "line_no",
            F.col("record_no").cast(BIGINT),
            *error_cols,
        )
    )
