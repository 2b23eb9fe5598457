"""Data profiling for the raw feed.

Exact profiles aggregate raw values before cleaning them, so expensive string functions run once
per distinct value instead of once per row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.dates import date_parse_status
from runsheet.functions.minutes import minutes_parse_status, parse_number
from runsheet.functions.records import (
    checksum,
    distinct_sketch,
    fingerprint,
    explode_with_label,
)
from runsheet.functions.text import shape, standardize_field, strip_to_null
from runsheet.operators.cleaning import (
    REJECT_REASON_COLUMN,
    first_failed_rule_index,
    build_row_rules,
)
from runsheet.operators.frames import (
    aggregate_and_unpivot,
    join_summary,
    create_local_df,
    value_counts,
)
from runsheet.operators.ranks import top_n_per_group
from runsheet.operators.spelling import fuzzy_join
from runsheet.runtime import materialize
from runsheet.schema import (
    BATCH,
    COUNTY,
    DATE_COLUMNS,
    FIELDS,
    DIM_GEOGRAPHY,
    MINUTES_COLUMNS,
    RUN_COLUMNS,
    STRING,
    TEXT_COLUMNS,
    columns,
)
from runsheet.sources.csv_texts import parse_file_records, with_validation_result


def count_rule_violations(feed: DataFrame) -> DataFrame:
    """Count, per batch and row rule, all violating rows and those that fail that rule first."""
    rules = build_row_rules()
    # Bit n is set when rule n is violated, so each batch aggregates to a few distinct bitmasks.
    violation_mask = sum(
        F.when(rule.broken, 1 << i).otherwise(0) for i, rule in enumerate(rules)
    )
    rule_indexes = {rule.reason: {"rule": F.lit(i)} for i, rule in enumerate(rules)}
    is_violated = F.getbit("faults", "rule") == 1
    row_count = F.col("count")
    rejected_count = F.sum(
        F.when(F.col("first") == F.col("rule"), row_count).otherwise(0)
    )
    return (
        feed.select(
            BATCH,
            violation_mask.alias("faults"),
            first_failed_rule_index(rules).alias("first"),
        )
        .groupBy(BATCH, "faults", "first")
        .count()
        .select("*", explode_with_label(REJECT_REASON_COLUMN, rule_indexes))
        .groupBy(BATCH, REJECT_REASON_COLUMN)
        .agg(
            F.sum(F.when(is_violated, row_count)).alias("violations"),
            rejected_count.alias("rejected"),
            (rejected_count / F.sum(row_count)).alias("rejected_share"),
        )
        .dropna(subset=["violations"])
    )


def profile_columns(
    df: DataFrame, column_names: Sequence[str] = RUN_COLUMNS
) -> DataFrame:
    """Compute the fill rate, exact distinct count and maximum length of each text column.

    The distinct count ignores case and leading or trailing whitespace.
    """
    row_count = F.col("row_count")
    normalized_counts = (
        value_counts(df, column_names)
        .groupBy("column_name", F.lower(strip_to_null("raw_value")).alias("value"))
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(F.isnull("raw_value"), row_count).otherwise(0)).alias(
                "null_count"
            ),
            F.max(F.length("raw_value")).alias("max_length"),
        )
    )
    filled_count = F.sum(F.when(F.isnotnull("value"), row_count).otherwise(0))
    column_stats = normalized_counts.groupBy("column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum("null_count").alias("null_count"),
        (F.sum(row_count) - F.sum("null_count") - filled_count).alias("blank_count"),
        filled_count.alias("filled_count"),
        (filled_count / F.sum(row_count)).alias("fill_rate"),
        F.count("value").alias("distinct_count"),
        F.max("max_length").alias("max_length"),
    )
    column_rows = ({"column_name": name} for name in column_names)
    all_columns_df = create_local_df(
        df.sparkSession, column_rows, columns(column_name=STRING)
    )
    count_cols = [name for name in column_stats.columns if name.endswith("_count")]
    return all_columns_df.join(column_stats, "column_name", "left").fillna(
        0, subset=count_cols
    )


def approx_profile_columns(
    feed: DataFrame, column_names: Sequence[str] = RUN_COLUMNS
) -> DataFrame:
    """Compute the filled count and approximate distinct count per batch and column.

    Each task builds HyperLogLog sketches of its input, so only sketches are shuffled.
    """
    cleaned = feed.withColumns(
        {name: F.lower(strip_to_null(name)) for name in column_names}
    )
    metrics = {
        name: {
            "filled_count": F.count(name),
            "approx_distinct": F.hll_sketch_estimate(distinct_sketch(name)),
        }
        for name in column_names
    }
    return aggregate_and_unpivot(cleaned, [BATCH], "column_name", metrics)


def find_top_values(feed: DataFrame, n: int = 20) -> DataFrame:
    """Return each text field's top ``n`` standardized values and their number of raw spellings."""
    columns_by_cleaning_rule = defaultdict(list)
    for name in TEXT_COLUMNS:
        columns_by_cleaning_rule[FIELDS[name].role, FIELDS[name].default].append(name)
    standardize_exprs = (
        F.when(
            F.col("column_name").isin(names),
            standardize_field(FIELDS[names[0]], "raw_value"),
        )
        for names in columns_by_cleaning_rule.values()
    )
    standardized_counts = materialize(
        value_counts(feed, TEXT_COLUMNS)
        .groupBy("column_name", F.coalesce(*standardize_exprs).alias("clean_value"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("raw_value").alias("spellings"),
        )
    ).dropna(subset=["clean_value"])
    totals = standardized_counts.groupBy("column_name").agg(
        F.sum("row_count").alias("filled")
    )
    order_cols = [F.desc("row_count"), "clean_value"]
    row_share = (F.col("row_count") / F.col("filled")).alias("row_share")
    return (
        top_n_per_group(
            standardized_counts, ["column_name"], order_cols, n, "value_rank"
        )
        .join(totals, "column_name")
        .select(
            "column_name",
            "clean_value",
            "value_rank",
            "row_count",
            row_share,
            "spellings",
        )
    )


def find_unknown_counties(
    feed: DataFrame, geography: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return counties missing from the dimension, with the best match within ``max_distance``."""
    members = geography.withColumn("word", F.upper(COUNTY))
    unmatched = materialize(
        feed.groupBy(COUNTY)
        .count()
        .groupBy(standardize_field(FIELDS[COUNTY]).alias("text"))
        .agg(F.sum("count").alias("row_count"))
    )
    unmatched = unmatched.dropna().join(
        members, F.col("text") == F.col("word"), "left_anti"
    )
    best_match = F.min(
        F.struct("distance", DIM_GEOGRAPHY.key, F.col(COUNTY).alias("suggested_county"))
    )
    suggestions = (
        fuzzy_join(unmatched, members, max_distance)
        .groupBy("text")
        .agg(best_match.alias("best"))
    )
    return unmatched.join(suggestions, "text", "left").select(
        F.col("text").alias(COUNTY),
        "row_count",
        f"best.{DIM_GEOGRAPHY.key}",
        "best.suggested_county",
        "best.distance",
    )


def summarize_unparsed_formats(feed: DataFrame) -> DataFrame:
    """Summarize non-blank dates and durations that fail parsing, by ``problem`` and ``shape``.

    ``example`` is the most frequent value in each group.
    """
    text = F.col("text")
    is_date = F.col("column_name").isin(*DATE_COLUMNS)
    parse_status = F.when(is_date, date_parse_status(text)).otherwise(
        minutes_parse_status(F.col("number"))
    )
    parsed_values = materialize(
        value_counts(feed, DATE_COLUMNS + MINUTES_COLUMNS)
        .groupBy("column_name", strip_to_null("raw_value").alias("text"))
        .agg(F.sum("row_count").alias("rows"))
        .withColumn("number", parse_number(text))
        .withColumn("problem", parse_status)
    )
    return (
        parsed_values.filter(text.isNotNull() & (F.col("problem") != "ok"))
        .replace("missing", "not_a_number", subset=["problem"])
        .groupBy("column_name", "problem", shape(text).alias("shape"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("distinct_values"),
            F.min(F.struct(-F.col("rows"), text))["text"].alias("example"),
        )
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return valid files that duplicate an earlier file, identified by ``first_file_id``.

    Files are compared by a checksum of their parsed records, which ignores row order, column order,
    quoting and line endings. Files without records are excluded.
    """
    file_checksums = materialize(
        parse_file_records(with_validation_result(files))
        .withColumn("record", fingerprint(RUN_COLUMNS))
        .groupBy("file_id", "source_file", "received_at")
        .agg(F.count("*").alias("record_count"), checksum("record").alias("checksum"))
    )
    earliest_file = F.min(F.struct("received_at", "file_id", "source_file"))
    original_files = file_checksums.groupBy("record_count", "checksum").agg(
        earliest_file.alias("first")
    )
    return (
        join_summary(file_checksums, original_files, ["record_count", "checksum"])
        .filter(F.col("file_id") != F.col("first.file_id"))
        .select(
            "file_id",
            "source_file",
            "record_count",
            F.col("first.file_id").alias("first_file_id"),
            (F.col("source_file") == F.col("first.source_file")).alias("same_name"),
        )
    )
