"""Quality rules whose cutoffs have a statistical guarantee on the false rejection rate.

Cutoffs are chosen with "Learn then Test" (Angelopoulos et al., 2021). One split of the labelled
documents generates a grid of candidate cutoffs per stratum. The rest, the holdout set, certifies
candidates with exact binomial bounds. Fixed-sequence testing (from lenient to strict, stopping at
the first failure) controls the error rate across the grid, and a Bonferroni correction controls it
across strata.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runsheet.llm.batches import map_texts
from runsheet.llm.beta import beta_quantile
from runsheet.llm.corpus import get_consistent_labels, stored, text_bytes
from runsheet.operators.frames import join_null_safe, join_summary

SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
NOT_WORD_CHARACTERS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Each tunable rule limits the ratio of two counts, given as (numerator, denominator).
RATIO_RULES = {
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "upper_case": ("n_upper_words", "n_words"),
}
# Candidate cutoffs, in standard deviations above the mean of a stratum's good documents.
CUTOFF_GRID = [round(2 ** (step / 4), 2) for step in range(25)]
MIN_DEVIATION = 0.01
PROPOSAL_SPLIT_DIVISOR = 4


def compute_text_counts(text: bytes) -> tuple[int, ...]:
    """Compute the ``COUNT_COLUMNS`` values for one text.

    Lines are split on line feeds, and blank lines are ignored. ``n_dup_lines`` counts lines that
    duplicate an earlier line. ``n_repeat_words`` counts words in a trigram that occurs at least
    twice.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeat_words = 0
    if len(trigram_counts) < len(trigrams):
        is_repeated = (
            np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) > 1
        )
        num_repeat_words = np.count_nonzero(np.convolve(is_repeated, np.ones(3)))
    return (
        len(words),
        len(text.translate(None, NOT_WORD_CHARACTERS)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        num_repeat_words,
        len(lines),
        sum(map(bytes.isupper, words)),
    )


def measure(docs: DataFrame, stratum: str) -> DataFrame:
    """Return ``doc_id``, ``stratum``, the ``COUNT_COLUMNS`` and a fixed-rule failure flag per row."""
    counts = map_texts(
        text_bytes(),
        compute_text_counts,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
    )
    counts_df = docs.select(
        "doc_id", F.col(stratum).alias("stratum"), counts.alias("counts")
    )
    num_words = F.col("n_words")
    fails_fixed_rule = (num_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * num_words
    )
    return counts_df.select("doc_id", "stratum", "counts.*").withColumn(
        "base_failed", fails_fixed_rule
    )


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RATIO_RULES[rule]
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def _ratio_stats(rule: str) -> Column:
    # Round so that floating-point summation order cannot change a cutoff.
    mean = F.round(F.avg(_rule_ratio(rule)), 6)
    stddev = F.greatest(
        F.round(F.stddev_pop(_rule_ratio(rule)), 6), F.lit(MIN_DEVIATION)
    )
    return F.struct(mean.alias("mean"), stddev.alias("deviation")).alias(rule)


def _propose_cutoffs(good_df: DataFrame) -> DataFrame:
    """Return candidate ``cutoffs`` for each ``stratum`` and grid value (``rung``)."""
    stats_df = good_df.groupBy("stratum").agg(*map(_ratio_stats, RATIO_RULES))
    cutoff_cols = [
        (F.col(f"{rule}.mean") + F.col("rung") * F.col(f"{rule}.deviation")).alias(rule)
        for rule in RATIO_RULES
    ]
    grid_df = stats_df.withColumn("rung", F.explode(F.lit(CUTOFF_GRID)))
    return grid_df.select("stratum", "rung", F.struct(*cutoff_cols).alias("cutoffs"))


def _first_failed_rule() -> Column:
    """Return the first rule whose ratio exceeds its cutoff. A ratio equal to the cutoff passes."""
    return F.coalesce(
        *(
            F.when(_rule_ratio(rule) > F.col(f"cutoffs.{rule}"), rule)
            for rule in RATIO_RULES
        )
    )


def certify_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    max_false_rejection: float,
    error_rate: float,
) -> DataFrame:
    """Return ``cutoffs`` and ``false_rejection_bound`` for each stratum that can be certified.

    With probability ``1 - error_rate``, simultaneously across all strata, the cutoffs reject at most
    ``max_false_rejection`` of the good documents that pass the fixed rules. The certified candidate
    that misclassifies the fewest holdout documents is selected; ties go to the most lenient.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_rate < 1):
        raise ValueError("max_false_rejection and error_rate must lie between 0 and 1")
    labelled_df = join_summary(
        metrics_df.filter(~F.col("base_failed")),
        get_consistent_labels(labels),
        "doc_id",
    )
    is_good = F.col("good")
    is_rejected = _first_failed_rule().isNotNull()
    in_proposal_split = F.pmod(F.xxhash64("doc_id"), F.lit(PROPOSAL_SPLIT_DIVISOR)) == 0
    candidates_df = stored(
        _propose_cutoffs(labelled_df.filter(in_proposal_split & is_good))
    )
    num_strata = max(1, candidates_df.count() // len(CUTOFF_GRID))

    holdout_counts_df = (
        join_null_safe(
            labelled_df.filter(~in_proposal_split), candidates_df, ["stratum"], "inner"
        )
        .groupBy("stratum", "rung", "cutoffs")
        .agg(
            F.count_if(is_good & is_rejected).alias("good_rejected"),
            F.count_if(is_good & ~is_rejected).alias("good_kept"),
            F.count_if(is_good == is_rejected).alias("misjudged"),
        )
        .filter("good_kept > 0")
    )
    # The Clopper-Pearson upper bound increases as cutoffs get stricter, so filtering on it is
    # equivalent to stopping at the first failure.
    confidence = F.lit(1 - error_rate / num_strata)
    upper_bound = beta_quantile(
        confidence, F.col("good_rejected") + 1, F.col("good_kept")
    )
    certified_df = stored(
        holdout_counts_df.withColumn("false_rejection_bound", upper_bound)
    ).filter(F.col("false_rejection_bound") <= max_false_rejection)
    rank = F.row_number().over(
        Window.partitionBy("stratum").orderBy("misjudged", F.desc("rung"))
    )
    best_df = certified_df.withColumn("place", rank).filter("place = 1")
    return best_df.select("stratum", "cutoffs", "false_rejection_bound")


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    error_rate: float = 0.05,
) -> DataFrame:
    """Evaluate each document against the fixed rules and the certified cutoffs of its ``stratum``.

    Labels are resolved with ``get_consistent_labels``. Returns the columns of ``measure``, followed
    by ``kept``, ``broken_rule`` and the stratum's ``false_rejection_bound``. A stratum with too few
    labels for the guarantee has a null bound, and only the fixed rules apply to it.

    A null text has no words and fails. Null stratum values form their own stratum. Rows with a null
    id are evaluated but not used for calibration; duplicate rows are evaluated and counted
    separately. Empty input returns an empty DataFrame.
    """
    metrics_df = stored(measure(docs, stratum))
    cutoffs_df = stored(
        certify_cutoffs(metrics_df, labels, max_false_rejection, error_rate)
    )
    return join_null_safe(metrics_df, cutoffs_df, ["stratum"], "left").select(
        *metrics_df.columns,
        (~F.col("base_failed") & _first_failed_rule().isNull()).alias("kept"),
        _first_failed_rule().alias("broken_rule"),
        "false_rejection_bound",
    )
