"""URL filtering based on an empirical Bayes estimate of each host's bad-page rate.

A host's rate has a beta prior centred on that of its registered domain, a domain's on its public
suffix, and a suffix's on the whole crawl. Each prior's strength is estimated from the variance
between siblings. Counts are aggregated up the hierarchy, down-weighted so that one large host cannot
dominate its siblings, and posteriors are propagated down. A host is blocked only when the lower
bound of its posterior exceeds the threshold, so a few bad pages do not block a host in a good domain.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.llm.beta import beta_quantile
from runsheet.llm.corpus import stored
from runsheet.llm.urls import (
    COMPOUND_SUFFIXES,
    UrlRule,
    extract_domain_and_suffix,
    extract_host_and_path,
    extract_host_name,
    match_longest_rule,
)
from runsheet.operators.frames import join_summary

HIERARCHY_LEVELS = ("name", "domain", "suffix", "crawl")
# Prior strength, in pages: the minimum, the maximum, and the fallback when no siblings can be compared.
WEAKEST_PRIOR = 2.0
STRONGEST_PRIOR = 200.0
DEFAULT_PRIOR = 10.0

MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w{1,8};"
)
# Words typical of gambling, pharmacy and adult spam.
SPAM_TERMS = ("bets", "casino", "cialis", "jackpot", "pills", "porn", "viagra", "xxx")
JUNK_CHAR_PATTERN = "[!#$%&*<>|]"
MAX_JUNK_SHARE = 0.05


def is_bad_page(html: Column, spam_terms: Collection[str] = SPAM_TERMS) -> Column:
    """Return a heuristic bad-page label for unlabelled crawls; null if ``html`` is null.

    A page is bad if its visible text contains a spam term or too high a share of junk characters.
    A single such page is weak evidence, which is why host estimates use shrinkage.
    """
    spam_pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, spam_terms)) or '(?!)'})\b"

    def is_bad_text(text: Column) -> Column:
        junk_count = F.regexp_count(text, F.lit(JUNK_CHAR_PATTERN))
        return text.rlike(spam_pattern) | (junk_count > MAX_JUNK_SHARE * F.length(text))

    # Wrap the text in a one-element array so that markup is stripped only once for all checks.
    return F.transform(
        F.array(F.regexp_replace(html, MARKUP_PATTERN, " ")), is_bad_text
    )[0]


def _estimate_prior_strength(nodes_df: DataFrame, parent_col: str) -> float:
    """Estimate ``alpha + beta`` of the beta prior from the variance between sibling nodes.

    It is derived from the intraclass correlation of outcomes within a node, estimated by ANOVA.
    """
    pages, bad = F.col("pages"), F.col("bad")
    parent_stats_df = (
        nodes_df.filter(pages > 0)
        .groupBy(parent_col)
        .agg(
            (F.sum(bad * bad / pages) - F.sum(bad) ** 2 / F.sum(pages)).alias(
                "between"
            ),
            (F.count("*") - 1).alias("between_freedom"),
            F.sum(bad - bad * bad / pages).alias("within"),
            F.sum(pages - 1).alias("within_freedom"),
            (F.sum(pages) - F.sum(pages * pages) / F.sum(pages)).alias("size"),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in parent_stats_df.columns[1:]]
    totals = parent_stats_df.filter("between_freedom > 0").agg(*sum_exprs).first()
    if not totals.between_freedom or totals.within_freedom < 1:
        return DEFAULT_PRIOR
    within_variance = totals.within / totals.within_freedom
    between_variance = (
        totals.between - totals.between_freedom * within_variance
    ) / totals.size
    strength = (
        within_variance / between_variance if between_variance > 0 else STRONGEST_PRIOR
    )
    return round(min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR), 6)


def _with_posteriors(nodes_df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add posterior ``alpha`` and ``beta`` to ``levels[0]`` nodes, given ``pages`` and ``bad`` counts."""
    pages, bad = F.col("pages"), F.col("bad")
    if len(levels) == 1:
        return nodes_df.withColumns({"alpha": bad + 1, "beta": pages - bad + 1})
    nodes_df, parent_col = stored(nodes_df), levels[1]
    strength = _estimate_prior_strength(nodes_df, parent_col)
    # Cap the effective sample size a node contributes to its parent at strength + 1 independent pages.
    weight = (strength + 1) / (strength + pages)
    parent_counts_df = nodes_df.groupBy(*levels[1:]).agg(
        F.sum(pages * weight).alias("pages"), F.sum(bad * weight).alias("bad")
    )
    mean = F.col("alpha") / (F.col("alpha") + F.col("beta"))
    priors_df = _with_posteriors(parent_counts_df, levels[1:]).select(
        parent_col, mean.alias("prior")
    )
    prior_alpha = strength * F.col("prior")
    return join_summary(nodes_df, priors_df, parent_col).withColumns(
        {"alpha": bad + prior_alpha, "beta": pages - bad + strength - prior_alpha}
    )


def compute_host_reputations(
    outcomes_df: DataFrame,
    confidence: float = 0.95,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return the posterior mean ``bad_share`` and lower ``bad_share_bound`` per host ``name``.

    ``outcomes_df`` has one ``name, is_bad`` row per page. Null outcomes are ignored, so a host
    with no labelled pages inherits the reputation of its domain.
    """
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie between 0 and 1")
    hosts_df = outcomes_df.groupBy("name").agg(
        F.count("is_bad").cast("double").alias("pages"),
        F.count_if("is_bad").cast("double").alias("bad"),
    )
    ancestor_cols = [
        *extract_domain_and_suffix(F.col("name"), compound_suffixes),
        F.lit("").alias("crawl"),
    ]
    alpha, beta = F.col("alpha"), F.col("beta")
    return _with_posteriors(
        hosts_df.select("*", *ancestor_cols), HIERARCHY_LEVELS
    ).select(
        "name",
        F.round(alpha / (alpha + beta), 6).alias("bad_share"),
        F.round(beta_quantile(F.lit(1 - confidence), alpha, beta), 6).alias(
            "bad_share_bound"
        ),
    )


def filter_urls(
    pages_df: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Allow or block each ``page_id, url`` by the longest matching rule, or else by host reputation.

    ``is_bad`` is the nullable label for each row of ``pages_df``. A host is blocked if its share
    of bad pages exceeds ``max_bad_share`` with posterior probability ``confidence``.

    Returns ``page_id, host, path, rule, verdict, bad_share, bad_share_bound`` per row. A null or
    malformed URL has an empty host and path and no reputation, and is allowed. IDs are passed
    through and may be null; duplicate rows are counted separately. Empty input produces empty output.
    """
    parsed_df = pages_df.select(
        "page_id", *extract_host_and_path(F.col("url")), is_bad.alias("is_bad")
    )
    outcomes_df = stored(parsed_df.withColumn("name", extract_host_name(F.col("host"))))
    hosts_df = stored(
        compute_host_reputations(
            outcomes_df.filter("name != ''"), confidence, compound_suffixes
        )
    )
    rule = match_longest_rule(rules, F.col("host"), F.col("path"))
    host_verdict = F.when(F.col("bad_share_bound") > max_bad_share, "block").otherwise(
        "allow"
    )
    return outcomes_df.join(hosts_df, "name", "left").select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], host_verdict).alias("verdict"),
        "bad_share",
        "bad_share_bound",
    )
