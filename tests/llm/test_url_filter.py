"""Test URL parsing, explicit rules and host reputation. All hosts and pages are synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F

from runsheet.llm.host_reputation import filter_urls, is_bad_page
from runsheet.llm.jobs import URL_RULES, evaluate_urls
from runsheet.llm.urls import (
    COMPOUND_SUFFIXES,
    extract_domain_and_suffix,
    extract_host_name,
)
from runsheet.statements import build_statement
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.builders import with_colliding_columns


def judged(spark, rows, rules=()):
    pages_df = make_df(spark, "page_id bigint, url string, rated_bad boolean", rows)
    return filter_urls(with_colliding_columns(pages_df), F.col("rated_bad"), rules)


def test_sample_rule_verdicts_match_reference_sql(spark, sample_dir, corpus):
    verdicts_df = evaluate_urls(spark, sample_dir)
    rule_verdict = F.when(F.isnotnull("rule"), F.col("verdict"))
    expected = corpus.execute(build_statement("url_rule_matches")).fetchall()
    assert_same_rows(
        verdicts_df.select("page_id", "host", "path", "rule", rule_verdict), expected
    )
    host_verdict_counts = dict(
        verdicts_df.filter("rule IS NULL").groupBy("verdict").count().collect()
    )
    assert host_verdict_counts["allow"] > 5 * host_verdict_counts.get("block", 0)


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/de/", "", "", None, "allow"),
        (
            "http://A.Example.NET/en/X?/de/#",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?to=/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("://É.org/fr/\n://net/", "É.org", "/fr/\n://net/", "org/fr/", "allow"),
        ("x://net/" + "a" * 200_000, "net", "/" + "a" * 200_000, "net/", "block"),
        ("file:///de/", "", "/de/", None, "allow"),
    ]
    verdicts_df = judged(
        spark, [(None, case[0], None) for case in cases * 2], URL_RULES
    )
    expected = [case[1:] for case in cases * 2]
    assert_same_rows(verdicts_df.select("host", "path", "rule", "verdict"), expected)


def test_extracts_registered_domain_and_suffix(spark):
    cases = [
        ("user@www.shop.co.uk.:8080", "shop.co.uk", "co.uk"),
        ("a.b.example.com", "example.com", "com"),
        ("example.com", "example.com", "com"),
        ("192.0.2.1:80", "192.0.2.1", ""),
        ("[::1]", "[::1]", ""),
        ("localhost", "localhost", ""),
    ]
    domain_cols = extract_domain_and_suffix(
        extract_host_name(F.col("host")), COMPOUND_SUFFIXES
    )
    assert_same_rows(
        make_df(spark, "host string", cases).select("host", *domain_cols), cases
    )


def test_host_reputation_follows_domain_prior_unless_host_has_many_ratings(spark):
    hosts = {f"{n}.fine{d}.test": (40, n % 3) for n in range(12) for d in range(4)}
    hosts |= {
        f"{n}.farm{d}.test": (40, 40 - n % 3) for n in range(12) for d in range(2)
    }
    hosts |= {
        "unlucky.fine0.test": (1, 1),
        "new.farm0.test": (0, 0),
        "new.unknown.test": (0, 0),
    }
    hosts |= {"huge.fine1.test": (2000, 1900), "honest.farm1.test": (300, 3)}
    rows = [
        (None, f"https://{host}/", page < num_bad if page < num_rated else None)
        for host, (num_rated, num_bad) in hosts.items()
        for page in range(num_rated + 1)
    ]
    verdicts = judged(spark, rows).distinct().collect()
    bad_farm_hosts = {host for host in hosts if ".farm" in host} - {"honest.farm1.test"}
    blocked_hosts = {row.host for row in verdicts if row.verdict == "block"}
    assert blocked_hosts == {*bad_farm_hosts, "huge.fine1.test"}
    assert all(0 <= row.bad_share_bound <= row.bad_share <= 1 for row in verdicts)


def test_is_bad_page_uses_only_visible_text(spark):
    cases = [
        (None, None),
        ("", False),
        (
            "<p>Plain &amp; simple alphabets</p><script>casino($$$)</script><!-- xxx -->",
            False,
        ),
        ("<p>Best <b>Casino</b> in town</p>", True),
        ("<p>buy$$$ now!!! cheap###</p>", True),
        ("<script" * 50_000, False),
    ]
    pages_df = make_df(spark, "html string", cases)
    assert_same_rows(pages_df.select("html", is_bad_page(F.col("html"))), cases)


def test_empty_input(spark):
    assert judged(spark, []).isEmpty()
