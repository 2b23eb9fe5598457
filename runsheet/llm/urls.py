"""URL parsing and allow/block rule matching."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from runsheet.llm.corpus import ascii_lower

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
HOST_CLEANUP_PATTERN = r"(?s)\A.*@|\.?(?::\d*)?\z"
IP_ADDRESS_PATTERN = r"\A(?:[\d.]+|\[.*\])\z"
# Common multi-label public suffixes. Any single label also counts as a suffix.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "org.uk",
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching URLs on ``host`` or its subdomains with the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path after the first ``://``, excluding the query string and fragment.

    Both are empty if the URL has no ``://``.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH_PATTERN, idx)
        for idx in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Block rules win ties."""
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block", str(rule))
    )
    matches = [
        F.when(
            rule.fits(host, path),
            F.struct(
                F.lit(str(rule)).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def extract_host_name(host: Column) -> Column:
    """Strip the user info, port and trailing dot from ``host``."""
    return F.regexp_replace(host, HOST_CLEANUP_PATTERN, "")


def extract_domain_and_suffix(
    host_name: Column, compound_suffixes: Collection[str]
) -> tuple[Column, Column]:
    """Extract the registered domain and public suffix. An IP address is its own domain, with an empty suffix."""
    suffix_pattern = "|".join([*map(re.escape, sorted(compound_suffixes)), "[^.]*"])
    pattern = rf"(?:\A|\.)([^.]+\.({suffix_pattern}))\z"
    is_registered = host_name.rlike(pattern) & ~host_name.rlike(IP_ADDRESS_PATTERN)
    domain = F.when(is_registered, F.regexp_extract(host_name, pattern, 1)).otherwise(
        host_name
    )
    suffix = F.when(is_registered, F.regexp_extract(host_name, pattern, 2)).otherwise(
        ""
    )
    return domain.alias("domain"), suffix.alias("suffix")
