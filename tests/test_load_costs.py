"""Check that load optimizations skip work without changing results. Bad values are synthetic."""

from __future__ import annotations

import re
from datetime import date, timedelta
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from runsheet.functions import minutes
from runsheet.schema import BATCH, INCIDENT_DATE
from runsheet.sources.csv_format import parse_field_values_fast
from runsheet.warehouse.layout import (
    date_sort_key,
    with_batch_load,
    with_shared_load,
    batch_load_name,
)
from tests.builders import make_df, raw_run, make_staged_run, table
from tests.comparison import get_physical_plan


def test_facts_are_sorted_by_a_single_sort_key(spark, warehouse, monkeypatch):
    plans, original_write = [], warehouse.facts.write

    def capture_plan_and_write(df, loads):
        plans.append(get_physical_plan(df, "simple"))
        original_write(df, loads)

    monkeypatch.setattr(warehouse.facts, "write", capture_plan_and_write)
    days = [date(2024, 6, 1) - timedelta(days_ago) for days_ago in range(40)]
    staged_df = table(
        spark, "staged_runs", [make_staged_run(1, incident_dt=day) for day in days]
    )
    warehouse.write_facts(with_batch_load(staged_df).coalesce(1), [batch_load_name(1)])

    assert [fact[INCIDENT_DATE] for fact in warehouse.facts.read().collect()] == sorted(
        days
    )
    assert re.search(rf"Sort \[.*{INCIDENT_DATE}.*", plans[0])[0].count(" ASC ") == 1


@pytest.mark.parametrize("shared", [False, True])
def test_each_load_is_sorted_by_date_regardless_of_batch_ids(spark, shared):
    batch_ids = [-(2**63), -1, 0, 7, 2**31 - 1, 2**32 + 7, 2**63 - 1]
    days = [None, date.min, date(1969, 12, 31), date(1970, 1, 1), date.max]
    df = make_df(
        spark,
        f"{BATCH} bigint, {INCIDENT_DATE} date",
        [*product(batch_ids, days[::-1])],
    )
    df = with_shared_load(df, "folder") if shared else with_batch_load(df)
    date_ranks_by_load = {}
    for _, day, load in df.coalesce(1).sortWithinPartitions(date_sort_key()).collect():
        date_ranks_by_load.setdefault(load, []).append(days.index(day))
    assert len(date_ranks_by_load) == (1 if shared else len(batch_ids))
    assert all(ranks == sorted(ranks) for ranks in date_ranks_by_load.values())


def test_parse_number_fast_path_accepts_only_one_or_two_digits(spark, monkeypatch):
    monkeypatch.setattr(minutes, "NUMBER", "(?!)")
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product("059/: -.\0٣", repeat=length)
    ]
    df = make_df(spark, "text string", list(zip(texts)))
    actual = dict(df.select("text", minutes.parse_number(F.col("text"))).collect())
    match_short_number = re.compile("[0-9]{1,2}").fullmatch
    assert actual == {
        text: float(text) if match_short_number(text) else None for text in texts
    }


def test_fast_parser_accepts_valid_and_rejects_invalid_utf8(spark):
    lead_bytes = b"\x7f\x80\xc1\xc2\xdf\xe0\xe1\xec\xed\xee\xef\xf0\xf1\xf3\xf4\xf5\xff"
    trailing_bytes = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0"
    suffixes = [
        suffix
        for length in range(4)
        for suffix in product(trailing_bytes, repeat=length)
    ]
    texts = [
        bytes([lead_byte, *suffix]) for lead_byte in lead_bytes for suffix in suffixes
    ]
    records_df = make_df(
        spark, "text binary", [(b'%b,"%b"' % (text, text),) for text in texts]
    )
    actual = (
        records_df.coalesce(1)
        .select(parse_field_values_fast(F.col("text").cast("string")))
        .collect()
    )
    for text, (values,) in zip(texts, actual, strict=True):
        decoded = text.decode(errors="ignore")
        assert values == ([decoded] * 2 if decoded.encode() == text else None)
