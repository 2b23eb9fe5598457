"""Tests for CSV sources and sinks. All malformed files are synthetic."""

from __future__ import annotations

from itertools import product
from pathlib import Path
from random import Random

import pytest

from runsheet.plans.audits.bad_records import find_bad_records
from runsheet.plans.audits.feed import find_duplicate_files
from runsheet.plans.audits.jobs import locate_bad_records, resent_station_files
from runsheet.runtime import ScratchDir
from runsheet.session import session_defaults
from runsheet.sources.csv_format import BYTE_ORDER_MARK
from runsheet.sources.csv_texts import (
    audit_files,
    parse_file_records,
    with_validation_result,
)
from runsheet.sources.drop_folder import DropFolder, restore_files
from runsheet.streaming.jobs import stream_file_ingest
from tests.brute_force import audit_csv
from tests.builders import STARTED_AT, make_df, raw_run, table, values
from tests.comparison import assert_same_rows, connect_duckdb, get_physical_plan


def build_audit_row(file_id, audit):
    count = len(audit.runs) if audit.verdict == "ok" else None
    return file_id, audit.verdict, count, audit.missing_columns, audit.unknown_columns


@pytest.fixture(scope="module")
def audited_files(tables_dir):
    files = (
        connect_duckdb(tables_dir)
        .execute("SELECT file_id, csv_text FROM feed_files")
        .fetchall()
    )
    return {file_id: audit_csv(text) for file_id, text in files}


def generate_short_texts():
    rng = Random(1)
    bodies = [
        "".join(chars)
        for length in range(6)
        for chars in product('a,"\r\n', repeat=length)
    ]
    tokens = [
        "a",
        ",",
        '"',
        '""',
        '"a,\n"',
        "\n",
        "\r\n",
        "a,b\n",
        "\\",
        BYTE_ORDER_MARK,
        " ",
    ]
    bodies += ["".join(rng.choices(tokens, k=7)) for _ in range(3000)]
    texts = [
        header + body
        for body in bodies
        for header in ("incident_dt,incident_county\n", "")
    ]
    quoted_header = '" Incident_County",incident_dt\r\nx,y'
    texts += [BYTE_ORDER_MARK + body + quoted_header for body in bodies[:200]]
    return texts + [BYTE_ORDER_MARK + body for body in bodies[:200]]


def test_parsing_short_texts_matches_reference_parser(spark):
    texts = generate_short_texts()
    files_df = make_df(
        spark, "file_id int, csv_text string", list(enumerate(texts))
    ).repartition(4)
    expected = list(enumerate(map(audit_csv, texts)))
    assert_same_rows(
        audit_files(files_df), [build_audit_row(*entry) for entry in expected]
    )
    runs = [
        (file_id, *run.values()) for file_id, audit in expected for run in audit.runs
    ]
    assert_same_rows(parse_file_records(with_validation_result(files_df)), runs)


def test_long_fields_and_many_records_do_not_overflow_the_stack(spark):
    long_value = 'a "quoted", line\n' * 20_000
    escaped = long_value.replace('"', '""')
    text = f'incident_dt,incident_county\n1,"{escaped}"\n' + "2,x\r\n" * 50_000
    records_df = parse_file_records(
        with_validation_result(make_df(spark, "csv_text string", [(text,)]))
    )
    assert_same_rows(
        records_df.groupBy("incident_county").count(), [(long_value, 1), ("x", 50_000)]
    )


def test_resent_station_files(spark, tables_dir, audited_files):
    arrival_order_query = (
        "SELECT file_id, source_file FROM feed_files ORDER BY received_at, file_id"
    )
    first_file_by_content, expected = {}, []
    for file_id, name in (
        connect_duckdb(tables_dir).execute(arrival_order_query).fetchall()
    ):
        content = tuple(
            sorted(tuple(run.values()) for run in audited_files[file_id].runs)
        )
        first_id, first_name = first_file_by_content.setdefault(
            content, (file_id, name)
        )
        if content and first_id != file_id:
            expected.append((file_id, name, len(content), first_id, name == first_name))
    assert_same_rows(resent_station_files(spark, tables_dir), expected)


def test_duplicate_file_detection_ignores_layout_but_not_row_multiplicity(spark):
    texts = [
        "incident_dt,incident_county\n1,a\n1,a\n2,b\n",
        'INCIDENT_COUNTY,incident_dt,injury_flg\r\n"b",2,\r\na,1,\r\n\r\na,1,',
        "incident_dt,incident_county\n2,b\n2,b\n2,b\n",
        "incident_dt,incident_county\n1,a\n2,b\n",
        *["incident_dt,incident_county\n", None] * 2,
    ]
    files = [
        {
            "file_id": file_id,
            "source_file": f"{file_id}.csv",
            "received_at": STARTED_AT,
            "csv_text": text,
        }
        for file_id, text in enumerate(texts)
    ]
    assert_same_rows(
        find_duplicate_files(table(spark, "feed_files", files)),
        [(1, "1.csv", 3, 0, False)],
    )


@pytest.fixture(params=[0, 16])
def concurrent_writers(request, spark):
    """Run with and without concurrent writers; without them, Spark sorts by partition columns."""
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, request.param)
    yield
    spark.conf.set(conf_key, original_value)


@pytest.mark.parametrize("folder_per", [[], ["source_file"]])
def test_restored_files_preserve_file_ids(
    spark, tmp_path, concurrent_writers, folder_per
):
    file_ids = Random(9).sample(range(-500, 500), 150)
    files = [
        {"file_id": file_id, "source_file": f"s{file_id % 2}", "csv_text": str(file_id)}
        for file_id in file_ids
    ]
    folder = str(tmp_path / "drop")
    manifest = restore_files(table(spark, "feed_files", files), folder, folder_per)
    listed_files = DropFolder(spark, folder, manifest).arrivals().files.collect()
    paths = {row.file_id: Path(row.file.removeprefix("file:")) for row in listed_files}
    restored = [
        (file_id, path.read_bytes().decode()) for file_id, path in paths.items()
    ]
    assert_same_rows(restored, [(file_id, f"{file_id}\r\n") for file_id in file_ids])


@pytest.fixture(params=[7, 23, 700])
def tiny_splits(request, spark, monkeypatch):
    """Force Spark to read text files in very small input splits."""
    split_options = {"maxPartitionBytes": str(request.param), "maxPartitionNum": "6"}
    settings = {f"spark.sql.files.{key}": value for key, value in split_options.items()}
    original_keep = ScratchDir.keep

    def keep_with_tiny_splits(scratch, df):
        has_text_scan = "Scan text" in get_physical_plan(df)
        with session_defaults(spark, settings if has_text_scan else {}):
            return original_keep(scratch, df)

    monkeypatch.setattr(ScratchDir, "keep", keep_with_tiny_splits)


EDGE_CASE_FILES = [
    "incident_dt,incident_county\n1,a\n   \n2,b\n",
    "incident_dt,incident_county\n1,a\n\r\n2,b\n",
    "incident_dt,incident_county\r\n1,a\n2,b\n",
    "incident_dt,incident_county\n1,a\r\n2,b\r\n",
    'incident_dt,incident_county\n1,"a\n2,b\n3,c\n',
    'incident_dt,incident_county\n1,"a"b\n',
    "incident_dt,incident_county\n1,a\uffffb\n",
    '\n\r\n"incident_dt\n\n",incident_county\n1,"a\r\n\r\nb"\r',
    '"incident_"dt,incident_county\n',
    "incident_dt,incident_county\nincident_dt,incident_county\n1,a\r",
    "\r",
    "",
]


def test_find_bad_records_reports_line_numbers(spark):
    header = "incident_county,incident_dt"
    texts = [
        f'{BYTE_ORDER_MARK}\n{header}\r\n"a\nb",2024-01-01\n\r\n" ",2024-01-01\na, soon\r\nb\n',
        f'{header}\n"a"b,2024-01-01\n,\n',
        f'{header}\n{BYTE_ORDER_MARK}\n\n"open,\n,\n',
        '"incident_"county,incident_dt\n,\n',
        "incident_county\n,\n",
        None,
    ]
    files = [
        {"file_id": file_id, "csv_text": text} for file_id, text in enumerate(texts)
    ]
    assert_same_rows(
        find_bad_records(table(spark, "feed_files", files)).drop("source_file"),
        [
            (
                0,
                6,
                2,
                "Null in required column: incident_county",
                "incident_county",
                " ",
            ),
            (
                0,
                7,
                3,
                "Unparseable date in column: incident_dt",
                "incident_dt",
                " soon",
            ),
            (0, 8, 4, "Wrong field count", None, None),
            (1, 2, 1, "Broken quoting", None, None),
            (2, 2, 1, "Wrong field count", None, None),
            (2, 4, 2, "Broken quoting", None, None),
        ],
    )
