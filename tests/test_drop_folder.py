"""Tests for restoring and listing many small files. All file contents are synthetic."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import DataFrameWriter

from runsheet.sources import drop_folder
from runsheet.sources.drop_folder import DropFolder, restore_files
from tests.builders import STARTED_AT, table


@pytest.mark.parametrize("mounted", [True, False])
def test_restored_files_are_identical_across_file_systems(
    spark, tmp_path, monkeypatch, mounted
):
    if mounted:
        monkeypatch.delattr(DataFrameWriter, "text")
    else:
        monkeypatch.setattr(drop_folder, "MOUNTED", "nowhere:")
    texts = dict(enumerate([None, "", "é\r", "a\nb\n", *map(str, range(20))]))
    rows = [
        {
            "file_id": file_id,
            "source_file": "runs.csv",
            "received_at": STARTED_AT,
            "csv_text": text,
        }
        for file_id, text in texts.items()
    ]
    folder = str(tmp_path / "drop 100%")
    manifest = restore_files(table(spark, "feed_files", rows), folder)
    files = DropFolder(spark, folder, manifest).arrivals().files.collect()
    actual = {
        row.file_id: Path(unquote(urlparse(row.file).path)).read_bytes()
        for row in files
    }
    assert actual == {
        file_id: f"{text or ''}\r\n".encode() for file_id, text in texts.items()
    }


def test_listing_does_not_fetch_file_names_individually(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "inputFiles", None)
    contents = {"a, b.csv": "x", "empty 100%.csv": ""}
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    files = DropFolder(spark, str(tmp_path)).arrivals().files.collect()
    assert sorted(Path(row.source_file).name for row in files) == list(contents)
