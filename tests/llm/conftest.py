from __future__ import annotations

import duckdb
import pytest

from runsheet.llm.corpus import SCHEMAS


@pytest.fixture(scope="session")
def corpus(sample_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{sample_dir}/{name}.parquet'"
        )
    return connection


@pytest.fixture(scope="session")
def sample_texts(corpus: duckdb.DuckDBPyConnection) -> dict[int, str]:
    return dict(corpus.execute("SELECT doc_id, text FROM documents").fetchall())
