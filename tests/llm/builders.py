"""Builders for test documents in synthetic languages."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.llm.corpus import SCHEMAS
from tests.builders import make_df

SYLLABLES = {
    "aa": "ka ki ku mo mi na no ra ri ta to shi".split(),
    "bb": "sch ung ber keit ver lich ein zu ach pf ö ß".split(),
    "cc": "да но при ст ов ение ка ли же то".split(),
}
# Output and intermediate column names used by the operators.
COLLIDING_COLUMNS = """
    at bucket cell changed component component_id content count counts cut digest document draw
    edges encoding end features fingerprint found good held_out host identity ids is_bad kept key
    length n_words name offset path piece place pool position range row row_id rule score
    sequence_id shard size slot start stratum value variant verdict width
""".split()


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    rng = Random(f"{seed}{language}")
    syllables = SYLLABLES[language]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


LONG_TEXT = generate_text("long", 60_000)
EDGE_CASE_ROWS = [
    (1, None, "aa"),
    (2, "", None),
    (3, " \t\n", "bb"),
    (4, generate_text(4, 80), "aa"),
    (4, generate_text(4, 80), "aa"),
    (5, generate_text(5, 80, "bb"), "bb"),
    (5, generate_text(6, 80, "bb"), "bb"),
    (None, generate_text(7, 80), None),
    (None, generate_text(8, 80), "aa"),
    (-9, LONG_TEXT, "aa"),
    (2**62 + 1, "\x00 \N{GRINNING FACE} 12 \N{NO-BREAK SPACE}<|>", "aa"),
]


def documents(spark: SparkSession, rows: Mapping | Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from an ID-to-text mapping or ``(id, text[, lang])`` tuples."""
    rows = rows.items() if isinstance(rows, Mapping) else rows
    return make_df(spark, SCHEMAS["documents"], list(rows))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*COLLIDING_COLUMNS, "odd.name"], F.lit("theirs"))
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with null and duplicate IDs and texts, empty and long texts, and colliding columns."""
    return with_colliding_columns(documents(spark, EDGE_CASE_ROWS))


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, SCHEMAS["labels"], list(rows))
