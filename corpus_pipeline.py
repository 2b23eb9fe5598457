"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns, regardless of their names. Empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runsheet.llm.block_naming import find_exact_duplicates
from runsheet.llm.corpus import (
    is_held_out,
    filter_kept_documents,
    read_corpus_table,
    workspace,
)
from runsheet.llm.jobs import (
    MAX_HAMMING_DISTANCE,
    SEQUENCE_TOKENS,
    SHINGLE_WORDS,
    tokenize_with_checksums,
)
from runsheet.llm.language import predict_language, train_language_model
from runsheet.llm.packing import pack_pieces
from runsheet.llm.passages import drop_repeated_passages
from runsheet.llm.simhash import find_near_duplicates
from runsheet.runtime import IterationCheckpointer

MIN_LANGUAGE_SHARE = 0.5


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or have no language covering half their words.

    The model is trained on the labelled rows of ``docs``. Prediction uses only the text, so other
    columns may be null. If no row has a label, every text that contains a letter is kept.
    """
    model = train_language_model(docs.filter(~is_held_out()))
    return docs.filter(predict_language(model)["score"] >= MIN_LANGUAGE_SHARE)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id per group.

    Null and empty texts compare equal, null ids sort lowest, and identical rows are duplicates too.
    """
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per connected component of SimHash fingerprints.

    Texts with no words form one group. A null-id row is kept only if all ids in its group are null.
    """
    return filter_kept_documents(
        docs, find_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    )


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of long passages, and drop documents this leaves with no words.

    ``n_chars`` is recomputed for modified texts. All other rows are unchanged.
    """
    return drop_repeated_passages(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row (null text as empty) and return each piece's placement and ``ids``."""
    packed_df = pack_pieces(tokenize_with_checksums(docs), SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_duplicate_passages),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet and deleted once the next one has been written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _name, stage in STAGES:
        with workspace(spark):
            docs = checkpointer.keep(stage(spark, docs, sf_dir))
    return docs
