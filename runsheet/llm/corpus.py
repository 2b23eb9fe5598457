"""Corpus table schemas and the document helpers shared by all operators."""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.runtime import ScratchDir
from runsheet.session import session_defaults

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
NUM_FOLDS = 4
HELD_OUT_FOLD = 2
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Spark estimates table size from the compressed files. The broadcast hash table uses many times
# that much heap, and stays in memory through later stages until it is garbage collected.
SMALL_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "256k"}

_workspace: ContextVar[ScratchDir | None] = ContextVar("workspace", default=None)


def read_corpus_table(
    spark: SparkSession, tables_dir: str, table_name: str
) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{tables_dir}/{table_name}.parquet"
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory and clean up its shuffle files.

    The data is retained until the enclosing ``workspace`` exits, or else until the application ends.
    """
    with session_defaults(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return (_workspace.get() or ScratchDir(df.sparkSession)).keep(df)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Lower the broadcast threshold within the context, and delete ``stored`` data on exit."""
    with ScratchDir(spark) as scratch, session_defaults(
        spark, SHUFFLE_CLEANUP_CONF | SMALL_BROADCAST_CONF
    ):
        token = _workspace.set(scratch)
        try:
            yield
        finally:
            _workspace.reset(token)


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def valid_utf8_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    # ``lower`` is many times faster than ``translate``, and equivalent for pure ASCII text.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def is_held_out() -> Column:
    """Flag the deterministic quarter of IDs held out from training; false for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )


def document_key() -> Column:
    """Build a non-null composite ``key`` that orders documents by ID, nulls first.

    Rows with duplicate or null IDs are distinguished by a hash of their text. Rows with the same
    ID and text share a key and count as one document.
    """
    # Stored keys are read back as nullable; joining to non-nullable ones would add a cast and shuffle.
    text_hash = F.when(F.isnotnull("text"), F.xxhash64(text_bytes()))
    return F.struct("doc_id", text_hash.alias("variant")).alias("key")


def with_document_key(docs_df: DataFrame) -> DataFrame:
    """Return each document's ``key``, nesting its columns in ``row`` to avoid name collisions."""
    return docs_df.select(document_key(), F.struct("*").alias("row"))


def deduplicate_by_key(docs_df: DataFrame) -> DataFrame:
    """Deduplicate the output of ``with_document_key``, keeping the lowest-hash row per key."""
    selected_row = F.min_by("row", F.xxhash64(F.col("row").cast("string")))
    return with_document_key(docs_df).groupBy("key").agg(selected_row.alias("row"))


def filter_kept_documents(docs_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Return one unchanged row of ``docs_df`` per ``key`` that ``verdicts_df`` marks as ``kept``."""
    dropped_keys_df = stored(verdicts_df.filter(~F.col("kept")).select("key")).hint(
        "merge"
    )
    return (
        deduplicate_by_key(docs_df)
        .join(dropped_keys_df, "key", "left_anti")
        .select("row.*")
    )


def get_consistent_labels(labels_df: DataFrame) -> DataFrame:
    """Return one ``doc_id, good`` row for each ID whose ``quality`` labels are all 1 or all 0.

    Null IDs, other label values and IDs with conflicting labels are ignored.
    """
    valid_df = labels_df.filter(F.isnotnull("doc_id") & F.col("quality").isin(0, 1))
    mean_quality_df = valid_df.groupBy("doc_id").agg(F.avg("quality").alias("share"))
    return mean_quality_df.filter("share IN (0, 1)").select(
        "doc_id", (F.col("share") == 1).alias("good")
    )
