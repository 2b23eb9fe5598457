"""Predefined corpus jobs. Each applies one operator, as used in production, to a full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.llm.block_naming import find_exact_duplicates
from runsheet.llm.corpus import is_held_out, read_corpus_table
from runsheet.llm.host_reputation import filter_urls, is_bad_page
from runsheet.llm.language import identify_languages, train_language_model
from runsheet.llm.packing import pack_pieces
from runsheet.llm.passages import cut_repeated_passages
from runsheet.llm.quality_classifier import score_quality, train_quality_model
from runsheet.llm.quality_rules import apply_quality_rules
from runsheet.llm.sentence_pieces import encode_pieces
from runsheet.llm.sharding import assign_shards
from runsheet.llm.simhash import find_near_duplicates
from runsheet.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from runsheet.llm.urls import UrlRule

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
MIN_QUALITY_SCORE = 0.7
NUM_SHARDS = 40
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
BYTE_PAIR_VOCABULARY = "byte_bpe_50k.json"
SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"


def _read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_corpus_table(spark, tables_dir, "documents")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups_df = find_near_duplicates(
        _read_documents(spark, tables_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return groups_df.select("doc_id", fingerprint_hex, "component_id", "kept")


def evaluate_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep or reject each document using rules with a bounded false rejection rate per language."""
    labels_df = read_corpus_table(spark, tables_dir, "labels")
    verdicts_df = apply_quality_rules(
        _read_documents(spark, tables_dir), labels_df, stratum="lang"
    )
    return verdicts_df.drop("stratum", "n_lines", "n_upper_words")


def evaluate_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page's URL by explicit rules, falling back to host reputation."""
    pages_df = read_corpus_table(spark, tables_dir, "pages")
    return filter_urls(pages_df, is_bad_page(F.col("html")), URL_RULES)


def predict_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the held-out fold."""
    docs_df = _read_documents(spark, tables_dir)
    predictions_df = identify_languages(
        docs_df, train_language_model(docs_df.filter(~is_held_out()))
    )
    held_out = is_held_out().alias("held_out")
    predicted = F.col("lang").alias("lang_pred")
    return predictions_df.select("doc_id", held_out, predicted, "score", "segments")


def deduplicate_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove long passages that occur earlier in the corpus from every document."""
    deduplicated_df = cut_repeated_passages(_read_documents(spark, tables_dir))
    return deduplicated_df.withColumn("changed", F.col("removed_words") > 0)


def compute_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the held-out labels."""
    docs_df = _read_documents(spark, tables_dir)
    labels_df = read_corpus_table(spark, tables_dir, "labels").filter(~is_held_out())
    scores_df = score_quality(docs_df, train_quality_model(docs_df, labels_df))
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to the latest one (largest ID) with the same text, ignoring ASCII case."""
    return find_exact_duplicates(_read_documents(spark, tables_dir)).drop(
        "identity", "key"
    )


def build_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign documents, in ID order, to shards of roughly equal byte size."""
    return assign_shards(_read_documents(spark, tables_dir), NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        # Only key-based sharding can predict a row's shard after a new shard is added.
        F.lit(None).cast("int").alias("grown_shard"),
    )


def tokenize_with_checksums(docs_df: DataFrame) -> DataFrame:
    """Tokenize documents into BPE ID pieces that fit a sequence, each with an ``ids_crc32`` checksum."""
    vocab_path = resolve_tokenizer_path(BYTE_PAIR_VOCABULARY)
    pieces_df = tokenize_into_pieces(
        docs_df, vocab_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


def build_packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the position of each tokenized document piece in the packed training sequences."""
    pieces_df = tokenize_with_checksums(_read_documents(spark, tables_dir))
    return pack_pieces(pieces_df.drop("ids"), SEQUENCE_TOKENS)


def compute_sentence_piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document, and hash both results for comparison between runs."""
    model_path = resolve_tokenizer_path(SENTENCE_PIECE_MODEL)
    return encode_pieces(
        _read_documents(spark, tables_dir), model_path, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.element_at("bounds", -1) - F.element_at("bounds", 1)).alias("source_bytes"),
    )
