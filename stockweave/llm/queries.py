"""Corpus operators with production settings, each exposed as a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet``, ``embeddings.parquet`` and ``benchmark.parquet``. Every query
scans its full input table and returns one row per input row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from stockweave.llm.byte_bpe import ByteBpe, encode_documents
from stockweave.llm.decontamination import find_contamination, flag_contamination
from stockweave.llm.embedding_dedup import cluster_embeddings
from stockweave.llm.language_id import fit_languages, identify_languages
from stockweave.llm.licenses import scan_licenses
from stockweave.llm.lm_scoring import score_documents
from stockweave.llm.minhash import JaccardCriterion
from stockweave.llm.minhash_dedup import find_near_duplicate_groups
from stockweave.llm.sharding import build_table, write_shards
from stockweave.llm.substring_dedup import find_repeats, remaining_bytes, with_spans
from stockweave.llm.token_counts import count_tokens
from stockweave.llm.vocabulary import resolve_tokenizer_path
from stockweave.session import repartition_small_scan
from stockweave.sources.scratch import new_scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 512
SHARDS = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood, excluding the ``held_out`` fold (1 of 7) from training."""
    return score_documents(
        _read_documents(spark, data_dir), ~_is_held_out(folds=7)
    ).select(
        "doc_id",
        _is_held_out(folds=7).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those exceeding the 512-token context window."""
    with_counts = count_tokens(
        _read_documents(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return with_counts.select("doc_id", _byte_count(), "n_tokens", over_limit)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded bytes."""
    bpe = ByteBpe(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    return encode_documents(_read_documents(spark, data_dir), bpe, decode=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` fold (1 of 4) from training."""
    train_documents = read_table(spark, data_dir, "documents").filter(
        ~_is_held_out(folds=4)
    )
    model = fit_languages(train_documents, resolve_tokenizer_path(MULTILINGUAL_RANKS))
    predictions = identify_languages(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", _is_held_out(folds=4).alias("held_out"), "lang_pred", "score"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbor count and connected component at cosine similarity >= 0.95."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of any benchmark item's five-word shingles."""
    documents = _read_documents(spark, data_dir)
    matches = find_contamination(documents, read_table(spark, data_dir, "benchmark"))
    return flag_contamination(documents, matches).select(
        "doc_id", "contaminated", "n_items", "containment"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate group at Jaccard similarity >= 0.8 on four-word shingles."""
    criterion = JaccardCriterion(shingle_words=4, threshold=0.8)
    return find_near_duplicate_groups(_read_documents(spark, data_dir), criterion).drop(
        "identity"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's previously seen spans of at least 100 bytes and hash the remaining text."""
    documents = _read_documents(spark, data_dir)
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    return with_spans(documents, find_repeats(documents, min_length=100)).select(
        "doc_id",
        _byte_count(),
        removed_bytes.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2(remaining_bytes("text", "spans"), 256).alias("kept_sha256"),
    )


def shard_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 64 shards in the shared scratch directory and list each shard's contents."""
    table = build_table([f"shard-{i:05}" for i in range(SHARDS)])
    sharded = write_shards(
        read_table(spark, data_dir, "documents"),
        table,
        new_scratch_path(spark, "shards"),
    )
    return sharded.select("doc_id", "slot", "shard", _byte_count())


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions or quotes; ``score`` is its highest template containment."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("bigint").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "notices.label")).alias("labels"),
        coalesce(array_max("notices.containment"), lit(0.0)).alias("score"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "documents"), "doc_id"
    ).select("doc_id", "text")


def _byte_count() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes")


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the holdout fold. Documents with null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)
