"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from stockweave.llm.byte_bpe import ByteBpe, encode_documents
from stockweave.llm.decontamination import drop_contaminated, find_contamination
from stockweave.llm.frames import settle
from stockweave.llm.language_id import fit_languages, filter_by_language_score
from stockweave.llm.minhash import JaccardCriterion
from stockweave.llm.minhash_dedup import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from stockweave.llm.queries import MULTILINGUAL_RANKS, read_table
from stockweave.llm.substring_dedup import find_repeats, remove_repeats
from stockweave.llm.vocabulary import resolve_tokenizer_path
from stockweave.session import repartition_small_scan
from stockweave.sources.scratch import temporary_folder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below 0.5 for every labelled language.

    ``lang`` is only used to train the model, so a missing or wrong label doesn't exclude a document.
    If no document has a ``lang``, all documents containing a letter are kept.
    """
    return filter_by_language_score(
        docs,
        fit_languages(docs, resolve_tokenizer_path(MULTILINGUAL_RANKS)),
        min_score=0.5,
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id in each group."""
    groups = find_near_duplicate_groups(
        docs, JaccardCriterion(shingle_words=5, threshold=0.8)
    )
    return drop_near_duplicates(docs, groups)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each substring of 100 bytes or more; drop documents left empty."""
    deduplicated = remove_repeats(docs, find_repeats(docs, min_length=100))
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", length("text").cast("bigint"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of the five-word shingles of any ``benchmark`` item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(
        docs, find_contamination(docs, benchmark, shingle_words=5, threshold=0.8)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and whether the ids decode back to its text."""
    encoded = encode_documents(
        docs, ByteBpe(resolve_tokenizer_path(MULTILINGUAL_RANKS)), decode=True
    )
    round_trip = col("decoded") == coalesce("text", lit("")).cast("binary")
    n_tokens = size("ids").cast("bigint")
    return encoded.select(
        "doc_id", "ids", n_tokens.alias("n_tokens"), round_trip.alias("round_trip")
    )


STAGES = [
    ("language_id", filter_languages),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate Parquet tables to the session's shared directory."""
    *early_stages, last_filter, encoding_stage = (stage for _, stage in STAGES)
    docs = repartition_small_scan(read_table(spark, sf_dir, "documents"), "doc_id")
    with temporary_folder(spark, "pipeline") as scratch_dir:
        for stage in early_stages:
            docs = settle(stage(spark, docs, sf_dir), scratch_dir)
        # The result reads this table lazily, so it must outlive the temporary directory.
        docs = settle(last_filter(spark, docs, sf_dir))
    return encoding_stage(spark, docs, sf_dir)
