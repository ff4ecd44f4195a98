"""Language identification using unigram models over a fixed, shared vocabulary.

Each language has its own subword piece probabilities, fitted by expectation maximisation (EM) as in
Kudo, "Subword Regularization" (ACL 2018). The forward algorithm computes the likelihood of a text as
the sum over all its segmentations. No piece contains a space after its first byte, so the sum
factorises over words and each distinct word in a batch is scored once. Text without spaces is split
into words every 4,096 bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    count,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from stockweave.llm.arrays import Ragged
from stockweave.llm.frames import settle
from stockweave.llm.lattice import Lattice, PieceTrie
from stockweave.llm.texts import split_distinct_segments, make_text_udf
from stockweave.llm.vocabulary import read_ranks
from stockweave.sources.scratch import temporary_folder

UNDETERMINED = "und"
# Limits the size of the model, which stores one value per (language, piece) pair.
MAX_LANGUAGES = 256

# Interpolation weights for the per-language, pooled and uniform piece distributions.
_SMOOTHING = 0.97, 0.02, 0.01
_BATCH_BYTES = 2**24
_LATTICE_CELLS = 2**17
_WORD_BYTES = 4096
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray


def fit_languages(
    labelled: DataFrame,
    rank_file: str | Path,
    documents_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns using a ``.tiktoken`` vocabulary.

    Rows with a null language or no letters are excluded. Priors are estimated from all remaining rows.
    Piece probabilities are estimated from at most ``documents_per_language`` full texts per language,
    deduplicated and sampled by text hash.
    """
    trie = PieceTrie(
        piece for piece in read_ranks(rank_file) if piece and b" " not in piece[1:]
    )
    valid_df = labelled.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    language_stats = valid_df.groupBy("lang").agg(
        count("*"), approx_count_distinct("text")
    )
    language_stats = sorted(language_stats.limit(MAX_LANGUAGES + 1).collect())
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} values")
    log_probs = np.full((len(language_stats), trie.size), -np.log(trie.size))
    if not language_stats:
        return LanguageModel(trie, [], np.zeros(0), log_probs)

    languages, row_counts, distinct_counts = map(list, zip(*language_stats))
    sample = _sample_per_language(
        valid_df, languages, distinct_counts, documents_per_language
    )
    word_counts = sample.mapInArrow(
        _count_words, "language int, word binary, count bigint"
    )
    with temporary_folder(labelled.sparkSession, "languages") as temp_dir:
        word_counts = settle(
            word_counts.groupBy("language", "word").agg(F.sum("count").alias("count")),
            temp_dir,
        )
        for _ in range(iterations):
            log_probs = _smoothed_log_probs(
                _expected_counts(word_counts, trie, log_probs)
            )
    return LanguageModel(
        trie, languages, np.log(np.array(row_counts) / sum(row_counts)), log_probs
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its posterior probability ``score``, using only the text.

    Texts that are null or have no letters get ``und`` and a score of 0, as do all texts if the model
    has no languages. Ties are broken alphabetically. Each row is classified independently, including
    duplicates.
    """
    return_type = "struct<lang_pred: string, score: double>"
    predict_udf = make_text_udf(
        lambda texts: _predict(model, texts), return_type, _BATCH_BYTES
    )
    predictions = documents.withColumn(
        "lang_pred", predict_udf(make_valid_utf8("text"))
    )
    return predictions.withColumns(
        {field: col("lang_pred")[field] for field in ("lang_pred", "score")}
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents whose predicted language scores at least ``min_score``, leaving columns unchanged.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(_LETTER))
    score_udf = make_text_udf(
        lambda texts: _predict(model, texts).field("score"), "double", _BATCH_BYTES
    )
    # Undetermined texts score 0 and are dropped even when min_score is 0.
    return documents.filter(
        score_udf(make_valid_utf8("text")) >= max(min_score, 1 / MAX_LANGUAGES)
    )


def _sample_per_language(
    df: DataFrame, languages: list[str], distinct_counts: list[int], size: int
) -> DataFrame:
    """Downsample each language to about ``2 * size`` texts in the scan, then keep the first ``size`` by hash."""
    language_id = (array_position(lit(languages), col("lang")) - 1).cast("int")
    hash_fraction = pmod(xxhash64("text"), lit(2**52)) / 2**52
    sample_rate = lit([2 * size / max(n_texts, 1) for n_texts in distinct_counts])[
        col("language")
    ]
    sampled = (
        df.select(language_id.alias("language"), "text")
        .filter(hash_fraction < sample_rate)
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("language").orderBy(hash_fraction, "text")
    )
    return (
        sampled.withColumn("place", row_number)
        .filter(col("place") <= size)
        .drop("place")
    )


def _words(texts: Ragged) -> tuple[pa.Array, Ragged]:
    is_word_start = np.append(texts.values == ord(" "), True)
    is_word_start[texts.offsets] = True
    boundaries = np.flatnonzero(is_word_start)
    for long_word in np.flatnonzero(np.diff(boundaries) > _WORD_BYTES):
        is_word_start[
            boundaries[long_word] : boundaries[long_word + 1] : _WORD_BYTES
        ] = True
    return split_distinct_segments(texts, np.flatnonzero(is_word_start))


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language_id in batch["language"].unique():
            yield language_id.as_py(), batch.filter(
                pc.equal(batch["language"], language_id)
            )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language_id, batch in _split_by_language(batches):
        for texts in Ragged.of_bytes(batch["text"]).chunks(_BATCH_BYTES):
            words, word_ids = _words(texts)
            language_ids = np.full(len(words), language_id, np.int32)
            yield pa.record_batch(
                {
                    "language": language_ids,
                    "word": words,
                    "count": np.bincount(word_ids.values),
                }
            )


def _expected_counts(
    word_counts: DataFrame, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    """Run one E-step over the word counts and return the expected count of each piece per language."""

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language_id, batch in _split_by_language(batches):
            piece_counts = np.zeros(trie.size)
            counts = batch["count"].to_numpy()
            for chunk in Ragged.of_bytes(batch["word"]).chunks(_LATTICE_CELLS):
                piece_counts += Lattice(trie, chunk).expected_counts(
                    log_probs[language_id], counts
                )
                counts = counts[len(chunk) :]
            piece_ids = np.flatnonzero(piece_counts)
            yield pa.record_batch(
                {
                    "cell": language_id * trie.size + piece_ids,
                    "uses": piece_counts[piece_ids],
                }
            )

    totals = (
        word_counts.mapInArrow(count_pieces, "cell bigint, uses double")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    counts = np.zeros(log_probs.size)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts.reshape(log_probs.shape)


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    language_weight, pooled_weight, uniform_weight = _SMOOTHING
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.log(
        language_weight * probs
        + pooled_weight * probs.mean(axis=0)
        + uniform_weight / counts.shape[1]
    )


def _predict(model: LanguageModel, texts: Ragged) -> pa.StructArray:
    has_letter = pc.match_substring_regex(
        texts.to_bytes().view(pa.string()), _LETTER
    ).to_numpy(False)
    predicted_ids = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages and has_letter.any():
        log_joint = (_log_likelihoods(model, texts) + model.log_priors[:, None])[
            :, has_letter
        ]
        predicted_ids[has_letter] = log_joint.argmax(axis=0)
        scores[has_letter] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
    labels = pa.array([*model.languages, UNDETERMINED]).take(predicted_ids)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores)], ["lang_pred", "score"]
    )


def _log_likelihoods(model: LanguageModel, texts: Ragged) -> np.ndarray:
    words, word_ids = _words(texts)
    chunks = Ragged.of_bytes(words).chunks(_LATTICE_CELLS // len(model.languages))
    word_scores = np.hstack(
        [
            Lattice(model.trie, chunk).log_likelihoods(model.log_probs)
            for chunk in chunks
        ]
    )
    return np.array(
        [
            word_ids.sums(language_scores[word_ids.values])
            for language_scores in word_scores
        ]
    )
