"""Score documents with language models trained on the corpus itself.

The main model uses byte-level context-tree weighting (see ``context_tree``), with a word unigram model
as a baseline. Both use counts over all training documents. These counts grow with the corpus, so they
stay distributed, and each block of text looks up the values it needs (see ``tally``).
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, shiftright

from stockweave.llm.arrays import KeyIndex, Ragged, balanced_slices, mix64
from stockweave.llm.context_tree import (
    BRANCH_DEPTH,
    GRAM_BITS,
    MAX_DEPTH,
    TRUNK_SCHEMA,
    Trunk,
    summarize_branch,
    iter_ngram_keys,
)
from stockweave.llm.frames import settle
from stockweave.llm.tally import (
    COUNTS_TYPE,
    KeyCounts,
    GlobalCounts,
    merge_counts,
    compress,
    serialize_counts,
    decompress,
    read_answers,
    save_blocks,
)
from stockweave.llm.texts import WHITE_SPACE, Words, lower_ascii
from stockweave.sources.scratch import temporary_folder

_CHUNK_BYTES = 2**20
_GRAM_MASK = np.uint64(2**GRAM_BITS - 1)
_BLOCK_SCHEMA = f"""
    doc_ids array<bigint>, offsets binary, text binary, training_documents bigint,
    words {COUNTS_TYPE}, grams {COUNTS_TYPE}
"""
_SUMS_SCHEMA = """
    doc_id bigint, n_bytes bigint, words bigint, known_words bigint,
    log10_counts double, log_probability double
"""


def score_documents(
    documents: DataFrame,
    is_training: Column | bool = True,
    depth: int = 4,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Score every row with models trained on the rows where ``is_training`` is true.

    A-Z is lowercased first. In addition to ``doc_id`` and ``n_bytes``, the result contains:

    - ``score``: the log10 probability of the text's bytes and an end marker under context-tree weighting
      with contexts of up to ``depth`` bytes.
    - ``bits_per_byte``: the corresponding code length per byte, counting the end marker as one byte.
    - ``base_score``: the log10 probability of the text's tokens under a unigram model with add-one
      smoothing. Tokens are words split on ASCII whitespace and keyed by 64-bit hash, plus an end token.
    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (total training tokens).

    Null text is treated as empty, so only its end marker is scored. Duplicate rows are counted each time
    they occur, and null ids are preserved. Without training rows, every byte costs eight bits.
    """
    if not BRANCH_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {BRANCH_DEPTH} to {MAX_DEPTH}")
    training_flag = lit(is_training).eqNullSafe(True).alias("trains")
    df = documents.select(col("doc_id").cast("bigint"), "text", training_flag)
    with temporary_folder(documents.sparkSession, "scores") as temp_dir:
        blocks = save_blocks(
            df.mapInArrow(partial(_build_blocks, depth, block_bytes), _BLOCK_SCHEMA),
            temp_dir,
        )
        word_counts = GlobalCounts(blocks, "words")
        ngram_counts = GlobalCounts(blocks, "grams")
        training_totals = _compute_training_totals(blocks, word_counts, temp_dir)
        model = _fit_ngram_model(ngram_counts.totals(), depth, temp_dir)
        lookups = settle(
            word_counts.answers().unionByName(ngram_counts.answers(model)), temp_dir
        )
        # A block's keys are larger than its compressed text, so recompute them instead of shuffling them.
        cogrouped = (
            blocks.drop("words", "grams")
            .groupBy("block")
            .cogroup(lookups.groupBy("block"))
        )
        sums = cogrouped.applyInArrow(
            lambda block, lookups: _score_block(block, lookups, depth), _SUMS_SCHEMA
        )
        return _finalize_scores(settle(sums), *training_totals)


def _build_blocks(
    depth: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        all_texts = Ragged.of_bytes(batch["text"])
        for row_slice in balanced_slices(all_texts.offsets, block_bytes):
            # Sort training rows first so the training and held-out splits are counted as contiguous slices.
            block = batch[row_slice].sort_by([("trains", "descending")])
            texts = lower_ascii(Ragged.of_bytes(block["text"]))
            n_training = block["trains"].true_count
            word_counts, ngram_counts = _count_words_and_ngrams(
                texts, n_training, depth
            )
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(block)], block["doc_id"]
                    ),
                    "offsets": [compress(texts.offsets)],
                    "text": [compress(texts.values)],
                    "training_documents": [n_training],
                    "words": serialize_counts(*word_counts),
                    "grams": serialize_counts(*ngram_counts),
                }
            )


def _count_words_and_ngrams(
    texts: Ragged, n_training: int, depth: int
) -> tuple[KeyCounts, KeyCounts]:
    """Return all word and n-gram keys in ``texts``, with counts from only the first ``n_training`` texts."""
    splits = (texts[0:n_training], 1), (texts[n_training : len(texts)], 0)
    chunks = [
        (chunk, weight)
        for split, weight in splits
        for chunk in split.chunks(_CHUNK_BYTES)
    ]
    word_counts = merge_counts(
        _weighted_key_counts(_hash_words(chunk).values, weight)
        for chunk, weight in chunks
    )
    ngrams = (
        _weighted_key_counts(keys, weight)
        for chunk, weight in chunks
        for keys in iter_ngram_keys(chunk, depth)
    )
    # Store a hash in the unused upper bits to distribute n-grams evenly across GlobalCounts buckets.
    return word_counts, merge_counts(
        (mix64(keys) & ~_GRAM_MASK | keys, counts) for keys, counts in ngrams
    )


def _hash_words(texts: Ragged) -> Ragged:
    return Words(texts, WHITE_SPACE).hashes()


def _weighted_key_counts(keys: np.ndarray, weight: int) -> KeyCounts:
    unique_keys, counts = np.unique(keys, return_counts=True)
    return unique_keys, counts * weight


def _compute_training_totals(
    blocks: DataFrame, word_counts: GlobalCounts, temp_dir: str
) -> tuple[int, int, int]:
    """Return the number of documents, words and distinct words in the training set."""
    agg_exprs = F.sum("total").alias("words"), count_if(col("total") > 0).alias(
        "distinct_words"
    )
    word_totals = settle(word_counts.totals().agg(*agg_exprs), temp_dir)
    return tuple(
        n or 0
        for n in (
            *blocks.agg(F.sum("training_documents")).first(),
            *word_totals.first(),
        )
    )


def _fit_ngram_model(totals: DataFrame, depth: int, temp_dir: str) -> DataFrame:
    """Return each n-gram's ``key`` with the log-probability of its last byte as ``value``.

    Each task processes one branch at a time. The number of distinct n-grams in a branch is bounded by
    the alphabet size, regardless of corpus size.
    """

    def get_counts(branch: pa.Table) -> KeyCounts:
        return (
            branch["key"].to_numpy().view(np.uint64) & _GRAM_MASK,
            branch["total"].to_numpy(),
        )

    def summarize(branch: pa.Table) -> pa.Table:
        return pa.table(summarize_branch(*get_counts(branch), depth))

    def score_branch(branch: pa.Table) -> pa.Table:
        return pa.table(
            {
                "key": branch["key"],
                "value": trunk.log_probabilities(*get_counts(branch), depth),
            }
        )

    branch_key = shiftright(
        col("key").bitwiseAND(int(_GRAM_MASK)), GRAM_BITS - 8 * BRANCH_DEPTH
    )
    branches = (
        settle(totals, temp_dir).withColumn("branch", branch_key).groupBy("branch")
    )
    summaries = branches.applyInArrow(summarize, TRUNK_SCHEMA)
    agg_exprs = (
        F.sum(name).alias(name) for name in summaries.columns if name != "address"
    )
    nodes = summaries.groupBy("address").agg(*agg_exprs).toArrow()
    trunk = Trunk({name: nodes[name].to_numpy() for name in nodes.column_names})
    return settle(
        branches.applyInArrow(score_branch, "key bigint, value double"), temp_dir
    )


def _score_block(block: pa.Table, lookups: pa.Table, depth: int) -> pa.Table:
    texts = Ragged(
        decompress(block["text"][0]), decompress(block["offsets"][0], np.int64)
    )
    (word_keys, _), (ngram_keys, _) = _count_words_and_ngrams(texts, 0, depth)
    word_index = KeyIndex(word_keys)
    word_counts = read_answers(lookups, "words")
    ngram_index = KeyIndex(ngram_keys & _GRAM_MASK)
    ngram_scores = read_answers(lookups, "grams")

    def score_chunk(chunk: Ragged) -> pa.Table:
        words = _hash_words(chunk)
        counts = word_counts[word_index.find(words.values)]
        byte_log_probs = np.hstack(
            [
                ngram_scores[ngram_index.find(keys)]
                for keys in iter_ngram_keys(chunk, depth)
            ]
        )
        return pa.table(
            {
                "n_bytes": chunk.lengths,
                "words": words.lengths,
                "known_words": words.sums(counts > 0),
                "log10_counts": words.sums(np.log10(counts + 1)),
                "log_probability": np.add.reduceat(
                    byte_log_probs, chunk.offsets[:-1] + np.arange(len(chunk))
                ),
            }
        )

    scored = pa.concat_tables(
        map(score_chunk, texts.chunks(_CHUNK_BYTES))
    ).combine_chunks()
    return scored.add_column(0, "doc_id", block["doc_ids"][0].values)


def _finalize_scores(
    sums: DataFrame, n_documents: int, n_words: int, n_distinct_words: int
) -> DataFrame:
    """Account for the end token, which occurs once per training document, and normalise the scores."""
    has_end_token = int(n_documents > 0)
    train_tokens = n_words + n_documents
    n_tokens = col("words") + 1
    log10_denominator = math.log10(train_tokens + n_distinct_words + has_end_token + 1)
    return sums.select(
        "doc_id",
        "n_bytes",
        n_tokens.alias("n_tokens"),
        (col("known_words") + has_end_token).alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            col("log10_counts")
            + math.log10(n_documents + 1)
            - n_tokens * log10_denominator
        ).alias("base_score"),
        (col("log_probability") / math.log(10)).alias("score"),
        (-col("log_probability") / math.log(2) / (col("n_bytes") + 1)).alias(
            "bits_per_byte"
        ),
    )
