"""Detect license notices using an exact set-similarity join between text blocks and templates.

A block is a paragraph, so a notice may span multiple lines. Tokens are word bigrams, and a block
matches a template if it contains a given fraction of the template's tokens. The first scan computes
corpus-wide token frequencies to order tokens rarest first. The second joins each batch with the
templates, using the prefix, length and positional filters of Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection" (WWW 2008), and computes the overlap of the remaining candidates.
The filters produce no false negatives. Only token counts are shuffled, and their number is bounded by
the template vocabulary.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockweave.llm.arrays import (
    KeyIndex,
    Ragged,
    SetFamily,
    lengths_to_offsets,
    concat_ranges,
)
from stockweave.llm.license_templates import PHRASES, TEMPLATES
from stockweave.llm.texts import (
    ASCII_NON_ALPHANUMERICS,
    Words,
    lower_ascii,
    make_text_udf,
)

# Limits the size of the index sent to every task. Large enough for the full SPDX license list.
MAX_TEMPLATE_BYTES = 2**24

_BATCH_BYTES = 2**21
_FINDINGS_TYPE = """struct<
    n_words: bigint,
    mentions: array<struct<label: string, word: bigint>>,
    notices: array<struct<label: string, first_word: bigint, n_words: bigint, containment: double>>
>"""


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Scan documents for licenses, adding or replacing ``n_words``, ``mentions`` and ``notices``.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased, and are indexed
    from 0. ``mentions`` lists every occurrence of one of ``phrases`` as consecutive words. ``notices``
    lists every (block, template) pair with containment of at least ``threshold``. Blocks are delimited
    by two or more line breaks between words. Null or empty texts have no mentions or notices. Each row
    is scanned independently, including duplicates.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be over 0 and at most 1")
    vocab = _TemplateVocabulary(templates, phrases)
    index = _TemplateIndex(
        vocab.template_tokens, _count_token_frequencies(documents, vocab), threshold
    )

    def scan_batch(texts: Ragged) -> pa.Array:
        words, blocks = vocab.read(texts)
        block_ids, template_ids, containment = index.matches(vocab.tokens(blocks))
        notices = _group_findings_by_text(
            words,
            "first_word",
            label=vocab.template_labels.take(template_ids),
            first_word=blocks.offsets[block_ids],
            n_words=blocks.lengths[block_ids],
            containment=containment,
        )
        columns = [
            pa.array(words.lengths),
            _group_findings_by_text(words, "word", **vocab.mentions(words)),
            notices,
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "mentions", "notices"])

    scanned = documents.withColumn(
        "n_words", make_text_udf(scan_batch, _FINDINGS_TYPE, _BATCH_BYTES)("text")
    )
    return scanned.withColumns(
        {name: col("n_words")[name] for name in ("n_words", "mentions", "notices")}
    )


class _TemplateVocabulary:
    """Assigns ids to the words and tokens in templates and phrases, as only these can contribute to a match."""

    def __init__(
        self, templates: Mapping[str, Sequence[str]], phrases: Mapping[str, str]
    ):
        labels = [label for label, texts in templates.items() for _ in texts]
        template_texts = [text for texts in templates.values() for text in texts]
        texts = Ragged.of_bytes(pa.array([*template_texts, *phrases], pa.string()))
        if len(texts.values) > MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"scan for at most {MAX_TEMPLATE_BYTES} bytes of templates at a time"
            )
        words = Words(lower_ascii(texts), ASCII_NON_ALPHANUMERICS)
        self._vocabulary = words.to_bytes().unique()
        word_ids = self._numbered(words)
        template_words = word_ids[0 : len(labels)]
        phrase_words = word_ids[len(labels) : len(texts)]
        if (template_words.lengths < 2).any() or not phrase_words.lengths.all():
            raise ValueError("a template needs two words and a phrase one")

        self._phrases = phrase_words.to_lists().to_pylist()
        self._phrase_labels = pa.array(phrases.values(), pa.string())
        bigrams = np.unique(_extract_bigrams(template_words)[1])
        self._pairs = KeyIndex(bigrams)
        self.token_count = len(bigrams)
        self.template_labels = pa.array(labels, pa.string())
        self.template_tokens = self.tokens(template_words)

    def read(self, texts: Ragged) -> tuple[Ragged, Ragged]:
        """Return word ids grouped by text and by block, with -1 for out-of-vocabulary words."""
        words = Words(lower_ascii(texts), ASCII_NON_ALPHANUMERICS)
        word_ids = self._numbered(words)
        next_word = np.searchsorted(
            words.starts, np.flatnonzero(texts.values == ord("\n"))
        )
        block_starts = next_word[1:][next_word[1:] == next_word[:-1]]
        return word_ids, Ragged(
            word_ids.values, np.union1d(word_ids.offsets, block_starts)
        )

    def tokens(self, blocks: Ragged) -> Ragged:
        """Return each block's distinct token ids, keeping only tokens that appear in a template."""
        block_ids, bigrams = _extract_bigrams(blocks)
        token_ids = self._pairs.find(bigrams)
        return _sorted_sets(
            block_ids[token_ids >= 0], token_ids[token_ids >= 0], len(blocks)
        )

    def mentions(self, words: Ragged) -> dict:
        """Return the ``label`` and starting ``word`` index of each phrase match, ordered by position."""
        packed_matches = [np.zeros(0, np.int64)]
        for phrase_id, phrase in enumerate(self._phrases):
            start = np.flatnonzero(words.values == phrase[0])
            text_end = words.offsets[np.searchsorted(words.offsets, start, "right")]
            start = start[start + len(phrase) <= text_end]
            for offset, word_id in enumerate(phrase):
                start = start[words.values[start + offset] == word_id]
            packed_matches.append(start << 32 | phrase_id)
        sorted_matches = np.sort(np.concatenate(packed_matches))
        return {
            "label": self._phrase_labels.take(sorted_matches & 0xFFFFFFFF),
            "word": sorted_matches >> 32,
        }

    def _numbered(self, words: Words) -> Ragged:
        return Ragged(
            pc.index_in(words.to_bytes(), self._vocabulary).fill_null(-1).to_numpy(),
            words.offsets,
        )


class _TemplateIndex:
    """An inverted index of template prefixes, with tokens ordered by ascending frequency."""

    def __init__(self, templates: Ragged, frequencies: np.ndarray, threshold: float):
        self._rank = np.argsort(np.argsort(frequencies, kind="stable"))
        self._templates = self._ordered(templates)
        self._sizes = templates.lengths
        self._needed = np.maximum(
            np.ceil(np.round(threshold * self._sizes, 9)), 1
        ).astype(np.int64)
        # Prefix filter: a block with none of these tokens cannot reach the minimum overlap.
        prefix_entries = concat_ranges(
            self._templates.offsets[:-1], self._sizes - self._needed + 1
        )
        self._index = _sorted_sets(
            self._templates.values[prefix_entries], prefix_entries, len(frequencies)
        )
        self._template_of = self._templates.owners()

    def matches(self, blocks: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block id, template id and containment of each match, ordered by block."""
        blocks = self._ordered(blocks)
        block_ids, template_ids = self._candidates(blocks)
        token_sets = SetFamily(Ragged.concatenate([blocks, self._templates]))
        overlap = token_sets.overlaps(block_ids, len(blocks) + template_ids)
        is_match = overlap >= self._needed[template_ids]
        return (
            block_ids[is_match],
            template_ids[is_match],
            (overlap / self._sizes[template_ids])[is_match],
        )

    def _candidates(self, blocks: Ragged) -> tuple[np.ndarray, np.ndarray]:
        postings = self._index.take(blocks.values)
        block_entries = postings.owners()
        template_entries = postings.values
        block_ids = blocks.owners()[block_entries]
        template_ids = self._template_of[template_entries]
        min_overlap = self._needed[template_ids]
        passes_length_filter = blocks.lengths[block_ids] >= min_overlap
        # Positional filter: both sides need at least min_overlap tokens from their first shared token onward.
        block_remaining = blocks.offsets[block_ids + 1] - block_entries
        template_remaining = (
            self._templates.offsets[template_ids + 1] - template_entries
        )
        passes_positional_filter = (
            np.minimum(block_remaining, template_remaining) >= min_overlap
        )
        pairs = np.unique(
            (block_ids << 32 | template_ids)[
                passes_length_filter & passes_positional_filter
            ]
        )
        return pairs >> 32, pairs & 0xFFFFFFFF

    def _ordered(self, token_sets: Ragged) -> Ragged:
        return _sorted_sets(
            token_sets.owners(), self._rank[token_sets.values], len(token_sets)
        )


def _count_token_frequencies(
    documents: DataFrame, vocab: _TemplateVocabulary
) -> np.ndarray:
    """Count the blocks in the corpus that contain each template token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_counts = np.zeros(vocab.token_count, np.int64)
        for batch in batches:
            for texts in Ragged.of_bytes(batch["text"]).chunks(_BATCH_BYTES):
                np.add.at(block_counts, vocab.tokens(vocab.read(texts)[1]).values, 1)
        yield pa.record_batch(
            {
                "token": np.flatnonzero(block_counts),
                "blocks": block_counts[block_counts > 0],
            }
        )

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "token bigint, blocks bigint"
    )
    totals = partial_counts.groupBy("token").sum("blocks").toArrow()
    frequencies = np.zeros(vocab.token_count, np.int64)
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return frequencies


def _extract_bigrams(blocks: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the block id and packed word ids of each bigram of in-vocabulary words."""
    is_bigram_end = np.zeros(len(blocks.values) + 1, bool)
    is_bigram_end[1:-1] = (blocks.values[1:] >= 0) & (blocks.values[:-1] >= 0)
    is_bigram_end[blocks.offsets] = False
    bigram_ends = np.flatnonzero(is_bigram_end)
    bigrams = (
        blocks.values[bigram_ends - 1].astype(np.int64) << 32
        | blocks.values[bigram_ends]
    )
    return np.searchsorted(blocks.offsets, bigram_ends) - 1, bigrams


def _sorted_sets(row_ids: np.ndarray, values: np.ndarray, n_rows: int) -> Ragged:
    packed = np.unique(row_ids << 32 | values)
    return Ragged(
        packed & 0xFFFFFFFF,
        lengths_to_offsets(np.bincount(packed >> 32, minlength=n_rows)),
    )


def _group_findings_by_text(words: Ragged, position: str, **fields) -> pa.Array:
    """Group sorted findings by text, making their ``position`` field relative to the text's first word."""
    offsets = np.searchsorted(fields[position], words.offsets)
    fields[position] = fields[position] - np.repeat(
        words.offsets[:-1], np.diff(offsets)
    )
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.record_batch(fields).to_struct_array()
    )
