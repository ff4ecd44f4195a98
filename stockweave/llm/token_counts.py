"""Count tokens with the tokenizer's own library, without returning the tokens themselves.

Texts are split at boundaries that no token can cross, so a long text uses no more memory than many
short ones. Each distinct segment in a batch is encoded once, in chunks of similar byte size, and
tasks return only the counts. No shuffle is required.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stockweave.llm.arrays import Ragged, balanced_slices
from stockweave.llm.texts import (
    split_distinct_segments,
    find_safe_split_points,
    make_text_udf,
)

_ENCODE_BATCH_BYTES = 2**16
_PROBE_TEXT = (
    "A cut, if safe, keeps it's count:\nnew line 12 345 of the café 漢字 and (the) end."
)


def count_tokens(
    documents: DataFrame, tokenizer_path: str | Path, batch_bytes: int = 2**24
) -> DataFrame:
    """Add or replace ``n_tokens`` with the token count of each full text.

    ``tokenizer_path`` points to a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model``.
    No special tokens are added, padding and truncation are disabled, and special strings in the text
    get the library's default handling. Null and empty texts have zero tokens, invalid UTF-8 bytes are
    treated as U+FFFD, and every row is counted independently, including duplicates.
    """
    counter = (
        _SentencePieceTokenCounter(tokenizer_path)
        if Path(tokenizer_path).suffix == ".model"
        else _HuggingFaceTokenCounter(tokenizer_path)
    )
    separators = _find_safe_separators(counter)
    count_udf = make_text_udf(
        lambda texts: pa.array(_count_batch_tokens(counter, texts, separators)),
        "bigint",
        batch_bytes,
    )
    return documents.withColumn("n_tokens", count_udf(make_valid_utf8("text")))


class _HuggingFaceTokenCounter:
    restores_separator = False

    def __init__(self, path: str | Path):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def lengths(self, texts: list[str]) -> list[int]:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )


class _SentencePieceTokenCounter:
    # SentencePiece prepends a space to every input it encodes.
    restores_separator = True

    def __init__(self, path: str | Path):
        self._processor = SentencePieceProcessor(model_file=str(path))

    def lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self._processor.encode(texts, num_threads=1)))


def _find_safe_separators(
    counter: _HuggingFaceTokenCounter | _SentencePieceTokenCounter,
) -> bytes:
    """Return the separators (space, newline) at which splitting preserves the probe text's token count."""
    probe = Ragged.of_bytes(pa.array([_PROBE_TEXT]))
    (expected_count,) = counter.lengths([_PROBE_TEXT])
    return bytes(
        byte
        for byte in b" \n"
        if _count_batch_tokens(counter, probe, bytes([byte]))[0] == expected_count
    )


def _count_batch_tokens(
    counter: _HuggingFaceTokenCounter | _SentencePieceTokenCounter,
    texts: Ragged,
    separators: bytes,
) -> np.ndarray:
    split_points = find_safe_split_points(texts, separators)
    if counter.restores_separator:
        texts = Ragged(
            np.delete(texts.values, split_points),
            texts.offsets - np.searchsorted(split_points, texts.offsets),
        )
        split_points = split_points - np.arange(len(split_points))
    segments, segment_indices = split_distinct_segments(texts, split_points)
    token_counts = np.zeros(len(segments), np.int64)
    for chunk in balanced_slices(
        Ragged.of_bytes(segments).offsets, _ENCODE_BATCH_BYTES
    ):
        token_counts[chunk] = counter.lengths(
            segments[chunk].cast(pa.string()).to_numpy(False).tolist()
        )
    return segment_indices.sums(token_counts[segment_indices.values])
