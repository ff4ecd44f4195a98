import random

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from stockweave.llm.queries import token_counts
from stockweave.llm.token_counts import count_tokens
from stockweave.llm.vocabulary import resolve_tokenizer_path
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    read_rows,
    add_conflicting_columns,
)

FRAGMENTS = [*"  \n\t\r.'1aé漢  ▁́　\x1f﻿", "'s", "the", "<|endoftext|>", " ", " "]


def reference_token_counts(path, texts):
    texts = [text or "" for text in texts]
    if path.suffix == ".model":
        return list(
            map(len, SentencePieceProcessor(model_file=str(path)).encode(texts))
        )
    return list(
        map(
            len,
            Tokenizer.from_file(str(path)).encode_batch(
                texts, add_special_tokens=False
            ),
        )
    )


def assert_counts_match_reference(spark, path, texts):
    counts_df = count_tokens(
        add_conflicting_columns(documents(spark, texts), "n_tokens"),
        path,
        batch_bytes=20_000,
    )
    assert collect_tuples(counts_df, "doc_id", "n_tokens") == list(
        enumerate(reference_token_counts(path, texts))
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_splitting_texts_preserves_token_counts(spark, name):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(3000)
    ]
    assert_counts_match_reference(
        spark,
        resolve_tokenizer_path(name),
        [*EDGE_CASE_TEXTS, *random_texts, generate_text(1, 60_000)],
    )


def test_tokenizes_whole_texts_when_splitting_is_unsafe(spark, tmp_path):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    tokenizer.normalizer = normalizers.Prepend("§")
    tokenizer.save(str(tmp_path / "prefixed.json"))
    assert_counts_match_reference(
        spark, tmp_path / "prefixed.json", [generate_text(1, 50), "one\ntwo three"]
    )


def test_duplicate_rows_null_ids_invalid_utf8_and_empty_table(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    docs_df = documents(spark, ["a b", "a b", "c"], ids=[1, 1, None])
    assert collect_tuples(count_tokens(docs_df, path), "doc_id", "n_tokens") == [
        (None, 1),
        (1, 2),
        (1, 2),
    ]
    # Synthetic input: a single byte that is not valid UTF-8.
    invalid_utf8_df = docs_df.limit(1).withColumn("text", lit(b"\xe2").cast("string"))
    assert collect_tuples(count_tokens(invalid_utf8_df, path), "n_tokens") == [
        (*reference_token_counts(path, ["�"]),)
    ]
    assert count_tokens(documents(spark, []), path).collect() == []


def test_query_matches_reference_tokenizer(spark, sample_dir):
    rows = read_rows(sample_dir)
    counts = reference_token_counts(
        resolve_tokenizer_path("byte_bpe_50k.json"), [row["text"] for row in rows]
    )
    assert index_by_id(token_counts(spark, sample_dir)) == {
        row["doc_id"]: {
            "n_bytes": len(row["text"].encode()),
            "n_tokens": count,
            "over_limit": count > 512,
        }
        for row, count in zip(rows, counts)
    }
