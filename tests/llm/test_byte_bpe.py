import base64
import hashlib
import random
import sys
import unicodedata

import pyarrow as pa
import pytest
import tiktoken

from stockweave.llm.arrays import Ragged
from stockweave.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_documents,
    encode_documents,
)
from stockweave.llm.queries import MULTILINGUAL_RANKS, bpe_round_trip
from stockweave.llm.vocabulary import read_ranks, resolve_tokenizer_path
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    read_rows,
    add_conflicting_columns,
)

FRAGMENTS = [
    *"   \n\t\r.!'1aaeé漢🙂  ́\x1c\x85",
    "'s",
    "'ll",
    "the",
    "ing",
    "aaaa",
    "=" * 17,
]


def load_reference_encoding(path, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=read_ranks(path), special_tokens={}
    )


def encode_texts(bpe, texts):
    return (
        bpe.encode(Ragged.of_bytes(pa.array(texts, pa.string()))).to_lists().to_pylist()
    )


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe(resolve_tokenizer_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def expected_ids():
    return load_reference_encoding(
        resolve_tokenizer_path(MULTILINGUAL_RANKS)
    ).encode_ordinary


def test_encoding_matches_tiktoken_for_random_texts_and_long_pieces(bpe, expected_ids):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 40))) for _ in range(4000)]
    texts += [
        generate_text(size, size).replace(" ", "")[:size]
        for size in (31, 33, 200, 480, 512, 513, 20_000)
    ]
    texts += [character * size for character in "a =" for size in (511, 512, 513, 5001)]
    assert encode_texts(bpe, texts) == list(map(expected_ids, texts))


def test_splitting_matches_tiktoken_for_all_assigned_characters(bpe, expected_ids):
    # Regex engines built on different Unicode versions disagree on recently added characters.
    characters = map(chr, range(sys.maxunicode + 1))
    texts = [
        f"{c}'s"
        for c in characters
        if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    ]
    assert [
        text
        for text, ids in zip(texts, encode_texts(bpe, texts))
        if ids != expected_ids(text)
    ] == []


def test_custom_pattern_and_token_unreachable_by_merges(tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"a b", b" b", b"xyz"]
    path = tmp_path / "small.tiktoken"
    lines = (
        b"%s %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    )
    path.write_bytes(b"".join(lines))
    texts = ["a b a b", "xyz", "xyzxyz"]
    assert encode_texts(ByteBpe(path, ".+"), texts) == list(
        map(load_reference_encoding(path, ".+").encode_ordinary, texts)
    )


def test_round_trip_preserves_edge_case_rows(spark, bpe, expected_ids):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", generate_text(1, 300_000)]
    docs_df = add_conflicting_columns(
        documents(spark, texts, ids=[None] * len(texts)), "ids", "decoded"
    )
    results = decode_documents(encode_documents(docs_df, bpe), bpe).collect()
    assert len(results) == len(texts)
    for row in results:
        text = row.text or ""
        assert (row.ids, row.decoded, row.node) == (
            expected_ids(text),
            text.encode(),
            "mine",
        )


def test_unknown_ids_and_empty_table(spark, bpe, expected_ids):
    (known_id,) = expected_ids("a")
    tokens_df = spark.createDataFrame(
        [(1, None), (2, [known_id, None, -1, 10**6])], "doc_id long, ids array<int>"
    )
    assert collect_tuples(decode_documents(tokens_df, bpe), "decoded") == [
        (b"",),
        ("a���".encode(),),
    ]
    assert encode_documents(documents(spark, []), bpe, decode=True).collect() == []


def test_query_matches_tiktoken(spark, sample_dir, expected_ids):
    expected = {}
    for row in read_rows(sample_dir):
        ids = expected_ids(row["text"])
        expected[row["doc_id"]] = {
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(row["text"].encode()).hexdigest(),
        }
    assert index_by_id(bpe_round_trip(spark, sample_dir)) == expected
