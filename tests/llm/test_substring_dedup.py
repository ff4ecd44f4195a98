import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockweave.llm import substring_dedup
from stockweave.llm.queries import repeated_passages
from stockweave.llm.substring_dedup import find_repeats, remove_repeats, with_spans
from stockweave.llm.suffix_array import compute_lcp_array, merge_runs, suffix_array
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    replace_random_words,
    generate_text,
    read_rows,
    add_conflicting_columns,
)

fragments = st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"a" * 30])
repetitive_bytes = st.lists(fragments, max_size=90).map(b"".join)


def brute_force_spans(texts, length):
    """Yield each text's duplicate byte spans, using a set of all previously seen windows."""
    seen = set()
    for text in texts:
        data, spans = (text or "").encode(), []
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window not in seen:
                seen.add(window)
            elif spans and spans[-1]["end"] >= start:
                spans[-1]["end"] = start + length
            else:
                spans.append({"start": start, "end": start + length})
        yield spans


@given(repetitive_bytes, st.integers(1, 70))
@settings(deadline=None, max_examples=150, database=None)
def test_suffix_array_is_sorted_and_lcp_array_is_correct(data, depth):
    text = np.frombuffer(data, np.uint8)
    order = suffix_array(text, depth)
    prefixes = [data[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(data))) and prefixes == sorted(prefixes)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp_array(text, order, depth).tolist() == expected


def test_merge_runs_returns_stable_sort_order():
    rows = np.random.default_rng(0).choice(np.array([0, 1, 255], np.uint8), (500, 4))
    assert merge_runs(rows).tolist() == sorted(
        range(len(rows)), key=lambda index: rows[index].tobytes()
    )


def make_overlapping_texts():
    rng = random.Random(1)
    original = generate_text(1, 120)
    passage = generate_text(2, 25)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        original,
        original,
        original * 3,
        "ab" * 400,
        "\0" * 300,
    ]
    texts += [replace_random_words(original, seed, seed % 9) for seed in range(15)]
    texts += [
        f"{generate_text(n, n % 30)} {passage[n % 7 :]} {generate_text(-n - 1, 9)}"
        for n in range(100, 140)
    ]
    texts += [
        "".join(rng.choices(["a", "\0", "a" * 9, "b" * 20], k=150)) for _ in range(15)
    ]
    # Split a passage across adjacent texts to check that matches do not cross document boundaries.
    texts += [
        generate_text(7, 30) + original[:60],
        original[60:120] + generate_text(8, 30),
    ]
    return texts


@pytest.mark.parametrize(
    "length, options",
    [
        (100, {}),
        (100, {"shard_bytes": 600}),
        (100, {"shard_bytes": 600, "hot_anchor": 4}),
        (21, {"shard_bytes": 500, "hot_anchor": 30}),
    ],
)
def test_spans_match_brute_force_regardless_of_sharding(spark, length, options):
    texts = make_overlapping_texts()
    docs_df = add_conflicting_columns(documents(spark, texts), "spans", "id", "start")
    actual = index_by_id(with_spans(docs_df, find_repeats(docs_df, length, **options)))
    assert [actual[doc_id]["spans"] for doc_id in range(len(texts))] == list(
        brute_force_spans(texts, length)
    )


def test_shard_sorts_only_candidate_duplicate_text(monkeypatch):
    def suffix_array_spy(text, depth):
        sort_input_sizes.append(len(text))
        return suffix_array(text, depth)

    sort_input_sizes = []
    passage = generate_text(3, 40)
    monkeypatch.setattr(substring_dedup, "suffix_array", suffix_array_spy)
    texts = [
        f"{random.Random(seed).randbytes(20_000).hex()}{seed}{passage}"
        for seed in (1, 2)
    ]
    batch = pa.record_batch({"id": [1, 2], "variant": [0, 0], "text": texts})
    (shard,) = substring_dedup._Search(100, 2**19, 2**16).index([batch])
    _, (span,) = brute_force_spans(texts, 100)
    assert shard["repeats"].to_pylist() == [[{"id": 2, "variant": 0, **span}]]
    assert 0 < sum(sort_input_sizes) <= 2 * (len(passage.encode()) + 100)


def test_ignores_repeats_below_minimum_length(spark):
    shared = generate_text(5, 40, "abcdefgh")
    texts = [f"1{shared[:100]}1", f"2{shared[:99]}2", f"3{shared[:100]}3"]
    docs_df = documents(spark, texts)
    assert collect_tuples(remove_repeats(docs_df, find_repeats(docs_df))) == [
        (0, texts[0]),
        (1, texts[1]),
        (2, "33"),
    ]


def test_remove_repeats_preserves_valid_utf8_and_columns(spark):
    passage = generate_text(1, 30)
    other_passage = generate_text(2, 30)
    # The characters after the passage share their first UTF-8 byte, so the duplicate span ends mid-character.
    texts = [
        f"{passage}é.",
        f"x{passage}è!",
        passage,
        None,
        "",
        other_passage,
        other_passage,
        f"?{other_passage}",
    ]
    docs_df = add_conflicting_columns(
        documents(spark, texts, ids=[1, 2, 3, 4, 5, 6, 6, None]), "spans"
    )
    deduplicated_df = remove_repeats(docs_df, find_repeats(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "?"),
        (1, texts[0]),
        (2, "x!"),
        (4, None),
        (5, ""),
        (6, other_passage),
        (6, other_passage),
    ]


def test_finds_repeat_within_document_larger_than_shard(spark):
    half = generate_text(1, 200_000)
    docs_df = documents(spark, [f"{half}|{half}"])
    size = len(half.encode())
    assert collect_tuples(find_repeats(docs_df), "spans") == [
        ([{"start": size + 1, "end": 2 * size + 1}],)
    ]


def test_empty_table(spark):
    docs_df = documents(spark, [])
    assert remove_repeats(docs_df, find_repeats(docs_df)).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    rows = sorted(read_rows(sample_dir), key=lambda row: row["doc_id"])
    expected = {}
    for row, spans in zip(rows, brute_force_spans((row["text"] for row in rows), 100)):
        data = row["text"].encode()
        retained_bytes = bytearray(data)
        for span in reversed(spans):
            del retained_bytes[span["start"] : span["end"]]
        expected[row["doc_id"]] = {
            "n_bytes": len(data),
            "n_removed": len(data) - len(retained_bytes),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(retained_bytes).hexdigest(),
        }
    assert index_by_id(repeated_passages(spark, sample_dir)) == expected
