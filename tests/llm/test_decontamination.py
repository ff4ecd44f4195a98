import random

import pytest
import regex

from stockweave.llm import decontamination, frames
from stockweave.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contamination,
)
from stockweave.llm.queries import benchmark_contamination
from stockweave.session import session_settings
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


def make_benchmark_df(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def brute_force_containment(texts, items):
    """Yield (document index, item index, containment) for each pair with containment of at least 0.8."""

    def get_shingles(text, width):
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
        return set(
            zip(*(words[offset:] for offset in range(width or min(5, len(words)))))
        )

    shingle_sets = (get_shingles(text, 0) for text in items)
    item_entries = [
        (item_index, shingles, len(next(iter(shingles))))
        for item_index, shingles in enumerate(shingle_sets)
        if shingles
    ]
    for doc_index, text in enumerate(texts):
        doc_shingles = {
            width: get_shingles(text, width)
            for width in {width for _, _, width in item_entries}
        }
        for item_index, shingles, width in item_entries:
            if 5 * len(shingles & doc_shingles[width]) >= 4 * len(shingles):
                yield doc_index, item_index, len(shingles & doc_shingles[width]) / len(
                    shingles
                )


@pytest.mark.parametrize("bitmap_words", [2**20, 1])
def test_contamination_matches_brute_force_regardless_of_bitmap_saturation(
    spark, monkeypatch, bitmap_words
):
    rng = random.Random(0)
    passages = [
        generate_text(size, size) for size in (5, 6, 9, 14, 19, 20, 21, 36, 37, 70, 300)
    ]
    items = [*passages, "Zorp, quux!", None, "", "?!", "ha " * 40]
    texts = [
        *EDGE_CASE_TEXTS,
        "a ZORP quux b",
        "zorp and quux",
        "ha " * 5,
        f"{generate_text(9, 100_000)} {items[3]}",
    ]
    for seed in range(1000, 1250):
        words = replace_random_words(
            rng.choice(passages), seed, rng.randint(0, 2)
        ).split()
        excerpt = " ".join(words[rng.randint(0, len(words) // 4) :])
        texts.append(
            f"{generate_text(seed, rng.randint(0, 80))}\n«{excerpt.upper()}» {generate_text(seed + 500, 3)}"
        )
    # This document contains all of the item's shingles, split across two distant spans.
    texts.append(
        f"{passages[-1][:1000]} {generate_text(5000, 900)} {passages[-1][900:]}"
    )

    monkeypatch.setattr(frames, "_BITMAP_WORDS", bitmap_words)
    docs_df = add_conflicting_columns(
        documents(spark, texts), "item", "words", "width", "shingle", "count"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matches_df = find_contamination(
            docs_df,
            add_conflicting_columns(
                make_benchmark_df(spark, items), "doc_id", "shingles"
            ),
        )
    assert collect_tuples(matches_df, "doc_id", "item_id", "containment") == list(
        brute_force_containment(texts, items)
    )


def test_document_containing_benchmark_twice_matches_each_item_once(spark):
    rng = random.Random(0)
    items = [
        " ".join(f"w{rng.getrandbits(32)}" for _ in range(rng.randint(2, 60)))
        for _ in range(3000)
    ]
    matches_df = find_contamination(
        documents(spark, ["\n".join(2 * items)]), make_benchmark_df(spark, items)
    )
    assert collect_tuples(matches_df, "doc_id", "item_id", "containment") == [
        (0, item_id, 1) for item_id in range(3000)
    ]


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_flag_and_drop_handle_duplicate_and_null_ids(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    item = generate_text(1, 20)
    clean_text = generate_text(2, 20)
    docs_df = documents(
        spark,
        [item, item, clean_text, item, clean_text, None],
        ids=[1, 1, 1, None, None, 2],
    )
    docs_df = add_conflicting_columns(docs_df, "n_items", "contaminated")
    matches_df = find_contamination(
        docs_df, make_benchmark_df(spark, [item, item, item], ids=[7, 7, None])
    )
    flags = collect_tuples(
        flag_contamination(docs_df, matches_df),
        "text",
        "n_items",
        "containment",
        "contaminated",
    )
    assert (
        set(flags)
        == {(item, 2, 1, True), (clean_text, 0, 0, False), (None, 0, 0, False)}
        and len(flags) == 6
    )
    clean_df = drop_contaminated(docs_df, matches_df)
    assert clean_df.columns == docs_df.columns
    assert collect_tuples(clean_df, "doc_id", "text") == [
        (None, clean_text),
        (1, clean_text),
        (2, None),
    ]


def test_empty_tables_and_plans_avoid_python_udfs_and_cross_joins(spark, monkeypatch):
    plans = []

    def settle_spy(df, folder=None):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return frames.settle(df, folder)

    monkeypatch.setattr(decontamination, "settle", settle_spy)
    assert find_contamination(
        documents(spark, ["some text"]), make_benchmark_df(spark, [])
    ).isEmpty()
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, ["some text"])
    ).isEmpty()
    assert plans and not regex.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans)
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir)
    items = read_rows(sample_dir, "benchmark")
    matches = brute_force_containment(
        [row["text"] for row in rows], [item["text"] for item in items]
    )
    expected = {rows[doc_index]["doc_id"] for doc_index, _, _ in matches}
    actual = index_by_id(benchmark_contamination(spark, sample_dir))
    assert len(actual) == len(rows)
    assert (
        expected
        and {doc_id for doc_id, row in actual.items() if row["contaminated"]}
        == expected
    )
