from collections import Counter

import pytest
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from stockweave.llm.queries import shard_contents
from stockweave.llm.sharding import assign_shards, build_table, write_shards
from tests.helpers import get_final_plan, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    read_rows,
    add_conflicting_columns,
)

NAMES = [f"s{index}" for index in range(20)]


def test_slots_are_balanced_and_independent_of_shard_order():
    table = build_table(NAMES, 10007)
    assert set(Counter(table.owners).values()) == {500, 501}
    assert build_table(NAMES[::-1], 10007) == table


def test_slot_counts_are_proportional_to_weights():
    slot_counts = Counter(build_table({"a": 1, "b": 2, "c": 5}, 8009).owners)
    assert [slot_counts[name] for name in "abc"] == pytest.approx(
        [1001, 2002, 5006], abs=1
    )


def test_adding_shard_reassigns_few_slots_between_existing_shards():
    before = build_table(NAMES).owners
    after = build_table([*NAMES, "new"]).owners
    assert sum(old != new != "new" for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, slots",
    [
        ([], 7),
        (["a", "a"], 7),
        ([""], 7),
        ({"a": 0}, 7),
        (["a"], 9),
        (NAMES, 7),
        (["a"], 2**31 - 1),
    ],
)
def test_build_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_table(shards, slots)


def test_assigns_rows_to_slot_owners_without_shuffle(spark):
    table = build_table(NAMES, 2003)
    assigned_df = assign_shards(
        spark.range(3000).select(col("id").cast("int").alias("doc_id")), table
    )
    for doc_id, row in index_by_id(assigned_df).items():
        slot = (
            int.from_bytes(
                xxhash.xxh64_digest(str(doc_id).encode(), seed=42), signed=True
            )
            % 2003
        )
        assert row == {"slot": slot, "shard": table.owners[slot]}
    assert "ShuffleQueryStage" not in get_final_plan(assigned_df)


def test_written_shards_contain_each_row_exactly_once(spark, tmp_path):
    table = build_table(["007", "b/c", "d"], 307)
    path = str(tmp_path / "shards")
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "long " * 500_000]
    docs_df = add_conflicting_columns(
        documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 50, 50, None]),
        "slot",
        "shard",
    )
    written_df = write_shards(docs_df, table, path)
    assert collect_tuples(written_df, "doc_id", "text", "node") == collect_tuples(
        docs_df, "doc_id", "text", "node"
    )
    assert all(
        table.owners[slot] == shard
        for slot, shard in collect_tuples(written_df, "slot", "shard")
    )
    with pytest.raises(AnalysisException):
        write_shards(docs_df, table, path)
    assert write_shards(documents(spark, []), table, str(tmp_path / "empty")).isEmpty()


def test_query_reports_document_sizes_and_uses_all_shards(spark, sample_dir):
    actual = index_by_id(shard_contents(spark, sample_dir))
    expected_sizes = {
        row["doc_id"]: len(row["text"].encode()) for row in read_rows(sample_dir)
    }
    assert {doc_id: row["n_bytes"] for doc_id, row in actual.items()} == expected_sizes
    assert len({row["shard"] for row in actual.values()}) == 64
