"""Check that skew-aware operators return exact results and distribute the work for hot keys."""

import random
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, row_number, sequence, when

from stockweave.feeds import STOCK_FEED, WAREHOUSE_FEED
from stockweave.operators.backlog import Delivery
from stockweave.operators.components import connected_components
from stockweave.operators.joins import join_summary
from stockweave.operators.near_match import find_one_edit_pairs
from stockweave.operators.ordered import OrderedGroups
from stockweave.operators.validation import validate_records, explode_staged_entries
from stockweave.plans.syncs import sync_table
from stockweave.queries import imports, records, runs, stock_log, syncs
from stockweave.queries.snapshot import Snapshot
from stockweave.session import create_literal_df, session_settings
from stockweave.tables import STOCK_LINES, STOCK_ROWS
from tests.brute_force import ReferenceShop, inbox_batches
from tests.helpers import assert_rows, get_final_plan, make_df, collect_tuples

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share the same key and time."""
    is_hot = col("id") % 3 == 0
    return spark.range(30_000, numPartitions=6).select(
        when(is_hot, 0).otherwise(col("id") % 997 + 1).alias("key"),
        when(is_hot, 0).otherwise(F.hash("id") % 5).alias("time"),
        "id",
        when(col("id") % 7 > 0, F.hash("id", lit(1)) % 100).alias("value"),
    )


def test_sliced_groups_match_window_aggregates(skewed):
    with_duplicates_df = skewed.union(skewed.filter("id < 500"))
    groups = OrderedGroups(
        with_duplicates_df, ["key"], ["time", "id"], min_slice_rows=100
    )
    result_df = groups.preceding(
        sums={"total": col("value")}, maxima={"peak": col("value")}
    )
    window = (
        Window.partitionBy("key")
        .orderBy("time", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregates = F.sum("value").over(window).alias("total"), F.max("value").over(
        window
    ).alias("peak")
    assert collect_tuples(result_df) == collect_tuples(skewed.select("*", *aggregates))


def test_hot_key_is_split_into_small_slices(skewed):
    groups = OrderedGroups(skewed, ["key"], ["time", "id"], min_slice_rows=100)
    slice_sizes = Counter(collect_tuples(groups._sliced(), "key", "slice"))
    assert max(slice_sizes.values()) < 2_000


def test_heavily_repeated_row_is_deduplicated_before_shuffle(spark, skewed):
    duplicates_df = skewed.filter("id = 7").withColumn(
        "n", explode(sequence(lit(1), lit(15_000)))
    )
    groups = OrderedGroups(
        skewed.union(duplicates_df.drop("n")),
        ["key"],
        ["time", "id"],
        min_slice_rows=100,
    )
    assert groups._sliced().count() == 30_000
    position = row_number().over(Window.partitionBy("key").orderBy("time", "id"))
    assert collect_tuples(groups.numbered("position")) == collect_tuples(
        skewed.withColumn("position", position)
    )


def test_plan_stays_small_with_many_shuffle_partitions(spark, skewed):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        groups = OrderedGroups(skewed, ["key"], ["time", "id"], min_slice_rows=2)
    numbered_df = groups.numbered("position")
    assert len(get_final_plan(numbered_df)) < 100_000
    assert collect_tuples(numbered_df.filter("key = 0"), "position", "id") == [
        (n + 1, 3 * n) for n in range(10_000)
    ]


def test_join_summary_splits_skewed_partition(spark, skewed):
    summary_df = skewed.groupBy("key").agg(F.max("id").alias("last"))
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        assert "skew=true" not in get_final_plan(skewed.join(summary_df, "key", "left"))
        assert "skew=true" in get_final_plan(join_summary(skewed, summary_df, ["key"]))


def test_connected_components_handles_chain_and_star_across_arrow_batches(spark):
    nodes = random.Random(0).sample(range(-(10**12), 10**12), 1_502)
    chain = nodes[:1000]
    star = nodes[1000:1500]
    pair = nodes[1500:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], leaf) for leaf in star),
        pair,
        pair[::-1],
    ]
    rows = [{"left": left, "right": right} for left, right in edges]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        components_df = connected_components(
            create_literal_df(spark, rows, "left bigint, right bigint")
        )
    expected = [
        (node, min(group), len(group))
        for group in (chain, star, pair)
        for node in group
    ]
    assert collect_tuples(components_df, "node", "component", "size") == sorted(
        expected
    )


def test_one_edit_pairs_match_brute_force(spark):
    def is_one_edit_apart(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:pos] + b[pos + 1 :] == a for pos in range(len(b)))

    def generate_keys():
        short_keys = {
            "".join(rng.choices("aб😀", k=rng.randint(1, 5))) for _ in range(80)
        }
        long_keys = ["ab" * 32, "ab" * 32 + "a", "abc" * 70]
        edit_points = [
            (key, rng.randrange(len(key))) for key in long_keys for _ in range(8)
        ]
        typos = {
            s[:pos] + rng.choice(["", "x", "xx", s[pos] + "x"]) + s[pos + 1 :]
            for s, pos in edit_points
        }
        return short_keys | typos | set(long_keys)

    rng = random.Random(0)
    left_keys = generate_keys()
    right_keys = generate_keys()
    pairs_df = find_one_edit_pairs(
        create_literal_df(spark, [{"a": key} for key in left_keys], "a string"),
        create_literal_df(spark, [{"b": key} for key in right_keys], "b string"),
    )
    assert collect_tuples(pairs_df) == sorted(
        (a, b) for a in left_keys for b in right_keys if is_one_edit_apart(a, b)
    )


def test_large_nested_record_is_staged_without_truncation(spark):
    entries = [
        {"stock_id_1c": f"w{number}", "quantity": "1"} for number in range(100_000)
    ]
    record = {
        "line_id": 1,
        "product_id_1c": "p",
        "stocks": [*entries, {**entries[0], "quantity": "?"}],
    }
    staged_df = explode_staged_entries(
        validate_records(make_df(spark, STOCK_LINES, record), STOCK_FEED)
    )
    assert collect_tuples(staged_df.agg(F.sum("quantity"), F.max("entry_no"))) == [
        (100_000, 100_000)
    ]


def test_import_recovers_from_repeated_shuffle_output_loss(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(imports.import_stock_prices, spark, data_dir)
        disrupted_job_ids = set()
        while not wait([future], timeout=0.05).done:
            if (
                new_job_ids := set(status_tracker.getActiveJobsIds())
                - disrupted_job_ids
            ):
                # Unregister the shuffle outputs, as Spark does when an executor is lost.
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                disrupted_job_ids |= new_job_ids
    assert len(disrupted_job_ids) > 3
    stock_df = future.result().filter("kind = 'stock'").select(STOCK_ROWS.columns)
    assert_rows(stock_df, ReferenceShop(data_dir, inbox_batches(data_dir))[STOCK_ROWS])


def test_backlog_sync_uses_single_join_and_no_python_udfs(spark, data_root):
    plan = get_final_plan(syncs.snapshot_sync(spark, data_root / "sf0.001"))
    assert plan.count("Join") == 1
    assert "Python" not in plan and "Arrow" not in plan
    assert "PushedFilters: [In(delivery_id" in plan


@pytest.mark.parametrize("complete", [True, False])
def test_single_delivery_sync_uses_whole_stage_codegen(spark, data_root, complete):
    snapshot = Snapshot(spark, data_root / "sf0.001")
    (first_id, *_), validated_df = snapshot.accepted(WAREHOUSE_FEED)
    staged_df = validated_df.filter(col("delivery_id") == first_id)
    target_df = snapshot.read(WAREHOUSE_FEED.target)
    replay = sync_table(
        WAREHOUSE_FEED, target_df, staged_df, [Delivery(first_id, complete)]
    )
    plan = get_final_plan(replay.versions(of_all_rows=complete))
    plan_nodes = [
        line for line in plan.splitlines() if re.search("Project|Generate|Join", line)
    ]
    assert (
        plan_nodes
        and all(re.search(r"\*\(\d+\)", line) for line in plan_nodes)
        and "lambdafunction" not in plan
    )
    assert ("FullOuter" in plan) == complete


def test_scans_prune_large_text_columns(spark, data_root):
    data_dir = data_root / "sf0.001"
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert "description" not in get_final_plan(
            stock_log.product_stock_card(spark, data_dir)
        )
        assert "message" not in get_final_plan(
            runs.import_health_daily(spark, data_dir)
        )
        assert "traceback" not in get_final_plan(runs.import_outages(spark, data_dir))


@pytest.mark.parametrize(
    "query",
    [syncs.stock_price_sync, syncs.reset_impact_preview, records.stock_feed_delta],
)
def test_queries_avoid_forced_broadcasts_and_cartesian_products(
    spark, data_root, query
):
    with session_settings(spark, NO_BROADCAST_CONF):
        plan = get_final_plan(query(spark, data_root / "sf0.001"))
    assert "Broadcast" not in plan and "Cartesian" not in plan
