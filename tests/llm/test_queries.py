"""Test that queries match their reference SQL and return the same results under repeated executor failures."""

from concurrent.futures import ThreadPoolExecutor, wait

import duckdb
import pytest

from stockweave.llm import queries, query_sql
from tests.helpers import assert_rows, collect_dicts


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(
            queries.embedding_duplicates,
            query_sql.EMBEDDING_DUPLICATES_SQL,
            id="embeddings",
        ),
        pytest.param(
            queries.near_duplicates, query_sql.NEAR_DUPLICATES_SQL, id="documents"
        ),
        pytest.param(
            queries.benchmark_contamination,
            query_sql.BENCHMARK_CONTAMINATION_SQL,
            id="benchmark",
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(sql).to_arrow_table()
    result_df = query(spark, sample_dir)
    assert result_df.columns == expected.column_names
    assert_rows(result_df, expected.to_pylist())


@pytest.mark.parametrize(
    "query",
    [queries.language_model_scores, queries.near_duplicates, queries.repeated_passages],
)
def test_repeated_shuffle_output_loss_does_not_change_results(spark, sample_dir, query):
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    with ThreadPoolExecutor() as pool:
        future, disrupted_job_ids = (
            pool.submit(lambda: collect_dicts(query(spark, sample_dir))),
            set(),
        )
        while not wait([future], timeout=0.05).done:
            if (
                new_job_ids := set(status_tracker.getActiveJobsIds())
                - disrupted_job_ids
            ):
                # Unregister the executor's shuffle output, as Spark does on executor loss.
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                disrupted_job_ids |= new_job_ids
    assert len(disrupted_job_ids) > 3
    assert_rows(query(spark, sample_dir), future.result())
