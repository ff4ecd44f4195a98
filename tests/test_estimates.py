"""Tests that sketches stay within their error bounds and models outperform baselines on held-out weeks."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime, time, timedelta
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stockweave.analytics import stock_models
from stockweave.analytics.run_history import suspicious_runs
from stockweave.queries import records, runs, stock_log
from stockweave.queries.snapshot import Snapshot
from stockweave.queries.sql import prepend_shared_ctes
from stockweave.tables import REPORT_ARCHIVE, STOCK_LOG
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    collect_dicts,
    make_df,
    run_sql,
    collect_tuples,
)

CUTOFF = date(2025, 1, 4)
DAILY_OUTFLOW_SQL = """
    SELECT stock_id, logged_at::DATE AS log_date, sum(greatest(-diff_count, 0)) AS outflow
    FROM (SELECT DISTINCT * FROM shop_product_stocks_log)
    WHERE stock_id IS NOT NULL AND logged_at IS NOT NULL
    GROUP BY ALL
"""


def run_reference_sql(data_dir, sql):
    return run_sql(str(data_dir), prepend_shared_ctes(sql)).to_pylist()


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_distinct_counts(spark, data_dir):
    keys = run_reference_sql(
        data_dir,
        """SELECT delivery_id, product_key, warehouse_key FROM checked_records
           WHERE feed = 'warehouses' AND product_id_1c <> '' AND stock_id_1c <> ''""",
    )
    keys = [tuple(row.values()) for row in keys]
    estimates = collect_tuples(records.feed_key_counts_approx(spark, data_dir))
    assert [row[0] for row in estimates] == sorted({key[0] for key in keys})
    for delivery_id, record_count, *approx_counts in estimates:
        pairs = [key[1:] for key in keys if key[0] == delivery_id]
        cumulative_pairs = {key[1:] for key in keys if key[0] <= delivery_id}
        exact_counts = [
            len({pair[0] for pair in pairs}),
            len(set(pairs)),
            len(cumulative_pairs),
        ]
        assert record_count == len(pairs)
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=3)


def test_price_quantiles(spark, data_dir):
    groups = run_reference_sql(
        data_dir,
        """SELECT delivery_id, warehouse_key, list(price ORDER BY price) AS prices
           FROM checked_records WHERE feed = 'warehouses' AND price IS NOT NULL GROUP BY ALL""",
    )
    groups = {
        (row["delivery_id"], row["warehouse_key"]): row["prices"] for row in groups
    }
    estimates = collect_tuples(records.price_quantiles_approx(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(groups)
    for delivery_id, warehouse_key, count, *quantiles in estimates:
        prices = groups[delivery_id, warehouse_key]
        tolerance = 0.01 * count + 1
        assert count == len(prices) and quantiles == sorted(quantiles)
        for probability, price in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_busiest_products(spark, data_dir):
    exact_counts = run_reference_sql(
        data_dir,
        """SELECT stock_id, product_id, count(*) AS n,
                  (sum(count(*)) OVER (PARTITION BY stock_id))::BIGINT AS total
           FROM shop_product_stocks_log WHERE stock_id IS NOT NULL AND product_id IS NOT NULL
           GROUP BY stock_id, product_id""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_tuples(stock_log.busiest_products_approx(spark, data_dir))
    }
    for stock_id, product_id, row_count, total in (
        row.values() for row in exact_counts
    ):
        if estimate := estimates.pop((stock_id, product_id), None):
            assert row_count >= 0.005 * total
            assert estimate == (total, pytest.approx(row_count, abs=0.005 * total))
        else:
            assert row_count < 0.01 * total
    assert not estimates


def test_forecast_covers_all_dates_for_known_warehouses(spark, data_dir):
    forecast_df = stock_log.stock_outflow_forecast(spark, data_dir)
    expected_sql = f"""
        SELECT stock_id, log_date, coalesce(outflow, 0) AS actual
        FROM (SELECT stock_id, DATE '{CUTOFF}' + unnest(range(28))::INTEGER AS log_date
              FROM (SELECT DISTINCT stock_id FROM ({DAILY_OUTFLOW_SQL}) WHERE log_date < '{CUTOFF}'))
        LEFT JOIN ({DAILY_OUTFLOW_SQL}) USING (stock_id, log_date)"""
    assert_matches_sql(forecast_df.drop("forecast"), data_dir, expected_sql)
    assert all(
        0 <= value < float("inf")
        for (value,) in collect_tuples(forecast_df, "forecast")
    )


def test_forecast_outperforms_trailing_mean_baseline(spark, data_root):
    data_dir = data_root / "sf0.1"
    trailing_means = run_reference_sql(
        data_dir,
        f"""SELECT stock_id, sum(outflow) / 28 AS mean FROM ({DAILY_OUTFLOW_SQL})
            WHERE DATE '{CUTOFF}' - log_date BETWEEN 1 AND 28 GROUP BY stock_id""",
    )
    mean_by_warehouse = {row["stock_id"]: row["mean"] for row in trailing_means}
    rows = collect_tuples(
        stock_log.stock_outflow_forecast(spark, data_dir),
        "stock_id",
        "actual",
        "forecast",
    )
    forecast_error = sum(abs(float(actual) - forecast) for _, actual, forecast in rows)
    baseline_error = sum(
        abs(float(actual) - mean_by_warehouse.get(stock_id, 0))
        for stock_id, actual, _ in rows
    )
    assert forecast_error < 0.8 * baseline_error


def test_forecast_is_robust_to_outlier_timestamp(spark, data_root):
    log_df = Snapshot(spark, data_root / "sf0.01").read(STOCK_LOG)
    outlier = {
        "log_id": -1,
        "stock_id": 1,
        "diff_count": Decimal(-1),
        "logged_at": datetime(1, 1, 1),
    }
    baseline_total, total_with_outlier = (
        stock_models.outflow_forecast(df, CUTOFF).agg(F.sum("forecast")).first()[0]
        for df in (log_df, log_df.union(make_df(spark, STOCK_LOG, outlier)))
    )
    assert total_with_outlier == pytest.approx(baseline_total, rel=0.01)


@pytest.mark.parametrize("days", [7, 27, 28, 400])
def test_constant_outflow_forecast_is_independent_of_history_length(spark, days):
    cutoff_noon = datetime.combine(CUTOFF, time(12))
    sales = [
        {
            "log_id": day,
            "stock_id": 1,
            "diff_count": Decimal(-10),
            "logged_at": cutoff_noon - timedelta(day),
        }
        for day in range(1, days + 1)
    ]
    forecast_df = stock_models.outflow_forecast(
        make_df(spark, STOCK_LOG, *sales), CUTOFF
    )
    assert forecast_df.agg(F.sum("forecast")).first()[0] == pytest.approx(280, rel=1e-3)


def test_risk_model_scores_all_in_stock_sku_warehouse_pairs(spark, data_dir):
    risk_df = stock_log.stockout_risk_model(spark, data_dir)
    in_stock_sql = f"""
        SELECT sku_id, stock_id,
               last(after_count ORDER BY logged_at, log_id) FILTER (logged_at < '{CUTOFF}') AS quantity,
               bool_or(after_count <= 0 AND logged_at::DATE - DATE '{CUTOFF}' BETWEEN 0 AND 27) AS ran_out
        FROM level_entries GROUP BY sku_id, stock_id HAVING quantity > 0"""
    assert_matches_sql(
        risk_df.drop("risk"), data_dir, prepend_shared_ctes(in_stock_sql)
    )
    assert all(0 <= risk <= 1 for (risk,) in collect_tuples(risk_df, "risk"))


def test_risk_model_auc_exceeds_quantity_baseline(spark, data_root):
    risk_pdf = pd.DataFrame(
        collect_dicts(stock_log.stockout_risk_model(spark, data_root / "sf0.1"))
    )
    baseline_auc = area_under_curve(-risk_pdf.quantity.astype(float), risk_pdf.ran_out)
    assert area_under_curve(risk_pdf.risk, risk_pdf.ran_out) > baseline_auc + 0.01


@pytest.mark.parametrize(
    "model, outcome",
    [
        (stock_models.outflow_forecast, "actual"),
        (stock_models.stockout_risk, "ran_out"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(spark, data_root, model, outcome):
    log_df = Snapshot(spark, data_root / "sf0.01").read(STOCK_LOG)
    expected_df = model(log_df.where(col("logged_at").cast("date") < CUTOFF), CUTOFF)
    assert_rows(
        model(log_df, CUTOFF).drop(outcome), collect_dicts(expected_df.drop(outcome))
    )


def run(report_id, record_count, deleted_count, site_id=1):
    counts = {"products_parsed": record_count, "metrics": {"db_deleted": deleted_count}}
    return {
        "report_id": report_id,
        "site_id": site_id,
        "file_name": "f",
        "status": "success",
        **counts,
    }


def test_flags_anomalous_runs_among_full_and_partial_exports(spark):
    baseline_runs = [
        run(n, 10_000 + n, 50 + n) if n % 3 else run(n, 1_000 + 40 * n, 0)
        for n in range(60)
    ]
    volume_spike = run(100, 30_000, 60)
    mass_deletion = run(101, 10_000, 9_000)
    new_site_run = run(102, 9_000, 70, 2)
    reports_df = make_df(
        spark,
        REPORT_ARCHIVE,
        *baseline_runs,
        volume_spike,
        *[mass_deletion] * 30,
        new_site_run,
    )
    assert collect_tuples(suspicious_runs(reports_df), "report_id", "signal") == [
        (100, "records"),
        (101, "deletions"),
    ]


def test_flags_first_mass_deletion_empty_export_and_new_site_mass_deletion(spark):
    baseline_runs = [run(n, 10_000 + n, 0) for n in range(60)]
    candidate_runs = (
        run(100, 10_000, 9_000),
        run(101, 0, None),
        run(102, 5, 9_000, site_id=2),
        run(103, 10_000, 3),
    )
    flagged = collect_tuples(
        suspicious_runs(
            make_df(spark, REPORT_ARCHIVE, *baseline_runs, *candidate_runs)
        ),
        "report_id",
        "signal",
    )
    assert flagged == [
        (100, "deletions"),
        (101, "records"),
        (102, "deletions"),
        (102, "records"),
    ]


def test_anomaly_rate_is_low_for_archived_runs(spark, data_root):
    data_dir = data_root / "sf0.1"
    flagged_df = (
        runs.suspicious_import_detection(spark, data_dir).select("report_id").distinct()
    )
    assert (
        0
        < flagged_df.count()
        < 0.05 * Snapshot(spark, data_dir).read(REPORT_ARCHIVE).count()
    )
