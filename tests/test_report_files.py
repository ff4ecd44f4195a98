"""Tests for JSON report files. Any corrupt reports are synthetic."""

import json

from stockweave import cli
from stockweave.queries.runs import row_error_patterns
from stockweave.queries.snapshot import Snapshot
from stockweave.tables import REPORT_ARCHIVE
from tests.helpers import load, collect_tuples


def test_report_migration_is_idempotent_and_preserves_site_ids_and_duplicates(
    spark, store, tmp_path
):
    legacy_report = {
        "file": "prod_dop.xml",
        "status": "success",
        "row_errors": [{"line": 7, "message": "bad"}],
    }
    insert_report, delete_report = (
        legacy_report | {"metrics": {name: 2}} for name in ("db_inserted", "db_deleted")
    )
    for site, reports in (
        ("17", [insert_report, insert_report, delete_report]),
        ("site_id=-4", [insert_report]),
    ):
        (tmp_path / "old" / site).mkdir(parents=True)
        (tmp_path / "old" / site / "report.json").write_text(json.dumps(reports))
    for source in ("absent", "old", "old"):
        assert (
            cli.main(
                ["migrate-reports", "--tables", store.root, str(tmp_path / source)]
            )
            == 0
        )
    counts_df = (
        Snapshot(spark, store.root)
        .read(REPORT_ARCHIVE)
        .groupBy("report_id", "site_id")
        .count()
    )
    assert collect_tuples(counts_df, "site_id", "count") == [(-4, 1), (17, 1), (17, 2)]
    assert counts_df.select("report_id").distinct().count() == 3
    assert row_error_patterns(spark, store.root).count() == 1
