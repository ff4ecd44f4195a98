"""Migrate shops' JSON report histories into a store's report archive."""

from pyspark.sql.functions import (
    coalesce,
    input_file_name,
    lit,
    regexp_extract,
    struct,
    to_json,
    xxhash64,
)

from stockweave.sources.report_files import read_reports
from stockweave.sources.scratch import materialize, temporary_folder
from stockweave.sources.store import TableStore
from stockweave.tables import REPORT_ARCHIVE

_SITE_FOLDER_PATTERN = r"/(?:site_id=)?(-?[0-9]+)/[^/]+\z"


def migrate_histories(store: TableStore, source_dir: str) -> None:
    """Append the reports under ``source_dir`` to the archive, accepting current or legacy field names.

    A missing ``site_id`` is inferred from the parent folder name, as in ``17/report.json`` or
    ``site_id=17/report.json``, and defaults to 0. A missing ``report_id`` is set to a negative content
    hash, so duplicates share an id and reruns are idempotent. No retention window is applied.
    Missing, empty and corrupt files yield no reports.
    """
    reports = REPORT_ARCHIVE.conform(read_reports(store.spark, source_dir))
    site_id = regexp_extract(input_file_name(), _SITE_FOLDER_PATTERN, 1).try_cast(
        "bigint"
    )
    # Hash the JSON: hashing columns directly skips nulls, so one value in different counters would collide.
    report_id = xxhash64(to_json(struct(*REPORT_ARCHIVE.columns))).bitwiseOR(
        lit(-(2**63))
    )
    with_site_id = reports.withColumn("site_id", coalesce("site_id", site_id, lit(0)))
    with temporary_folder(store.spark, "migration") as scratch_dir:
        staged = materialize(
            with_site_id.withColumn("report_id", coalesce("report_id", report_id)),
            scratch_dir,
        )
        new_reports = staged.join(
            store.read_or_empty(REPORT_ARCHIVE), "report_id", "left_anti"
        )
        store.publish(
            append={REPORT_ARCHIVE.name: store.write(REPORT_ARCHIVE, new_reports)}
        )
