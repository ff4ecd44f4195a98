"""SparkSession configuration and execution helpers."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, suppress
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description after every query stage.
    "spark.sql.ui.explainMode": "simple",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every Column doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single import run compiles more classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Omit the stage id from class names so identical stages in other plans aren't recompiled.
    "spark.sql.codegen.useIdInClassName": "false",
}
# For potentially large rows. A Python worker holds several copies of a batch and retains that memory.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20
# Maps (session, config key) to the original value followed by the active overrides.
_OVERRIDES: dict[tuple[SparkSession, str], list[str | None]] = {}
_OVERRIDES_LOCK = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended defaults, overridden by ``settings``."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("stockweave")
        .config(map=merged_settings)
        .getOrCreate()
    )


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within a ``with`` block and restore the original values on exit.

    Blocks may overlap across threads; the original value is restored when the last one exits.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_setting(spark, key, value))
        yield


@contextmanager
def _override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    with _OVERRIDES_LOCK:
        values = _OVERRIDES.get((spark, key)) or [spark.conf.get(key, None)]
        spark.conf.set(key, value)
        _OVERRIDES[spark, key] = [*values, value]
    try:
        yield
    finally:
        with _OVERRIDES_LOCK:
            values = _OVERRIDES.pop((spark, key))
            del values[~values[::-1].index(value)]
            if len(values) > 1:
                _OVERRIDES[spark, key] = values
            if values[-1] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, values[-1])


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` plus overrides, for work that outlives a ``with`` block."""
    new_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if new_session.conf.get(key, None) != value:
            # A builder may leave cluster-level configs in a session, and these can't be set at runtime.
            with suppress(AnalysisException):
                new_session.conf.set(key, value)
    return new_session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All actions run to completion even if one fails; the first failure is then raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for the plan, based on file sizes, without triggering a job."""
    return int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(scan_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan only if it is small enough to leave at least half the cores idle.

    Use this before expensive per-row work. Hash partitioning on a unique column avoids a sort.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(scan_df) <= _MIN_SPLIT_BYTES * (parallelism // 2)
    return scan_df.repartition(parallelism, *partition_cols) if is_small else scan_df


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from dicts, embedded in the plan so that it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )
