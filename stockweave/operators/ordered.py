"""Compute running totals and lagged values over skewed groups.

A window function processes each group in a single task, and one best-selling product or one full
export can be a third of a table. Large groups are therefore range-partitioned into slices. Each
slice is processed independently, then combined with a one-row aggregate of the preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    get,
    greatest,
    lag,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from stockweave.functions.conditions import prevent_inlining, where_computed
from stockweave.session import get_shuffle_partitions

# Minimum target slice size, regardless of parallelism.
MIN_SLICE_ROWS = 20_000
# Limits the number of slice boundaries and slice aggregates, which are broadcast.
MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 20


class OrderedGroups:
    """Window operations on deduplicated rows, partitioned by ``group_cols`` and sorted by ``order_cols``.

    Group and order columns must be non-null and together identify a row, so rows that match on
    them are duplicates. Pass ``copies=False`` to skip deduplication if the input is known to be
    unique. The input is shuffled once but read several times, so it should be cheap to compute.
    """

    def __init__(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        copies: bool = True,
        min_slice_rows: int | None = None,
    ):
        self._rows = df
        self._group = list(group_cols)
        self._order = list(order_cols)
        self._copies = copies
        self._cuts, self._most_cuts = self._choose_cuts(
            min_slice_rows or MIN_SLICE_ROWS
        )
        # Window partition columns.
        self._scope = self._group if self._cuts is None else [*group_cols, "slice"]

    def preceding(
        self,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add named sums and maxima over the preceding rows in each group; null if there are none.

        To get the previous row, take the maximum of a struct that starts with the order columns.
        """
        return self._measured(sums or {}, maxima or {}).drop("slice")

    def numbered(self, name: str, start: int = 1) -> DataFrame:
        """Number each group's rows in order."""
        counted_df = self.preceding(sums={name: lit(1)})
        return counted_df.withColumn(name, coalesce(name, lit(0)) + start)

    def runs(self, condition: Column, *detail_cols: str) -> DataFrame:
        """Return one row per maximal run of consecutive rows matching ``condition`` (gaps and islands).

        Includes the group, the run's ``length``, its ``first`` row, and the row that ends it as
        ``closer`` (null while the run is open). Both are structs of the order and detail columns.
        """
        row = struct(*self._order, *detail_cols)
        return (
            self._measured({"run": (~condition).cast("int")}, {})
            .withColumn(
                "may_close", lag(condition, default=True).over(self._in_scope())
            )
            .filter(condition | col("may_close"))
            .groupBy(*self._group, coalesce("run", lit(0)).alias("run"))
            .agg(
                count_if(condition).alias("length"),
                F.min(when(condition, row)).alias("first"),
                F.min(when(~condition, row)).alias("closer"),
            )
            .filter(col("length") > 0)
            .drop("run")
        )

    def _measured(
        self, sums: Mapping[str, Column], maxima: Mapping[str, Column]
    ) -> DataFrame:
        measures = [
            (name, value, F.sum, _null_safe_add) for name, value in sums.items()
        ]
        measures += [(name, value, F.max, greatest) for name, value in maxima.items()]
        df = self._rows if self._cuts is None else self._sliced()
        row_window = _preceding_rows_window(self._scope, self._order)
        partial_df = self._without_copies(df).withColumns(
            {
                name: aggregate(value).over(row_window)
                for name, value, aggregate, _ in measures
            }
        )
        if self._cuts is None:
            return partial_df

        large_groups_df = self._sliced(only_cut=True)
        if self._copies and sums:
            large_groups_df = large_groups_df.distinct()
        slice_window = _preceding_rows_window(self._group, ["slice"])
        prefix_aggs_df = (
            large_groups_df.groupBy(self._scope)
            .agg(
                *(
                    aggregate(value).alias(name)
                    for name, value, aggregate, _ in measures
                )
            )
            .select(
                *self._scope,
                *(
                    agg(n).over(slice_window).alias(f"carried_{n}")
                    for n, _, agg, _ in measures
                ),
            )
        )
        return partial_df.join(broadcast(prefix_aggs_df), self._scope, "left").select(
            *self._rows.columns,
            "slice",
            *(
                merge(col(n), col(f"carried_{n}")).alias(n)
                for n, _, _, merge in measures
            ),
        )

    def _in_scope(self) -> WindowSpec:
        return Window.partitionBy(self._scope).orderBy(self._order)

    def _without_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate adjacent rows, reusing the sort required by the window aggregates."""
        if not self._copies:
            return df
        sort_key = struct(*self._order)
        is_duplicate = lag(sort_key).over(self._in_scope()).eqNullSafe(sort_key)
        return (
            df.withColumn("is_copy", is_duplicate).filter("NOT is_copy").drop("is_copy")
        )

    def _choose_cuts(self, min_slice_rows: int) -> tuple[DataFrame | None, int]:
        """Return the slice boundaries of each large group and the maximum boundary count per group.

        Like Spark's range partitioner, this samples a fixed number of rows per slice. Sampling
        only affects load balancing: any boundaries give the same result. They are collected and
        embedded in the plan so that retried tasks see the same boundaries.
        """
        spark = self._rows.sparkSession
        row_count = self._rows.count()
        num_slices = min(
            row_count // min_slice_rows, 4 * get_shuffle_partitions(spark), MAX_SLICES
        )
        if num_slices < 2:
            return None, 0
        fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count)
        stride = max(1, round(row_count * fraction / num_slices))
        value_cols = (
            self._rows.drop(*self._group, *self._order).columns if self._copies else []
        )
        position = row_number().over(
            Window.partitionBy(self._group).orderBy(self._order)
        )
        boundary = when(
            col("position") % stride == 0, struct(*self._order, *value_cols)
        )
        boundaries_df = (
            self._rows.select(*self._group, *self._order, *value_cols)
            .sample(fraction, seed=0)
            .withColumn("position", position)
            .groupBy(self._group)
            .agg(sort_array(collect_set(boundary)).alias("cut_rows"))
            .filter(size("cut_rows") > 0)
        )
        arrow_table = boundaries_df.toArrow()
        if not arrow_table.num_rows:
            return None, 0
        return spark.createDataFrame(arrow_table, boundaries_df.schema), max(
            map(len, arrow_table["cut_rows"])
        )

    def _sliced(self, only_cut: bool = False) -> DataFrame:
        """Add ``slice``, the number of boundaries before the row, by binary search; -1 in unsplit groups."""
        sort_key = struct(*self._order)
        boundary_keys = transform(
            "cut_rows", lambda row: struct([row[c].alias(c) for c in self._order])
        )
        boundaries_df = self._cuts.select(*self._group, boundary_keys.alias("cuts"))
        df = self._rows.join(
            broadcast(boundaries_df), self._group, "inner" if only_cut else "left"
        )
        slice_index = when(col("cuts").isNull(), -1).otherwise(0)
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate_index = slice_index + (1 << bit)
            is_after_boundary = get("cuts", candidate_index - 1) < sort_key
            df = df.withColumn(
                "slice",
                prevent_inlining(
                    when(is_after_boundary, candidate_index).otherwise(slice_index)
                ),
            )
            slice_index = col("slice")
        if not self._copies:
            return df.drop("cuts")
        # Duplicates can't be split across slices, but a row with enough of them to fill a slice is
        # always a boundary. Keep one row per boundary so its duplicates never reach the shuffle.
        interior_rows_df = where_computed(
            df, ~get("cuts", col("slice")).eqNullSafe(sort_key)
        )
        boundary_rows_df = self._cuts.select(
            *self._group, posexplode("cut_rows").alias("slice", "row")
        )
        return interior_rows_df.drop("cuts").unionByName(
            boundary_rows_df.select(*self._group, "slice", "row.*")
        )


def _preceding_rows_window(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(partition_cols)
        .orderBy(order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
