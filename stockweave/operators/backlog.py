"""Apply multiple deliveries to a table in a single pass.

Applying deliveries sequentially would shuffle and rewrite the table once per delivery. A row's
result depends only on that row and the values staged for its key, so deliveries are aggregated by
key, joined to the table once, and replayed independently for each row. The per-key collections
stay small because an accepted delivery contains each key at most once.
"""

from collections.abc import Callable, Iterable, Sequence, Sized
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    concat,
    create_map,
    element_at,
    explode,
    get,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    size,
    struct,
    try_element_at,
    when,
)

from stockweave.functions.conditions import is_distinct_from, case_when, where_computed
from stockweave.session import create_literal_df
from stockweave.tables import Table

# Builds an expression from a row's current state and the current delivery id.
RowRule = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Delivery:
    """An accepted delivery. If ``complete``, it is a full snapshot that deletes or zeroes missing rows."""

    id: int
    complete: bool


@dataclass(frozen=True)
class SyncStep:
    """A sync operation that sets the state of rows matching ``applies`` to ``result``.

    If ``result`` is omitted, matching rows are deleted. Each row whose state changes adds
    ``weight`` to the report's ``counter``.
    """

    name: str
    applies: RowRule
    result: RowRule = lambda row, delivery_id: lit(None)
    counter: str | None = None
    weight: int = 1
    only_if_complete: bool = False


def has_complete_delivery(deliveries: Iterable[Delivery]) -> bool:
    """Return whether any delivery is complete and can therefore change rows it doesn't contain."""
    return any(delivery.complete for delivery in deliveries)


def collect_by_delivery(
    df: DataFrame,
    deliveries: Sized,
    keys: Iterable[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Return one row per key, with ``output_col`` mapping delivery ids to their staged ``value``.

    ``df`` must come from the accepted ``deliveries``. Aggregation is skipped for a single delivery.
    """
    if len(deliveries) == 1:
        return df.select(*keys, create_map("delivery_id", value).alias(output_col))
    map_entries = collect_list(struct("delivery_id", value))
    return df.groupBy(*keys).agg(map_from_entries(map_entries).alias(output_col))


def get_staged_value(delivery_map: Column | str, delivery_id: Column | str) -> Column:
    """Return a delivery's value from a :func:`collect_by_delivery` column, or null if absent."""
    return try_element_at(delivery_map, delivery_id)


def explode_deliveries(df: DataFrame, delivery_ids: Sequence[int]) -> DataFrame:
    """Repeat every row for each ``delivery_id``."""
    return df.withColumn(
        "delivery_id", explode(lit(list(delivery_ids)).cast("array<bigint>"))
    )


@dataclass(frozen=True)
class Replay:
    """Applies the ``steps`` of each delivery to a table, in ascending order of delivery id.

    A row's state is a struct of its mutable columns, or null while the row doesn't exist. The
    state starts as ``initial``; the table's other columns are read from ``rows``. Only a complete
    delivery can change rows for which ``is_mentioned`` is false.
    """

    table: Table
    rows: DataFrame
    initial: Column
    steps: Sequence[SyncStep]
    deliveries: Sequence[Delivery]
    is_mentioned: Column | bool = True

    def final(self) -> DataFrame:
        """Return the table after the last delivery."""
        latest_df = self.histories.withColumn(
            "after", _get_latest_state(col("history"))
        )
        return where_computed(latest_df, isnotnull("after")).select(self._row("after"))

    def changes(self) -> DataFrame:
        """Return the change log, with one row per state change.

        Includes ``delivery_id``, ``step``, the step's ``counter`` and ``weight``, and the full
        ``before`` and ``after`` row images. An image is null if the row doesn't exist.
        """
        changed_df = self._entries().filter(col("step").isNotNull())
        return changed_df.select(self._change)

    def versions(self, of_all_rows: bool) -> DataFrame:
        """Return :meth:`changes` plus the initial states of stored rows, marked by a null ``step``.

        Unchanged rows are included only if ``of_all_rows`` is set. ``until`` is the id of the
        delivery that supersedes the ``after`` state, or null for the current version.
        """
        entries_df = self._entries(of_all_rows).filter(
            isnotnull("step") | isnotnull("after")
        )
        return entries_df.select(*self._change, "until")

    @cached_property
    def state_columns(self) -> list[str]:
        """The table's columns that the steps can change."""
        return self.rows.select(self.initial).schema[0].dataType.names

    @cached_property
    def histories(self) -> DataFrame:
        """All rows with a ``history`` array: the initial state, then one entry per state change."""
        return self._with_history(self.rows)

    def _with_history(self, df: DataFrame) -> DataFrame:
        state_fields = ",".join(
            f"{name}:{self.table.types[name]}" for name in self.state_columns
        )
        entry_type = (
            f"struct<delivery_id:bigint,step:string,after:struct<{state_fields}>>"
        )
        initial_history = array(
            struct(lit(None), lit(None), self.initial).cast(entry_type)
        )
        if len(self.deliveries) == 1:
            return self._projected(df, initial_history, entry_type)
        return self._folded(df, initial_history, entry_type)

    def _projected(
        self, df: DataFrame, initial_history: Column, entry_type: str
    ) -> DataFrame:
        """Apply a single delivery with one projection per step, so Spark can use code generation."""
        (delivery,) = self.deliveries
        delivery_id = lit(delivery.id).cast("bigint")
        state, history = self.initial, [initial_history]
        for step in self.steps:
            if delivery.complete or not step.only_if_complete:
                result = when(
                    step.applies(state, delivery_id), step.result(state, delivery_id)
                )
                df = df.withColumn(step.name, result.otherwise(state))
                after = col(step.name)
                entry = struct(delivery_id, lit(step.name), after).cast(entry_type)
                history.append(
                    when(is_distinct_from(state, after), array(entry)).otherwise(
                        array()
                    )
                )
                state = after
        return df.withColumn("history", concat(*history))

    def _folded(
        self, df: DataFrame, initial_history: Column, entry_type: str
    ) -> DataFrame:
        """Fold over multiple deliveries; unrolling would generate a method too large for the JVM to optimise."""
        scheduled_steps = [
            struct(lit(delivery.id).cast("bigint"), lit(step_index))
            for delivery in self.deliveries
            for step_index, step in enumerate(self.steps)
            if delivery.complete or not step.only_if_complete
        ]

        def apply_step(history: Column, scheduled: Column) -> Column:
            state, branches = _get_latest_state(history), []
            for step_index, step in enumerate(self.steps):
                after = step.result(state, scheduled.delivery_id)
                entry = struct(scheduled.delivery_id, lit(step.name), after).cast(
                    entry_type
                )
                should_apply = (scheduled.step == step_index) & step.applies(
                    state, scheduled.delivery_id
                )
                branches.append(
                    (
                        array_append(history, entry),
                        should_apply & is_distinct_from(state, after),
                    )
                )
            return case_when(branches).otherwise(history)

        schedule = array(*scheduled_steps).cast(
            "array<struct<delivery_id:bigint,step:int>>"
        )
        return df.withColumn(
            "history", aggregate(schedule, initial_history, apply_step)
        )

    def _entries(self, of_all_rows: bool = False) -> DataFrame:
        """Explode the history of changed rows (or all rows), adding the previous state and next delivery id."""
        df = self.rows
        history = col("history")
        position = col("position")
        if not of_all_rows and not has_complete_delivery(self.deliveries):
            # The filter also lets Spark convert outer joins to inner joins, which can broadcast a delivery.
            df = df.filter(lit(self.is_mentioned))
        selected_history = when(size(history) > (0 if of_all_rows else 1), history)
        entries_df = self._with_history(df).select(
            "*", posexplode(selected_history).alias("position", "entry")
        )
        return entries_df.select(
            "*",
            "entry.*",
            get("history", position - 1).after.alias("before"),
            get("history", position + 1).delivery_id.alias("until"),
        )

    @cached_property
    def _change(self) -> list[Column]:
        def get_step_attribute(attribute: str) -> Column:
            branches = (
                (getattr(step, attribute), col("step") == step.name)
                for step in self.steps
            )
            return case_when(branches).alias(attribute)

        def build_row_image(state_col: str) -> Column:
            return when(isnotnull(state_col), struct(self._row(state_col))).alias(
                state_col
            )

        counter_cols = map(get_step_attribute, ("counter", "weight"))
        row_images = map(build_row_image, ("before", "after"))
        return [col("delivery_id"), col("step"), *counter_cols, *row_images]

    def _row(self, state_col: str) -> list[str]:
        return [
            f"{state_col}.{c}" if c in self.state_columns else c
            for c in self.table.columns
        ]


def get_state_before(history: Column, delivery_id: Column) -> Column:
    """Return the state in a row's ``history`` immediately before the given delivery."""
    return _get_latest_state(
        F.filter(history, lambda e: e.step.isNull() | (e.delivery_id < delivery_id))
    )


def counters(
    spark: SparkSession,
    change_dfs: Iterable[DataFrame],
    counter_names: Sequence[str],
    delivery_ids: Sequence[int],
) -> DataFrame:
    """Aggregate replay changes into report counters per delivery, defaulting to zero."""
    increment_dfs = [df.select("delivery_id", "counter", "weight") for df in change_dfs]
    placeholder_rows = [{"delivery_id": delivery_id} for delivery_id in delivery_ids]
    increment_dfs.append(
        create_literal_df(
            spark, placeholder_rows, "delivery_id bigint, counter string, weight int"
        )
    )
    totals = (
        F.sum(when(col("counter") == name, col("weight")).otherwise(0)).alias(name)
        for name in counter_names
    )
    return reduce(DataFrame.union, increment_dfs).groupBy("delivery_id").agg(*totals)


def _get_latest_state(history: Column) -> Column:
    return element_at(history, -1).after
