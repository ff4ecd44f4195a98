"""Merge successive snapshots into a keyed table with upserts and optional deletes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from stockweave.functions.conditions import is_distinct_from
from stockweave.functions.text import fold_id
from stockweave.operators.backlog import (
    Delivery,
    Replay,
    RowRule,
    SyncStep,
    has_complete_delivery,
    collect_by_delivery,
    get_staged_value,
)
from stockweave.tables import Table

UPDATE = "update"
INSERT = "insert"
DELETE = "delete"


def keyed_sync(
    table: Table,
    target_df: DataFrame,
    staged_df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    deliveries: Sequence[Delivery],
) -> Replay:
    """Merge ``staged_df``, which must include ``delivery_id``, into a table keyed by ``id_cols``.

    Rows are matched on normalized ids. A matched row has its ``value_cols`` updated and keeps its
    original ids and other columns; an unmatched staged row is inserted with the other columns
    null. A complete delivery deletes the rows it doesn't stage. Each side is shuffled once.
    """
    join_keys = {f"folded_{name}": fold_id(name) for name in id_cols}
    updates_df = collect_by_delivery(
        staged_df.withColumns(join_keys),
        deliveries,
        join_keys,
        struct(*id_cols, *value_cols),
        "staged",
    )
    # An externally loaded table may have several rows with the same normalized key. All of them
    # are synced, but a key that reappears after deletion must be inserted only once.
    duplicate_rank = lit(1)
    if has_complete_delivery(deliveries[:-1]):
        duplicate_rank = row_number().over(
            Window.partitionBy(*join_keys).orderBy(*id_cols)
        )
    current_df = target_df.withColumns(join_keys).select(
        *join_keys,
        struct(*table.columns).alias("stored"),
        duplicate_rank.alias("spelling"),
    )

    def is_staged(delivery_id: Column) -> Column:
        return get_staged_value("staged", delivery_id).isNotNull()

    def is_matched(row: Column, delivery_id: Column) -> Column:
        return row.isNotNull() & is_staged(delivery_id)

    def is_new(row: Column, delivery_id: Column) -> Column:
        return (
            row.isNull() & is_staged(delivery_id) & (coalesce("spelling", lit(1)) == 1)
        )

    def is_missing_from_source(_: Column, delivery_id: Column) -> Column:
        return ~is_staged(delivery_id)

    def build_upsert_rule(columns: Sequence[str]) -> RowRule:
        def upsert_row(row: Column, delivery_id: Column) -> Column:
            staged_row = get_staged_value("staged", delivery_id)
            return struct(
                *(
                    (staged_row if c in columns else row)[c].alias(c)
                    for c in table.columns
                )
            )

        return upsert_row

    steps = (
        SyncStep(
            UPDATE, is_matched, build_upsert_rule(value_cols), counter="db_updated"
        ),
        SyncStep(
            INSERT,
            is_new,
            build_upsert_rule([*id_cols, *value_cols]),
            counter="db_inserted",
        ),
        SyncStep(
            DELETE, is_missing_from_source, counter="db_deleted", only_if_complete=True
        ),
    )
    joined_df = current_df.join(updates_df, list(join_keys), "full")
    return Replay(
        table,
        joined_df,
        col("stored"),
        steps,
        deliveries,
        is_mentioned=isnotnull("staged"),
    )


def diff_table(table: Table, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the net changes between two snapshots of a keyed table, without normalizing keys.

    Each row has a ``change_type``, the new values (or the old values for a delete), and the list
    of ``changed_columns`` for an update.
    """
    before, after = col("before"), col("after")

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(*table.key, struct(*table.values).alias(name))

    change_type = (
        when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    )
    changed_cols = array(
        *(when(is_distinct_from(before[c], after[c]), c) for c in table.values)
    )
    return (
        pack_values(old_df, "before")
        .join(pack_values(new_df, "after"), list(table.key), "full")
        .filter(is_distinct_from(before, after))
        .select(
            change_type.alias("change_type"),
            *table.key,
            *(coalesce(after, before)[name].alias(name) for name in table.values),
            when(change_type == UPDATE, array_compact(changed_cols)).alias(
                "changed_columns"
            ),
        )
    )
