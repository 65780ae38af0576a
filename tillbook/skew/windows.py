"""Skew-tolerant ordered window functions that never process a whole hot key in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    last,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from tillbook.skew.slices import SLICE_COLUMN, SlicePlan, plan_slices


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column],
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a per-key cumulative sum, including the current row, for each entry in ``totals``.

    ``totals`` maps output column names to non-null expressions. ``order`` must be unique within
    each key. With no keys, the totals run over the whole table.
    If ``df`` is expensive to compute, pass a cheaper ``like`` to use for hot key detection.
    """
    slice_plan = plan_slices(df if like is None else like, keys, order)
    if slice_plan is None:
        return _add_cumulative_sums(df, keys, order, totals)

    offsets_df = _compute_slice_offsets(df, slice_plan, totals)
    join_condition = struct(*keys, SLICE_COLUMN) == col("_group")
    return (
        _add_cumulative_sums(slice_plan.label(df), [*keys, SLICE_COLUMN], order, totals)
        .join(broadcast(offsets_df), join_condition, "left")
        .withColumns(
            {name: col(name) + coalesce(f"_carried.{name}", lit(0)) for name in totals}
        )
        .drop(SLICE_COLUMN, "_group", "_carried")
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a consecutive bigint row number within each key, starting at 1."""
    return running_totals(df, keys, order, {output_col: lit(1)}, like)


def earlier_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column_map: Mapping[str, str],
) -> DataFrame:
    """Add each source column's last non-null value from the key's preceding rows.

    ``column_map`` maps output column names to source column names.
    """

    def add_previous_values(
        input_df: DataFrame, partition_cols: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        last_values = {
            name: last(column, True).over(preceding_window)
            for name, column in column_map.items()
        }
        return input_df.withColumns(last_values)

    slice_plan = plan_slices(df, keys, order)
    if slice_plan is None:
        return add_previous_values(df, keys, order)

    sort_key = struct(*order)
    slice_key = struct(*keys, SLICE_COLUMN)
    last_values = (
        max_by(c, when(isnotnull(c), sort_key)).alias(c) for c in column_map.values()
    )
    carryover_df = add_previous_values(
        slice_plan.label(slice_plan.hot(df))
        .groupBy(*keys, SLICE_COLUMN)
        .agg(*last_values),
        keys,
        [SLICE_COLUMN],
    )
    carryover_df = carryover_df.select(
        slice_key.alias("_group"), struct(*column_map).alias("_carried")
    )
    return (
        add_previous_values(slice_plan.label(df), [*keys, SLICE_COLUMN], order)
        .join(broadcast(carryover_df), slice_key == col("_group"), "left")
        .withColumns({name: coalesce(name, f"_carried.{name}") for name in column_map})
        .drop(SLICE_COLUMN, "_group", "_carried")
    )


def first_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a one-based ``position`` column.

    Spark applies a small window limit both before and after the shuffle, so no input
    partition shuffles more than ``limit`` rows per key.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= limit)


def _add_cumulative_sums(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: F.sum(value).over(window) for name, value in totals.items()}
    )


def _compute_slice_offsets(
    df: DataFrame, slice_plan: SlicePlan, totals: Mapping[str, Column]
) -> DataFrame:
    """Sum the preceding slices for each slice of a hot key. The result is small: one row per slice."""
    preceding_window = (
        Window.partitionBy(*slice_plan.keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slice_plan.label(slice_plan.hot(df))
        .groupBy(*slice_plan.keys, SLICE_COLUMN)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            struct(*slice_plan.keys, SLICE_COLUMN).alias("_group"),
            struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in totals)
            ).alias("_carried"),
        )
    )
