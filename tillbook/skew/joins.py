"""Skew-tolerant many-to-one joins against a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillbook.skew.slices import SLICE_COLUMN, estimate_size_bytes, plan_slices


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    row_id: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates any join key skew in ``rows``.

    A table within the session's broadcast threshold is broadcast. A larger one is shuffled: hot
    keys, including null, are salted by ``row_id``, and only their rows in the lookup table are
    replicated. If ``rows`` is expensive to compute, pass a cheaper DataFrame with the same
    keys and ids as ``like`` to use for hot key detection.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return rows.join(broadcast(table), join_keys, how)
    slice_plan = plan_slices(rows if like is None else like, join_keys, [row_id])
    if slice_plan is None:
        return rows.join(table, join_keys, how)
    return (
        slice_plan.scatter(rows)
        .join(slice_plan.replicate(table), [*join_keys, SLICE_COLUMN], how)
        .drop(SLICE_COLUMN)
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimate_size_bytes(table) <= threshold


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``rows`` to the keys in ``keys_df`` before an aggregation, on a best-effort basis.

    If there are too many keys to broadcast, ``rows`` is returned unfiltered, because aggregating
    first then shuffles less data than a join would.
    """
    distinct_keys_df = keys_df.select(key).distinct()
    return (
        rows.join(broadcast(distinct_keys_df), key, "left_semi")
        if fits_broadcast(distinct_keys_df)
        else rows
    )
