"""Split hot keys into ordered slices of roughly equal size.

Sampling only determines the slice boundaries. Every row belongs to exactly one slice for any set
of boundaries, so the sample affects load balancing but never the result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tillbook.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"

# Session config: up to this many rows, splitting work costs more than running it in one task.
TASK_ROWS_CONF = "spark.tillbook.taskRows"
DEFAULT_TASK_ROWS = 40_000
# Converts that row threshold to bytes. Inputs within the resulting size skip the row count.
BYTES_PER_ROW = 64

# A key is hot once it would fill a shuffle partition by itself. Its slices are this many times
# smaller, so partitions stay balanced even though slices are hash-partitioned.
SLICES_PER_PARTITION = 6
SAMPLES_PER_SLICE = 24


@dataclass(frozen=True)
class SlicePlan:
    """Slice boundaries for hot keys. Their number scales with partition count, not data size."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame
    most_cuts: int

    def label(self, df: DataFrame) -> DataFrame:
        """Assign each row a zero-based slice index by range. Non-hot keys all get slice 0."""
        sort_key = struct(*self.order)
        labelled_df = self._join(df, "left", "_cuts").withColumn(SLICE_COLUMN, lit(0))
        # Binary search for the number of boundaries before the row, one bit at a time.
        for bit in reversed(range(self.most_cuts.bit_length())):
            is_past_boundary = (
                try_element_at("_cuts", col(SLICE_COLUMN) + (1 << bit)) < sort_key
            )
            next_index = col(SLICE_COLUMN) + when(is_past_boundary, 1 << bit).otherwise(
                0
            )
            labelled_df = labelled_df.withColumn(SLICE_COLUMN, next_index)
        # Spark traces a join key back through every projection, doubling the search expression with
        # each bit. Tracing stops at a generator, so explode acts as an optimiser barrier.
        return labelled_df.drop("_cuts").withColumn(
            SLICE_COLUMN, explode(array(SLICE_COLUMN))
        )

    def scatter(self, df: DataFrame) -> DataFrame:
        """Salt rows into slices by hash. Cheaper than ``label`` when order doesn't matter."""
        salt = pmod(F.hash(*self.order), coalesce("_slices", lit(1)))
        return (
            self._join(df, "left", "_slices")
            .withColumn(SLICE_COLUMN, salt)
            .drop("_slices")
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every slice of its key."""
        slice_indices = explode(sequence(lit(0), coalesce("_slices", lit(1)) - 1))
        return (
            self._join(df, "left", "_slices")
            .withColumn(SLICE_COLUMN, slice_indices)
            .drop("_slices")
        )

    def hot(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to hot keys."""
        return self._join(df, "left_semi")

    def cold(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not belong to hot keys."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str, *columns: str) -> DataFrame:
        if not self.keys:
            # The whole table is one hot key, so there is no join key.
            scalar_cols = (
                self.cuts.select(name).scalar().alias(name) for name in columns
            )
            return df.limit(0) if how == "left_anti" else df.select("*", *scalar_cols)
        boundaries_df = broadcast(self.cuts.select("_key", *columns))
        return df.join(boundaries_df, _key_struct(self.keys) == col("_key"), how).drop(
            "_key"
        )


def plan_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SlicePlan | None:
    """Plan slices by ``order`` for keys too large for one task. Return ``None`` if there are none.

    This eagerly counts and samples ``df``, so materialise it first if it is expensive to compute.
    """
    spark = df.sparkSession
    if estimate_size_bytes(df) <= task_rows(spark) * BYTES_PER_ROW:
        return None
    row_count = df.count()
    hot_key_threshold = max(task_rows(spark), row_count / get_shuffle_partitions(spark))
    if row_count <= hot_key_threshold:
        return None

    rows_per_slice = math.ceil(hot_key_threshold / SLICES_PER_PARTITION)
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    key_window = Window.partitionBy("_key")
    rank = col("_rank")
    sample_count = col("_sampled")
    boundaries_df = (
        df.select(_key_struct(keys).alias("_key"), struct(*order).alias("_position"))
        .sample(stride / rows_per_slice, seed=0)
        .withColumn("_rank", row_number().over(key_window.orderBy("_position")))
        .withColumn("_sampled", count("*").over(key_window))
        .filter(
            (sample_count > SLICES_PER_PARTITION * stride)
            & (rank % stride == 0)
            & (rank < sample_count)
        )
        .groupBy("_key")
        .agg(sort_array(collect_list("_position")).alias("_cuts"))
        .withColumn("_slices", array_size("_cuts") + 1)
    )
    # There are at most a few boundaries per shuffle partition. Collecting them to the driver fixes
    # their values, so a task retried after executor loss assigns its rows to the same slices.
    boundaries_arrow = boundaries_df.toArrow()
    if boundaries_arrow.num_rows == 0:
        return None
    max_boundaries = max(boundaries_arrow["_slices"].to_pylist()) - 1
    return SlicePlan(
        keys,
        order,
        spark.createDataFrame(boundaries_arrow, boundaries_df.schema),
        max_boundaries,
    )


def task_rows(spark: SparkSession) -> int:
    """Return the row count up to which splitting work costs more than running it in one task."""
    return int(spark.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS)))


def estimate_task_count(df: DataFrame) -> int | None:
    """Return a task count for expensive work on stored rows, or ``None`` if the input is small.

    Spark coalesces partitions by byte size, often into one more task than there are cores. When
    the per-row cost is high, the other cores then sit idle until that straggler task finishes.
    """
    spark = df.sparkSession
    task_count = estimate_size_bytes(df) // (task_rows(spark) * BYTES_PER_ROW)
    if task_count < 2 * spark.sparkContext.defaultParallelism:
        return None
    return min(task_count, get_shuffle_partitions(spark))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which is file-based for a scan and far too high after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _key_struct(keys: Sequence[str]) -> Column:
    """Pack the key columns into a struct. Field comparison is null-safe, so null can be a hot key."""
    return struct(*keys) if keys else struct(lit(0).alias("everything"))
