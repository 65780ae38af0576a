"""Ordered, stateful folds over each key's rows, where each result depends on the earlier ones.

A rejected withdrawal leaves funds for the next one, so no window function can express this. Spark
shuffles and sorts the rows, then streams them through a small step function one batch at a time.

A hot key is split into slices that are folded in parallel, each from an estimated initial state.
Each slice reports its state changes, a window accumulates those reports into better estimates,
and slices with incorrect estimates are refolded. Once the estimates converge, the result is
identical to a sequential fold. If decisions don't depend on the exact balance, any number of
slices converges in about three passes. Otherwise, a ``StatePredictor`` improves the first estimates
and a ``FoldShortcut`` improves later ones. In the worst case, slices converge one at a time.
"""

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    first,
    isnull,
    last,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.functions.money import WIDE_MONEY, or_zero, to_wide_money
from tillbook.skew.slices import SLICE_COLUMN, plan_slices
from tillbook.skew.state import (
    NAME,
    NUMBER,
    PART,
    STATE_COLUMNS,
    TEXT,
    to_state_rows,
    state_value,
)
from tillbook.skew.walker import Step, PartitionFoldRunner
from tillbook.sources.scratch import materialise

# Pickle step functions by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules["tillbook"])

_PASSES_BEFORE_SHORTCUT = 3
# See ``_get_refold_limit``.
_OPTIMISTIC_PASSES = 5
_LOOK_AHEAD = 4

# A slice's final state value, reported alongside the initial value it assumed.
_END_STATE_SCHEMA = f"overwritten boolean, end_number {WIDE_MONEY}, end_text string"


@dataclass(frozen=True)
class StatePredictor:
    """Predicts some of each slice's initial state values before any slice is folded.

    ``guess`` builds their state rows from the sliced rows and the key column name. ``rehearsal`` is
    an optional step whose decisions need only those values; one pass of it estimates the rest.
    """

    guess: Callable[[DataFrame, str], DataFrame]
    rehearsal: Step | None = None


@dataclass(frozen=True)
class FoldShortcut:
    """Approximates a hot key's full fold using a small subset of its rows.

    ``condense`` selects the subset, including the last row of each slice, and ``step`` folds it to
    approximately the same states. These are only used as estimates and cannot change the result.
    """

    step: Step
    reads: Sequence[str]
    condense: Callable[[DataFrame], DataFrame] = lambda df: df
    # Keys with more condensed rows than this are too large for one task and skip the shortcut.
    most_rows: int = 2_000_000


@dataclass(frozen=True)
class Fold:
    """Applies ``step(state, row)`` to each key's rows, sorted by ``order``.

    The step receives the columns listed in ``reads`` and returns a tuple matching the DDL schema
    string ``returns``. It must depend only on its two arguments.
    """

    key: str
    order: Sequence[str]
    step: Step
    reads: Sequence[str]
    returns: str
    shortcut: FoldShortcut | None = None
    foresight: StatePredictor | None = None
    # Input columns passed through alongside the step's output; defaults to all.
    keeps: Sequence[str] | None = None
    # Number of tasks for the final pass over all rows; by default Spark decides.
    tasks: int | None = None

    def over(
        self,
        df: DataFrame,
        state_df: DataFrame | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Add the step's output columns to ``df``, taking initial states from ``state_df``.

        If ``df`` is expensive to compute, pass a cheaper ``like`` to use for hot key detection.
        """
        if state_df is None:
            state_df = to_state_rows(df.limit(0), self.key, [state_value("none")])
        slice_plan = plan_slices(df if like is None else like, [self.key], self.order)
        if slice_plan is None:
            return self._decide(_with_single_slice(df), _with_single_slice(state_df))
        state_df = materialise(state_df, "state")
        converged_df = self._settle(
            materialise(
                slice_plan.label(slice_plan.hot(df)).select(*self._needed), "hot-rows"
            ),
            slice_plan.replicate(slice_plan.hot(state_df)),
        )
        initial_state_df = _with_single_slice(slice_plan.cold(state_df)).unionByName(
            converged_df
        )
        return self._decide(slice_plan.label(df), initial_state_df)

    @property
    def _needed(self) -> list[str]:
        return list(dict.fromkeys([self.key, SLICE_COLUMN, *self.order, *self.reads]))

    @property
    def _walker(self) -> PartitionFoldRunner:
        return PartitionFoldRunner((self.key, SLICE_COLUMN), self.step, self.reads)

    def _settle(self, df: DataFrame, base_state_df: DataFrame) -> DataFrame:
        """Iterate until the initial state of every hot key slice converges, and return it."""
        slice_key = struct(self.key, SLICE_COLUMN)
        is_stale = slice_key == col("_group")
        slice_rank = row_number().over(
            Window.partitionBy(self.key).orderBy(SLICE_COLUMN)
        )
        reports_df = materialise(
            self._report(df, self._first_guess(df, base_state_df)), "slice-reports"
        )
        mismatch_counts = []
        while True:
            estimates_df = self._next_guesses(reports_df)
            mismatched_df = (
                estimates_df.where("corrected")
                .dropDuplicates([self.key, SLICE_COLUMN])
                .select(slice_key.alias("_group"), slice_rank.alias("_place"))
            )
            # Safe to collect: at most one row per slice, so the slice plan bounds the size.
            mismatched_arrow = mismatched_df.toArrow()
            if mismatched_arrow.num_rows == 0:
                return reports_df.select(self.key, SLICE_COLUMN, *STATE_COLUMNS)
            mismatch_counts.append(mismatched_arrow.num_rows)
            mismatched_df = df.sparkSession.createDataFrame(
                mismatched_arrow, mismatched_df.schema
            )
            stale_df = broadcast(
                mismatched_df.where(col("_place") <= _get_refold_limit(mismatch_counts))
            )
            if self.shortcut and len(mismatch_counts) == _PASSES_BEFORE_SHORTCUT:
                reports_df = self._by_shortcut(
                    df, base_state_df, reports_df, mismatched_df
                )
                continue
            refolded_df = self._report(
                df.join(stale_df, is_stale, "left_semi"),
                estimates_df.join(stale_df, is_stale, "left_semi").drop("corrected"),
            )
            unchanged_df = reports_df.join(stale_df, is_stale, "left_anti")
            reports_df = materialise(
                unchanged_df.unionByName(refolded_df), "slice-reports"
            )

    def _first_guess(self, df: DataFrame, base_state_df: DataFrame) -> DataFrame:
        if self.foresight is None:
            return base_state_df
        estimates_df = base_state_df.unionByName(self.foresight.guess(df, self.key))
        if self.foresight.rehearsal is None:
            return estimates_df
        reports_df = replace(self, step=self.foresight.rehearsal)._report(
            df, estimates_df
        )
        return self._next_guesses(reports_df).drop("corrected")

    def _by_shortcut(
        self,
        df: DataFrame,
        base_state_df: DataFrame,
        reports_df: DataFrame,
        mismatched_df: DataFrame,
    ) -> DataFrame:
        """Update the reports by refolding unconverged keys with estimates from condensed rows."""
        key, shortcut = struct(self.key), self.shortcut

        def filter_by_keys(
            keyed_df: DataFrame, keys_df: DataFrame, how: str = "left_semi"
        ) -> DataFrame:
            return keyed_df.join(broadcast(keys_df), key == col("_key"), how)

        unconverged_keys_df = mismatched_df.select("_group.*").select(key.alias("_key"))
        condensed_df = materialise(
            shortcut.condense(filter_by_keys(df, unconverged_keys_df)), "condensed"
        )
        counts_df = condensed_df.groupBy(key.alias("_key")).count()
        eligible_df = materialise(
            counts_df.where(col("count") <= shortcut.most_rows).drop("count"), "keys"
        )

        initial_state_df = filter_by_keys(
            base_state_df.where(col(SLICE_COLUMN) == 0), eligible_df
        )
        schema = initial_state_df.select(
            self.key, SLICE_COLUMN, *STATE_COLUMNS
        ).schema.toNullable()
        runner = PartitionFoldRunner((self.key,), shortcut.step, shortcut.reads)
        trace_fn = partial(runner.trace, SLICE_COLUMN, to_arrow_schema(schema))
        sorted_df = self._in_order(
            filter_by_keys(condensed_df, eligible_df), initial_state_df, [self.key]
        )
        refolded_df = self._report(
            filter_by_keys(df, eligible_df), sorted_df.mapInArrow(trace_fn, schema)
        )
        return materialise(
            filter_by_keys(reports_df, eligible_df, "left_anti").unionByName(
                refolded_df
            ),
            "slice-reports",
        )

    def _next_guesses(self, reports_df: DataFrame) -> DataFrame:
        """Estimate each initial value as its last overwrite, or base value, plus later deltas."""
        window = Window.partitionBy(self.key, NAME, PART).orderBy(SLICE_COLUMN)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        delta = when(~col("overwritten"), col("end_number") - col(NUMBER))
        overwrite = struct(
            to_wide_money(col("end_number") - col("moved")).alias(NUMBER),
            col("end_text").alias(TEXT),
        )
        baseline = coalesce(
            last(when(col("overwritten"), overwrite), ignorenulls=True).over(
                preceding_window
            ),
            first(struct(NUMBER, TEXT)).over(window),
        )
        number = to_wide_money(col("anchor")[NUMBER] + col("moved"))
        text = col("anchor")[TEXT]
        is_unchanged = number.eqNullSafe(col(NUMBER)) & text.eqNullSafe(col(TEXT))
        return (
            reports_df.withColumn("moved", or_zero(F.sum(delta).over(preceding_window)))
            .withColumn("anchor", baseline)
            .withColumns({NUMBER: number, TEXT: text, "corrected": ~is_unchanged})
            .select(self.key, SLICE_COLUMN, *STATE_COLUMNS, "corrected")
        )

    def _decide(self, df: DataFrame, initial_state_df: DataFrame) -> DataFrame:
        """Fold every slice and return its rows with the step's output columns."""
        passthrough_schema = (
            df.drop(SLICE_COLUMN) if self.keeps is None else df.select(*self.keeps)
        ).schema
        step_schema = StructType.fromDDL(self.returns)
        fold_fn = partial(
            self._walker.decide, passthrough_schema.names, to_arrow_schema(step_schema)
        )
        schema = StructType([*passthrough_schema, *step_schema]).toNullable()
        return self._in_order(df, initial_state_df, tasks=self.tasks).mapInArrow(
            fold_fn, schema
        )

    def _report(self, df: DataFrame, initial_state_df: DataFrame) -> DataFrame:
        """Fold every slice and return its assumed initial state and its final state."""
        state_schema = initial_state_df.select(
            self.key, SLICE_COLUMN, *STATE_COLUMNS
        ).schema
        schema = StructType(
            [*state_schema, *StructType.fromDDL(_END_STATE_SCHEMA)]
        ).toNullable()
        report_fn = partial(self._walker.report, to_arrow_schema(schema))
        return self._in_order(df, initial_state_df).mapInArrow(report_fn, schema)

    def _in_order(
        self,
        df: DataFrame,
        initial_state_df: DataFrame,
        partition_by: Sequence[str] = (),
        tasks: int | None = None,
    ) -> DataFrame:
        """Repartition by slice or group, sorting its state rows ahead of its ordered data rows."""
        partition_cols = partition_by or (self.key, SLICE_COLUMN)
        union_df = df.unionByName(initial_state_df, allowMissingColumns=True)
        partitioned_df = (
            union_df.repartition(tasks, *partition_cols)
            if tasks
            else union_df.repartition(*partition_cols)
        )
        return partitioned_df.sortWithinPartitions(
            *partition_cols, isnull(NAME), *self.order
        )


def _get_refold_limit(mismatch_counts: list[int]) -> int:
    """Return how many mismatched slices to refold per key, given each pass's mismatch count.

    Early passes refold all of them. If those do not converge, the limit is a small multiple of the
    number the last pass resolved, keeping total work within a constant factor of a sequential fold.
    """
    if len(mismatch_counts) <= _OPTIMISTIC_PASSES:
        return mismatch_counts[-1]
    return _LOOK_AHEAD * max(mismatch_counts[-2] - mismatch_counts[-1], 1)


def _with_single_slice(df: DataFrame) -> DataFrame:
    return df.withColumn(SLICE_COLUMN, lit(0))
