"""Daily window aggregation over the feed, with a side output for late data.

The feed's clock is the maximum ``submitted_at`` seen so far. A day's *cut-off* is the midnight that
ends it plus the allowed lateness. When the clock reaches it, the day's totals are written once and
evicted from state. An entry that is submitted after its cut-off, or arrives out of order after its
day has closed, goes to a side table. Spark's built-in watermark would silently drop such an entry.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, isnull, lit

from tillbook.functions.periods import day_of, local_day, timestamp_ntz_lit
from tillbook.operators.posting import fill_missing_txn_ts
from tillbook.sources.books import Books, deduplicate_requests
from tillbook.sources.release import Release
from tillbook.sources.scratch import materialise
from tillbook.streaming.runner import Pace, merge_totals, read_stream, run_stream

_ARRIVAL_COLUMNS = ("entry_id", "submitted_at")


@dataclass(frozen=True)
class DailyWindowAggregator:
    """Aggregates entries by ``key`` and day, using six tables under the directory ``name``.

    The state tables are ``open``, with the totals of days that are still open, and ``clock``.
    The rest are append-only: ``closed`` holds the finalised days, and each entry is recorded once
    in ``counted``, in ``late``, or, if its key is null, in ``quarantined``.
    """

    books: Books
    name: str
    key: str
    # Aggregates entries to one row per key and ``txn_date``. The metrics must be additive.
    totals: Callable[[DataFrame], DataFrame]
    lateness: timedelta
    # Entries that don't match this filter only advance the clock.
    wanted: Column | None = None

    def __post_init__(self) -> None:
        if self.lateness < timedelta(0):
            raise ValueError("The lateness cannot be negative.")

    def run(self, job_name: str, pace: Pace) -> None:
        """Process the feed, resuming where the previous run of this job stopped."""
        entries = fill_missing_txn_ts(read_stream(self.books, "txn_feed", pace))
        run_stream(self.books, job_name, entries, self._deliver, pace)

    def stored(self, table: str) -> DataFrame:
        return self.books.stored(self._table(table))

    def is_closed(self) -> Column:
        """Return a predicate for whether the clock has reached the cut-off of ``txn_date``."""
        return col("txn_date") < local_day(self._clock()[1])

    def _deliver(self, release: Release, batch_df: DataFrame) -> None:
        clock, prev_first_open_date = self._clock()
        batch_min_ts, batch_max_ts = batch_df.agg(
            F.min("submitted_at"), F.max("submitted_at")
        ).first()
        first_open_date = prev_first_open_date
        if batch_max_ts and (clock is None or batch_max_ts > clock):
            first_open_date = max(
                prev_first_open_date, (batch_max_ts - self.lateness).date()
            )
            clock_columns = (
                timestamp_ntz_lit(batch_max_ts).alias("now"),
                local_day(first_open_date).alias("first_open"),
            )
            single_row_df = self.books.spark.range(1, numPartitions=1)
            release.replace(self._table("clock"), single_row_df.select(*clock_columns))

        entries = materialise(
            self._first_arrivals(batch_df, batch_min_ts, clock), "entries"
        )
        first_open_date_at_submission = (col("submitted_at") - lit(self.lateness)).cast(
            "date"
        )
        is_on_time = day_of("txn_ts") >= greatest(
            first_open_date_at_submission, local_day(prev_first_open_date)
        )
        valid_entries = entries.filter(isnotnull(self.key))
        release.append(self._table("quarantined"), entries.filter(isnull(self.key)))
        release.append(self._table("late"), valid_entries.filter(~is_on_time))
        release.append(
            self._table("counted"),
            valid_entries.filter(is_on_time).select(*_ARRIVAL_COLUMNS),
        )

        daily_totals = self.totals(valid_entries.filter(is_on_time))
        daily_totals = merge_totals(
            self.books, self._table("open"), daily_totals, [self.key, "txn_date"]
        )
        daily_totals = materialise(daily_totals, "days")
        is_closed = col("txn_date") < local_day(first_open_date)
        release.append(self._table("closed"), daily_totals.filter(is_closed))
        release.replace(self._table("open"), daily_totals.filter(~is_closed))

    def _first_arrivals(
        self, batch_df: DataFrame, batch_min_ts: datetime | None, clock: datetime | None
    ) -> DataFrame:
        """Filter a micro-batch and deduplicate it, including against earlier batches.

        Duplicates share the original's ``submitted_at``, so only times up to the clock are checked.
        """
        filtered_df = batch_df if self.wanted is None else batch_df.filter(self.wanted)
        entries = deduplicate_requests(filtered_df, "entry_id")
        if not (batch_min_ts and clock and batch_min_ts <= clock):
            return entries
        overlaps_batch = col("submitted_at") >= timestamp_ntz_lit(batch_min_ts)
        for table in ("counted", "late", "quarantined"):
            entries = entries.join(
                self.stored(table).filter(overlaps_batch), "entry_id", "left_anti"
            )
        return entries

    def _clock(self) -> tuple[datetime | None, date]:
        if not self.books.has(self._table("clock")):
            return None, date.min
        return tuple(self.stored("clock").first())

    def _table(self, table: str) -> str:
        return f"{self.name}/{table}"
