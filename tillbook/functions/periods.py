"""Date and period helpers in the bank's local time.

"Month" means three things here: a calendar month (``Period.month``), a rolling month that keeps
the time of day (``Period.last``) and a number of month boundaries crossed (``months_since``).
All timestamps are timezone-naive, so the session time zone has no effect.
"""

import calendar
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from typing import Self, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

# Partition column for tables partitioned by month.
MONTH_COLUMN = "txn_month"

Moment = TypeVar("Moment", date, datetime)


def shift_months(dt: Moment, months: int) -> Moment:
    """Shift by calendar months, clamping to the last day of the target month."""
    year, month = divmod(dt.year * 12 + dt.month - 1 + months, 12)
    day = min(dt.day, calendar.monthrange(year, month + 1)[1])
    return dt.replace(year=year, month=month + 1, day=day)


def timestamp_ntz_lit(dt: datetime) -> Column:
    """Create a timestamp literal without a time zone."""
    return lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def local_day(day: date) -> Column:
    """Create a date literal. Unlike ``lit``, this accepts any year, including mistyped ones."""
    return lit(day.isoformat()).cast("date")


def day_of(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(column).cast("date")


def month_of(column: str) -> Column:
    """Truncate a timestamp or date column to the first day of its month."""
    return trunc(day_of(column), "month")


def with_month(df: DataFrame) -> DataFrame:
    """Add the month partition column from ``txn_ts``, falling back to ``month_start``."""
    source_column = "txn_ts" if "txn_ts" in df.columns else "month_start"
    return df.withColumn(MONTH_COLUMN, month_of(source_column))


def collect_distinct_months(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct month start dates. One row per month is safe for the driver."""
    return sorted(
        month for (month,) in df.select(month_of(column)).dropna().distinct().collect()
    )


def month_index(column: Column | str) -> Column:
    """Return an index that increases by one at each month boundary."""
    return F.year(column) * 12 + F.month(column)


def months_since(column: Column | str, as_of: date) -> Column:
    """Count the month boundaries crossed from ``column`` to ``as_of``."""
    return lit(as_of.year * 12 + as_of.month) - month_index(column)


@dataclass(frozen=True)
class Period:
    """A half-open time interval ``[start, end)``. Either end may be unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def days(cls, first: date, last: date) -> Self:
        """Return the whole days from ``first`` to ``last``, inclusive."""
        return cls(
            datetime.combine(first, time()),
            datetime.combine(last, time()) + timedelta(1),
        )

    @classmethod
    def day(cls, dt: date) -> Self:
        """Return the calendar day containing ``dt``."""
        return cls.days(dt, dt)

    @classmethod
    def month(cls, dt: date, offset: int = 0) -> Self:
        """Return the calendar month containing ``dt``, shifted by ``offset`` months."""
        start = shift_months(datetime(dt.year, dt.month, 1), offset)
        return cls(start, shift_months(start, 1))

    @classmethod
    def complete_months(cls, as_of: date, months: int) -> Self:
        """Return the last ``months`` complete calendar months before ``as_of``."""
        return cls(cls.month(as_of, -months).start, cls.month(as_of).start)

    @classmethod
    def last(cls, as_of: datetime, *, days: int = 0, months: int = 0) -> Self:
        """Return a rolling period with no upper bound, so rows after ``as_of`` are included."""
        return cls(shift_months(as_of, -months) - timedelta(days))

    def covers(self, column: str) -> Column:
        """Return whether a timestamp column falls within the period; false for null."""
        timestamp = col(column)
        condition = timestamp.isNotNull()
        if self.start is not None:
            condition &= timestamp >= timestamp_ntz_lit(self.start)
        if self.end is not None:
            condition &= timestamp < timestamp_ntz_lit(self.end)
        return condition


def filter_by_period(txns: DataFrame, period: Period) -> DataFrame:
    """Filter transactions to a period, with partition pruning for month-partitioned tables."""
    if MONTH_COLUMN in txns.columns:
        if period.start is not None:
            txns = txns.filter(
                col(MONTH_COLUMN) >= local_day(period.start.date().replace(day=1))
            )
        if period.end is not None:
            last_day = (period.end - timedelta.resolution).date()
            txns = txns.filter(col(MONTH_COLUMN) <= local_day(last_day))
    return txns.filter(period.covers("txn_ts"))


def filter_by_months(txns: DataFrame, months: Collection[date]) -> DataFrame:
    """Filter transactions to the calendar months with the given start dates."""
    if not months:
        return txns.limit(0)
    month = col(MONTH_COLUMN) if MONTH_COLUMN in txns.columns else month_of("txn_ts")
    # The range predicate allows file skipping by statistics when there are no month partitions.
    range_filtered = filter_by_period(
        txns, Period(datetime.combine(min(months), time()))
    )
    return range_filtered.filter(month.isin(*map(local_day, months)))
