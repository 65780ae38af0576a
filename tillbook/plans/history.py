"""Read historical totals from pre-aggregated tables, falling back to the transaction log.

Both sources match the current log, since ``bookkeeping`` keeps the aggregates in sync.
"""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillbook.functions.money import signed_amount, to_wide_money
from tillbook.functions.periods import (
    MONTH_COLUMN,
    Period,
    filter_by_period,
    shift_months,
)
from tillbook.operators import summary
from tillbook.sources.books import Books
from tillbook.sources.journals import (
    CLOSED_THROUGH,
    LOG_SUMMARY,
    MONTH_ENDS,
    CHANGES_SINCE_CLOSE,
)


def read_log_summary(books: Books, period: Period = Period()) -> DataFrame:
    """Return rows whose totals by account, month and type match the log over a period.

    Full months come from the summary table if it exists, and partial months from the log.
    """
    log = books.read("txn_log")
    if not books.has(LOG_SUMMARY):
        return log
    if period == Period():
        return books.read(LOG_SUMMARY)
    full_months = Period(
        period.start and Period.month(period.start - timedelta.resolution).end,
        period.end and Period.month(period.end).start,
    )
    if full_months.start and full_months.end and full_months.start >= full_months.end:
        return log
    partial_months = (
        Period(period.start, full_months.start),
        Period(full_months.end, period.end),
    )
    dfs = [filter_by_period(books.read(LOG_SUMMARY), full_months)]
    dfs += [
        filter_by_period(log, span) for span in partial_months if span.start != span.end
    ]
    return reduce(DataFrame.unionByName, map(summary.added, dfs))


def get_last_closed_month(books: Books) -> date | None:
    """Return the first day of the latest closed month, or ``None`` if no month is closed."""
    return (
        books.stored(CLOSED_THROUGH).first()[0] if books.has(CLOSED_THROUGH) else None
    )


def get_opening_balances(books: Books, month: Period) -> DataFrame | None:
    """Return the month's opening ``balance`` for each account with an earlier transaction.

    Uses one month-end snapshot, if available, plus subsequent changes. Returns ``None`` if there is
    no closed month or log summary, in which case balances must be computed from the log.
    """
    last_closed = get_last_closed_month(books)
    if last_closed is None and not books.has(LOG_SUMMARY):
        return None
    dfs, open_period = [], Period(end=month.start)
    if last_closed:
        base_month = Period.month(
            min(last_closed, shift_months(month.start.date(), -1))
        )
        snapshot = books.read(MONTH_ENDS).filter(
            col(MONTH_COLUMN) == base_month.start.date()
        )
        dfs.append(snapshot.select("account_id", "txns_to_date", "closing_balance"))
        dfs.append(
            _get_signed_postings(
                books.stored(CHANGES_SINCE_CLOSE), Period(end=base_month.end)
            )
        )
        open_period = Period(base_month.end, month.start)
    if open_period.start != open_period.end:
        dfs.append(
            _get_signed_postings(read_log_summary(books, open_period), open_period)
        )
    return (
        reduce(DataFrame.union, dfs)
        .toDF("account_id", "txns", "balance")
        .groupBy("account_id")
        .agg(
            F.sum("txns").alias("txns"),
            to_wide_money(F.sum("balance")).alias("balance"),
        )
        .filter(col("txns") > 0)
        .drop("txns")
    )


def _get_signed_postings(txns: DataFrame, period: Period) -> DataFrame:
    return filter_by_period(summary.with_weights(txns), period).select(
        "account_id", "txns", signed_amount()
    )
