"""Incremental month-end close."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook.functions.periods import (
    MONTH_COLUMN,
    Period,
    filter_by_period,
    local_day,
    collect_distinct_months,
    shift_months,
)
from tillbook.operators import amendments, month_ends, summary
from tillbook.plans.history import get_last_closed_month, read_log_summary
from tillbook.plans.requests import get_pending_amendments, get_pending_entries
from tillbook.policy import DEFAULT_AS_OF
from tillbook.sources.books import Books
from tillbook.sources.journals import (
    CLOSED_THROUGH,
    LOGGED_ENTRIES,
    MONTH_ENDS,
    CHANGES_SINCE_CLOSE,
)
from tillbook.sources.release import Release
from tillbook.sources.scratch import materialise

_CURRENT_MONTH = DEFAULT_AS_OF.date().replace(day=1)


def month_end_close(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    month: date = _CURRENT_MONTH,
) -> DataFrame:
    """Close a month: carry every account's balance forward and restate the months that changed.

    The first run backfills all earlier months from the log in a separate release. Later runs read
    only the new months and the changes to ``month_ends`` since the last close. Pending entries and
    amendments are included without validation; if one is later rejected, the next close reverses it.

    Returns all closed months, with this close's adjustment to each earlier closing balance.
    ``restatements/<month>`` stores the before and after images of the restated rows.
    """
    books, month = (
        Books.for_job(spark, input_dir, output_dir),
        Period.month(month).start.date(),
    )
    closed_through = get_last_closed_month(books) or _close_history(
        books, shift_months(month, -1)
    )
    if month < closed_through:
        raise ValueError(
            f"The books are closed through {closed_through:%B %Y} already."
        )
    restatements_table = f"restatements/{month:%Y-%m}"
    with books.release("month_end_close") as release:
        pending_deltas = materialise(
            summary.summarise(_get_pending_log_deltas(books)), "waiting-changes"
        )
        deltas = books.stored(CHANGES_SINCE_CLOSE).unionByName(pending_deltas)
        adjustments = materialise(
            month_ends.close_months(summary.summarise(deltas), closed_through), "shifts"
        )
        affected_rows = _read_month_ends(
            books, collect_distinct_months(adjustments, "month_start")
        )
        restatements = release.append(
            restatements_table,
            month_ends.compute_restatements(affected_rows, adjustments),
        ).read()

        months = collect_distinct_months(restatements, "month_start")
        month_end_rows = month_ends.apply_restatements(
            _read_month_ends(books, months), restatements
        )
        if month > closed_through:
            month_end_rows = month_end_rows.unionByName(
                _close_new_months(
                    books, restatements, pending_deltas, closed_through, month
                )
            )
            num_new_months = (
                12 * (month.year - closed_through.year)
                + month.month
                - closed_through.month
            )
            months += [shift_months(month, -offset) for offset in range(num_new_months)]
        release.replace_months(
            MONTH_ENDS,
            [month_start.isoformat() for month_start in months],
            month_end_rows,
        )
        _mark_closed(books, release, month, summary.build_reversals(pending_deltas))
    tables = map(books.stored, (MONTH_ENDS, restatements_table, "accounts"))
    return month_ends.report(*tables, month)


def _close_history(books: Books, last: date) -> date:
    with books.release("month_end_close") as release:
        log_summary = read_log_summary(books)
        month_end_rows = materialise(
            month_ends.close_months(log_summary, last), "month-ends"
        )
        release.replace(MONTH_ENDS, month_end_rows, by_month=True)
        _mark_closed(books, release, last, summary.added(log_summary).limit(0))
    return last


def _mark_closed(
    books: Books, release: Release, month: date, deltas: DataFrame
) -> None:
    """Record the last closed month and the deltas that reconcile the closed months to the log."""
    release.replace(CHANGES_SINCE_CLOSE, deltas)
    one_row = books.spark.range(1, numPartitions=1)
    release.replace(CLOSED_THROUGH, one_row.select(lit(month).alias("month_start")))


def _get_pending_log_deltas(books: Books) -> DataFrame:
    """Return the log deltas for pending requests. Only amendments require a log scan."""
    entry_deltas = summary.added(get_pending_entries(books, LOGGED_ENTRIES))
    pending_amendments = get_pending_amendments(books)
    if pending_amendments.isEmpty():
        return entry_deltas
    before, after = amendments.before_after_images(
        books.read("txn_log"), pending_amendments
    )
    return entry_deltas.unionByName(summary.build_correction_deltas(before, after))


def _read_month_ends(books: Books, months: list[date]) -> DataFrame:
    return books.read(MONTH_ENDS).filter(
        col(MONTH_COLUMN).isin(*map(local_day, months))
    )


def _close_new_months(
    books: Books,
    restatements: DataFrame,
    pending_deltas: DataFrame,
    closed_through: date,
    last: date,
) -> DataFrame:
    period = Period(Period.month(closed_through).end, Period.month(last).end)
    txns = summary.added(
        filter_by_period(read_log_summary(books, period), period)
    ).union(filter_by_period(pending_deltas, period))
    prior_restatements = restatements.filter(col("month_start") == closed_through)
    prior_month_end = month_ends.apply_restatements(
        _read_month_ends(books, [closed_through]), prior_restatements
    )
    return month_ends.close_months(txns, last, prior_month_end)
