"""Jobs that calculate and debit penalty fees for logged transactions.

All jobs record their charges and refunds in one table, ``fee_journal``; see ``bookkeeping``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.periods import Period, collect_distinct_months
from tillbook.operators import amendments, fee_lines, fees
from tillbook.plans.bookkeeping import Bookkeeper, bookkeeping
from tillbook.plans.requests import (
    get_pending_amendments,
    get_pending_entries,
    require_journals_in_sync,
)
from tillbook.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from tillbook.skew import lookup
from tillbook.sources.books import Books
from tillbook.sources.journals import (
    CHARGED_AMENDMENTS,
    CHARGED_ENTRIES,
    FEE_JOURNAL,
    LOGGED_ENTRIES,
    POSTED_ENTRIES,
)
from tillbook.sources.scratch import materialise

_PREVIOUS_MONTH = Period.month(DEFAULT_AS_OF, -1).start.date()


def monthly_activity_fees(
    spark: SparkSession, input_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Calculate fees on transactions over the monthly free allowance, per account and month."""
    return fees.activity_fees(Books(spark, input_dir).read("txn_log"), policy)


def daily_withdrawal_fees(
    spark: SparkSession, input_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Calculate fees on cash withdrawn over the daily free allowance, per account and day."""
    return fees.withdrawal_fees(Books(spark, input_dir).read("txn_log"), policy)


def month_end_fee_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    month: date = _PREVIOUS_MONTH,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Debit a month's activity and withdrawal fees from the cleared and uncleared balances.

    ``month`` can be any date in the calendar month. Only the difference from the fee journal is
    debited, so a fee is negative if the account was overcharged at posting. Charges are written to
    ``fees/<month>``. The month is skipped if that table exists, since any job that changes the
    month afterwards also settles the fee difference.
    """
    books = Books.for_job(spark, input_dir, output_dir)
    table = f"fees/{month:%Y-%m}"
    period = Period.month(month)
    if not books.has(table):
        require_journals_in_sync(books, POSTED_ENTRIES, LOGGED_ENTRIES, period)
        with bookkeeping(books, "month_end_fee_run", policy) as keeper:
            lines = keeper.settle_months([period.start.date()]).read()
            keeper.release.replace(
                table, fee_lines.compute_debits(lines, books.stored("accounts"))
            )
    return books.stored(table)


def fee_journal(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    runs: str = "log,feed,amendments",
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Record and debit fees for the transaction log, pending feed entries and pending amendments.

    Each of the ``runs`` is a separate release, and their order does not affect the result. The feed
    and amendment runs charge in advance for unvalidated requests. If a request is later rejected,
    its fee is refunded.

    Returns, per account, day and kind, the fee due on the stored log, the journal total, and the
    ``adjustment`` between the two.
    """
    run_names = runs.split(",")
    if unknown := set(run_names) - _JOURNAL_HANDLERS.keys():
        raise ValueError(
            f"Unknown runs {sorted(unknown)}; choose from {', '.join(_JOURNAL_HANDLERS)}."
        )
    books = Books.for_job(spark, input_dir, output_dir)
    for name in run_names:
        with bookkeeping(books, f"fee_journal:{name}", policy) as keeper:
            _JOURNAL_HANDLERS[name](keeper)
    log_fees = fee_lines.lines_due(books.read("txn_log"), policy)
    fees_due = log_fees.join(books.stored("accounts"), "account_id", "left_semi")
    return fee_lines.compare_fees(
        fees_due, fee_lines.net_lines(books.stored(FEE_JOURNAL))
    )


def _journal_log(keeper: Bookkeeper) -> None:
    keeper.settle_months(
        collect_distinct_months(keeper.books.read("txn_log"), "txn_ts")
    )


def _journal_feed(keeper: Bookkeeper) -> None:
    entries = materialise(get_pending_entries(keeper.books, LOGGED_ENTRIES), "entries")
    keeper.count_ahead(keeper.books.unlisted(entries, "entry_id", CHARGED_ENTRIES))
    keeper.settle_for(entries)


def _journal_amendments(keeper: Bookkeeper) -> None:
    books = keeper.books
    pending = books.unlisted(
        get_pending_amendments(books), "amendment_id", CHARGED_AMENDMENTS
    )
    target_txns = materialise(
        amendments.get_target_rows(books.read("txn_log"), pending), "amended-rows"
    )
    matched = lookup(
        pending,
        target_txns.select("txn_id"),
        "txn_id",
        "left_semi",
        row_id="amendment_id",
    )
    keeper.release.append(CHARGED_AMENDMENTS, matched)
    keeper.settle_for(target_txns)


_JOURNAL_HANDLERS = {
    "log": _journal_log,
    "feed": _journal_feed,
    "amendments": _journal_amendments,
}
