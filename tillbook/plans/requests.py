"""Readers for pending requests, and consistency checks to run before validating them."""

from pyspark.sql import DataFrame

from tillbook.functions.periods import Period, filter_by_period
from tillbook.operators import amendments, posting
from tillbook.sources.books import Books
from tillbook.sources.journals import (
    HANDLED_AMENDMENTS,
    LOGGED_ENTRIES,
    OVER_LIMIT_AMENDMENTS,
    POSTED_ENTRIES,
    UNPOSTED_CORRECTIONS,
    OutOfSyncError,
)
from tillbook.sources.scratch import materialise

# Maps each journal to the job that processes its missing entries.
_RECOVERY_JOBS = {POSTED_ENTRIES: "post_balances", LOGGED_ENTRIES: "append_feed_to_log"}


def get_pending_entries(books: Books, *journals: str) -> DataFrame:
    """Return deduplicated feed entries not yet in the journals, with missing timestamps filled."""
    return posting.fill_missing_txn_ts(books.requests("txn_feed", *journals))


def get_pending_amendments(books: Books) -> DataFrame:
    """Return deduplicated amendments that have been neither applied nor rejected."""
    return books.requests("txn_amendments", HANDLED_AMENDMENTS, OVER_LIMIT_AMENDMENTS)


def get_unprocessed_entries(books: Books) -> DataFrame:
    """Materialise and return the entries that have been neither logged nor posted to balances.

    Raises ``OutOfSyncError`` if an entry is only logged or only posted. Such an entry can no longer
    be validated, and would make the limit and funds checks inconsistent for other entries.
    """
    require_up_to_date_balances(books)
    require_journals_in_sync(books, POSTED_ENTRIES, LOGGED_ENTRIES)
    return materialise(get_pending_entries(books, POSTED_ENTRIES), "entries")


def require_up_to_date_balances(books: Books) -> None:
    """Fail if logged entries or corrections are unposted, as funds checks need current balances."""
    require_journals_in_sync(books, LOGGED_ENTRIES, POSTED_ENTRIES)
    if books.has(UNPOSTED_CORRECTIONS):
        if (
            count := books.stored(UNPOSTED_CORRECTIONS)
            .filter(amendments.balance_adjustment() != 0)
            .count()
        ):
            raise OutOfSyncError(
                f"{count} corrections have not reached the balances. "
                "Run repost_amended_balances first."
            )


def require_journals_in_sync(
    books: Books, source: str, target: str, period: Period | None = None
) -> None:
    """Fail if journal ``target`` lacks entries from ``source``, optionally within ``period``."""
    if not books.has(source):
        return
    missing = books.unlisted(books.stored(source), "entry_id", target)
    if period:
        missing = missing.join(
            filter_by_period(get_pending_entries(books), period),
            "entry_id",
            "left_semi",
        )
    if count := missing.count():
        raise OutOfSyncError(
            f"{count} entries are in {source} but not in {target}. Run {_RECOVERY_JOBS[target]} first."
        )
