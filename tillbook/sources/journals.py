"""Journal tables that record processed requests, whether accepted or rejected.

A job skips the requests in its journals, and appends to them in the same release as its other
outputs. This makes processing idempotent across reruns, other jobs and resubmitted requests.
A request with two effects has a journal for each, so applying one never skips the other.
"""

# Feed entries already processed against the balances and the log, respectively.
POSTED_ENTRIES = "posted_entries"
LOGGED_ENTRIES = "logged_entries"

# Amendments already processed against the log. The before and after images of corrected rows
# stay in ``UNPOSTED_CORRECTIONS`` until the delta is posted to the balances.
HANDLED_AMENDMENTS = "handled_amendments"
UNPOSTED_CORRECTIONS = "unposted_corrections"
# Amendments rejected up front because they would exceed a count limit.
OVER_LIMIT_AMENDMENTS = "over_limit_amendments"

# Fully processed account changes, and those for which only the closure request was evaluated.
HANDLED_CHANGES = "handled_changes"
HANDLED_CLOSURES = "handled_closures"
# Applied updates, against which late-arriving updates are compared.
APPLIED_UPDATES = "applied_updates"

DELETED = "handled_deletes"
HANDLED_NOTICES = "handled_notices"

# Every charge and refund, as a signed line item.
FEE_JOURNAL = "fee_journal"
# Periods kept reconciled with the fees due: whole months, and individual account-months.
SETTLED_MONTHS = "settled_months"
SETTLED_ACCOUNT_MONTHS = "settled_account_months"
# Requests whose fees were charged before they were processed against the log.
CHARGED_ENTRIES = "charged_entries"
CHARGED_AMENDMENTS = "charged_amendments"

# Summaries of the log's changes since the initial load and since the last close, respectively.
LOG_SUMMARY = "log_summary"
CHANGES_SINCE_CLOSE = "changes_since_close"
# Each account's closed months, and the latest of those months.
MONTH_ENDS = "month_ends"
CLOSED_THROUGH = "closed_through"

# Tables whose presence means that the stored tables have diverged from the raw input.
_REQUEST_JOURNALS = (
    POSTED_ENTRIES,
    LOGGED_ENTRIES,
    HANDLED_AMENDMENTS,
    HANDLED_CHANGES,
    HANDLED_CLOSURES,
    DELETED,
    HANDLED_NOTICES,
)
_REQUEST_JOURNALS += (
    FEE_JOURNAL,
    CHANGES_SINCE_CLOSE,
    "balance_repairs",
    "inoperative_marks",
)


class OutOfSyncError(RuntimeError):
    """Raised when running a job would lose or double-count money. No tables are modified."""


def records_a_change(table: str) -> bool:
    """Return whether a published table indicates that a job modified the stored tables."""
    return table.startswith(_REQUEST_JOURNALS)
