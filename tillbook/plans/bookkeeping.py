"""Propagate a job's changes to every table that must stay consistent with the transaction log.

A job specifies the entries to log, the amendments to apply, the fees to charge and the balances to
update. ``Bookkeeper`` applies the dependent updates in the same release:

- High-value copies are synced with their amended log rows.
- Each charge or refund is recorded as a signed fee journal line and subtracted from both balances.
- Once a month's fees are settled, any later change to that month triggers immediate resettlement.
- Log deltas are appended to the log summary and tracked for restatement at the next close.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from tillbook.functions.money import total, to_wide_money
from tillbook.functions.periods import (
    filter_by_months,
    local_day,
    collect_distinct_months,
)
from tillbook.operators import amendments, fee_lines, posting, reconciliation, summary
from tillbook.operators.changes import assign_sequential_ids
from tillbook.operators.fee_lines import ACCOUNT_MONTH
from tillbook.policy import Policy
from tillbook.skew.joins import prefilter_by_keys
from tillbook.sources.books import Books
from tillbook.sources.journals import (
    HANDLED_AMENDMENTS,
    CHARGED_AMENDMENTS,
    CHARGED_ENTRIES,
    FEE_JOURNAL,
    LOG_SUMMARY,
    LOGGED_ENTRIES,
    OVER_LIMIT_AMENDMENTS,
    SETTLED_ACCOUNT_MONTHS,
    SETTLED_MONTHS,
    CHANGES_SINCE_CLOSE,
)
from tillbook.sources.release import PendingWrite, Release
from tillbook.sources.scratch import materialise

_CHARGED_FIELDS = ("account_id", "txn_ts", "txn_type", "amount")


class Bookkeeper:
    """Coordinates one release's updates to the transaction log, fees and balances."""

    def __init__(self, books: Books, release: Release, job: str, policy: Policy):
        self.books, self.release = books, release
        self._job, self._policy = job, policy
        self._log_changes: list[DataFrame] = []
        self._moves: list[DataFrame] = []
        self._charges: list[PendingWrite] = []

    def log(self, entries: DataFrame, listed_in: str | None = None) -> PendingWrite:
        """Append materialised entries to the log in arrival order.

        If ``listed_in`` is given, that table also records the entries with their assigned IDs.
        """
        self._log_changes.append(summary.added(entries))
        entries_with_ids = self._numbered(entries, "txn_log")
        if listed_in is None:
            return self.release.append("txn_log", entries_with_ids)
        output = self.release.append(listed_in, entries_with_ids, laid_out_as="txn_log")
        self.release.share("txn_log", output)
        return output

    def add_high_values(self, entries: DataFrame) -> None:
        """Append materialised entries to the high-value table in arrival order."""
        self.release.append(
            "high_value_txns", self._numbered(entries, "high_value_txns")
        )

    def amend(self, updates: DataFrame) -> None:
        """Merge amendments into the log and sync the high-value copies of the affected rows."""
        merge = partial(amendments.amended_log, amendments=updates)
        self.release.revise("txn_log", updates.select("txn_id"), merge)
        before, after = amendments.before_after_images(
            self.books.read("txn_log"), updates
        )
        self._log_changes.append(summary.build_correction_deltas(before, after))

        high_value_txns = self.books.read("high_value_txns")
        revised, promoted = reconciliation.revise_high_values(
            high_value_txns, before, after, self._policy
        )
        last_id = self.release.take_ids("high_value_txns", promoted.count())
        promoted = promoted.withColumnRenamed("txn_id", "log_txn_id")
        inserts = assign_sequential_ids(
            promoted, last_id, "txn_id", ["log_txn_id"]
        ).drop("log_txn_id")
        self.release.replace("high_value_txns", revised.unionByName(inserts))

    def move(self, df: DataFrame, delta: Column) -> None:
        """Add each row's ``delta`` to both balances of its account. Use ``charge`` for fees."""
        self._moves.append(
            df.select("account_id", to_wide_money(delta).alias("change"))
        )

    def charge(self, lines: DataFrame) -> PendingWrite:
        """Append signed lines to the fee journal and subtract their amounts from both balances."""
        self._charges.append(self.journal(lines))
        return self._charges[-1]

    def journal(self, lines: DataFrame) -> PendingWrite:
        """Append signed fee journal lines that the job's account master already reflects."""
        return self.release.append(FEE_JOURNAL, lines.withColumn("job", lit(self._job)))

    def count_ahead(self, entries: DataFrame) -> None:
        """Include pending entries in fee calculations until they are logged or rejected."""
        self.release.append(
            CHARGED_ENTRIES, entries.select("entry_id", *_CHARGED_FIELDS)
        )

    def settle_months(self, months: Collection[date]) -> PendingWrite:
        """Settle all accounts' fees for these months and enable resettlement on later changes."""
        month_starts = array(*map(local_day, months)).cast("array<date>")
        self._list_once(
            SETTLED_MONTHS,
            self.books.spark.tvf.explode(month_starts).toDF("month_start"),
        )
        return self._settle(months)

    def settle_for(self, txns: DataFrame) -> PendingWrite:
        """Settle fees as in ``settle_months``, but only for the account-months in ``txns``."""
        account_months = materialise(fee_lines.account_months(txns), "account-months")
        self._list_once(SETTLED_ACCOUNT_MONTHS, account_months)
        return self._settle(
            collect_distinct_months(account_months, "month_start"), account_months
        )

    def finish(self) -> None:
        """Write the summary, fee and balance updates derived from the job's changes."""
        log_deltas = (
            reduce(DataFrame.unionByName, self._log_changes)
            if self._log_changes
            else None
        )
        if log_deltas is not None:
            for table in filter(self.books.has, (LOG_SUMMARY, CHANGES_SINCE_CLOSE)):
                self.release.append(table, summary.summarise(log_deltas))
        self._keep_settled(log_deltas)
        for fee_write in self._charges:
            self.move(fee_write.read(), -col("amount"))
        if self._moves:
            deltas_by_account = reduce(DataFrame.union, self._moves).groupBy(
                "account_id"
            )
            net_deltas = deltas_by_account.agg(total("change").alias("change"))
            has_staged_accounts = "accounts" in self.release.tables
            books = (
                self.books.as_after(self.release) if has_staged_accounts else self.books
            )
            updated_accounts = posting.apply_balance_changes(
                books.stored("accounts"), net_deltas, col("change")
            )
            self.release.replace("accounts", updated_accounts)

    def _numbered(self, entries: DataFrame, table: str) -> DataFrame:
        return posting.number_entries(
            entries, self.release.take_ids(table, entries.count())
        )

    def _list_once(self, table: str, df: DataFrame) -> None:
        if self.books.has(table):
            df = df.join(self.books.stored(table), df.columns, "left_anti")
        self.release.append(table, df)

    def _keep_settled(self, log_deltas: DataFrame | None) -> None:
        """Resettle fees affected by log changes or by the rejection of already charged requests."""
        settled_tables = list(
            filter(self.books.has, (SETTLED_MONTHS, SETTLED_ACCOUNT_MONTHS))
        )
        if not settled_tables:
            return
        change_dfs = [] if log_deltas is None else [log_deltas]
        if self.release.tables.keys() & {
            LOGGED_ENTRIES,
            HANDLED_AMENDMENTS,
            OVER_LIMIT_AMENDMENTS,
        }:
            change_dfs += _get_processed_charged_txns(
                self.books, self.books.as_after(self.release)
            )
        if not change_dfs:
            return
        affected_keys = reduce(
            DataFrame.union, map(fee_lines.account_months, change_dfs)
        )
        settled_dfs = map(self.books.stored, settled_tables)
        matched_dfs = (
            affected_keys.join(df, df.columns, "left_semi") for df in settled_dfs
        )
        account_months = (
            reduce(DataFrame.unionByName, matched_dfs).select(*ACCOUNT_MONTH).distinct()
        )
        account_months = materialise(account_months, "account-months")
        if months := collect_distinct_months(account_months, "month_start"):
            self._settle(months, account_months)

    def _settle(
        self, months: Collection[date], account_months: DataFrame | None = None
    ) -> PendingWrite:
        """Charge outstanding fees for ``months``, optionally restricted to ``account_months``."""
        books = self.books.as_after(self.release)
        txns = _get_chargeable_txns(books, months)
        if account_months is not None:
            txns = prefilter_by_keys(txns, account_months, "account_id")
        lines = fee_lines.lines_due(txns, self._policy)
        if books.has(FEE_JOURNAL):
            existing_lines = fee_lines.of_months(books.stored(FEE_JOURNAL), months)
            lines = fee_lines.outstanding_lines(lines, existing_lines)
        if account_months is not None:
            lines = fee_lines.filter_by_account_months(lines, account_months)
        return self.charge(
            lines.join(books.stored("accounts"), "account_id", "left_semi")
        )


@contextmanager
def bookkeeping(books: Books, job: str, policy: Policy) -> Iterator[Bookkeeper]:
    """Open a release, yield a ``Bookkeeper`` and call ``finish`` if the block succeeds."""
    with books.release(job) as release:
        bookkeeper = Bookkeeper(books, release, job, policy)
        yield bookkeeper
        bookkeeper.finish()


def _get_chargeable_txns(books: Books, months: Collection[date]) -> DataFrame:
    """Return the log for ``months`` with already charged pending requests applied."""
    txns = filter_by_months(books.read("txn_log"), months)
    if books.has(CHARGED_AMENDMENTS):
        txns = amendments.amended_log(txns, _get_pending_charged_amendments(books))
    txns = txns.select(*_CHARGED_FIELDS)
    if books.has(CHARGED_ENTRIES):
        entries = filter_by_months(
            _get_pending_charged_entries(books), months
        ).distinct()
        txns = txns.union(entries.select(*_CHARGED_FIELDS))
    return txns


def _get_pending_charged_entries(books: Books) -> DataFrame:
    return books.unlisted(books.stored(CHARGED_ENTRIES), "entry_id", LOGGED_ENTRIES)


def _get_pending_charged_amendments(books: Books) -> DataFrame:
    return books.unlisted(
        books.stored(CHARGED_AMENDMENTS),
        "amendment_id",
        HANDLED_AMENDMENTS,
        OVER_LIMIT_AMENDMENTS,
    )


def _get_processed_charged_txns(before: Books, after: Books) -> Iterator[DataFrame]:
    """Yield the transactions of charged requests processed between the two snapshots."""
    if before.has(CHARGED_ENTRIES):
        yield _get_pending_charged_entries(before).join(
            _get_pending_charged_entries(after), "entry_id", "left_anti"
        )
    if before.has(CHARGED_AMENDMENTS):
        processed = _get_pending_charged_amendments(before).subtract(
            _get_pending_charged_amendments(after)
        )
        yield amendments.get_target_rows(before.read("txn_log"), processed)
