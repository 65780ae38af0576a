"""Replay all pending requests as if they had been processed in real time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, lit, nullif

from tillbook.functions.fees import total_fees
from tillbook.functions.rules import is_high_value
from tillbook.operators import accounts, fee_lines, posting, timeline
from tillbook.operators.changes import apply_updates
from tillbook.operators.steps import AMENDMENT, OPENING, TRANSACTION, UPDATE
from tillbook.plans.bookkeeping import bookkeeping
from tillbook.plans.masters import apply_deletes, get_pending_changes
from tillbook.plans.requests import get_pending_amendments, get_unprocessed_entries
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.sources.books import Books
from tillbook.sources.journals import (
    HANDLED_AMENDMENTS,
    APPLIED_UPDATES,
    HANDLED_CHANGES,
    LOGGED_ENTRIES,
    POSTED_ENTRIES,
)
from tillbook.sources.scratch import materialise


def replay_all_writes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Apply entries, amendments, openings, updates and closures chronologically, then deletions.

    Returns one row per write and per key to delete, with its ``kind``, id, ``accepted`` flag,
    rejection ``reason``, fee and resulting account balances.

    Writes and deletions are committed as separate releases, and each leaves the tables consistent.
    A restart resumes with whichever release is still pending.
    """
    books = Books.for_job(spark, input_dir, output_dir)
    writes = _apply_writes(books, policy)
    deletions = apply_deletes(books).select(
        lit("deletion").alias("kind"),
        col("request_id").alias("write_id"),
        concat_ws(":", "table_name", "key_value").alias("target"),
        nullif("outcome", lit("DELETED")).alias("reason"),
    )
    return writes.unionByName(deletions, allowMissingColumns=True).select(
        "kind",
        "write_id",
        "target",
        "written_at",
        "account_id",
        isnull("reason").alias("accepted"),
        "reason",
        total_fees().alias("fee"),
        *posting.BALANCE_COLUMNS,
    )


def _apply_writes(books: Books, policy: Policy) -> DataFrame:
    with bookkeeping(books, "replay_all_writes", policy) as keeper:
        release, entries = keeper.release, get_unprocessed_entries(books)
        amendments = materialise(get_pending_amendments(books), "amendments")
        changes = materialise(get_pending_changes(books), "changes")
        release.share(
            LOGGED_ENTRIES, release.append(POSTED_ENTRIES, entries.select("entry_id"))
        )
        release.append(HANDLED_AMENDMENTS, amendments.select("amendment_id"))
        release.append(HANDLED_CHANGES, changes.select("change_id"))

        tables = books.read_all()
        evaluated = timeline.evaluate_writes(
            entries, amendments, changes, tables, policy
        )
        decisions = release.split(
            evaluated,
            isnull("reason"),
            "accepted_writes",
            "refused_writes",
            append=True,
        ).read()

        changes = timeline.accepted(changes, "change_id", decisions, OPENING, UPDATE)
        release.append(APPLIED_UPDATES, accounts.last_field_updates(changes))
        master = accounts.with_updates(
            accounts.with_openings(tables["accounts"], changes), changes
        )
        balances = timeline.get_closing_balances(decisions)
        release.replace("accounts", apply_updates(master, balances, "account_id"))
        # An update can overwrite a balance, so fees were debited in event order, not at the end.
        keeper.journal(fee_lines.lines_from_decisions(decisions))

        amendments = timeline.accepted(amendments, "amendment_id", decisions, AMENDMENT)
        entries = timeline.accepted(entries, "entry_id", decisions, TRANSACTION)
        entries = materialise(entries, "accepted")
        amendments = materialise(amendments, "accepted")
        keeper.amend(amendments)
        keeper.log(entries)
        keeper.add_high_values(entries.filter(is_high_value(policy)))
    return decisions
