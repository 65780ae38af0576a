"""Jobs that change the account master and the other master tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from tillbook.operators import accounts, deletes
from tillbook.operators.changes import apply_updates, change_images
from tillbook.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from tillbook.sources.books import Books
from tillbook.sources.journals import (
    APPLIED_UPDATES,
    HANDLED_CHANGES,
    HANDLED_CLOSURES,
    DELETED,
)
from tillbook.sources.release import Release
from tillbook.sources.schemas import ACCOUNT_FIELDS, DEPENDENTS


def open_accounts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Open the requested accounts that have an unused id, known codes and valid balances.

    Rejected requests are written to ``refused_openings`` with their reason.
    """
    books = Books.for_job(spark, input_dir, output_dir)
    with books.release("open_accounts") as release:
        masters = map(books.read, ("accounts", "branches", "products"))
        validated = accounts.validate_openings(
            get_pending_changes(books), *masters, policy
        )
        decisions = release.split(
            validated,
            isnull("reason"),
            "accepted_openings",
            "refused_openings",
            append=True,
        ).read()
        release.append(HANDLED_CHANGES, decisions.select("change_id"))
        release.append("accounts", decisions.filter(isnull("reason")))
    return decisions.select(
        "change_id", "account_id", "branch_id", "product_id", "opened_at", "reason"
    )


def close_accounts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Close accounts on request, unless they have cheques in transit.

    Rejected requests are written to ``refused_closures`` with their outcome. Any other fields in a
    request, such as a forwarding address, remain pending for ``upsert_account_changes``.
    """
    books = Books.for_job(spark, input_dir, output_dir)
    is_accepted = col("outcome") == "CLOSED"
    with books.release("close_accounts") as release:
        changes = get_pending_changes(books)
        validated = accounts.validate_closures(changes, books.read("accounts"))
        decisions = release.split(
            validated, is_accepted, "accepted_closures", "refused_closures", append=True
        ).read()
        release.append(HANDLED_CLOSURES, decisions.select("change_id"))
        null_columns = {name: lit(None) for name in ACCOUNT_FIELDS if name != "status"}
        closures = changes.join(decisions.filter(is_accepted), "change_id", "left_semi")
        release.append(
            APPLIED_UPDATES,
            accounts.last_field_updates(closures.withColumns(null_columns)),
        )
        closed = (
            decisions.filter(is_accepted)
            .select("account_id", "status_after")
            .distinct()
        )
        _update_accounts(books, release, closed, status="status_after")
    return decisions


def upsert_account_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert openings and partial updates into ``accounts`` in time order, without validation."""
    books = Books.for_job(spark, input_dir, output_dir)
    with books.release("upsert_account_changes") as release:
        changes = get_pending_changes(books)
        release.append(HANDLED_CHANGES, changes.select("change_id"))
        release.append(APPLIED_UPDATES, accounts.last_field_updates(changes))
        merged = accounts.upsert_accounts(books.read("accounts"), changes)
        upserted = release.replace("upserted_accounts", merged)
        release.share("accounts", upserted, append=False)
    return upserted.read()


def account_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every account version with its validity period (SCD Type 2) as ``account_history``.

    The first run snapshots the current accounts, and each run appends any new changes. The history
    is rebuilt from the snapshot and changes, so late-arriving changes are ordered correctly.
    """
    books = Books.for_job(spark, input_dir, output_dir)
    with books.release("account_history") as release:
        new_changes = books.requests("account_changes", "history/seen")
        release.append("history/seen", new_changes.select("change_id"))
        if books.has("history/start"):
            snapshot, prior_changes = books.stored("history/start"), books.stored(
                "history/changes"
            )
        else:
            snapshot, prior_changes = books.read("accounts"), new_changes.limit(0)
            release.replace("history/start", snapshot)
            new_changes = get_pending_changes(books)
        changes = (
            release.append("history/changes", new_changes)
            .read()
            .unionByName(prior_changes)
        )
        versions = release.replace(
            "account_history", accounts.history(snapshot, changes)
        )
    return versions.read()


def account_change_preview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return before and after images of the stored accounts that pending updates would change."""
    books = Books(spark, input_dir)
    before = books.read("accounts")
    after = accounts.with_updates(before, get_pending_changes(books))
    return change_images(before, after, "account_id", *ACCOUNT_FIELDS)


def guarded_master_delete(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    per_key: bool = False,
) -> DataFrame:
    """Delete requested products, branches, regions, users and accounts with no dependent rows.

    If any key is still referenced, its whole request is rejected, unless ``per_key`` is set.
    """
    return apply_deletes(Books.for_job(spark, input_dir, output_dir), per_key)


def apply_deletes(books: Books, per_key: bool = False) -> DataFrame:
    """Validate pending delete requests, and apply the accepted ones to the five master tables."""
    with books.release("guarded_master_delete") as release:
        requests = books.requests("delete_requests", DELETED)
        release.append(DELETED, requests.select("request_id").distinct())
        validated = deletes.validate_deletes(
            requests, books.read_all(), atomic=not per_key
        )
        outcomes = release.append("delete_outcomes", validated).read()
        for master in DEPENDENTS:
            release.replace(
                master, deletes.without_deleted(books.stored(master), master, outcomes)
            )
    return outcomes


def repair_balance_order(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Increase uncleared balances that are below the cleared balance, and return the repairs."""
    books = Books.for_job(spark, input_dir, output_dir)
    with books.release("repair_balance_order") as release:
        stored = books.stored("accounts")
        release.replace("accounts", accounts.repair_balances(stored, policy))
        repairs = release.append(
            "balance_repairs", accounts.balance_repairs(stored, policy)
        )
    return repairs.read()


def mark_inoperative_accounts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Mark dormant open accounts as inoperative as of a month, blocking further transactions."""
    books = Books.for_job(spark, input_dir, output_dir)
    with books.release("mark_inoperative_accounts") as release:
        log = books.read("txn_log")
        dormant = accounts.newly_inoperative(books.read("accounts"), log, as_of, policy)
        marked = release.append("inoperative_marks", dormant).read()
        _update_accounts(books, release, marked, status="new_status")
    return marked


def get_pending_changes(books: Books) -> DataFrame:
    """Return the account changes that still need processing.

    Processed closure requests have their status set to null but keep their other fields. Fields
    already set by a later update are masked.
    """
    changes = books.requests("account_changes", HANDLED_CHANGES)
    if books.has(HANDLED_CLOSURES):
        handled_closures = changes.join(
            books.stored(HANDLED_CLOSURES), "change_id", "left_semi"
        )
        remaining_updates = handled_closures.withColumn(
            "status", lit(None).cast("string")
        )
        changes = books.unlisted(changes, "change_id", HANDLED_CLOSURES).unionByName(
            remaining_updates
        )
    if books.has(APPLIED_UPDATES):
        changes = accounts.mask_superseded_fields(
            changes, books.stored(APPLIED_UPDATES)
        )
    return changes


def _update_accounts(
    books: Books, release: Release, rows: DataFrame, **fields: str
) -> None:
    """Publish the account master with each field set from the named column of ``rows``."""
    updates = rows.select(
        "account_id", *(col(source).alias(target) for target, source in fields.items())
    )
    release.replace(
        "accounts", apply_updates(books.stored("accounts"), updates, "account_id")
    )
