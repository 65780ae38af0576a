"""Jobs that validate and post the incoming transaction feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tillbook.functions.fees import total_fees
from tillbook.functions.money import or_zero, signed_amount, total
from tillbook.functions.rules import Rule
from tillbook.operators import atomic, batches, fee_lines, ledger, posting, validation
from tillbook.plans.bookkeeping import Bookkeeper, bookkeeping
from tillbook.plans.requests import (
    get_pending_entries,
    require_up_to_date_balances,
    get_unprocessed_entries,
)
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.skew import lookup
from tillbook.sources.books import Books
from tillbook.sources.journals import LOGGED_ENTRIES, POSTED_ENTRIES
from tillbook.sources.schemas import TXN_FIELDS
from tillbook.sources.scratch import materialise


def post_incoming_transactions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: Policy = DEFAULT_POLICY,
    extra_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Run the feed through the full rule chain and return the decision for each entry.

    Accepted entries are appended to ``txn_log`` and posted to ``accounts``, with high-value ones
    copied to ``high_value_txns``. Rejected ones are written to ``refused_entries`` with the reason.
    """
    decisions = _post_feed(
        Books.for_job(spark, input_dir, output_dir), policy, extra_rules
    )
    return decisions.select(
        "entry_id",
        "account_id",
        "reason",
        "high_value",
        "activity_fee",
        "withdrawal_fee",
        *posting.BALANCE_COLUMNS,
    )


def ledger_account_snapshot(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: Policy = DEFAULT_POLICY,
    extra_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Run the feed through the full rule chain and return the outcome for each account.

    Publishes the same tables as ``post_incoming_transactions``.
    """
    books = Books.for_job(spark, input_dir, output_dir)
    accounts_before = books.read("accounts")
    return ledger.build_account_outcomes(
        accounts_before, _post_feed(books, policy, extra_rules)
    )


def validate_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: Policy = DEFAULT_POLICY,
    extra_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Label each pending entry with every rule it violates, without posting it.

    Entries are split into ``valid_entries`` and ``invalid_entries``.
    """
    books = Books.for_job(spark, input_dir, output_dir)
    with books.release("validate_feed") as release:
        labelled = _label_feed_entries(books, policy, extra_rules)
        output = release.split(
            labelled, col("valid"), "valid_entries", "invalid_entries"
        )
    return output.read().select("entry_id", "account_id", "txn_ts", "reasons", "valid")


def validate_feed_batches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: Policy = DEFAULT_POLICY,
    extra_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Validate pending batches, failing the entire batch if any of its entries is invalid.

    Entries are split into ``valid_batches`` and ``invalid_batches``.
    """
    books = Books.for_job(spark, input_dir, output_dir)
    with books.release("validate_feed_batches") as release:
        labelled = materialise(
            _label_feed_entries(books, policy, extra_rules), "labelled"
        )
        batch_results = release.replace(
            "batch_verdicts", validation.validate_batches(labelled)
        ).read()
        entries_with_status = validation.with_batch_status(labelled, batch_results)
        release.split(
            entries_with_status, col("committed"), "valid_batches", "invalid_batches"
        )
    return batch_results


def replay_atomic_batches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Post batches atomically in batch order. A rollback affects the funds available to later ones.

    Committed batches update both balances in ``accounts``, and entries are split into
    ``committed_batches`` and ``undone_batches``. The log is written separately by
    ``append_feed_to_log``, which appends only the committed entries.
    """
    books = Books.for_job(spark, input_dir, output_dir)
    require_up_to_date_balances(books)
    with bookkeeping(books, "replay_atomic_batches", policy) as bookkeeper:
        release = bookkeeper.release
        entries = materialise(get_pending_entries(books, POSTED_ENTRIES), "entries")
        release.append(POSTED_ENTRIES, entries.select("entry_id"))
        replayed = batches.replay_batches(entries, books.read("accounts"), policy)
        batch_results = release.append("replayed_batches", replayed).read()
        entries_with_status = validation.with_batch_status(entries, batch_results)
        decisions = release.split(
            entries_with_status,
            col("committed"),
            "committed_batches",
            "undone_batches",
            append=True,
        ).read()
        release.append(
            LOGGED_ENTRIES, decisions.filter(~col("committed")).select("entry_id")
        )
        bookkeeper.move(decisions.filter("committed"), signed_amount())
    return batch_results


def post_atomic_batches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Post each batch atomically through the full rule chain, in submission order.

    Committed batches are published as in ``post_incoming_transactions``. A rolled-back batch does
    not count towards limits or incur fees, and is written in full to ``refused_batches`` with the
    rule that failed.
    """
    books = Books.for_job(spark, input_dir, output_dir)
    with bookkeeping(books, "post_atomic_batches", policy) as bookkeeper:
        release = bookkeeper.release
        entries = get_unprocessed_entries(books)
        accounts = books.read("accounts")
        release.share(
            LOGGED_ENTRIES, release.append(POSTED_ENTRIES, entries.select("entry_id"))
        )
        screened = atomic.screen_batches(entries, accounts, policy)
        logged_usage = materialise(
            ledger.compute_logged_usage(books.read("txn_log"), entries), "tallies"
        )
        state = ledger.build_account_state(accounts, entries).unionByName(
            ledger.usage_to_state(logged_usage)
        )
        batch_results = atomic.evaluate_batches(
            screened, materialise(state, "state"), policy
        )
        batch_results = materialise(batch_results, "verdicts")

        entries_with_status = lookup(
            screened.drop("shared", "flaw"),
            batch_results,
            "batch_id",
            row_id="entry_id",
        )
        release.append(
            "refused_batches",
            entries_with_status.filter(~col("committed")).drop("committed"),
        )
        committed = materialise(
            entries_with_status.filter("committed").select(
                *entries.columns, "batch_at"
            ),
            "kept",
        )
        evaluated = ledger.post_entries(
            committed, accounts, logged_usage, atomic.ENTRY_ORDER, policy
        )
        decisions = _publish_decisions(bookkeeper, evaluated.drop("batch_at"))
        fees = decisions.groupBy("batch_id").agg(total(total_fees()).alias("fees"))
        results_with_fees = batch_results.join(fees, "batch_id", "left").withColumn(
            "fees", or_zero("fees")
        )
        outcomes = release.append("batch_outcomes", results_with_fees)
    return outcomes.read().drop("reason")


def append_feed_to_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Append the feed to the log without validation, assigning gapless IDs in arrival order.

    ``appended_entries`` records the ID assigned to each entry.
    """
    books = Books.for_job(spark, input_dir, output_dir)
    with bookkeeping(books, "append_feed_to_log", policy) as bookkeeper:
        entries = materialise(get_pending_entries(books, LOGGED_ENTRIES), "entries")
        bookkeeper.release.append(LOGGED_ENTRIES, entries.select("entry_id"))
        appended = bookkeeper.log(entries, listed_in="appended_entries")
    return appended.read()


def route_high_value(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    keep_in_log: bool = False,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Route high-value entries to ``high_value_txns`` and the rest to ``txn_log``, unvalidated.

    With ``keep_in_log``, high-value entries are written to both tables and returned once per table.
    """
    books = Books.for_job(spark, input_dir, output_dir)
    with bookkeeping(books, "route_high_value", policy) as bookkeeper:
        routes = posting.route_by_value(
            get_pending_entries(books, LOGGED_ENTRIES), policy, keep_in_log
        )
        routed = bookkeeper.release.append("routed_entries", routes).read()
        bookkeeper.release.append(LOGGED_ENTRIES, routed.select("entry_id"))
        bookkeeper.log(routed.filter(col("destination") == "txn_log"))
        bookkeeper.add_high_values(
            routed.filter(col("destination") == "high_value_txns")
        )
    return routed.select("entry_id", "destination", *TXN_FIELDS)


def post_balances(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Post the feed to both balances of every account in bulk, without validation or fees.

    Appends one row to ``bulk_postings`` for each account that had entries.
    """
    books = Books.for_job(spark, input_dir, output_dir)
    with books.release("post_balances") as release:
        entries = get_pending_entries(books, POSTED_ENTRIES)
        accounts = books.stored("accounts")
        release.append(POSTED_ENTRIES, entries.select("entry_id"))
        posted = release.replace(
            "last_bulk_run", posting.post_in_bulk(accounts, entries)
        ).read()
        release.append("bulk_postings", posted.filter(col("entry_count") > 0))
        release.replace(
            "accounts",
            posting.apply_balance_changes(accounts, posted, col("net_amount")),
        )
    return posted


def withdrawal_funds_check(
    spark: SparkSession, input_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List pending withdrawals that the stored balance cannot cover, with the shortfall."""
    books = Books(spark, input_dir)
    require_up_to_date_balances(books)
    entries = get_pending_entries(books, POSTED_ENTRIES)
    return validation.find_unfunded_withdrawals(entries, books.read("accounts"), policy)


def _label_feed_entries(
    books: Books, policy: Policy, extra_rules: Sequence[Rule]
) -> DataFrame:
    entries = materialise(
        get_pending_entries(books, POSTED_ENTRIES, LOGGED_ENTRIES), "entries"
    )
    accounts = books.read("accounts")
    txn_log = books.read("txn_log")
    return validation.label_entries(entries, accounts, txn_log, policy, extra_rules)


def _post_feed(books: Books, policy: Policy, extra_rules: Sequence[Rule]) -> DataFrame:
    with bookkeeping(books, "post_incoming_transactions", policy) as bookkeeper:
        release = bookkeeper.release
        entries = get_unprocessed_entries(books)
        release.share(
            LOGGED_ENTRIES, release.append(POSTED_ENTRIES, entries.select("entry_id"))
        )
        logged_usage = ledger.compute_logged_usage(books.read("txn_log"), entries)
        evaluated = ledger.post_entries(
            entries,
            books.read("accounts"),
            logged_usage,
            ledger.TIME_ORDER,
            policy,
            extra_rules,
        )
        return _publish_decisions(bookkeeper, evaluated)


def _publish_decisions(bookkeeper: Bookkeeper, evaluated: DataFrame) -> DataFrame:
    """Write the rule chain's decisions, post accepted entries and return the stored decisions."""
    decisions = bookkeeper.release.split(
        evaluated, isnull("reason"), "accepted_entries", "refused_entries", append=True
    ).read()
    accepted = decisions.filter(isnull("reason"))
    bookkeeper.charge(fee_lines.lines_from_decisions(accepted))
    bookkeeper.move(accepted, signed_amount())
    bookkeeper.log(accepted)
    bookkeeper.add_high_values(accepted.filter("high_value"))
    return decisions
