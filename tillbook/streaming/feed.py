"""Streaming jobs over the feed of incoming transactions.

No watermark is used: entries can be backdated by months, duplicates can arrive at any time, and
each entry must be processed exactly once. The ``seen`` module deduplicates by ID, and ``days``
closes daily windows without dropping late data.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from tillbook.functions.codes import CASH_WITHDRAWAL, is_type
from tillbook.functions.fees import total_fees
from tillbook.functions.money import or_zero, signed_amount
from tillbook.functions.rules import Rule
from tillbook.operators import branches, fee_lines, fees, ledger, posting, validation
from tillbook.plans.bookkeeping import Bookkeeper
from tillbook.plans.requests import require_up_to_date_balances
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.sources.books import Books
from tillbook.sources.journals import LOGGED_ENTRIES, POSTED_ENTRIES
from tillbook.sources.release import Release
from tillbook.sources.scratch import materialise
from tillbook.streaming.days import DailyWindowAggregator
from tillbook.streaming.runner import (
    Pace,
    merge_totals,
    upsert_table,
    read_stream,
    run_stream,
)
from tillbook.streaming.seen import deduplicate_stream

_ACCOUNT_DAY_KEY = ["account_id", "txn_date"]


def stream_validate_and_route(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
    policy: Policy = DEFAULT_POLICY,
    extra_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Validate each incoming entry and route it to the accepted or rejected output.

    The outputs are ``screened_accepted``, ``screened_rejected`` and ``screened_high_value``, which
    gets a copy of each accepted high-value entry. Balances and count limits are not checked.
    """
    books = Books.for_job(spark, input_dir, output_dir)

    def process_batch(release: Release, entries: DataFrame) -> None:
        validated_entries = validation.validate_entries_independently(
            entries, books.read("accounts"), policy, extra_rules
        )
        _route_decisions(release, "screened", validated_entries)

    entries = _deduplicate_feed(read_stream(books, "txn_feed", pace))
    run_stream(books, "stream_validate_and_route", entries, process_batch, pace)
    return _read_routed_decisions(books, "screened").select(
        "entry_id",
        "account_id",
        "txn_ts",
        "amount",
        "destination",
        "reason",
        "high_value",
    )


def stream_ledger(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
    policy: Policy = DEFAULT_POLICY,
    extra_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Accept or reject each entry in arrival order, updating balances, limit usage and fees.

    The outputs are ``ledger_accepted``, ``ledger_rejected`` and ``ledger_high_value``. State is
    published with them: balances in ``accounts`` itself, and limit usage in ``ledger_tallies``.
    Spark's keyed state would send all of an account's entries through one task; state tables let a
    skewed account be split. ``append_feed_to_log`` then logs only the accepted entries.
    """
    books = Books.for_job(spark, input_dir, output_dir)
    require_up_to_date_balances(books)
    # The stream deduplicates its own entries, so only look up those posted before it started.
    initial_snapshot = Books.for_job(spark, input_dir, books.folder)

    def process_batch(release: Release, entries: DataFrame) -> None:
        if initial_snapshot.has(POSTED_ENTRIES):
            entries = materialise(
                initial_snapshot.unlisted(entries, "entry_id", POSTED_ENTRIES),
                "entries",
            )
        release.append(POSTED_ENTRIES, entries.select("entry_id"))
        usage = _read_prior_usage(books, entries)
        accounts = books.read("accounts")
        sort_order = posting.ARRIVAL_ORDER
        posting_results = ledger.post_entries(
            entries, accounts, usage, sort_order, policy, extra_rules
        )
        decisions = _route_decisions(release, "ledger", posting_results)
        accepted = decisions.filter(isnull("reason"))
        release.append(
            LOGGED_ENTRIES, decisions.filter(isnotnull("reason")).select("entry_id")
        )
        usage = ledger.update_usage(usage, accepted)
        upsert_table(books, release, "ledger_tallies", usage, ledger.USAGE_KEY)

        bookkeeper = Bookkeeper(books, release, "stream_ledger", policy)
        bookkeeper.count_ahead(accepted)
        bookkeeper.charge(fee_lines.lines_from_decisions(accepted))
        bookkeeper.move(accepted, signed_amount())
        bookkeeper.finish()

    entries = _deduplicate_feed(read_stream(books, "txn_feed", pace))
    run_stream(books, "stream_ledger", entries, process_batch, pace)
    return _read_routed_decisions(books, "ledger").select(
        "entry_id",
        "account_id",
        isnull("reason").alias("accepted"),
        total_fees().alias("fee"),
        *posting.BALANCE_COLUMNS,
    )


def stream_daily_withdrawals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
    policy: Policy = DEFAULT_POLICY,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Maintain ``daily_withdrawals``: cash withdrawals, limit check and fee per account and day.

    If ``lateness`` is set, use a ``DailyWindowAggregator`` under ``withdrawal_days`` instead, so a
    micro-batch rewrites only the open days. The result includes late entries and is the same.
    """
    books = Books.for_job(spark, input_dir, output_dir)
    if lateness is not None:
        totals = _aggregate_withdrawals_by_daily_window(books, lateness, pace)
        return fees.check_daily_limits(totals, policy).drop("withdrawn")

    def process_batch(release: Release, entries: DataFrame) -> None:
        totals = merge_totals(
            books,
            "daily_withdrawals",
            fees.withdrawal_totals(entries),
            _ACCOUNT_DAY_KEY,
        )
        release.replace("daily_withdrawals", fees.check_daily_limits(totals, policy))

    withdrawals = read_stream(books, "txn_feed", pace).filter(is_type(CASH_WITHDRAWAL))
    entries = _deduplicate_feed(withdrawals, "txn_type", "amount")
    run_stream(books, "stream_daily_withdrawals", entries, process_batch, pace)
    return books.stored("daily_withdrawals").drop("withdrawn")


def stream_day_close(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
    lateness: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Finalise each branch's daily totals at the cut-off, routing late entries to a side table.

    Uses a ``DailyWindowAggregator`` under ``branch_days``. Returns each day's transaction count and
    net cash, whether it is ``closed``, and the same two metrics for its late entries.
    """
    books = Books.for_job(spark, input_dir, output_dir)
    aggregator = DailyWindowAggregator(
        books, "branch_days", "branch_id", branches.daily_cash, lateness
    )
    aggregator.run("stream_day_close", pace)
    join_keys = ["branch_id", "txn_date"]
    late_columns = ("late_count", "late_net_cash")
    on_time_totals = aggregator.stored("closed").unionByName(aggregator.stored("open"))
    late_totals = branches.daily_cash(aggregator.stored("late")).toDF(
        *join_keys, *late_columns
    )
    return on_time_totals.join(late_totals, join_keys, "full").select(
        *join_keys,
        aggregator.is_closed().alias("closed"),
        *(
            or_zero(name).alias(name)
            for name in ("txn_count", "net_cash", *late_columns)
        ),
    )


def stream_monthly_limits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Maintain ``monthly_limits``: month-to-date usage per account, with the log as a baseline."""
    books = Books.for_job(spark, input_dir, output_dir)
    # Store the baseline once, so micro-batches neither rescan the log nor double-count entries.
    if not books.has("monthly_limits_base"):
        with books.release("stream_monthly_limits") as release:
            release.replace(
                "monthly_limits_base", fees.monthly_counts(books.read("txn_log"))
            )

    def process_batch(release: Release, entries: DataFrame) -> None:
        key_columns = ["account_id", "month_start"]
        monthly_counts = merge_totals(
            books, "monthly_limits_counts", fees.monthly_counts(entries), key_columns
        )
        monthly_counts = release.replace("monthly_limits_counts", monthly_counts).read()
        limits = fees.check_monthly_limits(
            books.stored("monthly_limits_base"), monthly_counts, policy
        )
        release.replace("monthly_limits", limits)

    entries = _deduplicate_feed(read_stream(books, "txn_feed", pace), "txn_type")
    run_stream(books, "stream_monthly_limits", entries, process_batch, pace)
    return books.stored("monthly_limits")


def _aggregate_withdrawals_by_daily_window(
    books: Books, lateness: timedelta, pace: Pace
) -> DataFrame:
    name = "withdrawal_days"
    is_withdrawal = is_type(CASH_WITHDRAWAL)
    aggregator = DailyWindowAggregator(
        books, name, "account_id", fees.withdrawal_totals, lateness, is_withdrawal
    )
    aggregator.run("stream_daily_withdrawals_closing", pace)
    totals = fees.withdrawal_totals(aggregator.stored("late")).unionByName(
        aggregator.stored("open")
    )
    return merge_totals(books, f"{name}/closed", totals, _ACCOUNT_DAY_KEY)


def _read_prior_usage(books: Books, entries: DataFrame) -> DataFrame:
    """Read the limit usage from earlier micro-batches that is relevant to these entries."""
    if not books.has("ledger_tallies"):
        return ledger.compute_usage(entries.limit(0))
    return materialise(
        ledger.filter_relevant_usage(books.stored("ledger_tallies"), entries), "tallies"
    )


def _deduplicate_feed(feed: DataFrame, *extra_columns: str) -> DataFrame:
    """Fill missing timestamps and deduplicate by ``entry_id``, keeping the first arrival.

    If ``extra_columns`` are given, select only those, ``entry_id``, ``account_id`` and ``txn_ts``.
    """
    entries = posting.fill_missing_txn_ts(feed)
    if extra_columns:
        entries = entries.select("entry_id", "account_id", "txn_ts", *extra_columns)
    return deduplicate_stream(entries, "entry_id")


def _route_decisions(release: Release, prefix: str, decisions: DataFrame) -> DataFrame:
    """Append decisions to the accepted, rejected and high-value outputs, and read them back."""
    output_tables = (f"{prefix}_accepted", f"{prefix}_rejected")
    stored_decisions = release.split(
        decisions, isnull("reason"), *output_tables, append=True
    ).read()
    release.append(f"{prefix}_high_value", stored_decisions.filter("high_value"))
    return stored_decisions


def _read_routed_decisions(books: Books, prefix: str) -> DataFrame:
    return books.stored(f"{prefix}_accepted").unionByName(
        books.stored(f"{prefix}_rejected")
    )
