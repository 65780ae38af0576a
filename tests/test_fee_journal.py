"""Test that net journal fees match the fees due on the final transaction log, regardless of job order."""

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from itertools import permutations
from operator import itemgetter

import pytest

from tests.bank import MANAGER, account, make_amendment, make_entry, make_txn
from tests.checks import assert_matches_sql, index_by, to_tuples
from tests.serial import BALANCE_COLUMNS, round_to_cents, effect
from tillbook import Books
from tillbook.catalog import get_job_sql
from tillbook.plans import corrections, feed, fees
from tillbook.plans.loading import load_bank_tables
from tillbook.plans.replay import replay_all_writes
from tillbook.streaming.feed import stream_ledger

# All transactions are in March. Feed entries fall before, between and after the logged rows,
# and one has insufficient funds.
TABLES = {
    "accounts": [account(101, 500_000), account(102, 200_000), account(103, None)],
    "txn_log": [
        make_txn(1, "CW", 60_000, "2024-03-05 09:00", user_id=MANAGER),
        *(make_txn(n, "cw ", 10, f"2024-03-1{n}") for n in range(2, 8)),
        make_txn(8, "CW", 45_000, "2024-03-07", 102, user_id=MANAGER),
        make_txn(9, "CW", 70_000, "2024-03-07", 103),
        make_txn(10, "CW", 70_000, "2024-03-07", 404),
    ],
    "txn_feed": [
        make_entry(1, "CD", 10, "2024-03-01"),
        make_entry(2, "CW", 5000, "2024-03-05 12:00"),
        make_entry(3, "CW", 10_000, "2024-03-07", 102),
        make_entry(4, "CW", 900_000, "2024-03-30", 102),
    ],
    "txn_amendments": [
        make_amendment(1, 1, 40_000),
        make_amendment(2, 8, 52_000),
        make_amendment(3, 404, 1),
    ],
}
FINAL_FEES = {
    **{(101, date(2024, 3, day), "ACTIVITY"): 50 for day in (14, 15, 16, 17)},
    (102, date(2024, 3, 7), "WITHDRAWAL"): 120,
    (103, date(2024, 3, 7), "WITHDRAWAL"): 200,
}


def stream_and_log(spark, folder: str, out: str) -> None:
    stream_ledger(spark, folder, out)
    feed.append_feed_to_log(spark, folder, out)


def amend_and_repost(spark, folder: str, out: str) -> None:
    corrections.amend_transactions(spark, folder, out, repost=True)


POSTING_MODES = {
    "batch": (feed.post_incoming_transactions, corrections.post_amendments_with_fees),
    "stream": (stream_and_log, corrections.post_amendments_with_fees),
    "atomic, amended without fees": (feed.post_atomic_batches, amend_and_repost),
    "replay": (replay_all_writes,),
}


def read_txn_log(books: Books) -> list[dict]:
    return books.read("txn_log").toArrow().to_pylist()


def compute_fees_from_log(books: Books) -> dict:
    known_accounts = index_by(books.stored("accounts"), "account_id")
    fees_due = Counter()
    monthly_counts = Counter()
    daily_withdrawals = defaultdict(Decimal)
    for row in sorted(read_txn_log(books), key=itemgetter("txn_ts")):
        account_id = row["account_id"]
        day = row["txn_ts"].date()
        monthly_counts[account_id, day.replace(day=1)] += 1
        fees_due[account_id, day, "ACTIVITY"] += 50 * (
            monthly_counts[account_id, day.replace(day=1)] > 5
        )
        daily_withdrawals[account_id, day] += row["amount"] * (row["txn_type"] == "CW")
        fees_due[account_id, day, "WITHDRAWAL"] = round_to_cents(
            (daily_withdrawals[account_id, day] - 50_000) / 100
        )
    return {
        key: fee
        for key, fee in fees_due.items()
        if fee > 0 and key[0] in known_accounts
    }


def compute_net_fees(books: Books) -> dict:
    net_fees = Counter()
    for *key, amount, _ in to_tuples(books.stored("fee_journal")):
        net_fees[tuple(key)] += amount
    return {key: amount for key, amount in net_fees.items() if amount}


def assert_balances_reconcile(before: Books, after: Books) -> None:
    balance_deltas = Counter()
    for books, sign in ((before, -1), (after, 1)):
        for row in read_txn_log(books):
            balance_deltas[row["account_id"]] += sign * effect(row)
    for (account_id, *_), fee in compute_net_fees(after).items():
        balance_deltas[account_id] -= fee
    expected = {
        account_id: tuple(
            balance and balance + balance_deltas[account_id] for balance in balances
        )
        for account_id, balances in index_by(
            before.stored("accounts"), "account_id", *BALANCE_COLUMNS
        ).items()
    }
    assert (
        index_by(after.stored("accounts"), "account_id", *BALANCE_COLUMNS) == expected
    )


@pytest.mark.parametrize("path", POSTING_MODES)
def test_posting_amendment_and_month_end_jobs_reconcile_in_any_order(
    spark, bank, out, path
):
    folder = bank(**TABLES)

    def run_and_verify(run_id: int, jobs: tuple) -> None:
        for job in jobs:
            job(spark, folder, f"{out}-{run_id}")
        books = Books(spark, f"{out}-{run_id}")
        assert (
            compute_net_fees(books) == compute_fees_from_log(books) == FINAL_FEES
        ), jobs
        assert_balances_reconcile(Books(spark, folder), books)

    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                run_and_verify,
                range(6),
                permutations((*POSTING_MODES[path], fees.month_end_fee_run)),
            )
        )


def test_month_end_does_not_reverse_refunds(spark, bank, out):
    withdrawal = [make_entry(1, "CW", 60_000, "2024-03-05", user_id=MANAGER)]
    folder = bank(txn_feed=withdrawal, txn_amendments=[make_amendment(1, 1, 50_000)])
    for job in (*POSTING_MODES["batch"], fees.month_end_fee_run):
        result = job(spark, folder, out)
    books = Books(spark, out)
    assert result.isEmpty()
    assert (
        index_by(books.stored("accounts"), "account_id", "cleared_balance")[101]
        == 50_000
    )
    assert index_by(books.stored("fee_journal"), "job", "amount") == {
        "post_incoming_transactions": 100,
        "post_amendments_with_fees": -100,
    }


def test_fee_journal_matches_sql_for_any_run_order(spark, messy_bank, out):
    def run_and_verify(order: tuple) -> None:
        folder = f"{out}-{'-'.join(order)}"
        result = fees.fee_journal(spark, messy_bank, folder, runs=",".join(order))
        assert assert_matches_sql(result, messy_bank, get_job_sql(fees.fee_journal))

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(run_and_verify, permutations(("log", "feed", "amendments"))))


def test_restart_and_rerun_append_only_missing_rows(spark, bank, out, monkeypatch):
    def interrupted_feed_handler(journal_writer) -> None:
        fees._journal_feed(journal_writer)
        raise InterruptedError

    folder = bank(**TABLES)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(fees._JOURNAL_HANDLERS, "feed", interrupted_feed_handler)
        fees.fee_journal(spark, folder, out)
    interrupted_books = Books(spark, out)
    assert compute_net_fees(interrupted_books) == compute_fees_from_log(
        interrupted_books
    )

    snapshots = [Counter(to_tuples(interrupted_books.stored("fee_journal")))]
    for _ in range(2):
        assert_matches_sql(
            fees.fee_journal(spark, folder, out), folder, get_job_sql(fees.fee_journal)
        )
        snapshots.append(Counter(to_tuples(Books(spark, out).stored("fee_journal"))))
    assert snapshots[0] < snapshots[1] == snapshots[2]
    assert (
        101,
        date(2024, 3, 5),
        "WITHDRAWAL",
        -150,
        "fee_journal:amendments",
    ) in snapshots[2]
    assert_balances_reconcile(Books(spark, folder), Books(spark, out))


def test_prepaid_fees_are_charged_once_and_refunded_on_rejection(spark, bank, out):
    over_limit_amendment = make_amendment(4, 2, 99_000)
    folder = bank(
        **TABLES | {"txn_amendments": [*TABLES["txn_amendments"], over_limit_amendment]}
    )
    for job in (load_bank_tables, fees.fee_journal):
        job(spark, folder, out)
    prepaid_fees = compute_net_fees(Books(spark, out))
    assert prepaid_fees[102, date(2024, 3, 30), "WITHDRAWAL"] == 8500
    assert prepaid_fees[101, date(2024, 3, 12), "WITHDRAWAL"] == 490

    for job in POSTING_MODES["batch"]:
        job(spark, folder, out)
    assert compute_net_fees(Books(spark, out)) == FINAL_FEES
    assert_balances_reconcile(Books(spark, folder), Books(spark, out))


def test_unknown_run_raises_without_publishing(spark, bank, out):
    with pytest.raises(ValueError, match="choose from log, feed, amendments"):
        fees.fee_journal(spark, bank(), out, runs="log,loans")
    assert not Books(spark, out).published
