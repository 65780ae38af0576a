"""Test that consecutive jobs on the same tables keep the log and balances consistent, or raise."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.bank import MANAGER, make_amendment, make_entry, make_txn, update
from tests.checks import index_by, to_tuples
from tests.test_streaming import FileProducer
from tillbook import Books
from tillbook.functions.money import signed_amount
from tillbook.plans import corrections, feed, masters
from tillbook.plans.audits import high_value_reconciliation
from tillbook.plans.fees import month_end_fee_run
from tillbook.plans.loading import load_bank_tables
from tillbook.plans.replay import replay_all_writes
from tillbook.sources.journals import OutOfSyncError
from tillbook.streaming.feed import stream_ledger


def compute_total_deltas(spark, input_dir: str, out: str) -> tuple:
    """Return the net changes in the transaction log total and the total cleared balance."""

    def compute_totals(books: Books) -> list:
        measures = (("txn_log", signed_amount()), ("accounts", "cleared_balance"))
        return [
            books.read(table).agg(F.sum(column)).first()[0] or 0
            for table, column in measures
        ]

    before, after = (compute_totals(Books(spark, path)) for path in (input_dir, out))
    return after[0] - before[0], after[1] - before[1]


def stored(spark, out: str, *columns: str):
    return index_by(Books(spark, out).stored("accounts"), "account_id", *columns)[101]


@pytest.mark.parametrize(
    "merge", [corrections.amend_transactions, corrections.merge_amendments_with_images]
)
def test_corrections_merged_into_log_are_reposted_later(spark, bank, out, merge):
    txns = [make_txn(1, "CD", 5000, "2024-03-01", user_id=MANAGER)]
    first_amendment = make_amendment(1, 1, 9000)
    merge(spark, bank(txn_log=txns, txn_amendments=[first_amendment]), out)
    input_dir = bank(
        txn_log=txns, txn_amendments=[first_amendment, make_amendment(2, 1, 9500)]
    )
    reposted_df = corrections.repost_amended_balances(spark, input_dir, out)
    assert to_tuples(reposted_df) == [(101, 1, 4500, 104_500, 104_500)]
    assert corrections.repost_amended_balances(spark, input_dir, out).isEmpty()
    assert compute_total_deltas(spark, input_dir, out) == (4500, 4500)


def test_reload_does_not_overwrite_posted_transactions(spark, bank, out):
    input_dir = bank(txn_feed=[make_entry(1, "CD", 500)])
    load_bank_tables(spark, input_dir, out)
    feed.post_incoming_transactions(spark, input_dir, out)
    with pytest.raises(OutOfSyncError, match="posted_entries"):
        load_bank_tables(spark, input_dir, out)
    load_bank_tables(spark, out, out)
    assert compute_total_deltas(spark, input_dir, out) == (500, 500)


def test_upsert_after_closure_preserves_change_order(spark, bank, out):
    changes = [
        update(1, 101, "2024-04-19", status="O", holder_name="New Name"),
        update(2, 101, "2024-04-20", status="C", address="Forwarding"),
        update(3, 123, status="C"),
    ]
    masters.close_accounts(spark, bank(account_changes=changes), out)
    upserted_df = masters.upsert_account_changes(
        spark, bank(account_changes=changes), out
    )
    assert stored(spark, out, "status", "address", "holder_name") == (
        "C",
        "Forwarding",
        "New Name",
    )
    assert index_by(upserted_df, "account_id", "status")[123] == "O"

    late_change = update(
        4, 101, "2024-04-19 12:00", address="Outdated", holder_name="Newer Name"
    )
    masters.upsert_account_changes(
        spark, bank(account_changes=[*changes, late_change]), out
    )
    assert stored(spark, out, "address", "holder_name") == ("Forwarding", "Newer Name")


def test_rolled_back_batches_are_not_appended_to_log(spark, bank, out):
    input_dir = bank(txn_feed=[make_entry(1, "CW", 9_000_000), make_entry(2, "CD", 70)])
    feed.replay_atomic_batches(spark, input_dir, out)
    feed.append_feed_to_log(spark, input_dir, out)
    assert compute_total_deltas(spark, input_dir, out) == (70, 70)


def test_logged_but_unposted_entries_raise_out_of_sync_error(spark, bank, out):
    input_dir = bank(txn_feed=[make_entry(1, "CD", 70)])
    feed.route_high_value(spark, input_dir, out)
    posting_jobs = (feed.post_incoming_transactions, feed.post_atomic_batches)
    for job in (
        *posting_jobs,
        feed.replay_atomic_batches,
        replay_all_writes,
        stream_ledger,
    ):
        with pytest.raises(OutOfSyncError, match="1 entries .* Run post_balances"):
            job(spark, input_dir, out)
    for _ in range(2):
        feed.post_balances(spark, input_dir, out)
    assert compute_total_deltas(spark, input_dir, out) == (70, 70)
    assert index_by(
        Books(spark, out).stored("bulk_postings"), "account_id", "net_amount"
    ) == {101: 70}


def test_streaming_and_batch_jobs_keep_balances_consistent(spark, bank, out):
    march_txns = [make_txn(day, "CW", 0, f"2024-03-0{day}") for day in range(1, 9)]
    input_dir = bank(txn_log=march_txns, txn_feed=None)
    rows = [
        make_entry(1, "CD", 10),
        make_entry(2, "CD", 10),
        make_entry(3, "CW", 98_900),
        make_entry(4, "CW", 60_000),
    ]
    producer = FileProducer(input_dir, "txn_feed", rows, files=4)
    producer.send(1)
    stream_ledger(spark, input_dir, out)
    month_end_fee_run(spark, input_dir, out)
    with pytest.raises(OutOfSyncError, match="Run append_feed_to_log"):
        month_end_fee_run(spark, input_dir, out, month=date(2024, 4, 1))
    feed.append_feed_to_log(spark, input_dir, out)
    producer.send(1)
    feed.post_incoming_transactions(spark, input_dir, out)
    producer.send(2)

    decisions = index_by(
        stream_ledger(spark, input_dir, out), "entry_id", "accepted", "cleared_balance"
    )
    assert decisions == {1: (True, 100_010), 3: (False, 99_870), 4: (True, 39_770)}
    feed.append_feed_to_log(spark, input_dir, out)
    month_end_fee_run(spark, input_dir, out, month=date(2024, 4, 1))
    assert compute_total_deltas(spark, input_dir, out) == (-59_980, -59_980 - 150 - 100)


@pytest.mark.parametrize(
    "merge", [corrections.amend_transactions, corrections.merge_amendments_with_images]
)
def test_funds_checks_raise_until_corrections_are_reposted(spark, bank, out, merge):
    input_dir = bank(
        txn_log=[make_txn(1, "CD", 90_000, "2024-03-01", user_id=MANAGER)],
        txn_amendments=[make_amendment(1, 1, 900)],
        txn_feed=[make_entry(1, "CW", 45_000)],
    )
    merge(spark, input_dir, out)
    for job in (
        *(feed.post_incoming_transactions, feed.ledger_account_snapshot, stream_ledger),
        *(
            feed.post_atomic_batches,
            feed.replay_atomic_batches,
            feed.withdrawal_funds_check,
        ),
        *(corrections.post_amendments_with_fees, replay_all_writes),
    ):
        with pytest.raises(
            OutOfSyncError, match="1 corrections .* Run repost_amended_balances"
        ):
            job(spark, out)
    corrections.repost_amended_balances(spark, input_dir, out)
    decisions_df = feed.post_incoming_transactions(spark, input_dir, out)
    assert to_tuples(decisions_df.select("reason", "cleared_balance")) == [
        ("INSUFFICIENT_FUNDS", 10_900)
    ]


@pytest.mark.parametrize(
    "job",
    [
        corrections.amend_transactions,
        corrections.merge_amendments_with_images,
        corrections.repost_amended_balances,
        corrections.post_amendments_with_fees,
        replay_all_writes,
    ],
)
def test_amendment_jobs_keep_high_value_txns_in_sync(spark, bank, out, job):
    amounts = {1: (90_000, 900), 2: (80_000, 85_000), 3: (500, 60_000)}
    txns = [
        make_txn(n, "CD", old, f"2024-0{n}-01", user_id=MANAGER)
        for n, (old, _) in amounts.items()
    ]
    high_value_txns = [*txns[:2], make_txn(7, "CD", 70_000, "2024-03-09")]
    amendments = [make_amendment(n, n, new) for n, (_, new) in amounts.items()]
    job(
        spark,
        bank(txn_log=txns, high_value_txns=high_value_txns, txn_amendments=amendments),
        out,
    )
    reconciled = index_by(
        high_value_reconciliation(spark, out), "high_value_id", "amount", "log_txn_id"
    )
    assert reconciled == {2: (85_000, 2), 7: (70_000, None), 8: (60_000, 3)}
