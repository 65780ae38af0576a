import random

import pytest

from tests.bank import account, make_entry
from tests.checks import assert_same_rows, index_by, to_tuples
from tests.serial import BALANCE_COLUMNS, SerialBank
from tillbook import Books
from tillbook.operators import batches
from tillbook.plans.feed import replay_atomic_batches


def assert_matches_serial(spark, input_dir, out):
    serial = SerialBank(input_dir)
    expected = serial.replay_batches()
    assert_same_rows(to_tuples(replay_atomic_batches(spark, input_dir, out)), expected)

    books = Books(spark, out)
    balances = {
        account_id: serial.balances(account_id) for account_id in serial.accounts
    }
    assert (
        index_by(books.stored("accounts"), "account_id", *BALANCE_COLUMNS) == balances
    )
    rolled_back = index_by(
        books.stored("undone_batches").groupBy("batch_id").count(), "batch_id", "count"
    )
    assert rolled_back == {
        batch_id: size for batch_id, size, committed, _ in expected if not committed
    }
    return expected


def test_matches_serial_run(spark, any_bank, out):
    assert_matches_serial(spark, any_bank, out)


@pytest.mark.parametrize("seed", [1, 2])
def test_interdependent_accounts_near_minimum_balance(
    spark, bank, out, as_if_huge, seed
):
    choice = random.Random(seed).choice
    account_ids = [1, 1, 1, *range(2, 8)]
    feed = [
        make_entry(
            n,
            choice(["CD", "CW"]),
            choice([100, 200, 300]),
            account_id=choice(account_ids),
        )
        | {"batch_id": choice(range(40))}
        for n in range(100)
    ]
    input_dir = bank(accounts=[account(n, 1200) for n in range(1, 8)], txn_feed=feed)
    commit_flags = [
        committed for _, _, committed, _ in assert_matches_serial(spark, input_dir, out)
    ]
    assert min(commit_flags.count(True), commit_flags.count(False)) > 4


def test_long_dependency_chain_resolves_in_few_passes(
    spark, bank, out, as_if_huge, monkeypatch
):
    passes = []
    original_fn = batches._verdicts_by_bounds
    monkeypatch.setattr(
        batches,
        "_verdicts_by_bounds",
        lambda legs: passes.append(1) or original_fn(legs),
    )
    feed = [
        make_entry(n, *(("CW", 150 + n % 7) if n % 2 else ("CD", 100)))
        for n in range(900)
    ]
    assert_matches_serial(
        spark, bank(accounts=[account(101, 1000)], txn_feed=feed), out
    )
    assert len(passes) <= 5


def test_independent_chains_are_evaluated_in_parallel(
    spark, bank, out, as_if_huge, monkeypatch
):
    file_counts = []
    original_fn = batches._verdicts_in_order

    def record_file_count(legs):
        outcomes = original_fn(legs)
        file_counts.append(len(outcomes.inputFiles()))
        return outcomes

    monkeypatch.setattr(batches, "_verdicts_in_order", record_file_count)
    feed = [
        make_entry(
            4 * n + leg,
            *type_and_amount,
            account_id=2 * (n % 12) + (n // 12 + leg) % 2,
            batch_id=n
        )
        for n in range(12 * 60)
        for leg, type_and_amount in enumerate(
            [("CW", 100 + n % 7), ("CD", 100 + n % 5)]
        )
    ]
    input_dir = bank(accounts=[account(n, 1106) for n in range(24)], txn_feed=feed)
    assert_matches_serial(spark, input_dir, out)
    assert len(file_counts) == 1 and file_counts[0] > 2


def test_rolled_back_deposit_does_not_fund_next_batch(spark, bank, out):
    feed = [
        make_entry(1, "CD", 5000, account_id=154, batch_id=1),
        make_entry(2, "CW", 1, account_id=135, batch_id=1),
        make_entry(3, "CD", 1, account_id=105, batch_id=1),
        make_entry(4, "CW", 3000, account_id=154, batch_id=2),
        make_entry(5, "CD", 2500, account_id=154, batch_id=3),
        make_entry(6, "CW", 3000, account_id=154, batch_id=3),
    ]
    input_dir = bank(txn_feed=feed)
    outcomes = replay_atomic_batches(spark, input_dir, out)
    assert index_by(outcomes, "batch_id", "failed_entry_id") == {1: 2, 2: 4, 3: None}

    assert replay_atomic_batches(spark, input_dir, out).isEmpty()
    assert (
        index_by(Books(spark, out).stored("accounts"), "account_id", "cleared_balance")[
            154
        ]
        == 1000
    )
