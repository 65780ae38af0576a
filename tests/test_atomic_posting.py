import random
from collections import Counter

import pytest

from tests.bank import account, make_entry, make_txn
from tests.checks import assert_same_rows, index_by, to_tuples
from tests.serial import BALANCE_COLUMNS, SerialBank
from tillbook import Books
from tillbook.plans.feed import post_atomic_batches
from tillbook.sources import scratch
from tillbook.sources.schemas import TXN_FIELDS

CHEQUE_FIELDS = {"cheque_no": 7, "cheque_date": "2024-04-01"}


def assert_matches_serial(spark, input_dir, out) -> list[tuple]:
    serial = SerialBank(input_dir)
    expected = serial.post_batches()
    assert_same_rows(to_tuples(post_atomic_batches(spark, input_dir, out)), expected)

    books = Books(spark, out)
    balances = {
        account_id: serial.balances(account_id) for account_id in serial.accounts
    }
    assert (
        index_by(books.stored("accounts"), "account_id", *BALANCE_COLUMNS) == balances
    )
    log = [
        tuple(map(row.get, TXN_FIELDS))
        for rows in serial.history.values()
        for row in rows
    ]
    assert_same_rows(
        index_by(books.read("txn_log"), "txn_id", *TXN_FIELDS).values(), log
    )
    return expected


def make_transfer(batch_id: int, *legs: tuple) -> list[dict]:
    """Build a batch of feed entries from (txn_type, amount, account_id) tuples."""
    return [
        make_entry(
            10 * batch_id + n,
            txn_type,
            amount,
            account_id=account_id,
            batch_id=batch_id,
            **CHEQUE_FIELDS,
        )
        for n, (txn_type, amount, account_id) in enumerate(legs)
    ]


@pytest.fixture
def written(monkeypatch) -> Counter:
    """Count scratch table writes by label."""
    counts = Counter()
    original_scratch_folder = scratch.scratch_folder

    def counting_scratch_folder(spark, label):
        counts[label] += 1
        return original_scratch_folder(spark, label)

    monkeypatch.setattr(scratch, "scratch_folder", counting_scratch_folder)
    return counts


def test_matches_serial_run(spark, any_bank, out):
    assert_matches_serial(spark, any_bank, out)


def test_interdependent_accounts_at_limits(spark, bank, out):
    choice = random.Random(1).choice
    feed = [
        make_entry(
            n,
            choice(["CD", "CQD", "CQD", "CW", "CW"]),
            choice([100, 200, 300]),
            txn_ts,
            choice(range(6)),
        )
        | {"batch_id": choice(range(70)), **CHEQUE_FIELDS}
        for n in range(180)
        for txn_ts in [choice(["2024-04-29", "2024-04-30", "2024-05-01"])]
    ]
    input_dir = bank(accounts=[account(n, 1200) for n in range(6)], txn_feed=feed)
    commit_flags = [
        committed for _, committed, _, _ in assert_matches_serial(spark, input_dir, out)
    ]
    assert min(commit_flags.count(True), commit_flags.count(False)) > 10


def test_large_cheque_batch_on_hot_account(spark, bank, out, as_if_huge):
    feed = [
        make_entry(
            n,
            *(("CQD", 70) if n % 100 else ("CW", 1500)),
            f"2024-0{4 + n % 3}-02",
            **CHEQUE_FIELDS,
        )
        | {"batch_id": 1}
        for n in range(1, 301)
    ]
    input_dir = bank(accounts=[account(101, 1000)], txn_feed=feed)
    assert assert_matches_serial(spark, input_dir, out) == [
        (1, True, None, 50 * (300 - 15))
    ]


def test_rolled_back_batch_does_not_affect_limits_fees_or_logs(spark, bank, out):
    feed = [
        *(make_entry(n, "CW", 20_000, batch_id=9) for n in (1, 2, 3, 4)),
        make_entry(5, "CD", 80_000, account_id=102, batch_id=9),
        make_entry(6, "CW", 60_000, "2024-04-20 11:00", batch_id=8),
    ]
    input_dir = bank(
        txn_feed=feed,
        txn_log=[make_txn(n, "CQD", 1, "2024-04-01") for n in (1, 2, 3, 4)],
    )
    outcomes = post_atomic_batches(spark, input_dir, out)
    assert sorted(to_tuples(outcomes)) == [(8, True, None, 100), (9, False, 4, 0)]
    assert post_atomic_batches(spark, input_dir, out).isEmpty()

    books = Books(spark, out)
    rejection_reasons = index_by(books.stored("refused_batches"), "entry_id", "reason")
    assert rejection_reasons == dict.fromkeys(range(1, 6), "DAILY_WITHDRAWAL_COUNT")
    assert index_by(
        books.stored("txn_log").filter("txn_id > 4"), "txn_id", "amount"
    ) == {5: 60_000}
    assert index_by(books.stored("high_value_txns"), "txn_id", "amount") == {1: 60_000}
    balances = index_by(books.stored("accounts"), "account_id", "cleared_balance")
    assert (balances[101], balances[102]) == (39_900, 100_000)


DEPENDENCY_CHAINS = {
    # The first account is at its minimum balance, so no transfer in the chain is funded.
    "each funds the next": (
        1000,
        lambda n: make_transfer(n, ("CW", 100, n), ("CD", 100, n + 1)),
        0,
    ),
    # Each account can cover only one withdrawal, so every second batch fails.
    "each starves the next": (
        1100,
        lambda n: make_transfer(n, ("CW", 100, n), ("CW", 100, n + 1)),
        0.5,
    ),
    "with other batches between": (
        1000,
        lambda n: [
            *make_transfer(2 * n, ("CQD", 5, n), ("CQD", 5, -1 - n)),
            *make_transfer(2 * n + 1, ("CW", 105, n), ("CD", 100, n + 1)),
        ],
        0.5,
    ),
}


@pytest.mark.parametrize(
    ("chain", "length", "jumps"),
    [
        ("each funds the next", 30, 5),
        *((chain, 1000, 10) for chain in DEPENDENCY_CHAINS),
    ],
)
def test_chain_resolves_in_three_passes_with_pointer_jumping(
    spark, bank, out, written, chain, length, jumps
):
    balance, make_link, commit_ratio = DEPENDENCY_CHAINS[chain]
    accounts = [account(n, balance) for n in range(-length, length + 1)]
    input_dir = bank(
        accounts=accounts, txn_feed=[row for n in range(length) for row in make_link(n)]
    )
    commit_flags = [row[1] for row in assert_matches_serial(spark, input_dir, out)]
    assert sum(commit_flags) == commit_ratio * len(commit_flags)
    write_counts = [
        written[label] for label in ("legs", "failures", "stretch", "pointers")
    ]
    assert write_counts == [1, 3, 0, 1 + jumps]


def test_non_chain_dependencies_are_resolved_in_chunks(
    spark, bank, out, written, monkeypatch
):
    # This task size splits the batches into two chunks.
    monkeypatch.setattr("tillbook.operators.batches.task_rows", lambda spark: 30)
    rng, num_batches, feed = random.Random(1), 600, []
    for n in range(num_batches):
        amount, (payer, payee) = rng.randrange(10_000, 50_000), rng.sample(range(3), 2)
        legs = make_transfer(n, ("CW", amount, payer), ("CQD", amount, payee))
        feed += [
            row | {"txn_ts": f"{2000 + n // 12}-{n % 12 + 1:02}-01"} for row in legs
        ]
    input_dir = bank(accounts=[account(n, 50_000) for n in range(3)], txn_feed=feed)
    commit_flags = [row[1] for row in assert_matches_serial(spark, input_dir, out)]
    assert 0.3 < sum(commit_flags) / num_batches < 0.8
    assert written["stretch"] == 2 and written["failures"] <= 9
