import random
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import hour

from tests.bank import account, make_entry, make_txn
from tests.checks import assert_same_rows, index_by, session_settings, to_tuples
from tests.serial import SerialBank
from tillbook import DEFAULT_POLICY, Books
from tillbook.functions.rules import Rule
from tillbook.operators import posting, steps
from tillbook.plans.feed import ledger_account_snapshot, post_incoming_transactions
from tillbook.skew.slices import SLICES_PER_PARTITION

CHEQUE_FIELDS = {"cheque_no": 7, "cheque_date": "2024-04-01"}
_TXN_AMOUNT_RANGES = [("CQD", (60, 250)), ("CD", (60, 250)), ("CW", (900, 2500))]


def test_decisions_match_serial_reference(spark, any_bank):
    decisions_df = post_incoming_transactions(spark, any_bank)
    assert_same_rows(to_tuples(decisions_df), SerialBank(any_bank).post_feed("txn_ts"))


def test_snapshot_matches_serial_reference(spark, any_bank, out):
    reference = SerialBank(any_bank)
    counts, fees = Counter(), defaultdict(int)
    for (
        _,
        account_id,
        reason,
        _,
        activity_fee,
        withdrawal_fee,
        *_,
    ) in reference.post_feed("txn_ts"):
        counts[account_id, reason is None] += 1
        fees[account_id] += activity_fee + withdrawal_fee
    expected = [
        (
            key,
            counts[key, True],
            counts[key, False],
            fees[key],
            *reference.balances(key),
        )
        for key in reference.accounts
    ]

    assert_same_rows(to_tuples(ledger_account_snapshot(spark, any_bank, out)), expected)

    before, after = (
        Books(spark, folder).stored("accounts") for folder in (any_bank, out)
    )
    assert_same_rows(
        to_tuples(after.drop(*posting.BALANCE_COLUMNS)),
        to_tuples(before.drop(*posting.BALANCE_COLUMNS)),
    )
    assert index_by(after, "account_id", *posting.BALANCE_COLUMNS) == {
        row[0]: row[4:] for row in expected
    }


def test_rejection_reason_precedence(spark, bank):
    cases = {
        "MISSING_FIELD": make_entry(1, "XX", None),
        "BAD_TYPE": make_entry(2, "CDW", -1),
        "NEGATIVE_AMOUNT": make_entry(3, "CQD", -500),
        "CHEQUE_DETAILS": make_entry(4, "CQD", 5000, cheque_date="2020-01-01"),
        "STALE_CHEQUE": make_entry(
            5, "CD", 1, account_id=105, cheque_date="2023-10-20 09:59:59"
        ),
        "ACCOUNT_NOT_OPEN": make_entry(6, "CD", 20000, account_id=105),
        "INSUFFICIENT_FUNDS": make_entry(7, "CW", "1500.0001", account_id=154),
        "BELOW_MINIMUM": make_entry(8, "CW", 1500, account_id=154),
        None: make_entry(9, "cw ", 500, account_id=154, cheque_date="2023-10-20 10:00"),
    }
    decisions_df = post_incoming_transactions(
        spark, bank(txn_feed=list(cases.values()))
    )
    assert index_by(decisions_df, "reason", "entry_id") == {
        reason: row["entry_id"] for reason, row in cases.items()
    }


def test_charges_activity_and_withdrawal_fees_above_thresholds(spark, bank):
    days = (1, 5, 10, 15, 20, 25, 30)
    frequent_withdrawals = [
        make_entry(day, "CW", 2000, f"2024-04-{day:02}") for day in days
    ]
    amounts = {41: 30000, 42: 30000, 43: 20000}
    large_withdrawals = [
        make_entry(n, "CW", amount, account_id=102) for n, amount in amounts.items()
    ]
    decisions_df = post_incoming_transactions(
        spark, bank(txn_feed=frequent_withdrawals + large_withdrawals)
    )

    actual = index_by(
        decisions_df, "entry_id", "activity_fee", "withdrawal_fee", "cleared_balance"
    )
    assert [actual[day][0] for day in days] == [0, 0, 0, 0, 0, 50, 50]
    assert actual[30][2] == 85900
    assert [actual[n][1:] for n in (41, 42, 43)] == [
        (0, 70000),
        (100, 39900),
        (200, 19700),
    ]


def test_limits_count_logged_txns_but_not_rejected_entries(spark, bank):
    log = [
        make_txn(1, "CW", 9, "2024-04-20 23:00"),
        *(make_txn(n, "CD", 9, "2024-04-02") for n in (2, 3, 4)),
    ]
    feed = [
        make_entry(1, "CW", 999_999),
        *(make_entry(n, "CW", 10) for n in (2, 3, 4)),
        make_entry(5, "CD", 10, "2024-04-30 23:59:59"),
        make_entry(6, "CD", 10, "2024-05-01"),
    ]
    decisions_df = post_incoming_transactions(spark, bank(txn_log=log, txn_feed=feed))
    assert index_by(
        decisions_df.filter("reason is not null"), "entry_id", "reason"
    ) == {
        1: "INSUFFICIENT_FUNDS",
        4: "DAILY_WITHDRAWAL_COUNT",
        5: "MONTHLY_DEPOSIT_COUNT",
    }


def test_hot_account_near_min_balance_matches_serial_reference(spark, bank, as_if_huge):
    """Each slice's decisions depend on the exact closing balance of the previous slice."""
    feed = [
        make_entry(
            n,
            txn_type,
            60 + n * 37 % 190 + amount_offset,
            f"2024-05-{1 + n // 8:02}",
            **CHEQUE_FIELDS,
        )
        for n in range(240)
        for txn_type, amount_offset in [("CQD", 0) if n % 2 else ("CW", 200)]
    ]
    folder = bank(accounts=[account(101, 1000)], txn_feed=feed)
    expected = SerialBank(folder).post_feed("txn_ts")
    assert 30 < sum(row[2] == "BELOW_MINIMUM" for row in expected) < 110
    assert_same_rows(to_tuples(post_incoming_transactions(spark, folder)), expected)


def make_entries_near_min_balance(num_entries: int, per_day: int) -> list[dict]:
    rng = random.Random(1)
    return [
        make_entry(
            n,
            txn_type,
            rng.randrange(*amount_range),
            datetime(2024, 1, 1) + timedelta(n // per_day),
        )
        | {"cheque_no": 7, "cheque_date": "2030-01-01"}
        for n in range(num_entries)
        for txn_type, amount_range in rng.choices(_TXN_AMOUNT_RANGES, weights=(5, 1, 5))
    ]


@pytest.mark.parametrize("per_day", [4, 40])
def test_fold_passes_stay_bounded_as_slice_count_grows(
    spark, bank, as_if_huge, fold_passes, per_day
):
    folder = bank(
        accounts=[account(101, 1000)],
        txn_feed=make_entries_near_min_balance(2400, per_day),
    )
    expected = SerialBank(folder).post_feed("txn_ts")
    assert (
        sum(row[2] in ("BELOW_MINIMUM", "INSUFFICIENT_FUNDS") for row in expected) > 400
    )
    for num_slices in (24, 96):
        fold_passes.clear()
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(num_slices // SLICES_PER_PARTITION)
        }
        with session_settings(spark, shuffle_conf):
            assert_same_rows(
                to_tuples(post_incoming_transactions(spark, folder)), expected
            )
        assert len(fold_passes) <= 5


def test_task_retries_do_not_affect_results(spark, messy_bank, as_if_huge, monkeypatch):
    original_post_entry = steps.post_entry

    def flaky_post_entry(policy, state, row):
        result = original_post_entry(policy, state, row)
        if row.amount == 2200 and TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")
        return result

    monkeypatch.setattr(steps, "post_entry", flaky_post_entry)
    decisions_df = post_incoming_transactions(spark, messy_bank)
    assert_same_rows(
        to_tuples(decisions_df), SerialBank(messy_bank).post_feed("txn_ts")
    )


def test_applies_custom_policy_and_rules(spark, bank):
    policy = replace(DEFAULT_POLICY, free_txns_per_month=0, activity_fee=Decimal("1.5"))
    out_of_hours_rule = Rule("OUT_OF_HOURS", hour("txn_ts") < 6)
    folder = bank(
        txn_feed=[make_entry(1, "CD", 10), make_entry(2, "CD", 10, "2024-04-20 03:00")]
    )
    decisions_df = post_incoming_transactions(
        spark, folder, policy=policy, extra_rules=[out_of_hours_rule]
    )
    assert index_by(decisions_df, "entry_id", "reason", "activity_fee") == {
        1: (None, Decimal("1.5")),
        2: ("OUT_OF_HOURS", 0),
    }


@pytest.fixture
def posting_day(bank):
    feed = [
        make_entry(1, "CD", 60000),
        make_entry(1, "CD", 60000),
        make_entry(2, "CW", 50),
        make_entry(3, "CD", -1),
    ]
    prior_txns = [make_txn(70, "cd", 5, "2023-01-01")]
    return lambda *extra_entries: bank(
        txn_feed=[*feed, *extra_entries], txn_log=prior_txns, high_value_txns=prior_txns
    )


def test_outputs_are_published_once(spark, posting_day, out):
    folder = posting_day()
    assert post_incoming_transactions(spark, folder, out).count() == 3
    assert post_incoming_transactions(spark, folder, out).count() == 0

    books = Books(spark, out)
    log = index_by(books.stored("txn_log"), "txn_id", "txn_type", "amount")
    assert log == {70: ("cd", 5), 71: ("CD", 60000), 72: ("CW", 50)}
    assert index_by(books.stored("high_value_txns"), "txn_id", "amount") == {
        70: 5,
        71: 60000,
    }
    assert index_by(books.stored("refused_entries"), "entry_id", "reason") == {
        3: "NEGATIVE_AMOUNT"
    }
    assert (
        index_by(books.stored("accounts"), "account_id", "cleared_balance")[101]
        == 159950
    )


def test_incremental_run_resumes_from_persisted_state(spark, posting_day, out):
    post_incoming_transactions(spark, posting_day(), out)
    extended_folder = posting_day(*(make_entry(n, "CW", 10) for n in (4, 5, 6)))
    decisions_df = post_incoming_transactions(spark, extended_folder, out)
    assert index_by(decisions_df, "entry_id", "reason", "cleared_balance") == {
        4: (None, 159940),
        5: (None, 159930),
        6: ("DAILY_WITHDRAWAL_COUNT", 159930),
    }


def test_interrupted_run_commits_no_changes(spark, posting_day, out, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    folder = posting_day()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(posting, "number_entries", raise_interrupt)
        post_incoming_transactions(spark, folder, out)
    interrupted_books = Books(spark, out, folder)
    assert (
        index_by(interrupted_books.stored("accounts"), "account_id", "cleared_balance")[
            101
        ]
        == 100_000
    )

    assert post_incoming_transactions(spark, folder, out).count() == 3
    assert Books(spark, out).stored("txn_log").count() == 3
