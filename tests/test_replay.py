from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.bank import (
    MANAGER,
    account,
    make_amendment,
    make_entry,
    make_account_opening,
    make_txn,
    update,
)
from tests.checks import (
    assert_same_rows,
    index_by,
    count_shuffled_rows,
    session_settings,
    to_tuples,
)
from tests.serial import SerialBank
from tests.test_ledger import make_entries_near_min_balance
from tillbook import Books
from tillbook.operators.deletes import validate_deletes
from tillbook.operators.timeline import evaluate_writes
from tillbook.plans import replay
from tillbook.plans.audits import high_value_reconciliation, orphan_reference_audit
from tillbook.plans.corrections import post_amendments_with_fees
from tillbook.plans.fees import month_end_fee_run
from tillbook.plans.replay import replay_all_writes
from tillbook.session import get_shuffle_partitions
from tillbook.skew.slices import TASK_ROWS_CONF
from tillbook.sources.schemas import ACCOUNT_COLUMNS, TXN_FIELDS


def test_decisions_and_tables_match_serial_replay(spark, any_bank, out):
    serial_bank = SerialBank(any_bank)
    expected = serial_bank.replay_writes()
    result_df = replay_all_writes(spark, any_bank, out)
    writes_df = result_df.filter("kind <> 'deletion'").drop(
        "target", "written_at", "accepted"
    )
    assert_same_rows(to_tuples(writes_df), expected)

    books = Books(spark, out)
    accepted_targets = {
        row[0] for row in to_tuples(result_df.filter("accepted").select("target"))
    }
    accounts = [
        row
        for key, row in serial_bank.accounts.items()
        if f"accounts:{key}" not in accepted_targets
    ]
    assert_same_rows(
        to_tuples(books.read("accounts")),
        [tuple(map(row.get, ACCOUNT_COLUMNS)) for row in accounts],
    )
    expected_txns = [
        tuple(map(row.get, TXN_FIELDS))
        for rows in serial_bank.history.values()
        for row in rows
    ]
    assert_same_rows(
        index_by(books.read("txn_log"), "txn_id", *TXN_FIELDS).values(), expected_txns
    )

    orphans_before, orphans_after = (
        {row[1:3] for row in to_tuples(orphan_reference_audit(spark, path))}
        for path in (any_bank, out)
    )
    assert orphans_after <= orphans_before


@pytest.fixture
def a_week(bank):
    return bank(
        txn_log=[make_txn(1, "CD", 500, "2024-03-01", account_id=154, user_id=MANAGER)],
        account_changes=[
            make_account_opening(21, 200, 2000, at="2024-04-21"),
            update(22, 200, at="2024-04-23", status="C"),
            update(23, 123, status="C"),
        ],
        txn_amendments=[make_amendment(31, 1, 60000, at="2024-04-22")],
        txn_feed=[
            make_entry(11, "CD", 10, "2024-04-20", 200),
            make_entry(12, "CD", 10, "2024-04-22", 200),
            make_entry(13, "CD", 10, "2024-04-24", 200),
            make_entry(14, "CW", 9000, "2024-04-21", 154),
            make_entry(15, "CW", 9000, "2024-04-23", 154),
        ],
        delete_requests=[
            {"request_id": 41, "account_id": 200},
            {"request_id": 42, "account_id": 135},
        ],
    )


def test_each_write_is_validated_against_state_from_earlier_writes(spark, a_week, out):
    result_df = replay_all_writes(spark, a_week, out)
    assert index_by(result_df.filter("not accepted"), "write_id", "reason") == {
        11: "ACCOUNT_NOT_OPEN",
        13: "ACCOUNT_NOT_OPEN",
        14: "INSUFFICIENT_FUNDS",
        23: "CHEQUES_IN_TRANSIT",
        41: "IN_USE",
    }
    books = Books(spark, out)
    accounts = index_by(
        books.stored("accounts"), "account_id", "cleared_balance", "status"
    )
    assert (accounts[200], accounts[154], 135 in accounts) == (
        (2010, "C"),
        (52000, "O"),
        False,
    )
    assert index_by(books.stored("high_value_txns"), "txn_id", "amount") == {1: 60000}


def test_opening_precedes_update_with_same_timestamp(spark, bank, out):
    changes = [update(1, 200, holder_name="New Name"), make_account_opening(2, 200)]
    replay_all_writes(spark, bank(account_changes=changes), out)
    assert (
        index_by(Books(spark, out).stored("accounts"), "account_id", "holder_name")[200]
        == "New Name"
    )


def test_restart_processes_only_pending_writes(spark, a_week, out, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(replay, "apply_deletes", raise_interrupt)
        replay_all_writes(spark, a_week, out)

    restarted_df = replay_all_writes(spark, a_week, out)
    assert index_by(restarted_df, "write_id", "kind") == {
        41: "deletion",
        42: "deletion",
    }
    books = Books(spark, out)
    assert [
        books.stored(table).count() for table in ("txn_log", "high_value_txns")
    ] == [3, 1]
    assert (
        index_by(books.stored("accounts"), "account_id", "cleared_balance")[154]
        == 52000
    )


def test_mixed_writes_on_hot_account_near_min_balance_match_serial_replay(
    spark, bank, as_if_huge, fold_passes
):
    status_changes = [
        update(1, 101, "2024-03-01", status="I"),
        update(2, 101, "2024-03-09", status="O"),
    ]
    input_dir = bank(
        accounts=[account(101, 1000)],
        txn_log=[make_txn(1, "CD", 500, "2023-12-01", user_id=MANAGER)],
        txn_feed=make_entries_near_min_balance(1200, 8),
        txn_amendments=[make_amendment(1, 1, 4000, at="2024-02-10")],
        account_changes=status_changes,
    )
    writes_df = replay_all_writes(spark, input_dir).drop(
        "target", "written_at", "accepted"
    )
    assert_same_rows(to_tuples(writes_df), SerialBank(input_dir).replay_writes())
    assert len(fold_passes) <= 5


def test_large_write_batch_uses_all_shuffle_partitions(spark, bank):
    books = Books(
        spark,
        bank(txn_feed=[make_entry(n, "CD", 5, account_id=n) for n in range(5000)]),
    )
    request_dfs = map(books.read, ("txn_feed", "txn_amendments", "account_changes"))
    with session_settings(spark, {TASK_ROWS_CONF: "1"}):
        decisions_df = evaluate_writes(*request_dfs, books.read_all())
    partition_ids = index_by(
        decisions_df.withColumn("task", spark_partition_id()), "write_id", "task"
    )
    assert (len(partition_ids), len(set(partition_ids.values()))) == (
        5000,
        get_shuffle_partitions(spark),
    )


def test_deletes_shuffle_only_requested_accounts(spark, bank):
    input_dir = bank(
        accounts=[account(n) for n in range(5001)],
        txn_log=[make_txn(n, "CD", 5, "2024-03-01", n) for n in range(5000)],
        delete_requests=[{"request_id": n, "account_id": n} for n in (7, 5000, 5001)],
    )
    books = Books(spark, input_dir)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        outcomes_df = validate_deletes(
            books.read("delete_requests"), books.read_all(), atomic=False
        )
        assert 0 < count_shuffled_rows(outcomes_df) < 100
    assert index_by(outcomes_df, "request_id", "outcome") == {
        7: "IN_USE",
        5000: "DELETED",
        5001: "NOT_FOUND",
    }


@pytest.mark.parametrize("job", [replay_all_writes, post_amendments_with_fees])
def test_high_value_txns_stay_in_sync_with_amended_log(spark, bank, out, job):
    amounts = {
        1: (60000, 70000),
        2: (60000, None),
        3: (40000, 50001),
        4: (80000, 50000),
    }
    txns = [
        make_txn(n, "CD", old, "2024-03-01", user_id=MANAGER)
        for n, (old, _) in amounts.items()
    ]
    input_dir = bank(
        txn_log=txns,
        high_value_txns=[txns[n - 1] | {"txn_id": 10 + n} for n in (1, 2, 4)],
        txn_amendments=[
            make_amendment(n, n, new) for n, (_, new) in amounts.items() if new
        ],
    )
    job(spark, input_dir, out)
    reconciled = index_by(
        high_value_reconciliation(spark, out), "high_value_id", "amount", "log_txn_id"
    )
    assert reconciled == {11: (70000, 1), 12: (60000, 2), 15: (50001, 3)}


@pytest.mark.parametrize("job", [replay_all_writes, post_amendments_with_fees])
def test_correction_adjusts_both_charged_and_pending_cash_fees(spark, bank, out, job):
    txns = [
        make_txn(1, "CW", 70000, "2024-03-01"),
        make_txn(2, "CW", 50000, "2024-04-01", 102),
    ]
    input_dir = bank(
        txn_log=txns,
        txn_amendments=[make_amendment(1, 1, 65000), make_amendment(2, 2, 55000)],
    )
    month_end_fee_run(spark, input_dir, out)
    job(spark, input_dir, out)
    month_end_fee_run(spark, input_dir, out, month=date(2024, 4, 1))
    balances = index_by(
        Books(spark, out).stored("accounts"), "account_id", "cleared_balance"
    )
    assert (balances[101], balances[102]) == (105_000 - 150, 95_000 - 50)
