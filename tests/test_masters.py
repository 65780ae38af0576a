from datetime import datetime

import pytest

from tests.bank import (
    DEFAULT_TABLES,
    account,
    make_entry,
    make_account_opening,
    make_rows,
    make_txn,
    update,
)
from tests.checks import assert_same_rows, index_by, to_tuples
from tillbook import Books
from tillbook.plans import audits, feed, masters


def read_accounts(spark, out, *columns) -> dict:
    return index_by(Books(spark, out).stored("accounts"), "account_id", *columns)


def test_rejected_opening_does_not_reserve_account_id(spark, bank, out):
    requests = [
        make_account_opening(1, 168, 1000, uncleared_balance=900),
        make_account_opening(2, 168, 999),
        make_account_opening(3, 168, 1000, opened_at=None, branch_id="br2 "),
        make_account_opening(4, 168),
        make_account_opening(5, 101),
    ]
    input_dir = bank(account_changes=requests)
    for _ in range(2):
        masters.open_accounts(spark, input_dir, out)

    assert index_by(
        Books(spark, out).stored("refused_openings"), "change_id", "reason"
    ) == {
        1: "BALANCE_ORDER",
        2: "BELOW_MINIMUM",
        4: "DUPLICATE_ID",
        5: "DUPLICATE_ID",
    }
    accounts = read_accounts(spark, out, "branch_id", "opened_at")
    assert len(accounts) == len(DEFAULT_TABLES["accounts"]) + 1
    assert accounts[168] == ("BR2", datetime(2024, 4, 20, 10))


def test_cheques_in_transit_block_account_closure(spark, bank, out):
    indexed_ids = enumerate([123, 101, 101])
    requests = [
        update(n, account_id, status="C", cleared_balance=0)
        for n, account_id in indexed_ids
    ]
    masters.close_accounts(spark, bank(account_changes=requests), out)

    accounts = read_accounts(spark, out, "status", "cleared_balance")
    assert (accounts[123], accounts[101]) == (("O", 2000), ("C", 100_000))
    rejected_df = Books(spark, out).stored("refused_closures")
    assert to_tuples(rejected_df) == [(0, 123, "CHEQUES_IN_TRANSIT", 500, "O")]


def test_upsert_is_idempotent(spark, messy_bank, out):
    first_run_df = masters.upsert_account_changes(spark, messy_bank, out)
    masters.upsert_account_changes(spark, messy_bank, out)
    snapshot_df = Books(spark, out).stored("accounts")
    assert_same_rows(
        to_tuples(snapshot_df), to_tuples(first_run_df.drop("inserted", "update_count"))
    )


def test_balance_update_clears_minimum_balance_shortfall(spark, bank, out):
    input_dir = bank(
        account_changes=[update(1, 135, cleared_balance=1500, uncleared_balance=10000)]
    )
    assert index_by(
        audits.savings_below_minimum(spark, input_dir), "account_id", "shortfall"
    ) == {135: 500}
    masters.upsert_account_changes(spark, input_dir, out)
    assert audits.savings_below_minimum(spark, out).isEmpty()


@pytest.mark.parametrize(
    "per_key, outcome, left", [(False, "CANCELLED", 3), (True, "DELETED", 2)]
)
def test_referenced_product_blocks_delete_request(
    spark, bank, out, per_key, outcome, left
):
    input_dir = bank(
        products=make_rows(
            "products", ("SB", "Savings"), ("FD", "Fixed"), ("rd ", "Recurring")
        ),
        delete_requests=make_rows("delete_requests", (1, "SB"), (1, "Rd"), (1, "ZZ")),
    )
    outcomes_df = masters.guarded_master_delete(spark, input_dir, out, per_key=per_key)
    expected = {"SB": "IN_USE", "RD": outcome, "ZZ": "NOT_FOUND"}
    assert index_by(outcomes_df, "key_value", "outcome") == expected
    assert Books(spark, out).stored("products").count() == left


def test_delete_creates_no_new_orphans(spark, messy_bank, out):
    outcomes_df = masters.guarded_master_delete(spark, messy_bank, out, per_key=True)
    deleted_df = (
        outcomes_df.filter("outcome = 'DELETED'")
        .select("table_name", "key_value")
        .distinct()
    )
    deleted_counts = index_by(
        deleted_df.groupBy("table_name").count(), "table_name", "count"
    )
    assert len(deleted_counts) == 5
    for table, count in deleted_counts.items():
        before, after = (
            Books(spark, path).stored(table).count() for path in (messy_bank, out)
        )
        assert before - after == count

    before, after = (
        {row[:3] for row in to_tuples(audits.orphan_reference_audit(spark, path))}
        for path in (messy_bank, out)
    )
    assert after <= before
    assert masters.guarded_master_delete(spark, messy_bank, out).isEmpty()


def test_balance_order_repair_is_idempotent(spark, bank, out):
    accounts = [
        account(168, 1000, uncleared_balance=900),
        account(2, None, uncleared_balance=5),
    ]
    input_dir = bank(accounts=accounts)
    assert to_tuples(masters.repair_balance_order(spark, input_dir, out)) == [
        (168, 1000, 900, 1010)
    ]
    assert read_accounts(spark, out, "uncleared_balance") == {168: 1010, 2: 5}
    assert masters.repair_balance_order(spark, input_dir, out).isEmpty()


def test_inoperative_account_rejects_transactions(spark, bank, out):
    input_dir = bank(
        accounts=[account(101), account(102)],
        txn_log=[
            make_txn(1, "CD", 5, "2023-01-31 23:59"),
            make_txn(2, "CD", 5, "2023-02-01", 102),
        ],
        txn_feed=[make_entry(1, "CD", 5)],
    )
    as_of = datetime(2024, 1, 1)
    inoperative_df = masters.mark_inoperative_accounts(
        spark, input_dir, out, as_of=as_of
    )
    assert index_by(inoperative_df, "account_id", "idle_months") == {101: 12}
    assert masters.mark_inoperative_accounts(
        spark, input_dir, out, as_of=as_of
    ).isEmpty()
    assert read_accounts(spark, out, "status") == {101: "I", 102: "O"}
    assert index_by(feed.validate_feed(spark, out), "entry_id", "reasons") == {
        1: "ACCOUNT_NOT_OPEN"
    }


def test_account_history_handles_reruns_upserts_and_late_arriving_changes(
    spark, bank, out
):
    changes = [
        update(1, 200, "2024-04-19", address="Too early"),
        make_account_opening(2, 200, address="First"),
        update(3, 200, address=""),
        update(4, 200, "2024-04-22", status="o "),
        update(5, 101, "2024-04-23", address="Moved"),
    ]
    late_change = update(6, 101, "2024-04-21", address="In between")
    input_dir = bank(accounts=[account(101)], account_changes=changes)
    masters.account_history(spark, input_dir, out)
    masters.upsert_account_changes(spark, input_dir, out)
    input_dir = bank(accounts=[account(101)], account_changes=[*changes, late_change])
    history_df = masters.account_history(spark, input_dir, out)

    opened_at = datetime(2024, 4, 20, 10)
    late_change_at = datetime(2024, 4, 21)
    moved_at = datetime(2024, 4, 23)
    assert sorted(to_tuples(history_df.select(*history_df.columns[:4], "address"))) == [
        (101, 1, None, late_change_at, "101 Test Street"),
        (101, 2, late_change_at, moved_at, "In between"),
        (101, 3, moved_at, None, "Moved"),
        (200, 1, opened_at, opened_at, "First"),
        (200, 2, opened_at, None, ""),
    ]
