import pytest
from pyspark.sql.functions import col

from tests.bank import account, make_entry, make_txn
from tests.checks import index_by, to_tuples
from tillbook import Books
from tillbook.functions.rules import Rule
from tillbook.plans import feed
from tillbook.sources.journals import OutOfSyncError


def read_entry_ids(spark, out, table) -> list[int]:
    return sorted(
        row[0] for row in to_tuples(Books(spark, out).stored(table).select("entry_id"))
    )


def test_fourth_daily_withdrawal_and_fourth_monthly_deposit_are_invalid(
    spark, bank, out
):
    withdrawals = [make_entry(n, "CW", 2000, "2024-03-01") for n in (4, 3, 2, 1)]
    deposits = [
        make_entry(day, "CD", 2000, f"2024-03-{day}") for day in (10, 15, 20, 31)
    ]
    validated_df = feed.validate_feed(spark, bank(txn_feed=withdrawals + deposits), out)

    expected = {4: "DAILY_WITHDRAWAL_COUNT", 31: "MONTHLY_DEPOSIT_COUNT"}
    assert index_by(validated_df.filter("not valid"), "entry_id", "reasons") == expected
    assert (
        index_by(Books(spark, out).stored("invalid_entries"), "entry_id", "reasons")
        == expected
    )
    assert read_entry_ids(spark, out, "valid_entries") == [1, 2, 3, 10, 15, 20]


def test_reports_all_violations_with_custom_rules_last(spark, bank):
    folder = bank(
        txn_feed=[make_entry(1, "CQD", -5, account_id=105, cheque_date="2020-01-01")]
    )
    validated_df = feed.validate_feed(
        spark, folder, extra_rules=[Rule("TINY", col("amount") < 1)]
    )
    assert index_by(validated_df, "entry_id", "reasons") == {
        1: "NEGATIVE_AMOUNT,CHEQUE_DETAILS,STALE_CHEQUE,ACCOUNT_NOT_OPEN,TINY"
    }


def test_stale_cheque_cutoff_clamps_to_month_end(spark, bank):
    entries = [
        make_entry(
            n, "CQD", 5, "2024-08-31 12:00", cheque_no=n, cheque_date=cheque_date
        )
        for n, cheque_date in enumerate(
            ["2024-02-29 11:59:59.999999", "2024-02-29 12:00"]
        )
    ]
    validated_df = feed.validate_feed(spark, bank(txn_feed=entries))
    assert index_by(validated_df, "entry_id", "reasons") == {0: "STALE_CHEQUE", 1: ""}


def test_one_invalid_entry_rejects_entire_batch(spark, bank, out):
    entries = [
        *(make_entry(n, "CW", 2000, batch_id=7) for n in (1, 2, 3, 4)),
        make_entry(5, "CD", 1),
    ]
    batch_results_df = feed.validate_feed_batches(spark, bank(txn_feed=entries), out)
    assert sorted(to_tuples(batch_results_df)) == [
        (5, 1, 0, None, True),
        (7, 4, 1, 4, False),
    ]
    assert read_entry_ids(spark, out, "invalid_batches") == [1, 2, 3, 4]
    assert read_entry_ids(spark, out, "valid_batches") == [5]


def test_incremental_append_preserves_ids_and_adds_only_new_entries(spark, bank, out):
    log = [make_txn(40, "cd ", 1, None)]
    entries = [
        make_entry(9, "CW", 2, "2024-04-20"),
        make_entry(8, "CD", 3, None, submitted_at="2024-04-21"),
    ]
    feed.append_feed_to_log(spark, bank(txn_log=log, txn_feed=entries), out)
    extended_folder = bank(
        txn_log=log, txn_feed=[*entries, make_entry(7, "CD", 4, "2024-04-19")]
    )

    assert index_by(
        feed.append_feed_to_log(spark, extended_folder, out), "entry_id", "txn_id"
    ) == {7: 43}
    books = Books(spark, out)
    assert index_by(books.stored("appended_entries"), "entry_id", "txn_id") == {
        9: 41,
        8: 42,
        7: 43,
    }
    assert index_by(books.stored("txn_log"), "txn_id", "txn_type", "amount") == {
        40: ("cd ", 1),
        41: ("CW", 2),
        42: ("CD", 3),
        43: ("CD", 4),
    }


@pytest.mark.parametrize("keep_in_log", [False, True])
def test_high_value_routing_is_idempotent(spark, bank, out, keep_in_log):
    folder = bank(
        txn_feed=[
            make_entry(1, "CD", 50000),
            make_entry(2, "CD", 200_000, account_id=105),
        ]
    )
    for _ in range(2):
        feed.route_high_value(spark, folder, out, keep_in_log=keep_in_log)
    books = Books(spark, out)
    assert index_by(books.stored("high_value_txns"), "txn_id", "amount") == {1: 200_000}
    logged_high_value = {2: 200_000} if keep_in_log else {}
    assert (
        index_by(books.stored("txn_log"), "txn_id", "amount")
        == {1: 50000} | logged_high_value
    )


def test_bulk_posting_is_idempotent_and_updates_only_balances(spark, bank, out):
    accounts = [account(101, 100, status="o ", uncleared_balance=None), account(102, 7)]
    folder = bank(
        accounts=accounts,
        txn_feed=[make_entry(1, "CQD", 10000), make_entry(2, "CW", 400)],
    )
    for _ in range(2):
        feed.post_balances(spark, folder, out)
    accounts_df = Books(spark, out).stored("accounts")
    assert index_by(
        accounts_df, "account_id", "cleared_balance", "uncleared_balance", "status"
    ) == {
        101: (9700, None, "o "),
        102: (7, 7, "O"),
    }


def test_posted_but_unlogged_entries_raise_out_of_sync_error(spark, bank, out):
    folder = bank(txn_feed=[make_entry(1, "CD", 5)])
    feed.post_balances(spark, folder, out)
    with pytest.raises(OutOfSyncError, match="Run append_feed_to_log"):
        feed.post_incoming_transactions(spark, folder, out)
    assert feed.append_feed_to_log(spark, folder, out).count() == 1
    assert feed.post_incoming_transactions(spark, folder, out).isEmpty()
