from datetime import date
from decimal import Decimal

from tests.bank import MANAGER, make_amendment, make_txn
from tests.checks import assert_matches_sql, assert_same_rows, index_by, to_tuples
from tests.serial import BALANCE_COLUMNS, SerialBank
from tillbook import Books
from tillbook.catalog import get_job_sql
from tillbook.plans import corrections

TXN_LOG = [
    make_txn(1, "CD", 5000, "2024-03-01"),
    make_txn(2, "CD", 5000, "2024-03-01", user_id=MANAGER),
    make_txn(3, "cw ", 70, "2024-02-01"),
]


def read_txn_log(spark, out) -> dict:
    return index_by(Books(spark, out).stored("txn_log"), "txn_id", "txn_type", "amount")


def test_teller_txn_changes_at_most_ten_percent_per_amendment(spark, bank, out):
    amendments = [
        make_amendment(1, 1, 2500),
        make_amendment(2, 1, 5500),
        make_amendment(3, 1, "6050.0001"),
        make_amendment(4, 1, 6050),
        make_amendment(5, 2, 2500),
        make_amendment(6, 2, -500),
        make_amendment(7, 2, txn_type="CDW"),
        make_amendment(8, 2, txn_type="cqd"),
        make_amendment(9, 404, 1),
    ]
    input_dir = bank(txn_log=TXN_LOG, txn_amendments=amendments)
    for _ in range(2):
        corrections.amend_transactions(spark, input_dir, out, repost=True)

    books = Books(spark, out)
    assert index_by(books.stored("refused_amendments"), "amendment_id", "reason") == {
        1: "TELLER_LIMIT",
        3: "TELLER_LIMIT",
        6: "NEGATIVE_AMOUNT",
        7: "BAD_TYPE",
        8: "CHEQUE_DETAILS",
        9: "UNKNOWN_TXN",
    }
    assert read_txn_log(spark, out) == {
        1: ("CD", 6050),
        2: ("CD", 2500),
        3: ("cw ", 70),
    }
    balances = index_by(books.stored("accounts"), "account_id", "cleared_balance")
    assert balances[101] == 100_000 + 1050 - 2500


def test_long_chain_of_dependent_amendments(spark, bank, as_if_huge):
    increasing_amounts = [round(5000 * Decimal("1.04") ** n, 4) for n in range(1, 121)]
    amendments = [
        make_amendment(n, 1, amount if n % 7 else 1)
        for n, amount in enumerate(increasing_amounts)
    ]
    input_dir = bank(txn_log=TXN_LOG, txn_amendments=amendments)
    decisions = corrections.amend_transactions(spark, input_dir)
    assert_matches_sql(
        decisions, input_dir, get_job_sql(corrections.amend_transactions)
    )
    assert (
        index_by(decisions, "amendment_id", "amount_after")[118]
        == increasing_amounts[118]
    )


def test_merge_stores_before_and_after_images_and_is_idempotent(spark, bank, out):
    change_and_revert = [make_amendment(3, 2, 1), make_amendment(4, 2, 5000)]
    amendments = [
        make_amendment(1, 1, 9),
        make_amendment(2, 1, None, "cw"),
        *change_and_revert,
    ]
    input_dir = bank(txn_log=TXN_LOG, txn_amendments=amendments)
    corrections.merge_amendments_with_images(spark, input_dir, out)
    assert corrections.merge_amendments_with_images(spark, input_dir, out).isEmpty()

    assert read_txn_log(spark, out) == {1: ("CW", 9), 2: ("CD", 5000), 3: ("cw ", 70)}
    images = Books(spark, out).stored("amendment_images")
    assert to_tuples(images) == [(1, 101, 5000, 9, "CD", "CW", 2)]


def test_second_correction_reverses_previous_posting(spark, bank, out):
    first = make_amendment(1, 1, 6000)
    second = make_amendment(2, 1, txn_type="CW")
    for amendments, expected_balance in (
        ([first], 101_000),
        ([first], 101_000),
        ([first, second], 89_000),
    ):
        corrections.repost_amended_balances(
            spark, bank(txn_log=TXN_LOG, txn_amendments=amendments), out
        )
        accounts = Books(spark, out).stored("accounts")
        assert (
            index_by(accounts, "account_id", "uncleared_balance")[101]
            == expected_balance
        )


def test_posting_with_fees_matches_serial_run(spark, any_bank, out):
    serial = SerialBank(any_bank)
    decisions = corrections.post_amendments_with_fees(spark, any_bank, out)
    assert_same_rows(to_tuples(decisions), serial.post_amendments())
    books = Books(spark, out)
    balances = index_by(books.stored("accounts"), "account_id", *BALANCE_COLUMNS)
    assert balances == {
        account_id: serial.balances(account_id) for account_id in serial.accounts
    }
    log = {
        txn_id: (row["txn_type"], row["amount"])
        for txn_id, row in serial.by_txn_id.items()
    }
    assert index_by(books.read("txn_log"), "txn_id", "txn_type", "amount") == log


def test_fees_are_charged_and_refunded_once_on_original_txn_date(spark, bank, out):
    log = [
        make_txn(n, "CW", 30000, "2024-03-05 09:00", user_id=MANAGER) for n in (1, 2)
    ]
    amendments = [
        make_amendment(1, 1, "129000.0001"),
        make_amendment(2, 1, 129000),
        make_amendment(3, 2, 5, "CD"),
    ]
    input_dir = bank(txn_log=log, txn_amendments=amendments)
    assert sorted(
        to_tuples(corrections.post_amendments_with_fees(spark, input_dir, out))
    ) == [
        (1, "BELOW_MINIMUM", 0, 0, 100_000, 100_000),
        (2, None, -99_000, 990, 10, 10),
        (3, None, 30_005, -300, 30_315, 30_315),
    ]
    assert corrections.post_amendments_with_fees(spark, input_dir, out).isEmpty()
    revisions = sorted(to_tuples(Books(spark, out).stored("fee_revisions")))
    assert revisions == [
        (2, 101, date(2024, 3, 5), 990),
        (3, 101, date(2024, 3, 5), -300),
    ]


def test_type_change_count_limits_match_serial_run(spark, any_bank):
    decisions = corrections.amendment_limit_check(spark, any_bank)
    assert_same_rows(to_tuples(decisions), SerialBank(any_bank).change_types())


def test_change_to_withdrawal_is_rejected_while_at_daily_limit(spark, bank, out):
    log = [make_txn(n, "CW" if n < 4 else None, 10, "2024-03-05") for n in range(1, 6)]
    type_changes = [
        (4, "cw "),
        (1, "CW"),
        (1, "CD"),
        (5, "cw"),
        (2, "XX"),
        (404, "CW"),
        (3, None),
    ]
    amendments = [
        make_amendment(n, txn_id, None, new_type)
        for n, (txn_id, new_type) in enumerate(type_changes)
    ]
    input_dir = bank(txn_log=log, txn_amendments=amendments * 2)
    decisions = corrections.amendment_limit_check(spark, input_dir, out)
    assert index_by(
        decisions, "amendment_id", "txn_type_before", "other_rows", "reason"
    ) == {
        0: (None, 3, "DAILY_WITHDRAWAL_COUNT"),
        1: ("CW", 2, None),
        2: ("CW", 0, None),
        3: (None, 2, None),
    }
    corrections.amendment_limit_check(spark, input_dir, out)
    books = Books(spark, out)
    over_limit = index_by(
        books.stored("over_limit_amendments"), "amendment_id", "new_txn_type", "reason"
    )
    assert over_limit == {0: ("cw ", "DAILY_WITHDRAWAL_COUNT")}
    screened = index_by(
        books.stored("screened_amendments"), "amendment_id", "txn_id", "new_txn_type"
    )
    assert screened == dict(enumerate(type_changes[1:], 1))

    applied = corrections.amend_transactions(spark, input_dir, out)
    assert index_by(applied, "amendment_id").keys() == screened.keys()
    assert [read_txn_log(spark, out)[txn_id][0] for txn_id in (1, 4, 5)] == [
        "CD",
        None,
        "CW",
    ]
