from datetime import datetime

from tests.bank import account, make_rows, make_txn
from tests.checks import assert_same_rows, index_by, to_tuples
from tests.serial import BALANCE_COLUMNS, SerialBank
from tillbook import Books
from tillbook.plans.cheques import cheques_in_transit, clear_cheques

NOW = "2024-04-18 15:00"
LATER = "2024-04-19 10:00"

TABLES = {
    "accounts": [
        account(101, 1000, uncleared_balance=1700, status="c "),
        account(102, None),
    ],
    "txn_log": [
        *(
            make_txn(n, "cqd", amount, f"2024-04-0{n}")
            for n, amount in enumerate([9, 500, 201, 200], 1)
        ),
        make_txn(5, "CD", 5, None),
        make_txn(6, "CQD", None, None),
        make_txn(7, "CQD", 5, None, 404),
        make_txn(8, "CQD", 0, None, 102),
    ],
}
NOTICES = [
    (None, (1, NOW, 1, False)),
    ("DUPLICATE", (2, LATER, 1, True)),
    ("UNDECIDED", (3, LATER, 2, None)),
    ("CLEARED", (4, LATER, 2, False)),
    ("NOT_IN_TRANSIT", (5, LATER, 3, False)),
    ("BOUNCED", (6, LATER, 4, True)),
    ("NOT_A_CHEQUE", (7, LATER, 5, False)),
    ("BAD_AMOUNT", (8, LATER, 6, False)),
    ("UNKNOWN_ACCOUNT", (9, LATER, 7, False)),
    ("NOT_IN_TRANSIT", (10, LATER, 8, False)),
    ("UNKNOWN_TXN", (11, LATER, None, False)),
]


def write_bank_with_notices(bank, *extra_notices: tuple) -> str:
    rows = [*(row for _, row in NOTICES), *extra_notices]
    return bank(**TABLES, cheque_clearings=make_rows("cheque_clearings", *rows))


def test_outcomes_and_balances_match_serial_run(spark, any_bank, out):
    serial = SerialBank(any_bank)
    assert_same_rows(
        to_tuples(clear_cheques(spark, any_bank, out)), serial.clear_cheques()
    )
    balances = index_by(
        Books(spark, out).stored("accounts"), "account_id", *BALANCE_COLUMNS
    )
    assert balances == {
        account_id: serial.balances(account_id) for account_id in serial.accounts
    }


def test_classifies_notices_and_settles_each_cheque_at_most_once(spark, bank, out):
    outcomes = clear_cheques(spark, write_bank_with_notices(bank), out)
    assert index_by(outcomes, "clearing_id", "outcome") == {
        row[0]: outcome for outcome, row in NOTICES if outcome
    }

    late_notice = (12, "2024-04-18 16:00", 4, False)
    rerun_outcomes = clear_cheques(
        spark, write_bank_with_notices(bank, late_notice), out
    )
    assert to_tuples(rerun_outcomes) == [(12, 4, 101, 200, "DUPLICATE", 1500, 1500)]
    books = Books(spark, out)
    accounts = index_by(
        books.stored("accounts"), "account_id", *BALANCE_COLUMNS, "status"
    )
    assert accounts[101] == (1500, 1500, "c ")
    assert index_by(books.stored("returned_cheques"), "txn_id", "amount") == {4: 200}
    assert books.stored("refused_notices").count() == 9


def test_reconciles_cheques_in_transit_with_balance_difference(spark, bank):
    assert sorted(
        to_tuples(cheques_in_transit(spark, write_bank_with_notices(bank)))
    ) == [
        (101, 3, 901, datetime(2024, 4, 2), 700, -201),
        (102, 1, 0, None, None, None),
    ]
