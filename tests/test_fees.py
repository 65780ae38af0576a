from datetime import date
from decimal import Decimal

from tests.bank import make_entry, make_txn
from tests.checks import index_by, to_tuples
from tillbook import Books
from tillbook.plans import feed, fees

APRIL = date(2024, 4, 1)


def read_cleared_balances(spark, out) -> dict:
    return index_by(
        Books(spark, out).stored("accounts"), "account_id", "cleared_balance"
    )


def test_each_month_is_charged_once(spark, bank, out):
    march_txns = [make_txn(day, "CW", 2000, f"2024-03-0{day}") for day in range(1, 8)]
    april_txns = [make_txn(n, "CW", 40000, "2024-04-04", 102) for n in (11, 12)]
    folder = bank(txn_log=march_txns + april_txns)

    for _ in range(2):
        assert to_tuples(fees.month_end_fee_run(spark, folder, out)) == [
            (101, 100, 0, 99900, 99900)
        ]
    fees.month_end_fee_run(spark, folder, out, month=APRIL)

    assert (
        read_cleared_balances(spark, out)[101],
        read_cleared_balances(spark, out)[102],
    ) == (99900, 99700)
    fees_df = Books(spark, out).stored("fees/2024-04")
    assert index_by(fees_df, "account_id", "withdrawal_fee") == {102: 300}


def test_month_end_skips_fees_charged_at_posting(spark, bank, out):
    log = [make_txn(day, "CW", 1, f"2024-04-0{day}") for day in range(1, 7)]
    folder = bank(txn_log=log, txn_feed=[make_entry(1, "CW", 60000)])
    feed.post_incoming_transactions(spark, folder, out)
    assert read_cleared_balances(spark, out)[101] == 40000 - 50 - 100

    fees_df = fees.month_end_fee_run(spark, folder, out, month=APRIL)
    assert index_by(fees_df, "account_id", "activity_fee", "withdrawal_fee") == {
        101: (50, 0)
    }


def test_daily_total_and_fee_are_rounded_to_cents(spark, bank):
    amounts = ["50000.0049", "50000.005", "50000.4949", "50000.495"]
    log = [
        make_txn(n, "CW", amount, "2024-04-04", n) for n, amount in enumerate(amounts)
    ]
    fees_df = fees.daily_withdrawal_fees(spark, bank(txn_log=log))
    assert index_by(fees_df, "account_id", "fee") == {1: 0, 2: 0, 3: Decimal("0.01")}
