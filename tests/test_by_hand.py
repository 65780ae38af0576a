"""Test reports and audits against hand-calculated results, covering boundaries, nulls and ties."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.bank import (
    MANAGER,
    account,
    make_amendment,
    make_entry,
    make_loan,
    make_account_opening,
    make_rows,
    make_txn,
    update,
)
from tests.checks import assert_same_rows, to_tuples
from tillbook.catalog import JOBS

DAY = "2024-03-05"


@pytest.fixture
def expect(spark, bank, request):
    """Return a helper that runs the job matching the test name and checks its output rows."""

    def assert_job_output(
        expected_rows: list[tuple], columns: str = "*", **tables
    ) -> None:
        result = JOBS[request.node.name.removeprefix("test_")](spark, bank(**tables))
        assert_same_rows(to_tuples(result.select(*columns.split())), expected_rows)

    return assert_job_output


def test_withdrawal_funds_check(expect):
    amounts = {1: 500, 2: "500.0001", 3: 1500, 4: 1501, 5: None}
    feed = [make_entry(n, "cw", amount, account_id=1) for n, amount in amounts.items()]
    feed += [
        make_entry(6, "CW", 0, account_id=2),
        make_entry(7, "CW", 9, account_id=404),
        feed[3],
    ]
    expect(
        [
            (2, "BELOW_MINIMUM", Decimal("0.0001")),
            (3, "BELOW_MINIMUM", 1000),
            (4, "INSUFFICIENT_FUNDS", 1001),
            (6, "INSUFFICIENT_FUNDS", None),
        ],
        "entry_id reason shortfall",
        accounts=[account(1, 1500, product_id="FD"), account(2, None)],
        txn_feed=feed,
    )


def test_teller_amendment_audit(expect):
    log = [
        make_txn(1, "CD", 100, DAY),
        make_txn(2, "CD", 100, DAY),
        make_txn(3, "CD", None, DAY),
    ]
    log.append(make_txn(4, "CD", 100, DAY, user_id=MANAGER))
    chained_amendments = [make_amendment(3, 2, 121), make_amendment(2, 2, 110)]
    amendments = [
        make_amendment(1, 1, 90),
        *chained_amendments,
        make_amendment(4, 3, 5),
        make_amendment(5, 4, 999),
    ]
    expect([(2, 101, 1, 100, 121, 2)], txn_log=log, txn_amendments=amendments)


def test_account_change_preview(expect):
    change_and_revert = [update(1, 101, status="I"), update(2, 101, status="o ")]
    tied_updates = [update(4, 102, address=""), update(3, 102, address="Elsewhere")]
    expect(
        [(102, "102 Test Street", "", "O", "O"), (103, None, None, None, "C")],
        "account_id old_address new_address old_status new_status",
        accounts=[account(101), account(102), account(103, address=None, status=None)],
        account_changes=[
            *change_and_revert,
            *tied_updates,
            update(5, 103, status="C"),
            make_account_opening(6, 104),
        ],
    )


def test_average_daily_balances(expect):
    log = [
        make_txn(1, "CD", 1000, "2024-02-29 23:59", 1),
        make_txn(2, "CW", 1, "2024-03-31 23:59", 1),
    ]
    log += [make_txn(3, "CW", 900, "2024-04-01", 1), make_txn(4, "CD", 900, None, 1)]
    log += [
        make_txn(5, "CD", 310, "2024-03-22", 2),
        make_txn(6, "CW", 1, "2024-03-31", 3),
    ]
    expect(
        [
            (1, Decimal("999.9677"), 999, 1),
            (2, 100, 0, 10),
            (3, Decimal("-0.0322"), -1, 0),
            (4, 0, 0, 0),
        ],
        accounts=[account(1), account(2), account(3, product_id=None), account(4)],
        txn_log=log,
    )


def test_loan_receivables_by_month(expect):
    loans = [make_loan(1, 1200, 10, 1, "2024-03-31"), make_loan(2, 120, 0, 1)]
    loans += [
        make_loan(3, 500, 5, 0),
        make_loan(4, None, 5, 1),
        make_loan(5, 500, None, 1),
        make_loan(6, 500, 5, 256),
    ]
    overlap_months = [
        date(2024 + month // 12, month % 12 + 1, 1) for month in range(4, 15)
    ]
    expect(
        [
            (date(2024, 4, 1), 1, 110, 0, 1330),
            *(
                (month, 2, 120, int(n == 10), 1210 - 120 * n)
                for n, month in enumerate(overlap_months)
            ),
            (date(2025, 4, 1), 1, 10, 1, 0),
        ],
        loans=loans,
    )


def test_duplicate_key_audit(expect):
    duplicate_openings = [make_account_opening(1, 200)] * 2
    other_changes = [
        make_account_opening(2, 101),
        make_account_opening(3, 101),
        make_account_opening(4, None),
        update(5, 102),
    ]
    expect(
        [("accounts", "101", 3), ("accounts", None, 1)],
        account_changes=duplicate_openings + other_changes,
    )


def test_log_rule_audit(expect):
    log = [
        make_txn(1, None, None, None),
        make_txn(
            2,
            "cqd ",
            0,
            "2023-08-31 12:00",
            cheque_no=1,
            cheque_date="2023-02-28 12:00",
        ),
        make_txn(3, "CD", 5, "2023-08-31 12:00", cheque_date="2023-02-28 11:59"),
        make_txn(4, "CQD", 5000, DAY, cheque_date=DAY),
        make_txn(5, " CD", -1, DAY, 105),
        make_txn(6, "CW", 1, DAY, None),
    ]
    expect(
        [
            (3, "STALE_CHEQUE", 101),
            (4, "CHEQUE_DETAILS", 101),
            *(
                (5, reason, 105)
                for reason in ("BAD_TYPE", "NEGATIVE_AMOUNT", "ACCOUNT_NOT_OPEN")
            ),
            (6, "ACCOUNT_NOT_OPEN", None),
        ],
        txn_log=log,
    )


def test_log_limit_audit(expect):
    log = [make_txn(n, "CW", 2000, "2024-03-01") for n in (4, 3, 2, 1)] + [
        make_txn(5, "CW", 1, "2024-03-02")
    ]
    log += [
        make_txn(40 - day, "cd", None, f"2024-03-{day}") for day in (10, 15, 20, 31)
    ]
    log += [
        make_txn(6, "CD", 1, "2024-04-01"),
        *(make_txn(n, "CW", 1, DAY, None) for n in range(50, 55)),
    ]
    expect(
        [
            (4, 101, "DAILY_WITHDRAWAL_COUNT", date(2024, 3, 1), 4),
            (9, 101, "MONTHLY_DEPOSIT_COUNT", date(2024, 3, 1), 4),
        ],
        txn_log=log,
    )


def test_balance_reconciliation(expect):
    accounts = [
        account(1, 70),
        account(2, 30, uncleared_balance=100),
        account(3, 5),
        account(5, 0),
    ]
    log = [
        make_txn(1, "CD", 100, None, 1),
        make_txn(2, "CW", 30, "2030-01-01", 1),
        make_txn(3, "XX", 9, DAY, 1),
    ]
    expect(
        [
            (2, 1, 100, -70, 0, "IN_TRANSIT"),
            (3, 0, 0, 5, 5, "MISMATCH"),
            (4, 0, 0, None, 0, "MISSING_BALANCE"),
        ],
        accounts=[*accounts, account(4, None, uncleared_balance=0)],
        txn_log=[*log, make_txn(4, "CQD", 100, DAY, 2)],
    )


def test_high_value_reconciliation(expect):
    expect(
        [
            (1, None, 60000, 7, True),
            (2, None, 60000, 8, True),
            (3, None, 60000, None, False),
        ],
        high_value_txns=[make_txn(n, "CD", 60000, DAY, None) for n in (3, 2, 1)],
        txn_log=[
            *(make_txn(n, "cd ", 60000, DAY, None) for n in (8, 7)),
            make_txn(3, "CD", 60000, DAY),
        ],
    )


def test_split_payment_audit(expect):
    amounts_by_account = {
        1: (50000, "0.0001"),
        2: (25000, 25000),
        3: (50001, 40000),
        None: (30000, 30000),
    }
    log = [
        make_txn(10 * account_index + n, "CD", amount, DAY, account_id)
        for account_index, (account_id, amounts) in enumerate(
            amounts_by_account.items()
        )
        for n, amount in enumerate(amounts)
    ]
    log += [
        make_txn(90, "CW", 30000, DAY, 2),
        make_txn(91, "CD", 30000, "2024-03-06", 2),
    ]
    expect([(1, date(2024, 3, 5), "CD", 2, 50000, Decimal("50000.0001"))], txn_log=log)


def test_double_entry_audit(expect):
    log = [
        make_txn(9, "CW", 10, DAY),
        make_txn(4, "cw ", 10, DAY),
        make_txn(7, "CW", 10, DAY),
    ]
    log += [
        make_txn(1, "CW", 10, DAY, user_id=MANAGER),
        make_txn(2, None, None, None),
        make_txn(3, None, None, None),
    ]
    expect(
        [
            (4, 101, datetime(2024, 3, 5), "CW", 10, 3, -20),
            (2, 101, None, None, None, 2, 0),
        ],
        txn_log=log,
    )


def test_branch_product_balances(expect):
    accounts = [
        account(1, 0, uncleared_balance=70),
        account(2, -20, branch_id="br1 "),
        account(3, None),
    ]
    accounts += [
        account(4, None, product_id=None),
        account(5, 5, branch_id=None, product_id="xx"),
    ]
    expect([("BR1", "SB", 50), ("BR1", None, None), (None, "XX", 5)], accounts=accounts)


def test_accounts_per_customer(expect):
    names = ["Asha", "Asha", "asha", "Asha ", "", None, None]
    expect(
        [("Asha", 2), ("asha", 1), ("Asha ", 1), ("", 1), (None, 2)],
        accounts=[account(n, holder_name=name) for n, name in enumerate(names)],
    )


def test_customers_per_branch(expect):
    accounts = [
        account(1, holder_name="A", status="o "),
        account(2, holder_name="A", status="C"),
    ]
    accounts += [
        account(3, holder_name=None, branch_id="br1"),
        account(4, branch_id=None, status=None),
    ]
    expect([("BR1", 1, 3, 2), (None, 1, 1, 0)], accounts=accounts)


def test_recent_cash_deposits(expect):
    timestamps = {
        1: "2024-04-13 14:59:59.999999",
        2: "2024-04-13 15:00",
        4: "2025-01-01",
        8: None,
    }
    log = [make_txn(n, "cd", n, ts) for n, ts in timestamps.items()] + [
        make_txn(16, "CQD", 16, "2024-04-18")
    ]
    log.append(make_txn(32, "CD", None, "2024-04-18", branch_id=None))
    expect([("BR1", 6), (None, None)], txn_log=log)


def test_heavy_withdrawal_branches(expect):
    log = [
        make_txn(1, "CW", 100_000, "2024-04-01"),
        make_txn(2, "CW", 1, "2024-03-18 14:59:59"),
    ]
    log += [
        make_txn(3, "cw", 100_002, "2024-03-18 15:00", branch_id=None),
        make_txn(4, "CD", 9, "2024-04-01"),
    ]
    log += [
        make_txn(5, "CW", -1, "2025-01-01", branch_id=None),
        make_txn(6, "CW", 9, None),
    ]
    expect([(None, 100_001)], txn_log=log)


def test_cross_branch_same_region(expect):
    branches = {1: "br1 ", 2: "br2", 3: "BR3", 4: None, 5: "ZZZ"}
    log = [
        make_txn(n, None, None, None, branch_id=branch)
        for n, branch in branches.items()
    ]
    expect(
        [(2, "BR2", "BR1", "Holder 101")],
        "txn_id branch_id home_branch_id holder_name",
        txn_log=[*log, make_txn(6, "CD", 1, DAY, 404, branch_id="BR2")],
    )


def test_branch_daily_close(expect):
    log = [
        make_txn(1, "CD", 50000, "2024-03-05 23:59"),
        make_txn(2, "CQD", 50001, DAY, 102, user_id=MANAGER),
    ]
    log += [
        make_txn(3, "CW", 300, "2024-03-09", 404, branch_id="br1"),
        make_txn(4, "XX", None, "2024-03-09"),
    ]
    expect(
        [
            ("BR1", date(2024, 3, 5), 2, 50000, 0, 50001, 1, 1, 1, 50000),
            ("BR1", date(2024, 3, 9), 2, 0, 300, 0, 0, 0, 0, 49700),
        ],
        txn_log=[
            *log,
            make_txn(5, "CD", 1, None),
            make_txn(6, "CD", 1, DAY, branch_id=None),
        ],
    )


def test_interbranch_settlement(expect):
    log = [
        make_txn(1, "CD", 100, DAY, 102),
        make_txn(2, "CW", 30, "2024-03-31 23:59", 102),
    ]
    log += [
        make_txn(3, "CQD", 500, DAY, branch_id="BR2"),
        make_txn(4, "CD", None, DAY, 102),
    ]
    log += [
        make_txn(5, "CW", 7, "2024-04-01", branch_id="BR3"),
        make_txn(6, "CD", 9, DAY, branch_id="ZZZ"),
    ]
    expect(
        [
            (date(2024, 3, 1), "BR1", "BR2", 3, -430, True),
            (date(2024, 4, 1), "BR1", "BR3", 1, 7, None),
        ],
        branches=make_rows(
            "branches", ("BR1", "Fort", 1), ("BR2", "Lake", 1), ("BR3", "Port", None)
        ),
        txn_log=log,
    )


def test_manager_txn_count(expect):
    timestamps = [
        "2024-04-17 23:59:59",
        "2024-04-18",
        "2024-04-18 23:59:59",
        "2024-04-19",
        None,
    ]
    log = [make_txn(n, None, None, ts, user_id=1) for n, ts in enumerate(timestamps)]
    log += [
        make_txn(10 + n, "CD", 1, "2024-04-18", user_id=user)
        for n, user in enumerate([2, 3, 9, None])
    ]
    users = make_rows(
        "bank_users", (1, "manager "), (2, "Assistant Manager"), (3, None)
    )
    expect([(2,)], bank_users=users, txn_log=log)


def make_15_day_boundary_tables(txn_type: str) -> dict:
    """Build tables where only account 1 has a `txn_type` transaction in the last 15 days."""
    log = [
        make_txn(1, txn_type.lower(), None, "2024-04-03 15:00", 1),
        make_txn(2, txn_type, 5, None, 2),
    ]
    log += [
        make_txn(3, txn_type, 5, "2024-04-03 14:59:59", 2),
        make_txn(4, "CW", 5, "2024-04-18", 2),
    ]
    log.append(make_txn(5, txn_type, 5, "2024-04-18", None))
    return {"accounts": [account(n) for n in (1, 2, 3)], "txn_log": log}


def test_no_recent_cash_deposit(expect):
    expect(
        [(n, f"Holder {n}", f"{n} Test Street") for n in (2, 3)],
        **make_15_day_boundary_tables("CD"),
    )


def test_no_recent_cheques(expect):
    expect([(2, "Holder 2"), (3, "Holder 3")], **make_15_day_boundary_tables("CQD"))


def test_earlier_non_deposit_types(expect):
    tables = make_15_day_boundary_tables("CQD")
    tables["txn_log"] += [
        make_txn(6, "cqd", 1, DAY, 2),
        make_txn(7, "CD", 1, DAY, 3),
        make_txn(8, None, 1, DAY, 3),
    ]
    expect([("Holder 2", "2 Test Street", "CQD")], **tables)


def test_repeat_withdrawers(expect):
    timestamps = [
        "2024-03-29 14:59:59",
        "2024-03-29 15:00",
        "2024-03-29 23:59:59",
        "2024-03-30",
    ]
    log = [make_txn(n, "cw", 10**n, ts) for n, ts in enumerate(timestamps)]
    log += [
        make_txn(10 + n, "CW", None, "2024-05-01", [102, 404][n % 2]) for n in range(4)
    ]
    expect(
        [
            (101, date(2024, 3, 29), "Holder 101", 2, 110),
            (102, date(2024, 5, 1), "Holder 102", 2, None),
        ],
        txn_log=log,
    )


def test_accounts_open_a_year(expect):
    opening_times = ["2023-04-30 23:59:59", "2023-05-01", None, "2021-01-04"]
    accounts = [
        account(n, opened_at=ts, status="C", product_id="fd")
        for n, ts in enumerate(opening_times)
    ]
    expect(
        [(0, "FD", 12), (3, "FD", 39)],
        "account_id product_id months_open",
        accounts=accounts,
    )


def test_likely_inoperative_accounts(expect):
    last_txn_times = {
        1: "2023-04-30 23:59",
        2: "2023-05-31 23:59",
        3: "2023-06-01",
        4: None,
        5: "2023-05-09",
    }
    accounts = [
        *map(account, (1, 2, 3)),
        account(4, opened_at="2023-05-01"),
        account(5, status=None),
    ]
    expect(
        [(2, datetime(2023, 5, 31, 23, 59)), (4, datetime(2023, 5, 1))],
        "account_id last_active_at",
        accounts=accounts,
        txn_log=[make_txn(n, None, None, ts, n) for n, ts in last_txn_times.items()],
    )


def test_customer_overview(expect):
    accounts = [
        account(1, 10, holder_name="A"),
        account(2, 5, holder_name="A", product_id="sb "),
    ]
    accounts += [
        account(3, None, holder_name="a", product_id=None),
        account(4, holder_name=None),
    ]
    log = [
        make_txn(1, "CD", 1, DAY, 1, branch_id="BR3"),
        make_txn(2, "CD", 1, None, 2, branch_id="br2"),
    ]
    log += [make_txn(n, "CD", 1, None, 1, branch_id=None) for n in (3, 4)]
    expect(
        [
            ("A", 2, 1, 15, 4, datetime(2024, 3, 5), "BR2"),
            ("a", 1, 0, 0, 0, None, None),
        ],
        accounts=accounts,
        txn_log=log,
    )


def test_linked_account_groups(expect):
    holders = {
        9: ("A", "X"),
        2: ("B", "Y"),
        5: ("B", "X"),
        3: ("X", " "),
        4: ("a", " "),
    }
    holders |= {6: (None, ""), 7: (None, "")}
    expect(
        [
            *((n, 2, 3, 16) for n in (2, 5, 9)),
            *((n, n, 1, n) for n in (3, 4, 6)),
            (7, 7, 1, 0),
        ],
        accounts=[
            account(n, None if n == 7 else n, holder_name=name, address=address)
            for n, (name, address) in holders.items()
        ],
    )


def test_top_product_by_accounts(expect):
    products = ["SB", "SB", "fd", "FD ", "RD", *["XX", None] * 3]
    expect(
        [("FD", 2)],
        accounts=[account(n, product_id=code) for n, code in enumerate(products)],
    )


def test_top_product_by_activity(expect):
    savings_txns = [make_txn(n, "CD", 1, [DAY, "2024-01-05"][n % 2]) for n in range(5)]
    timestamps = ["2023-10-18 14:59:59", "2023-10-18 15:00", "2023-10-31", None]
    fixed_deposit_txns = [
        make_txn(10 + n, None, None, ts, 105) for n, ts in enumerate(timestamps)
    ]
    expect([("FD", "Fixed", 2)], txn_log=savings_txns + fixed_deposit_txns)


def test_product_year_to_date(expect):
    log = [
        make_txn(1, "CD", 1, "2023-12-31 23:59:59"),
        make_txn(2, "cqd", 20, "2024-01-01"),
    ]
    log += [
        make_txn(3, "CW", 300, "2024-04-18 14:59:59"),
        make_txn(4, "CD", 4000, "2024-04-18 15:00"),
    ]
    expect(
        [
            ("SB", "Savings", 2, 20, 300, -280),
            ("FD", "Fixed", 1, 0, 0, 0),
            ("RD", "Recurring", 0, 0, 0, 0),
        ],
        txn_log=[*log, make_txn(5, "CD", None, DAY, 105), make_txn(6, "CD", 9, None)],
    )


def test_account_opening_counts(expect):
    openings = [
        ("SB", "2023-01-31 23:59"),
        ("sb", "2023-01-01"),
        ("SB", None),
        (None, "2023-02-01"),
    ]
    expect(
        [
            ("product_month", "SB", 2023, 1, 2),
            ("product_month", "SB", None, None, 1),
            ("product_month", None, 2023, 2, 1),
            ("product", "SB", None, None, 3),
            ("product", None, None, None, 1),
            ("month", None, 2023, 1, 2),
            ("month", None, 2023, 2, 1),
            ("month", None, None, None, 1),
            ("bank", None, None, None, 4),
        ],
        accounts=[
            account(n, product_id=code, opened_at=ts)
            for n, (code, ts) in enumerate(openings)
        ],
    )
