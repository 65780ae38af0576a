from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.bank import account, make_loan, make_txn
from tests.checks import index_by, to_tuples
from tillbook import Books
from tillbook.operators import documents
from tillbook.plans import loans, statements

SEPARATOR_LINE = "-" * 90


def read_text_output(spark, out, table) -> str:
    (table_dir,) = Books(spark, out).paths(table)
    part_files = sorted(Path(table_dir.removeprefix("file:")).glob("part-*"))
    return "".join(file.read_text(encoding="utf-8") for file in part_files)


@pytest.fixture
def march(bank):
    txns = [
        make_txn(3, "CD", 10000, "2024-03-01"),
        make_txn(1, "CQD", "20000.005", "2024-03-05 09:00", cheque_no=4711),
        make_txn(2, "cw", 29500, "2024-03-31 23:59:59"),
        make_txn(4, "CD", 77, "2024-04-01"),
    ]
    return bank(accounts=[account(101, "-0.004"), account(102)], txn_log=txns)


def test_statement_lines_summary_and_below_minimum_dates_are_consistent(spark, march):
    running_balances = index_by(
        statements.statement_lines(spark, march), "line_no", "running_balance"
    )
    assert running_balances == {
        1: 10000,
        2: Decimal("30000.005"),
        3: Decimal("500.005"),
    }
    summary_df = statements.monthly_statements(spark, march)
    assert index_by(summary_df, "account_id", "txn_count", "closing_balance") == {
        101: (3, running_balances[3]),
        102: (0, 0),
    }
    below_minimum_df = statements.below_minimum_dates(spark, march)
    assert to_tuples(below_minimum_df) == [
        (101, date(2024, 3, 31), 1, running_balances[3])
    ]


@pytest.mark.parametrize(
    "as_of, name, end",
    [
        (datetime(2024, 1, 1), "Dec", date(2023, 12, 31)),
        (datetime(2024, 2, 29), "Jan", date(2024, 1, 31)),
        (datetime(2024, 3, 31, 23, 59), "Feb", date(2024, 2, 29)),
    ],
)
def test_statement_period_is_previous_calendar_month(spark, march, as_of, name, end):
    summary_df = statements.monthly_statements(
        spark, march, as_of=as_of, account_id=101
    )
    assert to_tuples(summary_df.select("period_name", "period_end")) == [(name, end)]


def test_rerun_overwrites_only_target_month(spark, march, out):
    statements.monthly_statements(spark, march, out, as_of=datetime(2024, 5, 2))
    statements.monthly_statements(spark, march, out)
    before = Books(spark, out)
    statements.monthly_statements(spark, march, out)
    statements.monthly_statements(spark, march, out, account_id=102)

    after = Books(spark, out)
    assert after.paths("monthly_statements/2024-04") == before.paths(
        "monthly_statements/2024-04"
    )
    assert after.paths("monthly_statements/2024-03") != before.paths(
        "monthly_statements/2024-03"
    )
    assert after.stored("monthly_statements/2024-03").count() == 2


def test_statement_document_matches_expected_text(spark, march, out):
    statements.statement_documents(
        spark,
        march,
        out,
        account_id=101,
        bank_name="TEST BANK",
        closing_message="Good day.",
    )
    assert read_text_output(
        spark, out, "statement_documents/2024-03-account-101"
    ).splitlines() == [
        SEPARATOR_LINE,
        " " * 40 + "TEST BANK",
        "Transactions from Mar 01 to Mar 31, 2024",
        SEPARATOR_LINE,
        "Product Name : SB",
        "Account No : 101                              Branch : BR1",
        "Customer Name : Holder 101                          Cleared balance : 0.00 INR",
        SEPARATOR_LINE,
        "No.   Date             Type      Cheque   Amount",
        SEPARATOR_LINE,
        "1     Mar 01, 2024     CD        0        10000.00",
        "2     Mar 05, 2024     CQD       4711        20000.01",
        "3     Mar 31, 2024     CW        0        29500.00",
        SEPARATOR_LINE,
        "Total Number of Transactions :     3",
        "Total Number of Cash Deposits :    1",
        "Total Number of Cash Withdrawals : 1",
        "Total Number of Cheque Deposits :  1",
        SEPARATOR_LINE,
        "Good day.",
        SEPARATOR_LINE,
        "",
    ]


def test_statement_spanning_multiple_files_is_complete_and_ordered(
    spark, medium_bank, out, as_if_huge, monkeypatch
):
    monkeypatch.setattr(documents, "LINES_PER_VOLUME", 10)
    result_df = statements.statement_documents(spark, medium_bank, out)
    expected = [text for *_, text in sorted(to_tuples(result_df))]
    expected_set = set(expected)
    lines = read_text_output(spark, out, "statement_documents/2024-03").split("\n")
    assert [line for line in lines if line in expected_set] == expected


def test_loan_terms_use_simple_interest(spark, bank):
    input_dir = bank(
        loans=[
            make_loan(1, 200_000, 12, 3),
            make_loan(2, 1000, 5, 0),
            make_loan(3, -1, 0, 1),
        ]
    )
    assert sorted(to_tuples(loans.loan_terms(spark, input_dir))) == [
        (1, 72000, 272_000, 36, Decimal("7555.5555")),
        (2, 0, 1000, 0, None),
        (3, 0, -1, 12, Decimal("-0.0833")),
    ]


def test_due_dates_are_offset_from_loan_start_date(spark, bank, out):
    input_dir = bank(
        loans=[make_loan(1, 1200, 0, 1, "2024-01-31"), make_loan(2, 5, 5, 0)]
    )
    loans.loan_schedule(spark, input_dir, out)
    due_dates = index_by(
        Books(spark, out).stored("loan_schedule"), "month_no", "due_date"
    )
    assert (len(due_dates), due_dates[1], due_dates[2]) == (
        12,
        date(2024, 2, 29),
        date(2024, 3, 31),
    )


def test_loan_statement_document_matches_expected_text(spark, bank, out):
    loans.loan_statement_documents(
        spark, bank(loans=[make_loan(7, 200_000, 12, 3)]), out
    )
    lines = read_text_output(spark, out, "loan_statement_documents").splitlines()
    assert lines[:5] + lines[-5:] == [
        "Loan statement 7",
        SEPARATOR_LINE,
        "Month      Due date              Instalment",
        SEPARATOR_LINE,
        "1          May 18, 2024          7555.56",
        "36          Apr 18, 2027          7555.56",
        SEPARATOR_LINE,
        "Total Amount : INR 272000.00",
        SEPARATOR_LINE,
        "",
    ]


def test_complete_statement_document_matches_expected_text(spark, bank, out):
    txns = [
        make_txn(1, "CD", 1500, "2024-02-29"),
        make_txn(2, "cw", 500, "2024-03-02"),
        make_txn(3, "CW", "0.005", "2024-03-05 09:00"),
        make_txn(4, "CQD", 2000, "2024-03-05 10:00", cheque_no=77),
        make_txn(5, "CW", 2500, "2024-04-01"),
    ]
    result_df = statements.complete_statement_documents(
        spark,
        bank(txn_log=txns),
        out,
        account_id=101,
        bank_name="TEST BANK",
        closing_message="Bye",
    )
    expected = [
        "Product Name : SB",
        "Account No : 101                              Branch : BR1",
        "Customer Name : Holder 101                          Cleared balance : 100000.00 INR",
        "1     Mar 02, 2024     CW        0        500.00        1000.00",
        "2     Mar 05, 2024     CW        0        0.01        1000.00",
        "3     Mar 05, 2024     CQD       77        2000.00        3000.00",
        "Total Number of Transactions :     3",
        "Total Number of Cash Deposits :    0",
        "Total Number of Cash Withdrawals : 2",
        "Total Number of Cheque Deposits :  1",
        "Dates when the Balance dropped below the Minimum Balance for the Product:",
        "Mar 05, 2024",
        "Closing Balance :3000.00",
    ]
    assert index_by(result_df, "line_no", "line_text") == dict(enumerate(expected, 1))

    stored_df = Books(spark, out).stored(
        "complete_statement_documents/2024-03-account-101"
    )
    written_lines = [row[0].strip() for row in to_tuples(stored_df)]
    assert [text for text in written_lines if text in expected] == expected
    assert (written_lines[1], written_lines[-3]) == ("TEST BANK", "Bye")
