"""Statement jobs for the calendar month before ``as_of``, for all accounts or a single account.

Output is published per month, so a rerun overwrites only that month. After a table load or a
month-end close, only the statement month is read from the log.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.functions.periods import Period
from tillbook.operators import documents, statements
from tillbook.plans.history import get_opening_balances
from tillbook.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from tillbook.sources.books import Books

BANK_NAME = "TILLBOOK BANK"
CLOSING_MESSAGE = "Please tell your branch of any entry that you do not recognise."


def monthly_statements(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    account_id: int | None = None,
) -> DataFrame:
    """Summarise each account's month: header, counts by type, opening and closing balance."""
    books = Books.for_job(spark, input_dir, output_dir)
    month = Period.month(as_of, -1)
    with books.release("monthly_statements") as release:
        summaries = statements.build_statement_summaries(
            *_read_inputs(books, month, account_id)
        )
        output = release.replace(
            _table("monthly_statements", month, account_id), summaries
        )
    return output.read()


def statement_lines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    account_id: int | None = None,
) -> DataFrame:
    """List each account's transactions for the month, with line numbers and a running balance."""
    books = Books.for_job(spark, input_dir, output_dir)
    month = Period.month(as_of, -1)
    with books.release("statement_lines") as release:
        lines = statements.build_statement_lines(
            *_read_inputs(books, month, account_id)
        )
        output = release.replace(_table("statement_lines", month, account_id), lines)
    return output.read()


def statement_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    account_id: int | None = None,
    bank_name: str = BANK_NAME,
    closing_message: str = CLOSING_MESSAGE,
) -> DataFrame:
    """Render each account's statement as text files, and return only the body lines.

    When the files are read in name order, statements are contiguous and sorted by account number.
    """
    books = Books.for_job(spark, input_dir, output_dir)
    month = Period.month(as_of, -1)
    with books.release("statement_documents") as release:
        accounts, log, *_ = _read_inputs(books, month, account_id)
        rendered = documents.statement_text(accounts, log, month)
        body = release.replace(
            _table("statement_text", month, account_id), rendered
        ).read()
        full_text = documents.frame_statements(body, month, bank_name, closing_message)
        release.replace_text(
            _table("statement_documents", month, account_id), full_text
        )
    return body.select("account_id", "line_no", "line_text")


def complete_statement_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    account_id: int | None = None,
    bank_name: str = BANK_NAME,
    closing_message: str = CLOSING_MESSAGE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Render statements with running balances, the days below the minimum and the closing balance.

    The files and returned lines use the same layout as ``statement_documents``.
    """
    books = Books.for_job(spark, input_dir, output_dir)
    month = Period.month(as_of, -1)
    with books.release("complete_statement_documents") as release:
        rendered = documents.complete_statement_text(
            *_read_inputs(books, month, account_id), policy
        )
        table = _table("complete_statement_text", month, account_id)
        body = release.replace(table, rendered).read()
        template_args = (bank_name, closing_message, documents.COMPLETE_HEADING)
        full_text = documents.frame_statements(body, month, *template_args)
        release.replace_text(
            _table("complete_statement_documents", month, account_id), full_text
        )
    return body.select("account_id", "line_no", "line_text")


def below_minimum_dates(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    account_id: int | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """List the days of the month on which an account's balance fell below its product's minimum."""
    inputs = _read_inputs(Books(spark, input_dir), Period.month(as_of, -1), account_id)
    return statements.find_days_below_minimum(*inputs, policy)


def average_daily_balances(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    account_id: int | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each account's mean and lowest end-of-day balance, and its days below the minimum."""
    inputs = _read_inputs(Books(spark, input_dir), Period.month(as_of, -1), account_id)
    return statements.compute_daily_balance_stats(*inputs, policy)


def _read_inputs(books: Books, month: Period, account_id: int | None) -> tuple:
    """Return the accounts, log, month and opening balances, filtered by ``account_id`` if given."""

    def filter_by_account(df: DataFrame | None) -> DataFrame | None:
        if df is None or account_id is None:
            return df
        return df.filter(col("account_id") == account_id)

    accounts, log = (
        filter_by_account(books.read(name)) for name in ("accounts", "txn_log")
    )
    return accounts, log, month, filter_by_account(get_opening_balances(books, month))


def _table(kind: str, month: Period, account_id: int | None) -> str:
    """Build the table name. Single-account runs get a suffix to avoid overwriting a full run."""
    name = f"{kind}/{month.start:%Y-%m}"
    return name if account_id is None else f"{name}-account-{account_id}"
