"""Reports on accounts and account holders."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.codes import CASH_DEPOSIT, CHEQUE_DEPOSIT
from tillbook.functions.periods import Period
from tillbook.operators import accounts, customers, households, rankings, views
from tillbook.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from tillbook.sources.books import Books


def extreme_balances(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the holders of the bank's highest and lowest cleared balance, with branch names."""
    books = Books(spark, input_dir)
    return rankings.find_balance_extremes(
        books.read("accounts"), books.read("branches")
    )


def second_extreme_balances(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the holders of the second-highest and second-lowest balance, by row and by value."""
    books = Books(spark, input_dir)
    return rankings.find_second_balance_extremes(
        books.read("accounts"), books.read("branches")
    )


def branch_runner_up_balances(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each branch's second-highest balance and flag the branch with the bank's highest."""
    return rankings.find_branch_runners_up(Books(spark, input_dir).read("accounts"))


def no_recent_cash_deposit(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 15,
) -> DataFrame:
    """List accounts with no cash deposits in the last ``days`` days."""
    period = Period.last(as_of, days=days)
    return views.select_holder_details(
        customers.accounts_without_txn(
            *_read_inputs(spark, input_dir), CASH_DEPOSIT, period
        )
    )


def earlier_non_deposit_types(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 15,
) -> DataFrame:
    """List each holder's transaction types before the last ``days`` days, except cash deposits."""
    period = Period(end=as_of - timedelta(days))
    return customers.other_types_used(*_read_inputs(spark, input_dir), period)


def no_recent_cheques(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 15,
) -> DataFrame:
    """List accounts with no cheque deposits in the last ``days`` days."""
    period = Period.last(as_of, days=days)
    without_cheques = customers.accounts_without_txn(
        *_read_inputs(spark, input_dir), CHEQUE_DEPOSIT, period
    )
    return without_cheques.select("account_id", "holder_name")


def holder_txn_counts(
    spark: SparkSession,
    input_dir: str,
    *,
    first_day: date = date(2022, 4, 4),
    last_day: date = date(2024, 4, 4),
) -> DataFrame:
    """Count each holder's transactions from ``first_day`` to ``last_day``, inclusive."""
    return customers.txn_counts(
        *_read_inputs(spark, input_dir), Period.days(first_day, last_day)
    )


def repeat_withdrawers(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 20,
) -> DataFrame:
    """List accounts with multiple same-day cash withdrawals in the last ``days`` days."""
    return customers.repeated_withdrawals(
        *_read_inputs(spark, input_dir), Period.last(as_of, days=days)
    )


def accounts_using_all_types(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 10,
) -> DataFrame:
    """List accounts that used every transaction type in the last ``days`` days."""
    return customers.users_of_all_types(
        *_read_inputs(spark, input_dir), Period.last(as_of, days=days)
    )


def holders_of_all_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """List customers who hold an account for every product."""
    books = Books(spark, input_dir)
    return customers.customers_with_all_products(
        books.read("accounts"), books.read("products")
    )


def accounts_open_a_year(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = 12,
) -> DataFrame:
    """List accounts old enough to become inoperative, regardless of activity."""
    return accounts.filter_by_min_age(
        Books(spark, input_dir).read("accounts"), as_of, months
    )


def likely_inoperative_accounts(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """List open accounts that will become inoperative next month without new activity."""
    return accounts.inoperative_next_month(
        *_read_inputs(spark, input_dir), as_of, policy
    )


def customer_overview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per customer: accounts, products, balances, activity and most used branch."""
    return customers.overview(*_read_inputs(spark, input_dir))


def linked_account_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group accounts into households, linked transitively by shared holder names and addresses."""
    return households.build_account_groups(Books(spark, input_dir).read("accounts"))


def _read_inputs(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    books = Books(spark, input_dir)
    return books.read("accounts"), books.read("txn_log")
