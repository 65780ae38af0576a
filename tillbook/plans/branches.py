"""Reports on branches, regions and staff."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.periods import Period
from tillbook.operators import branches, staff, views
from tillbook.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from tillbook.sources.books import Books

MAIN_BRANCH = "BR1"


def branch_previous_month(
    spark: SparkSession,
    input_dir: str,
    *,
    branch_id: str = MAIN_BRANCH,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """List a branch's transactions for the previous calendar month."""
    txn_log = Books(spark, input_dir).read("txn_log")
    return branches.branch_transactions(txn_log, branch_id, Period.month(as_of, -1))


def customers_per_branch(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each home branch's customers, accounts and open accounts."""
    return branches.customer_base(Books(spark, input_dir).read("accounts"))


def recent_cash_deposits(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 5,
) -> DataFrame:
    """Sum cash deposits by branch over the last ``days`` days."""
    txn_log = Books(spark, input_dir).read("txn_log")
    return branches.cash_deposits(txn_log, Period.last(as_of, days=days))


def heavy_withdrawal_branches(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    above: Decimal = Decimal(100000),
) -> DataFrame:
    """List branches whose total cash withdrawals over the last rolling month exceed ``above``."""
    txn_log = Books(spark, input_dir).read("txn_log")
    return branches.high_withdrawal_branches(
        txn_log, Period.last(as_of, months=1), above
    )


def today_totals(
    spark: SparkSession, input_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Sum amounts by transaction type and branch for the ``as_of`` date."""
    txn_log = Books(spark, input_dir).read("txn_log")
    return views.sum_amounts_by_type(txn_log, Period.day(as_of), within="branch_id")


def average_amount_by_type(
    spark: SparkSession,
    input_dir: str,
    *,
    branch_id: str = MAIN_BRANCH,
    day: date = date(2024, 4, 4),
) -> DataFrame:
    """Return the average amount per transaction type for one branch and day."""
    txn_log = Books(spark, input_dir).read("txn_log")
    return branches.average_by_type(
        branches.branch_transactions(txn_log, branch_id, Period.day(day))
    )


def heaviest_branch_days(
    spark: SparkSession,
    input_dir: str,
    *,
    branch_id: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Find each branch's peak day in the last rolling month, by count and by cash deposited."""
    txn_log = Books(spark, input_dir).read("txn_log")
    return branches.peak_days(txn_log, Period.last(as_of, months=1), branch_id)


def busy_region_breakdown(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 3,
    above: int = 100,
) -> DataFrame:
    """Break down recent transactions by home branch for regions whose count exceeds ``above``."""
    tables = map(
        Books(spark, input_dir).read, ("txn_log", "accounts", "branches", "regions")
    )
    return branches.busy_regions(*tables, Period.last(as_of, days=days), above)


def cross_branch_same_region(spark: SparkSession, input_dir: str) -> DataFrame:
    """List transactions made outside the account's home branch but within its home region."""
    tables = map(Books(spark, input_dir).read, ("txn_log", "accounts", "branches"))
    return branches.by_distance(
        branches.non_home_branch_txns(*tables), same_region=True
    )


def cross_region_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """List transactions made outside the region of the account's home branch."""
    tables = map(Books(spark, input_dir).read, ("txn_log", "accounts", "branches"))
    return branches.by_distance(
        branches.non_home_branch_txns(*tables), same_region=False
    )


def branch_daily_close(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build each branch's daily closing report and publish it as ``branch_daily_close``."""
    books = Books.for_job(spark, input_dir, output_dir)
    with books.release("branch_daily_close") as release:
        tables = map(books.read, ("txn_log", "accounts", "bank_users"))
        output = release.replace(
            "branch_daily_close", branches.daily_close(*tables, policy)
        )
    return output.read()


def interbranch_settlement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the monthly net amounts owed between branches for cross-branch transactions."""
    tables = map(Books(spark, input_dir).read, ("txn_log", "accounts", "branches"))
    return branches.settlement(*tables)


def manager_txn_count(
    spark: SparkSession, input_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count transactions entered by managers on the ``as_of`` date."""
    tables = map(Books(spark, input_dir).read, ("txn_log", "bank_users"))
    return staff.count_manager_entries(*tables, Period.day(as_of))


def top_user_today(
    spark: SparkSession, input_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find the user who entered the most transactions on the ``as_of`` date."""
    return staff.get_most_active_user(
        Books(spark, input_dir).read("txn_log"), Period.day(as_of)
    )
