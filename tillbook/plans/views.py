"""The five standard views. Each is also registered as a temp view of the same name for SQL."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.periods import Period
from tillbook.operators import views
from tillbook.plans.history import read_log_summary
from tillbook.policy import DEFAULT_AS_OF
from tillbook.sources.books import Books


def account_details(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return only the number, holder name and address of each account."""
    return _register_view(
        "account_details",
        views.select_holder_details(Books(spark, input_dir).read("accounts")),
    )


def account_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each account's last transaction time and transaction count."""
    books = Books(spark, input_dir)
    return _register_view(
        "account_activity",
        views.get_account_activity(books.read("accounts"), read_log_summary(books)),
    )


def branch_product_balances(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum uncleared balances by branch and product."""
    accounts_df = Books(spark, input_dir).read("accounts")
    return _register_view(
        "branch_product_balances",
        views.sum_uncleared_by_branch_and_product(accounts_df),
    )


def accounts_per_customer(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the accounts that each customer holds."""
    accounts_df = Books(spark, input_dir).read("accounts")
    return _register_view(
        "accounts_per_customer", views.count_accounts_by_holder(accounts_df)
    )


def current_month_totals(
    spark: SparkSession, input_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Sum the current calendar month's amounts by type and account."""
    log_summary = read_log_summary(Books(spark, input_dir), Period.month(as_of))
    totals_df = views.sum_amounts_by_type(
        log_summary, Period.month(as_of), within="account_id"
    )
    return _register_view("current_month_totals", totals_df)


def register_views(
    spark: SparkSession, input_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> None:
    """Register the seven stored tables and the five views as temp views for ``spark.sql``."""
    for name, rows in Books(spark, input_dir).read_all().items():
        _register_view(name, rows)
    for create_view in (
        account_details,
        account_activity,
        branch_product_balances,
        accounts_per_customer,
    ):
        create_view(spark, input_dir)
    current_month_totals(spark, input_dir, as_of=as_of)


def _register_view(name: str, rows: DataFrame) -> DataFrame:
    rows.createOrReplaceTempView(name)
    return rows
