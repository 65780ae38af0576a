"""Product reporting jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.periods import Period
from tillbook.operators import cohorts, products
from tillbook.plans.history import read_log_summary
from tillbook.policy import DEFAULT_AS_OF
from tillbook.sources.books import Books


def top_product_by_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the product with the most accounts."""
    books = Books(spark, input_dir)
    return products.get_top_product_by_accounts(
        books.read("products"), books.read("accounts")
    )


def top_product_by_activity(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = 6
) -> DataFrame:
    """Find the product with the most transactions per month over a trailing window."""
    period = Period.last(as_of, months=months)
    return products.get_most_active_product(
        *_read_inputs(spark, input_dir, period), period
    )


def rising_products(
    spark: SparkSession, input_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Flag products whose monthly transaction count is increasing."""
    return products.flag_rising_products(*_read_inputs(spark, input_dir), as_of)


def product_trend_fit(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = 12
) -> DataFrame:
    """Fit a linear trend to each product's monthly transactions, and project the current month."""
    return products.fit_trend_lines(*_read_inputs(spark, input_dir), as_of, months)


def product_year_to_date(
    spark: SparkSession, input_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Calculate year-to-date inflows and outflows for each product."""
    year_to_date = Period(datetime(as_of.year, 1, 1), as_of)
    return products.compute_cash_flows(
        *_read_inputs(spark, input_dir, year_to_date), year_to_date
    )


def account_opening_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count accounts by product and opening month, by product, by month and for the whole bank."""
    return products.count_account_openings(Books(spark, input_dir).read("accounts"))


def opening_cohort_retention(
    spark: SparkSession, input_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count active and retained accounts over time for each product and opening-month cohort."""
    books = Books(spark, input_dir)
    return cohorts.retention(books.read("accounts"), read_log_summary(books), as_of)


def _read_inputs(
    spark: SparkSession, input_dir: str, period: Period = Period()
) -> list[DataFrame]:
    """Read the inputs for a report over ``period``; the default suits any range of full months."""
    books = Books(spark, input_dir)
    return [
        books.read("products"),
        books.read("accounts"),
        read_log_summary(books, period),
    ]
