"""Simple-interest loans repaid in equal monthly instalments.

Division truncates to four decimal places, so the instalments may not sum exactly to the total.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    sequence,
    when,
)

from tillbook.functions.money import divide_truncated, or_zero, total, to_wide_money
from tillbook.functions.periods import month_of
from tillbook.session import get_shuffle_partitions

MAX_TENURE_YEARS = 255


def with_terms(loans: DataFrame) -> DataFrame:
    """Add ``interest``, ``total_amount``, ``instalment_count`` and ``instalment``."""
    years = col("tenure_years").cast("bigint")
    total_interest_pct = years * col("rate_pct")
    return (
        loans.withColumn(
            "interest", divide_truncated(col("principal") * total_interest_pct, 100)
        )
        .withColumn("total_amount", to_wide_money(col("principal") + col("interest")))
        .withColumn("instalment_count", years * 12)
        .withColumn(
            "instalment", divide_truncated(col("total_amount"), col("instalment_count"))
        )
    )


def get_schedulable_loans(loans: DataFrame, today: date) -> DataFrame:
    """Return loans with a valid tenure and add their terms. Null start dates default to today."""
    return with_terms(
        loans.filter(col("tenure_years").between(1, MAX_TENURE_YEARS))
    ).withColumns(
        {
            "start_date": coalesce("start_date", lit(today)),
            "months": col("instalment_count").cast("int"),
        }
    )


def spread(loans: DataFrame) -> DataFrame:
    """Repartition loans while the shuffle is cheap, before exploding them roughly 100-fold."""
    return loans.repartition(get_shuffle_partitions(loans.sparkSession), "loan_id")


def build_repayment_schedule(loans: DataFrame, today: date) -> DataFrame:
    """Return one row per instalment, offset from the start date (31 Jan + 2 months is 31 Mar)."""
    month_no = explode(sequence(lit(1), "months"))
    return (
        spread(get_schedulable_loans(loans, today))
        .withColumn("month_no", month_no)
        .withColumn("due_date", add_months("start_date", "month_no"))
        .select("loan_id", "month_no", "due_date", "instalment")
    )


def compute_receivables(loans: DataFrame, today: date) -> DataFrame:
    """Compute the amount due each month across all loans, and the amount outstanding after it.

    Loans are pre-aggregated into cohorts by start month and tenure, so downstream row counts are
    bounded by the date range rather than the number of loans.
    """
    cohorts = (
        get_schedulable_loans(loans, today)
        .filter(isnotnull("instalment"))
        .groupBy(month_of("start_date").alias("start_month"), "months")
        .agg(count("*").alias("loans"), total("instalment").alias("instalments"))
    )
    maturing_loans = when(col("month_no") == col("months"), col("loans"))
    later_months_window = Window.orderBy(desc("due_month")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        cohorts.withColumn("month_no", explode(sequence(lit(1), "months")))
        .groupBy(add_months("start_month", "month_no").alias("due_month"))
        .agg(
            F.sum("loans").alias("instalment_count"),
            total("instalments").alias("amount_due"),
            or_zero(F.sum(maturing_loans)).alias("loans_ending"),
        )
        .withColumn(
            "remaining_after", or_zero(F.sum("amount_due").over(later_months_window))
        )
    )
