"""Product reports. Each transaction is attributed to its account's product.

``log`` may be the transaction log or a summary with the same totals over the reporting period.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    grouping,
    lag,
    lit,
    month,
    when,
    year,
)

from tillbook.functions.codes import CASH_WITHDRAWAL, is_type
from tillbook.functions.money import or_zero, signed_amount
from tillbook.functions.periods import Period, filter_by_period, month_of, months_since
from tillbook.operators.summary import with_weights


def get_top_product_by_accounts(products: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the product with the most accounts, breaking ties by the smallest id."""
    return (
        accounts.groupBy("product_id")
        .agg(count("*").alias("account_count"))
        .join(products, "product_id", "left_semi")
        .orderBy(desc("account_count"), "product_id")
        .limit(1)
    )


def count_monthly_txns(
    log: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Count ``txns`` per product and active ``month``, pre-aggregating the log before the join."""
    return (
        filter_by_period(with_weights(log), period)
        .groupBy("account_id", month_of("txn_ts").alias("month"))
        .agg(F.sum("txns").alias("txns"))
        .join(accounts, "account_id")
        .groupBy("product_id", "month")
        .agg(F.sum("txns").alias("txns"))
    )


def get_most_active_product(
    products: DataFrame, accounts: DataFrame, log: DataFrame, period: Period
) -> DataFrame:
    """Return the product with the highest truncated mean transaction count per active month."""
    return (
        count_monthly_txns(log, accounts, period)
        .groupBy("product_id")
        .agg(expr("sum(txns) div count(*)").alias("avg_monthly_txns"))
        .join(products, "product_id")
        .select("product_id", "product_name", "avg_monthly_txns")
        .orderBy(desc("avg_monthly_txns"), "product_id")
        .limit(1)
    )


def flag_rising_products(
    products: DataFrame, accounts: DataFrame, log: DataFrame, as_of: date
) -> DataFrame:
    """Flag products whose transaction count strictly increased over the last three complete months.

    ``months_up`` is the all-time number of active months that exceeded the previous active month.
    """
    count_columns = ("first_count", "second_count", "third_count")
    previous_count = lag("txns", default=0).over(
        Window.partitionBy("product_id").orderBy("month")
    )
    months_ago = months_since("month", as_of)
    metrics = (
        count_monthly_txns(log, accounts, Period())
        .withColumn("went_up", col("txns") > previous_count)
        .groupBy("product_id")
        .agg(
            *(
                _sum_txns_where(months_ago == offset).alias(name)
                for offset, name in zip((3, 2, 1), count_columns)
            ),
            count_if("went_up").alias("months_up"),
        )
    )
    first, second, third = map(or_zero, count_columns)
    return products.join(metrics, "product_id", "left").select(
        "product_id",
        "product_name",
        *(or_zero(name).alias(name) for name in count_columns),
        ((first < second) & (second < third)).alias("rising"),
        or_zero("months_up").alias("months_up"),
    )


def fit_trend_lines(
    products: DataFrame,
    accounts: DataFrame,
    log: DataFrame,
    as_of: date,
    num_months: int,
) -> DataFrame:
    """Fit a least-squares line to each product's counts in the last ``num_months`` complete months.

    Months are numbered from 1. A month with no transactions has a count of 0 and contributes
    nothing to either sum, so missing months do not need to be filled in.
    """
    if num_months < 2:
        raise ValueError("A line needs at least two months.")
    mean_x = (num_months + 1) / 2
    sum_sq_dev_x = num_months * (num_months**2 - 1) / 12
    x = num_months + 1 - months_since("month", as_of)
    monthly_counts = count_monthly_txns(
        log, accounts, Period.complete_months(as_of, num_months)
    )
    slope = (col("weighted") - mean_x * col("txn_count")) / sum_sq_dev_x
    intercept = col("txn_count") / num_months - slope * mean_x
    return (
        products.join(monthly_counts, "product_id", "left")
        .groupBy("product_id")
        .agg(
            or_zero(F.sum("txns")).alias("txn_count"),
            or_zero(F.sum(x * col("txns"))).alias("weighted"),
        )
        .select(
            "product_id",
            "txn_count",
            slope.alias("slope"),
            intercept.alias("intercept"),
            (intercept + slope * (num_months + 1)).alias("next_month_estimate"),
        )
    )


def compute_cash_flows(
    products: DataFrame, accounts: DataFrame, log: DataFrame, period: Period
) -> DataFrame:
    """Compute every product's transaction count, inflow, outflow and net inflow for a period."""
    per_account = (
        filter_by_period(with_weights(log), period)
        .groupBy("account_id")
        .agg(
            F.sum("txns").alias("txns"),
            F.sum(when(is_type(CASH_WITHDRAWAL), col("amount"))).alias("withdrawn"),
            F.sum(signed_amount()).alias("net"),
        )
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("txns", "withdrawn", "net"))
    per_product = (
        per_account.join(accounts, "account_id").groupBy("product_id").agg(*sum_exprs)
    )
    return products.join(per_product, "product_id", "left").select(
        "product_id",
        "product_name",
        or_zero("txns").alias("txn_count"),
        (or_zero("net") + or_zero("withdrawn")).alias("paid_in"),
        or_zero("withdrawn").alias("paid_out"),
        or_zero("net").alias("net_inflow"),
    )


def count_account_openings(accounts: DataFrame) -> DataFrame:
    """Count accounts at each ``grain``: product and opening month, product, month and bank-wide."""
    product_keys = ["product_id"]
    month_keys = ["opened_year", "opened_month"]
    base_counts = accounts.groupBy(
        "product_id",
        year("opened_at").alias("opened_year"),
        month("opened_at").alias("opened_month"),
    ).count()
    account_count = or_zero(F.sum("count")).alias("account_count")
    grain = (
        when(grouping("product_id") == 1, "month")
        .when(grouping("opened_year") == 1, "product")
        .otherwise("product_month")
    )
    subtotals = base_counts.groupingSets(
        [product_keys + month_keys, product_keys, month_keys],
        *product_keys,
        *month_keys,
    ).agg(grain.alias("grain"), account_count)
    # Unlike a grouping set, a global aggregate returns a row even when there are no accounts.
    grand_total = base_counts.agg(lit("bank").alias("grain"), account_count)
    return (
        subtotals.unionByName(grand_total, allowMissingColumns=True)
        .select("grain", *product_keys, *month_keys, "account_count")
        .orderBy("grain", *product_keys, *month_keys)
    )


def _sum_txns_where(condition: Column) -> Column:
    return F.sum(when(condition, col("txns")))
