"""Customer reports. There is no customer table, so customers are keyed by exact holder name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from tillbook.functions.codes import CASH_DEPOSIT, CASH_WITHDRAWAL, TXN_TYPES, is_type
from tillbook.functions.money import or_zero, total, sum_or_zero
from tillbook.functions.periods import Period, day_of, filter_by_period
from tillbook.operators.views import with_holder
from tillbook.skew import lookup


def accounts_without_txn(
    accounts: DataFrame, log: DataFrame, txn_type: str, period: Period
) -> DataFrame:
    """Return accounts with no transactions of ``txn_type`` in ``period``."""
    active_ids = (
        filter_by_period(log, period)
        .filter(is_type(txn_type))
        .select("account_id")
        .distinct()
    )
    return accounts.join(active_ids, "account_id", "left_anti")


def other_types_used(accounts: DataFrame, log: DataFrame, period: Period) -> DataFrame:
    """Return transaction types used in ``period`` per holder and address, except cash deposits."""
    account_txn_types = (
        filter_by_period(log, period)
        .filter(~is_type(CASH_DEPOSIT))
        .select("account_id", "txn_type")
    )
    joined = account_txn_types.distinct().join(accounts, "account_id")
    return joined.select("holder_name", "address", "txn_type").distinct()


def txn_counts(accounts: DataFrame, log: DataFrame, period: Period) -> DataFrame:
    """Count each holder's transactions in ``period`` across all their accounts."""
    per_account = with_holder(
        filter_by_period(log, period).groupBy("account_id").count(), accounts
    )
    return per_account.groupBy("holder_name").agg(F.sum("count").alias("txn_count"))


def repeated_withdrawals(
    accounts: DataFrame, log: DataFrame, period: Period
) -> DataFrame:
    """Return each account's days with more than one cash withdrawal."""
    daily_totals = (
        filter_by_period(log, period)
        .filter(is_type(CASH_WITHDRAWAL))
        .groupBy("account_id", day_of("txn_ts").alias("txn_date"))
        .agg(
            count("*").alias("withdrawal_count"), total("amount").alias("total_amount")
        )
        .filter(col("withdrawal_count") > 1)
    )
    return with_holder(daily_totals, accounts).select(
        "account_id", "txn_date", "holder_name", "withdrawal_count", "total_amount"
    )


def users_of_all_types(
    accounts: DataFrame, log: DataFrame, period: Period
) -> DataFrame:
    """Return accounts that used all three transaction types in a period, or all observed in it."""
    txns = filter_by_period(log, period)
    distinct_type_count = txns.agg(count_distinct("txn_type")).scalar()
    flagged = (
        txns.groupBy("account_id", "txn_type")
        .agg(F.sum("amount").alias("amount"))
        .groupBy("account_id")
        .agg(
            total("amount").alias("total_amount"),
            count("txn_type").alias("types"),
            count_if(is_type(*TXN_TYPES)).alias("valid_types"),
        )
        .select(
            "account_id",
            "total_amount",
            (col("types") == distinct_type_count).alias("all_seen_types"),
            (col("valid_types") == len(TXN_TYPES)).alias("all_three_types"),
        )
        .filter(col("all_seen_types") | col("all_three_types"))
    )
    return with_holder(flagged, accounts)


def customers_with_all_products(accounts: DataFrame, products: DataFrame) -> DataFrame:
    """Return customers who hold an account for every product."""
    product_keys = products.select("product_id", lit(True).alias("offered"))
    return (
        accounts.filter(isnotnull("holder_name"))
        .groupBy("holder_name", "product_id")
        .count()
        .transform(lookup, product_keys, "product_id", "left", row_id="holder_name")
        .groupBy("holder_name")
        .agg(F.sum("count").alias("account_count"), count("offered").alias("held"))
        .filter(col("held") == products.agg(count("*")).scalar())
        .drop("held")
    )


def overview(accounts: DataFrame, log: DataFrame) -> DataFrame:
    """Summarise each customer's accounts, products, balance, activity and most-used branch."""
    customer_accounts = accounts.filter(isnotnull("holder_name"))
    holdings = customer_accounts.groupBy("holder_name").agg(
        count("*").alias("account_count"),
        count_distinct("product_id").alias("product_count"),
        sum_or_zero("cleared_balance").alias("total_cleared"),
    )
    per_account = log.groupBy("account_id", "branch_id").agg(
        count("*").alias("txns"), F.max("txn_ts").alias("last_txn_at")
    )
    activity_aggs = (
        F.sum("txns").alias("txns"),
        F.max("last_txn_at").alias("last_txn_at"),
    )
    branch_sort_key = when(isnotnull("branch_id"), struct(-col("txns"), "branch_id"))
    activity = (
        with_holder(per_account, customer_accounts)
        .groupBy("holder_name", "branch_id")
        .agg(*activity_aggs)
        .groupBy("holder_name")
        .agg(
            *activity_aggs, min_by("branch_id", branch_sort_key).alias("main_branch_id")
        )
    )
    return holdings.join(activity, "holder_name", "left").select(
        *holdings.columns,
        or_zero("txns").alias("txn_count"),
        "last_txn_at",
        "main_branch_id"
    )
