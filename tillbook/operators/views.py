"""The five standard reporting views. Per-account views also accept a summary in place of the log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from tillbook.functions.money import signed_amount, total
from tillbook.functions.periods import Period, filter_by_period
from tillbook.operators.summary import with_weights


def select_holder_details(accounts: DataFrame) -> DataFrame:
    """Return each account's holder name and address, excluding balances."""
    return accounts.select("account_id", "holder_name", "address")


def aggregate_activity(log: DataFrame) -> DataFrame:
    """Return transaction count, latest timestamp and net amount per account. Supports streaming."""
    return (
        with_weights(log)
        .groupBy("account_id")
        .agg(
            F.sum("txns").alias("txn_count"),
            F.max("txn_ts").alias("last_txn_at"),
            total(signed_amount()).alias("net_amount"),
        )
    )


def with_holder(account_metrics: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join ``holder_name`` onto per-account metrics, dropping unknown accounts."""
    return accounts.select("account_id", "holder_name").join(
        account_metrics, "account_id"
    )


def get_account_activity(accounts: DataFrame, log: DataFrame) -> DataFrame:
    """Return the latest timestamp and transaction count for each account with transactions."""
    activity = with_holder(aggregate_activity(log), accounts)
    return activity.select("account_id", "holder_name", "last_txn_at", "txn_count")


def sum_uncleared_by_branch_and_product(accounts: DataFrame) -> DataFrame:
    """Sum balances by branch and product, including cheques in transit."""
    return (
        accounts.groupBy("branch_id", "product_id")
        .agg(total("uncleared_balance").alias("total_uncleared_balance"))
        .orderBy("branch_id", "product_id")
    )


def count_accounts_by_holder(accounts: DataFrame) -> DataFrame:
    """Count accounts by exact holder name. Holders who share a name are grouped together."""
    return accounts.groupBy("holder_name").agg(count("*").alias("account_count"))


def sum_amounts_by_type(log: DataFrame, period: Period, within: str) -> DataFrame:
    """Sum a period's unsigned amounts by transaction type within each account or branch."""
    # In a summary, corrections may have reversed all of a group's rows, or all of its amounts.
    total_amount = when(F.sum("amounts") > 0, total("amount")).alias("total_amount")
    groups = filter_by_period(with_weights(log), period).groupBy("txn_type", within)
    return (
        groups.agg(total_amount, F.sum("txns").alias("txns"))
        .filter("txns > 0")
        .drop("txns")
    )
