"""Bulk-post transactions to the log and account balances without validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, lit, when

from tillbook.functions.money import (
    or_zero,
    signed_amount,
    to_stored_money,
    total,
    to_wide_money,
)
from tillbook.functions.rules import is_high_value
from tillbook.operators.changes import default_date, assign_sequential_ids
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.sources.schemas import TXN_FIELDS

ARRIVAL_ORDER = ("submitted_at", "entry_id")
BALANCE_COLUMNS = ("cleared_balance", "uncleared_balance")


def fill_missing_txn_ts(entries: DataFrame) -> DataFrame:
    """Default a missing ``txn_ts`` to ``submitted_at``."""
    return default_date(entries, "txn_ts", "submitted_at")


def number_entries(entries: DataFrame, last_id: int) -> DataFrame:
    """Convert entries to transaction rows with sequential ids after ``last_id``, in arrival order."""
    numbered = assign_sequential_ids(entries, last_id, "txn_id", ARRIVAL_ORDER)
    return numbered.select("entry_id", "txn_id", *TXN_FIELDS)


def route_by_value(
    entries: DataFrame, policy: Policy = DEFAULT_POLICY, keep_in_log: bool = False
) -> DataFrame:
    """Add each entry's ``destination`` table. With ``keep_in_log``, high-value entries go to both."""
    high_value_tables = (
        ["high_value_txns", "txn_log"] if keep_in_log else ["high_value_txns"]
    )
    destinations = when(is_high_value(policy), lit(high_value_tables)).otherwise(
        lit(["txn_log"])
    )
    return entries.withColumn("destination", explode(destinations))


def adjust_balances(accounts: DataFrame, delta_column: str) -> DataFrame:
    """Add ``delta_column`` to both balances, leaving the amount of cheques in transit unchanged."""
    return accounts.withColumns(
        {name: to_wide_money(col(name) + col(delta_column)) for name in BALANCE_COLUMNS}
    )


def apply_balance_changes(
    accounts: DataFrame, account_totals: DataFrame, delta: Column
) -> DataFrame:
    """Add a per-account ``delta`` to the account master's balances, preserving all other columns."""
    deltas = account_totals.select("account_id", delta.alias("change")).filter(
        col("change") != 0
    )
    updated_balances = {
        name: to_stored_money(col(name) + or_zero("change")) for name in BALANCE_COLUMNS
    }
    return (
        accounts.join(deltas, "account_id", "left")
        .withColumns(updated_balances)
        .drop("change")
    )


def aggregate_net_postings(entries: DataFrame) -> DataFrame:
    """Aggregate entries into an ``entry_count`` and signed ``net_amount`` per account."""
    return entries.groupBy("account_id").agg(
        count("*").alias("entry_count"), total(signed_amount()).alias("net_amount")
    )


def post_in_bulk(accounts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return every account's entry count, net amount and balances after posting the entries."""
    posted = accounts.join(
        aggregate_net_postings(entries), "account_id", "left"
    ).select(
        "account_id",
        or_zero("entry_count").alias("entry_count"),
        or_zero("net_amount").alias("net_amount"),
        *BALANCE_COLUMNS,
    )
    return adjust_balances(posted, "net_amount")
