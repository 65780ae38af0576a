"""Fees for exceeding the monthly transaction allowance or the daily cash withdrawal allowance."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit

from tillbook.functions.money import round_to_cents, to_wide_money
from tillbook.policy import Policy

FEE_COLUMNS = ("activity_fee", "withdrawal_fee")


def total_fees() -> Column:
    """Return the sum of a row's activity and withdrawal fees."""
    return to_wide_money(col("activity_fee") + col("withdrawal_fee"))


def excess(value: Column, allowance: Column | Decimal | int) -> Column:
    """Return how much ``value`` exceeds ``allowance`` by, or 0 if it does not."""
    return greatest(value - allowance, lit(0))


def activity_fee(txn_count: Column, policy: Policy) -> Column:
    """Compute the fee for an account's monthly transaction count."""
    return to_wide_money(
        excess(txn_count, policy.free_txns_per_month) * policy.activity_fee
    )


def withdrawal_fee(withdrawn: Column, policy: Policy) -> Column:
    """Compute the fee for an account's daily cash withdrawal total."""
    chargeable = excess(round_to_cents(withdrawn), policy.free_cash_per_day)
    return to_wide_money(round_to_cents(chargeable * policy.withdrawal_fee_rate))
