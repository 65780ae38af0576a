"""Calculate penalty fees for logged transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillbook.functions.codes import CASH_DEPOSIT, CASH_WITHDRAWAL, is_type
from tillbook.functions.fees import activity_fee, excess, withdrawal_fee
from tillbook.functions.money import or_zero, round_to_cents, sum_or_zero, to_wide_money
from tillbook.functions.periods import day_of, month_of
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.skew import first_rows


def activity_fees(log: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute the transaction count and activity ``fee`` per account and month.

    ``bank_wide_fee`` instead applies the free allowance to the month's first transactions across
    the whole bank.
    """
    group_keys = ["account_id", "month_start"]
    txns = log.dropna(subset=["account_id", "txn_ts"]).withColumn(
        "month_start", month_of("txn_ts")
    )
    free_txns = first_rows(
        txns, ["month_start"], ["txn_ts", "txn_id"], policy.free_txns_per_month
    )
    free_counts = free_txns.groupBy(*group_keys).agg(count("*").alias("free"))
    chargeable_count = col("txn_count") - or_zero("free")
    return (
        txns.groupBy(*group_keys)
        .agg(count("*").alias("txn_count"))
        .join(free_counts, group_keys, "left")
        .select(
            *group_keys,
            "txn_count",
            activity_fee(col("txn_count"), policy).alias("fee"),
            to_wide_money(chargeable_count * policy.activity_fee).alias(
                "bank_wide_fee"
            ),
        )
    )


def monthly_counts(txns: DataFrame) -> DataFrame:
    """Count ``txns`` and cash ``deposits`` per account and calendar month."""
    return (
        txns.dropna(subset=["account_id", "txn_ts"])
        .groupBy("account_id", month_of("txn_ts").alias("month_start"))
        .agg(
            count("*").alias("txns"), count_if(is_type(CASH_DEPOSIT)).alias("deposits")
        )
    )


def check_monthly_limits(
    logged_counts: DataFrame, new_counts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check the combined ``monthly_counts`` of logged and new entries against monthly limits."""
    prior_count = or_zero("logged.txns")
    deposit_count = or_zero("logged.deposits") + col("new.deposits")
    added_fee = activity_fee(prior_count + col("new.txns"), policy) - activity_fee(
        prior_count, policy
    )
    logged_counts = logged_counts.filter(
        col("month_start") >= new_counts.agg(F.min("month_start")).scalar()
    )
    joined = new_counts.alias("new").join(
        logged_counts.alias("logged"), ["account_id", "month_start"], "left"
    )
    return joined.select(
        "account_id",
        "month_start",
        prior_count.alias("logged_count"),
        col("new.txns").alias("new_count"),
        deposit_count.alias("cash_deposits"),
        excess(deposit_count, policy.deposits_per_month).alias("excess_deposits"),
        to_wide_money(added_fee).alias("new_fee"),
    )


def withdrawal_totals(txns: DataFrame) -> DataFrame:
    """Compute the ``withdrawal_count`` and unrounded amount ``withdrawn`` per account and day."""
    return (
        txns.filter(is_type(CASH_WITHDRAWAL))
        .dropna(subset=["account_id", "txn_ts"])
        .groupBy("account_id", day_of("txn_ts").alias("txn_date"))
        .agg(
            count("*").alias("withdrawal_count"),
            sum_or_zero("amount").alias("withdrawn"),
        )
    )


def check_daily_limits(totals: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the ``over_count_limit`` flag, rounded total and fee to ``withdrawal_totals`` output."""
    return totals.withColumns(
        {
            "over_count_limit": col("withdrawal_count") > policy.withdrawals_per_day,
            "total_withdrawn": to_wide_money(round_to_cents("withdrawn")),
            "fee": withdrawal_fee(col("withdrawn"), policy),
        }
    )


def withdrawal_fees(log: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the fee for each account and day where cash withdrawals exceed the free allowance."""
    exceeds_allowance = col("total_withdrawn") > policy.free_cash_per_day
    daily_totals = check_daily_limits(withdrawal_totals(log), policy)
    return daily_totals.filter(exceeds_allowance).drop("over_count_limit", "withdrawn")
