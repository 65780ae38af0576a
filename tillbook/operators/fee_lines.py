"""Fee journal lines: a signed ``amount`` per account, day and kind, negative for refunds.

The journal is append-only. Appending the difference between fees due and fees already journalled
corrects any earlier charges or refunds, so the result does not depend on job order.
"""

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from tillbook.functions.codes import CASH_WITHDRAWAL, is_type
from tillbook.functions.fees import (
    FEE_COLUMNS,
    activity_fee,
    total_fees,
    withdrawal_fee,
)
from tillbook.functions.money import or_zero, total, sum_or_zero, to_wide_money
from tillbook.functions.periods import day_of, local_day, month_of
from tillbook.operators.posting import BALANCE_COLUMNS, adjust_balances
from tillbook.policy import DEFAULT_POLICY, Policy

# Maps each fee column to its line ``kind``.
FEE_KINDS = dict(zip(FEE_COLUMNS, ("ACTIVITY", "WITHDRAWAL")))
LINE_KEY = ("account_id", "fee_date", "kind")
ACCOUNT_MONTH = ["account_id", "month_start"]


def lines_from_decisions(decisions: DataFrame) -> DataFrame:
    """Convert the fee columns present in ``decisions`` to net fee lines, dated by ``txn_ts``."""
    return net_lines(_unpivot_fees(decisions.withColumn("fee_date", day_of("txn_ts"))))


def lines_due(txns: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute the fee lines due for ``txns``, which must be complete for each account and month.

    Transactions are pre-aggregated by day, so each window partition has at most 31 rows.
    """
    withdrawal_amount = when(is_type(CASH_WITHDRAWAL), col("amount"))
    daily_totals = (
        txns.dropna(subset=["account_id", "txn_ts"])
        .groupBy("account_id", day_of("txn_ts").alias("fee_date"))
        .agg(
            count("*").alias("txns"),
            or_zero(F.sum(withdrawal_amount)).alias("withdrawn"),
        )
    )
    month_window = Window.partitionBy("account_id", month_of("fee_date")).orderBy(
        "fee_date"
    )
    closing_count = col("so_far")
    opening_count = col("so_far") - col("txns")
    fees = {
        "activity_fee": activity_fee(closing_count, policy)
        - activity_fee(opening_count, policy),
        "withdrawal_fee": withdrawal_fee(col("withdrawn"), policy),
    }
    return _unpivot_fees(
        daily_totals.withColumn("so_far", F.sum("txns").over(month_window)).withColumns(
            fees
        )
    )


def net_lines(*tables: DataFrame) -> DataFrame:
    """Sum fee lines by account, day and kind, dropping groups that net to zero."""
    lines = reduce(
        DataFrame.union, (table.select(*LINE_KEY, "amount") for table in tables)
    )
    return (
        lines.groupBy(*LINE_KEY)
        .agg(total("amount").alias("amount"))
        .filter("amount != 0")
    )


def outstanding_lines(due: DataFrame, journalled: DataFrame) -> DataFrame:
    """Return the adjustment lines that reconcile the journal with the fees due."""
    return net_lines(due, journalled.withColumn("amount", -col("amount")))


def account_months(rows: DataFrame) -> DataFrame:
    """Return the distinct (account, month) pairs whose fees the transactions affect."""
    return (
        rows.select("account_id", month_of("txn_ts").alias("month_start"))
        .dropna()
        .distinct()
    )


def of_months(lines: DataFrame, month_starts: Collection[date]) -> DataFrame:
    """Filter fee lines to the given months, skipping files that contain only earlier lines."""
    recent_lines = lines.filter(
        col("fee_date") >= local_day(min(month_starts, default=date.max))
    )
    return recent_lines.filter(month_of("fee_date").isin(*map(local_day, month_starts)))


def filter_by_account_months(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter fee lines to the ``account_months`` pairs in ``keys``."""
    lines_with_month = lines.withColumn("month_start", month_of("fee_date"))
    return lines_with_month.join(keys, ACCOUNT_MONTH, "left_semi").drop("month_start")


def compute_debits(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return both fee totals and the updated balances for accounts with a charge or refund."""
    fee_aggs = (
        sum_or_zero(when(col("kind") == kind, col("amount"))).alias(fee)
        for fee, kind in FEE_KINDS.items()
    )
    account_fees = (
        lines.groupBy("account_id")
        .agg(*fee_aggs)
        .filter((col("activity_fee") != 0) | (col("withdrawal_fee") != 0))
        .join(accounts.select("account_id", *BALANCE_COLUMNS), "account_id")
    )
    return adjust_balances(
        account_fees.withColumn("change", -total_fees()), "change"
    ).drop("change")


def compare_fees(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two ``net_lines`` results into ``fee_before``, ``fee_after`` and their difference."""
    old = or_zero("before.amount")
    new = or_zero("after.amount")
    return (
        before.alias("before")
        .join(after.alias("after"), list(LINE_KEY), "full")
        .select(*LINE_KEY, old.alias("fee_before"), new.alias("fee_after"))
        .withColumn("adjustment", to_wide_money(col("fee_after") - col("fee_before")))
    )


def _unpivot_fees(rows: DataFrame) -> DataFrame:
    lines = (
        struct(lit(kind).alias("kind"), to_wide_money(col(fee)).alias("amount"))
        for fee, kind in FEE_KINDS.items()
        if fee in rows.columns
    )
    return rows.select("account_id", "fee_date", inline(array(*lines))).filter(
        "amount != 0"
    )
