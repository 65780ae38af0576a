"""Build monthly statements for all accounts in one batch.

Balances are derived from the log, starting at 0 before an account's first dated row. If
``opening_balances`` is provided for accounts with earlier rows, only the statement month is read.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    date_format,
    greatest,
    lead,
    least,
    lit,
    when,
)

from tillbook.functions.codes import counts_by_type
from tillbook.functions.money import (
    divide_truncated,
    or_zero,
    signed_amount,
    total,
    to_wide_money,
)
from tillbook.functions.periods import Period, day_of, filter_by_period
from tillbook.functions.rules import product_minimum
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.skew import running_totals
from tillbook.sources.scratch import materialise

LINE_ORDER = ("txn_ts", "txn_id")
LINE_COLUMNS = ("account_id", *LINE_ORDER, "txn_type", "cheque_no", "amount")
COUNT_COLUMNS = ("txn_count", "cash_deposits", "cash_withdrawals", "cheque_deposits")


def last_day(period: Period) -> date:
    """Return the last full day of a period."""
    return period.end.date() - timedelta(1)


def build_statement_summaries(
    accounts: DataFrame,
    log: DataFrame,
    month: Period,
    opening_balances: DataFrame | None = None,
) -> DataFrame:
    """Return every account's header, transaction counts by type, and opening and closing balances."""
    in_month = month.covers("txn_ts")
    metrics = (
        _get_balance_changes(log, month, opening_balances)
        .groupBy("account_id")
        .agg(
            count_if(in_month).alias("txn_count"),
            *counts_by_type(in_month),
            total(when(~in_month, col("change"))).alias("opening_balance"),
            total("change").alias("closing_balance"),
        )
    )
    period_end = lit(last_day(month))
    return accounts.join(metrics, "account_id", "left").select(
        "account_id",
        "holder_name",
        "branch_id",
        "product_id",
        "cleared_balance",
        date_format(period_end, "MMM").alias("period_name"),
        period_end.alias("period_end"),
        *(
            or_zero(name).alias(name)
            for name in (*COUNT_COLUMNS, "opening_balance", "closing_balance")
        ),
    )


def build_statement_lines(
    accounts: DataFrame,
    log: DataFrame,
    month: Period,
    opening_balances: DataFrame | None = None,
) -> DataFrame:
    """Return the month's transactions with per-account line numbers and running balances."""
    return _with_running_balance(
        accounts.select("account_id"), log, month, opening_balances
    ).select(
        "account_id",
        "line_no",
        "txn_id",
        "txn_ts",
        "txn_type",
        or_zero("cheque_no").alias("cheque_no"),
        "amount",
        "running_balance",
    )


def find_days_below_minimum(
    accounts: DataFrame,
    log: DataFrame,
    month: Period,
    opening_balances: DataFrame | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the days when a transaction left an account below its product minimum, even intraday."""
    account_minimums = accounts.select(
        "account_id", product_minimum(policy).alias("minimum")
    ).dropna()
    return (
        _with_running_balance(account_minimums, log, month, opening_balances)
        .filter(col("running_balance") < col("minimum"))
        .groupBy("account_id", day_of("txn_ts").alias("txn_date"))
        .agg(
            count("*").alias("lines_below"),
            F.min("running_balance").alias("lowest_balance"),
        )
    )


def compute_daily_balance_stats(
    accounts: DataFrame,
    log: DataFrame,
    month: Period,
    opening_balances: DataFrame | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute every account's average and lowest end-of-day balance, and days below the minimum.

    A balance is constant between active days, so it is weighted by its duration instead of being
    forward-filled. Before an account's first row, the balance is 0 and no minimum applies.
    """
    start_date = month.start.date()
    end_date = month.end.date()
    days_in_month = (end_date - start_date).days
    account_window = Window.partitionBy("account_id").orderBy("day")
    balance_intervals = (
        _get_balance_changes(log, month, opening_balances)
        .groupBy("account_id", greatest(day_of("txn_ts"), lit(start_date)).alias("day"))
        .agg(F.sum("change").alias("change"))
        .select(
            "account_id",
            F.sum("change").over(account_window).alias("balance"),
            date_diff(
                coalesce(lead("day").over(account_window), lit(end_date)), "day"
            ).alias("days"),
        )
    )
    balance, days = col("balance"), col("days")
    initial_zero_balance = when(or_zero(F.sum(days)) < days_in_month, 0)
    return (
        accounts.join(balance_intervals, "account_id", "left")
        .groupBy("account_id")
        .agg(
            divide_truncated(or_zero(F.sum(balance * days)), days_in_month).alias(
                "average_balance"
            ),
            to_wide_money(least(F.min(balance), initial_zero_balance)).alias(
                "lowest_balance"
            ),
            _sum_days_where(balance < product_minimum(policy)).alias(
                "days_below_minimum"
            ),
        )
    )


def number_statement_lines(txns: DataFrame, initial_values: DataFrame) -> DataFrame:
    """Return transactions for accounts in ``initial_values``, with its columns and ``line_no``.

    Value columns present in both inputs become running totals. Initial values are unioned in as an
    undated seed row per account, which sorts first, so transactions need one shuffle and no join.
    """
    is_line = col("is_line")
    seeded_txns = txns.withColumn("is_line", lit(1)).unionByName(
        initial_values.withColumn("is_line", lit(0)), allowMissingColumns=True
    )
    increments = {"line_no": is_line, "has_start": 1 - is_line}
    increments |= {
        name: or_zero(name) for name in initial_values.columns if name != "account_id"
    }
    cumulative = running_totals(
        materialise(seeded_txns, "lines"), ["account_id"], LINE_ORDER, increments
    )
    return cumulative.filter((is_line == 1) & (col("has_start") == 1))


def _get_balance_changes(
    log: DataFrame, month: Period, opening_balances: DataFrame | None
) -> DataFrame:
    """Return each balance ``change`` up to month end, with opening balances as undated rows."""
    if opening_balances is None:
        return filter_by_period(log, Period(end=month.end)).withColumn(
            "change", signed_amount()
        )
    txns = filter_by_period(log, month).withColumn("change", signed_amount())
    return txns.unionByName(
        opening_balances.toDF("account_id", "change"), allowMissingColumns=True
    )


def _with_running_balance(
    accounts: DataFrame,
    log: DataFrame,
    month: Period,
    opening_balances: DataFrame | None,
) -> DataFrame:
    """Return numbered statement lines with a ``running_balance`` seeded by the opening balance."""
    if opening_balances is None:
        prior_txns = filter_by_period(log, Period(end=month.start))
        opening_balances = prior_txns.groupBy("account_id").agg(total(signed_amount()))
    initial_values = accounts.join(
        opening_balances.toDF("account_id", "running_balance"), "account_id", "left"
    )
    txns = filter_by_period(log, month).select(
        *LINE_COLUMNS, to_wide_money(signed_amount()).alias("running_balance")
    )
    return number_statement_lines(txns, initial_values)


def _sum_days_where(condition: Column) -> Column:
    return or_zero(F.sum(when(condition, col("days")))).cast("int")
