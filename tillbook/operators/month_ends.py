"""Compute, carry forward and restate monthly totals and balances per account.

Every metric is additive over transactions, so a change to closed months is aggregated separately,
as if it were the whole log, and applied as a delta. All windows run over one account's months.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    expr,
    lead,
    lit,
    posexplode,
    sequence,
    when,
)

from tillbook.functions.codes import (
    CASH_DEPOSIT,
    CASH_WITHDRAWAL,
    CHEQUE_DEPOSIT,
    is_type,
)
from tillbook.functions.money import or_zero, sum_or_zero, to_wide_money
from tillbook.functions.periods import Period, filter_by_period, month_of
from tillbook.operators.changes import differs
from tillbook.operators.summary import with_weights

MONTH_END_KEY = ["account_id", "month_start"]

_FLOW_TXN_TYPES = {
    "cash_in": CASH_DEPOSIT,
    "cash_out": CASH_WITHDRAWAL,
    "cheques_in": CHEQUE_DEPOSIT,
}
_ACTIVITY_COLUMNS = ("txn_count", *_FLOW_TXN_TYPES)
METRIC_COLUMNS = (
    *_ACTIVITY_COLUMNS,
    "opening_balance",
    "closing_balance",
    "txns_to_date",
)


def close_months(
    txns: DataFrame, last_month: date, previous_close: DataFrame | None = None
) -> DataFrame:
    """Return a row per account and month, active or not, from its first through ``last_month``.

    ``txns`` may be summary rows. Undated rows and rows after ``last_month`` are ignored. If given,
    ``previous_close`` is the closed month to carry forward, and all ``txns`` must come after it.
    """
    flow_sums = (
        sum_or_zero(when(is_type(code), col("amount")))
        for code in _FLOW_TXN_TYPES.values()
    )
    net = to_wide_money(col("cash_in") + col("cheques_in") - col("cash_out"))
    monthly_activity = (
        filter_by_period(with_weights(txns), Period(end=Period.month(last_month).end))
        .dropna(subset="account_id")
        .groupBy("account_id", month_of("txn_ts"))
        .agg(F.sum("txns"), *flow_sums)
        .toDF(*MONTH_END_KEY, *_ACTIVITY_COLUMNS)
        .withColumns({"net": net, "txns": col("txn_count"), "is_new": lit(True)})
    )
    if previous_close is not None:
        carried_forward = previous_close.select(
            *MONTH_END_KEY, "closing_balance", "txns_to_date", lit(False)
        )
        monthly_activity = monthly_activity.unionByName(
            carried_forward.toDF(*MONTH_END_KEY, "net", "txns", "is_new"), True
        )

    account_window = Window.partitionBy("account_id").orderBy("month_start")
    fill_through = coalesce(
        add_months(lead("month_start").over(account_window), -1), lit(last_month)
    )
    balance_intervals = monthly_activity.withColumns(
        {
            "closing_balance": to_wide_money(F.sum("net").over(account_window)),
            "txns_to_date": F.sum("txns").over(account_window),
            "months": sequence("month_start", fill_through, expr("INTERVAL 1 MONTH")),
        }
    )
    filled_months = balance_intervals.select(
        "*", posexplode("months").alias("idle_for", "month")
    )
    return filled_months.filter(col("is_new") | (col("idle_for") > 0)).select(
        "account_id",
        col("month").alias("month_start"),
        *(_zero_if_idle(name).alias(name) for name in _ACTIVITY_COLUMNS),
        to_wide_money(col("closing_balance") - _zero_if_idle("net")).alias(
            "opening_balance"
        ),
        *("closing_balance", "txns_to_date"),
    )


def compute_restatements(closed_months: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the ``old_`` and ``new_`` metrics of each row that changes when ``deltas`` are added.

    Old values are null when a backdated entry precedes the account's first month. New values are
    null when the account has no remaining transactions up to that month.
    """
    old_values = {f"old_{name}": col(f"closed.{name}") for name in METRIC_COLUMNS}
    adjusted = {
        f"new_{name}": or_zero(f"closed.{name}") + col(f"shifts.{name}")
        for name in METRIC_COLUMNS
    }
    new_values = {
        name: when(adjusted["new_txns_to_date"] > 0, value)
        for name, value in adjusted.items()
    }
    joined = deltas.alias("shifts").join(
        closed_months.alias("closed"), MONTH_END_KEY, "left"
    )
    restatements = joined.select(
        *MONTH_END_KEY,
        *(value.alias(name) for name, value in (old_values | new_values).items()),
    )
    return restatements.filter(differs(*METRIC_COLUMNS))


def apply_restatements(closed_months: DataFrame, restatements: DataFrame) -> DataFrame:
    """Merge the output of ``compute_restatements`` into the closed months."""
    upserts = restatements.dropna(subset="new_txns_to_date").select(
        *MONTH_END_KEY, *(f"new_{name}" for name in METRIC_COLUMNS)
    )
    return (
        closed_months.join(restatements, MONTH_END_KEY, "left_anti")
        .select(*MONTH_END_KEY, *METRIC_COLUMNS)
        .union(upserts)
    )


def report(
    closed_months: DataFrame,
    restatements: DataFrame,
    accounts: DataFrame,
    last_month: date,
) -> DataFrame:
    """Return month ends for known accounts, with ``restated_by`` for those before ``last_month``."""
    balance_delta = sum_or_zero(
        or_zero("new_closing_balance") - or_zero("old_closing_balance")
    )
    return (
        closed_months.join(accounts, "account_id", "left_semi")
        .join(
            restatements.groupBy(*MONTH_END_KEY).agg(balance_delta.alias("moved")),
            MONTH_END_KEY,
            "left",
        )
        .withColumn(
            "restated_by", when(col("month_start") < last_month, or_zero("moved"))
        )
        .select(*MONTH_END_KEY, *METRIC_COLUMNS, "restated_by")
        .drop("txns_to_date")
    )


def _zero_if_idle(name: str) -> Column:
    return or_zero(when(col("idle_for") == 0, col(name)))
