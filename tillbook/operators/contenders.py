"""Prune a hot account's entries to those that can affect its balance.

Only withdrawals depend on the balance. Cheques are always accepted, so those beyond the monthly
free allowance can be pre-aggregated. Cash deposits have a low monthly limit, so only the first few
matter. A withdrawal is a candidate for one of the daily slots only if those slots are not certain
to be filled by earlier withdrawals requiring the same balance or less. The number of withdrawals
retained per day is roughly logarithmic in that day's withdrawal count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lag, lead, lit, when

from tillbook.functions.codes import (
    CASH_DEPOSIT,
    CASH_WITHDRAWAL,
    CHEQUE_DEPOSIT,
    is_type,
)
from tillbook.functions.money import or_zero, to_wide_money
from tillbook.policy import Policy
from tillbook.skew.slices import SLICE_COLUMN

# Each daily slot costs one window function. If the policy allows more, withdrawals are not pruned.
_MAX_SLOTS = 8


def condense(
    rows: DataFrame, order: Sequence[str], policy: Policy, is_entry: Column
) -> DataFrame:
    """Prune each slice to its candidate rows and its last row.

    ``carried`` holds the net amount of the cheques pre-aggregated since the previous retained row.
    Non-entry rows are always retained. They may add funds or free a slot, so they act as
    boundaries: an entry is never pruned based on an entry across such a boundary.
    """
    slice_window = Window.partitionBy("account_id", SLICE_COLUMN).orderBy(*order)
    month_window, day_window = (
        Window.partitionBy("account_id", SLICE_COLUMN, "_spell", period).orderBy(*order)
        for period in ("month", "day")
    )
    is_cheque, is_deposit, is_withdrawal = (
        is_entry & isnull("defect") & is_type(code)
        for code in (CHEQUE_DEPOSIT, CASH_DEPOSIT, CASH_WITHDRAWAL)
    )
    amount, is_credit, cheque_total, required_balance = map(
        col, ("amount", "_credit", "_paid_in", "_need")
    )
    can_aggregate = is_cheque & (
        count_if(is_cheque).over(month_window) > policy.free_txns_per_month
    )
    is_candidate_deposit = is_deposit & (
        count_if(is_deposit).over(month_window) <= policy.deposits_per_month
    )
    flagged = (
        rows.withColumn("_spell", count_if(~is_entry).over(slice_window))
        .withColumn("_last", lead(SLICE_COLUMN).over(slice_window).isNull())
        .withColumns(
            {
                "_summed": can_aggregate & ~col("_last"),
                "_credit": is_cheque | is_candidate_deposit,
            }
        )
        .withColumn(
            "_paid_in",
            _running_sum_if(col("_summed"), amount - policy.activity_fee, slice_window),
        )
        .withColumn(
            "_need",
            when(
                is_withdrawal, amount - _running_sum_if(is_credit, amount, slice_window)
            ),
        )
    )
    # Each pass marks candidates by nulling ``_need`` where it is below all earlier non-null values.
    for _ in range(min(policy.withdrawals_per_day, _MAX_SLOTS)):
        preceding_min = F.min(required_balance).over(
            day_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = flagged.withColumn(
            "_need", when(required_balance >= preceding_min, required_balance)
        )
    is_candidate_withdrawal = is_withdrawal & (
        required_balance.isNull() | lit(policy.withdrawals_per_day > _MAX_SLOTS)
    )

    retained = flagged.filter(
        ~is_entry
        | col("_last")
        | is_candidate_withdrawal
        | (is_credit & ~col("_summed"))
    )
    carried_amount = cheque_total - or_zero(lag(cheque_total).over(slice_window))
    return retained.select(
        *rows.columns, to_wide_money(carried_amount).alias("carried")
    )


def _running_sum_if(condition: Column, amount: Column, window: WindowSpec) -> Column:
    return or_zero(F.sum(when(condition, amount)).over(window))
