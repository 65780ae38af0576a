"""Find the accounts with the highest and lowest cleared balances, ignoring null balances.

Second place is reported both by row (equal to first place when that is tied) and by distinct value.
None of these rankings shuffles all of a bank's or branch's accounts into a single partition.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, desc, inline, lit, struct, when

from tillbook.skew import first_rows, lookup
from tillbook.sources.scratch import materialise

_BALANCE_COLUMN = "cleared_balance"
_HOLDER_COLUMNS = ("account_id", "holder_name", "address", "branch_id")
_RANKING_METHODS = ("by_row", "by_value")


def find_balance_extremes(accounts: DataFrame, branches: DataFrame) -> DataFrame:
    """Return all accounts with the bank's highest or lowest balance."""
    flags = {
        name: col(_BALANCE_COLUMN) == accounts.agg(agg_func(_BALANCE_COLUMN)).scalar()
        for name, agg_func in (("is_highest", F.max), ("is_lowest", F.min))
    }
    holders = accounts.withColumns(flags).filter(col("is_highest") | col("is_lowest"))
    return _with_branch_name(holders, branches).select(
        *_HOLDER_COLUMNS, "branch_name", _BALANCE_COLUMN, *flags
    )


def find_second_balance_extremes(accounts: DataFrame, branches: DataFrame) -> DataFrame:
    """Return accounts with the second-highest (side ``high``) or second-lowest (``low``) balance."""
    agg_by_side = {"high": F.max, "low": F.min}
    extremes = {
        side: accounts.agg(agg_func(_BALANCE_COLUMN)).scalar()
        for side, agg_func in agg_by_side.items()
    }
    second_extremes = array(
        *(
            _second_extreme_balance(side, agg_func)
            for side, agg_func in agg_by_side.items()
        )
    )
    holders = (
        accounts.withColumn(
            "seconds", accounts.withColumns(extremes).agg(second_extremes).scalar()
        )
        .select("*", inline("seconds"))
        .withColumns(
            {
                method: (col(_BALANCE_COLUMN) == col(method)).eqNullSafe(True)
                for method in _RANKING_METHODS
            }
        )
        .filter(col("by_row") | col("by_value"))
    )
    return _with_branch_name(holders, branches).select(
        "side", *_HOLDER_COLUMNS, "branch_name", _BALANCE_COLUMN, *_RANKING_METHODS
    )


def find_branch_runners_up(accounts: DataFrame) -> DataFrame:
    """Return each branch's second-ranked accounts, flagging branches with the bank's top balance."""
    eligible_accounts = accounts.dropna(subset=["branch_id", _BALANCE_COLUMN])
    sort_order = [desc(_BALANCE_COLUMN), "account_id"]
    by_row = (
        first_rows(eligible_accounts, ["branch_id"], sort_order, 2)
        .groupBy("branch_id")
        .agg(
            F.max(_BALANCE_COLUMN).alias("largest"),
            _runner_up_value("account_id").alias("second_account"),
        )
    )
    distinct_balances = eligible_accounts.select(
        "branch_id", _BALANCE_COLUMN
    ).distinct()
    by_value = (
        first_rows(distinct_balances, ["branch_id"], [desc(_BALANCE_COLUMN)], 2)
        .groupBy("branch_id")
        .agg(_runner_up_value(_BALANCE_COLUMN).alias("second_value"))
    )
    # Materialise the per-branch rows so their size is known and the join avoids shuffling accounts.
    branch_stats = materialise(by_row.join(by_value, "branch_id"), "branch-leaders")
    return (
        lookup(eligible_accounts, branch_stats, "branch_id", row_id="account_id")
        .select(
            *_HOLDER_COLUMNS,
            _BALANCE_COLUMN,
            col(_BALANCE_COLUMN).eqNullSafe(col("second_value")).alias("by_value"),
            col("account_id").eqNullSafe(col("second_account")).alias("by_row"),
            (col("largest") == branch_stats.agg(F.max("largest")).scalar()).alias(
                "in_top_branch"
            ),
        )
        .filter(col("by_value") | col("by_row"))
    )


def _second_extreme_balance(side: str, agg_func: Callable[[Column], Column]) -> Column:
    """Build an aggregate for the second-ranked balance, given the first in the ``side`` column."""
    balance = col(_BALANCE_COLUMN)
    is_extreme = balance == col(side)
    by_value = agg_func(when(~is_extreme, balance))
    by_row = when(count_if(is_extreme) > 1, agg_func(balance)).otherwise(by_value)
    return struct(
        lit(side).alias("side"), by_row.alias("by_row"), by_value.alias("by_value")
    )


def _runner_up_value(column: str) -> Column:
    return F.max(when(col("position") == 2, col(column)))


def _with_branch_name(holders: DataFrame, branches: DataFrame) -> DataFrame:
    branch_names = branches.select("branch_id", "branch_name")
    return lookup(holders, branch_names, "branch_id", "left", row_id="account_id")
