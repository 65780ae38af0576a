"""Branch and region reports.

A transaction has two branches: its own ``branch_id``, where it took place, and the home branch
of its account.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    least,
    min_by,
    struct,
    when,
)

from tillbook.functions.codes import (
    CASH_DEPOSIT,
    CASH_WITHDRAWAL,
    CHEQUE_DEPOSIT,
    OPEN,
    TXN_TYPES,
    has_code,
    is_manager,
    is_type,
)
from tillbook.functions.money import (
    MONEY,
    divide_truncated,
    signed_amount,
    total,
    sum_or_zero,
)
from tillbook.functions.periods import Period, day_of, filter_by_period, month_of
from tillbook.functions.rules import is_high_value
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.skew import lookup
from tillbook.sources.schemas import TXN_COLUMNS


def branch_transactions(log: DataFrame, branch_id: str, period: Period) -> DataFrame:
    """Return the transactions made at a branch during a period."""
    return (
        filter_by_period(log, period)
        .filter(has_code("branch_id", branch_id))
        .select(*TXN_COLUMNS)
    )


def customer_base(accounts: DataFrame) -> DataFrame:
    """Count distinct holder names, accounts and open accounts per home branch."""
    return accounts.groupBy("branch_id").agg(
        count_distinct("holder_name").alias("customer_count"),
        count("*").alias("account_count"),
        count_if(col("status") == OPEN).alias("open_accounts"),
    )


def cash_deposits(log: DataFrame, period: Period) -> DataFrame:
    """Sum cash deposits per branch for a period."""
    deposits = filter_by_period(log, period).filter(is_type(CASH_DEPOSIT))
    return deposits.groupBy("branch_id").agg(
        total("amount").alias("total_cash_deposits")
    )


def high_withdrawal_branches(
    log: DataFrame, period: Period, threshold: Decimal
) -> DataFrame:
    """Return the branches whose total cash withdrawals exceed ``threshold``."""
    return (
        filter_by_period(log, period)
        .filter(is_type(CASH_WITHDRAWAL))
        .groupBy("branch_id")
        .agg(total("amount").alias("total_cash_withdrawals"))
        .filter(col("total_cash_withdrawals") > threshold)
    )


def average_by_type(txns: DataFrame) -> DataFrame:
    """Return the transaction count and mean amount per type, truncated to four decimal places."""
    average = divide_truncated(F.sum("amount"), count("amount")).cast(MONEY)
    return txns.groupBy("txn_type").agg(
        count("*").alias("txn_count"), average.alias("average_amount")
    )


def peak_days(
    log: DataFrame, period: Period, branch_id: str | None = None
) -> DataFrame:
    """Find each branch's peak days by transaction count and cash deposited. Ties go to the earliest."""
    branch_filter = (
        isnotnull("branch_id")
        if branch_id is None
        else has_code("branch_id", branch_id)
    )

    def get_peak_day(metric: str) -> Column:
        return min_by("day", when(isnotnull(metric), struct(-col(metric), "day")))

    return (
        filter_by_period(log, period)
        .filter(branch_filter)
        .groupBy("branch_id", day_of("txn_ts").alias("day"))
        .agg(
            count("*").alias("txns"),
            total(_amount_for_type(CASH_DEPOSIT)).alias("deposited"),
        )
        .groupBy("branch_id")
        .agg(
            get_peak_day("txns").alias("busiest_date"),
            F.max("txns").alias("txn_count"),
            get_peak_day("deposited").alias("top_deposit_date"),
            F.max("deposited").alias("total_cash_deposits"),
        )
    )


def busy_regions(
    log: DataFrame,
    accounts: DataFrame,
    branches: DataFrame,
    regions: DataFrame,
    period: Period,
    threshold: int,
) -> DataFrame:
    """Count transactions per home branch, for regions whose total count exceeds ``threshold``."""
    return (
        filter_by_period(log, period)
        .groupBy("account_id")
        .count()
        .join(accounts, "account_id")
        .groupBy("branch_id")
        .agg(F.sum("count").alias("txn_count"))
        .join(branches, "branch_id")
        .join(regions, "region_id")
        .select(
            "branch_id",
            "region_id",
            "region_name",
            "txn_count",
            F.sum("txn_count")
            .over(Window.partitionBy("region_id"))
            .alias("region_txn_count"),
            (col("txn_count") > threshold).alias("busy_branch"),
        )
        .filter(col("region_txn_count") > threshold)
    )


def non_home_branch_txns(
    log: DataFrame, accounts: DataFrame, branches: DataFrame
) -> DataFrame:
    """Return transactions made outside the account's home branch, with a ``same_region`` flag."""
    regions = branches.select("branch_id", "region_id").dropna()
    home_regions = regions.toDF("home_branch_id", "home_region_id")
    enriched = _with_home_branch(log, accounts, "inner", "holder_name")
    non_home_txns = enriched.filter(col("branch_id") != col("home_branch_id"))
    with_region = lookup(non_home_txns, regions, "branch_id", row_id="txn_id", like=log)
    same_region = (col("region_id") == col("home_region_id")).alias("same_region")
    return lookup(with_region, home_regions, "home_branch_id", row_id="txn_id").select(
        *TXN_COLUMNS, "home_branch_id", "holder_name", same_region
    )


def by_distance(away: DataFrame, same_region: bool) -> DataFrame:
    """Filter ``non_home_branch_txns`` output to rows inside or outside the account's home region."""
    return away.filter(col("same_region") == same_region).drop("same_region")


def daily_cash(txns: DataFrame) -> DataFrame:
    """Return ``txn_count`` and ``net_cash`` (cash deposits minus withdrawals) per branch and day."""
    cash = when(is_type(CASH_DEPOSIT, CASH_WITHDRAWAL), signed_amount())
    return txns.groupBy("branch_id", day_of("txn_ts").alias("txn_date")).agg(
        count("*").alias("txn_count"), sum_or_zero(cash).alias("net_cash")
    )


def daily_close(
    log: DataFrame,
    accounts: DataFrame,
    users: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each branch's daily totals and running cash position."""
    manager_flags = users.select("user_id", is_manager().alias("by_manager"))
    txns = log.dropna(subset=["branch_id", "txn_ts"])
    enriched = _with_home_branch(txns, accounts, "left")
    running_window = Window.partitionBy("branch_id").orderBy("txn_date")
    return (
        lookup(enriched, manager_flags, "user_id", "left", row_id="txn_id", like=txns)
        .groupBy("branch_id", day_of("txn_ts").alias("txn_date"))
        .agg(
            count("*").alias("txn_count"),
            sum_or_zero(_amount_for_type(CASH_DEPOSIT)).alias("cash_in"),
            sum_or_zero(_amount_for_type(CASH_WITHDRAWAL)).alias("cash_out"),
            sum_or_zero(_amount_for_type(CHEQUE_DEPOSIT)).alias("cheques_in"),
            count_if("by_manager").alias("manager_txns"),
            count_if(col("branch_id") != col("home_branch_id")).alias("visitor_txns"),
            count_if(is_high_value(policy)).alias("high_value_count"),
        )
        .withColumn(
            "cash_position",
            F.sum(col("cash_in") - col("cash_out")).over(running_window),
        )
    )


def settlement(log: DataFrame, accounts: DataFrame, branches: DataFrame) -> DataFrame:
    """Compute the monthly net settlement between each pair of branches.

    A branch that takes a deposit owes it to the account's home branch, which in turn owes a
    branch that pays out a withdrawal.
    """
    txn_branch = col("branch_id")
    home_branch = col("home_branch_id")
    txns = log.filter(is_type(*TXN_TYPES)).dropna(subset=["txn_ts", "amount"])
    a_owes_b = when(txn_branch < home_branch, signed_amount()).otherwise(
        -signed_amount()
    )
    netted = (
        _with_home_branch(txns, accounts, "inner")
        .filter(txn_branch != home_branch)
        .groupBy(
            month_of("txn_ts").alias("month_start"),
            least(txn_branch, home_branch).alias("branch_a"),
            greatest(txn_branch, home_branch).alias("branch_b"),
        )
        .agg(count("*").alias("txn_count"), total(a_owes_b).alias("a_owes_b"))
    )
    with_regions = netted
    for side in "ab":
        regions = branches.select("branch_id", "region_id").toDF(
            f"branch_{side}", f"region_{side}"
        )
        with_regions = with_regions.join(regions, f"branch_{side}")
    same_region = col("region_a") == col("region_b")
    return with_regions.select(*netted.columns, same_region.alias("same_region"))


def _with_home_branch(
    txns: DataFrame, accounts: DataFrame, how: str, *extra_cols: str
) -> DataFrame:
    home_branches = accounts.select(
        "account_id", col("branch_id").alias("home_branch_id"), *extra_cols
    )
    return lookup(txns, home_branches, "account_id", how, row_id="txn_id")


def _amount_for_type(txn_type: str) -> Column:
    return when(is_type(txn_type), col("amount"))
