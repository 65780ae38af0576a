"""Approximate branch metrics. Tasks shuffle bounded-size sketches instead of raw rows."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from tillbook.functions.codes import TXN_TYPES, is_type
from tillbook.functions.money import MONEY
from tillbook.functions.periods import month_of
from tillbook.functions.rules import is_high_value
from tillbook.policy import DEFAULT_POLICY, Policy

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14

# A percentile's rank error is at most the group size divided by this value.
RANK_ACCURACY = 4000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Amounts below this have at most 15 digits and round-trip through a double without precision loss.
EXACT_AS_DOUBLE = Decimal(10**11)


def active_accounts(log: DataFrame) -> DataFrame:
    """Estimate distinct accounts per branch and month. A null month marks the all-months rollup."""
    monthly_sketches = (
        log.dropna(subset=["branch_id", "account_id", "txn_ts"])
        .groupBy("branch_id", month_of("txn_ts").alias("month"))
        .agg(
            count("*").alias("txns"),
            hll_sketch_agg("account_id", HLL_PRECISION).alias("sketch"),
        )
    )
    return (
        monthly_sketches.withColumn("month_start", explode(array("month", lit(None))))
        .groupBy("branch_id", "month_start")
        .agg(
            F.sum("txns").alias("txn_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("active_accounts"),
        )
    )


def amount_percentiles(log: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Estimate the median and upper amount percentiles per branch and type, with exact counts."""
    group_keys = ["branch_id", "txn_type"]
    txns = (
        log.filter(is_type(*TXN_TYPES))
        .dropna(subset=["branch_id", "amount"])
        .withColumn("size", col("amount").cast("double"))
    )
    group_stats = txns.groupBy(*group_keys).agg(
        count("*").alias("txn_count"),
        count_if(is_high_value(policy)).alias("high_value_count"),
        percentile_approx("size", list(PERCENTILES.values()), RANK_ACCURACY).alias(
            "sizes"
        ),
    )
    # The sketch stores doubles, so amounts that exceed double precision are recovered in a second
    # scan. Parquet statistics let that scan skip almost all of the data.
    exceeds_precision = (col("amount") >= EXACT_AS_DOUBLE) | (
        col("amount") <= -EXACT_AS_DOUBLE
    )
    exact_amounts = (
        txns.filter(exceeds_precision)
        .groupBy(*group_keys, "size")
        .agg(F.min("amount").alias("original"))
    )
    amount = coalesce("original", col("size").try_cast(MONEY))
    return (
        group_stats.select("*", posexplode("sizes").alias("index", "size"))
        .join(exact_amounts, [*group_keys, "size"], "left")
        .groupBy(*group_keys, "txn_count", "high_value_count")
        .agg(
            *(
                F.max(when(col("index") == index, amount)).alias(name)
                for index, name in enumerate(PERCENTILES)
            )
        )
    )


def busiest_accounts(log: DataFrame, share: float) -> DataFrame:
    """Find heavy hitters: accounts with at least ``share`` of a branch's transactions.

    The sketch is sized so that the count error is under a quarter of that share. Filtering the
    estimates at three quarters of it therefore guarantees that every heavy hitter is included and
    every account below half of ``share`` is excluded.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("The share must be between 0.0001 and 1.")
    top_k = round(2 / share) + 1
    max_items_tracked = round(20 / share)
    return (
        log.dropna(subset=["branch_id", "account_id"])
        .groupBy("branch_id")
        .agg(
            count("*").alias("branch_txn_count"),
            expr(f"approx_top_k(account_id, {top_k}, {max_items_tracked})").alias(
                "busiest"
            ),
        )
        .select("*", inline("busiest").alias("account_id", "estimated_count"))
        .filter(col("estimated_count") >= col("branch_txn_count") * (0.75 * share))
        .select("branch_id", "account_id", "branch_txn_count", "estimated_count")
    )
