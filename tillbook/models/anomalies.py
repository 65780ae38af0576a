"""Anomaly scoring of incoming entries against each account's history.

Each account's profile is built from the log: amounts per type, branches, times of the week and
transaction rate. Profiles are smoothed towards bank-wide priors, so that a new account is not
flagged merely for its short history. Each signal is scored on a negative log-likelihood scale,
0 for a typical entry, and the overall score is their sum.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    element_at,
    get,
    greatest,
    hour,
    isnotnull,
    lit,
    log1p,
    rint,
    struct,
    try_divide,
    when,
)

from tillbook.functions.codes import TXN_TYPES, is_type
from tillbook.functions.money import or_zero
from tillbook.functions.periods import day_of
from tillbook.skew import lookup, number_rows
from tillbook.sources.scratch import materialise

SIGNALS = ("amount", "branch", "timing", "silence", "burst")

# Weight of the bank-wide prior, as a pseudo-count of the account's own transactions.
PRIOR_WEIGHT = 5.0
# Variance floor for log amounts, so that a standing order may vary a little.
MIN_VARIANCE = 0.05
# Prior probability of an entry at the home branch, at a given other branch in the same region,
# and at a given branch outside it.
HOME_CHANCE = 0.8
NEARBY_CHANCE = 0.01
DISTANT_CHANCE = 0.001
# Weekly time slots: weekday night, morning, afternoon and evening, then Saturday and Sunday.
SLOTS = 6
SPAN_PADDING_DAYS = 30


def build_account_profiles(log: DataFrame) -> DataFrame:
    """Aggregate per-account statistics for amounts, timing and transaction rate."""
    aggs = {f"slot_{slot}": count_if(_time_slot() == slot) for slot in range(SLOTS)}
    for code in TXN_TYPES:
        log_amount = when(is_type(code) & (col("amount") > 0), log1p("amount"))
        aggs[f"n_{code}"] = count(log_amount)
        aggs[f"sum_{code}"] = F.sum(log_amount)
        aggs[f"squares_{code}"] = F.sum(log_amount * log_amount)
    return log.groupBy("account_id").agg(
        struct(*(value.alias(name) for name, value in aggs.items())).alias("own"),
        count("branch_id").alias("placed_txns"),
        count("txn_ts").alias("dated_txns"),
        F.min(day_of("txn_ts")).alias("first_day"),
        F.max(day_of("txn_ts")).alias("last_day"),
    )


def score_entries(
    entries: DataFrame, log: DataFrame, accounts: DataFrame, branches: DataFrame
) -> DataFrame:
    """Score valid, complete entries per signal, adding a total ``score`` and a 1-based ``rank``."""
    entries = materialise(entries.withColumn("day", day_of("txn_ts")), "entries")
    profiles = materialise(build_account_profiles(log), "habits")
    stat_names = profiles.schema["own"].dataType.names
    bank_stats = profiles.agg(
        struct(*(F.sum(f"own.{name}").alias(name) for name in stat_names))
    ).scalar()

    regions = branches.select("branch_id", "region_id")
    home_branches = lookup(
        accounts, regions, "branch_id", "left", row_id="account_id"
    ).select(
        "account_id",
        col("branch_id").alias("home"),
        col("region_id").alias("home_region"),
    )
    visit_counts = log.groupBy("account_id", "branch_id").agg(
        count("*").alias("visits")
    )
    daily_counts = entries.groupBy("account_id", "day").agg(
        count("*").alias("same_day")
    )
    enriched = entries
    for table, join_keys in (
        (regions, ["branch_id"]),
        (home_branches.join(profiles, "account_id", "left"), ["account_id"]),
        (visit_counts, ["account_id", "branch_id"]),
        (daily_counts, ["account_id", "day"]),
    ):
        enriched = lookup(
            enriched, table, join_keys, "left", row_id="entry_id", like=entries
        )

    scores = (
        _amount_score(),
        _branch_score(),
        _timing_score(),
        _silence_score(),
        _burst_score(),
    )
    score_cols = [f"{signal}_surprise" for signal in SIGNALS]
    main_signal_index = array_position(array(*score_cols), greatest(*score_cols)).cast(
        "int"
    )
    scored = (
        enriched.withColumn("bank", bank_stats)
        .select(
            *("entry_id", "account_id", "txn_ts", "branch_id", "txn_type", "amount"),
            *(
                _round_score(or_zero(value)).alias(name)
                for name, value in zip(score_cols, scores)
            ),
        )
        .withColumn("score", _round_score(sum(map(col, score_cols))))
        .withColumn("main_signal", element_at(lit(list(SIGNALS)), main_signal_index))
    )
    with_sort_key = materialise(scored, "scores").withColumn("calm", -col("score"))
    return number_rows(with_sort_key, [], ["calm", "entry_id"], "rank").drop("calm")


def _amount_score() -> Column:
    """Return half the squared z-score of the log amount, or 0 if it is below the mean."""

    def get_type_stat(source: str, stat: str) -> Column:
        values = (
            when(is_type(code), col(f"{source}.{stat}_{code}")) for code in TXN_TYPES
        )
        return or_zero(coalesce(*values))

    def estimate_moment(stat: str) -> Column:
        prior = try_divide(get_type_stat("bank", stat), get_type_stat("bank", "n"))
        return _smoothed_mean(
            get_type_stat("own", stat), get_type_stat("own", "n"), prior
        )

    mean = estimate_moment("sum")
    variance = greatest(estimate_moment("squares") - mean * mean, lit(MIN_VARIANCE))
    return F.pow(greatest(log1p("amount") - mean, lit(0.0)), 2) / (2 * variance)


def _branch_score() -> Column:
    prior = (
        when(col("branch_id") == col("home"), HOME_CHANCE)
        .when(col("region_id") == col("home_region"), NEARBY_CHANCE)
        .otherwise(DISTANT_CHANCE)
    )
    probability = _smoothed_mean(or_zero("visits"), or_zero("placed_txns"), prior)
    return when(isnotnull("branch_id"), -F.log(probability))


def _timing_score() -> Column:
    def slot_counts(source: str) -> list[Column]:
        return [or_zero(f"{source}.slot_{slot}") for slot in range(SLOTS)]

    prior = (get(array(*slot_counts("bank")), _time_slot()) + 1) / (
        sum(slot_counts("bank")) + SLOTS
    )
    return -F.log(
        _smoothed_mean(
            get(array(*slot_counts("own")), _time_slot()), or_zero("dated_txns"), prior
        )
    )


def _silence_score() -> Column:
    """Score idle time beyond the padding, relative to the mean gap between transactions."""
    idle_days = greatest(date_diff("day", "last_day") - SPAN_PADDING_DAYS, lit(0))
    return log1p(idle_days * _daily_txn_rate())


def _burst_score() -> Column:
    """Score how far the day's entry count exceeds the account's daily rate plus one."""
    return F.log(greatest(col("same_day") / (1 + or_zero(_daily_txn_rate())), lit(1.0)))


def _daily_txn_rate() -> Column:
    return col("dated_txns") / (date_diff("last_day", "first_day") + SPAN_PADDING_DAYS)


def _round_score(value: Column) -> Column:
    """Round to four decimals, so that floating-point summation order doesn't affect ranks."""
    return rint(value * 10000) / 10000


def _smoothed_mean(
    account_sum: Column, account_count: Column, prior_mean: Column
) -> Column:
    return (account_sum + PRIOR_WEIGHT * prior_mean) / (account_count + PRIOR_WEIGHT)


def _time_slot() -> Column:
    weekday = F.weekday("txn_ts")
    return when(weekday >= 5, weekday - 1).otherwise((hour("txn_ts") / 6).cast("int"))
