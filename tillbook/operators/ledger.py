"""Validate and post each account's entries in order, applying any fees.

Order matters because a rejected entry does not affect balances or count towards limits. Stateless
rules are evaluated as column expressions. Stateful rules run as one step of a fold over the
account's state: its status, balances, and daily and monthly usage.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    dayofmonth,
    explode,
    isnull,
    lit,
    when,
    year,
)

from tillbook.functions.codes import CASH_DEPOSIT, CASH_WITHDRAWAL, is_type
from tillbook.functions.fees import FEE_COLUMNS, total_fees
from tillbook.functions.money import (
    or_zero,
    signed_amount,
    total,
    sum_or_zero,
    to_wide_money,
)
from tillbook.functions.periods import filter_by_months, collect_distinct_months
from tillbook.functions.rules import (
    Rule,
    account_not_open_rule,
    entry_rules,
    first_violation,
    is_high_value,
)
from tillbook.operators import contenders, steps
from tillbook.operators.posting import BALANCE_COLUMNS, adjust_balances
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.skew import Fold, lookup
from tillbook.skew.fold import FoldShortcut
from tillbook.skew.joins import prefilter_by_keys
from tillbook.skew.sieve import apply_bloom_filter
from tillbook.skew.state import NUMBER, to_state_rows, state_value

TIME_ORDER = ("txn_ts", "entry_id")

USAGE_KEY = ("account_id", "period")
USAGE_METRICS = ("txns", "deposits", "withdrawals", "withdrawn")


def post_entries(
    entries: DataFrame,
    accounts: DataFrame,
    usage: DataFrame,
    order: Sequence[str] = TIME_ORDER,
    policy: Policy = DEFAULT_POLICY,
    extra_rules: Iterable[Rule] = (),
) -> DataFrame:
    """Return each entry with its rejection ``reason`` (null if accepted), fees and new balances.

    ``usage`` holds the limit usage so far; see ``compute_logged_usage``. ``extra_rules`` are
    evaluated after the built-in rules on the entry's own fields.
    """
    rules = [*entry_rules(policy), *extra_rules, account_not_open_rule()]
    account_snapshot = accounts.select("account_id", "status", *BALANCE_COLUMNS)
    validated = lookup(
        entries, account_snapshot, "account_id", "left", row_id="entry_id"
    )
    validated = validated.withColumn("defect", first_violation(rules))

    # Entries for accounts that are not open are always rejected, so they can skip the fold.
    zero_fees = (to_wide_money(lit(0)).alias(fee) for fee in FEE_COLUMNS)
    rejected = validated.filter(account_not_open_rule().broken).select(
        *entries.columns, col("defect").alias("reason"), *zero_fees, *BALANCE_COLUMNS
    )
    open_account_entries = validated.filter(~account_not_open_rule().broken).select(
        *entries.columns, "defect"
    )
    state = build_account_state(accounts, entries).unionByName(usage_to_state(usage))
    fold = build_account_fold(
        steps.post_entry, steps.ENTRY_INPUT_COLUMNS, order, policy, lit(True)
    )
    return (
        fold.over(with_periods(open_account_entries), state, like=entries)
        .drop("defect", "day", "month")
        .unionByName(rejected)
        .withColumn("high_value", isnull("reason") & is_high_value(policy))
    )


def build_account_fold(
    step: Callable,
    input_columns: Sequence[str],
    order: Sequence[str],
    policy: Policy,
    is_entry: Column,
) -> Fold:
    """Build a per-account fold over writes, with a fast path for hot accounts near their minimum."""
    step = partial(step, policy)
    condense = partial(
        contenders.condense, order=order, policy=policy, is_entry=is_entry
    )
    shortcut = FoldShortcut(
        partial(steps.after_cheques, step), (*input_columns, "carried"), condense
    )
    return Fold(
        "account_id", order, step, input_columns, steps.POSTING_OUTPUT_SCHEMA, shortcut
    )


def aggregate_decisions_by_account(decisions: DataFrame) -> DataFrame:
    """Aggregate accepted and rejected counts, fees and the net balance ``change`` per account."""
    is_accepted = isnull("reason")
    return decisions.groupBy("account_id").agg(
        count_if(is_accepted).alias("accepted_count"),
        count("reason").alias("rejected_count"),
        total(total_fees()).alias("fees"),
        total(when(is_accepted, signed_amount() - total_fees())).alias("change"),
    )


def build_account_outcomes(accounts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return every account's entry counts, fees and balances after applying the decisions."""
    metrics = ("accepted_count", "rejected_count", "fees", "change")
    outcomes = accounts.join(
        aggregate_decisions_by_account(decisions), "account_id", "left"
    ).select(
        "account_id", *(or_zero(name).alias(name) for name in metrics), *BALANCE_COLUMNS
    )
    return adjust_balances(outcomes, "change").drop("change")


def build_initial_state(
    accounts: DataFrame, log: DataFrame, entries: DataFrame, *extra_values: Column
) -> DataFrame:
    """Build the initial fold state from stored balances and the limit usage recorded in the log."""
    usage_state = usage_to_state(compute_logged_usage(log, entries))
    return build_account_state(accounts, entries, *extra_values).unionByName(
        usage_state
    )


def compute_logged_usage(log: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute logged usage for the accounts and periods relevant to these entries or amendments."""
    candidates = apply_bloom_filter(
        _expand_to_usage_periods(filter_relevant_log(log, entries)),
        _needed(entries),
        USAGE_KEY,
    )
    return filter_relevant_usage(_aggregate_usage(candidates), entries)


def filter_relevant_log(log: DataFrame, entries: DataFrame) -> DataFrame:
    """Prefilter the log to the months and accounts that can affect the entries' limits."""
    return prefilter_by_keys(
        filter_by_months(log, collect_distinct_months(entries, "txn_ts")),
        entries,
        "account_id",
    )


def build_account_state(
    accounts: DataFrame, df: DataFrame, *extra_values: Column
) -> DataFrame:
    """Build state rows (status, balances and ``extra_values``) for the accounts in ``df``."""
    referenced_accounts = accounts.join(
        df.select("account_id").distinct(), "account_id", "left_semi"
    )
    balances = (state_value(name, number=col(name)) for name in BALANCE_COLUMNS)
    status = state_value("status", text=col("status"))
    return to_state_rows(
        referenced_accounts, "account_id", [status, *balances, *extra_values]
    )


def compute_usage(txns: DataFrame) -> DataFrame:
    """Aggregate accepted transactions into usage against the monthly and daily limits.

    Returns one row per account and ``period``. Monthly rows populate ``txns`` and ``deposits``;
    daily rows populate ``withdrawals`` and ``withdrawn``.
    """
    return _aggregate_usage(_expand_to_usage_periods(txns))


def update_usage(usage: DataFrame, txns: DataFrame) -> DataFrame:
    """Add newly accepted transactions to the existing usage totals."""
    sum_exprs = (F.sum(name).alias(name) for name in USAGE_METRICS)
    return usage.unionByName(compute_usage(txns)).groupBy(*USAGE_KEY).agg(*sum_exprs)


def usage_to_state(usage: DataFrame) -> DataFrame:
    """Convert usage to state rows. Zeros are omitted because usage counters default to zero."""
    values = (
        state_value(name, number=col(name), part=col("period"))
        for name in USAGE_METRICS
    )
    return to_state_rows(usage, "account_id", values).filter(col(NUMBER) != 0)


def filter_relevant_usage(usage: DataFrame, df: DataFrame) -> DataFrame:
    """Filter usage to the accounts and periods relevant to the given transactions or amendments."""
    return usage.join(_needed(df), list(USAGE_KEY), "left_semi")


def with_periods(txns: DataFrame) -> DataFrame:
    """Add the ``month`` and ``day`` usage period keys, such as 20240400 and 20240418."""
    month = year("txn_ts").cast("bigint") * 10000 + F.month("txn_ts") * 100
    return txns.withColumns({"month": month, "day": month + dayofmonth("txn_ts")})


def _expand_to_usage_periods(txns: DataFrame) -> DataFrame:
    return _explode_periods(with_periods(txns), is_type(CASH_WITHDRAWAL))


def _aggregate_usage(period_txns: DataFrame) -> DataFrame:
    is_month = col("period") == col("month")
    return period_txns.groupBy(*USAGE_KEY).agg(
        count_if(is_month).alias("txns"),
        count_if(is_month & is_type(CASH_DEPOSIT)).alias("deposits"),
        count_if(~is_month).alias("withdrawals"),
        sum_or_zero(when(~is_month, col("amount"))).alias("withdrawn"),
    )


def _needed(df: DataFrame) -> DataFrame:
    may_withdraw = is_type(CASH_WITHDRAWAL)
    if "new_txn_type" in df.columns:
        may_withdraw |= col("new_txn_type") == CASH_WITHDRAWAL
    return (
        _explode_periods(with_periods(df), may_withdraw).select(*USAGE_KEY).distinct()
    )


def _explode_periods(txns: DataFrame, include_day: Column) -> DataFrame:
    """Explode each transaction into a monthly row, plus a daily row if ``include_day`` is true."""
    periods = when(include_day, array("month", "day")).otherwise(array("month"))
    return txns.withColumn("period", explode(periods))
