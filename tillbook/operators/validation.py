"""Validate incoming entries against the stored tables without posting them."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillbook.functions.codes import CASH_DEPOSIT, CASH_WITHDRAWAL, is_type
from tillbook.functions.money import or_zero, to_wide_money
from tillbook.functions.periods import day_of, month_of
from tillbook.functions.rules import (
    Rule,
    account_not_open_rule,
    all_violations,
    entry_rules,
    first_violation,
    is_high_value,
    transaction_rules,
)
from tillbook.operators.ledger import TIME_ORDER, filter_relevant_log
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.skew import first_rows, lookup

# Grouping key for cash transactions that count towards the same limit.
LIMIT_GROUP_KEY = ["account_id", "txn_type", "period_start"]


def get_txns_subject_to_limits(txns: DataFrame) -> DataFrame:
    """Return the transactions that count towards a limit, with that limit's ``period_start``."""
    period_start = when(is_type(CASH_WITHDRAWAL), day_of("txn_ts")).otherwise(
        month_of("txn_ts")
    )
    cash_txns = txns.filter(is_type(CASH_WITHDRAWAL, CASH_DEPOSIT))
    return cash_txns.dropna(subset=["account_id", "txn_ts"]).withColumn(
        "period_start", period_start
    )


def count_limit(policy: Policy) -> Column:
    """Return the maximum transaction count per period for the row's cash transaction type."""
    daily_limit = when(is_type(CASH_WITHDRAWAL), policy.withdrawals_per_day)
    return daily_limit.otherwise(policy.deposits_per_month)


def count_rules(over_limit: Column) -> list[Rule]:
    """Build the daily withdrawal and monthly deposit count rules from an over-limit condition."""
    return [
        Rule("DAILY_WITHDRAWAL_COUNT", over_limit & is_type(CASH_WITHDRAWAL)),
        Rule("MONTHLY_DEPOSIT_COUNT", over_limit & is_type(CASH_DEPOSIT)),
    ]


def label_entries(
    entries: DataFrame,
    accounts: DataFrame,
    log: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    extra_rules: Iterable[Rule] = (),
) -> DataFrame:
    """Add comma-separated rejection ``reasons`` and a ``valid`` flag to each entry.

    For count limits, a period's logged transactions are counted first, then entries, valid or not.
    """
    over_limit = isnotnull("account_id") & isnull("within_limit")
    rules = [
        *transaction_rules(col("submitted_at"), policy),
        account_not_open_rule(),
        *count_rules(over_limit),
        *extra_rules,
    ]
    return (
        _with_status(entries, accounts)
        .join(_filter_within_limits(entries, log, policy), "entry_id", "left")
        .select(
            *entries.columns, array_join(all_violations(rules), ",").alias("reasons")
        )
        .withColumn("valid", col("reasons") == "")
    )


def validate_batches(labelled_entries: DataFrame) -> DataFrame:
    """Return one row per batch, marked ``committed`` only if none of its entries is invalid."""
    is_invalid = ~col("valid")
    return labelled_entries.groupBy("batch_id").agg(
        count("*").alias("entry_count"),
        count_if(is_invalid).alias("bad_count"),
        F.min(when(is_invalid, col("entry_id"))).alias("first_bad_entry_id"),
        (count_if(is_invalid) == 0).alias("committed"),
    )


def with_batch_status(entries: DataFrame, batches: DataFrame) -> DataFrame:
    """Add the batch's ``committed`` flag to each entry."""
    batch_statuses = batches.select("batch_id", "committed")
    return lookup(entries, batch_statuses, "batch_id", row_id="entry_id")


def validate_entries_independently(
    entries: DataFrame,
    accounts: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    extra_rules: Iterable[Rule] = (),
) -> DataFrame:
    """Validate each entry in isolation, regardless of ordering or other entries."""
    rules = [*entry_rules(policy), account_not_open_rule(), *extra_rules]
    is_accepted = isnull("reason")
    return (
        _with_status(entries, accounts)
        .select(*entries.columns, first_violation(rules).alias("reason"))
        .withColumn("destination", when(is_accepted, "accepted").otherwise("rejected"))
        .withColumn("high_value", is_accepted & is_high_value(policy))
    )


def find_unfunded_withdrawals(
    entries: DataFrame, accounts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return withdrawals that the stored balance cannot cover, checking each independently."""
    withdrawals = entries.filter(is_type(CASH_WITHDRAWAL) & isnotnull("amount"))
    balances = accounts.select("account_id", "cleared_balance")
    remaining_balance = col("cleared_balance") - col("amount")
    rules = [
        Rule("INSUFFICIENT_FUNDS", isnull("cleared_balance") | (remaining_balance < 0)),
        Rule("BELOW_MINIMUM", remaining_balance < policy.withdrawal_floor),
    ]
    return (
        lookup(withdrawals, balances, "account_id", row_id="entry_id")
        .select(
            "entry_id",
            "account_id",
            "amount",
            "cleared_balance",
            first_violation(rules).alias("reason"),
            to_wide_money(lit(policy.withdrawal_floor) - remaining_balance).alias(
                "shortfall"
            ),
        )
        .filter(isnotnull("reason"))
    )


def _with_status(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the account's ``status``, which is null for an unknown account."""
    statuses = accounts.select("account_id", "status")
    return lookup(entries, statuses, "account_id", "left", row_id="entry_id")


def _filter_within_limits(
    entries: DataFrame, log: DataFrame, policy: Policy
) -> DataFrame:
    """Return entries within their count limit. Only the first N in each period can qualify."""
    max_limit = max(policy.withdrawals_per_day, policy.deposits_per_month)
    logged_counts = (
        get_txns_subject_to_limits(filter_relevant_log(log, entries))
        .groupBy(*LIMIT_GROUP_KEY)
        .count()
    )
    return (
        first_rows(
            get_txns_subject_to_limits(entries), LIMIT_GROUP_KEY, TIME_ORDER, max_limit
        )
        .join(logged_counts, LIMIT_GROUP_KEY, "left")
        .filter(col("position") + or_zero("count") <= count_limit(policy))
        .select("entry_id", lit(True).alias("within_limit"))
    )
