"""Reconcile account balances and high-value transactions against the transaction log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct, when

from tillbook.functions.money import or_zero, signed_amount, total, to_wide_money
from tillbook.functions.rules import is_high_value
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.skew import lookup, number_rows
from tillbook.sources.schemas import TXN_COLUMNS, TXN_FIELDS
from tillbook.sources.scratch import materialise


def find_balance_mismatches(accounts: DataFrame, log: DataFrame) -> DataFrame:
    """Return accounts whose stored balances differ from the net total of their log rows."""
    log_totals = log.groupBy("account_id").agg(
        count("*").alias("txn_count"), total(signed_amount()).alias("log_balance")
    )
    cleared_gap = col("cleared_gap")
    uncleared_gap = col("uncleared_gap")
    finding = (
        when(cleared_gap.isNull() | uncleared_gap.isNull(), "MISSING_BALANCE")
        .when((uncleared_gap == 0) & (cleared_gap < 0), "IN_TRANSIT")
        .when((uncleared_gap != 0) | (cleared_gap != 0), "MISMATCH")
    )
    return (
        accounts.join(log_totals, "account_id", "left")
        .select(
            "account_id",
            or_zero("txn_count").alias("txn_count"),
            or_zero("log_balance").alias("log_balance"),
            to_wide_money(col("cleared_balance") - or_zero("log_balance")).alias(
                "cleared_gap"
            ),
            to_wide_money(col("uncleared_balance") - or_zero("log_balance")).alias(
                "uncleared_gap"
            ),
        )
        .withColumn("finding", finding)
        .filter(isnotnull("finding"))
    )


def match_high_values(high_values: DataFrame, log: DataFrame) -> DataFrame:
    """Match high-value rows one-to-one to log rows with identical content.

    Duplicates are matched by row number: the k-th in one table pairs with the k-th in the other.
    """
    keyed_high_values = _key_by_content(high_values, "high_value_id")

    # Prefilter on the minimum high-value amount, which removes most log rows before the join.
    min_amount = high_values.agg(F.min("amount")).scalar()
    filtered_log = log.filter(isnull("amount") | (col("amount") >= min_amount))
    keyed_log = _key_by_content(filtered_log, "log_txn_id")
    join_keys = keyed_high_values.select("content").distinct()
    candidates = lookup(
        keyed_log, join_keys, "content", "left_semi", row_id="log_txn_id"
    )

    left = number_rows(keyed_high_values, ["content"], ["high_value_id"], "copy")
    right = number_rows(
        materialise(candidates, "matches"), ["content"], ["log_txn_id"], "copy"
    )
    return left.join(right, ["content", "copy"], "left").select(
        "high_value_id",
        "content.account_id",
        "content.amount",
        "log_txn_id",
        isnotnull("log_txn_id").alias("in_log"),
    )


def revise_high_values(
    high_values: DataFrame,
    before: DataFrame,
    after: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> tuple[DataFrame, DataFrame]:
    """Apply log changes to the high-value table, returning it and the log rows to insert into it.

    A log row's copy is updated, or deleted if the row is no longer high-value. Rows that become
    high-value are returned for insertion. Existing high-value rows with no copy are not backfilled.
    """
    meets_threshold = is_high_value(policy)
    keyed_high_values = _key_by_content(high_values, "high_value_id")
    keyed_before = _key_by_content(before, "log_txn_id")
    join_keys = keyed_before.select("content").distinct()
    copies = lookup(
        keyed_high_values, join_keys, "content", "left_semi", row_id="high_value_id"
    )
    copies = number_rows(
        copies, ["content"], ["high_value_id"], "copy", like=keyed_high_values
    )
    originals = number_rows(keyed_before, ["content"], ["log_txn_id"], "copy")
    matched = copies.join(originals, ["content", "copy"]).select(
        "high_value_id", "log_txn_id"
    )
    matched = materialise(matched, "matches")

    unchanged = high_values.join(
        matched, col("txn_id") == col("high_value_id"), "left_anti"
    )
    has_copy = col("txn_id") == col("log_txn_id")
    updates = (
        after.filter(meets_threshold)
        .join(matched, has_copy)
        .select("high_value_id", *TXN_FIELDS)
    )
    newly_high_value = after.filter(meets_threshold).join(
        before.filter(~meets_threshold), "txn_id", "left_semi"
    )
    updated_table = unchanged.select(*TXN_COLUMNS).union(updates)
    return updated_table, newly_high_value.join(matched, has_copy, "left_anti")


def find_duplicate_txns(log: DataFrame) -> DataFrame:
    """Return groups of log rows that differ only by id, with the amount overposted by duplicates."""
    duplicate_count = col("copies") - 1
    return (
        log.groupBy(*TXN_FIELDS)
        .agg(F.min("txn_id").alias("first_txn_id"), count("*").alias("copies"))
        .filter(duplicate_count > 0)
        .select(
            "first_txn_id",
            "account_id",
            "txn_ts",
            "txn_type",
            "amount",
            "copies",
            to_wide_money(signed_amount() * duplicate_count).alias("overposted"),
        )
    )


def _key_by_content(txns: DataFrame, id_alias: str) -> DataFrame:
    """Pack the transaction fields into a struct join key so that null fields compare as equal."""
    return txns.select(
        struct(*TXN_FIELDS).alias("content"), col("txn_id").alias(id_alias)
    )
