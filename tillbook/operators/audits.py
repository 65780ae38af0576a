"""Data quality and integrity checks for the stored tables."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, isnotnull, isnull, lit

from tillbook.functions.codes import (
    TXN_TYPES,
    get_code_columns,
    is_type,
    normalise_code,
)
from tillbook.functions.money import MONEY, total, to_wide_money
from tillbook.functions.periods import day_of
from tillbook.functions.rules import (
    account_not_open_rule,
    all_violations,
    product_minimum_rule,
    first_violation,
    is_high_value,
    product_minimum,
    transaction_rules,
)
from tillbook.operators.validation import (
    LIMIT_GROUP_KEY,
    count_limit,
    count_rules,
    get_txns_subject_to_limits,
)
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.skew import lookup, number_rows
from tillbook.sources.schemas import DEPENDENTS, get_key_column


def find_invalid_keys(df: DataFrame, key: str) -> DataFrame:
    """Find null or duplicate values in a candidate key column."""
    return (
        df.groupBy(key)
        .agg(count("*").alias("occurrences"))
        .filter(isnull(key) | (col("occurrences") > 1))
        .select(col(key).cast("string").alias("key_value"), "occurrences")
    )


def find_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Find non-null foreign key values missing from ``parent``, with a row count for each."""
    return (
        child.filter(isnotnull(key))
        .groupBy(key)
        .agg(count("*").alias("orphan_rows"))
        .join(parent, key, "left_anti")
        .select(
            lit(key).alias("child_column"),
            col(key).cast("string").alias("missing_key"),
            "orphan_rows",
        )
    )


def find_all_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``find_orphans`` on every foreign key relationship between the stored tables."""
    orphan_dfs = (
        find_orphans(tables[child], tables[parent], get_key_column(parent)).select(
            lit(child).alias("child_table"), "*"
        )
        for parent, children in DEPENDENTS.items()
        for child in children
    )
    return reduce(DataFrame.unionByName, orphan_dfs)


def find_rule_violations(
    log: DataFrame, accounts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per logged transaction and violated rule. The join needs only the two IDs."""
    rules = transaction_rules(col("txn_ts"), policy)
    row_violations = (
        log.filter(first_violation(rules).isNotNull())
        .select("txn_id", explode(all_violations(rules)).alias("reason"), "account_id")
        .filter(isnotnull("reason"))
    )
    not_open = account_not_open_rule()
    open_ids = accounts.filter(~not_open.broken).select("account_id")
    unmatched_txns = lookup(log, open_ids, "account_id", "left_anti", row_id="txn_id")
    return row_violations.union(
        unmatched_txns.select("txn_id", lit(not_open.reason), "account_id")
    )


def find_count_limit_breaches(
    log: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find cash transactions that exceed the count limit for their period."""
    numbered = number_rows(
        get_txns_subject_to_limits(log), LIMIT_GROUP_KEY, ["txn_ts", "txn_id"], "seq_no"
    )
    reason = first_violation(count_rules(col("seq_no") > count_limit(policy)))
    return numbered.select(
        "txn_id", "account_id", reason.alias("reason"), "period_start", "seq_no"
    ).filter(isnotnull("reason"))


def find_split_payments(log: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Find payments that are high-value only when summed by account, day and type."""
    return (
        log.filter(is_type(*TXN_TYPES) & (col("amount") > 0) & ~is_high_value(policy))
        .dropna(subset=["account_id", "txn_ts"])
        .groupBy("account_id", day_of("txn_ts").alias("txn_date"), "txn_type")
        .agg(
            count("*").alias("part_count"),
            F.max("amount").alias("largest_part"),
            total("amount").alias("total_amount"),
        )
        .filter(is_high_value(policy, "total_amount"))
    )


def find_balance_shortfalls(
    accounts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find accounts below their product's minimum balance, with the shortfall for each."""
    shortfall = to_wide_money(product_minimum(policy) - col("cleared_balance"))
    return accounts.filter(product_minimum_rule(policy).broken).select(
        "account_id",
        "holder_name",
        "branch_id",
        "cleared_balance",
        shortfall.alias("shortfall"),
    )


def control_totals(table_name: str, stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Summarise a loaded table in one row: row count, recoded rows, rows with nulls and money total."""
    money_col = next(
        (col(c) for c in stored.columns if c in ("cleared_balance", "amount")), None
    )
    recoded_flags = (
        normalise_code(column) != col(column) for column in get_code_columns(raw)
    )
    changed_rows = raw.filter(_any(recoded_flags)).agg(count("*")).scalar()
    return stored.agg(
        count("*").alias("row_count"),
        count_if(_any(map(isnull, stored.columns))).alias("rows_with_null"),
        total(lit(money_col).cast(MONEY)).alias("money_total"),
    ).select(
        lit(table_name).alias("table_name"),
        "row_count",
        changed_rows.alias("changed_rows"),
        "rows_with_null",
        "money_total",
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
