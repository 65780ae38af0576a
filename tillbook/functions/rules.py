"""Row-level validation rules.

A rule is violated only when its condition is true, so nulls pass unless the rule checks for them.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    make_ym_interval,
    when,
)

from tillbook.functions.codes import CHEQUE_DEPOSIT, OPEN, TXN_TYPES, is_type
from tillbook.functions.money import MONEY
from tillbook.policy import Policy


class Rule(NamedTuple):
    """A rejection reason and the condition that triggers it."""

    reason: str
    broken: Column


def first_violation(rules: Iterable[Rule]) -> Column:
    """Return the reason for the first rule a row violates, or null for a valid row."""
    return coalesce(*(when(violated, reason) for reason, violated in rules))


def all_violations(rules: Iterable[Rule]) -> Column:
    """Return an array with one element per rule: its reason if violated, otherwise null."""
    return array(*(when(violated, reason) for reason, violated in rules))


def missing_field_rule() -> Rule:
    """Require a non-null account, transaction type and amount."""
    is_missing = isnull("account_id") | isnull("txn_type") | isnull("amount")
    return Rule("MISSING_FIELD", is_missing)


def lacks_cheque_details() -> Column:
    """Return whether the cheque number or date is missing."""
    return isnull("cheque_no") | isnull("cheque_date")


def transaction_rules(presented_at: Column, policy: Policy) -> list[Rule]:
    """Return the field rules for a transaction. Cheque age is measured at ``presented_at``."""
    cheque_cutoff = presented_at - make_ym_interval(
        months=lit(policy.cheque_valid_months)
    )
    return [
        Rule("BAD_TYPE", ~is_type(*TXN_TYPES)),
        Rule("NEGATIVE_AMOUNT", col("amount") < 0),
        Rule("CHEQUE_DETAILS", is_type(CHEQUE_DEPOSIT) & lacks_cheque_details()),
        Rule("STALE_CHEQUE", col("cheque_date") < cheque_cutoff),
    ]


def entry_rules(policy: Policy) -> list[Rule]:
    """Return the field rules that an incoming entry must pass before posting."""
    return [missing_field_rule(), *transaction_rules(col("submitted_at"), policy)]


def account_not_open_rule() -> Rule:
    """Require an open account. Unknown accounts have a null ``status`` and also fail."""
    return Rule("ACCOUNT_NOT_OPEN", ~col("status").eqNullSafe(OPEN))


def balance_order_rule() -> Rule:
    """Require the uncleared balance to be at least the cleared balance, which it includes."""
    return Rule("BALANCE_ORDER", col("uncleared_balance") < col("cleared_balance"))


def product_minimum(policy: Policy) -> Column:
    """Return the minimum balance for the row's ``product_id``, or null if it has none."""
    minimum = lit(None)
    for product_id, amount in policy.product_minimums.items():
        minimum = when(col("product_id") == product_id, lit(amount)).otherwise(minimum)
    return minimum.cast(MONEY)


def product_minimum_rule(policy: Policy) -> Rule:
    """Require the cleared balance to meet the product's minimum."""
    return Rule("BELOW_MINIMUM", col("cleared_balance") < product_minimum(policy))


def is_high_value(policy: Policy, amount: str = "amount") -> Column:
    """Return whether an amount is strictly above the high-value threshold; false for null."""
    return isnotnull(amount) & (col(amount) > policy.high_value_threshold)
