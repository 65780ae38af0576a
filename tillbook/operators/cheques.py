"""Clearing and reconciliation of deposited cheques.

A cheque is credited to the uncleared balance on deposit. If it clears, it is also credited to the
cleared balance; if it bounces, it is debited from the uncleared balance. The difference between
the two balances is the amount in transit.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from tillbook.functions.codes import CHEQUE_DEPOSIT, is_type
from tillbook.functions.money import or_zero, to_stored_money, total, to_wide_money
from tillbook.functions.periods import timestamp_ntz_lit
from tillbook.functions.rules import Rule, first_violation
from tillbook.operators import ledger, steps
from tillbook.skew import Fold, lookup
from tillbook.sources.scratch import materialise

NOTICE_ORDER = ("cleared_at", "clearing_id")


def reconcile_in_transit(
    accounts: DataFrame, log: DataFrame, notices: DataFrame, as_of: datetime
) -> DataFrame:
    """Return accounts with open cheques or a balance difference, and the ``unexplained`` amount.

    A cheque is open unless a notice at or before ``as_of`` marks it as cleared or bounced.
    """
    decided_notices = notices.filter(
        isnotnull("bounced") & (col("cleared_at") <= timestamp_ntz_lit(as_of))
    )
    open_cheque_totals = (
        log.filter(is_type(CHEQUE_DEPOSIT) & (col("amount") >= 0))
        .join(decided_notices.select("txn_id").distinct(), "txn_id", "left_anti")
        .groupBy("account_id")
        .agg(
            count("*").alias("open_cheques"),
            total("amount").alias("open_amount"),
            F.min("txn_ts").alias("oldest_deposit_at"),
        )
    )
    balance_diff = to_wide_money(col("uncleared_balance") - col("cleared_balance"))
    return (
        accounts.join(open_cheque_totals, "account_id", "left")
        .filter(isnotnull("open_cheques") | (balance_diff != 0))
        .select(
            "account_id",
            *(or_zero(name).alias(name) for name in ("open_cheques", "open_amount")),
            "oldest_deposit_at",
            balance_diff.alias("in_transit"),
            to_wide_money(balance_diff - or_zero("open_amount")).alias("unexplained"),
        )
    )


def settle(
    pending: DataFrame, processed: DataFrame, log: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Process ``pending`` notices in order, returning each ``outcome`` and the resulting balances.

    Only the first decision on a cheque applies, and ``processed`` notices take precedence.
    """
    pending_txn_ids = pending.select("txn_id").distinct()
    sort_key = struct("is_pending", *NOTICE_ORDER)
    first_decisions = (
        processed.withColumn("is_pending", lit(False))
        .unionByName(pending.withColumn("is_pending", lit(True)))
        .filter(isnotnull("bounced"))
        .groupBy("txn_id")
        .agg(F.min(sort_key)["clearing_id"].alias("first_verdict"))
    )
    cheques = log.join(pending_txn_ids, "txn_id", "left_semi").join(
        first_decisions, "txn_id", "left"
    )
    cheques = materialise(
        cheques.select("txn_id", "account_id", "txn_type", "amount", "first_verdict"),
        "cheques",
    )
    account_keys = accounts.select("account_id", lit(True).alias("has_account"))
    cheques = lookup(cheques, account_keys, "account_id", "left", row_id="txn_id")
    rejection_reason = first_violation(
        [
            Rule("UNKNOWN_TXN", isnull("in_log")),
            Rule("NOT_A_CHEQUE", ~col("txn_type").eqNullSafe(CHEQUE_DEPOSIT)),
            Rule("BAD_AMOUNT", isnull("amount") | (col("amount") < 0)),
            Rule("UNKNOWN_ACCOUNT", isnull("has_account")),
            Rule("UNDECIDED", isnull("bounced")),
            Rule("DUPLICATE", col("clearing_id") != col("first_verdict")),
        ]
    )
    validated = lookup(
        pending,
        cheques.withColumn("in_log", lit(True)),
        "txn_id",
        "left",
        row_id="clearing_id",
    ).select(*pending.columns, "account_id", "amount", rejection_reason.alias("defect"))
    validated = materialise(validated, "notices")
    input_columns = ("defect", "amount", "bounced")
    fold = Fold(
        "account_id",
        NOTICE_ORDER,
        steps.settle_cheque,
        input_columns,
        steps.CLEARING_OUTPUT_SCHEMA,
    )
    return fold.over(validated, ledger.build_account_state(accounts, validated)).drop(
        "defect"
    )


def apply_clearing_outcomes(accounts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Update account balances for cleared and bounced cheques, leaving other columns unchanged."""
    outcome_totals = (
        F.sum(when(col("outcome") == outcome, col("amount"))).alias(name)
        for outcome, name in ((steps.CLEARED, "paid"), (steps.BOUNCED, "returned"))
    )
    balances = {
        "cleared_balance": to_stored_money(col("cleared_balance") + or_zero("paid")),
        "uncleared_balance": to_stored_money(
            col("uncleared_balance") - or_zero("returned")
        ),
    }
    joined = accounts.join(
        outcomes.groupBy("account_id").agg(*outcome_totals), "account_id", "left"
    )
    return joined.withColumns(balances).select(*accounts.columns)
