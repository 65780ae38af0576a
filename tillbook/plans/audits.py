"""Audit and reconciliation jobs. The stored data predates the rules, so it contains violations."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.operators import audits, reconciliation
from tillbook.operators.accounts import with_openings
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.sources.books import Books
from tillbook.sources.journals import HANDLED_CHANGES
from tillbook.sources.schemas import get_key_column


def duplicate_key_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find null or duplicate master table keys, including those from pending account openings."""
    books = Books(spark, input_dir)
    master_tables = {
        name: books.read(name)
        for name in ("accounts", "branches", "products", "regions")
    }
    changes = books.requests("account_changes", HANDLED_CHANGES)
    master_tables["accounts"] = with_openings(master_tables["accounts"], changes)
    findings = (
        audits.find_invalid_keys(df, get_key_column(name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in master_tables.items()
    )
    return reduce(DataFrame.unionByName, findings)


def orphan_reference_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find rows that reference a missing account, branch, user, product or region."""
    return audits.find_all_orphans(Books(spark, input_dir).read_all())


def log_rule_audit(
    spark: SparkSession, input_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find logged transactions that violate the type, amount, cheque or account-status rules."""
    books = Books(spark, input_dir)
    return audits.find_rule_violations(
        books.read("txn_log"), books.read("accounts"), policy
    )


def log_limit_audit(
    spark: SparkSession, input_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find logged cash transactions over the daily withdrawal or monthly deposit count limit."""
    return audits.find_count_limit_breaches(
        Books(spark, input_dir).read("txn_log"), policy
    )


def savings_below_minimum(
    spark: SparkSession, input_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find accounts whose cleared balance is below their product's minimum."""
    return audits.find_balance_shortfalls(
        Books(spark, input_dir).read("accounts"), policy
    )


def balance_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find accounts whose stored balances don't match the log, e.g. after a silent posting failure."""
    books = Books(spark, input_dir)
    return reconciliation.find_balance_mismatches(
        books.read("accounts"), books.read("txn_log")
    )


def high_value_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match ``high_value_txns`` one-to-one against the log to find rows missing from the log."""
    books = Books(spark, input_dir)
    return reconciliation.match_high_values(
        books.read("high_value_txns"), books.read("txn_log")
    )


def split_payment_audit(
    spark: SparkSession, input_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find days on which an account's sub-threshold transactions add up to a high-value total."""
    return audits.find_split_payments(Books(spark, input_dir).read("txn_log"), policy)


def double_entry_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate transactions in the log and the excess amount posted."""
    return reconciliation.find_duplicate_txns(Books(spark, input_dir).read("txn_log"))
