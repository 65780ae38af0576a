"""Process all kinds of write in chronological order, so each sees the effects of earlier writes.

An account can transact only between its opening and closure, an amendment changes the funds and
allowances available to later entries, and a closure is validated against the balances at that time.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    isnull,
    lit,
    max_by,
    struct,
)

from tillbook.functions.money import to_stored_money
from tillbook.functions.rules import entry_rules, first_violation
from tillbook.operators import ledger, steps
from tillbook.operators.accounts import validate_openings
from tillbook.operators.amendments import with_targets
from tillbook.operators.changes import flag_unknown_keys
from tillbook.operators.posting import BALANCE_COLUMNS
from tillbook.operators.steps import AMENDMENT, KINDS, OPENING, TRANSACTION, UPDATE
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.skew.slices import estimate_task_count
from tillbook.skew.state import state_value
from tillbook.sources.scratch import materialise

WRITE_ORDER = ("written_at", "precedence", "write_id")


def evaluate_writes(
    entries: DataFrame,
    amendments: DataFrame,
    changes: DataFrame,
    tables: Mapping[str, DataFrame],
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one row per write with its rejection ``reason`` (or null), fees and new balances."""
    accounts = tables["accounts"]
    log = tables["txn_log"]
    writes_by_kind = [
        _build_transaction_writes(entries, tables, policy),
        _build_amendment_writes(amendments, tables),
        *_build_account_change_writes(changes, tables, policy),
    ]
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    writes = materialise(
        ledger.with_periods(reduce(union_by_name, writes_by_kind)), "writes"
    )

    extra_state_values = [
        state_value("exists", number=lit(1)),
        state_value("product_id", text=col("product_id")),
    ]
    state = ledger.build_initial_state(accounts, log, writes, *extra_state_values)
    is_entry = col("kind") == TRANSACTION
    fold = ledger.build_account_fold(
        steps.apply_write, steps.WRITE_INPUT_COLUMNS, WRITE_ORDER, policy, is_entry
    )
    passthrough_columns = ("kind", "write_id", "written_at", "account_id", "txn_ts")
    return replace(
        fold, keeps=passthrough_columns, tasks=estimate_task_count(writes)
    ).over(writes, state)


def accepted(
    requests: DataFrame, id_column: str, decisions: DataFrame, *kinds: str
) -> DataFrame:
    """Return the accepted requests of the given kinds."""
    accepted_writes = decisions.filter(col("kind").isin(*kinds) & isnull("reason"))
    return requests.join(
        accepted_writes.select("write_id").toDF(id_column), id_column, "left_semi"
    )


def get_closing_balances(decisions: DataFrame) -> DataFrame:
    """Return the balances after the latest write for each account in ``decisions``."""
    sort_key = struct("written_at", _precedence(col("kind")), "write_id")
    latest = max_by(struct(*BALANCE_COLUMNS), sort_key).alias("last")
    balances = (
        to_stored_money(col("last")[name]).alias(name) for name in BALANCE_COLUMNS
    )
    return decisions.groupBy("account_id").agg(latest).select("account_id", *balances)


def _precedence(kind: Column) -> Column:
    return array_position(lit(list(KINDS)), kind)


def _as_writes(
    df: DataFrame,
    kind: str,
    id_column: str,
    timestamp_column: str,
    *columns: Column | str,
) -> DataFrame:
    return df.select(
        lit(kind).alias("kind"),
        _precedence(lit(kind)).alias("precedence"),
        col(id_column).alias("write_id"),
        col(timestamp_column).alias("written_at"),
        "account_id",
        *columns,
    )


def _build_transaction_writes(
    entries: DataFrame, tables: Mapping[str, DataFrame], policy: Policy
) -> DataFrame:
    """Convert entries to writes, applying the entry rules and branch and user foreign key checks."""
    master_tables = {"branch_id": tables["branches"], "user_id": tables["bank_users"]}
    flagged_entries = flag_unknown_keys(entries, "entry_id", **master_tables)
    defect = coalesce(first_violation(entry_rules(policy)), "unknown_key")
    fields = ("txn_ts", "txn_type", "amount", defect.alias("defect"))
    return _as_writes(flagged_entries, TRANSACTION, "entry_id", "submitted_at", *fields)


def _build_amendment_writes(
    amendments: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    enriched_amendments = with_targets(
        amendments, tables["txn_log"], tables["bank_users"]
    )
    fields = ("txn_ts", *steps.AMENDMENT_INPUT_COLUMNS)
    return _as_writes(
        enriched_amendments, AMENDMENT, "amendment_id", "amended_at", *fields
    )


def _build_account_change_writes(
    changes: DataFrame, tables: Mapping[str, DataFrame], policy: Policy
) -> list[DataFrame]:
    master_tables = {"branch_id": tables["branches"], "product_id": tables["products"]}
    openings = validate_openings(
        changes, tables["accounts"], *master_tables.values(), policy
    )
    updates = flag_unknown_keys(
        changes.filter(~col("is_opening")), "change_id", **master_tables
    )
    fields = [col(name).alias(f"new_{name}") for name in steps.ACCOUNT_STATE_FIELDS]
    sources = ((openings, OPENING, "reason"), (updates, UPDATE, "unknown_key"))
    return [
        _as_writes(
            df,
            kind,
            "change_id",
            "changed_at",
            *fields,
            col(defect_column).alias("defect"),
        )
        for df, kind, defect_column in sources
    ]
