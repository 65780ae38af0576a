"""Atomic evaluation of multi-account batches against the full rule chain.

The result is equivalent to evaluating the batches sequentially. A *leg* is the part of a batch that
affects one account. Each account evaluates its legs in order and commits those that pass and that
no other account has vetoed. A failed leg vetoes its batch, and accounts whose vetoes changed are
re-evaluated until a fixed point is reached. The earliest incorrect batch is always corrected,
which guarantees convergence.

Legs are materialised once, and each pass rewrites only the failures. A dependency chain in which
each batch determines the next would normally take one pass per link. When convergence stalls, the
next vetoes therefore come from ``batch_forecasts``, which resolves such chains end to end.
"""

import math
from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    sort_array,
    struct,
    when,
)

from tillbook.functions.codes import CASH_WITHDRAWAL, CHEQUE_DEPOSIT, is_type
from tillbook.functions.money import total
from tillbook.functions.rules import account_not_open_rule, entry_rules, first_violation
from tillbook.operators import batch_forecasts, ledger, steps
from tillbook.operators.batch_forecasts import BATCH_ORDER
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.skew import Fold, first_rows, lookup, running_totals
from tillbook.sources.scratch import materialise

ENTRY_ORDER = (*BATCH_ORDER, "entry_id")

# A pass has stalled if the stale leg count stays above this fraction of the previous count.
_STALL_RATIO = 0.5

_LEG_KEY = ["batch_id", "account_id"]
_LEG_INPUT_COLUMNS = ("batch_id", "items", "shared", "vetoed")


def screen_batches(
    entries: DataFrame, accounts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add the batch's start time, ``shared`` (multi-account) flag and ``flaw`` to each entry.

    ``flaw`` holds the first entry, if any, that fails regardless of balances, and the reason. Such
    a batch rolls back whatever the state of its accounts, so it is not marked as shared.
    """
    statuses = accounts.select("account_id", "status")
    reason = first_violation([*entry_rules(policy), account_not_open_rule()]).alias(
        "reason"
    )
    violation = when(
        reason.isNotNull(), struct(col("entry_id").alias("failed_entry_id"), reason)
    )
    is_shared = F.min(violation).isNull() & (F.min("account_id") != F.max("account_id"))
    batches = (
        lookup(entries, statuses, "account_id", "left", row_id="entry_id")
        .groupBy("batch_id")
        .agg(F.min("submitted_at"), is_shared, F.min(violation))
        .toDF("batch_id", "batch_at", "shared", "flaw")
    )
    return materialise(
        lookup(entries, batches, "batch_id", row_id="entry_id"), "batch-entries"
    )


def evaluate_batches(
    screened: DataFrame, state: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return ``committed`` per screened batch, with ``failed_entry_id`` and ``reason`` on failure."""
    failures = _converged_failures(
        materialise(_build_legs(screened, policy), "legs"), state, policy
    )
    failures = failures.select(
        "batch_id", struct("failed_entry_id", "reason").alias("flaw")
    )
    return (
        screened.select("batch_id", "flaw")
        .unionByName(failures)
        .groupBy("batch_id")
        .agg(F.min("flaw").alias("flaw"))
        .select("batch_id", isnull("flaw").alias("committed"), "flaw.*")
    )


def _build_legs(screened: DataFrame, policy: Policy) -> DataFrame:
    """Build one row per leg, collecting the entries before the batch's ``flaw`` into ``items``.

    The array size is bounded by the periods spanned, regardless of batch size. A leg fails no later
    than the first cash entry over a period's limit, and cheques between two cash entries are
    aggregated into one item per month.
    """
    valid = screened.filter(
        isnull("flaw") | (col("entry_id") < col("flaw.failed_entry_id"))
    )
    entries = ledger.with_periods(valid).select(
        *_LEG_KEY,
        *("batch_at", "shared", "entry_id", "txn_type", "amount", "month"),
        when(is_type(CASH_WITHDRAWAL), col("day")).otherwise(0).alias("day"),
        isnotnull("flaw").alias("flawed"),
    )
    is_cheque = is_type(CHEQUE_DEPOSIT)
    max_rows = max(policy.withdrawals_per_day, policy.deposits_per_month) + 1
    cash = first_rows(
        entries.filter(~is_cheque), [*_LEG_KEY, "month", "day"], ["entry_id"], max_rows
    )
    relevant = cash.drop("position").unionByName(entries.filter(is_cheque))
    segment_starts = {"spell": (~is_cheque).cast("int")}
    item = struct("entry_id", "txn_type", "amount", "month", "day", "entries")
    return (
        running_totals(relevant, _LEG_KEY, ["entry_id"], segment_starts, like=screened)
        .groupBy(
            *_LEG_KEY,
            "batch_at",
            "shared",
            "flawed",
            "spell",
            "txn_type",
            "month",
            "day",
        )
        .agg(
            F.min("entry_id").alias("entry_id"),
            total("amount").alias("amount"),
            count("*").alias("entries"),
        )
        .groupBy(*_LEG_KEY, "batch_at", "shared", "flawed")
        .agg(sort_array(collect_list(item)).alias("items"))
    )


def _converged_failures(legs: DataFrame, state: DataFrame, policy: Policy) -> DataFrame:
    """Propagate vetoes between accounts until they converge, and return the failed legs."""

    def fold_legs(
        flagged_legs: DataFrame, initial_state: DataFrame, step: Callable, schema: str
    ) -> DataFrame:
        account_fold = Fold(
            "account_id", BATCH_ORDER, partial(step, policy), _LEG_INPUT_COLUMNS, schema
        )
        return account_fold.over(flagged_legs, initial_state, like=legs)

    def replay_accounts(targets: DataFrame, step: Callable, schema: str) -> DataFrame:
        accounts = targets.select("account_id").distinct()
        account_legs = lookup(
            legs, accounts, "account_id", "left_semi", row_id="batch_id"
        )
        flagged_legs = lookup(
            account_legs, vetoes, "batch_id", "left", row_id="account_id", like=legs
        )
        flagged_legs = flagged_legs.withColumn(
            "vetoed", col("flawed") | _is_vetoed("veto")
        ).drop("veto")
        return fold_legs(
            flagged_legs, state.join(accounts, "account_id", "left_semi"), step, schema
        )

    initial_legs = legs.withColumn("vetoed", col("flawed"))
    leg_results = fold_legs(initial_legs, state, steps.try_leg, steps.LEG_OUTPUT_SCHEMA)
    failures = materialise(_failed_legs(leg_results), "failures")
    vetoes = _derive_vetoes(failures).limit(0)
    get_groups = cache(partial(batch_forecasts.linked_accounts, legs))
    stale_count, stall_count = math.inf, 0
    while True:
        new_vetoes = _derive_vetoes(failures)
        stale_legs = _find_stale_legs(legs, failures, vetoes, new_vetoes)
        previous_count = stale_count
        stale_count = stale_legs.count()
        if not stale_count:
            return failures
        if stale_count > _STALL_RATIO * previous_count:
            stall_count += 1
            if stall_count % 2:
                forecast = batch_forecasts.forecast_by_dependencies(
                    legs, replay_accounts
                )
            else:
                forecast = batch_forecasts.forecast_sequentially(
                    legs, stale_legs, get_groups(), replay_accounts, policy
                )
            new_vetoes = _override_vetoes(new_vetoes, materialise(forecast, "forecast"))
            stale_legs = _find_stale_legs(legs, failures, vetoes, new_vetoes)
        vetoes, stale_accounts = new_vetoes, stale_legs.select("account_id").distinct()
        retained = lookup(
            failures, stale_accounts, "account_id", "left_anti", row_id="batch_id"
        )
        recomputed = _failed_legs(
            replay_accounts(stale_accounts, steps.try_leg, steps.LEG_OUTPUT_SCHEMA)
        )
        failures = materialise(retained.unionByName(recomputed), "failures")


def _failed_legs(leg_results: DataFrame) -> DataFrame:
    return leg_results.filter(isnotnull("reason")).select(
        *_LEG_KEY, "shared", "failed_entry_id", "reason"
    )


def _derive_vetoes(failures: DataFrame) -> DataFrame:
    """Build a ``veto`` per failed shared batch, recording the account if exactly one failed."""
    failed_account = when(count("*") == 1, F.min("account_id")).alias("blamed")
    return (
        failures.filter("shared")
        .groupBy("batch_id")
        .agg(struct(failed_account).alias("veto"))
    )


def _is_vetoed(veto_col: str) -> Column:
    """Check for another account's veto. Self-vetoes are ignored so a leg commits once it passes."""
    return isnotnull(veto_col) & ~col(veto_col)["blamed"].eqNullSafe(col("account_id"))


def _override_vetoes(vetoes: DataFrame, forecast: DataFrame) -> DataFrame:
    predicted = forecast.filter("undone").select(
        "batch_id", struct("blamed").alias("veto")
    )
    return materialise(
        vetoes.join(forecast, "batch_id", "left_anti").union(predicted), "vetoes"
    )


def _find_stale_legs(
    legs: DataFrame, failures: DataFrame, old: DataFrame, new: DataFrame
) -> DataFrame:
    """Find passing legs whose veto status differs between the old and new vetoes."""
    combined = old.toDF("batch_id", "old").unionByName(
        new.toDF("batch_id", "new"), True
    )
    paired = combined.groupBy("batch_id").agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    changed = paired.filter(~col("old").eqNullSafe(col("new")))
    shared_legs = legs.filter("shared").select(*_LEG_KEY, "batch_at")
    affected = lookup(shared_legs, changed, "batch_id", row_id="account_id")
    stale = affected.filter(_is_vetoed("old") != _is_vetoed("new")).join(
        failures, _LEG_KEY, "left_anti"
    )
    return materialise(stale.select(*shared_legs.columns), "misjudged")
