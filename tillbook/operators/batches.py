"""Atomic posting of multi-account batches.

The result is equivalent to posting the batches sequentially: rolling back a batch on one account
changes the balance that later batches see there, which in turn affects other accounts.

Outcomes are computed in parallel by iteratively tightening bounds. A *leg* is the part of a batch
that affects one account. Its starting balance lies between a worst case, in which every unresolved
earlier debit commits and no credit does, and the opposite best case. A batch commits if all its
legs pass in the worst case, and rolls back if any leg fails even in the best case. Each outcome
tightens the remaining bounds, and only unresolved legs carry over to the next pass. Bounds converge
slowly on long dependency chains. In that case, unresolved batches are split into groups that share
no at-risk account. The groups run in parallel, each simulating a bounded chunk of batches in order.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from decimal import Decimal, localcontext
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from tillbook.functions.codes import CASH_WITHDRAWAL, OPEN, TXN_TYPES, is_type
from tillbook.functions.money import (
    DECIMAL_DIGITS,
    or_zero,
    signed_amount,
    total,
    to_wide_money,
)
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.skew import lookup, running_totals
from tillbook.skew.components import connected_components
from tillbook.skew.slices import task_rows
from tillbook.sources.scratch import materialise

# A pass has stalled if it leaves more than this fraction of the legs unresolved. Each group's
# earliest batches are then simulated in order, up to this multiple of the normal rows per task.
STALL_RATIO = 0.75
STALLED_TASKS = 25

_LEG_COLUMNS = ("batch_id", "account_id", "change", "slack")


def replay_batches(
    entries: DataFrame, accounts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per batch with ``entry_count``, ``committed`` and any ``failed_entry_id``.

    Batches are ordered by ``batch_id`` and entries by ``entry_id``. An entry needs an open account,
    a known type and a non-negative amount. A withdrawal must not breach the policy's balance floor.
    """
    changes = materialise(
        _entry_balance_changes(entries, accounts, policy), "batch-steps"
    )
    outcomes = _decide(changes)

    # Once the outcomes are known, the balance at each entry is a simple running total.
    committed = outcomes.filter("committed")
    joined = lookup(changes, committed, "batch_id", "left", row_id="entry_id")
    totals = {"earlier": _amount_if(col("committed"), col("change"))}
    with_totals = running_totals(
        joined, ["account_id"], ["batch_id", "entry_id"], totals, like=changes
    )
    fails = isnull("committed") & (~col("sound") | (col("slack") + col("earlier") < 0))
    return with_totals.groupBy("batch_id").agg(
        count("*").alias("entry_count"),
        (count("committed") > 0).alias("committed"),
        F.min(when(fails, col("entry_id"))).alias("failed_entry_id"),
    )


def earliest_batches(legs: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the legs of the earliest whole batches per ``group`` that fit in one sequential task."""
    sizes = legs.groupBy("group", *order).count()
    cumulative = running_totals(
        sizes, ["group"], order, {"so_far": col("count")}, like=legs
    )
    earliest = cumulative.filter(
        col("so_far") <= STALLED_TASKS * task_rows(legs.sparkSession)
    )
    return lookup(
        legs, earliest.select("batch_id"), "batch_id", "left_semi", row_id="account_id"
    )


def _entry_balance_changes(
    entries: DataFrame, accounts: DataFrame, policy: Policy
) -> DataFrame:
    """Compute each entry's balance ``change`` and ``sound`` flag (valid apart from the funds check).

    A withdrawal's ``slack`` is the headroom left above the balance floor if its batch ran first.
    """
    is_withdrawal = is_type(CASH_WITHDRAWAL)
    is_valid = (
        (col("status") == OPEN)
        & is_type(*TXN_TYPES)
        & (col("amount") >= 0)
        & ~(is_withdrawal & isnull("cleared_balance"))
    )
    leg_totals = running_totals(
        entries, ["batch_id", "account_id"], ["entry_id"], {"so_far": signed_amount()}
    )
    balances = accounts.select("account_id", "status", "cleared_balance")
    slack = col("cleared_balance") + col("so_far") - policy.withdrawal_floor
    return lookup(
        leg_totals, balances, "account_id", "left", row_id="entry_id", like=entries
    ).select(
        "batch_id",
        "entry_id",
        "account_id",
        signed_amount().alias("change"),
        is_valid.eqNullSafe(True).alias("sound"),
        to_wide_money(when(is_withdrawal, slack)).alias("slack"),
    )


def _decide(changes: DataFrame) -> DataFrame:
    """Return ``batch_id`` and ``committed`` for batches that can fail only on insufficient funds."""
    legs = changes.groupBy("batch_id", "account_id").agg(
        total("change").alias("change"), F.min("slack").alias("slack")
    )
    invalid_batches = changes.filter(~col("sound")).select(
        "batch_id", lit(False).alias("committed")
    )
    legs = _unresolved_legs(materialise(legs, "batch-legs"), invalid_batches.distinct())
    outcomes = []
    unresolved_count = legs.count()
    stalled = False
    while unresolved_count or not outcomes:
        # The earliest unresolved batch has equal bounds, so every bounds pass makes progress.
        if stalled:
            outcomes.append(
                _verdicts_in_order(
                    earliest_batches(_with_conflict_groups(legs), ["batch_id"])
                )
            )
        else:
            outcomes.append(_verdicts_by_bounds(legs))
        legs = _unresolved_legs(legs, outcomes[-1])
        previous_count = unresolved_count
        unresolved_count = legs.count()
        stalled = not stalled and unresolved_count > STALL_RATIO * previous_count
    return reduce(DataFrame.unionByName, outcomes)


def _unresolved_legs(legs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return unresolved legs with ``may_fail`` and ``must_fail`` flags derived from their bounds.

    Balance changes from newly committed legs are added to the slack of the account's later legs.
    """
    is_unresolved = isnull("committed")
    debit = least("change", lit(0))
    credit = greatest("change", lit(0))
    totals = {
        "kept": _amount_if(col("committed"), col("change")),
        "worst": _amount_if(is_unresolved, debit),
        "best": _amount_if(is_unresolved, credit),
    }
    joined = lookup(legs, outcomes, "batch_id", "left", row_id="account_id")
    bounded = (
        running_totals(joined, ["account_id"], ["batch_id"], totals, like=legs)
        .filter(is_unresolved)
        .withColumn("slack", to_wide_money(col("slack") + col("kept")))
        .select(
            *_LEG_COLUMNS,
            (col("slack") + col("worst") - debit < 0).alias("may_fail"),
            (col("slack") + col("best") - credit < 0).alias("must_fail"),
        )
    )
    return materialise(bounded, "batch-legs")


def _verdicts_by_bounds(legs: DataFrame) -> DataFrame:
    outcome = when(count_if("must_fail") > 0, False).when(
        count_if("may_fail") == 0, True
    )
    resolved = legs.groupBy("batch_id").agg(outcome.alias("committed")).dropna()
    return materialise(resolved, "batch-verdicts")


def _with_conflict_groups(legs: DataFrame) -> DataFrame:
    """Return the legs on at-risk accounts, with their batch's connected component as ``group``."""
    at_risk = (
        legs.filter("may_fail").groupBy("account_id").agg(F.min("batch_id").alias("b"))
    )
    linked = lookup(
        legs.select(*_LEG_COLUMNS), at_risk, "account_id", row_id="batch_id"
    )
    linked = materialise(linked, "batch-links")
    groups = connected_components(linked.select(col("batch_id").alias("a"), "b"))
    groups = groups.withColumnRenamed("node", "batch_id")
    grouped = lookup(linked, groups, "batch_id", "left", row_id="account_id")
    group = coalesce("component", "batch_id").alias("group")
    return materialise(grouped.select(*_LEG_COLUMNS, group), "batch-groups")


def _verdicts_in_order(legs: DataFrame) -> DataFrame:
    """Simulate each group's batches sequentially. The caller must limit the size of each group."""
    sorted_legs = legs.repartition("group").sortWithinPartitions("group", "batch_id")
    resolved = sorted_legs.mapInArrow(
        _simulate_groups, "batch_id bigint, committed boolean"
    )
    return materialise(resolved, "batch-verdicts")


def _simulate_groups(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    all_legs = (leg for batch in batches for leg in batch.to_pylist())
    for _, legs in groupby(all_legs, itemgetter("group")):
        with localcontext(prec=DECIMAL_DIGITS):
            batch_ids, outcomes = zip(*_simulate_batches(legs))
        yield pa.record_batch({"batch_id": batch_ids, "committed": outcomes})


def _simulate_batches(all_legs: Iterable[dict]) -> Iterable[tuple[int, bool]]:
    net_changes: dict[int, Decimal] = defaultdict(Decimal)
    for batch_id, group in groupby(all_legs, itemgetter("batch_id")):
        legs = list(group)
        committed = all(
            leg["slack"] is None or leg["slack"] + net_changes[leg["account_id"]] >= 0
            for leg in legs
        )
        if committed:
            for leg in legs:
                net_changes[leg["account_id"]] += leg["change"]
        yield batch_id, committed


def _amount_if(condition: Column, amount: Column) -> Column:
    return or_zero(when(condition, amount))
