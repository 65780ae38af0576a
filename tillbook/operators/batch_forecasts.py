"""Outcome forecasts for interdependent batches, used by ``atomic.evaluate_batches``.

A forecast has the columns ``batch_id``, ``undone`` (whether the batch will roll back) and
``blamed`` (the failing account, if there is exactly one). Forecasts only seed the next evaluation
of the legs, so an incorrect one costs an extra pass but never changes the result.
"""

from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from decimal import localcontext
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, posexplode, size, struct

from tillbook.functions.codes import OPEN
from tillbook.functions.money import DECIMAL_DIGITS, WIDE_MONEY
from tillbook.operators import steps
from tillbook.operators.batches import earliest_batches
from tillbook.policy import Policy
from tillbook.skew import lookup
from tillbook.skew.chains import follow_chains
from tillbook.skew.components import connected_components
from tillbook.skew.state import State, Trial
from tillbook.sources.scratch import materialise

BATCH_ORDER = ("batch_at", "batch_id")

# Folds over all legs of the accounts in a DataFrame, given a step function and its output schema.
Attempt = Callable[[DataFrame, Callable, str], DataFrame]

# Number of preceding shared legs on the same account to check for dependencies.
_LOOKBACK_LEGS = 8

_PROBE_SCHEMA = (
    "failed boolean, pivots array<struct<parent: bigint, was_kept: boolean>>"
)
_OBSERVATION_SCHEMA = (
    f"met array<struct<name: string, part: bigint, number: {WIDE_MONEY}>>"
)
_FORECAST_SCHEMA = "batch_id bigint, undone boolean, blamed bigint"


def forecast_by_dependencies(legs: DataFrame, replay_accounts: Attempt) -> DataFrame:
    """Forecast the batches whose outcome will flip because a dependency's outcome has flipped.

    A batch depends on an earlier one, its *pivot*, if flipping the pivot's outcome would flip its
    own. The two outcomes are either equal (e.g. the pivot funds the batch) or opposite (e.g. both
    compete for the same funds). Pointer jumping counts the inversions between each batch and a
    root with no dependencies, for chains of any length.
    """
    probes = replay_accounts(legs.filter("shared"), _probe_leg, _PROBE_SCHEMA)
    failed = col("failed")
    has_pivots = size("pivots") > 0
    probes = probes.filter(col("shared") & (failed | has_pivots))
    probes = materialise(
        probes.select("batch_id", "account_id", "failed", "pivots"), "probes"
    )
    batches = probes.groupBy("batch_id").agg(
        bool_or(failed).alias("fails"), bool_and(has_pivots).alias("may_turn")
    )
    batches = materialise(batches, "probed-batches")
    links = materialise(_likeliest_pivots(probes, batches), "batch-links")

    roots = batches.select(
        col("batch_id").alias("root"), col("fails").alias("root_fails")
    )
    resolved = lookup(follow_chains(links), roots, "root", "left", row_id="node")
    rolled_back = col("root_fails").eqNullSafe(True) != (col("distance") % 2 == 1)
    return (
        resolved.select("node", rolled_back.alias("undone"))
        .join(links, "node")
        .filter(col("undone") != col("fails"))
        .select(
            col("node").alias("batch_id"), "undone", col("account_id").alias("blamed")
        )
    )


def linked_accounts(legs: DataFrame) -> DataFrame:
    """Map each ``account_id`` in a shared batch to its connected component, as ``group``."""
    shared_legs = legs.filter("shared").select("batch_id", col("account_id").alias("a"))
    min_accounts = shared_legs.groupBy("batch_id").agg(F.min("a").alias("b"))
    groups = connected_components(
        lookup(shared_legs, min_accounts, "batch_id", row_id="a").select("a", "b")
    )
    return groups.toDF("account_id", "group")


def forecast_sequentially(
    legs: DataFrame,
    stale_legs: DataFrame,
    groups: DataFrame,
    replay_accounts: Attempt,
    policy: Policy,
) -> DataFrame:
    """Forecast a bounded chunk of each group exactly, starting at its first stale batch.

    This handles batches with multiple dependencies, which a single chain cannot model. Groups are
    simulated in parallel, each from the balances and counters that its legs observed.
    """
    sort_key = struct(*BATCH_ORDER)
    first_stale = stale_legs.groupBy("account_id").agg(F.min(sort_key).alias("start"))
    starts = (
        first_stale.join(groups, "account_id")
        .groupBy("group")
        .agg(F.min("start").alias("start"))
    )
    members = materialise(
        lookup(groups, starts, "group", row_id="account_id"), "group-members"
    )
    remaining = lookup(
        legs.filter(~col("flawed")), members, "account_id", row_id="batch_id"
    )
    remaining = remaining.filter(sort_key >= col("start")).select(
        "group", "account_id", *BATCH_ORDER
    )
    chunk = earliest_batches(materialise(remaining, "legs-ahead"), BATCH_ORDER)
    chunk = materialise(chunk.drop("batch_at"), "stretch")
    return (
        replay_accounts(chunk, _observe_leg, _OBSERVATION_SCHEMA)
        .join(chunk, ["account_id", "batch_id"])
        .select("group", *BATCH_ORDER, "account_id", "items", "met")
        .repartition("group")
        .sortWithinPartitions("group", *BATCH_ORDER)
        .mapInArrow(partial(_simulate_groups, policy), _FORECAST_SCHEMA)
    )


def _likeliest_pivots(probes: DataFrame, batches: DataFrame) -> DataFrame:
    """Link each batch to one pivot: one that just flipped, or else the latest that could flip."""
    fails = col("fails")
    was_committed = col("was_kept")
    candidates = lookup(
        probes, batches.filter("may_turn"), "batch_id", row_id="account_id"
    )
    edges = (
        candidates.filter(col("failed") == fails)
        .select(
            "batch_id",
            "account_id",
            "fails",
            posexplode("pivots").alias("recency", "pivot"),
        )
        .select("batch_id", "account_id", "fails", "recency", "pivot.*")
    )
    parents = batches.toDF("parent", "parent_fails", "parent_may_turn")
    flipped = col("parent_fails").eqNullSafe(True) == was_committed
    inversion = (fails == was_committed).cast("int").alias("distance")
    link = struct(
        flipped.alias("turned"), "recency", "parent", inversion, "account_id", "fails"
    )
    return (
        lookup(
            materialise(edges, "batch-edges"),
            parents,
            "parent",
            "left",
            row_id="batch_id",
        )
        .filter(flipped | col("parent_may_turn"))
        .groupBy(col("batch_id").alias("node"))
        .agg(F.max(link).alias("link"))
        .select("node", "link.*")
    )


def _probe_leg(policy: Policy, state: State, leg) -> tuple:
    """Evaluate a leg like ``steps.try_leg``, and find its pivots by flipping recent legs' outcomes."""
    trial, pivots = Trial(state), []
    failed = bool(steps.find_first_failure(policy, trial, leg.items))
    if leg.shared:
        recent_legs = state.notes.setdefault("legs", deque(maxlen=_LOOKBACK_LEGS))
        for batch_id, was_committed, prior_trial in recent_legs:
            flipped_trial = prior_trial.again(-1 if was_committed else 1)
            if (
                bool(steps.find_first_failure(policy, flipped_trial, leg.items))
                != failed
            ):
                pivots.append((batch_id, was_committed))
        if not failed:
            recent_legs.append((leg.batch_id, not leg.vetoed, trial))
    if not (failed or leg.vetoed):
        trial.commit()
    return failed, pivots


def _observe_leg(policy: Policy, state: State, leg) -> tuple:
    """Run ``steps.try_leg`` and return a snapshot of the prior state the leg could depend on."""
    state_keys = {("cleared_balance", 0)}
    for item in leg.items:
        state_keys |= {(name, item["month"]) for name in ("txns", "deposits")}
        state_keys |= {(name, item["day"]) for name in ("withdrawals", "withdrawn")}
    snapshot = [(*key, state.tally(*key)) for key in sorted(state_keys)]
    steps.try_leg(policy, state, leg)
    return (snapshot,)


def _simulate_groups(
    policy: Policy, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    all_legs = (leg for batch in batches for leg in batch.to_pylist())
    for _, legs in groupby(all_legs, itemgetter("group")):
        with localcontext(prec=DECIMAL_DIGITS):
            batch_ids, rolled_back, failed_accounts = zip(
                *_simulate_batches(policy, legs)
            )
        failed_accounts = pa.array(failed_accounts, pa.int64())
        yield pa.record_batch(
            {"batch_id": batch_ids, "undone": rolled_back, "blamed": failed_accounts}
        )


def _simulate_batches(policy: Policy, all_legs: Iterable[dict]) -> Iterator[tuple]:
    states: dict[int, State] = defaultdict(lambda: State({("status", 0): OPEN}))
    for batch_id, legs in groupby(all_legs, itemgetter("batch_id")):
        trials, failed_accounts = [], []
        for leg in legs:
            state = states[leg["account_id"]]
            # Seed each value from its first snapshot, which reflects the state before this chunk.
            for value in leg["met"]:
                state.read(value["name"], value["part"], value["number"])
            trials.append(Trial(state))
            if steps.find_first_failure(policy, trials[-1], leg["items"]):
                failed_accounts.append(leg["account_id"])
        if not failed_accounts:
            for trial in trials:
                trial.commit()
        yield batch_id, bool(failed_accounts), (
            failed_accounts[0] if len(failed_accounts) == 1 else None
        )
