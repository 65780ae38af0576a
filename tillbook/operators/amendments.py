"""Amendments to the amount or type of logged transactions. Null leaves a field unchanged."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, isnull, lit, when

from tillbook.functions.codes import TXN_TYPES, is_teller
from tillbook.functions.money import signed_amount, total
from tillbook.functions.rules import lacks_cheque_details
from tillbook.operators import ledger, steps
from tillbook.operators.changes import apply_updates, differs, last_changes
from tillbook.operators.posting import BALANCE_COLUMNS, adjust_balances
from tillbook.operators.transitions import AMENDMENT_ORDER, starting_forms
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.skew import Fold, lookup
from tillbook.skew.fold import StatePredictor, FoldShortcut
from tillbook.skew.sieve import apply_bloom_filter, split_by_bloom_filter
from tillbook.sources.schemas import TXN_COLUMNS, TXN_FIELDS
from tillbook.sources.scratch import materialise


def validate_amendments(
    amendments: DataFrame,
    log: DataFrame,
    users: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Validate each transaction's amendments in order, carrying accepted changes forward."""
    fold = Fold(
        "txn_id",
        AMENDMENT_ORDER,
        partial(steps.amend_row, policy),
        steps.AMENDMENT_INPUT_COLUMNS,
        steps.AMENDMENT_OUTPUT_SCHEMA,
        foresight=StatePredictor(partial(starting_forms, policy=policy)),
    )
    return fold.over(
        materialise(with_targets(amendments, log, users), "amendments")
    ).select(
        *amendments.columns, "reason", "amount_before", "amount_after", "txn_type_after"
    )


def post_amendments(
    amendments: DataFrame,
    tables: Mapping[str, DataFrame],
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Validate and post each account's amendments in order, against the running log and balances."""
    enriched = with_targets(amendments, tables["txn_log"], tables["bank_users"])
    enriched = materialise(ledger.with_periods(enriched), "amendments")
    state = ledger.build_initial_state(tables["accounts"], tables["txn_log"], enriched)
    step = partial(steps.post_amendment, policy)
    input_cols = (*steps.AMENDMENT_INPUT_COLUMNS, "day", "month")
    # If funds are always sufficient, the row-level rules alone predict the state exactly.
    predictor = StatePredictor(
        partial(starting_forms, policy=policy), partial(step, check_funds=False)
    )
    output_schema = steps.REPOSTING_OUTPUT_SCHEMA
    shortcut = FoldShortcut(step, input_cols)
    fold = Fold(
        "account_id",
        AMENDMENT_ORDER,
        step,
        input_cols,
        output_schema,
        shortcut,
        predictor,
    )
    return fold.over(enriched, state).select(
        *amendments.columns,
        "account_id",
        "txn_ts",
        "reason",
        "adjustment",
        "fee_change",
        *BALANCE_COLUMNS,
    )


def validate_type_changes(
    amendments: DataFrame, log: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check count limits, in order, for amendments that set a known type on a logged transaction.

    A retyped transaction stops counting towards its old type's limit. ``other_rows`` counts the
    account's other transactions of the new type in that day or month, or is null if no limit applies.
    """
    type_changes = amendments.filter(col("new_txn_type").isin(*TXN_TYPES))
    targets = get_target_rows(log, type_changes).select(
        "txn_id", "account_id", "txn_ts", "txn_type"
    )
    enriched = ledger.with_periods(
        lookup(type_changes, targets, "txn_id", row_id="amendment_id")
    )
    enriched = materialise(enriched, "amendments")
    step = partial(steps.change_type, policy)
    input_cols = steps.RETYPING_INPUT_COLUMNS
    output_schema = steps.RETYPING_OUTPUT_SCHEMA
    shortcut = FoldShortcut(step, input_cols)
    fold = Fold(
        "account_id", AMENDMENT_ORDER, step, input_cols, output_schema, shortcut
    )
    return fold.over(
        enriched, ledger.usage_to_state(ledger.compute_logged_usage(log, enriched))
    ).select(
        "amendment_id",
        "txn_id",
        "account_id",
        "txn_type_before",
        "other_rows",
        "reason",
    )


def get_target_rows(log: DataFrame, amendments: DataFrame) -> DataFrame:
    """Return the log rows referenced by at least one amendment."""
    target_ids = amendments.select("txn_id").distinct()
    return apply_bloom_filter(log, amendments, ["txn_id"]).join(
        target_ids, "txn_id", "left_semi"
    )


def with_targets(amendments: DataFrame, log: DataFrame, users: DataFrame) -> DataFrame:
    """Enrich each amendment with the fields of its target transaction needed for validation."""
    targets = get_target_rows(log, amendments).select(
        "txn_id",
        "txn_ts",
        "account_id",
        "txn_type",
        "amount",
        "user_id",
        lit(True).alias("in_log"),
        lacks_cheque_details().alias("lacks_cheque"),
    )
    teller_flags = users.select("user_id", is_teller().alias("by_teller"))
    flagged_targets = lookup(
        targets, teller_flags, "user_id", "left", row_id="txn_id"
    ).drop("user_id")
    enriched = lookup(
        amendments, flagged_targets, "txn_id", "left", row_id="amendment_id"
    )
    return enriched.withColumn("defect", when(isnull("in_log"), "UNKNOWN_TXN")).drop(
        "in_log"
    )


def corrected_rows(
    amendments: DataFrame, log: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return each amended log row's ``old_`` and ``new_`` amount and type, plus ``extra_cols``.

    Each of the two fields takes its value from the latest amendment that sets it.
    """
    latest = last_changes(
        amendments, "txn_id", AMENDMENT_ORDER, "new_amount", "new_txn_type"
    )
    return (
        apply_bloom_filter(log, amendments, ["txn_id"])
        .join(latest, "txn_id")
        .select(
            "txn_id",
            "account_id",
            *extra_cols,
            col("amount").alias("old_amount"),
            coalesce("new_amount", "amount").alias("new_amount"),
            col("txn_type").alias("old_txn_type"),
            coalesce("new_txn_type", "txn_type").alias("new_txn_type"),
            col("change_count").alias("amendment_count"),
        )
    )


def drop_unchanged(corrected: DataFrame) -> DataFrame:
    """Drop rows whose amount and type are both unchanged."""
    return corrected.filter(differs("amount", "txn_type"))


def amended_log(log: DataFrame, amendments: DataFrame) -> DataFrame:
    """Merge the amendments into the log, leaving all other values unchanged."""
    latest = last_changes(
        amendments, "txn_id", AMENDMENT_ORDER, "new_amount", "new_txn_type"
    )
    updates = latest.withColumnsRenamed(
        {"new_amount": "amount", "new_txn_type": "txn_type"}
    )
    candidates, untouched = split_by_bloom_filter(log, amendments, ["txn_id"])
    return untouched.unionByName(apply_updates(candidates, updates, "txn_id"))


def before_after_images(
    log: DataFrame, amendments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return full before and after images of the changed rows, from one materialised table."""
    other_cols = (
        name for name in TXN_FIELDS if name not in ("account_id", "amount", "txn_type")
    )
    images = materialise(
        drop_unchanged(corrected_rows(amendments, log, *other_cols)), "amended-rows"
    )

    def select_image(prefix: str) -> DataFrame:
        renames = {f"{prefix}_{name}": name for name in ("amount", "txn_type")}
        return images.withColumnsRenamed(renames).select(*TXN_COLUMNS)

    return select_image("old"), select_image("new")


def balance_adjustment() -> Column:
    """Return the net change in account balance for a row of ``corrected_rows``."""
    new, old = (
        signed_amount(f"{prefix}_txn_type", f"{prefix}_amount")
        for prefix in ("new", "old")
    )
    return new - old


def repost(accounts: DataFrame, corrected: DataFrame) -> DataFrame:
    """Return the affected accounts after reversing the original postings and applying the new ones."""
    adjustments = corrected.groupBy("account_id").agg(
        count_distinct("txn_id").alias("amended_txns"),
        total(balance_adjustment()).alias("adjustment"),
    )
    affected_accounts = adjustments.join(
        accounts.select("account_id", *BALANCE_COLUMNS), "account_id"
    )
    return adjust_balances(affected_accounts, "adjustment")


def teller_limit_breaches(
    corrected: DataFrame, users: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find corrected rows whose ``user_id`` is a teller and whose net amount change exceeds tolerance.

    This also catches a series of small corrections that each stay within the tolerance.
    """
    change = col("new_amount") - col("old_amount")
    over_tolerance = corrected.filter(
        F.abs(change) > F.abs("old_amount") * policy.teller_tolerance
    )
    tellers = users.filter(is_teller()).select("user_id")
    return lookup(
        over_tolerance, tellers, "user_id", "left_semi", row_id="txn_id"
    ).select(
        "txn_id", "account_id", "user_id", "old_amount", "new_amount", "amendment_count"
    )
