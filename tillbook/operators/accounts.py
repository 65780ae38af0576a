"""Account lifecycle: opening, updates, balance repairs, inactivity and closure."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from tillbook.functions.codes import CLOSED, INOPERATIVE, OPEN
from tillbook.functions.money import or_zero, to_stored_money, to_wide_money
from tillbook.functions.periods import months_since
from tillbook.functions.rules import (
    Rule,
    balance_order_rule,
    product_minimum_rule,
    first_violation,
)
from tillbook.operators.changes import (
    append_rows,
    apply_updates,
    default_date,
    differs,
    last_changes,
    flag_unknown_keys,
)
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.skew import earlier_values, first_rows, lookup, number_rows
from tillbook.sources.schemas import ACCOUNT_COLUMNS, ACCOUNT_FIELDS
from tillbook.sources.scratch import materialise

CHANGE_ORDER = ("changed_at", "change_id")

_ACCOUNT_FIELDS = ("account_id", "holder_name", "address", "branch_id", "product_id")


def validate_openings(
    changes: DataFrame,
    accounts: DataFrame,
    branches: DataFrame,
    products: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return openings with a rejection ``reason``, or null. Rejected ones don't reserve an id."""
    violation = first_violation([balance_order_rule(), product_minimum_rule(policy)])
    error = coalesce(when(isnull("account_id"), "MISSING_ID"), "unknown_key", violation)
    master_tables = {"branch_id": branches, "product_id": products}
    checked = flag_unknown_keys(_openings(changes), "change_id", **master_tables)
    openings = checked.withColumn("defect", error)
    valid_openings = openings.filter(isnull("defect")).select(
        "account_id", *CHANGE_ORDER
    )
    accepted = (
        first_rows(valid_openings, ["account_id"], CHANGE_ORDER, 1)
        .join(accounts, "account_id", "left_anti")
        .select("change_id", lit(True).alias("gets_id"))
    )
    reason = coalesce("defect", when(isnull("gets_id"), "DUPLICATE_ID"))
    validated = openings.join(accepted, "change_id", "left")
    return validated.select(*changes.columns, reason.alias("reason"))


def validate_closures(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Validate each closure request independently against the stored balances."""
    requests = changes.filter(~col("is_opening") & (col("status") == CLOSED))
    stored = accounts.select(
        "account_id",
        "status",
        lit(True).alias("known"),
        to_wide_money(col("uncleared_balance") - col("cleared_balance")).alias(
            "in_transit"
        ),
    )
    violation = first_violation(
        [
            Rule("UNKNOWN_ACCOUNT", isnull("known")),
            Rule("CHEQUES_IN_TRANSIT", col("in_transit") != 0),
        ]
    )
    request_keys = requests.select("change_id", "account_id")
    return lookup(
        request_keys, stored, "account_id", "left", row_id="change_id"
    ).select(
        "change_id",
        "account_id",
        coalesce(violation, lit("CLOSED")).alias("outcome"),
        "in_transit",
        when(violation.isNull(), CLOSED).otherwise(col("status")).alias("status_after"),
    )


def upsert_accounts(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into the account master, adding an ``inserted`` flag and ``update_count``.

    A new account is inserted from its first opening, and only later updates apply to it.
    Nothing is validated, and an update never creates an account.
    """
    inserted, updates = _effective_changes(accounts, changes)
    latest = last_changes(updates, "account_id", CHANGE_ORDER, *ACCOUNT_FIELDS)

    base_rows = accounts.select(
        *ACCOUNT_COLUMNS, lit(False).alias("inserted")
    ).unionByName(inserted.select(*ACCOUNT_COLUMNS, lit(True).alias("inserted")))
    merged = base_rows.alias("start").join(latest.alias("latest"), "account_id", "left")
    return merged.select(
        "account_id",
        *(
            coalesce(f"latest.{name}", f"start.{name}").alias(name)
            for name in ACCOUNT_FIELDS
        ),
        "inserted",
        or_zero("change_count").alias("update_count"),
    )


def history(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of the changes that ``upsert_accounts`` applies.

    ``valid_from`` is null for an existing account's first ``version``, and ``valid_to`` is null
    for the current one. No-op updates don't create a version.
    """
    inserted, updates = _effective_changes(accounts, changes)
    base_rows = accounts.select(*ACCOUNT_COLUMNS, lit(True).alias("is_opening"))
    events = base_rows.unionByName(
        inserted.unionByName(updates), allowMissingColumns=True
    )
    events = events.withColumn("opens", when(col("is_opening"), True))
    old_cols = {"exists": "opens"} | {f"old_{name}": name for name in ACCOUNT_FIELDS}
    new_cols = {f"new_{name}": coalesce(name, f"old_{name}") for name in ACCOUNT_FIELDS}
    changed = (
        earlier_values(
            materialise(events, "events"), ["account_id"], CHANGE_ORDER, old_cols
        )
        .withColumns(new_cols)
        .filter(col("is_opening") | (col("exists") & differs(*ACCOUNT_FIELDS)))
        .select(
            "account_id",
            *CHANGE_ORDER,
            *(col(f"new_{n}").alias(n) for n in ACCOUNT_FIELDS),
        )
    )
    changed = materialise(changed, "versions")
    versions = number_rows(changed, ["account_id"], CHANGE_ORDER, "version")
    end_times = versions.selectExpr(
        "account_id", "version - 1 AS version", "changed_at AS valid_to"
    )
    keys = ["account_id", "version"]
    valid_from = col("changed_at").alias("valid_from")
    return versions.join(end_times, keys, "left").select(
        *keys, valid_from, "valid_to", *ACCOUNT_FIELDS
    )


def last_field_updates(changes: DataFrame) -> DataFrame:
    """Return the sort key of the latest update that sets each field, per updated account."""
    sort_key = struct(*CHANGE_ORDER)
    aggs = (
        F.max(when(isnotnull(name), sort_key)).alias(name) for name in ACCOUNT_FIELDS
    )
    return changes.filter(~col("is_opening")).groupBy("account_id").agg(*aggs)


def mask_superseded_fields(changes: DataFrame, applied_updates: DataFrame) -> DataFrame:
    """Null out update fields superseded by a later update, according to ``last_field_updates``."""
    aggs = (F.max(name).alias(f"last_{name}") for name in ACCOUNT_FIELDS)
    latest = applied_updates.groupBy("account_id").agg(*aggs)

    def null_if_superseded(name: str) -> Column:
        is_superseded = ~col("is_opening") & (
            struct(*CHANGE_ORDER) < col(f"last_{name}")
        )
        return when(is_superseded, None).otherwise(col(name))

    return (
        lookup(changes, latest, "account_id", "left", row_id="change_id")
        .withColumns({name: null_if_superseded(name) for name in ACCOUNT_FIELDS})
        .select(*changes.columns)
    )


def with_openings(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Append the openings in ``changes`` to the account master, without validation."""
    return append_rows(accounts, _openings(changes))


def with_updates(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the updates in ``changes`` to the account master in order, without validation."""
    updates = changes.filter(~col("is_opening"))
    latest = last_changes(updates, "account_id", CHANGE_ORDER, *ACCOUNT_FIELDS)
    return apply_updates(accounts, latest, "account_id")


def balance_repairs(accounts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return accounts whose uncleared balance is below the cleared one, with its repaired value."""
    return accounts.filter(balance_order_rule().broken).select(
        "account_id",
        "cleared_balance",
        col("uncleared_balance").alias("old_uncleared_balance"),
        to_wide_money(col("cleared_balance") + policy.repair_margin).alias(
            "new_uncleared_balance"
        ),
    )


def repair_balances(accounts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Apply the corrections reported by ``balance_repairs`` to the account master."""
    repaired = to_stored_money(col("cleared_balance") + policy.repair_margin)
    uncleared = when(balance_order_rule().broken, repaired).otherwise(
        col("uncleared_balance")
    )
    return accounts.withColumn("uncleared_balance", uncleared)


def newly_inoperative(
    accounts: DataFrame, log: DataFrame, as_of: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return open accounts that have been idle long enough to be marked inoperative."""
    return (
        _with_idle_months(accounts, log, as_of)
        .filter(col("idle_months") >= policy.inoperative_after_months)
        .select("account_id", "last_active_at", "idle_months")
        .withColumn("new_status", lit(INOPERATIVE))
    )


def inoperative_next_month(
    accounts: DataFrame, log: DataFrame, as_of: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return open accounts that will be marked inoperative next month unless they transact."""
    return (
        _with_idle_months(accounts, log, as_of)
        .filter(col("idle_months") == policy.inoperative_after_months - 1)
        .select(*_ACCOUNT_FIELDS, "last_active_at")
    )


def filter_by_min_age(accounts: DataFrame, as_of: date, min_months: int) -> DataFrame:
    """Return accounts of any status opened at least ``min_months`` month boundaries ago."""
    with_age = accounts.select(
        *_ACCOUNT_FIELDS, months_since("opened_at", as_of).alias("months_open")
    )
    return with_age.filter(col("months_open") >= min_months)


def _openings(changes: DataFrame) -> DataFrame:
    return default_date(changes.filter("is_opening"), "opened_at", "changed_at")


def _effective_changes(
    accounts: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each new account's first opening, and all updates except those that precede it."""
    sort_key = struct(*CHANGE_ORDER)
    openings = _openings(changes).filter(isnotnull("account_id"))
    inserted = first_rows(openings, ["account_id"], CHANGE_ORDER, 1).join(
        accounts, "account_id", "left_anti"
    )
    opening_keys = inserted.select("account_id", sort_key.alias("opening"))
    updates = lookup(
        changes.filter(~col("is_opening")),
        opening_keys,
        "account_id",
        "left",
        row_id="change_id",
    ).filter(isnull("opening") | (sort_key > col("opening")))
    return inserted.drop("position"), updates.drop("opening")


def _with_idle_months(accounts: DataFrame, log: DataFrame, as_of: date) -> DataFrame:
    """Return open accounts with months idle since their latest transaction, or else opening."""
    latest = log.groupBy("account_id").agg(F.max("txn_ts").alias("last_txn_at"))
    return (
        accounts.filter(col("status") == OPEN)
        .join(latest, "account_id", "left")
        .withColumn("last_active_at", coalesce("last_txn_at", "opened_at"))
        .withColumn("idle_months", months_since("last_active_at", as_of))
    )
