"""Delete master table rows while preserving referential integrity."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from tillbook.functions.codes import CODE_COLUMNS, normalise_code
from tillbook.skew import lookup
from tillbook.skew.joins import fits_broadcast
from tillbook.skew.sieve import apply_bloom_filter
from tillbook.sources.schemas import DEPENDENTS, TABLES, get_key_column
from tillbook.sources.scratch import materialise


def validate_deletes(
    requests: DataFrame, tables: Mapping[str, DataFrame], atomic: bool = True
) -> DataFrame:
    """Return an ``outcome`` per request and key, each validated against the unmodified ``tables``.

    The outcome is NOT_FOUND, IN_USE or DELETED. If ``atomic`` and any key is IN_USE, the other
    deletes in the same request are CANCELLED.
    """
    outcomes_by_master = (
        _validate_keys(requests, master, tables) for master in DEPENDENTS
    )
    outcomes = reduce(DataFrame.unionByName, outcomes_by_master)
    if not atomic:
        return outcomes

    outcomes = materialise(outcomes, "delete-keys")
    blocked_requests = (
        outcomes.filter(col("outcome") == "IN_USE").select("request_id").distinct()
    )
    blocked_flags = blocked_requests.withColumn("blocked", lit(True))
    is_cancelled = col("blocked") & (col("outcome") == "DELETED")
    return (
        lookup(outcomes, blocked_flags, "request_id", "left", row_id="key_value")
        .withColumn(
            "outcome", when(is_cancelled, "CANCELLED").otherwise(col("outcome"))
        )
        .drop("blocked")
    )


def without_deleted(rows: DataFrame, master: str, outcomes: DataFrame) -> DataFrame:
    """Remove deleted rows from a master table. Its codes need not be normalised."""
    key = get_key_column(master)
    deleted = outcomes.filter(
        (col("table_name") == master) & (col("outcome") == "DELETED")
    )
    deleted_keys = deleted.select(
        col("key_value").try_cast(TABLES[master][key]).alias("gone")
    ).distinct()
    join_key = normalise_code(key) if key in CODE_COLUMNS else col(key)
    return rows.join(deleted_keys, join_key == col("gone"), "left_anti")


def _validate_keys(
    requests: DataFrame, master: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    key = get_key_column(master)
    requested_keys = requests.select("request_id", key).dropna().distinct()
    foreign_keys = (
        tables[name].select(key, lit(False).alias("own")) for name in DEPENDENTS[master]
    )
    all_keys = reduce(
        DataFrame.union,
        foreign_keys,
        tables[master].select(key, lit(True).alias("own")),
    )
    # A small master needs no Bloom filter: partial aggregation already leaves few rows per task.
    if not fits_broadcast(tables[master]):
        all_keys = apply_bloom_filter(all_keys, requests, [key])
    key_status = (
        all_keys.groupBy(key)
        .agg(F.max("own").alias("found"), (~F.min("own")).alias("used"))
        .filter("found")
    )
    outcome = when(isnull("found"), "NOT_FOUND").when(col("used"), "IN_USE")
    return lookup(requested_keys, key_status, key, "left", row_id="request_id").select(
        "request_id",
        lit(master).alias("table_name"),
        col(key).cast("string").alias("key_value"),
        outcome.otherwise("DELETED").alias("outcome"),
    )
