"""Incremental aggregation of the transaction log by account, month and type.

A summary row is shaped like a transaction, with the group's total ``amount`` and latest
``txn_ts``. It also holds the transaction count (``txns``) and non-null amount count (``amounts``).
A correction adds the new values and reverses the old ones with negated metrics, so the summary
is maintained by appending, and reports that aggregate whole months can read it just like the log.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from tillbook.functions.money import or_zero, total, to_wide_money
from tillbook.functions.periods import month_of

_DIMENSION_COLUMNS = ("account_id", "txn_type", "txn_ts")
_METRIC_COLUMNS = ("txns", "amounts", "amount")


def with_weights(txns: DataFrame) -> DataFrame:
    """Add per-row ``txns`` and ``amounts`` counts. Summary rows are returned unchanged."""
    if "txns" in txns.columns:
        return txns
    counts = {"txns": lit(1), "amounts": isnotnull("amount")}
    return txns.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )


def added(txns: DataFrame) -> DataFrame:
    """Project transactions or summary rows onto the summary schema."""
    return (
        with_weights(txns)
        .select(*_DIMENSION_COLUMNS, *_METRIC_COLUMNS)
        .withColumn("amount", to_wide_money(col("amount")))
    )


def build_reversals(txns: DataFrame) -> DataFrame:
    """Return rows with negated metrics that offset the given transactions or summary rows."""
    return added(txns).withColumns({name: -col(name) for name in _METRIC_COLUMNS})


def build_correction_deltas(old_txns: DataFrame, new_txns: DataFrame) -> DataFrame:
    """Return delta rows that reverse the old transaction values and add the new ones."""
    return added(new_txns).unionByName(build_reversals(old_txns))


def summarise(txns: DataFrame) -> DataFrame:
    """Aggregate by account, month and type, keeping null keys and dropping all-zero groups."""
    counts = (F.sum(name).alias(name) for name in ("txns", "amounts"))
    return (
        with_weights(txns)
        .groupBy("account_id", "txn_type", month_of("txn_ts"))
        .agg(F.max("txn_ts").alias("txn_ts"), *counts, total("amount").alias("amount"))
        .filter((col("txns") != 0) | (col("amounts") != 0) | (or_zero("amount") != 0))
        .select(*_DIMENSION_COLUMNS, *_METRIC_COLUMNS)
    )
