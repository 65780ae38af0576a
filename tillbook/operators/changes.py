"""Generic insert, keyed update and change audit operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tillbook.functions.money import or_zero
from tillbook.functions.rules import Rule, first_violation
from tillbook.skew import lookup, number_rows


def default_date(rows: DataFrame, column: str, written_at: Column | str) -> DataFrame:
    """Fill null dates in ``column`` with the write timestamp."""
    return rows.withColumn(column, coalesce(column, written_at))


def generate_ids(
    rows: DataFrame, table: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Assign consecutive IDs to ``rows`` by ``order``, starting after the max key in ``table``."""
    return assign_sequential_ids(
        rows, table.agg(or_zero(F.max(key))).scalar(), key, order
    )


def assign_sequential_ids(
    rows: DataFrame, last_id: Column | int, key: str, order: Sequence[str]
) -> DataFrame:
    """Assign consecutive IDs to ``rows`` by ``order``, starting after ``last_id``."""
    return number_rows(rows, [], order, key).withColumn(key, col(key) + last_id)


def append_rows(
    table: DataFrame, rows: DataFrame, key: str | None = None, order: Sequence[str] = ()
) -> DataFrame:
    """Append ``rows`` to ``table``, filling missing columns with null and dropping extra ones.

    If ``rows`` has no ``key`` column, IDs are generated by ``order`` (default: all its columns).
    """
    if key and key not in rows.columns:
        rows = generate_ids(rows, table, key, order or rows.columns)
    common_columns = [name for name in table.columns if name in rows.columns]
    return table.unionByName(rows.select(*common_columns), allowMissingColumns=True)


def flag_unknown_keys(rows: DataFrame, row_id: str, **masters: DataFrame) -> DataFrame:
    """Flag foreign key violations with a reason code in ``unknown_key``, e.g. UNKNOWN_BRANCH.

    Each keyword argument maps a foreign key column to its master table. Null keys are allowed.
    """
    joined, rules = rows, []
    for key, master in masters.items():
        master_keys = master.select(key, lit(True).alias(f"known_{key}"))
        joined = lookup(joined, master_keys, key, "left", row_id=row_id, like=rows)
        reason = f"UNKNOWN_{key.removesuffix('_id').upper()}"
        rules.append(Rule(reason, isnotnull(key) & isnull(f"known_{key}")))
    return joined.select(*rows.columns, first_violation(rules).alias("unknown_key"))


def last_changes(
    changes: DataFrame, key: str, order: Sequence[str], *fields: str
) -> DataFrame:
    """Return each field's latest non-null value and the ``change_count`` per key."""
    sort_key = struct(*order)
    latest_values = (
        max_by(name, when(isnotnull(name), sort_key)).alias(name) for name in fields
    )
    return changes.groupBy(key).agg(*latest_values, count("*").alias("change_count"))


def apply_updates(table: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Update the columns that ``table`` shares with ``updates``, which must have one row per key.

    Null values leave the existing value unchanged. Unmatched keys are ignored, not inserted.
    """
    dtypes = dict(table.dtypes)
    fields = [name for name in updates.columns if name in dtypes and name != key]
    new_values = updates.select(
        key, *(col(n).cast(dtypes[n]).alias(f"_new_{n}") for n in fields)
    )
    return (
        table.join(new_values, key, "left")
        .withColumns({name: coalesce(f"_new_{name}", name) for name in fields})
        .select(*table.columns)
    )


def change_images(
    before: DataFrame, after: DataFrame, key: str, *fields: str
) -> DataFrame:
    """Return the ``old_`` and ``new_`` value of each field for rows where any field changed."""
    old, new = (
        df.select(key, *(col(name).alias(f"{prefix}_{name}") for name in fields))
        for df, prefix in ((before, "old"), (after, "new"))
    )
    image_columns = (f"{prefix}_{name}" for name in fields for prefix in ("old", "new"))
    return old.join(new, key).filter(differs(*fields)).select(key, *image_columns)


def differs(*fields: str) -> Column:
    """Return whether any field's ``old_`` and ``new_`` values differ (null-safe comparison)."""
    old, new = (
        struct(*(col(f"{prefix}_{name}").alias(name) for name in fields))
        for prefix in ("old", "new")
    )
    return old != new
