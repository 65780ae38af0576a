"""Group accounts into households: connected components over shared holder names and addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, trim

from tillbook.functions.money import sum_or_zero
from tillbook.skew import lookup
from tillbook.skew.components import connected_components
from tillbook.sources.scratch import materialise

_LINKING_COLUMNS = ("holder_name", "address")


def build_account_groups(accounts: DataFrame) -> DataFrame:
    """Return each account's group ID (the minimum account ID), size and total cleared balance."""
    components = connected_components(_build_edges(accounts)).withColumnRenamed(
        "node", "account_id"
    )
    members = accounts.join(components, "account_id", "left").select(
        "account_id",
        "cleared_balance",
        coalesce("component", "account_id").alias("component"),
    )
    members = materialise(members, "households")
    groups = members.groupBy("component").agg(
        F.min("account_id").alias("group_id"),
        count("*").alias("group_size"),
        sum_or_zero("cleared_balance").alias("group_cleared"),
    )
    return lookup(members, groups, "component", row_id="account_id").select(
        "account_id", "group_id", "group_size", "group_cleared"
    )


def _build_edges(accounts: DataFrame) -> DataFrame:
    """Link each account to the minimum account ID with the same value, avoiding pairwise edges."""
    link_values = accounts.select(
        col("account_id").alias("a"),
        posexplode(array(*_LINKING_COLUMNS)).alias("column", "value"),
    ).filter(trim("value") != "")
    shared_values = (
        link_values.groupBy("column", "value")
        .agg(F.min("a").alias("b"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    return lookup(link_values, shared_values, ["column", "value"], row_id="a").select(
        "a", "b"
    )
