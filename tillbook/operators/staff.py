"""Reports on the staff who enter transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, isnotnull

from tillbook.functions.codes import is_manager
from tillbook.functions.money import or_zero
from tillbook.functions.periods import Period, filter_by_period


def count_entries_per_user(log: DataFrame, period: Period) -> DataFrame:
    """Count the transactions each user entered in a period."""
    user_txns = filter_by_period(log, period).filter(isnotnull("user_id"))
    return user_txns.groupBy("user_id").agg(count("*").alias("txn_count"))


def count_manager_entries(
    log: DataFrame, users: DataFrame, period: Period
) -> DataFrame:
    """Return a single row with the number of transactions managers entered in a period."""
    manager_counts = count_entries_per_user(log, period).join(
        users.filter(is_manager()), "user_id", "left_semi"
    )
    return manager_counts.agg(or_zero(F.sum("txn_count")).alias("txn_count"))


def get_most_active_user(log: DataFrame, period: Period) -> DataFrame:
    """Return the user with the most transactions in a period, breaking ties by the smallest id."""
    return (
        count_entries_per_user(log, period)
        .orderBy(desc("txn_count"), "user_id")
        .limit(1)
    )
