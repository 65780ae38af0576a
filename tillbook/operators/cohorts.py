"""Cohort retention analysis of accounts by product and opening month."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    posexplode,
    sequence,
    sort_array,
)

from tillbook.functions.money import or_zero
from tillbook.functions.periods import (
    Period,
    filter_by_period,
    month_index,
    month_of,
    months_since,
)

_COHORT_KEY = ["product_id", "cohort_month"]


def retention(accounts: DataFrame, log: DataFrame, as_of: date) -> DataFrame:
    """Compute retention per cohort and ``age_months`` through the last full month before ``as_of``.

    An account is active in any month with a transaction, and retained through its last active
    month. Each account is therefore counted once, in that month, and the counts are summed
    cumulatively by descending age. ``log`` may be pre-aggregated; it is reduced to one row per
    account before the join.
    """
    complete_months = Period(end=Period.month(as_of).start)
    members = accounts.filter(
        isnotnull("product_id") & complete_months.covers("opened_at")
    ).select("account_id", "product_id", month_of("opened_at").alias("cohort_month"))
    active_months_desc = sort_array(
        collect_set(month_index("txn_ts")), asc=False
    ).alias("months")
    activity = (
        filter_by_period(log, complete_months)
        .groupBy("account_id")
        .agg(active_months_desc)
        .join(members, "account_id")
        .select(*_COHORT_KEY, posexplode("months").alias("recency", "month"))
        .groupBy(
            *_COHORT_KEY,
            (col("month") - month_index("cohort_month")).alias("age_months")
        )
        .agg(
            count("*").alias("active"), count_if(col("recency") == 0).alias("last_seen")
        )
    )
    ages = explode(sequence(lit(0), months_since("cohort_month", as_of) - 1))
    cohort_sizes = members.groupBy(*_COHORT_KEY).agg(count("*").alias("cohort_size"))
    age_desc_window = Window.partitionBy(*_COHORT_KEY).orderBy(desc("age_months"))
    return (
        cohort_sizes.withColumn("age_months", ages)
        .join(activity, [*_COHORT_KEY, "age_months"], "left")
        .withColumn("active_accounts", or_zero("active"))
        .withColumn(
            "retained_accounts", or_zero(F.sum("last_seen").over(age_desc_window))
        )
        .withColumn("retention", col("retained_accounts") / col("cohort_size"))
        .drop("active", "last_seen")
    )
