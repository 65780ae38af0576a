"""Daily cash demand forecasting per branch.

A single branch's daily demand is too noisy to model, so seasonality is fitted on bank-wide demand:
a Poisson regression on the weekday, the days after pay day, and a trend. A branch's forecast is
the seasonal factor scaled to its own demand level. All history since the first day with demand
is used, with recent days weighted most.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_diff,
    dayofmonth,
    desc,
    explode,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from tillbook.functions.codes import CASH_WITHDRAWAL, is_type
from tillbook.functions.money import or_zero, total
from tillbook.functions.periods import Period, day_of, filter_by_period
from tillbook.sources.scratch import materialise

HALF_LIFE_DAYS = 56
# Cap on a day's age, so that old days keep a non-zero weight and don't distort the trend.
MAX_DECAY_DAYS = 20 * HALF_LIFE_DAYS
# Minimum window for estimating a branch's demand level, even if its first withdrawal is recent.
SETTLING_DAYS = 28
# Salaries are withdrawn in the first days of a month.
PAY_DAYS = 6
REGULARISATION = 0.005


def forecast(
    log: DataFrame, branches: DataFrame, first_day: date, horizon_days: int
) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` demand per branch, training on earlier rows only."""
    last_day = first_day + timedelta(horizon_days - 1)
    demand = materialise(
        _daily_demand(log, Period(end=Period.day(last_day).end)), "cash-demand"
    )
    history = demand.filter(col("day") < first_day)
    history_start = history.agg(F.min("day")).first()[0] or first_day - timedelta(1)
    # One row per calendar day, so it is small enough for an unpartitioned window and a broadcast.
    seasonality = broadcast(
        _seasonal_factors(history, _calendar(log, history_start, last_day), first_day)
    )

    latest_start = max(history_start, first_day - timedelta(SETTLING_DAYS))
    levels = (
        history.groupBy("branch_id")
        .agg(
            F.sum(_decay_weight(first_day) * col("demand")).alias("seen"),
            least(F.min("day"), lit(latest_start)).alias("since"),
        )
        .join(seasonality, col("since") == col("day"))
        .select("branch_id", try_divide("seen", "expected_since").alias("level"))
    )
    return (
        branches.join(levels, "branch_id", "left")
        .withColumn("day", _explode_date_range(first_day, last_day))
        .join(seasonality, "day")
        .join(demand, ["branch_id", "day"], "left")
        .select(
            "branch_id",
            col("day").alias("forecast_date"),
            or_zero("demand").alias("actual"),
            (or_zero("level") * col("rhythm")).alias("forecast"),
        )
    )


def _daily_demand(log: DataFrame, period: Period) -> DataFrame:
    return (
        filter_by_period(log, period)
        .filter(is_type(CASH_WITHDRAWAL) & (col("amount") > 0))
        .groupBy("branch_id", day_of("txn_ts").alias("day"))
        .agg(total("amount").alias("demand"))
    )


def _seasonal_factors(
    history: DataFrame, calendar: DataFrame, first_day: date
) -> DataFrame:
    """Estimate each day's bank-wide demand relative to the daily mean.

    ``expected_since`` is the weighted sum of these factors from that day up to the forecast start.
    """
    predictors = [F.weekday("day") == weekday for weekday in range(1, 7)]
    predictors += [dayofmonth("day") <= PAY_DAYS, _half_lives(first_day)]
    features = array_to_vector(
        array(*(predictor.cast("double") for predictor in predictors))
    )
    weight = when(col("day") < first_day, _decay_weight(first_day))
    daily_features = calendar.withColumns({"features": features, "weight": weight})

    bank_demand = history.groupBy("day").agg(
        F.sum("demand").cast("double").alias("demand")
    )
    examples = daily_features.dropna(subset="weight").join(bank_demand, "day", "left")
    mean = examples.agg(F.sum(col("weight") * col("demand")) / F.sum("weight")).scalar()
    # Fall back to a constant factor if the bank has no demand at all.
    label = coalesce(try_divide(or_zero("demand"), mean), lit(1.0))
    regression = GeneralizedLinearRegression(
        family="poisson",
        regParam=REGULARISATION,
        tol=1e-3,
        weightCol="weight",
        predictionCol="rhythm",
    )
    model = regression.fit(
        materialise(examples.withColumn("label", label), "bank-demand")
    )
    running_sum = F.sum(col("weight") * col("rhythm")).over(Window.orderBy(desc("day")))
    return model.transform(daily_features).select(
        "day", "rhythm", running_sum.alias("expected_since")
    )


def _half_lives(first_day: date) -> Column:
    return least(date_diff(lit(first_day), "day"), lit(MAX_DECAY_DAYS)) / HALF_LIFE_DAYS


def _decay_weight(first_day: date) -> Column:
    return F.pow(0.5, _half_lives(first_day))


def _calendar(df: DataFrame, start: date, end: date) -> DataFrame:
    return df.sparkSession.range(1, numPartitions=1).select(
        _explode_date_range(start, end).alias("day")
    )


def _explode_date_range(start: date, end: date) -> Column:
    return explode(sequence(lit(start), lit(end)))
