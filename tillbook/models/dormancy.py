"""Account dormancy risk, predicted by logistic regression on transaction recency and frequency."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, date_diff, lit, log1p, when

from tillbook.functions.periods import Period, day_of, filter_by_period, shift_months

FEATURES = (
    "log_idle",
    "log_age",
    "log_txns",
    "log_last_30",
    "log_last_90",
    "log_overdue",
)

# Keeps the weights finite when the training data is perfectly separable.
REGULARISATION = 0.001

# Added to the span of an account's history, so that a single transaction implies a finite rate.
SPAN_PADDING_DAYS = 30


def build_observations(
    accounts: DataFrame, log: DataFrame, cut_off: date, months: int
) -> DataFrame:
    """Build features and the ``went_silent`` label for accounts with activity before the cut-off.

    To avoid leakage, features use only earlier rows and exclude the stored status and balances.
    """
    start = Period.day(cut_off).start
    days_ago = date_diff(lit(cut_off), day_of("txn_ts"))
    is_before_cut_off = days_ago > 0
    history = (
        filter_by_period(log, Period(end=shift_months(start, months)))
        .groupBy("account_id")
        .agg(
            F.min(when(is_before_cut_off, days_ago)).alias("idle_days"),
            F.max(days_ago).alias("age"),
            count_if(is_before_cut_off).alias("txns"),
            count_if(days_ago.between(1, 30)).alias("last_30"),
            count_if(days_ago.between(1, 90)).alias("last_90"),
            bool_and(is_before_cut_off).alias("went_silent"),
        )
        .filter(col("txns") > 0)
        .join(accounts, "account_id", "left_semi")
    )
    features = (
        log1p(value).alias(name) for name, value in zip(FEATURES, _raw_features())
    )
    return history.select("account_id", "idle_days", "went_silent", *features)


def train(observations: DataFrame) -> PipelineModel:
    """Fit the model to the output of ``build_observations``, which must not be empty."""
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(regParam=REGULARISATION, maxIter=50, tol=1e-4),
    ]
    labelled = observations.withColumn("label", col("went_silent").cast("double"))
    return Pipeline(stages=stages).fit(labelled)


def score(model: PipelineModel | None, observations: DataFrame) -> DataFrame:
    """Predict each observation's dormancy ``risk``, defaulting to 0.5 if there is no model."""
    if model is None:
        scored = observations.withColumn("risk", lit(0.5))
    else:
        scored = model.transform(observations).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    return scored.select("account_id", "idle_days", "went_silent", "risk")


def _raw_features() -> list[Column | str]:
    mean_gap_days = (col("age") - col("idle_days") + SPAN_PADDING_DAYS) / col("txns")
    return [
        "idle_days",
        "age",
        "txns",
        "last_30",
        "last_90",
        col("idle_days") / mean_gap_days,
    ]
