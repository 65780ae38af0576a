"""Jobs for approximate aggregations and machine learning models."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook.functions.periods import shift_months
from tillbook.functions.rules import is_high_value, missing_field_rule
from tillbook.models import anomalies, cash_forecast, dormancy, segments
from tillbook.operators import estimates, validation
from tillbook.plans.requests import get_pending_entries
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.sources.books import Books
from tillbook.sources.journals import LOGGED_ENTRIES, POSTED_ENTRIES
from tillbook.sources.scratch import materialise

RISK_MODEL = "inoperative_risk_model"
RISK_SETTINGS = "inoperative_risk_settings"


def approx_active_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts each branch serves, per month and overall."""
    return estimates.active_accounts(Books(spark, input_dir).read("txn_log"))


def approx_amount_percentiles(
    spark: SparkSession, input_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of amounts per branch and type."""
    return estimates.amount_percentiles(Books(spark, input_dir).read("txn_log"), policy)


def approx_busiest_accounts(
    spark: SparkSession, input_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find the accounts that make up at least a given share of a branch's transactions."""
    return estimates.busiest_accounts(Books(spark, input_dir).read("txn_log"), share)


def inoperative_risk_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cut_off: date = date(2024, 1, 1),
    months: int = 3,
    retrain: bool = False,
) -> DataFrame:
    """Score each account's risk of being inactive for ``months`` months from ``cut_off``.

    The model is trained on a window of the same length just before the cut-off, then saved. Later
    runs reuse the saved model, unless ``retrain`` is set, the window length differs, or the model
    was trained on data from after the requested cut-off.
    """
    books = Books.for_job(spark, input_dir, output_dir)
    tables = (books.read("accounts"), books.read("txn_log"))
    model = None
    is_compatible = (col("cut_off") <= cut_off) & (col("months") == months)
    has_saved_model = (
        books.has(RISK_SETTINGS)
        and books.stored(RISK_SETTINGS).filter(is_compatible).count()
    )
    if has_saved_model and not retrain:
        model = PipelineModel.load(books.paths(RISK_MODEL)[0])
    else:
        with books.release("inoperative_risk_model") as release:
            observations = dormancy.build_observations(
                *tables, shift_months(cut_off, -months), months
            )
            training_data = materialise(observations, "examples")
            if not training_data.isEmpty():
                model = dormancy.train(training_data)
                release.replace_files(RISK_MODEL, "model", model.save)
                settings = {"cut_off": lit(cut_off), "months": lit(months)}
                release.replace(
                    RISK_SETTINGS, spark.range(1).withColumns(settings).drop("id")
                )
    return dormancy.score(model, dormancy.build_observations(*tables, cut_off, months))


def branch_cash_forecast(
    spark: SparkSession,
    input_dir: str,
    *,
    first_day: date = date(2024, 4, 1),
    days: int = 14,
) -> DataFrame:
    """Forecast each branch's daily cash withdrawals, so it can hold enough cash for peak days."""
    books = Books(spark, input_dir)
    return cash_forecast.forecast(
        books.read("txn_log"), books.read("branches"), first_day, days
    )


def account_segments(
    spark: SparkSession, input_dir: str, *, segment_count: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster accounts into segments by cash and cheque usage."""
    books = Books(spark, input_dir)
    usage = segments.summarise_usage(books.read("accounts"), books.read("txn_log"))
    return segments.segment(usage, segment_count, seed)


def unusual_activity_scores(
    spark: SparkSession, input_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank pending entries by anomaly score, excluding invalid and high-value entries."""
    books = Books(spark, input_dir)
    accounts = books.read("accounts")
    log = books.read("txn_log")
    entries = materialise(
        get_pending_entries(books, POSTED_ENTRIES, LOGGED_ENTRIES), "entries"
    )
    labelled = validation.label_entries(
        entries, accounts, log, policy, [missing_field_rule()]
    )
    unflagged = labelled.filter(col("valid") & ~is_high_value(policy))
    return anomalies.score_entries(unflagged, log, accounts, books.read("branches"))
