"""Streaming jobs over the transaction log."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import views
from tillbook.sources.books import Books
from tillbook.sources.release import Release
from tillbook.streaming.runner import Pace, upsert_table, read_stream, run_stream


def stream_account_activity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``account_activity``: each account's count, latest timestamp and net postings."""
    books = Books.for_job(spark, input_dir, output_dir)

    def process_batch(release: Release, totals: DataFrame) -> None:
        enriched_totals = views.with_holder(totals, books.read("accounts"))
        upsert_table(
            books, release, "account_activity", enriched_totals, ["account_id"]
        )

    totals = views.aggregate_activity(read_stream(books, "txn_log", pace))
    run_stream(books, "stream_account_activity", totals, process_batch, pace, "update")
    return books.stored("account_activity")
