"""Ingestion of the bank's source tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.codes import normalise_codes
from tillbook.operators.audits import control_totals
from tillbook.operators.summary import summarise
from tillbook.sources.books import Books
from tillbook.sources.journals import LOG_SUMMARY, OutOfSyncError, records_a_change
from tillbook.sources.schemas import STORED_TABLES


def load_bank_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the seven source tables with normalised codes, and return the output's control totals.

    The log is partitioned by month so that later jobs can prune partitions. It is also aggregated
    into ``log_summary`` so that reports over full months can avoid scanning it.

    A missing column or type mismatch fails the job. A rerun overwrites the loaded tables. If other
    jobs have modified them, it raises ``OutOfSyncError`` instead to avoid losing those changes.
    """
    source = Books(spark, input_dir)
    books = Books.for_job(spark, input_dir, output_dir)
    change_tables = sorted(filter(records_a_change, books.published))
    if change_tables and source.folder != books.folder:
        raise OutOfSyncError(
            f"Loading would erase the work that {books.folder} records in {', '.join(change_tables)}. "
            "Load into a new folder."
        )
    source_tables = {name: source.stored(name) for name in STORED_TABLES}
    with books.release("load_bank_tables") as release:
        for name, df in source_tables.items():
            source.verify(name)
            release.replace(name, normalise_codes(df), by_month=name == "txn_log")
        release.replace(LOG_SUMMARY, summarise(source.read("txn_log")), by_month=True)
    totals = (
        control_totals(name, books.stored(name), df)
        for name, df in source_tables.items()
    )
    return reduce(DataFrame.unionByName, totals)
