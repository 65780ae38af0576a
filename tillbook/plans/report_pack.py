"""Batch job that generates the daily views and reports."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.branches import non_home_branch_txns, by_distance
from tillbook.plans import branches, customers, products, views
from tillbook.policy import DEFAULT_AS_OF
from tillbook.sources.books import Books
from tillbook.sources.scratch import materialise, scratch_scope

MAX_CONCURRENT_REPORTS = 6

# Maps report name to its same-region flag. Both reports reuse one join over the full log.
_CROSS_BRANCH_REPORTS = {
    "cross_branch_same_region": True,
    "cross_region_transactions": False,
}


def daily_report_pack(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    branch_id: str = branches.MAIN_BRANCH,
) -> DataFrame:
    """Write the five views and all standard reports for ``as_of``, and return their index.

    Each is published separately as ``reports/<timestamp>-<branch>/<name>``, so an interrupted run
    resumes with the missing reports. Reports run concurrently to improve cluster utilisation.
    """
    books = Books.for_job(spark, input_dir, output_dir)
    folder = f"reports/{as_of:%Y-%m-%dT%H%M%S}-{branch_id}"
    # An empty release links the output folder to the input, so reports can read inputs through it.
    with books.release("daily_report_pack"):
        pass

    def publish_report(name: str, report: Callable[[], DataFrame]) -> dict:
        table = f"{folder}/{name}"
        resumed = books.has(table)
        if not resumed:
            with books.release("daily_report_pack") as release:
                release.replace(table, report())
        row_count = books.stored(table).count()
        return {
            "report": name,
            "table_name": table,
            "row_count": row_count,
            "resumed": resumed,
        }

    with scratch_scope(), ThreadPoolExecutor(MAX_CONCURRENT_REPORTS) as pool:

        def submit_report(name: str, report: Callable, *args) -> Future:
            task = inheritable_thread_target(spark)(publish_report)
            return pool.submit(task, name, partial(report, *args))

        reports = _build_report_jobs(as_of, branch_id)
        futures = [
            submit_report(report.func.__name__, report, spark, books.folder)
            for report in reports
        ]
        cross_branch_txns = None
        if not all(books.has(f"{folder}/{name}") for name in _CROSS_BRANCH_REPORTS):
            tables = map(books.read, ("txn_log", "accounts", "branches"))
            cross_branch_txns = materialise(
                non_home_branch_txns(*tables), "away-from-home"
            )
        futures += [
            submit_report(name, by_distance, cross_branch_txns, same_region)
            for name, same_region in _CROSS_BRANCH_REPORTS.items()
        ]
    index = [future.result() for future in futures]
    views.register_views(spark, books.folder, as_of)
    return spark.createDataFrame(pa.Table.from_pylist(index))


def _build_report_jobs(as_of: datetime, branch_id: str) -> list[partial]:
    date_independent_reports: list[Callable] = [
        views.account_details,
        views.account_activity,
        views.branch_product_balances,
        views.accounts_per_customer,
        customers.extreme_balances,
        customers.second_extreme_balances,
        customers.branch_runner_up_balances,
        customers.holders_of_all_products,
        products.top_product_by_accounts,
        products.account_opening_counts,
    ]
    as_of_reports: list[Callable] = [
        views.current_month_totals,
        branches.recent_cash_deposits,
        branches.heavy_withdrawal_branches,
        branches.today_totals,
        branches.heaviest_branch_days,
        branches.busy_region_breakdown,
        branches.manager_txn_count,
        branches.top_user_today,
        customers.no_recent_cash_deposit,
        customers.earlier_non_deposit_types,
        customers.no_recent_cheques,
        customers.repeat_withdrawers,
        customers.accounts_using_all_types,
        customers.accounts_open_a_year,
        customers.likely_inoperative_accounts,
        products.top_product_by_activity,
        products.rising_products,
    ]
    today = as_of.date()
    return [
        *map(partial, date_independent_reports),
        *(partial(report, as_of=as_of) for report in as_of_reports),
        partial(branches.branch_previous_month, branch_id=branch_id, as_of=as_of),
        partial(branches.average_amount_by_type, branch_id=branch_id, day=today),
        partial(customers.holder_txn_counts, first_day=today, last_day=today),
    ]
