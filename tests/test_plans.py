"""Physical plan tests: pruning, predicate pushdown, join strategies and scalability checks."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.bank import make_entry, make_txn
from tests.checks import (
    get_executed_plan,
    count_scanned_rows,
    assert_scalable_plan,
    scalable_writes,
    session_settings,
)
from tillbook import Books
from tillbook.catalog import JOBS, get_job_sql
from tillbook.operators import ledger
from tillbook.plans.loading import load_bank_tables


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if not get_job_sql(job)]
)
def test_jobs_avoid_cartesian_products_and_row_wise_python_udfs(
    spark, small_bank, name
):
    """Jobs with a SQL equivalent get this check in their SQL comparison tests."""
    with scalable_writes():
        assert_scalable_plan(JOBS[name](spark, small_bank))


def test_unused_columns_are_pruned(spark, small_bank):
    plan = get_executed_plan(JOBS["account_activity"](spark, small_bank))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "account_id:bigint,holder_name:string",
        "txn_ts:timestamp_ntz,account_id:bigint",
    ]


def test_search_predicates_are_pushed_down(spark, small_bank):
    plan = get_executed_plan(
        JOBS["find_transactions"](spark, small_bank, account_id=101, amount=2000)
    )
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(account_id,101\), EqualTo\(amount,2000", plan
    )


def test_loaded_log_search_skips_row_groups_by_type_and_amount(spark, bank, out):
    # Each month's amounts span the whole range, so min/max statistics cannot skip any row group.
    txns = [
        make_txn(n, "cw " if n % 4 else "cd", n, f"2024-0{n % 4 + 1}-05")
        for n in range(4000)
    ]
    load_bank_tables(spark, bank(txn_log=txns), out)
    by_type_df = JOBS["find_transactions"](spark, out, txn_type="cd ")
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(txn_type,CD\)", get_executed_plan(by_type_df)
    )
    assert count_scanned_rows(by_type_df, "txn_log") == by_type_df.count() == 1000

    by_amount_df = JOBS["find_transactions"](spark, out, amount=2001)
    assert (by_amount_df.count(), count_scanned_rows(by_amount_df, "txn_log")) == (
        1,
        1000,
    )
    with session_settings(spark, {"parquet.filter.bloom.enabled": "false"}):
        assert count_scanned_rows(by_amount_df, "txn_log") == 4000


def test_loaded_log_partitions_are_pruned_by_month(spark, small_bank, out):
    load_bank_tables(spark, small_bank, out)
    plan = get_executed_plan(JOBS["branch_previous_month"](spark, out))
    assert re.search(
        r"PartitionFilters: \[.*>= 2024-03-01\), .* <= 2024-03-31\)\]", plan
    )


def test_posting_filters_log_to_feed_months_and_accounts(spark, bank, out):
    entries = [make_entry(1, "CD", 5, "1970-01-01"), make_entry(2, "CD", 5)]
    load_bank_tables(
        spark, bank(txn_log=[make_txn(1, "CD", 5, "2024-04-02")], txn_feed=entries), out
    )
    plan = get_executed_plan(
        ledger.compute_logged_usage(
            *map(Books(spark, out).read, ("txn_log", "txn_feed"))
        )
    )
    months = re.search(r"PartitionFilters: \[.* IN \((.*?)\)", plan)[1]
    assert sorted(months.split(",")) == ["1970-01-01", "2024-04-01"]
    assert re.search(
        r"partial_count.*BroadcastHashJoin \[account_id#\d+L\].*LeftSemi", plan, re.S
    )


def test_report_pack_joins_log_to_home_branches_once(spark, bank, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    JOBS["daily_report_pack"](spark, bank())
    assert sum("home_region_id" in plan for plan in plans) == 1


def test_window_group_limit_is_applied_before_shuffle(spark, small_bank):
    plan = get_executed_plan(JOBS["monthly_activity_fees"](spark, small_bank))
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


def test_accounts_are_broadcast_only_when_small(spark, small_bank, request):
    join_pattern = r"(\w+Join) \[account_id#\d+L(, _slice)?"
    job = JOBS["cross_region_transactions"]
    assert re.findall(join_pattern, get_executed_plan(job(spark, small_bank))) == [
        ("BroadcastHashJoin", "")
    ]
    request.getfixturevalue("as_if_huge")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert re.findall(join_pattern, get_executed_plan(job(spark, small_bank))) == [
            ("SortMergeJoin", ", _slice")
        ]
