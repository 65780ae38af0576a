from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.bank import account, make_txn
from tests.checks import index_by, to_tuples
from tillbook.catalog import JOBS
from tillbook.plans import branches, customers, products, search, views
from tillbook.plans.report_pack import daily_report_pack


def test_second_rank_by_row_and_by_value_differ_on_ties(spark, bank):
    balances = {1: 900, 2: 900, 3: 500, 4: 500, 5: 100, 6: None}
    accounts = [
        *(account(*row) for row in balances.items()),
        account(7, 300, branch_id="BR2"),
    ]
    input_dir = bank(accounts=accounts)

    second_ranked_df = customers.second_extreme_balances(spark, input_dir)
    assert index_by(second_ranked_df, "account_id", "side", "by_row", "by_value") == {
        **dict.fromkeys((1, 2), ("high", True, False)),
        **dict.fromkeys((3, 4), ("high", False, True)),
        7: ("low", True, True),
    }
    runners_up_df = customers.branch_runner_up_balances(spark, input_dir)
    assert index_by(runners_up_df, "account_id", "by_row", "by_value") == {
        2: (True, False),
        **dict.fromkeys((3, 4), (False, True)),
    }


def test_single_account_is_highest_and_lowest_with_no_second_rank(spark, bank):
    input_dir = bank(accounts=[account(1, branch_id="ZZZ")])
    extremes_df = customers.extreme_balances(spark, input_dir)
    assert to_tuples(extremes_df.select("branch_name", "is_highest", "is_lowest")) == [
        (None, True, True)
    ]
    assert customers.second_extreme_balances(spark, input_dir).isEmpty()


def test_accounts_using_all_types_with_only_two_types_in_period(spark, bank):
    recent_txns = [
        make_txn(1, "CD", 5, "2024-04-10"),
        make_txn(2, "CW", 3, "2024-04-11"),
    ]
    txns = [*recent_txns, make_txn(3, "CQD", 1, "2024-01-01")]
    result_df = customers.accounts_using_all_types(spark, bank(txn_log=txns))
    assert to_tuples(result_df) == [(101, "Holder 101", 8, True, False)]


def test_unknown_product_does_not_count_toward_holding_all_products(spark, bank):
    holdings = {
        "All": ["SB", "fd", "RD", "RD"],
        "Almost": ["SB", "FD", "XX"],
        None: ["SB", "FD", "RD"],
    }
    pairs = enumerate(
        (name, product) for name, codes in holdings.items() for product in codes
    )
    accounts = [
        account(n, holder_name=name, product_id=code) for n, (name, code) in pairs
    ]
    assert to_tuples(
        customers.holders_of_all_products(spark, bank(accounts=accounts))
    ) == [("All", 4)]


def test_region_can_exceed_threshold_when_no_branch_does(spark, bank):
    txns = [
        make_txn(n, "CD", 1, "2024-04-17", account_id)
        for n, account_id in enumerate([101, 101, 102, 135, 135])
    ]
    result_df = branches.busy_region_breakdown(spark, bank(txn_log=txns), above=2)
    assert index_by(result_df, "branch_id", "region_txn_count", "busy_branch") == {
        "BR1": (3, False),
        "BR2": (3, False),
    }


def test_trend_counts_empty_month_as_zero(spark, bank):
    days = ["2024-02-05", "2024-03-05", "2024-03-06"]
    input_dir = bank(txn_log=[make_txn(n, "CD", 1, day) for n, day in enumerate(days)])
    assert index_by(products.rising_products(spark, input_dir), "product_id", "rising")[
        "SB"
    ]
    trend_df = products.product_trend_fit(spark, input_dir, months=3)
    assert index_by(trend_df, "product_id", "slope", "next_month_estimate")["SB"] == (
        1,
        3,
    )


def test_reports_respect_branch_date_and_as_of_parameters(spark, bank):
    txns = [
        make_txn(1, "CD", 1, "2023-12-31 23:59:59", branch_id="BR2"),
        make_txn(2, "CD", 1, "2023-12-31", branch_id="br2"),
        make_txn(3, "CD", 0, "2023-12-31", branch_id="BR2"),
        make_txn(4, "CD", 9, "2023-12-30"),
    ]
    input_dir = bank(txn_log=txns)
    year_end = date(2023, 12, 31)
    as_of = datetime(2024, 1, 1)
    december_df = branches.branch_previous_month(
        spark, input_dir, branch_id="br2 ", as_of=as_of
    )
    assert december_df.count() == 3
    average_df = branches.average_amount_by_type(
        spark, input_dir, branch_id="BR2", day=year_end
    )
    assert to_tuples(average_df) == [("CD", 3, Decimal("0.6666"))]
    peak_days_df = branches.heaviest_branch_days(
        spark, input_dir, branch_id="BR2", as_of=as_of
    )
    assert to_tuples(peak_days_df) == [("BR2", year_end, 3, year_end, 2)]
    counts_df = customers.holder_txn_counts(
        spark, input_dir, first_day=year_end, last_day=year_end
    )
    assert to_tuples(counts_df) == [("Holder 101", 3)]


def test_searches_accept_any_subset_of_criteria(spark, bank):
    txns = [
        make_txn(1, "cw", 0, None),
        make_txn(2, None, 0, None, 102),
        make_txn(3, "CW", 5, None),
    ]
    input_dir = bank(txn_log=txns)

    def find_ids(job, **criteria):
        return sorted(row[1] for row in to_tuples(job(spark, input_dir, **criteria)))

    assert find_ids(search.find_transactions, amount=Decimal(0)) == [1, 2]
    assert find_ids(search.find_transactions, account_id=101, txn_type="cw ") == [1, 3]
    assert find_ids(search.find_accounts, below=Decimal(2000)) == [135, 154]
    assert find_ids(search.find_accounts, account_id=135, above=Decimal(0)) == [135]
    assert find_ids(search.find_accounts, branch_id="br1", product_id="FD") == [105]


def test_views_and_tables_can_be_queried_by_name(spark, bank):
    views.register_views(spark, bank(txn_log=[make_txn(1, "cd", 5, "2024-04-02")]))
    joined_df = spark.sql(
        """SELECT address, txn_count, total_amount
           FROM account_details JOIN account_activity USING (account_id)
           JOIN current_month_totals USING (account_id) JOIN txn_log USING (account_id, txn_type)"""
    )
    assert to_tuples(joined_df) == [("101 Test Street", 1, 5)]
