"""Test approximate aggregations against exact results and models against held-out data."""

import math
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.bank import make_entry, read_bank_tables, make_txn
from tests.checks import assert_same_rows, index_by, run_sql, to_tuples
from tillbook.catalog import get_job_sql
from tillbook.models import dormancy
from tillbook.plans import feed, insight

TXNS_SQL = """(SELECT * REPLACE (upper(rtrim(branch_id, ' ')) AS branch_id,
                             upper(rtrim(txn_type, ' ')) AS txn_type) FROM txn_log)"""


def query_exact_results(folder: str, sql: str, num_key_columns: int) -> dict:
    return {
        row[:num_key_columns]: row[num_key_columns:]
        for row in to_tuples(run_sql(folder, sql))
    }


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def truncate_history(tables: dict, cutoff: datetime) -> dict:
    prior_txns = [
        row for row in tables["txn_log"] if row["txn_ts"] and row["txn_ts"] < cutoff
    ]
    masked_accounts = [
        row | {"status": None, "cleared_balance": None} for row in tables["accounts"]
    ]
    return tables | {"txn_log": prior_txns, "accounts": masked_accounts}


@pytest.fixture(params=["sf0.1", "messy_bank", "empty_bank"])
def sketched_bank(request, data_root) -> str:
    """Return a dataset path. Includes the largest generated dataset, as sketches are exact on smaller ones."""
    if request.param.endswith("bank"):
        return request.getfixturevalue(request.param)
    return str(data_root / request.param)


def test_approx_distinct_accounts_are_within_five_percent(spark, sketched_bank):
    expected = query_exact_results(
        sketched_bank,
        f"""SELECT branch_id, date_trunc('month', txn_ts)::DATE AS month, count(*),
                   count(DISTINCT account_id)
            FROM {TXNS_SQL} WHERE branch_id NOTNULL AND account_id NOTNULL AND txn_ts NOTNULL
            GROUP BY branch_id, ROLLUP (month)""",
        2,
    )
    rows = to_tuples(insight.approx_active_accounts(spark, sketched_bank))
    assert_same_rows(
        [row[:3] for row in rows], [(*key, n) for key, (n, _) in expected.items()]
    )
    for *key, _, estimate in rows:
        distinct_count = expected[tuple(key)][1]
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


def assert_percentiles_accurate(spark, folder):
    expected = query_exact_results(
        folder,
        f"""SELECT branch_id, txn_type, list(amount ORDER BY amount) FROM {TXNS_SQL}
            WHERE branch_id NOTNULL AND amount NOTNULL AND txn_type IN ('CD', 'CW', 'CQD')
            GROUP BY ALL""",
        2,
    )
    rows = to_tuples(insight.approx_amount_percentiles(spark, folder))
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for branch_id, txn_type, count, high_value_count, *percentiles in rows:
        (amounts,) = expected[branch_id, txn_type]
        assert (count, high_value_count) == (
            len(amounts),
            sum(amount > 50000 for amount in amounts),
        )
        assert percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.001 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_percentiles_are_observed_amounts_within_rank_tolerance(spark, sketched_bank):
    assert_percentiles_accurate(spark, sketched_bank)


def test_percentiles_handle_amounts_exceeding_double_precision(spark, bank):
    log = [
        make_txn(n, "CD", f"{876_543_210_987_654 + n * 1000}.{n:04}", None)
        for n in range(1, 40)
    ]
    assert_percentiles_accurate(spark, bank(txn_log=log))


def test_finds_all_heavy_hitter_accounts_with_counts_within_tolerance(
    spark, sketched_bank
):
    expected = query_exact_results(
        sketched_bank,
        f"""SELECT branch_id, account_id, count(*),
                   (sum(count(*)) OVER (PARTITION BY branch_id))::BIGINT
            FROM {TXNS_SQL} WHERE branch_id NOTNULL AND account_id NOTNULL GROUP BY 1, 2""",
        2,
    )
    rows = to_tuples(insight.approx_busiest_accounts(spark, sketched_bank))
    assert {row[:2] for row in rows} >= {
        key for key, (n, total) in expected.items() if n >= 0.01 * total
    }
    for *key, branch_count, estimate in rows:
        exact_count, exact_branch_count = expected[tuple(key)]
        assert branch_count == exact_branch_count
        assert exact_count >= 0.005 * exact_branch_count >= abs(estimate - exact_count)


def test_risk_model_outperforms_recency_and_base_rate_on_holdout(spark, medium_bank):
    scored_pdf = insight.inoperative_risk_model(spark, medium_bank).toPandas()
    earlier_df = insight.inoperative_risk_model(
        spark, medium_bank, cut_off=date(2023, 10, 1)
    )
    base_rate = earlier_df.toPandas().went_silent.mean()
    labels = scored_pdf.went_silent

    assert roc_auc(scored_pdf.risk, labels) > roc_auc(scored_pdf.idle_days, labels)
    assert ((scored_pdf.risk - labels) ** 2).mean() < 0.5 * (
        (base_rate - labels) ** 2
    ).mean()


def test_risk_model_scores_every_account_with_history(spark, any_bank):
    expected = run_sql(
        any_bank,
        """SELECT account_id,
                  DATE '2024-01-01' - max(txn_ts::DATE) FILTER (txn_ts < '2024-01-01') AS idle,
                  count(*) FILTER (txn_ts >= '2024-01-01' AND txn_ts < '2024-04-01') = 0
           FROM txn_log JOIN accounts USING (account_id) GROUP BY 1 HAVING idle NOTNULL""",
    )
    rows = to_tuples(insight.inoperative_risk_model(spark, any_bank))
    assert_same_rows([row[:3] for row in rows], to_tuples(expected))
    assert all(0 <= row[3] <= 1 for row in rows)


@pytest.mark.parametrize(
    "days, risk",
    [(["2023-05-01"], 1), (["2023-05-01", "2023-11-01"], 0), (["2023-11-01"], 0.5)],
    ids=["all went silent", "none went silent", "nothing to learn from"],
)
def test_risk_model_handles_single_class_or_empty_training_set(spark, bank, days, risk):
    folder = bank(txn_log=[make_txn(n, "CD", 5, day) for n, day in enumerate(days)])
    assert index_by(
        insight.inoperative_risk_model(spark, folder), "account_id", "risk"
    ) == {101: risk}


def test_risk_model_has_no_data_leakage(spark, small_bank, bank):
    truncated_bank = bank(
        **truncate_history(read_bank_tables(small_bank), datetime(2024, 1, 1))
    )
    full, truncated = (
        insight.inoperative_risk_model(spark, folder)
        for folder in (small_bank, truncated_bank)
    )
    assert index_by(truncated, "account_id", "risk") == pytest.approx(
        index_by(full, "account_id", "risk"), abs=1e-9
    )


def test_rerun_reuses_saved_model(spark, small_bank, out, monkeypatch):
    initial_scores = index_by(
        insight.inoperative_risk_model(spark, small_bank, out), "account_id", "risk"
    )
    monkeypatch.delattr(dormancy, "train")
    assert (
        index_by(
            insight.inoperative_risk_model(spark, small_bank, out), "account_id", "risk"
        )
        == initial_scores
    )


def test_saved_model_is_not_reused_for_earlier_cutoff(spark, bank, out):
    folder = bank(
        txn_log=[make_txn(1, "CD", 5, "2023-05-01"), make_txn(2, "CD", 5, "2023-11-01")]
    )
    assert index_by(
        insight.inoperative_risk_model(spark, folder, out), "account_id", "risk"
    ) == {101: 0}
    earlier_df = insight.inoperative_risk_model(
        spark, folder, out, cut_off=date(2023, 10, 1)
    )
    assert index_by(earlier_df, "account_id", "risk") == {101: 1}


DEMAND_SQL = f"""
    SELECT code, day,
           coalesce(sum(amount) FILTER (txn_ts::DATE = day), 0),
           coalesce(sum(amount) FILTER (txn_ts >= '2024-03-04' AND txn_ts < '2024-04-01'), 0) / 28,
           count(*) FILTER (txn_ts < '2024-04-01')
    FROM (SELECT upper(rtrim(branch_id, ' ')) AS code,
                 DATE '2024-04-01' + unnest(range(14))::INTEGER AS day FROM branches)
    LEFT JOIN (FROM {TXNS_SQL} WHERE txn_type = 'CW' AND amount > 0) ON branch_id = code
    GROUP BY 1, 2"""


def test_every_branch_has_finite_non_negative_forecast(spark, any_bank):
    expected = query_exact_results(any_bank, DEMAND_SQL, 2)
    rows = to_tuples(insight.branch_cash_forecast(spark, any_bank))
    assert_same_rows(
        [row[:3] for row in rows], [(*key, row[0]) for key, row in expected.items()]
    )
    for *key, _, forecast in rows:
        assert math.isfinite(forecast) and forecast >= 0
        assert forecast == 0 or expected[tuple(key)][2] > 0


def test_forecast_outperforms_trailing_mean_baseline(spark, medium_bank):
    baseline_rows = query_exact_results(medium_bank, DEMAND_SQL, 2).values()
    rows = to_tuples(insight.branch_cash_forecast(spark, medium_bank))
    squared_error = sum(
        (float(actual) - forecast) ** 2 for *_, actual, forecast in rows
    )
    assert squared_error < 0.9 * sum(
        (float(actual) - mean) ** 2 for actual, mean, _ in baseline_rows
    )


def test_forecast_has_no_data_leakage(spark, small_bank, bank):
    truncated_bank = bank(
        **truncate_history(read_bank_tables(small_bank), datetime(2024, 4, 1))
    )
    full, truncated = (
        {
            row[:2]: row[3]
            for row in to_tuples(insight.branch_cash_forecast(spark, folder))
        }
        for folder in (small_bank, truncated_bank)
    )
    assert truncated == pytest.approx(full, rel=1e-9)


def make_daily_withdrawals(branch_id: str, days_ago: range) -> list[dict]:
    days = (datetime(2024, 4, 1) - timedelta(n) for n in days_ago)
    return [
        make_txn(n, "CW", 1000, day, branch_id=branch_id)
        for n, day in zip(days_ago, days)
    ]


def test_forecast_tracks_constant_demand(spark, bank):
    forecast_df = insight.branch_cash_forecast(
        spark, bank(txn_log=make_daily_withdrawals("BR1", range(1, 31)))
    )
    assert all(
        900 <= row[3] <= 1100 for row in to_tuples(forecast_df) if row[0] == "BR1"
    )


@pytest.mark.parametrize("recent_days", [0, 112])
def test_older_demand_contributes_to_forecast(spark, bank, recent_days):
    log = make_daily_withdrawals("BR1", range(113, 453)) + make_daily_withdrawals(
        "BR2", range(1, recent_days + 1)
    )
    forecasts = to_tuples(insight.branch_cash_forecast(spark, bank(txn_log=log)))
    assert all(0 < row[3] < 1000 for row in forecasts if row[0] == "BR1")
    assert all(row[3] == 0 for row in forecasts if row[0] == "BR3")


def test_forecast_from_single_withdrawal_is_bounded(spark, bank):
    folder = bank(txn_log=[make_txn(1, "CW", 1000, "2024-03-31")])
    assert (
        max(row[3] for row in to_tuples(insight.branch_cash_forecast(spark, folder)))
        <= 1000
    )


def test_every_active_account_is_assigned_a_segment(spark, any_bank):
    expected = run_sql(
        any_bank,
        f"""SELECT account_id, count(*) FILTER (txn_type = 'CD'), count(*) FILTER (txn_type = 'CW'),
                   count(*) FILTER (txn_type = 'CQD'), sum(amount)
            FROM {TXNS_SQL} JOIN accounts USING (account_id)
            WHERE txn_type IN ('CD', 'CW', 'CQD') AND amount > 0 GROUP BY 1""",
    )
    rows = to_tuples(insight.account_segments(spark, any_bank))
    assert_same_rows([row[:5] for row in rows], to_tuples(expected))
    assert {row[5] for row in rows} <= set(range(5))


def test_segmentation_converges_to_compact_clusters(spark, medium_bank):
    rows = np.array(
        to_tuples(insight.account_segments(spark, medium_bank)), dtype=float
    )
    counts = rows[:, 1:4]
    labels = rows[:, 5].astype(int)
    features = np.log1p(np.column_stack([counts, rows[:, 4] / counts.sum(axis=1)]))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert ((features - centroids[labels]) ** 2).sum() <= features.var(
        axis=0
    ).sum() * len(features) / 4
    assert (np.diff(centroids[:, :3].sum(axis=1)) > 0).all()


def test_fewer_points_than_segments(spark, bank):
    folder = bank(
        txn_log=[make_txn(1, "CD", 5, None), make_txn(2, "CD", 5, None, account_id=102)]
    )
    assert index_by(
        insight.account_segments(spark, folder), "account_id", "segment"
    ) == {101: 0, 102: 0}


def test_every_valid_entry_within_limits_is_ranked(spark, any_bank):
    expected_ids = run_sql(
        any_bank,
        f"""SELECT DISTINCT entry_id FROM ({get_job_sql(feed.validate_feed)})
            JOIN txn_feed USING (entry_id) WHERE valid AND amount <= 50000 AND txn_type NOTNULL""",
    )
    ranked = index_by(
        insight.unusual_activity_scores(spark, any_bank), "rank", "entry_id", "score"
    )
    assert_same_rows([row[:1] for row in ranked.values()], to_tuples(expected_ids))
    scores = [ranked[rank][1] for rank in range(1, len(ranked) + 1)]
    assert scores == sorted(scores, reverse=True)
    assert all(math.isfinite(score) and score >= 0 for score in scores)


def test_anomaly_scores_use_per_account_baselines(spark, bank):
    weekdays = [
        day + timedelta(hours=10) for day in pd.bdate_range("2023-06-01", "2024-04-17")
    ]
    account_profiles = [(101, 500, "BR1", weekdays), (102, 40000, "BR2", weekdays)]
    account_profiles.append((154, 500, "BR1", weekdays[:60]))
    log = [
        make_txn(
            account_id * 1000 + n,
            "CW",
            amount + n % 7,
            day,
            account_id,
            branch_id=branch_id,
        )
        for account_id, amount, branch_id, days in account_profiles
        for n, day in enumerate(days)
    ]
    entries = [
        make_entry(1, "CW", 500, "2024-04-19 10:00"),
        make_entry(2, "CW", 40000, "2024-04-19 10:00", 102, branch_id="BR2"),
        make_entry(3, "CW", 40000, "2024-04-22 10:00"),
        make_entry(4, "CW", 500, "2024-04-23 10:00", branch_id="BR3"),
        make_entry(5, "CW", 500, "2024-04-24 03:00"),
        make_entry(6, "CW", 500, "2024-04-19 10:00", 154),
        *(make_entry(n, "CW", 500, "2024-04-25 10:00") for n in (7, 8, 9)),
    ]
    scored_df = insight.unusual_activity_scores(
        spark, bank(txn_log=log, txn_feed=entries)
    )
    assert index_by(scored_df.where("rank <= 7"), "entry_id", "main_signal") == {
        3: "amount",
        4: "branch",
        5: "timing",
        6: "silence",
        **dict.fromkeys((7, 8, 9), "burst"),
    }


def test_entries_reassigned_to_other_accounts_score_as_anomalies(
    spark, medium_bank, bank
):
    tables = read_bank_tables(medium_bank)
    account_ids = [row["account_id"] for row in tables["txn_feed"]]
    for row in tables["txn_feed"]:
        if row["entry_id"] % 20 == 0:
            row["account_id"] = account_ids[row["entry_id"] * 7 % len(account_ids)]
    scored_pdf = insight.unusual_activity_scores(spark, bank(**tables)).toPandas()
    assert roc_auc(scored_pdf.score, scored_pdf.entry_id % 20 == 0) > 0.8
