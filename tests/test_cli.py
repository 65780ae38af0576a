from decimal import Decimal

import pytest

from tests.bank import make_entry, make_txn
from tests.checks import index_by
from tillbook import Books
from tillbook.catalog import JOBS
from tillbook.cli import build_parser, main

pytestmark = pytest.mark.usefixtures("spark")


def run(job: str, input_dir: str, out: str, *options: str) -> None:
    main([job, "--input", input_dir, "--output", out, *options])


def test_every_job_has_subcommand():
    parser = build_parser()
    assert all(name in parser.format_help() for name in JOBS)
    assert all(
        parser.parse_args([name, "--input", "bank"]).command == name for name in JOBS
    )


def test_job_applies_policy_file(spark, bank, out, tmp_path, capsys):
    policy_path = tmp_path / "policy.toml"
    policy_path.write_text("free_txns_per_month = 0\nactivity_fee = 0.1\n")
    input_dir = bank(txn_feed=[make_entry(1, "CD", 5), make_entry(2, "XX", 5)])
    run("post_incoming_transactions", input_dir, out, "--policy", str(policy_path))
    balances = index_by(
        Books(spark, out).stored("accounts"), "account_id", "cleared_balance"
    )
    assert balances[101] == Decimal("100004.9")

    capsys.readouterr()
    main(["tables", "--input", out])
    assert "refused_entries" in capsys.readouterr().out
    main(["show", "refused_entries", "--input", out])
    assert "BAD_TYPE" in capsys.readouterr().out


def test_report_is_stored_under_job_name(spark, bank, out):
    input_dir = bank(txn_log=[make_txn(1, "CD", 5, "2020-02-02 20:00")])
    run("today_totals", input_dir, out, "--as-of", "2020-02-02")
    totals = Books(spark, out).stored("results/today_totals")
    assert index_by(totals, "txn_type", "total_amount") == {"CD": 5}


def test_runs_streaming_job(spark, bank, out):
    input_dir = bank(txn_feed=[make_entry(1, "CW", 5)])
    run("stream_daily_withdrawals", input_dir, out, "--files-per-delivery", "1")
    assert Books(spark, out).stored("daily_withdrawals").count() == 1
