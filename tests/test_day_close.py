import random
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.bank import make_entry, write_bank_tables
from tests.checks import assert_matches_sql, index_by, to_tuples
from tests.messy_bank import generate_messy_tables
from tests.test_streaming import ONE_FILE_PER_TRIGGER, FileProducer
from tillbook import Books
from tillbook.catalog import get_job_sql
from tillbook.streaming.feed import stream_daily_withdrawals, stream_day_close


def test_closed_days_are_immutable_across_micro_batches_and_restarts(
    spark, bank, messy_bank, out
):
    tables = generate_messy_tables(seed=1)
    rows = sorted(
        tables["txn_feed"], key=lambda row: (row["submitted_at"], row["entry_id"])
    )
    folder = bank(**tables | {"txn_feed": None})
    producer = FileProducer(folder, "txn_feed", rows + rows[:80], files=4)
    closed_snapshots = []
    for num_files in (0, 2, 2):
        producer.send(num_files)
        result = stream_day_close(spark, folder, out, pace=ONE_FILE_PER_TRIGGER)
        closed_snapshots.append(
            Counter(to_tuples(Books(spark, out).stored("branch_days/closed")))
        )
    assert assert_matches_sql(result, messy_bank, get_job_sql(stream_day_close))
    assert closed_snapshots[0] < closed_snapshots[1] < closed_snapshots[2]
    assert len({row[:2] for row in closed_snapshots[2]}) == closed_snapshots[2].total()

    ids_by_table = {
        table: index_by(
            Books(spark, out).stored(f"branch_days/{table}"), "entry_id"
        ).keys()
        for table in ("counted", "late", "quarantined")
    }
    sent_ids = sorted({row["entry_id"] for row in rows})
    assert (
        sorted(entry_id for ids in ids_by_table.values() for entry_id in ids)
        == sent_ids
    )
    assert ids_by_table["quarantined"] == {
        row["entry_id"] for row in rows if row["branch_id"] is None
    }


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_day_closes_at_cutoff_despite_micro_batch_failure(
    spark, bank, out, monkeypatch, published
):
    original_publish = Books._publish

    def failing_publish(*args):
        if published:
            original_publish(*args)
        raise OSError("made-up failure")

    rows = [
        make_entry(
            1, "CD", 1, "2024-04-20 23:59", submitted_at="2024-04-21 01:59:59.999999"
        ),
        make_entry(
            2, "CD", 20, "2030-01-01", submitted_at="2024-04-21 01:59:59.999999"
        ),
        make_entry(3, "CW", 300, "2024-04-20 00:00", submitted_at="2024-04-21 02:00"),
        # Submitted before the cutoff, but arrives after its day was closed.
        make_entry(4, "CD", 4000, "2024-04-20 12:00"),
        make_entry(5, "CQD", 50_000, "2024-04-21 03:00"),
    ]
    folder = bank(txn_feed=None)
    lateness = timedelta(hours=2)
    producer = FileProducer(folder, "txn_feed", [*rows, rows[0]], files=2)
    producer.send(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Books, "_publish", failing_publish)
        stream_day_close(spark, folder, out, lateness=lateness)
    producer.send(1)
    assert sorted(
        to_tuples(stream_day_close(spark, folder, out, lateness=lateness))
    ) == [
        ("BR1", date(2024, 4, 20), True, 1, 1, 2, 3700),
        ("BR1", date(2024, 4, 21), False, 1, 0, 0, 0),
        ("BR1", date(2030, 1, 1), False, 1, 20, 0, 0),
    ]


def test_allowed_lateness_bounds_state_without_data_loss(spark, bank, out, tmp_path):
    rng, rows = random.Random(1), []
    for n in range(50 * 24):
        submitted_at = datetime(2024, 5, 1) + timedelta(hours=n)
        txn_ts = submitted_at - timedelta(days=rng.choice([0] * 8 + [1, 9]))
        rows.append(
            make_entry(n, "CW", "20000.005", txn_ts, n % 4, submitted_at=submitted_at)
        )
    folder = bank(txn_feed=None)
    FileProducer(folder, "txn_feed", rows, files=50).send(50)
    result = stream_daily_withdrawals(
        spark, folder, out, pace=ONE_FILE_PER_TRIGGER, lateness=timedelta(1)
    )
    full_feed_folder = write_bank_tables(tmp_path / "whole", txn_feed=rows)
    assert (
        assert_matches_sql(
            result, full_feed_folder, get_job_sql(stream_daily_withdrawals)
        )
        > 200
    )

    state_versions = Path(out, "withdrawal_days", "open").iterdir()
    assert max(len(pq.read_table(path)) for path in state_versions) == 2 * 4
    assert not list(Path(out, "_streams").glob("*/state"))
    books = Books(spark, out)
    assert list(books.deliveries.values()) == [49]
    assert books.stored("withdrawal_days/late").count() > 50
