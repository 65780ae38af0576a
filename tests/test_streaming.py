import os
import random
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.bank import to_arrow_table, make_entry
from tests.checks import assert_matches_sql, assert_same_rows, index_by, to_tuples
from tests.messy_bank import generate_messy_tables
from tests.serial import SerialBank
from tillbook import Books
from tillbook.catalog import get_job_sql
from tillbook.sources.schemas import SchemaError
from tillbook.streaming import feed, log
from tillbook.streaming.runner import Pace
from tillbook.streaming.seen import deduplicate_stream

ONE_FILE_PER_TRIGGER = Pace(files_per_delivery=1)


class FileProducer:
    """Writes a table's rows to its streaming source directory, one Parquet file at a time."""

    def __init__(self, input_dir: str, table: str, rows: list[dict], files: int):
        self.table = table
        self.folder = Path(input_dir) / f"{table}.parquet"
        size = -(-len(rows) // files)
        self.waiting = list(
            enumerate(rows[n : n + size] for n in range(0, len(rows), size))
        )

    def send(self, files: int) -> None:
        for _ in range(files):
            file_index, rows = self.waiting.pop(0)
            staging_path = self.folder.parent / "draft"
            pq.write_table(to_arrow_table(self.table, rows), staging_path)
            os.utime(staging_path, (1_700_000_000 + file_index,) * 2)
            staging_path.rename(self.folder / f"{file_index}.parquet")


def serial_ledger(input_dir: str) -> list[tuple]:
    serial = SerialBank(input_dir)
    serial.history.clear()
    decisions = serial.post_feed("submitted_at")
    return [(*row[:2], row[2] is None, row[4] + row[5], *row[6:]) for row in decisions]


@pytest.mark.parametrize(
    "job, table",
    [
        (feed.stream_validate_and_route, "txn_feed"),
        (feed.stream_daily_withdrawals, "txn_feed"),
        (feed.stream_monthly_limits, "txn_feed"),
        (log.stream_account_activity, "txn_log"),
    ],
)
def test_result_is_independent_of_order_batching_and_restarts(
    spark, bank, messy_bank, out, job, table
):
    tables = generate_messy_tables(seed=1)
    rows = random.Random(0).sample(tables[table], len(tables[table]))
    input_dir = bank(**tables | {table: None})
    producer = FileProducer(input_dir, table, rows, files=4)

    assert job(spark, input_dir, out).isEmpty()
    producer.send(1)
    job(spark, input_dir, out)
    producer.send(3)
    assert assert_matches_sql(
        job(spark, input_dir, out, pace=ONE_FILE_PER_TRIGGER),
        messy_bank,
        get_job_sql(job),
    )
    assert assert_matches_sql(job(spark, input_dir, out), messy_bank, get_job_sql(job))


def test_ledger_matches_serial_reference(spark, any_bank):
    assert_same_rows(
        to_tuples(feed.stream_ledger(spark, any_bank)), serial_ledger(any_bank)
    )


def test_ledger_state_persists_across_micro_batches_and_restarts(
    spark, bank, messy_bank, out
):
    tables = generate_messy_tables(seed=1)
    rows = sorted(
        tables["txn_feed"], key=lambda row: (row["submitted_at"], row["entry_id"])
    )
    input_dir = bank(**tables | {"txn_feed": None})
    producer = FileProducer(input_dir, "txn_feed", rows + rows[:50], files=4)

    producer.send(1)
    feed.stream_ledger(spark, input_dir, out)
    producer.send(3)
    decisions = feed.stream_ledger(spark, input_dir, out, pace=ONE_FILE_PER_TRIGGER)
    assert_same_rows(to_tuples(decisions), serial_ledger(messy_bank))


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_failed_micro_batch_is_applied_exactly_once(
    spark, bank, out, monkeypatch, published
):
    original_publish = Books._publish

    def failing_publish(*args):
        if published:
            original_publish(*args)
        raise OSError("made-up failure")

    rows = [
        make_entry(1, "CW", 100),
        make_entry(2, "CW", 100),
        make_entry(1, "CW", 100),
        make_entry(3, "CW", 100),
    ]
    input_dir = bank(txn_feed=None)
    producer = FileProducer(input_dir, "txn_feed", rows, files=2)
    producer.send(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Books, "_publish", failing_publish)
        feed.stream_ledger(spark, input_dir, out)

    producer.send(1)
    decisions = feed.stream_ledger(spark, input_dir, out)
    assert index_by(decisions, "entry_id", "cleared_balance") == {
        1: 99900,
        2: 99800,
        3: 99700,
    }


def test_missing_feed_column_raises_schema_error(spark, bank):
    input_dir = bank(txn_feed=None)
    rows = to_arrow_table("txn_feed", [make_entry(1, "CW", 5)]).drop_columns("amount")
    pq.write_table(rows, f"{input_dir}/txn_feed.parquet/0.parquet")
    with pytest.raises(SchemaError, match="amount is missing"):
        feed.stream_ledger(spark, input_dir)


def test_processing_time_trigger_picks_up_new_files(spark, bank, out):
    input_dir = bank(txn_feed=None)
    producer = FileProducer(
        input_dir, "txn_feed", [make_entry(1, "CW", 5), make_entry(2, "CW", 7)], files=2
    )
    job = feed.stream_daily_withdrawals
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, input_dir, out, pace=Pace(every="1 second"))
        try:
            for batch_id in range(2):
                producer.send(1)
                while Books(spark, out).deliveries.get(job.__name__) != batch_id:
                    assert not wait([future], timeout=0.2).done, future.exception()
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert index_by(future.result(), "account_id", "total_withdrawn") == {101: 12}


@pytest.mark.parametrize(
    "job, prefix",
    [(feed.stream_validate_and_route, "screened"), (feed.stream_ledger, "ledger")],
)
def test_entries_are_routed_to_three_outputs(spark, bank, out, job, prefix):
    rows = [
        make_entry(1, "CD", 50000),
        make_entry(2, "CD", 50001),
        make_entry(3, "CD", 90000, account_id=105),
    ]
    job(spark, bank(txn_feed=rows), out)
    books = Books(spark, out)
    actual = {
        output: index_by(books.stored(f"{prefix}_{output}"), "entry_id", "reason")
        for output in ("accepted", "rejected", "high_value")
    }
    assert actual == {
        "accepted": {1: None, 2: None},
        "rejected": {3: "ACCOUNT_NOT_OPEN"},
        "high_value": {2: None},
    }


def test_edge_case_rows_are_deduplicated_with_values_preserved(spark, bank, out):
    ids = (-(2**63), -4097, -1, 0, 4095, 4096, 2**63 - 1)
    edge_values = {"branch_id": ' É"\\\n', "txn_ts": "2024-03-10 02:30:00.000001"}
    rows = [
        make_entry(n, "CD", "999999999999999.9999", user_id=n) | edge_values
        for n in ids
    ]
    rows.append(make_entry(7, None, "0.0001", user_id=None, branch_id=""))
    input_dir = bank(txn_feed=None)
    FileProducer(input_dir, "txn_feed", rows[::2] + rows * 2, files=3).send(3)
    feed.stream_validate_and_route(spark, input_dir, out, pace=ONE_FILE_PER_TRIGGER)
    expected = to_arrow_table("txn_feed", rows)
    routed = feed._read_routed_decisions(Books(spark, out), "screened").select(
        *expected.column_names
    )
    assert_same_rows(to_tuples(routed), to_tuples(expected))


def test_bitmap_deduplication_uses_less_state_than_distinct(spark, tmp_path):
    ids = spark.range(200_000).sample(0.5, seed=1)
    ids.write.parquet(str(tmp_path / "ids"))
    stream = spark.readStream.schema(ids.schema).parquet(str(tmp_path / "ids"))
    state_sizes = {}
    for name, deduplicated in (
        ("bitmaps", deduplicate_stream(stream, "id")),
        ("rows", stream.distinct()),
    ):
        writer = deduplicated.writeStream.format("noop").trigger(availableNow=True)
        writer.start(checkpointLocation=str(tmp_path / name)).awaitTermination()
        files = (
            path for path in (tmp_path / name / "state").rglob("*") if path.is_file()
        )
        state_sizes[name] = sum(path.stat().st_size for path in files)
    assert state_sizes["bitmaps"] < ids.count() / 2
    assert 10 * state_sizes["bitmaps"] < state_sizes["rows"]
