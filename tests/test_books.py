import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.bank import account, make_amendment, to_arrow_table, make_entry, make_txn
from tests.checks import assert_same_rows, index_by, session_settings, to_tuples
from tillbook import Books
from tillbook.plans.corrections import merge_amendments_with_images
from tillbook.plans.feed import append_feed_to_log, post_balances
from tillbook.plans.loading import load_bank_tables
from tillbook.sources.schemas import STORED_TABLES, SchemaError
from tillbook.sources.scratch import (
    materialise,
    materialise_result,
    scratch_scope,
    get_scratch_root,
)


def ids(books: Books, table_name: str) -> list[int]:
    return sorted(row[0] for row in to_tuples(books.stored(table_name)))


def test_release_is_atomic(spark, out):
    books = Books(spark, out)
    with books.release("first") as release:
        release.replace("a", spark.range(1))
        release.replace("b", spark.range(1)).read()
        assert not Books(spark, out).has("b")

    with pytest.raises(PySparkException), books.release("second") as release:
        release.replace("a", spark.range(5))
        release.append("b", spark.range(5).filter(assert_true(col("id") < 4).isNull()))
    assert ids(Books(spark, out), "a") == ids(Books(spark, out), "b") == [0]


def test_reader_has_snapshot_isolation(spark, out):
    with Books(spark, out).release("first") as release:
        release.replace("a", spark.range(1))
    reader = Books(spark, out)
    with Books(spark, out).release("second") as release:
        release.append("a", spark.range(1, 2))
        release.append("a", spark.range(2, 3))
    assert (ids(reader, "a"), ids(Books(spark, out), "a")) == ([0], [0, 1, 2])


def test_second_concurrent_writer_is_rejected(spark, out):
    first_writer = Books(spark, out)
    second_writer = Books(spark, out)
    with first_writer.release("one") as release:
        release.replace("a", spark.range(1))
    with pytest.raises(FileExistsError), second_writer.release("other") as release:
        release.replace("a", spark.range(9))
    assert ids(Books(spark, out), "a") == [0]


def test_split_with_one_empty_output(spark, out):
    books = Books(spark, out)
    with books.release("split") as release:
        combined = release.split(spark.range(3), col("id") < 9, "small", "large")
    assert (ids(books, "small"), ids(books, "large"), combined.read().count()) == (
        [0, 1, 2],
        [],
        3,
    )


def test_appended_parts_are_not_rewritten_until_compaction(spark, out):
    books, paths = Books(spark, out), []
    for batch_id in range(20):
        with books.release("stream", batch_id) as release:
            appended = release.append(
                "a", spark.range(batch_id, batch_id + 1, numPartitions=1)
            )
        paths += [part.path for part in appended.table.parts]
    assert Books(spark, out).paths("a") == paths

    books.compact("a")
    reopened = Books(spark, out)
    assert len(reopened.paths("a")) == 1
    assert (reopened.deliveries, ids(reopened, "a")) == (
        {"stream": 19},
        list(range(20)),
    )


def test_books_are_relocatable(spark, out, tmp_path):
    with Books(spark, out).release("first") as release:
        release.replace("a", spark.range(2))
    copy = Books(spark, shutil.copytree(out, tmp_path / "a copy"))
    assert ids(copy, "a") == [0, 1]
    assert all(path.startswith(copy.folder) for path in copy.paths("a"))


def test_job_can_publish_to_input_dir(spark, bank):
    input_dir = bank(txn_feed=[make_entry(1, "CD", 5)])
    for _ in range(2):
        posted = post_balances(spark, input_dir, input_dir + "/")
        assert index_by(posted, "account_id", "cleared_balance")[101] == 100_005


def test_circular_source_is_rejected(spark, bank, out):
    input_dir = bank()
    post_balances(spark, input_dir, out)
    with pytest.raises(ValueError, match="cannot be its source"):
        post_balances(spark, out, input_dir)


def test_balance_overflow_raises_instead_of_writing_null(spark, bank, out):
    input_dir = bank(
        accounts=[account(101, 10**15 - 1)], txn_feed=[make_entry(1, "CD", 1)]
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        with pytest.raises(PySparkException, match="Too large to store"):
            post_balances(spark, input_dir, out)
    assert not Books(spark, out).published


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_own_tables(spark, tmp_path):
    (tmp_path / "someone-elses").mkdir()
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(
            spark, {"spark.checkpoint.dir": str(tmp_path)}
        ), scratch_scope():
            materialised_df = materialise(spark.range(3), "numbers")
            assert all(str(tmp_path) in path for path in materialised_df.inputFiles())
    assert [path.name for path in tmp_path.iterdir()] == ["someone-elses"]


def test_materialise_result_removes_intermediate_tables(spark, tmp_path):
    @materialise_result("doubled")
    def double_ids(df, fail=False):
        intermediate_df = materialise(df, "working")
        if fail:
            raise InterruptedError
        return intermediate_df.select((2 * col("id")).alias("id"))

    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(
            spark, {"spark.checkpoint.dir": str(tmp_path)}
        ), scratch_scope():
            result = double_ids(spark.range(3))
            with pytest.raises(InterruptedError):
                double_ids(spark.range(3), fail=True)
            assert not list(tmp_path.glob("*working*"))
            assert sorted(to_tuples(result)) == [(0,), (2,), (4,)]
    assert not list(tmp_path.iterdir())


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_load_is_idempotent(spark, messy_bank, out):
    first_summary = to_tuples(load_bank_tables(spark, messy_bank, out))
    assert_same_rows(to_tuples(load_bank_tables(spark, messy_bank, out)), first_summary)
    reload_summary = to_tuples(load_bank_tables(spark, out))
    assert_same_rows(
        reload_summary,
        [(name, row_count, 0, *rest) for name, row_count, _, *rest in first_summary],
    )
    for name in STORED_TABLES:
        source_df = Books(spark, messy_bank).read(name)
        assert_same_rows(
            to_tuples(Books(spark, out).stored(name)), to_tuples(source_df)
        )


@pytest.mark.parametrize("wrong_type", [False, True])
def test_load_fails_on_missing_column_or_wrong_type(spark, bank, out, wrong_type):
    input_dir = bank()
    accounts = to_arrow_table("accounts", [account(1)]).drop_columns("cleared_balance")
    if wrong_type:
        accounts = accounts.append_column("cleared_balance", pa.array([1.5]))
    pq.write_table(accounts, Path(input_dir) / "accounts.parquet")
    with pytest.raises(SchemaError, match="cleared_balance is (missing|double)"):
        load_bank_tables(spark, input_dir, out)
    assert not Books(spark, out).published


def test_append_preserves_monthly_partitioning(spark, loaded_books, out):
    appended_count = append_feed_to_log(spark, loaded_books, out).count()
    books = Books(spark, out)
    initial_count = Books(spark, loaded_books).stored("txn_log").count()
    assert books.stored("txn_log").count() == initial_count + appended_count
    assert all(part.by_month for part in books.table("txn_log").parts)


def test_last_id_is_persisted_for_loaded_log(spark, bank, out):
    log = [make_txn(40, "CD", 5, "2024-01-05")]
    load_bank_tables(spark, bank(txn_log=log), out)
    for entry_id in (1, 2):
        append_feed_to_log(
            spark, bank(txn_log=log, txn_feed=[make_entry(entry_id, "CD", 5)]), out
        )
    books = Books(spark, out)
    assert (ids(books, "txn_log"), books.table("txn_log").last_id) == ([40, 41, 42], 42)


def test_last_id_is_recomputed_each_run_for_source_log(spark, bank, out):
    log = [make_txn(40, "CD", 5, "2024-01-05"), make_txn(42, "CD", 5, "2024-01-06")]
    for count in (1, 2):
        append_feed_to_log(
            spark, bank(txn_log=log[:count], txn_feed=[make_entry(count, "CD", 5)]), out
        )
    assert ids(Books(spark, out), "txn_log") == [40, 41, 42, 43]


def test_corrections_rewrite_only_affected_month_partitions(spark, bank, out):
    days = {1: "2024-01-05", 2: "2024-02-05", 3: "2024-02-06", 4: None}
    log = [make_txn(txn_id, "CD", 5, day) for txn_id, day in days.items()]
    first = make_amendment(1, 2, 6)
    second = make_amendment(2, 4, 7)
    load_bank_tables(spark, bank(txn_log=log), out)
    for amendments in ([first], [first], [first, second]):
        merge_amendments_with_images(
            spark, bank(txn_log=log, txn_amendments=amendments), out
        )

    books = Books(spark, out)
    expected = {1: 5, 2: 6, 3: 5, 4: 7}
    assert index_by(books.stored("txn_log"), "txn_id", "amount") == expected
    assert [spark.read.parquet(path).count() for path in books.paths("txn_log")] == [
        4,
        2,
        1,
    ]

    books.compact("txn_log")
    assert index_by(Books(spark, out).stored("txn_log"), "txn_id", "amount") == expected
    assert [part.by_month for part in books.table("txn_log").parts] == [True]
