"""The outputs of one job run, written concurrently and published atomically."""

import uuid
from collections.abc import Callable, Collection
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tillbook.functions.codes import normalise_codes
from tillbook.functions.periods import MONTH_COLUMN, with_month
from tillbook.sources import schemas
from tillbook.sources.files import HadoopFileSystem
from tillbook.sources.tables import Part, Table, month_label

MAX_CONCURRENT_WRITES = 8


@dataclass(frozen=True)
class PendingWrite:
    """A handle to an asynchronous table write."""

    spark: SparkSession
    table: Table
    writing: Future

    def read(self) -> DataFrame:
        """Wait for the write and read the result back, to avoid recomputing it."""
        self.writing.result()
        return self.table.read(self.spark).drop(MONTH_COLUMN)


class Release:
    """Context manager that starts each write in the background and waits for all on exit."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        get_current_table: Callable[[str], Table | None],
    ):
        self.tables: dict[str, Table] = {}
        self._spark = spark
        self._folder = folder
        self._current = get_current_table
        self._pool = ThreadPoolExecutor(MAX_CONCURRENT_WRITES)
        self._writes: list[Future] = []
        self._last_ids: dict[str, int] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._pool.shutdown(cancel_futures=exc_value is not None)
        if exc_value is None:
            self.wait()
            for name, last_id in self._last_ids.items():
                # The bank may append to a raw input table, so never cache that table's last ID.
                if not any(
                    part.path.endswith(".parquet") for part in self._parts(name)
                ):
                    self.tables[name] = replace(self._table(name), last_id=last_id)

    def wait(self) -> None:
        """Wait for the submitted writes, re-raising the exception if one failed."""
        for future in self._writes:
            future.result()

    def replace(
        self, name: str, df: DataFrame, by_month: bool | None = None
    ) -> PendingWrite:
        """Overwrite a table with ``df``, keeping its partitioning unless ``by_month`` is given."""
        pending_write = self._write(
            name, df, self._is_by_month(name) if by_month is None else by_month
        )
        self.tables[name] = pending_write.table
        return pending_write

    def append(
        self, name: str, df: DataFrame, laid_out_as: str | None = None
    ) -> PendingWrite:
        """Append ``df`` to a table, using its partitioning or that of table ``laid_out_as``."""
        pending_write = self._write(name, df, self._is_by_month(laid_out_as or name))
        self.tables[name] = replace(
            pending_write.table, parts=self._parts(name) + pending_write.table.parts
        )
        return pending_write

    def replace_months(self, name: str, months: Collection[str], df: DataFrame) -> None:
        """Overwrite the partitions labelled ``months`` in a month-partitioned table with ``df``."""
        if months:
            table = self.tables[name] = self._table(name).without_months(months)
            self.append(name, df)
            self.tables[name] = replace(self.tables[name], last_id=table.last_id)

    def revise(
        self, name: str, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite a table with ``transform``, which may only modify rows that match ``keys_df``.

        If the table is partitioned by month, only partitions with matching rows are rewritten.
        """
        table = self._table(name)
        df = table.read(self._spark)
        if not table.by_month:
            self.replace(name, transform(df))
            return
        matched_df = df.join(keys_df.distinct(), keys_df.columns, "left_semi")
        # Safe to collect: at most one row per calendar month.
        months = [
            month for (month,) in matched_df.select(month_label()).distinct().collect()
        ]
        self.replace_months(
            name, months, transform(df.filter(month_label().isin(months)))
        )

    def share(
        self, name: str, pending_write: PendingWrite, append: bool = True
    ) -> None:
        """Reuse a write's files for a second table, which may have a subset of the columns."""
        schema = (
            schemas.get_table_ddl(name)
            if name in schemas.TABLES
            else pending_write.table.schema
        )
        existing_parts = self._parts(name) if append else ()
        self.tables[name] = Table(schema, existing_parts + pending_write.table.parts)

    def split(
        self,
        df: DataFrame,
        is_valid: Column,
        valid_table: str,
        invalid_table: str,
        append: bool = False,
    ) -> PendingWrite:
        """Route rows to ``valid_table`` or ``invalid_table`` by ``is_valid``, in a single pass."""
        path = self._new_path(f"{valid_table}-or-{invalid_table}")
        parts_by_table = {
            name: Part(f"{path}/table={name}") for name in (valid_table, invalid_table)
        }
        schema = _schema_to_ddl(df)
        for name, part in parts_by_table.items():
            self.tables[name] = Table(
                schema, (*(self._parts(name) if append else ()), part)
            )

        def write_partitions(path: str) -> None:
            routed_df = df.withColumn(
                "table", when(is_valid, valid_table).otherwise(invalid_table)
            )
            routed_df.write.partitionBy("table").parquet(path)
            for part in parts_by_table.values():
                HadoopFileSystem(self._spark, path).ensure_folder(part.path)

        return PendingWrite(
            self._spark,
            Table(schema, tuple(parts_by_table.values())),
            self._start(write_partitions, path),
        )

    def take_ids(self, name: str, count: int) -> int:
        """Reserve a table's next ``count`` IDs and return the ID just before that range."""
        table = self._current(name)
        last_id = self._last_ids.get(name, table.last_id)
        if last_id is None:
            last_id = (
                table.read(self._spark)
                .agg(F.max(schemas.get_key_column(name)))
                .first()[0]
                or 0
            )
        self._last_ids[name] = last_id + count
        return last_id

    def replace_text(self, name: str, lines_df: DataFrame) -> None:
        """Write a single string column as text files, preserving partition order."""
        self.replace_files(name, "text", lines_df.write.text, "value string")

    def replace_files(
        self,
        name: str,
        file_format: str,
        write_fn: Callable[[str], None],
        schema: str = "",
    ) -> None:
        """Overwrite a table with the files that ``write_fn`` writes to the path passed to it."""
        path = self._new_path(name)
        self._start(write_fn, path)
        self.tables[name] = Table(schema, (Part(path),), format=file_format)

    def _table(self, name: str) -> Table | None:
        return self.tables.get(name) or self._current(name)

    def _parts(self, name: str) -> tuple[Part, ...]:
        return table.parts if (table := self._table(name)) else ()

    def _is_by_month(self, name: str) -> bool:
        return any(part.by_month for part in self._parts(name))

    def _write(self, name: str, df: DataFrame, by_month: bool) -> PendingWrite:
        if name in schemas.TABLES:
            df = df.select(*schemas.TABLES[name])
            schemas.check_schema(name, df.schema)
        path = self._new_path(name)
        future = self._start(
            (_partition_by_month(df) if by_month else df.write).parquet, path
        )
        return PendingWrite(
            self._spark, Table(_schema_to_ddl(df), (Part(path, by_month),)), future
        )

    def _new_path(self, name: str) -> str:
        return f"{self._folder}/{name}/{uuid.uuid4().hex}"

    def _start(self, write_fn: Callable[[str], None], path: str) -> Future:
        future = self._pool.submit(
            inheritable_thread_target(self._spark)(write_fn), path
        )
        self._writes.append(future)
        return future


def _partition_by_month(df: DataFrame) -> DataFrameWriter:
    """Return a writer that partitions by month and clusters by account.

    Range partitioning balances the output and splits skewed accounts. Clustering makes partial
    aggregation by account effective before the shuffle, and lets single-account lookups skip most
    files. Amounts are unsorted, so they get a Parquet Bloom filter. Codes are normalised on write
    so that filters on them can be pushed down to the scan.
    """
    sort_columns = [
        MONTH_COLUMN,
        *(name for name in ("account_id", "txn_id") if name in df.columns),
    ]
    partitioned_df = with_month(normalise_codes(df)).repartitionByRange(*sort_columns)
    return (
        partitioned_df.sortWithinPartitions(*sort_columns)
        .write.partitionBy(MONTH_COLUMN)
        .option("parquet.bloom.filter.enabled#amount", "true")
        .option("parquet.bloom.filter.adaptive.enabled", "true")
        .option("parquet.bloom.filter.candidates.number#amount", "10")
    )


def _schema_to_ddl(df: DataFrame) -> str:
    return ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
