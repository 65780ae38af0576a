"""The bank's table catalog: a directory of tables versioned by atomic releases.

A job writes each output to a new subdirectory, then commits them together by creating the next
numbered manifest under ``_releases``. The manifest lists the directories of every table. Nothing
is overwritten, so a failed job leaves the catalog unchanged, and readers never see a partial
release. Only one job at a time may publish to a directory.

A table that is not in any manifest is looked up in the source catalog, and finally falls back to
the bank's raw input file or directory, ``<table>.parquet``.
"""

import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from dataclasses import asdict, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from tillbook.functions.codes import get_code_columns, normalise_codes
from tillbook.functions.periods import MONTH_COLUMN
from tillbook.sources import schemas
from tillbook.sources.files import HadoopFileSystem
from tillbook.sources.release import Release
from tillbook.sources.scratch import scratch_folder, scratch_scope
from tillbook.sources.tables import Part, Table


class Books:
    """Catalog of the tables in the latest release of ``folder``, falling back to ``source``."""

    def __init__(self, spark: SparkSession, folder: str, source: str | None = None):
        self.spark = spark
        self.files = HadoopFileSystem(spark, str(folder))
        self.folder = self.files.qualified(str(folder))
        self._publishing = threading.Lock()

        manifest_path = self.files.last_match(f"{self.folder}/_releases/*.json")
        manifest = (
            json.loads(self.files.read_text(manifest_path)) if manifest_path else {}
        )
        self.number: int = manifest.get("number", 0)
        self.deliveries: dict[str, int] = manifest.get("deliveries", {})
        self.published = {
            name: self._from_listing(entry)
            for name, entry in manifest.get("tables", {}).items()
        }

        source = source or manifest.get("source")
        upstream = Books(spark, source) if source else None
        self._source = (
            upstream._source
            if upstream and upstream.folder == self.folder
            else upstream
        )
        if self._source and self._source._rests_on(self.folder):
            raise ValueError(
                f"{source} is built on {self.folder}, so it cannot be its source."
            )

    @classmethod
    def for_job(
        cls, spark: SparkSession, input_dir: str, output_dir: str | None
    ) -> Self:
        """Open the catalog that a job writes to: ``output_dir``, with ``input_dir`` as its source.

        Without an output directory the job is a dry run. It writes everything to a scratch
        directory that is deleted when the application exits.
        """
        return cls(spark, output_dir or scratch_folder(spark, "trial"), input_dir)

    def table(self, name: str) -> Table | None:
        """Return a table's metadata, or ``None`` if it has not been published yet."""
        if name in self.published:
            return self.published[name]
        if self._source:
            return self._source.table(name)
        if name in schemas.TABLES:
            return Table(
                schemas.get_table_ddl(name), (Part(self.delivered_path(name)),)
            )
        return None

    def delivered_path(self, name: str) -> str:
        """Return the path of a table's raw input file or directory."""
        if self._source:
            return self._source.delivered_path(name)
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return self.table(name) is not None

    def paths(self, name: str) -> list[str]:
        """Return the files or directories that make up a table."""
        return [part.path for part in self._require(name).parts]

    def read(self, name: str) -> DataFrame:
        """Read a table with its codes normalised, as the operators expect."""
        table = self._require(name)
        df = table.read(self.spark)
        return df if table.by_month else normalise_codes(df)

    def stored(self, name: str) -> DataFrame:
        """Read a table as stored, without normalising its codes."""
        return self._require(name).read(self.spark).drop(MONTH_COLUMN)

    def verify(self, name: str) -> None:
        """Validate the schema of a table's files, as Spark reads missing columns as nulls."""
        # Month-partitioned parts were validated on write, and may contain no files.
        for path in (
            part.path for part in self._require(name).parts if not part.by_month
        ):
            schemas.check_schema(
                name, self.spark.read.parquet(path, mergeSchema=True).schema
            )

    def requests(
        self, name: str, *journals: str, where: Column | None = None
    ) -> DataFrame:
        """Read and deduplicate a request table, excluding requests recorded in ``journals``."""
        self.verify(name)
        key = schemas.get_key_column(name)
        df = self.read(name) if where is None else self.read(name).filter(where)
        df = (
            deduplicate_requests(df, key)
            if name in schemas.TABLES_WITH_EXACT_DUPLICATES
            else df.distinct()
        )
        return self.unlisted(df, key, *journals)

    def unlisted(self, df: DataFrame, join_key: str, *journals: str) -> DataFrame:
        """Return the rows whose key is not in any of the journals."""
        for journal in filter(self.has, journals):
            df = df.join(self.stored(journal), join_key, "left_anti")
        return df

    def read_all(self) -> dict[str, DataFrame]:
        """Read all seven stored tables, keyed by name."""
        return {name: self.read(name) for name in schemas.STORED_TABLES}

    @contextmanager
    def release(self, job_name: str, delivery: int | None = None) -> Iterator[Release]:
        """Stage a job's outputs and publish them atomically if the block succeeds.

        Scratch tables created inside the block are deleted on exit. A streaming job passes its
        micro-batch ID as ``delivery``, which is committed along with the outputs.
        """
        with scratch_scope(), Release(self.spark, self.folder, self.table) as release:
            yield release
        self._publish(job_name, release.tables, delivery)

    def as_after(self, release: Release) -> Self:
        """Return a snapshot, for reading only, that includes a release's uncommitted writes."""
        release.wait()
        snapshot = copy(self)
        snapshot.published = {**self.published, **release.tables}
        return snapshot

    def compact(self, name: str) -> None:
        """Compact the parts that a table has accumulated across releases into one."""
        table = self._require(name)
        with self.release("compact") as release:
            pending_write = release.replace(name, self.stored(name))
            release.tables[name] = replace(pending_write.table, last_id=table.last_id)

    def _release_path(self, release_number: int) -> str:
        return f"{self.folder}/_releases/{release_number:010d}.json"

    def _rests_on(self, folder: str) -> bool:
        return self.folder == folder or bool(
            self._source and self._source._rests_on(folder)
        )

    def _require(self, name: str) -> Table:
        table = self.table(name)
        if table is None:
            raise LookupError(f"{self.folder} has no table {name}")
        return table

    def _publish(
        self, job_name: str, changed_tables: dict[str, Table], delivery: int | None
    ) -> None:
        with self._publishing:
            release_number = self.number + 1
            tables = {**self.published, **changed_tables}
            batch_ids = (
                self.deliveries
                if delivery is None
                else {**self.deliveries, job_name: delivery}
            )
            manifest = {
                "number": release_number,
                "job": job_name,
                "source": self._source.folder if self._source else None,
                "deliveries": batch_ids,
                "tables": {
                    name: self._to_listing(table) for name, table in tables.items()
                },
            }
            self.files.create_text(
                self._release_path(release_number), json.dumps(manifest, indent=1)
            )
            self.number, self.published, self.deliveries = (
                release_number,
                tables,
                batch_ids,
            )

    def _to_listing(self, table: Table) -> dict:
        """Build a manifest entry. Paths inside the catalog are relative, so it can be moved."""
        entry = asdict(table)
        for part in entry["parts"]:
            if part["path"].startswith(f"{self.folder}/"):
                part["path"] = "." + part["path"].removeprefix(self.folder)
        return entry

    def _from_listing(self, entry: dict) -> Table:
        for part in entry["parts"]:
            if part["path"].startswith("./"):
                part["path"] = self.folder + part["path"].removeprefix(".")
        parts = tuple(Part(**part) for part in entry["parts"])
        return Table(**entry | {"parts": parts})


def deduplicate_requests(requests: DataFrame, key: str) -> DataFrame:
    """Deduplicate requests by ID, assuming that rows with the same ID are exact duplicates.

    Including the code columns does not change the result, but lets Spark push filters on them below
    the shuffle and avoids a sort. Unlike with ``distinct``, unused columns can still be pruned.
    """
    return requests.dropDuplicates([key, *get_code_columns(requests)])
