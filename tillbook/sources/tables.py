"""Table metadata: schema, file locations and partitioning."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillbook.functions.periods import MONTH_COLUMN, with_month


def month_label() -> Column:
    """Return a row's month partition value as a non-null string."""
    return coalesce(col(MONTH_COLUMN).cast("string"), lit("undated"))


@dataclass(frozen=True)
class Part:
    """An immutable directory of data files."""

    path: str
    by_month: bool = False
    # Month partitions, as ``month_label`` values, that a later part has replaced.
    superseded: tuple[str, ...] = ()


@dataclass(frozen=True)
class Table:
    """A table defined as the union of its parts."""

    schema: str
    parts: tuple[Part, ...]
    format: str = "parquet"
    # The last allocated ID, if the catalog has generated IDs for this table.
    last_id: int | None = None

    @property
    def by_month(self) -> bool:
        """Whether every part is partitioned by month, and therefore has normalised codes."""
        return all(part.by_month for part in self.parts)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table, including the month column for pruning if any part is partitioned."""
        dfs = [self._load_monthly(spark, part) for part in self.parts if part.by_month]
        unpartitioned_paths = [part.path for part in self.parts if not part.by_month]
        if not dfs:
            return self._load(spark, unpartitioned_paths)
        if unpartitioned_paths:
            dfs.append(with_month(self._load(spark, unpartitioned_paths)))
        return reduce(DataFrame.unionByName, dfs)

    def without_months(self, months: Collection[str]) -> Self:
        """Return a copy of this month-partitioned table that excludes the given months."""
        parts = tuple(
            replace(part, superseded=tuple(sorted({*part.superseded, *months})))
            for part in self.parts
        )
        return replace(self, parts=parts)

    def _load(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        return spark.read.schema(self.schema).format(self.format).load(paths)

    def _load_monthly(self, spark: SparkSession, part: Part) -> DataFrame:
        df = spark.read.schema(f"{self.schema}, {MONTH_COLUMN} date").parquet(part.path)
        return (
            df.filter(~month_label().isin(*part.superseded)) if part.superseded else df
        )
