"""Read a table as a stream and publish each micro-batch exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.codes import normalise_codes
from tillbook.sources import schemas
from tillbook.sources.books import Books
from tillbook.sources.files import HadoopFileSystem
from tillbook.sources.release import Release
from tillbook.sources.scratch import materialise


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger options. By default, process all available files and then stop."""

    files_per_delivery: int | None = None
    # Processing-time trigger interval, such as "5 minutes". If set, the query runs until stopped.
    every: str | None = None


def read_stream(books: Books, table: str, pace: Pace) -> DataFrame:
    """Read a table's source file or directory as a stream and normalise its codes."""
    path = books.delivered_path(table)
    try:
        schemas.check_schema(table, books.spark.read.parquet(path).schema)
    except AnalysisException as error:
        # An empty directory has no schema to validate.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    if not HadoopFileSystem(books.spark, path).is_folder(path):
        # The file source requires a directory or glob, so convert a single file's path to a glob.
        path = path.removesuffix("t") + "[t]"
    reader = books.spark.readStream.schema(schemas.get_table_ddl(table))
    if pace.files_per_delivery:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_delivery)
    # Raise maxFileAge to avoid data loss: the default skips files a week older than the newest.
    return normalise_codes(reader.option("maxFileAge", "36500d").parquet(path))


def merge_totals(
    books: Books, table: str, df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add ``df`` to the table's per-key totals, or return ``df`` if the table is unpublished."""
    if not books.has(table):
        return df
    sums = (
        F.sum(column).alias(column) for column in df.columns if column not in key_cols
    )
    return (
        df.unionByName(books.stored(table).select(*df.columns))
        .groupBy(*key_cols)
        .agg(*sums)
    )


def upsert_table(
    books: Books, release: Release, table: str, df: DataFrame, key_cols: Sequence[str]
) -> None:
    """Upsert ``df`` into a table on ``key_cols`` and publish it. Null keys never match."""
    if books.has(table):
        df = df.unionByName(books.stored(table).join(df, list(key_cols), "left_anti"))
    release.replace(table, df)


def run_stream(
    books: Books,
    job: str,
    stream: DataFrame,
    publish: Callable[[Release, DataFrame], None],
    pace: Pace,
    output_mode: str = "append",
) -> None:
    """Run the streaming query, passing each materialised micro-batch to ``publish``.

    The batch ID is committed in the same release as the data. If the query stops after that but
    before Spark checkpoints its progress, Spark replays the batch and it is skipped.
    """
    checkpoint = f"{books.folder}/_streams/{job}"
    if job in books.deliveries and not books.files.exists(checkpoint):
        raise RuntimeError(
            f"{checkpoint} is missing, so {job} cannot tell what it has read."
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if job in books.deliveries and batch_id <= books.deliveries[job]:
            # A replayed batch must still be consumed, or the state store would miss its rows.
            batch_df.write.format("noop").mode("append").save()
            return
        with books.release(job, delivery=batch_id) as release:
            # Materialise the batch so it is computed once and downstream queries can use AQE.
            publish(release, materialise(batch_df, "delivery", books.spark))

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if job not in books.deliveries:
        # No data has arrived yet. Publish empty tables so that the job's outputs can be read.
        process_batch(books.spark.createDataFrame([], stream.schema), -1)
