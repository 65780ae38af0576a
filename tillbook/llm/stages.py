"""Run corpus pipeline stages in sequence, each reading the previous stage's persisted output."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.columns import shuffle_files_dropped
from tillbook.sources.files import HadoopFileSystem
from tillbook.sources.scratch import scratch_folder, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Iterable[tuple[str, Stage]],
    input_dir: str,
    work_dir: str | None = None,
) -> DataFrame:
    """Run named stages on the ``documents`` table in ``input_dir`` and return the final output.

    Each stage's output is written as Parquet, and its intermediate tables are then deleted. With a
    shared ``work_dir``, outputs persist across applications and an interrupted run resumes after
    its last completed stage. Reusing a ``work_dir`` with a different input path raises
    ``ValueError``. Also use a new directory whenever the input data or the stage code changes.
    """
    input_path = f"{input_dir.rstrip('/')}/documents.parquet"
    docs = spark.read.parquet(input_path)
    for name, stage in stages:
        stage_dir = f"{work_dir}/{name}" if work_dir else scratch_folder(spark, name)
        fs = HadoopFileSystem(spark, stage_dir)
        marker_path = f"{stage_dir}/finished.json"
        if not fs.exists(marker_path):
            # Each attempt writes to its own directory, so partial output is never read.
            output_path = (
                f"{fs.new_folder(fs.qualified(stage_dir), 'attempt').path}/rows"
            )
            with scratch_scope(), shuffle_files_dropped(spark):
                stage(spark, docs, input_dir).write.parquet(output_path)
            fs.create_text(
                marker_path, json.dumps({"input": input_path, "rows": output_path})
            )
        marker = json.loads(fs.read_text(marker_path))
        if marker["input"] != input_path:
            raise ValueError(
                f"{stage_dir} was made from {marker['input']}, not from {input_path}."
            )
        input_path = marker["rows"]
        docs = spark.read.parquet(input_path)
    return docs
