"""Temporary tables on the cluster's shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import is_local
from tillbook.sources.files import HadoopFileSystem, OwnFolder

Operator = Callable[..., DataFrame]

_scope: ContextVar[list[OwnFolder] | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may go without."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared directory, deleted when its ``scratch_scope`` or the application exits."""
    root = get_scratch_root(spark)
    folder = HadoopFileSystem(spark, root).new_folder(root, f"tillbook-{label}")
    scope = _scope.get()
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits."""
    created_folders: list[OwnFolder] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            folder.remove()


def materialise(
    rows: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, using ``spark`` if given.

    This truncates the lineage like a checkpoint. Parquet also allows column pruning and provides
    size statistics for join planning.
    """
    spark = spark or rows.sparkSession
    return _write_and_read_back(scratch_folder(spark, label), rows, spark)


def materialise_result(label: str) -> Callable[[Operator], Operator]:
    """Decorate a DataFrame function to materialise its result and clean up intermediate tables.

    Intermediate tables are deleted as soon as the result is written or the function fails, so a
    long job only retains the scratch tables of its current step.
    """

    def decorator(func: Operator) -> Operator:
        @wraps(func)
        def wrapper(rows: DataFrame, /, *args, **kwargs) -> DataFrame:
            spark = rows.sparkSession
            folder = scratch_folder(spark, label)
            with scratch_scope():
                return _write_and_read_back(folder, func(rows, *args, **kwargs), spark)

        return wrapper

    return decorator


def _write_and_read_back(
    folder: str, rows: DataFrame, spark: SparkSession
) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
