"""Registry of jobs by name, used by the CLI and by schedulers."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tillbook.plans import (
    audits,
    branches,
    cheques,
    closing,
    corrections,
    customers,
    feed,
    fees,
    insight,
    loading,
    loans,
    masters,
    products,
    replay,
    report_pack,
    search,
    statements,
    views,
)
from tillbook.streaming import feed as feed_streams
from tillbook.streaming import log as log_streams

Job = Callable[..., DataFrame]

_MODULES = (
    *(
        loading,
        feed,
        corrections,
        cheques,
        masters,
        replay,
        fees,
        closing,
        statements,
        loans,
    ),
    *(audits, search, views, branches, customers, products, report_pack, insight),
    *(feed_streams, log_streams),
)


def _is_job(member: object) -> bool:
    """Return whether ``member`` is a public function ``(spark, input_dir, ...) -> DataFrame``."""
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters)[:2] == ["spark", "input_dir"]
    return has_job_params and signature.return_annotation is DataFrame


JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if _is_job(member)
}


def get_job_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of a job run with default arguments, if one exists."""
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
