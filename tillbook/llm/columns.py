"""Column expressions and DataFrame helpers shared across operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    lit,
    struct,
    transform,
    when,
)

from tillbook.sources.scratch import Operator, materialise, materialise_result

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def once(value: Column) -> Column:
    """Wrap a projected expression so that Spark does not re-evaluate it in downstream filters."""
    return explode(array(value))


def with_codegen_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column as with ``once``, but using codegen instead of interpreted evaluation."""
    return df.withColumn(name, value).withColumn(name, once(col(name)))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def total(values: Column, data_type: str = "bigint") -> Column:
    """Sum the elements of an array column."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, value: acc + value)


def nest_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and nest the input row in a ``row`` struct to avoid name collisions."""
    return docs.select(struct("*").alias("row"), *columns)


def unnest_row(docs: DataFrame, text: Column | None = None) -> DataFrame:
    """Undo ``nest_row``, optionally replacing ``text`` and updating ``n_chars`` if it changed."""
    row = col("row")
    if text is not None:
        row_schema = docs.schema["row"].dataType
        row = row.withField("text", text)
        if "n_chars" in row_schema.names:
            length = F.length(text).cast(row_schema["n_chars"].dataType)
            is_unchanged = text.eqNullSafe(col("row.text"))
            row = row.withField(
                "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length)
            )
    return docs.select(row.alias("row")).select("row.*")


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialise an intermediate table and clean up its shuffle files."""
    with shuffle_files_dropped(df.sparkSession):
        return materialise(df, label)


def materialises_result(label: str) -> Callable[[Operator], Operator]:
    """Decorate an operator to ``store`` its result and delete its intermediate tables."""

    def decorator(func: Operator) -> Operator:
        @wraps(func)
        def wrapper(docs: DataFrame, *args, **kwargs) -> DataFrame:
            with shuffle_files_dropped(docs.sparkSession):
                return materialise_result(label)(func)(docs, *args, **kwargs)

        return wrapper

    return decorator


@contextmanager
def shuffle_files_dropped(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each job's shuffle files as soon as it finishes.

    Shuffle files can be larger than the corpus, and would otherwise stay until garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
