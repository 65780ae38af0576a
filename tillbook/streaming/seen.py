"""Deduplicate a stream, however late duplicates arrive, using about one bit of state per ID.

Spark's ``dropDuplicates`` would keep one state row per ID indefinitely. Here each range of IDs
shares one state row holding a bitmap of the IDs seen. The bitmap is compressed, so a nearly full
or nearly empty range takes a few dozen bytes.
"""

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, from_json, shiftright, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_RANGE_BITS = 12
_RANGE_SIZE = 1 << _RANGE_BITS


def deduplicate_stream(stream: DataFrame, key_col: str) -> DataFrame:
    """Keep the first row per key. Requires non-null integer keys and no nested columns."""

    # Deduplicate before the shuffle to avoid skew: all copies of a resent row go to one task.
    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["id"].to_numpy(), return_index=True)[1])

    # Serialise rows as JSON so that pandas does not coerce nullable integers to floats.
    row_json = to_json(array(*(col(name).cast("string") for name in stream.columns)))
    fields = (col("row")[i].cast(dtype) for i, (_, dtype) in enumerate(stream.dtypes))
    return (
        stream.select(col(key_col).cast("bigint").alias("id"), row_json.alias("row"))
        .mapInArrow(deduplicate_batches, "id bigint, row string")
        .withColumn("range", shiftright("id", _RANGE_BITS))
        .groupBy("range")
        .applyInPandasWithState(
            _filter_unseen_rows,
            "row string",
            "seen binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .select(explode(array(from_json("row", "array<string>"))).alias("row"))
        .select(*fields)
        .toDF(*stream.columns)
    )


def _filter_unseen_rows(
    _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    bitmap = zlib.decompress(state.get[0]) if state.exists else bytes(_RANGE_SIZE // 8)
    seen = np.unpackbits(np.frombuffer(bitmap, np.uint8))
    for batch in batches:
        offsets, first_indices = np.unique(
            batch["id"].to_numpy() % _RANGE_SIZE, return_index=True
        )
        yield pd.DataFrame(
            {"row": batch["row"].to_numpy()[first_indices[seen[offsets] == 0]]}
        )
        seen[offsets] = 1
    state.update((zlib.compress(np.packbits(seen).tobytes()),))
