"""Shuffle n-gram keys to their shards' partitions in parcels: compressed rows of many keys.

One row per text chunk and shard would produce more and smaller rows as the corpus grows. Instead,
each chunk is split into a bounded number of parcels, one per *group* of adjacent shards. A group's
tasks merge incoming parcels into chunk-sized bundles and split those for narrower groups, until
each group is a single shard. Parcel size stays stable, and the number of shuffles grows
logarithmically with corpus size.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.llm.arrays import (
    get_list_lengths,
    list_array,
    lengths_to_offsets,
    iter_runs,
)
from tillbook.llm.trigram_shards import (
    ShardLayout,
    sum_counts_by_key,
    pack,
    sort_keys,
    unpack,
)

# Each key is stored with its count or, if ``doc_ids`` is non-empty, with an index into ``doc_ids``.
# In the latter case, parcels built together share the same ``chunk`` value.
PARCEL_SCHEMA = "shard bigint, salt bigint, size bigint, keys binary, doc_ids array<bigint>, chunk bigint"

_BUNDLE_KEYS = 1 << 19
_SHARDS_PER_TASK = 4
_MAX_TASKS = 1 << 20


@dataclass(frozen=True)
class ShardRouter:
    """Routes parcels to the shards in ``layout``, splitting at most ``fan_out`` ways per stage."""

    layout: Callable[[], ShardLayout]
    fan_out: int

    def cut(
        self, keys: np.ndarray, values: np.ndarray, doc_ids: pa.Array | None = None
    ) -> pa.RecordBatch:
        """Split a chunk's sorted keys into parcels for the top-level shard groups."""
        layout = self.layout()
        return build_parcels(
            layout, keys, values, doc_ids, self._widths()[0], len(layout)
        )

    def deliver(self, parcels: DataFrame) -> DataFrame:
        """Shuffle the output of ``cut`` into single-shard parcels, sorted within each partition."""
        for input_width, output_width in pairwise(self._widths()):
            split_groups = partial(self._relay, input_width, output_width)
            parcels = self.by_shard(parcels).mapInArrow(split_groups, PARCEL_SCHEMA)
        return self.by_shard(parcels)

    def by_shard(self, parcels: DataFrame) -> DataFrame:
        """Repartition with a few shards per partition, offsetting the partition id by the salt."""
        num_partitions = min(-(-len(self.layout()) // _SHARDS_PER_TASK), _MAX_TASKS)
        partition_id = ((col("shard") + col("salt")) % num_partitions).cast("int")
        return parcels.repartitionById(
            num_partitions, partition_id
        ).sortWithinPartitions("shard")

    def _widths(self) -> list[int]:
        widths = [1]
        while widths[0] * self.fan_out < len(self.layout()):
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def _relay(
        self, input_width: int, output_width: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        groups = (
            batch[rows]
            for batch in batches
            for rows in iter_runs(batch["shard"].to_numpy())
        )
        for bundle in split_into_bundles(groups):
            keys, values = unpack_bundle(bundle)
            if len(doc_ids := bundle["doc_ids"].flatten()):
                keys, order = sort_keys(keys)
                yield build_parcels(
                    self.layout(),
                    keys,
                    values[order],
                    doc_ids,
                    output_width,
                    input_width,
                )
            else:
                yield build_parcels(
                    self.layout(),
                    *sum_counts_by_key([(keys, values)]),
                    None,
                    output_width,
                    input_width,
                )


def build_parcels(
    layout: ShardLayout,
    keys: np.ndarray,
    values: np.ndarray,
    doc_ids: pa.Array | None = None,
    group_width: int = 1,
    num_tasks: int = 1,
) -> pa.RecordBatch:
    """Pack sorted keys into one parcel per ``group_width`` shards.

    Each parcel is salted over a share of ``num_tasks`` proportional to its size.
    """
    shard_ids = []
    sizes = []
    payloads = []
    doc_id_arrays = []
    for shard, rows in layout.split(keys, group_width):
        parcel_values = values[rows]
        parcel_doc_ids = pa.array([], pa.int64())
        if doc_ids is not None:
            used_mask = np.zeros(len(doc_ids), bool)
            used_mask[parcel_values] = True
            doc_indices = np.flatnonzero(used_mask)
            local_indices = np.empty(len(doc_ids), np.int64)
            local_indices[doc_indices] = np.arange(len(doc_indices))
            parcel_values = local_indices[parcel_values]
            parcel_doc_ids = doc_ids.take(doc_indices)
        shard_ids.append(shard)
        sizes.append(len(rows))
        payloads.append(pack(keys.take(rows, axis=1), parcel_values))
        doc_id_arrays.append(parcel_doc_ids)
    salt_buckets = np.maximum(np.array(sizes) * num_tasks // len(values), 1)
    chunk_id = pa.scalar(None, pa.int64()) if doc_ids is None else doc_ids[0]
    return pa.record_batch(
        {
            "shard": shard_ids,
            "salt": np.array([zlib.crc32(payload) for payload in payloads])
            % salt_buckets,
            "size": sizes,
            "keys": payloads,
            "doc_ids": list_array(
                pa.concat_arrays(doc_id_arrays),
                lengths_to_offsets([*map(len, doc_id_arrays)]),
            ),
            "chunk": pa.repeat(chunk_id, len(shard_ids)),
        }
    )


def unpack_parcels(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
    """Yield ``(shard, (keys, values))`` for each parcel."""
    for batch in batches:
        for shard, size, keys in zip(batch["shard"], batch["size"], batch["keys"]):
            yield shard.as_py(), unpack(keys.as_py(), size.as_py())


def split_into_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches of parcels into bundles with about as many keys as a text chunk."""
    for batch in batches:
        for rows in iter_runs(
            lengths_to_offsets(batch["size"].to_numpy())[:-1] // _BUNDLE_KEYS
        ):
            yield batch[rows]


def unpack_bundle(bundle: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a bundle's keys with their counts or their indices into the flattened ``doc_ids``."""
    keys, values = map(
        np.hstack, zip(*(contents for _, contents in unpack_parcels([bundle])))
    )
    doc_id_offsets = lengths_to_offsets(get_list_lengths(bundle["doc_ids"]))[:-1]
    return keys, values + np.repeat(doc_id_offsets, bundle["size"].to_numpy())
