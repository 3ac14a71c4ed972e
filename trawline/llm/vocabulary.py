"""Distributed vocabulary of any size that maps keys to their ordinals in byte order.

The sorted keys are split into shards of bounded size, and tasks build a minimal transducer for
each. Only an index of each shard's first key and size is collected. If the transducers' measured
total size is small, they are broadcast and keys are looked up map-side. Otherwise keys are shuffled
to the shard covering their range, and hot shards are replicated across tasks to mitigate skew.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from trawline.cluster.scratch import materialize
from trawline.llm.batches import map_batches, lengths_to_offsets
from trawline.llm.joins import num_blocks, broadcast_if_small
from trawline.llm.transducer import ABSENT, Transducer

SHARD_KEY_BYTES = 1024 * 1024
# Every Python worker holds its own copy of broadcast transducers.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
KEYS_PER_TASK = 5_000_000
_SHARDS = pa.schema({"key": pa.binary(), "size": pa.int64(), "transducer": pa.binary()})

Tables = Iterator[pa.Table | pa.RecordBatch]


class Vocabulary:
    """Sharded transducers built from a `key` column of distinct, non-empty binary values."""

    def __init__(self, keys_df: DataFrame) -> None:
        self._shards = materialize(
            map_batches(keys_df.select("key").sort("key"), _build, _SHARDS)
        )
        shard_metadata = sorted(
            self._shards.select("key", "size", length("transducer")).collect()
        )
        self._directory = _ShardIndex(
            np.array([bytes(row.key) for row in shard_metadata], object),
            lengths_to_offsets(
                np.array([row.size for row in shard_metadata], np.int64)
            ),
        )
        self._broadcast = None
        if sum(num_bytes for *_, num_bytes in shard_metadata) <= MAX_BROADCAST_BYTES:
            serialized = [row.transducer for row in sorted(self._shards.collect())]
            self._broadcast = keys_df.sparkSession.sparkContext.broadcast(serialized)

    def numbered(
        self, df: DataFrame, extract_keys: Callable[[Tables], Tables], schema: pa.Schema
    ) -> DataFrame:
        """Apply `extract_keys` to the batches of `df` and replace each `key` with its `ordinal`.

        `extract_keys` must yield tables matching `schema`. Out-of-vocabulary rows are dropped.
        """
        shard_index = self._directory
        broadcast = self._broadcast
        non_key_fields = [field for field in schema if field.name != "key"]
        output_schema = pa.schema([*non_key_fields, pa.field("ordinal", pa.int64())])

        def with_ordinals(
            table: pa.Table, transducers: Mapping[int, Transducer]
        ) -> Iterator[list]:
            ordinals = shard_index.ordinals(table["key"].combine_chunks(), transducers)
            matched = table.append_column("ordinal", [ordinals]).filter(
                ordinals != ABSENT
            )
            return (
                batch.columns
                for batch in matched.select(output_schema.names).to_batches()
            )

        def lookup_map_side(batches: Tables) -> Iterator[list]:
            transducers = dict(enumerate(map(Transducer.load, broadcast.value)))
            for table in extract_keys(batches):
                yield from with_ordinals(pa.table(table), transducers)

        def lookup_by_shard(batches: Tables) -> Iterator[list]:
            transducers = {}
            for table in map(pa.table, batches):
                is_key = pc.is_null(table["transducer"])
                # Rows are sorted by shard, so only the most recent transducer can still be needed.
                transducers = dict(list(transducers.items())[-1:])
                for row in table.filter(pc.invert(is_key)).to_pylist():
                    transducers[row["shard"]] = Transducer.load(row["transducer"])
                yield from with_ordinals(table.filter(is_key), transducers)

        if broadcast:
            return map_batches(df, lookup_map_side, output_schema)
        return map_batches(
            self._routed(df, extract_keys, schema), lookup_by_shard, output_schema
        )

    def _routed(
        self, df: DataFrame, extract_keys: Callable, schema: pa.Schema
    ) -> DataFrame:
        """Co-partition the extracted keys with their transducers, salting hot shards.

        Each partition is sorted by `shard`, with a shard's `transducer` row preceding its keys.
        """
        keys_df = materialize(self._with_shards(df, extract_keys, schema))
        replica_counts_df = keys_df.groupBy("shard").agg(
            num_blocks(count("*"), KEYS_PER_TASK).alias("copies")
        )
        replica_counts_df = broadcast_if_small(materialize(replica_counts_df))
        salt = pmod(xxhash64(*schema.names), col("copies")).cast("int")
        all_salts = explode(sequence(lit(0), col("copies") - 1))
        shards_df = self._with_shards(self._shards, iter, _SHARDS).select(
            "shard", "transducer"
        )
        salted_keys_df = keys_df.join(replica_counts_df, "shard").withColumn(
            "copy", salt
        )
        replicated_shards_df = shards_df.join(replica_counts_df, "shard").withColumn(
            "copy", all_salts
        )
        combined_df = salted_keys_df.unionByName(
            replicated_shards_df, allowMissingColumns=True
        ).repartition("shard", "copy")
        return combined_df.sortWithinPartitions("shard", isnull("transducer"))

    def _with_shards(
        self, df: DataFrame, extract_keys: Callable, schema: pa.Schema
    ) -> DataFrame:
        shard_index = self._directory

        def assign_shards(batches: Tables) -> Iterator[list]:
            for table in extract_keys(batches):
                for batch in pa.table(table).to_batches():
                    yield [*batch.columns, shard_index.shards_of(batch["key"])]

        return map_batches(
            df, assign_shards, schema.append(pa.field("shard", pa.int64()))
        )


class _ShardIndex(NamedTuple):
    """Range index holding the first key and first ordinal of each shard."""

    first_keys: np.ndarray
    first_ordinals: np.ndarray

    def shards_of(self, keys: pa.Array) -> np.ndarray:
        """Return the shard whose range covers each key, or -1 for keys before the first shard."""
        return (
            np.searchsorted(
                self.first_keys, keys.to_numpy(zero_copy_only=False), "right"
            )
            - 1
        )

    def ordinals(
        self, keys: pa.Array, transducers: Mapping[int, Transducer]
    ) -> np.ndarray:
        """Return each key's ordinal, or `ABSENT`. Keys are deduplicated before lookup."""
        encoded = keys.dictionary_encode()
        shard_ids = self.shards_of(encoded.dictionary)
        order = np.argsort(shard_ids, kind="stable")
        ordinals = np.full(len(shard_ids), ABSENT)
        starts = np.flatnonzero(np.diff(shard_ids[order], prepend=-1))
        for start, end in pairwise([*starts, len(shard_ids)]):
            key_indices = order[start:end]
            shard_id = shard_ids[order[start]]
            local_ordinals = transducers[shard_id].ordinals(
                encoded.dictionary.take(key_indices)
            )
            ordinals[key_indices] = np.where(
                local_ordinals == ABSENT,
                ABSENT,
                self.first_ordinals[shard_id] + local_ordinals,
            )
        return ordinals[encoded.indices.to_numpy()]


def _build(batches: Tables) -> Iterator[list]:
    """Yield one shard per `SHARD_KEY_BYTES` of a task's sorted keys, plus one for any remainder."""

    def build_shard(keys: list[bytes]) -> list:
        return [[keys[0]], [len(keys)], [Transducer.of_sorted(keys).dump()]]

    keys, num_bytes = [], 0
    for key in (key for batch in batches for key in batch["key"].to_pylist()):
        keys.append(key)
        if (num_bytes := num_bytes + len(key)) >= SHARD_KEY_BYTES:
            yield build_shard(keys)
            keys, num_bytes = [], 0
    if keys:
        yield build_shard(keys)
