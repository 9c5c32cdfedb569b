"""Minimal perfect hashing of 32-byte digests using cascading bit arrays (Limasset et al., 2017), sharded with Spark."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

from timepoint.llm.arrays import mix64, lengths_to_offsets
from timepoint.llm.tables import materialize_and_free_shuffles

DIGEST_BYTES = 32
DIGESTS_PER_SHARD = 1 << 17

_BITS_PER_KEY = 2
_SHARD_SCHEMA = (
    "shard long, level_sizes array<long>, bits binary, digests binary, winners binary"
)


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` known keys to unique slots from 0 to ``n - 1``, using about 3.3 bits per key.

    Each level hashes the remaining keys and sets the bits hit by exactly one key. A key's slot is the rank of its bit.
    An unknown key maps to -1 or to another key's slot.
    """

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash from distinct keys, each given as a row of 64-bit words."""
        levels = [np.zeros(0, bool)]
        while len(keys):
            size = _BITS_PER_KEY * len(keys)
            positions = _hash_to_positions(keys, len(levels) - 1, size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels[1:]],
            np.packbits(np.concatenate(levels)).tobytes(),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8))
        ranks = lengths_to_offsets(bits)
        level_offsets = lengths_to_offsets(np.array(self.level_sizes, np.int64))
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, size in enumerate(self.level_sizes):
            positions = level_offsets[level] + _hash_to_positions(
                keys[unresolved], level, size
            )
            is_hit = bits[positions] == 1
            slots[unresolved[is_hit]] = ranks[positions[is_hit]]
            unresolved = unresolved[~is_hit]
        return slots


@dataclass(frozen=True)
class DigestIndex:
    """An index from digest to canonical document id. ``shards`` is a regular DataFrame that can be saved and reused.

    Each row holds one shard's perfect hash, along with the full digests and their canonical ids in slot order.
    """

    shards: DataFrame

    @classmethod
    def build(
        cls, fingerprints: DataFrame, digests_per_shard: int = DIGESTS_PER_SHARD
    ) -> DigestIndex:
        """Build the index from (doc_id, digest) rows, keeping the smallest id for each digest."""
        winners = materialize_and_free_shuffles(
            fingerprints.groupBy("digest").agg(F.min("doc_id").alias("winner"))
        )
        n_partitions = int(
            winners.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_shards = max(n_partitions, math.ceil(winners.count() / digests_per_shard))
        shards = (
            winners.withColumn("shard", _shard_id(n_shards))
            .groupBy("shard")
            .applyInArrow(_build_shard, _SHARD_SCHEMA)
        )
        return cls(
            materialize_and_free_shuffles(shards.withColumn("n_shards", lit(n_shards)))
        )

    def look_up(
        self, probes: DataFrame, probes_per_task: int = DIGESTS_PER_SHARD
    ) -> DataFrame:
        """Add a ``winner`` column with the canonical id for each ``digest``, or null if the digest is not indexed.

        Digests in ``probes`` must be distinct. When probes far outnumber slots, shards are replicated across tasks.
        """
        metadata = self.shards.select("n_shards").first()
        if metadata is None:
            return probes.withColumn("winner", lit(None).cast("long"))
        probes = materialize_and_free_shuffles(probes)
        n_replicas = max(
            1, math.ceil(probes.count() / (metadata.n_shards * probes_per_task))
        )
        salted_probes = probes.withColumns(
            {
                "shard": _shard_id(metadata.n_shards),
                "copy": pmod(F.hash("digest"), n_replicas),
            }
        )
        replicas = self.shards.withColumn(
            "copy", explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        schema = probes.withColumn("winner", lit(None).cast("long")).schema
        return (
            salted_probes.groupBy("shard", "copy")
            .cogroup(replicas.groupBy("shard", "copy"))
            .applyInArrow(_look_up_digests, schema)
        )


def _shard_id(n_shards: int) -> Column:
    return pmod(xxhash64("digest"), n_shards)


def _hash_to_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.zeros(len(keys), np.uint64)
    for word in keys.T:
        hashes = mix64(hashes ^ word, level)
    return (hashes % size).astype(np.int64)


def _digests_to_keys(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, DIGEST_BYTES // 8)


def _build_shard(winners: pa.Table) -> pa.Table:
    keys = _digests_to_keys(b"".join(winners["digest"].to_numpy()))
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    return pa.table(
        {
            "shard": winners["shard"][:1],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits],
            "digests": [keys[slot_order].tobytes()],
            "winners": [
                winners["winner"].to_numpy()[slot_order].astype("<i8").tobytes()
            ],
        }
    )


def _look_up_digests(probes: pa.Table, shards: pa.Table) -> pa.Table:
    winners = pa.nulls(probes.num_rows, pa.int64())
    for shard in shards.to_pylist():
        keys = _digests_to_keys(b"".join(probes["digest"].to_numpy()))
        slots = PerfectHash(shard["level_sizes"], shard["bits"]).slots(keys)
        is_member = (slots >= 0) & (
            _digests_to_keys(shard["digests"])[slots] == keys
        ).all(axis=1)
        winners = pa.array(
            np.frombuffer(shard["winners"], "<i8")[slots], mask=~is_member
        )
    return probes.drop_columns(["shard", "copy"]).append_column("winner", winners)
