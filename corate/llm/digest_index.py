"""A persistent, sharded index that maps each distinct digest in a corpus to its canonical document.

Each shard is one row: a minimal perfect hash whose slots store the full digests and the locators of
the canonical documents (``winners``). Digests are uniformly distributed regardless of the text, so
shard sizes are bounded.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from corate.llm.batches import Batches
from corate.llm.perfect_hash import PerfectHash
from corate.settings import SHUFFLE_PARTITIONS, Setting
from corate.sources.sinks import publish

# Approximate number of indexed digests, and of probe digests, that a task holds at a time.
SHARD_DIGESTS = Setting("spark.corate.llm.shardDigests", 65_536)

# Identifies a document for later lookup. The maximum locator in a group has the largest id.
LOCATOR_TYPE = "struct<doc_id: bigint, doc_key: bigint, checksum: bigint>"

_DIGEST_BYTES = 32
_SHARDS_PER_FILE = 16
_SHARD_SCHEMA = (
    "shard bigint, n_shards bigint, level_sizes array<bigint>, bits binary, "
    f"digests binary, winners array<{LOCATOR_TYPE}>"
)


class DigestIndex:
    """A digest index published to ``folder`` by ``build``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.shards = spark.read.schema(_SHARD_SCHEMA).parquet(folder)
        (self.n_shards,) = self.shards.select("n_shards").first() or (1,)

    @classmethod
    def build(cls, winners: DataFrame, folder: str) -> "DigestIndex":
        """Index a materialized table of (digest, winner) rows with distinct 32-byte digests."""
        spark = winners.sparkSession
        n_partitions = SHUFFLE_PARTITIONS.of(winners)
        n_shards = max(ceil(winners.count() / SHARD_DIGESTS.of(winners)), n_partitions)

        def build_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            digests = _digests_to_words(rows["digest"])
            perfect_hash = PerfectHash.of(digests)
            slot_order = np.argsort(perfect_hash.slots(digests))
            locators = rows["winner"].take(slot_order).combine_chunks()
            fields = {"shard": key[0], "n_shards": n_shards, **perfect_hash._asdict()}
            return pa.table(
                {name: [value] for name, value in fields.items()}
                | {"digests": [digests[slot_order].tobytes()]}
                | {"winners": pa.ListArray.from_arrays([0, len(rows)], locators)}
            )

        sharded_winners = winners.select(
            "digest", "winner", _hash_partition_id(n_shards, "shard")
        )
        shards = sharded_winners.groupBy("shard").applyInArrow(
            build_shard, _SHARD_SCHEMA
        )
        publish(
            spark,
            folder,
            shards.write.option("maxRecordsPerFile", _SHARDS_PER_FILE).parquet,
        )
        return cls(spark, folder)

    def entries(self) -> DataFrame:
        """Return the (digest, winner) rows the index was built from."""
        slots = self.shards.select("digests", "winners")
        return slots.mapInArrow(_explode_slots, f"digest binary, winner {LOCATOR_TYPE}")

    def look_up(self, probes: DataFrame) -> DataFrame:
        """Add ``held`` to ``probes``: the indexed locator, or null if the digest is not found.

        ``probes`` must be a materialized table of distinct digests. If it is much larger than the
        index, each shard's probes are split into several partitions.
        """
        n_parts = max(
            ceil(probes.count() / (self.n_shards * SHARD_DIGESTS.of(probes))), 1
        )
        sharded_probes = probes.select(
            "*",
            _hash_partition_id(self.n_shards, "shard"),
            _hash_partition_id(n_parts, "part"),
        )
        replicated_shards = self.shards.selectExpr(
            "*", f"explode(sequence(0L, {n_parts - 1})) AS part"
        )
        cogrouped = sharded_probes.groupBy("shard", "part").cogroup(
            replicated_shards.groupBy("shard", "part")
        )
        return cogrouped.applyInArrow(
            _probe_shard, probes.withColumn("held", lit(None).cast(LOCATOR_TYPE)).schema
        )


def _hash_partition_id(n_partitions: int, name: str) -> Column:
    return expr(f"pmod(xxhash64('{name}', digest), {n_partitions}L) AS {name}")


def _digests_to_words(digests: pa.ChunkedArray) -> np.ndarray:
    packed = digests.combine_chunks().cast(pa.binary(_DIGEST_BYTES))
    words = np.frombuffer(
        packed.buffers()[1], np.uint64, offset=packed.offset * _DIGEST_BYTES
    )
    return words[: len(packed) * _DIGEST_BYTES // 8].reshape(len(packed), -1)


def _explode_slots(batches: Batches) -> Batches:
    for batch in batches:
        for packed, winners in zip(batch["digests"], batch["winners"]):
            buffers = [None, packed.as_buffer()]
            digests = pa.Array.from_buffers(
                pa.binary(_DIGEST_BYTES), len(winners), buffers
            )
            yield pa.record_batch(
                {"digest": digests.cast(pa.binary()), "winner": winners.values}
            )


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up each probe's slot and compare the stored digest to reject false positives."""
    winners = pc.list_flatten(shard["winners"])
    slots = np.full(len(probes), -1)
    if len(probes) and len(shard):
        probe_digests = _digests_to_words(probes["digest"])
        stored_digests = np.frombuffer(shard["digests"][0].as_py(), np.uint64).reshape(
            len(winners), -1
        )
        perfect_hash = PerfectHash(
            *[shard[name][0].as_py() for name in PerfectHash._fields]
        )
        slots = perfect_hash.slots(probe_digests)
        slots[(stored_digests[slots] != probe_digests).any(axis=1)] = -1
    locators = winners.take(pa.array(slots, mask=slots < 0))
    return probes.drop_columns(["shard", "part"]).append_column("held", locators)
