"""Assign rows to shards by consistent hashing with a permutation-based lookup table (Eisenbud et al., "Maglev", 2016).

Slot counts differ by at most one between shards, and adding or removing a shard moves little more
than that shard's rows. Assigning a row takes one hash and one lookup, with no shuffle.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, posexplode, split, xxhash64

# Caps the size of the broadcast lookup table, which does not grow with the data.
MAX_SLOTS = 2**20


def build_lookup_table(shards: Iterable[int], n_slots: int = 65537) -> list[int]:
    """Build the slot-to-shard table round-robin, giving each shard the next free slot in its preference list.

    A shard's preference list does not depend on the other shards. ``n_slots`` must be prime so that
    every stride covers all slots, and should be at least 100 times the number of shards.
    """
    shards = sorted(set(shards))
    if not 2 <= n_slots <= MAX_SLOTS or any(
        n_slots % k == 0 for k in range(2, math.isqrt(n_slots) + 1)
    ):
        raise ValueError(f"n_slots must be a prime of at most {MAX_SLOTS}")
    if not 0 < len(shards) <= n_slots:
        raise ValueError(
            "there must be at least one shard, and no more shards than slots"
        )
    preferences = [_slot_preferences(shard, n_slots) for shard in shards]
    slot_to_shard: list[int | None] = [None] * n_slots
    for i in range(n_slots):
        shard_idx = i % len(shards)
        slot_to_shard[
            next(slot for slot in preferences[shard_idx] if slot_to_shard[slot] is None)
        ] = shards[shard_idx]
    return slot_to_shard


def assign_shards(
    df: DataFrame, shards: Iterable[int], key: str = "doc_id", n_slots: int = 65537
) -> DataFrame:
    """Add a ``shard`` column, replacing any existing column with that name.

    The shard is looked up at slot ``xxhash64(key) mod n_slots``, so rows with the same key (including
    null) go to the same shard, and each row's assignment is independent of the other rows.
    """
    # Encode the table as one literal so it is added to the plan in a single call.
    slot_to_shard = split(
        lit(",".join(map(str, build_lookup_table(shards, n_slots)))), ","
    ).cast("array<int>")
    lookup_df = df.sparkSession.range(0, 1, 1, 1).select(
        posexplode(slot_to_shard).alias("slot", "shard")
    )
    sharded_df = df.join(
        broadcast(lookup_df), pmod(xxhash64(df[key]), lit(n_slots)) == lookup_df["slot"]
    )
    conflicting_cols = (df[name] for name in df.columns if name.lower() == "shard")
    return sharded_df.drop(lookup_df["slot"], *conflicting_cols)


def write_shards(
    df: DataFrame,
    output_dir: str,
    shards: Iterable[int],
    key: str = "doc_id",
    n_slots: int = 65537,
) -> DataFrame:
    """Write rows to a new directory as Parquet partitioned by ``shard``, and read them back.

    Spark rebalances using runtime sizes, so a shard skewed by a hot key is written by multiple tasks.
    """
    sharded_df = assign_shards(df, shards, key, n_slots)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def _slot_preferences(shard: int, n_slots: int) -> Iterator[int]:
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % n_slots
    stride = int.from_bytes(digest[8:16]) % (n_slots - 1) + 1
    return ((offset + k * stride) % n_slots for k in range(n_slots))
