"""Shard assignment using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim
their next free slot in round-robin order. Slot counts differ by at most one, and since a
permutation depends only on the shard id, adding or removing a shard moves few rows between the
others.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, posexplode, split, xxhash64

from issueclock.llm.columns import named

SHARDS = 256
SLOTS = 65_537
MAX_SLOTS = 1_100_000
ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class ShardTable:
    """Lookup table in which ``owners[slot]`` is the id of the shard assigned to that slot."""

    owners: tuple[int, ...]

    @classmethod
    def fill(
        cls, shards: int | Iterable[int] = SHARDS, slots: int = SLOTS
    ) -> "ShardTable":
        """Build a table from a shard count or from explicit shard ids.

        ``slots`` must be a prime of at most ``MAX_SLOTS``, which bounds the broadcast size. Use
        about 100 slots per shard and keep the total fixed when the shards change.
        """
        shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
        if not 0 < len(shard_ids) <= slots <= MAX_SLOTS or not _is_prime(slots):
            raise ValueError(
                f"Need a prime number of slots from one per shard up to {MAX_SLOTS}."
            )
        owners: list[int | None] = [None] * slots
        round_robin = cycle(
            [(shard_id, _slot_permutation(shard_id, slots)) for shard_id in shard_ids]
        )
        for shard_id, permutation in islice(round_robin, slots):
            owners[next(slot for slot in permutation if owners[slot] is None)] = (
                shard_id
            )
        return cls(tuple(owners))

    def moved_share(self, other: "ShardTable") -> float:
        """Return the fraction of keys reassigned by switching to another table of the same size."""
        pairs = zip(self.owners, other.owners, strict=True)
        return sum(old_shard != new_shard for old_shard, new_shard in pairs) / len(
            self.owners
        )


def assign_shards(
    df: DataFrame, table: ShardTable, key: Iterable[str] = ("doc_id",)
) -> DataFrame:
    """Add each row's ``slot``, a hash of its ``key`` columns, and that slot's ``shard``.

    Both replace input columns of the same names. No rows are shuffled, dropped or duplicated. Rows
    with equal keys, including null keys, go to the same shard. If the key may be skewed, add a
    column such as the text to it.
    """
    # Embed the table in the plan as one string literal, so no Python worker is needed to supply it.
    owners = split(lit(",".join(map(str, table.owners))), ",").cast("array<int>")
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(owners).alias("slot", "shard")
    )
    slot = pmod(xxhash64(*map(named, key)), lit(len(table.owners))).cast("int")
    base_df = df.drop("slot", "shard")
    assigned_df = base_df.withColumn("slot", slot).join(
        broadcast(lookup_df), "slot", "left"
    )
    return assigned_df.select(*map(named, base_df.columns), "slot", "shard")


def write_shards(
    assigned_df: DataFrame, location: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write assigned rows to a new directory as Parquet, partitioned by shard.

    Rebalancing splits large shards across tasks and coalesces small shards into one task.
    """
    writer = (
        assigned_df.drop("slot").hint("rebalance", "shard").write.partitionBy("shard")
    )
    writer.option("maxRecordsPerFile", rows_per_file).parquet(location)


def _slot_permutation(shard_id: int, slots: int) -> Iterator[int]:
    """Cycle through all slots in the shard's order. ``slots`` is prime, so no stride skips any."""
    digest = hashlib.sha256(str(shard_id).encode()).digest()
    start = int.from_bytes(digest[:8]) % slots
    stride = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return (position % slots for position in count(start, stride))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )
