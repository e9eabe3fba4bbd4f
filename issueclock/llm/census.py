"""Corpus-wide frequency counts for the keys in each shard of documents.

A corpus has a key every few bytes, too many to shuffle as one row each with a document id. Instead,
each shard pre-aggregates its keys and sends them to hash buckets in packed arrays, and each bucket
responds with the global counts in request order. This shuffles only a few bytes per key and avoids
skew, since even the most frequent key reaches its bucket only once per shard.

Keys are identified by their bucket and a 32-bit fingerprint. About one key in 4,000 collides with
another, so a count may be too high but is never too low, and is the same in every shard.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from issueclock.llm.arrays import (
    from_blobs,
    counts_to_offsets,
    run_start_mask,
    to_blobs,
)
from issueclock.llm.columns import utf8_bytes

SHARD_BYTES = 4 << 20
KEYS_PER_BUCKET = 1 << 20
HALF_WORD_BITS = np.uint64(32)


def shard_documents(
    docs: DataFrame, shard_bytes: int, *cols: Column
) -> tuple[DataFrame, int]:
    """Assign documents to shards and return the sharded DataFrame and the number of shards.

    The output has ``shard``, ``doc_id``, ``body`` (the text as bytes) and any extra ``cols``.
    The shard is a hash of id and text, so a retried task sees the same documents.
    """
    size = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(
        math.ceil(size / shard_bytes), docs.sparkSession.sparkContext.defaultParallelism
    )
    sharded = docs.select(
        pmod(xxhash64("doc_id", "text"), lit(n_shards)).alias("shard"),
        col("doc_id").cast("long"),
        utf8_bytes("text").alias("body"),
        *cols,
    )
    return sharded, n_shards


def cogroup_with_responses(
    sharded: DataFrame,
    responses: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup documents and responses by shard and apply ``func`` to each group."""
    # Re-alias the columns to avoid an ambiguous self-join, as the responses derive from the shards.
    shards = sharded.toDF(*sharded.columns).groupBy("shard")
    return shards.cogroup(responses.groupBy("shard")).applyInArrow(func, schema)


@dataclass(frozen=True)
class Census:
    """Counts uniformly distributed 64-bit keys across ``buckets`` hash buckets."""

    buckets: int

    @classmethod
    def sized_for(cls, n_keys: float) -> "Census":
        return cls(max(math.ceil(n_keys / KEYS_PER_BUCKET), 1))

    def count(
        self, sharded: DataFrame, get_keys: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Return packed counts (``answer``) per ``shard`` and ``sender`` bucket, for ``totals``."""

        def build_requests(shard: pa.Table) -> pa.Table:
            key_ids = np.sort(self._cells(get_keys(shard)))
            run_starts = np.flatnonzero(run_start_mask(key_ids))
            counts = np.diff(run_starts, append=len(key_ids))
            key_ids = key_ids[run_starts]
            buckets = (key_ids >> HALF_WORD_BITS).astype(np.int64)
            offsets = np.append(np.flatnonzero(run_start_mask(buckets)), len(key_ids))
            return pa.table(
                {
                    "bucket": buckets[offsets[:-1]],
                    "shard": pa.repeat(shard["shard"][0], len(offsets) - 1),
                    "tags": to_blobs(key_ids.astype(np.uint32), offsets),
                    "counts": to_blobs(counts.astype(np.uint32), offsets),
                }
            )

        requests = sharded.groupBy("shard").applyInArrow(
            build_requests, "bucket long, shard long, tags binary, counts binary"
        )
        return requests.groupBy("bucket").applyInArrow(
            _sum_key_counts, "shard long, sender long, answer binary"
        )

    def totals(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return the corpus-wide count of each of the keys that a shard submitted to ``count``."""
        _, request_idx = np.unique(self._cells(keys), return_inverse=True)
        return from_blobs(responses.sort_by("sender")["answer"], np.uint32)[request_idx]

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        bucket = (keys >> HALF_WORD_BITS) * np.uint64(self.buckets) >> HALF_WORD_BITS
        return bucket << HALF_WORD_BITS | keys.astype(np.uint32)


def _sum_key_counts(questions: pa.Table) -> pa.Table:
    _, key_idx = np.unique(
        from_blobs(questions["tags"], np.uint32), return_inverse=True
    )
    sums = np.bincount(key_idx, from_blobs(questions["counts"], np.uint32))
    totals = np.minimum(sums, np.iinfo(np.uint32).max).astype(np.uint32)[key_idx]
    offsets = counts_to_offsets(
        np.asarray(pc.binary_length(questions["tags"])) // totals.itemsize
    )
    return pa.table(
        {
            "shard": questions["shard"],
            "sender": questions["bucket"],
            "answer": to_blobs(totals, offsets),
        }
    )
