"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from issueclock.llm.arrays import counts_to_offsets, iter_slices
from issueclock.llm.census import (
    SHARD_BYTES,
    Census,
    shard_documents,
    cogroup_with_responses,
)
from issueclock.llm.components import connected_components
from issueclock.llm.metric_join import RegionLimits, link_similar_sets
from issueclock.llm.scratch import ScratchDir, stored
from issueclock.llm.shingles import build_shingle_sets, hash_whitespace_words

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BYTES_PER_WORD = 6
PROFILE_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long,"
    " digest binary, novelty double, members array<long>, prefix array<long>"
)


def link_documents(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    limits: RegionLimits = RegionLimits(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. Two rows are linked if they share at
    least ``percent`` of the union of their shingles. ``component_id`` is the smallest id in the
    row's connected component, including its own, and ``n_links`` counts its direct links.

    A text of fewer than ``shingle_words`` words is one shingle. Null, empty or blank text has no
    shingles and no links. Duplicate rows are linked like any other identical texts. Rows with a
    null id can be linked but never supply the component id. Other columns are ignored.
    """
    with ScratchDir(docs.sparkSession, "near-duplicates") as scratch:
        grouped = _assign_components(
            docs, percent, shingle_words, limits, scratch, count_links=True
        )
        links = grouped.select(
            "doc_id",
            "n_shingles",
            coalesce("keeper.doc_id", "doc_id").alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )
        return stored(links, "links")


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    limits: RegionLimits = RegionLimits(),
) -> DataFrame:
    """Keep one row per ``link_documents`` component, with all its columns unchanged.

    The row with the smallest id is kept; null ids sort last, and ties are broken by text hash.
    Rows with the same id and text are deduplicated even if they contain no words.
    """
    with ScratchDir(docs.sparkSession, "near-duplicates") as scratch:
        grouped = _assign_components(
            docs, percent, shingle_words, limits, scratch, count_links=False
        )
        duplicates = grouped.withColumn("rank", _rank(col("text_hash"))).filter(
            "rank != keeper"
        )
        duplicate_keys = stored(duplicates.select("rank"), "near-copies")
    ranked = docs.select(
        _rank(xxhash64("text")).alias("rank"), struct("*").alias("row")
    )
    return (
        ranked.dropDuplicates(["rank"])
        .join(duplicate_keys, "rank", "left_anti")
        .select("row.*")
    )


def _assign_components(
    docs: DataFrame,
    percent: int,
    shingle_words: int,
    limits: RegionLimits,
    scratch: ScratchDir,
    count_links: bool,
) -> DataFrame:
    """Return each row's profile, adding ``n_links`` and the component ``keeper`` for candidates."""
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            "The percentage must be 1 to 100, and a shingle at least one word long."
        )
    profiles = scratch.save(_build_shingle_profiles(docs, percent, shingle_words))
    candidates = profiles.filter("digest IS NOT NULL")
    sets = candidates.groupBy("digest").agg(
        count("*").alias("weight"),
        F.min(_rank(col("text_hash"))).alias("rank"),
        first("n_shingles").alias("n_members"),
        *[
            first(name, ignorenulls=True).alias(name)
            for name in ("novelty", "members", "prefix")
        ],
    )
    sets = scratch.save(sets.withColumn("node", monotonically_increasing_id()))

    edges = link_similar_sets(sets, percent, count_links, limits, scratch)
    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("partners"))
    nodes = scratch.save(
        sets.join(
            connected_components(edges.select("node", "other"), scratch), "node", "left"
        )
        .join(link_counts, "node", "left")
        .selectExpr(
            "digest",
            "rank",
            "coalesce(root, node) AS root",
            "coalesce(partners, 0) + weight - 1 AS n_links",
        )
    )
    representatives = scratch.save(
        nodes.groupBy("root").agg(F.min("rank").alias("keeper"))
    )
    assignments = nodes.join(representatives, "root").select(
        "digest", "keeper", "n_links"
    )
    singletons = profiles.filter("digest IS NULL")
    return candidates.join(assignments, "digest").unionByName(
        singletons, allowMissingColumns=True
    )


def _rank(text_hash: Column) -> Column:
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), text_hash.alias("text")
    )


def _build_shingle_profiles(
    docs: DataFrame, percent: int, shingle_words: int
) -> DataFrame:
    """Return each row's shingle count, and its shingles if enough occur elsewhere to allow a match.

    Uses prefix filtering (Chaudhuri et al., 2006): matching sets must share one of their rarest
    shingles, stored in ``prefix``. Within a shard, only the first row per ``digest`` stores the set.
    """
    sharded, n_shards = shard_documents(
        docs, SHARD_BYTES, xxhash64("text").alias("text_hash")
    )
    census = Census.sized_for(n_shards * SHARD_BYTES / BYTES_PER_WORD)

    def extract_shingle_sets(shard: pa.Table) -> list[np.ndarray]:
        batches = (
            build_shingle_sets(hash_whitespace_words(batch), shingle_words)
            for batch in iter_slices(shard["body"])
        )
        return [members for batch in batches for members in batch]

    def profile_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
        sets = extract_shingle_sets(shard)
        sizes = np.array([len(members) for members in sets])
        offsets = counts_to_offsets(sizes)
        totals = census.totals(np.concatenate(sets), responses)
        n_unique = np.diff(counts_to_offsets(totals == 1)[offsets])
        max_unmatched = sizes * (100 - percent) // 100

        digests, novelty, members, prefixes = ([None] * len(sets) for _ in range(4))
        seen_digests = set()
        for row in np.flatnonzero((sizes > 0) & (n_unique <= max_unmatched)):
            digests[row] = xxhash.xxh3_128_digest(sets[row])
            if digests[row] not in seen_digests:
                seen_digests.add(digests[row])
                members[row] = sets[row].view(np.int64)
                doc_freqs = totals[offsets[row] : offsets[row + 1]]
                novelty[row] = np.mean(1 / doc_freqs)
                freq_order = np.argsort(doc_freqs, kind="stable")
                prefixes[row] = members[row][
                    freq_order[n_unique[row] : max_unmatched[row] + 1]
                ]
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "text_hash": shard["text_hash"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "novelty": pa.array(novelty, pa.float64()),
                "members": pa.array(members, pa.list_(pa.int64())),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            }
        )

    responses = census.count(
        sharded, lambda shard: np.concatenate(extract_shingle_sets(shard))
    )
    return cogroup_with_responses(sharded, responses, profile_shard, PROFILE_SCHEMA)
