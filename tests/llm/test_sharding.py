from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import lit

from issueclock.llm import queries
from issueclock.llm.sharding import SLOTS, ShardTable, assign_shards, write_shards
from tests.llm.support import assert_no_python_udfs, documents
from tests.support import get_executed_plan, read_rows, values


def test_shards_are_balanced_and_resharding_moves_few_keys():
    table = ShardTable.fill(100)
    assert set(Counter(table.owners).values()) == {SLOTS // 100, SLOTS // 100 + 1}
    assert 0.009 < table.moved_share(ShardTable.fill(101)) < 0.03
    assert 0.009 < table.moved_share(ShardTable.fill(set(range(100)) - {17})) < 0.03


@pytest.mark.parametrize(
    "shards, slots", [(0, 7), (8, 7), (2, 9), (1, 1), (2, 2_000_003)]
)
def test_rejects_invalid_shard_and_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        ShardTable.fill(shards, slots)


def test_query_assigns_shards_without_shuffle(spark, data_root):
    def hash_to_slot(doc_id):
        digest = xxhash.xxh64(doc_id.to_bytes(8, "little"), seed=42).digest()
        return int.from_bytes(digest, signed=True) % SLOTS

    data_dir = f"{data_root}/sf0.001"
    shard_by_slot = ShardTable.fill().owners
    result = queries.shard_placement(spark, data_dir)
    assert values(result, "doc_id", "text", "shard") == sorted(
        (row["doc_id"], row["text"], shard_by_slot[hash_to_slot(row["doc_id"])])
        for row in read_rows(data_dir, "documents")
    )
    assert_no_python_udfs(result)
    assert "Exchange hashpartitioning" not in get_executed_plan(result)


def test_edge_case_rows_are_sharded_and_written(spark, tmp_path):
    table = ShardTable.fill(3, 13)
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (1, ""),
        (2, "b" * 1_000_000),
        (3, "c"),
        (4, "d"),
    ]
    sharded = assign_shards(
        documents(spark, rows).withColumn("Shard", lit("old")), table
    )
    assert len(set(values(sharded, "doc_id", "shard"))) == 5
    write_shards(sharded, str(tmp_path / "shards"))
    columns = "doc_id", "text", "shard"
    written = values(spark.read.parquet(str(tmp_path / "shards")), *columns)
    assert written == values(sharded, *columns) and len(written) == len(rows)
    assert assign_shards(documents(spark, []), table).collect() == []
