"""Check that skew-handling operators match standard Spark results and split hot keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from issueclock.operators import skew
from tests.support import get_executed_plan, values

ROWS = 30_000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where half the rows have key 0 and some keys are null."""
    key_expr = "IF(id % 2 = 0, 0, nullif(id % 501, 7)) AS key"
    return spark.range(ROWS).selectExpr(
        "id", key_expr, "id * id - 1000 AS value", "id % 3 AS n"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(400).selectExpr("id AS key", "-id AS detail")


@pytest.fixture
def fixed_shuffles(spark):
    """Disable auto-broadcast and AQE to simulate inputs too large to broadcast or coalesce."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def get_max_group_size(df, *keys):
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("buckets", ["none", "integer", "quantile"])
def test_running_totals_match_window_sums(rows, buckets):
    bucketed_df = {
        "none": lambda: rows,
        "integer": lambda: skew.with_integer_buckets(rows, "value"),
        "quantile": lambda: skew.with_quantile_buckets(rows, "value", like=rows),
    }[buckets]()
    expected_df = rows.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY key ORDER BY value) - n AS n_before",
        "sum(n) OVER (PARTITION BY key) AS n_total",
    )
    totals_df = skew.running_totals(bucketed_df, ["key"], "value", ["n"])
    assert values(totals_df, *totals_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_quantile_buckets_split_hot_key(rows):
    bucketed_df = skew.with_quantile_buckets(rows, "value", like=rows)
    assert get_max_group_size(bucketed_df, "key", skew.BUCKET_COLUMN) < ROWS / 20


def test_top_k_matches_row_number_window(rows):
    top_k_df = skew.top_k_per_group(rows, ["key"], [desc("value")], 5, "place")
    rank_expr = "row_number() OVER (PARTITION BY key ORDER BY value DESC) AS place"
    ranked_df = rows.selectExpr("*", rank_expr)
    assert values(top_k_df, "id", "place") == values(
        ranked_df.filter("place <= 5"), "id", "place"
    )
    assert "Partial" in get_executed_plan(
        top_k_df
    ), "rows are not pruned before the shuffle"


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("salted", ["all keys", "frequent keys"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(
    rows, lookup, fixed_shuffles, how, salted
):
    is_hot_key = (
        col("key").isin(skew.find_hot_keys(rows, "key"))
        if salted == "frequent keys"
        else None
    )
    salted_df = skew.salted_join(rows, lookup, ["key"], "id", how, is_hot_key)
    unsalted_df = rows.join(lookup, "key", how)
    assert values(salted_df, "id", "detail") == values(unsalted_df, "id", "detail")
    assert get_max_group_size(unsalted_df, spark_partition_id()) >= ROWS / 2
    assert get_max_group_size(salted_df, spark_partition_id()) < ROWS / 4


@pytest.mark.parametrize(("limit", "is_broadcast"), [(400, True), (399, False)])
def test_summary_is_broadcast_only_within_row_limit(
    rows, lookup, fixed_shuffles, limit, is_broadcast
):
    joined_df = skew.join_summary(rows, lookup, ["key"], "id", max_broadcast_rows=limit)
    assert values(joined_df, "id", "detail") == values(
        rows.join(lookup, "key"), "id", "detail"
    )
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast
