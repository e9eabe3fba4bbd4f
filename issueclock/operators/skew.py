"""Ranking and joins for skewed data, where one key may hold a large fraction of the rows."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from issueclock.session import get_shuffle_partitions

BUCKET_COLUMN = "_bucket"
INTEGER_BUCKET_BITS = 12
TOP_K_SALT_BUCKETS = 256
MAX_BROADCAST_ROWS = 100_000

# These set the number of salts or range buckets a hot key is split into.
SPLITS_PER_PARTITION = 4
MAX_SPLITS = 2000


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Rows are salted by input partition and first ranked within each salt bucket, so the task that
    ranks a whole group receives at most ``k`` rows per bucket.
    """

    def select_top_k(candidates: DataFrame, *keys: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")

    salted = df.withColumn("_lane", spark_partition_id() % TOP_K_SALT_BUCKETS)
    return select_top_k(
        select_top_k(salted, *group_cols, "_lane").drop("_lane"), *group_cols
    )


def with_integer_buckets(df: DataFrame, column: str) -> DataFrame:
    """Bucket an integer column by its high bits, with at most 4,096 distinct values per bucket."""
    return df.withColumn(BUCKET_COLUMN, shiftright(column, INTEGER_BUCKET_BITS))


def with_quantile_buckets(df: DataFrame, column: str, like: DataFrame) -> DataFrame:
    """Bucket a numeric column by its approximate quantiles in ``like``.

    This costs one pass over that column of ``like``, which should be the cheapest DataFrame with
    the same distribution. The boundaries affect only how work is distributed, never the results.
    """
    num_buckets = _splits(df)
    boundaries = like.approxQuantile(
        column, [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    splits = [-math.inf, *sorted(set(boundaries) or {0.0}), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=column, outputCol=BUCKET_COLUMN
    ).transform(df)
    return bucketed.withColumn(BUCKET_COLUMN, col(BUCKET_COLUMN).cast("int"))


def running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: str, weight_cols: Sequence[str]
) -> DataFrame:
    """Add the per-group exclusive running sum ``w_before`` and ``w_total`` for each weight ``w``.

    ``order_by`` must be unique within a group. Rows that were bucketed on it are summed within each
    bucket and then offset by the totals of earlier buckets, so no task processes a whole group.
    Leave rows unbucketed only if the group size is bounded.
    """
    if BUCKET_COLUMN not in df.columns:
        return _window_totals(df, group_cols, order_by, weight_cols)

    # A struct key makes the join null-safe.
    join_key = struct(*group_cols, BUCKET_COLUMN).alias("_key")
    subtotals = df.groupBy(*group_cols, BUCKET_COLUMN).agg(
        *[expr(f"sum({w}) AS {w}") for w in weight_cols]
    )
    offsets = _window_totals(subtotals, group_cols, BUCKET_COLUMN, weight_cols).select(
        join_key,
        *[expr(f"{w}_before AS {w}_offset") for w in weight_cols],
        *[f"{w}_total" for w in weight_cols],
    )
    bucket_running_totals = _window_totals(
        df.select("*", join_key), ["_key"], order_by, weight_cols
    )
    return (
        bucket_running_totals.drop(*[f"{w}_total" for w in weight_cols])
        .join(offsets, "_key")
        .withColumns(
            {f"{w}_before": expr(f"{w}_before + {w}_offset") for w in weight_cols}
        )
        .drop("_key", BUCKET_COLUMN, *[f"{w}_offset" for w in weight_cols])
    )


def _window_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: str, weight_cols: Sequence[str]
) -> DataFrame:
    window = f"PARTITION BY {', '.join(group_cols)} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING"
    return df.selectExpr(
        "*",
        *[
            f"sum({w}) OVER ({window} AND CURRENT ROW) - {w} AS {w}_before"
            for w in weight_cols
        ],
        *[
            f"sum({w}) OVER ({window} AND UNBOUNDED FOLLOWING) AS {w}_total"
            for w in weight_cols
        ],
    )


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the keys frequent enough to skew a shuffle partition (at most 2,000)."""
    counts = df.groupBy(key).count()
    total = counts.select(F.sum("count")).scalar()
    return [
        row[key] for row in counts.filter(col("count") * _splits(df) > total).collect()
    ]


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    hot: Column | None = None,
) -> DataFrame:
    """Join many-to-one to a lookup table, salting hot keys to distribute their rows across tasks.

    Rows are salted by a hash of ``spread_by``, and each lookup row is replicated for every salt.
    ``hot`` is a predicate on the join keys; if omitted, all are salted, which suits small lookups.
    """
    num_salts = lit(_splits(df)) if hot is None else when(hot, _splits(df)).otherwise(1)
    # A non-nullable salt keeps the optimizer from recomputing it in a filter on the scan.
    salted = df.withColumn(
        "_salt", coalesce(pmod(F.hash(spread_by), num_salts), lit(0))
    )
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    spread_by: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a per-group summary, using a broadcast join if it is small and a salted join if not."""
    arrow_table = summary.limit(max_broadcast_rows + 1).toArrow()
    if arrow_table.num_rows > max_broadcast_rows:
        return salted_join(df, summary, on, spread_by)
    return df.join(
        broadcast(df.sparkSession.createDataFrame(arrow_table, summary.schema)),
        list(on),
    )


def _splits(df: DataFrame) -> int:
    return min(
        SPLITS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_SPLITS
    )
