"""Column helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    transform,
    xxhash64,
)


def named(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the column names whose lowercase form is not in ``excluded``."""
    return [name for name in df.columns if name.lower() not in excluded]


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any input column of the same name."""
    packed = df.select(struct("*").alias("row"), struct_col.alias("result"))
    passthrough_cols = columns_except(df, *packed.schema["result"].dataType.names)
    return packed.select(
        *[col("row")[name].alias(name) for name in passthrough_cols], "result.*"
    )


def utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode it."""
    return make_valid_utf8(coalesce(text, lit("")))


def literal_table(
    spark: SparkSession, schema: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a small DataFrame as a query plan literal, so reading it starts no Python worker."""
    records = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(records))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def bounded_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Sample at most ``size`` rows by a hash of ``keys``, independent of partitioning."""
    total, key_hash = df.count(), xxhash64(*keys)
    if total <= size:
        return df
    return (
        df.filter(pmod(key_hash, lit(total)) < 1.2 * size + 100)
        .orderBy(key_hash)
        .limit(size)
    )
