"""Avoid re-evaluating expensive per-row expressions such as parsing and tokenisation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate the expression only once per row.

    Predicate pushdown inlines a column's expression into each downstream filter on it, which would
    parse the same JSON repeatedly. Wrapping it in a generator acts as an optimizer barrier.
    """
    return df.withColumn(name, explode(array(expr)))
