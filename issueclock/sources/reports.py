"""Reports, stored as directories of small result tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from issueclock.session import run_concurrently
from issueclock.sources.tables import Table


def write_report(
    spark: SparkSession, output_dir: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each table under its name, replacing previous output, and return the written data."""
    writes = [
        partial(Table(spark, f"{output_dir}/{name}").replace, df)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes), strict=True))
