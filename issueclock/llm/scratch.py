"""Intermediate tables in a directory shared by all executors."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from issueclock.sources.dataset import Workspace
from issueclock.sources.filesystem import Location, generate_unique_name

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchDir:
    """A new directory under ``spark.checkpoint.dir`` for one operator's intermediate tables.

    When used as a context manager, it deletes the tables it wrote on exit.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = Workspace(spark, purpose).root
        self._tables: list[Location] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        while self._tables:
            self._tables.pop().discard()

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, so the result survives executor loss.

        The upstream shuffle files are no longer needed, so shuffle cleanup is on for the write.
        """
        table_path = Location(self.spark, self.root) / generate_unique_name()
        previous_setting = self.spark.conf.get(SHUFFLE_CLEANUP_CONF)
        self.spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
        try:
            with table_path.created_atomically() as staging_path:
                df.write.parquet(str(staging_path))
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
        self._tables.append(table_path)
        return self.spark.read.schema(df.schema).parquet(str(table_path))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` in its own directory, so it outlives the tables it was derived from."""
    return ScratchDir(df.sparkSession, purpose).save(df)
