"""Input tables in a data directory, and an isolated workspace for job output."""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from issueclock import schemas
from issueclock.session import get_shared_folder
from issueclock.sources.filesystem import generate_unique_name
from issueclock.sources.tables import Table


def input_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> Table:
    """Return table ``NAME.parquet`` in ``data_dir``, with its declared schema or a given subset."""
    return Table(spark, f"{data_dir}/{name}.parquet", schema or schemas.TABLES[name])


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return input_table(spark, data_dir, name).read()


def issues_table(
    spark: SparkSession,
    location: str | PathLike,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> Table:
    """Return the issues table, which assigns an increasing ``row_id`` to each appended row."""
    return Table(
        spark,
        location,
        schemas.ISSUES_TABLE,
        format=format,
        options=options,
        serial="row_id",
    )


class Workspace:
    """A uniquely named working directory under the session's shared directory."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self.root = (
            f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{generate_unique_name()}"
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self, name: str, schema: str | None = None, serial: str | None = None
    ) -> Table:
        return Table(self.spark, self.path(name), schema, serial=serial)

    def issues(self) -> Table:
        return issues_table(self.spark, self.path("issues"))

    def copy(self, data_dir: str, name: str, serial: str | None = None) -> Table:
        """Copy an input table into the workspace so that a job can modify it."""
        table = self.table(name, schemas.TABLES[name], serial)
        table.append(load(self.spark, data_dir, name))
        return table
