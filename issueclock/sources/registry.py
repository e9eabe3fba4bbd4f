"""The model registry: a table with one row per version and feature.

Each version stores its vocabulary, IDF values and weights together to keep them consistent.
"""

from collections.abc import Collection, Iterator
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from issueclock.ml.models import DurationClassifier
from issueclock.sources.tables import Table

PRODUCTION = "Production"
UNSTAGED = "None"
STAGES = (PRODUCTION, "Archived", UNSTAGED)

# Loaded models are shipped to every task, so their size is checked when they are collected.
MAX_LOADED_ROWS = 1_000_000


class NoProductionModel(LookupError):
    """The registry has no version in stage Production."""


class ModelVersion(NamedTuple):
    number: int
    model: DurationClassifier


class ModelRegistry:
    """Stores versions of the duration classifier and the stage of each."""

    def __init__(self, table: Table, max_loaded_rows: int = MAX_LOADED_ROWS):
        self.table = table
        self.max_loaded_rows = max_loaded_rows

    def rows(self, versions: Collection[int] | None = None) -> DataFrame:
        df = self.table.read(missing_ok=True)
        return (
            df
            if versions is None
            else df.filter(col("model_version").isin(list(versions)))
        )

    def production(self) -> ModelVersion:
        """Load the latest version in Production."""
        df = self.rows()
        latest = (
            df.filter(col("stage") == PRODUCTION)
            .select(F.max("model_version"))
            .scalar()
        )
        models = self._load(df.filter(col("model_version") == latest))
        if not models:
            raise NoProductionModel(
                f"No model is in {PRODUCTION} at {self.table.location}"
            )
        return ModelVersion(*models.popitem())

    def load(self, versions: Collection[int]) -> dict[int, DurationClassifier]:
        """Load the given versions, regardless of stage."""
        return self._load(self.rows(versions))

    def load_in_groups(self) -> Iterator[dict[int, DurationClassifier]]:
        """Yield all versions in groups of at most ``max_loaded_rows`` rows."""
        group, group_row_count = [], 0
        for version, row_count in sorted(
            self.rows().groupBy("model_version").count().collect()
        ):
            if group and group_row_count + row_count > self.max_loaded_rows:
                yield self.load(group)
                group, group_row_count = [], 0
            group.append(version)
            group_row_count += row_count
        if group:
            yield self.load(group)

    def register(
        self, model: DurationClassifier, stage: str = PRODUCTION
    ) -> ModelVersion:
        """Register a model as the next version and return it reloaded from storage.

        The version is committed atomically, once its saved rows are verified to match the model.
        """
        _validate_stage(stage)
        version = (self.rows().agg(F.max("model_version")).first()[0] or 0) + 1
        reloaded = {}

        def verify_round_trip(written_df: DataFrame) -> None:
            reloaded.update(self._load(written_df))
            if not reloaded[version].to_rows().equals(model.to_rows()):
                raise ValueError(
                    f"Version {version} did not survive saving and was not registered"
                )

        model_df = model.to_frame(self.table.spark)
        metadata_cols = [
            lit(version).cast("bigint").alias("model_version"),
            lit(stage).alias("stage"),
        ]
        self.table.append(model_df.select(*metadata_cols, "*"), check=verify_round_trip)
        return ModelVersion(version, reloaded[version])

    def set_stage(self, version: int, stage: str) -> None:
        """Transition a version to another stage. Archiving the latest one rolls Production back."""
        _validate_stage(stage)
        if self.rows([version]).isEmpty():
            raise LookupError(f"There is no version {version} at {self.table.location}")
        updated_stage = when(col("model_version") == version, stage).otherwise(
            col("stage")
        )
        self.table.replace(self.rows().withColumn("stage", updated_stage))

    def _load(self, df: DataFrame) -> dict[int, DurationClassifier]:
        arrow_table = df.limit(self.max_loaded_rows + 1).toArrow()
        if arrow_table.num_rows > self.max_loaded_rows:
            raise ValueError(
                f"More than {self.max_loaded_rows} model rows were asked for; "
                "load fewer versions at a time or raise max_loaded_rows"
            )
        versions = arrow_table["model_version"]
        return {
            version: DurationClassifier.from_rows(
                arrow_table.filter(pc.equal(versions, version))
            )
            for version in sorted(versions.unique().to_pylist())
        }


def _validate_stage(stage: str) -> None:
    if stage not in STAGES:
        raise ValueError(f"A stage is one of {', '.join(STAGES)}, not {stage!r}")
