"""Tables with atomic batch writes that are safe to retry after a job failure."""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from copy import copy
from itertools import accumulate
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from issueclock.session import cached
from issueclock.sources.filesystem import Location, generate_unique_name

Validator = Callable[[DataFrame], None]

_BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9_-]+")
_BATCH_NUMBER_GLOB = "[0-9]" * 8
_UPSERT_PREFIX = "upsert-"
# monotonically_increasing_id() stores the row index within a partition in its low bits.
_ROW_BITS = 33


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as empty."""
    return spark.createDataFrame([], schema).limit(0)


class Table:
    """A single-writer table stored as a directory of files in any Spark file format.

    Each write atomically commits a new subdirectory ``NUMBER.KIND.BATCH``. The table consists of
    the latest replace batch and all later batches, so readers never see a partial write and a job
    can replace a table it is reading. Writes of a named batch are idempotent. A plain file or
    directory written by another tool is read as is.

    ``serial`` names a surrogate key column that is filled with unique, increasing ids wherever a
    written row lacks one. A write consumes at most one id per row.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | PathLike,
        schema: str | None = None,
        *,
        format: str = "parquet",
        options: Mapping[str, str] | None = None,
        serial: str | None = None,
    ):
        self.spark = spark
        self.location = Location(spark, location)
        self.schema = schema
        self.format = format
        self.options = dict(options or {})
        self.serial = serial
        self._written: dict[str, Location] = {}

    def read(self, *, missing_ok: bool = False) -> DataFrame:
        """Read the current rows. A missing table raises, or reads as empty with ``missing_ok``."""
        if missing_ok and not self.location.exists():
            return create_empty_df(self.spark, self.schema)
        batches = self.live_batches()
        if key := _get_upsert_key(batches):
            latest_row = max_by(struct("*"), "_metadata.file_path").alias("row")
            return (
                self._load(batches, self.schema)
                .groupBy(key)
                .agg(latest_row)
                .select("row.*")
            )
        if batches and _is_replace_batch(batches[0]):
            return self._load(batches, self.schema)
        return self._load(
            [self.location], self.schema, recursiveFileLookup=bool(batches)
        )

    def columns(self, schema: str) -> DataFrame:
        """Read only the columns in the given DDL schema. A missing table reads as empty."""
        view = copy(self)
        view.schema = schema
        return view.read(missing_ok=True)

    def read_all_columns(self) -> DataFrame:
        """Read the current rows, merging schemas across batches if the format supports it."""
        view = copy(self)
        if self.format in ("parquet", "orc"):
            view.schema, view.options = None, {**self.options, "mergeSchema": "true"}
        return view.read()

    def read_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream each row of an append-only table once, including rows in late-arriving files."""
        batches = self.live_batches()
        if _get_upsert_key(batches) or self._superseded() or self._remembered.exists():
            raise ValueError(
                f"{self.location} has been rewritten, so it is no stream of appends"
            )
        # The file source requires a directory or glob, so wrap a single file's name in braces.
        source = self.location
        if source.is_file():
            source = (
                Location(self.spark, source.qualified).parent / f"{{{source.name}}}"
            )
        options = {**file_stream_options(max_files_per_batch), **self.options}
        if self._is_partitioned():
            del options["recursiveFileLookup"]
        return self.spark.readStream.load(
            str(source), self.format, self.schema, **options
        )

    def append(
        self, df: DataFrame, batch: str | None = None, check: Validator | None = None
    ) -> DataFrame:
        """Append rows and return them as read back from storage.

        ``check`` validates the staged rows; if it raises, the batch is not committed.
        """
        return self._write(df, "append", batch, check)

    def replace(
        self, df: DataFrame, batch: str | None = None, check: Validator | None = None
    ) -> DataFrame:
        """Replace the table's contents and return the new rows as read back from storage."""
        return self._write(df, "replace", batch, check)

    def upsert(self, df: DataFrame, key: str, batch: str | None = None) -> DataFrame:
        """Upsert rows by ``key``, which must be unique within ``df``.

        Only the new rows are written. They are merged on read until ``compact`` rewrites the table.
        """
        return self._write(df, f"{_UPSERT_PREFIX}{key}", batch, None)

    def compact(self) -> list[Location]:
        """Compact all stored columns into a few large files and return the superseded locations.

        All batch names are recorded, so retrying a compacted batch is still a no-op. Superseded
        batches written by this instance are deleted. Others may still be in use by a reader or
        belong to another tool, so they are only returned: the table no longer needs them, and
        their owner may delete them.
        """
        self.replace(self.read_all_columns().hint("rebalance"))
        superseded = self._superseded()
        names = [(path.name.rpartition(".")[2],) for path in self._batches()[:-1]]
        with (
            self._remembered / generate_unique_name()
        ).created_atomically() as staging_dir:
            self.spark.createDataFrame(names, "batch string").coalesce(1).write.parquet(
                str(staging_dir)
            )
        owned = [
            self._written.pop(path.name)
            for path in superseded
            if path.name in self._written
        ]
        for path in owned:
            path.discard()
        return self._superseded()

    def has_batch(self, batch: str) -> bool:
        if self._batches(batch):
            return True
        history_dirs = [str(path) for path in self._remembered.glob("[!_.]*")]
        if not history_dirs:
            return False
        history_df = self.spark.read.schema("batch string").parquet(*history_dirs)
        return not history_df.filter(col("batch") == batch).isEmpty()

    def live_batches(self) -> list[Location]:
        """Return the batch directories that make up the current table, oldest first."""
        batches = self._batches()
        start = max(
            (i for i, batch in enumerate(batches) if _is_replace_batch(batch)),
            default=0,
        )
        return batches[start:]

    @property
    def _remembered(self) -> Location:
        return self.location / "_compacted"

    def _superseded(self) -> list[Location]:
        """Return the files and directories superseded by the latest replace batch."""
        batches = self.live_batches()
        if not batches or not _is_replace_batch(batches[0]):
            return []
        live_names = {batch.name for batch in batches}
        return [
            entry
            for entry in self.location.glob("[!_.]*")
            if entry.name not in live_names
        ]

    def _is_partitioned(self) -> bool:
        return bool(self.location.glob("*=*"))

    def _batches(self, name: str = "*") -> list[Location]:
        return self.location.glob(
            f"{_BATCH_NUMBER_GLOB}.{{append,replace,{_UPSERT_PREFIX}*}}.{name}"
        )

    def _write(
        self, df: DataFrame, mode: str, batch: str | None, check: Validator | None
    ) -> DataFrame:
        if batch and not _BATCH_NAME_PATTERN.fullmatch(batch):
            raise ValueError(
                f"A batch name holds only letters, digits, '_' and '-': {batch!r}"
            )
        prior_batches = self._batches()
        if mode == "append" and not prior_batches and self._is_partitioned():
            raise ValueError(
                f"Appending to {self.location} would hide its partition columns"
            )
        if self.serial and self.serial not in df.columns:
            df = df.withColumn(self.serial, lit(None).cast("bigint"))
        schema = df.schema
        if batch and self.has_batch(batch):
            committed = self._batches(batch)
            return (
                self._load(committed, schema)
                if committed
                else create_empty_df(self.spark, schema)
            )

        batch_number = (
            int(prior_batches[-1].name.partition(".")[0]) + 1 if prior_batches else 1
        )
        target = (
            self.location
            / f"{batch_number:08d}.{mode}.{batch or generate_unique_name()}"
        )
        with self._numbered(
            df, prior_batches
        ) as output_df, target.created_atomically() as staging_dir:
            output_df.write.save(str(staging_dir), self.format, **self.options)
            if check:
                check(self._load([staging_dir], schema))
        self._written[target.name] = target
        return self._load([target], schema)

    @contextmanager
    def _numbered(
        self, df: DataFrame, prior_batches: list[Location]
    ) -> Iterator[DataFrame]:
        """Fill in missing surrogate keys, allocating consecutive id ranges to the partitions."""
        if not self.serial:
            yield df
            return
        with cached(
            df.withColumn("_place", monotonically_increasing_id())
        ) as indexed_df:
            partition_id = shiftright("_place", _ROW_BITS).cast("int")
            row_index = col("_place") % (1 << _ROW_BITS)
            counts = dict(indexed_df.groupBy(partition_id).count().collect())
            sizes = [counts.get(i, 0) for i in range(max(counts, default=0) + 1)]
            offsets = ",".join(
                map(str, accumulate(sizes, initial=self._next_serial(prior_batches)))
            )
            bounds = split(lit(offsets), ",").cast("array<bigint>")
            new_id = get(bounds, partition_id) + row_index
            checked_id = when(new_id < get(bounds, partition_id + 1), new_id).otherwise(
                raise_error("The rows changed while they were being written")
            )
            yield indexed_df.withColumn(
                self.serial, coalesce(self.serial, checked_id)
            ).drop("_place")

    def _next_serial(self, prior_batches: list[Location]) -> int:
        """Return the next available surrogate key.

        Ids increase across batches, so the scan stops at the latest non-empty batch.
        """
        if not self.location.exists():
            return 0
        for location in [*reversed(prior_batches), self.location]:
            ids_df = self._load(
                [location], f"{self.serial} bigint", recursiveFileLookup=True
            )
            max_id = ids_df.agg(F.max(self.serial)).first()[0]
            if max_id is not None:
                return max_id + 1
        return 0

    def _load(
        self,
        locations: list[Location],
        schema: str | StructType | None,
        **options: bool,
    ) -> DataFrame:
        paths = [str(location) for location in locations]
        return self.spark.read.load(
            paths, self.format, schema, **{**options, **self.options}
        )


class ConnectorTable:
    """A table accessed through a Spark connector, such as ``mongodb``.

    The caller supplies the connector JAR and all connection options. Connectors do not track
    committed batches, so retrying an interrupted write may produce duplicate rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        format: str,
        options: Mapping[str, str],
        schema: str | None = None,
    ):
        self.spark = spark
        self.format = format
        self.options = dict(options)
        self.schema = schema

    def read(self) -> DataFrame:
        return self.spark.read.options(**self.options).load(
            None, self.format, self.schema
        )

    def append(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Append rows and return an empty DataFrame, as connectors cannot read back one batch."""
        df.write.options(**self.options).save(None, self.format, "append")
        return create_empty_df(self.spark, df.schema)


def file_stream_options(max_files_per_batch: int | None) -> dict[str, str]:
    """Return stream options that discover all files. By default Spark skips any over a week old."""
    options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
    if max_files_per_batch:
        options["maxFilesPerTrigger"] = str(max_files_per_batch)
    return options


def _is_replace_batch(batch: Location) -> bool:
    return ".replace." in batch.name


def _get_upsert_key(batches: list[Location]) -> str | None:
    modes = (batch.name.split(".")[1] for batch in batches)
    return next(
        (
            mode.removeprefix(_UPSERT_PREFIX)
            for mode in modes
            if mode.startswith(_UPSERT_PREFIX)
        ),
        None,
    )
