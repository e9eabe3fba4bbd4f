"""The landing zone, backed by a directory of JSON files or a table with one row per file.

Both list files with ``path`` (relative to the zone root), ``modified_at`` and ``size_bytes``. Use
``opened`` to read the ``content`` of listed files, or ``fetched`` to read files by path.
"""

from functools import partial, reduce
from itertools import pairwise
from operator import or_
from os import PathLike
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    explode,
    format_string,
    lit,
    octet_length,
    regexp_replace,
    split,
    substr,
)

from issueclock.functions.paths import (
    DEFAULT_TOPIC,
    FILE_EXTENSION,
    HOUR_PARTITION_COLUMNS,
    hour_partition_values,
    is_landed_json,
    landing_prefix,
)
from issueclock.functions.text import is_blank
from issueclock.session import get_shuffle_partitions
from issueclock.sources.filesystem import Location
from issueclock.sources.tables import Table, file_stream_options, create_empty_df
from issueclock.sources.task_files import INCOMING_DIR, LandingZoneFiles, flat_map

# Output files are kept small enough for one task to parse easily; whole-file reads allow more.
LANDED_FILE_BYTES = 16 << 20
WHOLE_FILE_BYTES = 256 << 20
MAX_PUSHED_PREFIXES = 32
MAX_BROADCAST_PATHS = 100_000

_FILE_ENTRY_SCHEMA = "path string, modified_at timestamp, size_bytes bigint"
_FILE_CONTENT_SCHEMA = "path string, content binary, problem string"
_FILE_MOVE_SCHEMA = "staged string, target string"


class LandingTable:
    """A landing zone that has been exported to a table."""

    def __init__(self, table: Table):
        self.table = table

    def all_files(self) -> DataFrame:
        return _with_sizes(self.table.read())

    def json_files(self, prefix: str) -> DataFrame:
        return self.all_files().filter(is_landed_json(prefix))

    def stream_json_files(
        self, prefix: str, max_files_per_batch: int | None = None
    ) -> DataFrame:
        files_df = self.table.read_stream(max_files_per_batch)
        return _with_sizes(files_df).filter(is_landed_json(prefix))

    def opened(self, files_df: DataFrame) -> DataFrame:
        return files_df

    def fetched(self, paths_df: DataFrame) -> DataFrame:
        """Return the files at the given paths, pushing down prefix filters for small path sets."""
        paths = paths_df.limit(MAX_BROADCAST_PATHS + 1).toArrow()["path"].to_pylist()
        if len(paths) > MAX_BROADCAST_PATHS:
            return self.all_files().join(paths_df, "path", "left_semi")
        has_prefix = reduce(
            or_,
            map(col("path").startswith, _compute_covering_prefixes(paths)),
            lit(False),
        )
        return (
            self.all_files()
            .filter(has_prefix)
            .join(broadcast(paths_df), "path", "left_semi")
        )


class LandingFolder:
    """A landing zone on a file system. Files are listed, read, written and moved on executors.

    Files larger than ``whole_file_bytes`` are read in chunks split on line boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | PathLike,
        whole_file_bytes: int = WHOLE_FILE_BYTES,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.whole_file_bytes = whole_file_bytes
        self._files = LandingZoneFiles(self.root.qualified)

    def all_files(self) -> DataFrame:
        return self._files_under("")

    def json_files(self, prefix: str) -> DataFrame:
        """List the JSON files under a prefix without traversing other years or topics."""
        return self._files_under(prefix).filter(is_landed_json(prefix))

    def stream_json_files(
        self, prefix: str, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the JSON file listing. Spark skips names that start with ``_`` or a dot."""
        files_df = self.spark.readStream.load(
            str(self.root / prefix),
            "binaryFile",
            "path string, modificationTime timestamp, length bigint, content binary",
            **file_stream_options(max_files_per_batch),
        )
        rel_path = substr("path", lit(len(self.root.qualified) + 2))
        listing_df = files_df.select(
            rel_path.alias("path"), col("length").alias("size_bytes")
        )
        return listing_df.filter(is_landed_json(prefix))

    def opened(self, files_df: DataFrame) -> DataFrame:
        """Read the ``content`` of listed files, reporting read errors in ``problem``."""
        is_large = col("size_bytes") > self.whole_file_bytes
        whole_files_df = flat_map(
            files_df.filter(~is_large).select("path"),
            self._files.read_whole,
            _FILE_CONTENT_SCHEMA,
        )
        chunks_df = flat_map(
            files_df.filter(is_large).select("path"),
            partial(self._files.read_pieces, max_bytes=self.whole_file_bytes),
            f"{_FILE_CONTENT_SCHEMA}, lines_before int, messages_before int",
        )
        return (
            whole_files_df.withColumn("is_piece", lit(False))
            .unionByName(
                chunks_df.withColumn("is_piece", lit(True)), allowMissingColumns=True
            )
            .withColumn("content", col("content").cast("string"))
        )

    def fetched(self, paths_df: DataFrame) -> DataFrame:
        """Read the files at the given paths without listing or reading any others."""
        repartitioned_df = paths_df.select("path").repartition(
            get_shuffle_partitions(self.spark), "path"
        )
        return self.opened(
            flat_map(
                repartitioned_df, self._files.sizes, "path string, size_bytes bigint"
            )
        )

    def land(
        self,
        records_df: DataFrame,
        batch: str,
        topic: str = DEFAULT_TOPIC,
        file_bytes: int = LANDED_FILE_BYTES,
    ) -> None:
        """Write each non-blank ``payload`` as one line, partitioned by the hour of ``produced_at``.

        The batch is staged first, then committed file by file. A retry moves only the remaining
        files, so every line is written exactly once and partial files are never visible.
        Each file holds at most ``file_bytes``, unless a single line exceeds that limit.
        """
        manifest_dir = self.root / INCOMING_DIR / batch
        if not manifest_dir.exists():
            lines_df = records_df.filter(~is_blank("payload")).select(
                _build_target_path_template(topic).alias("target"),
                regexp_replace("payload", r"[\r\n]", " ").cast("binary").alias("line"),
            )
            by_hour_df = lines_df.hint("rebalance", "target").sortWithinPartitions(
                "target"
            )
            moves_df = flat_map(
                by_hour_df,
                partial(self._files.stage, max_bytes=file_bytes),
                _FILE_MOVE_SCHEMA,
            )
            with manifest_dir.created_atomically() as staging_dir:
                moves_df.write.parquet(str(staging_dir))

        moves_df = self.spark.read.schema(_FILE_MOVE_SCHEMA).parquet(str(manifest_dir))
        flat_map(moves_df, self._files.move, "path string").write.save(
            format="noop", mode="append"
        )

    def lines(self, topic: str = DEFAULT_TOPIC) -> DataFrame:
        """Read each landed line as ``payload``. Filters on the time columns prune partitions."""
        schema = "year int, month int, day int, hour int, payload string"
        topic_dir = self.root / landing_prefix(topic)
        if not topic_dir.exists():
            return create_empty_df(self.spark, schema)
        # The line reader would drop a byte order mark at the start of a file's first payload.
        files_df = self.spark.read.schema(schema).text(
            str(topic_dir), wholetext=True, pathGlobFilter=f"*{FILE_EXTENSION}"
        )
        line = explode(split("payload", "\n")).alias("payload")
        return files_df.select(*HOUR_PARTITION_COLUMNS, line).filter("payload != ''")

    def _files_under(self, prefix: str) -> DataFrame:
        """List all files under a prefix, including empty and hidden ones.

        A single task discovers the hourly partitions, which are then listed in parallel.
        """
        if not self.root.exists():
            raise FileNotFoundError(f"There is no landing zone at {self.root}")
        prefix_df = self.spark.range(1, numPartitions=1).select(
            lit(prefix).alias("prefix")
        )
        hours_df = flat_map(prefix_df, self._files.down_to_hours, _FILE_ENTRY_SCHEMA)
        repartitioned_df = hours_df.repartition(
            get_shuffle_partitions(self.spark), "path"
        )
        return flat_map(repartitioned_df, self._files.files_of, _FILE_ENTRY_SCHEMA)


LandingZone = LandingTable | LandingFolder


def _with_sizes(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn("size_bytes", octet_length("content").cast("bigint"))


def _build_target_path_template(topic: str) -> Column:
    """Build a file path in a record's hourly partition, with ``{}`` in place of a unique suffix."""
    pattern = "/".join(f"{name}=%s" for name in HOUR_PARTITION_COLUMNS)
    hour_dir = format_string(pattern, *hour_partition_values("produced_at").values())
    return concat(
        lit(landing_prefix(topic)), hour_dir, lit(f"/{topic}+{{}}{FILE_EXTENSION}")
    )


def _compute_covering_prefixes(paths: list[str]) -> list[str]:
    """Return up to ``MAX_PUSHED_PREFIXES`` prefixes that together cover all paths.

    The sorted paths are split into groups where adjacent paths share the shortest prefix, and each
    group contributes its common prefix.
    """
    paths = sorted(paths)
    split_points = sorted(
        range(1, len(paths)), key=lambda i: len(commonprefix(paths[i - 1 : i + 1]))
    )
    bounds = [0, *sorted(split_points[: MAX_PUSHED_PREFIXES - 1]), len(paths)]
    return [commonprefix(paths[start:end]) for start, end in pairwise(bounds) if end]
