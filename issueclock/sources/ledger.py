"""A ledger that tracks which landed files have been processed."""

from os import PathLike
from shutil import copyfileobj

from pyspark.sql import DataFrame, SparkSession

from issueclock import schemas
from issueclock.functions.text import strip
from issueclock.sources.filesystem import Location, generate_unique_name
from issueclock.sources.tables import create_empty_df
from issueclock.sources.task_files import open_filesystem


class Ledger:
    """A directory of text files with one path per line. A missing directory is an empty ledger.

    Each append writes new files, so existing lines are never rewritten or concatenated with new
    ones. A job calls ``claim`` before loading paths and ``settle`` to commit them afterwards. Only
    committed paths count as processed, and a pending claim tells the next run what to resume.

    If paths may contain line breaks, use another ``format``, such as Parquet.
    """

    def __init__(
        self, spark: SparkSession, location: str | PathLike, format: str = "text"
    ):
        self.spark = spark
        self.location = Location(spark, location)
        self.format = format
        self._claims = self.location / "_claims"

    def paths(self) -> DataFrame:
        """Return one ``path`` per non-blank line, without deduplicating."""
        if not self.location.exists():
            return create_empty_df(self.spark, schemas.FILE_LEDGER)
        return parse_ledger_paths(self._read(self.location))

    def append(self, paths_df: DataFrame) -> None:
        self._write(paths_df, self.location / generate_unique_name())

    def claim(self, paths_df: DataFrame) -> str:
        """Record paths as a pending batch and return the batch name."""
        batch = generate_unique_name()
        self._write(paths_df, self._claims / batch)
        return batch

    def open_claims(self) -> list[str]:
        return [claim.name for claim in self._claims.glob("[0-9a-f]*")]

    def claimed(self, batch: str) -> DataFrame:
        return self._read(self._claims / batch)

    def settle(self, batch: str) -> None:
        (self._claims / batch).move_to(self.location / batch)

    def _read(self, source: Location) -> DataFrame:
        return self.spark.read.load(
            str(source),
            self.format,
            schemas.FILE_LEDGER,
            recursiveFileLookup=True,
            lineSep="\n",
        )

    def _write(self, paths_df: DataFrame, target: Location) -> None:
        with target.created_atomically() as staging_dir:
            paths_df.select("path").write.save(str(staging_dir), self.format)


class LedgerFile(Ledger):
    """A ledger stored as a single append-only text file. A missing file is an empty ledger.

    Claims are stored in the sibling directory ``NAME.work``.
    """

    def __init__(self, spark: SparkSession, location: str | PathLike):
        super().__init__(spark, location)
        self._work = Location(spark, f"{self.location}.work")
        self._claims = self._work / "claims"

    def append(self, paths_df: DataFrame) -> None:
        """Append only paths that are not already in the file, so retries are idempotent."""
        new_paths_dir = self._work / "added" / generate_unique_name()
        self._write(paths_df.join(self.paths(), "path", "left_anti"), new_paths_dir)
        fs, ledger_path = open_filesystem(self.location.qualified)
        needs_newline = False
        if size := fs.get_file_info(ledger_path).size:
            with fs.open_input_file(ledger_path) as existing_file:
                needs_newline = existing_file.read_at(1, size - 1) != b"\n"
        with fs.open_append_stream(ledger_path, compression=None) as ledger_stream:
            ledger_stream.write(b"\n" * needs_newline)
            for part in new_paths_dir.glob("part-*"):
                with fs.open_input_stream(open_filesystem(str(part))[1]) as part_stream:
                    copyfileobj(part_stream, ledger_stream)

    def settle(self, batch: str) -> None:
        self.append(self.claimed(batch))
        (self._claims / batch).move_to(self._work / "settled" / batch)


def open_ledger(spark: SparkSession, location: str | PathLike) -> Ledger:
    """Return a ``LedgerFile`` for an existing file or a new ``.txt`` path, else a ``Ledger``."""
    path = Location(spark, location)
    is_file = path.is_file() or not path.exists() and path.name.endswith(".txt")
    return LedgerFile(spark, location) if is_file else Ledger(spark, location)


def parse_ledger_paths(lines_df: DataFrame) -> DataFrame:
    """Parse raw ledger lines into paths, trimming whitespace and dropping blank lines."""
    return lines_df.select(strip("path").alias("path")).filter("path != ''")
