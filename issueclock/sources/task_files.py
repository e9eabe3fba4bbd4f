"""Executor-side file I/O, for work that scales with the number or size of files.

Tasks access storage through ``pyarrow.fs``, which supports local, HDFS, S3, GCS and Azure URIs.
"""

import io
import os
import posixpath
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INCOMING_DIR = "_incoming"
WHITE_SPACE = b" \t\r\n"
BATCH_BYTES = 8 << 20


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a filesystem and a path within it."""
    if urlsplit(uri).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(uri.removeprefix("file:"))
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))


def flat_map(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's row tuples, emitting size-bounded Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for chunk in _batch_by_size(func(rows), _estimate_row_bytes, BATCH_BYTES):
            yield pa.record_batch(
                list(map(list, zip(*chunk, strict=True))), schema=arrow_schema
            )

    return df.mapInArrow(map_partition, schema)


@dataclass(frozen=True)
class LandingZoneFiles:
    """Executor-side operations on the landing zone at ``uri``. All paths are relative to it."""

    uri: str

    def down_to_hours(self, prefixes: Iterable[tuple]) -> Iterator[tuple]:
        """List hour partitions (with a null size) and any files outside them under the prefixes."""
        filesystem, root = open_filesystem(self.uri)
        pending_dirs = [prefix for (prefix,) in prefixes]
        while pending_dirs:
            for entry in _list_entries(
                filesystem, root, pending_dirs.pop(), recursive=False
            ):
                path, _, size = entry
                if size is not None or posixpath.basename(path).startswith("hour="):
                    yield entry
                elif path != INCOMING_DIR:
                    pending_dirs.append(path)

    def files_of(self, entries: Iterable[tuple]) -> Iterator[tuple]:
        """Yield ``(path, mtime, size)`` for each file, expanding directories recursively."""
        filesystem, root = open_filesystem(self.uri)
        for entry in entries:
            path, _, size = entry
            listing = (
                [entry]
                if size is not None
                else _list_entries(filesystem, root, path, recursive=True)
            )
            yield from (item for item in listing if item[2] is not None)

    def sizes(self, paths: Iterable[tuple]) -> Iterator[tuple]:
        filesystem, root = open_filesystem(self.uri)
        return (
            (path, filesystem.get_file_info(f"{root}/{path}").size or 0)
            for (path,) in paths
        )

    def read_whole(self, paths: Iterable[tuple]) -> Iterator[tuple]:
        """Yield ``(path, content, error)`` for each file. ``error`` is null on success."""
        filesystem, root = open_filesystem(self.uri)
        for (path,) in paths:
            try:
                with filesystem.open_input_stream(
                    f"{root}/{path}", compression=None
                ) as stream:
                    yield path, stream.read(), None
            except OSError as error:
                yield path, None, f"cannot be read: {error}"

    def read_pieces(self, paths: Iterable[tuple], max_bytes: int) -> Iterator[tuple]:
        """Like ``read_whole``, but yield line-aligned chunks with line and message offsets."""
        filesystem, root = open_filesystem(self.uri)
        for (path,) in paths:
            line_offset = message_offset = 0
            try:
                with filesystem.open_input_stream(
                    f"{root}/{path}", compression=None
                ) as stream:
                    lines = _read_json_lines(stream, max_bytes)
                    for chunk in _batch_by_size(
                        lines, len, min(max_bytes, BATCH_BYTES)
                    ):
                        yield path, b"".join(chunk), None, line_offset, message_offset
                        line_offset += len(chunk)
                        message_offset += sum(
                            bool(line.strip(WHITE_SPACE)) for line in chunk
                        )
            except OSError as error:
                yield path, None, f"cannot be read: {error}", line_offset, message_offset

    def stage(self, rows: Iterable[tuple], max_bytes: int) -> Iterator[tuple]:
        """Write ``(target, line)`` rows to staging files; yield their staging and target paths.

        Each target is a path template with a ``{}`` placeholder for the unique file id.
        """
        filesystem, root = open_filesystem(self.uri)
        filesystem.create_dir(f"{root}/{INCOMING_DIR}/files")
        for target, group in groupby(rows, itemgetter(0)):
            for chunk in _batch_by_size(
                (line + b"\n" for _, line in group), len, max_bytes
            ):
                file_id = uuid.uuid4().hex
                with filesystem.open_output_stream(
                    f"{root}/{INCOMING_DIR}/files/{file_id}"
                ) as stream:
                    stream.write(b"".join(chunk))
                yield f"{INCOMING_DIR}/files/{file_id}", target.replace("{}", file_id)

    def move(self, files: Iterable[tuple]) -> Iterator[tuple]:
        """Move staged files to their targets, skipping any moved by a previous attempt."""
        filesystem, root = open_filesystem(self.uri)
        for staged, target in files:
            filesystem.create_dir(posixpath.dirname(f"{root}/{target}"))
            try:
                filesystem.move(f"{root}/{staged}", f"{root}/{target}")
            except OSError:
                if not filesystem.get_file_info(f"{root}/{target}").is_file:
                    raise
            yield (target,)


def _list_entries(
    filesystem: fs.FileSystem, root: str, folder: str, recursive: bool
) -> Iterator[tuple]:
    selector = fs.FileSelector(f"{root}/{folder}".rstrip("/"), True, recursive)
    for entry in filesystem.get_file_info(selector):
        # Skip the checksum files that Hadoop writes alongside each file on local disk.
        if not (entry.base_name.startswith(".") and entry.extension == "crc"):
            yield entry.path[len(root) + 1 :], entry.mtime, (
                entry.size if entry.is_file else None
            )


def _read_json_lines(stream: pa.NativeFile, max_bytes: int) -> Iterator[bytes]:
    """Yield a large file's lines, raising ``OSError`` for a line or array over ``max_bytes``."""
    reader = io.BufferedReader(stream)
    first_byte = b""
    last_byte = b""
    while line := reader.readline(max_bytes + 1):
        if len(line) > max_bytes:
            raise OSError(f"it holds a line of over {max_bytes} bytes")
        content = line.strip(WHITE_SPACE)
        first_byte = first_byte or content[:1]
        last_byte = content[-1:] or last_byte
        yield line
    if (first_byte, last_byte) == (b"[", b"]"):
        raise OSError(f"it is an array of over {max_bytes} bytes")


def _batch_by_size(items: Iterable, size_of: Callable, limit: int) -> Iterator[list]:
    """Batch consecutive items up to a total size of ``limit``. Larger items get their own batch."""
    batch, batch_size = [], 0
    for item in items:
        batch_size += size_of(item)
        if batch and batch_size > limit:
            yield batch
            batch, batch_size = [], size_of(item)
        batch.append(item)
    if batch:
        yield batch


def _estimate_row_bytes(row: tuple) -> int:
    return sum(len(value) if isinstance(value, bytes | str) else 8 for value in row)
