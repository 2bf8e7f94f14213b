"""List, write and read files by exact name on the executors.

Spark's writers choose their own file names, and its readers skip some names and collect the entire
listing on the driver. This module imports nothing from the library and is serialized with the
tasks, so executors need only PyArrow. Paths in the rows are relative to a root directory.
"""

from __future__ import annotations

import posixpath
import re
import shutil
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate, batched, groupby

import pyarrow as pa
from pyarrow import fs

Batches = Iterator[pa.RecordBatch]

# Object stores have high per-request latency but handle concurrent requests well.
_PARALLEL_REQUESTS = 8
_BYTES_PER_BATCH = 16 * 1024**2
_FILES_PER_BATCH = 10_000
_RENAMING_FILE_SYSTEMS = ("local", "hdfs")
# Stage files outside their target directories, so a failed task leaves no partial files in them.
_STAGING_FOLDER = "_drafts"
_HADOOP_CHECKSUM = re.compile(r"\..+\.crc")


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _resolve_under_root(root: str, path: str) -> str:
    if {"", ".", ".."} & set(path.split("/")):
        raise ValueError(f"not a plain path inside {root}: {path!r}")
    return posixpath.join(root, path)


def list_folders(batches: Batches, root_uri: str) -> Batches:
    """List the files in each ``folder`` non-recursively, treating missing folders as empty."""
    filesystem, root = resolve_filesystem(root_uri)
    for folder in (
        folder for batch in batches for folder in batch["folder"].to_pylist()
    ):
        entries = filesystem.get_file_info(
            fs.FileSelector(_resolve_under_root(root, folder), allow_not_found=True)
        )
        data_files = (
            f
            for f in entries
            if f.is_file and not _HADOOP_CHECKSUM.fullmatch(f.base_name)
        )
        for file_batch in batched(data_files, _FILES_PER_BATCH):
            yield pa.record_batch(
                {
                    "folder": [folder] * len(file_batch),
                    "file_name": [file.base_name for file in file_batch],
                    "size": [file.size for file in file_batch],
                    "modified_ms": [file.mtime_ns // 10**6 for file in file_batch],
                }
            )


def put_files(batches: Batches, root_uri: str, source_uri: str | None) -> Batches:
    """Write each ``source`` to its ``path``, and yield the path with its size or error.

    ``source`` is the file content or, if ``source_uri`` is set, the path of a file to stream from.
    Writes are atomic and idempotent, so a task can safely fail, be retried or run twice. Object
    stores guarantee this for a single upload; on other file systems the file is staged and then
    renamed.
    """
    target_fs, root = resolve_filesystem(root_uri)
    source_fs, source_root = (
        resolve_filesystem(source_uri) if source_uri else (None, None)
    )
    use_staging = target_fs.type_name in _RENAMING_FILE_SYSTEMS
    staging_dir = posixpath.join(root, _STAGING_FOLDER)
    created_dirs = set()

    def open_source(source: pa.Scalar) -> pa.NativeFile:
        if source_fs is None:
            return pa.BufferReader(source.as_buffer())
        return source_fs.open_input_file(
            _resolve_under_root(source_root, source.as_py())
        )

    def write_file(target: str, source: pa.Scalar) -> int:
        write_path = (
            posixpath.join(staging_dir, uuid.uuid4().hex) if use_staging else target
        )
        if use_staging:
            for directory in {staging_dir, posixpath.dirname(target)} - created_dirs:
                target_fs.create_dir(directory)
                created_dirs.add(directory)
        with open_source(source) as reader, target_fs.open_output_stream(
            write_path, compression=None
        ) as writer:
            shutil.copyfileobj(reader, writer, min(reader.size() + 1, _BYTES_PER_BATCH))
        if use_staging:
            target_fs.move(write_path, target)
        return target_fs.get_file_info(target).size

    def try_write_file(target: str, source: pa.Scalar) -> tuple[int | None, str | None]:
        try:
            return write_file(target, source), None
        except OSError as error:
            return None, f"{type(error).__name__}: {error}"

    with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
        for batch in batches:
            targets = [
                _resolve_under_root(root, path) for path in batch["path"].to_pylist()
            ]
            results = list(pool.map(try_write_file, targets, batch["source"]))
            sizes = pa.array([size for size, _ in results], pa.int64())
            errors = pa.array([error for _, error in results], pa.string())
            yield pa.record_batch(
                {"path": batch["path"], "size": sizes, "error": errors}
            )


def get_ranges(batches: Batches, root_uri: str) -> Batches:
    """Read each row's byte range ``[start, end)`` from ``path`` into a new ``content`` column."""
    filesystem, root = resolve_filesystem(root_uri)

    def read_range(row: dict) -> bytes:
        with filesystem.open_input_file(_resolve_under_root(root, row["path"])) as file:
            if file.size() != row["size"]:
                raise OSError(f"{row['path']} was replaced after it had been listed")
            return file.read_at(row["end"] - row["start"], row["start"])

    with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
        for batch in batches:
            rows = batch.select(["path", "size", "start", "end"]).to_pylist()
            cumulative_bytes = list(
                accumulate(row["end"] - row["start"] for row in rows)
            )
            for _, group in groupby(
                range(len(rows)), lambda i: cumulative_bytes[i] // _BYTES_PER_BATCH
            ):
                indices = list(group)
                content = pa.array(
                    pool.map(read_range, (rows[i] for i in indices)), pa.binary()
                )
                yield batch.take(indices).append_column("content", content)
