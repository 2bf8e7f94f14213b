"""List, write and read files via DataFrames, in tasks that scale to any file count or size."""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from shiftlake.sources import file_tasks
from shiftlake.sources.schemas import STRING, LONG, schema_of
from shiftlake.sources.storage import Storage

cloudpickle.register_pickle_by_value(file_tasks)

_LISTING_SCHEMA = schema_of(
    folder=STRING, file_name=STRING, size=LONG, modified_ms=LONG
)
_WRITE_RESULT_SCHEMA = schema_of(path=STRING, size=LONG, error=STRING)


def list_files(folders: DataFrame, root: str) -> DataFrame:
    """List the files in each ``folder`` as ``(folder, file_name, size, modified_ms, path)``."""
    list_fn = partial(
        file_tasks.list_folders, root_uri=Storage(folders.sparkSession).uri(root)
    )
    files = folders.select("folder").mapInArrow(list_fn, _LISTING_SCHEMA)
    return files.withColumn("path", F.concat_ws("/", "folder", "file_name"))


def write_files(
    files: DataFrame, root: str, source_root: str | None = None
) -> DataFrame:
    """Write each ``source`` to its ``path`` and return ``(path, size, error)``.

    Writes are lazy and run only when the returned DataFrame is evaluated. ``source`` is the file
    content or, if ``source_root`` is set, a file path relative to it.
    """
    storage = Storage(files.sparkSession)
    source_uri = storage.uri(source_root) if source_root else None
    write_fn = partial(
        file_tasks.put_files, root_uri=storage.uri(root), source_uri=source_uri
    )
    return files.select("path", "source").mapInArrow(write_fn, _WRITE_RESULT_SCHEMA)


def read_ranges(ranges: DataFrame, root: str) -> DataFrame:
    """Read each row's byte range ``[start, end)`` into a new ``content`` column.

    Each row must include the file's ``path`` and ``size`` from the listing.
    """
    read_fn = partial(
        file_tasks.get_ranges, root_uri=Storage(ranges.sparkSession).uri(root)
    )
    return ranges.mapInArrow(
        read_fn, StructType([*ranges.schema, StructField("content", BinaryType())])
    )
