"""Run batch functions in Spark tasks, a few megabytes at a time.

This package is pickled by value, so executors need its dependencies but not the package itself.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftlake.sources import file_tasks
from shiftlake.sources.scratch import scratch_folder
from shiftlake.sources.storage import Storage, unique_name

cloudpickle.register_pickle_by_value(sys.modules[__package__])
cloudpickle.register_pickle_by_value(file_tasks)

# The intermediate arrays for a slice of text use about 30 times its size in memory.
SLICE_BYTES = 3 * 1024**2


def slice_batch[Batch: (pa.Array, pa.RecordBatch)](batch: Batch) -> Iterator[Batch]:
    """Recursively halve the batch until each slice is a single row or fits in ``SLICE_BYTES``."""
    if len(batch) <= 1 or batch.nbytes <= SLICE_BYTES:
        yield batch
    else:
        yield from slice_batch(batch[: len(batch) // 2])
        yield from slice_batch(batch[len(batch) // 2 :])


def add_columns(
    rows: DataFrame,
    source: Column,
    compute_fn: Callable[[pa.Array], Mapping[str, Any]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to slices of ``source``.

    Only ``source`` is sent from the JVM to Python, and nothing is shuffled.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in (part for batch in batches for part in slice_batch(batch)):
            columns = compute_fn(values)
            arrays = [pa.array(columns[field.name], field.type) for field in fields]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic, or the optimizer would re-evaluate it wherever it is used.
    batch_udf = F.arrow_udf(process_batches, output_schema).asNondeterministic()
    result_col = unique_name("computed")
    return (
        rows.withColumn(result_col, batch_udf(source))
        .withColumns({name: F.col(result_col)[name] for name in output_schema.names})
        .drop(result_col)
    )


def share[Model](spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a model of bounded size along with its code. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickledWithCode(model))


class _PickledWithCode:
    """Wrapper that unpickles as the wrapped value, even where its class cannot be imported."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share_via_storage[Model](spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Like ``share``, for large models. Workers read a single scratch file, bypassing the JVM."""
    uri = Storage(spark).uri(scratch_folder(spark, "model"))
    filesystem, path = file_tasks.resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(path, compression="zstd") as stream:
        cloudpickle.dump(model, stream)
    return share(spark, _StoredValueRef(uri))


class _StoredValueRef:
    """Reference that unpickles as the value stored at its URI."""

    def __init__(self, uri: str):
        self._uri = uri

    def __reduce__(self):
        return _read_stored, (self._uri,)


def _read_stored(uri: str) -> object:
    filesystem, path = file_tasks.resolve_filesystem(uri)
    with filesystem.open_input_stream(path, compression="zstd") as stream:
        return pickle.load(stream)
