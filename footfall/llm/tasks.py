"""Utilities for running Python functions over Arrow batches in bounded memory."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2 << 20


class _PickleByValue:
    """Wrapper that serializes an object and its code with cloudpickle, and unpickles as the original object."""

    def __init__(self, value: object) -> None:
        self.payload = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.payload,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Workers reuse the model and its caches across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into an Arrow binary array at ``offsets``, which are measured in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over slices of about ``SLICE_BYTES`` each. A single large text can push a slice over that size."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def map_slices(
    func: Callable[..., pa.Array], result_type: str, data: Column, *extra_cols: Column
) -> Column:
    """Apply ``func`` to Arrow arrays, a few megabytes of ``data`` at a time. ``data`` must be non-null binary."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch.field(0)):
                yield func(*batch[row_slice].flatten())

    return arrow_udf(apply_to_slices, result_type)(struct(data, *extra_cols))


def map_texts(
    func: Callable[..., object], result_type: str, data: Column, *extra_cols: Column
) -> Column:
    """Like ``map_slices``, but call ``func`` once per row with Python values."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_to_rows(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *[array.to_pylist() for array in arrays])), arrow_type
        )

    return map_slices(apply_to_rows, result_type, data, *extra_cols)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column. Spark computes the struct once."""
    return df.withColumns(
        {
            name: struct_col[name]
            for name in df.select(struct_col).schema[0].dataType.names
        }
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by a numeric ``key`` into batches of about ``min_rows``, keeping each key in one batch."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        keys = pending[key].to_numpy()
        while len(keys) > min_rows and keys[min_rows - 1] != keys[-1]:
            stop = int(np.searchsorted(keys, keys[min_rows - 1], "right"))
            yield pending[:stop]
            pending, keys = pending[stop:], keys[stop:]
    if pending is not None and len(pending):
        yield pending
