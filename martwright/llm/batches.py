"""Apply Python functions to a text column in Arrow batches of a few megabytes, without a shuffle."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Bounds Python worker memory: a slice's intermediate arrays take up to 30 times its size.
SLICE_BYTES = 1 << 22
_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[[pa.Array], Sequence[Sequence]],
    schema: str,
    source: str = "text",
    keep_source: bool = True,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to Arrow arrays of the `source` column.

    `compute` must return the columns in schema order. Existing columns with the same names are overwritten and all
    others pass through. Null text is passed to `compute` as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
    A text longer than a slice is never split.
    """
    new_schema = StructType.fromDDL(schema)
    arrow_types = [to_arrow_type(field.dataType) for field in new_schema]
    names = [name.lower() for name in df.columns]
    source_idx = names.index(source.lower())
    keep_idx = [
        i
        for i, name in enumerate(names)
        if name not in new_schema.names and (keep_source or i != source_idx)
    ]

    # Temporarily rename columns by position, since the original names may be duplicated or contain special characters.
    renamed_df = df.toDF(*(f"_{i}" for i in range(len(names))))
    if df.dtypes[source_idx][1] == "string":
        renamed_df = renamed_df.withColumn(
            f"_{source_idx}", make_valid_utf8(f"_{source_idx}")
        )
    out_schema = StructType([*(renamed_df.schema[i] for i in keep_idx), *new_schema])

    def add_columns(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice, values in iter_slices(batch.column(source_idx)):
                computed = [
                    pa.array(*column)
                    for column in zip(compute(values), arrow_types, strict=True)
                ]
                yield pa.record_batch(
                    [batch.column(i)[row_slice] for i in keep_idx] + computed,
                    names=out_schema.names,
                )

    return map_batches(renamed_df, add_columns, out_schema).toDF(
        *(df.columns[i] for i in keep_idx), *new_schema.names
    )


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` with a small memory footprint.

    Executors hold several off-heap copies of each batch, and Spark's default batch size is 64 MB, so the limit is set
    to `SLICE_BYTES` unless the session already has one. The setting is not restored, because Spark reads it only at
    execution time.
    """
    if df.sparkSession.conf.get(_ARROW_MAX_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_MAX_BYTES_CONF, SLICE_BYTES)

    def transform_and_release(batches: Batches) -> Batches:
        yield from transform(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(transform_and_release, schema)


def iter_slices(values: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Split a string, binary or list array into slices of about `SLICE_BYTES` bytes or list elements.

    Yields each slice's row range and values, with nulls replaced by empty values.
    """
    is_list = pa.types.is_list(values.type)
    lengths = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    slice_ids = lengths_to_offsets(lengths)[:-1] // SLICE_BYTES
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    ):
        yield slice(start, end), values[start:end].fill_null([] if is_list else "")


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array_from_offsets(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array by splitting `values` at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_array_from_arrays(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build a list array with one list per input array. Requires at least one array."""
    return list_array_from_offsets(
        np.concatenate(arrays), lengths_to_offsets([len(array) for array in arrays])
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and the offsets of the texts within it."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
