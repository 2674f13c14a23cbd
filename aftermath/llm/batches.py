"""Helpers for processing Arrow batches in bounded-size slices inside Spark tasks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from aftermath.llm.frames import quoted_col


def map_column(
    df: DataFrame,
    value: Column,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    keep: Sequence[str],
    slice_size: int = 1 << 20,
) -> DataFrame:
    """Return each row's `keep` columns, followed by the columns `func` computes from `value`.

    `value` must be a non-null string or array. `func` receives about `slice_size` bytes or elements
    at a time, and values are never split. An output column replaces a same-named `keep` column.
    """
    added_schema = StructType.fromDDL(schema)
    keep_cols = [
        quoted_col(name) for name in keep if name.lower() not in added_schema.names
    ]
    input_df = df.select(*keep_cols, value)
    output_schema = StructType([*input_df.schema.fields[:-1], *added_schema.fields])
    names = output_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.columns[-1]
            length = (
                pc.list_value_length
                if pa.types.is_list(values.type)
                else pc.binary_length
            )
            for start, end in pairwise(
                slice_bounds(length(values).to_numpy(), slice_size)
            ):
                *columns, value_slice = batch.slice(start, end - start).columns
                yield pa.RecordBatch.from_arrays([*columns, *func(value_slice)], names)
                release_memory()

    # Spark cannot pass a column to Python if its name contains a dot.
    renamed_df = input_df.toDF(
        *[f"column_{index}" for index in range(len(input_df.columns))]
    )
    return renamed_df.mapInArrow(process_batches, output_schema)


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Reused workers would otherwise hold it across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_bounds(sizes: np.ndarray, limit: int) -> list[int]:
    """Return slice boundaries such that no slice exceeds `limit` by more than its last item."""
    slice_ids = lengths_to_offsets(sizes)[:-1] // limit
    return [*np.flatnonzero(run_start_mask(slice_ids)).tolist(), len(sizes)]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their offsets, including the end."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(len(indices))
    return indices


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
