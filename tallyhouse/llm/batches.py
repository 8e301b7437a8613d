"""Working through Arrow batches inside a task, a bounded amount at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.session import shuffle_partitions


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each item starts when all are laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges of those starts and sizes, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Slices of consecutive items whose sizes exceed ``limit`` by less than their last item."""
    cuts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*cuts.tolist(), len(sizes)])
    )


def get_value_lengths(values: pa.Array) -> np.ndarray:
    """Bytes of each text, or items of each list; none for null."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return measure(values).fill_null(0).to_numpy()


def rechunk_arrays(batches: Iterable[pa.Array], limit: int) -> Iterator[pa.Array]:
    """The same texts or lists in arrays of about ``limit`` bytes or items. No value is cut."""
    return (
        batch[part]
        for batch in batches
        for part in iter_chunk_slices(get_value_lengths(batch), limit)
    )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 1) -> np.ndarray:
    """One row per vector, filled up with zeros to the longest one, or to ``width`` if that is more."""
    sizes = get_value_lengths(vectors)
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def get_buffer_and_offsets(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The buffer that holds the values, and where each one starts in it."""
    _, offsets, data = values.buffers()
    starts = np.frombuffer(offsets, np.int32, len(values), 4 * values.offset)
    return np.frombuffer(data or b"", np.uint8), starts


def find_group_offsets(rows: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Where each run of equal numeric keys starts, followed by the number of rows."""
    columns = (rows[key].to_numpy() for key in keys)
    changes = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(np.concatenate([[True], changes, [True]]))


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to sorted batches of whole groups, so that a small group doesn't cost a call of its own.

    Groups must be of bounded size. The number of tasks is fixed, because few bytes may stand for much work.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished = None
        for batch in batches:
            batch = (
                batch if unfinished is None else pa.concat_batches([unfinished, batch])
            )
            last_group = find_group_offsets(batch, keys)[-2]
            if last_group:
                yield from function(batch[:last_group])
            unfinished = batch[last_group:]
        if unfinished is not None:
            yield from function(unfinished)

    dealt = rows.repartition(shuffle_partitions(rows.sparkSession), *keys)
    return dealt.sortWithinPartitions(*keys, *order).mapInArrow(apply, schema)
