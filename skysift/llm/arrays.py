"""NumPy and Arrow utilities for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from skysift.llm.corpus import sanitize_text

CHUNK_BYTES = 4 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class Ragged:
    """Ragged array with flat storage: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray | pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, list_array: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Create a ragged array from an Arrow array of numeric lists."""
        lengths = pc.list_value_length(list_array).to_numpy()
        return cls(pc.list_flatten(list_array).to_numpy(), lengths_to_offsets(lengths))

    @classmethod
    def stack(cls, parts: Sequence["Ragged"]) -> "Ragged":
        """Concatenate ragged arrays along the row axis."""
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray | pa.Array:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def totals(self, data: np.ndarray) -> np.ndarray:
        """Sum ``data`` by row along its last axis, which must have one entry per value."""
        is_nonempty = self.lengths > 0
        sums = np.add.reduceat(data, self.offsets[:-1][is_nonempty], axis=-1)
        result = np.zeros((*data.shape[:-1], len(self)), sums.dtype)
        result[..., is_nonempty] = sums
        return result

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        filtered = (
            self.values.filter(mask)
            if isinstance(self.values, pa.Array)
            else self.values[mask]
        )
        return Ragged(filtered, lengths_to_offsets(self.totals(mask)))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary view of the values between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``CHUNK_BYTES``, unless the session already sets a byte limit.

    A task holds several copies of each batch outside the JVM heap, and batches larger than one
    chunk provide no benefit.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, CHUNK_BYTES)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``CHUNK_BYTES`` of text."""
    for batch in batches:
        for chunk in _chunk_slices(batch["text"]):
            yield batch[chunk]
            # Arrow's pool would otherwise retain the freed memory, which NumPy cannot reuse.
            pa.default_memory_pool().release_unused()


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in size-bounded chunks of whole rows."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in _chunk_slices(texts)])

    return arrow_udf(apply_in_chunks, return_type)(sanitize_text(text))


def _chunk_slices(texts: pa.Array) -> list[slice]:
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(run_start_mask(byte_offsets // CHUNK_BYTES))
    return [slice(start, stop) for start, stop in pairwise([*chunk_starts, len(texts)])]
