"""Helpers to pass whole texts to Python in size-bounded batches and split them into words."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tillworks.llm.arrays import slice_by_size

# Limit the text a task processes at once, since intermediate arrays are tens of times larger.
MAX_BATCH_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\v\f\r"
# Byte classes for split_words. Both treat all non-ASCII characters as word characters.
NON_WHITE_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


def sanitize_text(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def row_key(*salt_cols: str) -> Column:
    """Build a non-null join key that distinguishes documents even with null or duplicate ids."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(0))
    return struct(
        doc_id.alias("id"), xxhash64("doc_id", "text", *salt_cols).alias("digest")
    )


def _batch_slices(texts: pa.Array) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), MAX_BATCH_BYTES)


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches by the byte size of their ``text`` column, keeping each text whole."""
    for batch in batches:
        for row_slice in _batch_slices(batch["text"]):
            yield batch[row_slice]


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func(texts, *other_arrays)`` on size-bounded batches."""

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        slices = _batch_slices(columns[0])
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in slices]
        )

    return arrow_udf(apply_in_batches, return_type)


def concat_text_bytes(texts: pa.Array, terminator: str) -> tuple[bytes, np.ndarray]:
    """Concatenate texts, each followed by ``terminator``, and return the buffer and offsets."""
    if not len(texts):
        return b"", np.zeros(1, np.int32)
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", terminator)
    offsets = np.frombuffer(terminated.buffers()[1], np.int32, len(terminated) + 1)
    return terminated.buffers()[2][: offsets[-1]].to_pybytes(), offsets


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words.

    Word ``i`` is ``strings[i]`` and also ``data[starts[i]:ends[i]]``. Text ``t`` contains the words
    from ``bounds[t]`` up to ``bounds[t + 1]``, and starts at offset ``text_bounds[t]`` in ``data``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray
    strings: pa.Array

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        encoded = self.strings.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashes[encoded.indices.to_numpy()]

    def with_spacing(self) -> pa.Array:
        """Return words with their leading separators, plus trailing ones for a text's last word."""
        starts = np.roll(self.ends, 1)
        ends = self.ends.copy()
        non_empty = np.flatnonzero(np.diff(self.bounds))
        starts[self.bounds[non_empty]] = self.text_bounds[non_empty]
        ends[self.bounds[non_empty + 1] - 1] = self.text_bounds[non_empty + 1] - 1
        return byte_slices(self.data, starts, ends)


def split_words(
    texts: pa.Array, class_table: bytes = NON_WHITE_SPACE, lower_ascii: bool = False
) -> TokenizedTexts:
    """Split texts into maximal runs of one byte class. Class 0, including ``\\n``, is skipped."""
    data, text_bounds = concat_text_bytes(texts, "\n")
    if lower_ascii:
        data = data.lower()
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[word_runs]
    ends = boundaries[word_runs + 1]
    bounds = np.searchsorted(starts, text_bounds)
    return TokenizedTexts(
        data, starts, ends, bounds, text_bounds, byte_slices(data, starts, ends)
    )


def byte_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return ``data[start:end]`` for each range. Ranges must be ascending and non-overlapping."""
    offsets = np.append(np.column_stack([starts, ends]), len(data))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    with_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return with_gaps.take(np.arange(0, len(with_gaps), 2))
