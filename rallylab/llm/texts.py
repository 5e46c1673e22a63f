"""Utilities for processing a text column with NumPy in batches of a few megabytes."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MAX_BATCH_BYTES = 2 << 20
WHITESPACE = b" \t\n\x0b\x0c\r"
_SPACE = ord(" ")


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, and alias the column as ``text``."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias("text")


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array that has no nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large_type = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large_type else np.int32,
        texts.offset + len(texts) + 1,
    )[texts.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets without copying. Inverse of :func:`to_bytes`."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def iter_bounded_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Yield slices of contiguous items totalling at most ``size``. An oversized item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1, start + 1
        )
        yield slice(start, end)
        start = end


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column``, so that memory usage does not depend on text length."""
    for batch in batches:
        for row_slice in iter_bounded_slices(to_bytes(batch[column])[1], size):
            yield batch[row_slice]


def map_texts(
    df: DataFrame, transform_fn: Callable[[pa.Array], Sequence], output_ddl: str
) -> DataFrame:
    """Replace the ``text`` column with the columns declared in ``output_ddl``. Other columns pass through.

    ``transform_fn`` maps an array of texts to one array per output column.
    """
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    schema = StructType(passthrough_fields + StructType.fromDDL(output_ddl).fields)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *transform_fn(batch["text"])],
                names=schema.names,
            )
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(transform_partition, schema)


def broadcast_with_worker_cache(
    spark: SparkSession, data: object, build_fn: Callable
) -> Callable:
    """Broadcast plain, size-bounded ``data`` and return a getter that tasks call to obtain ``build_fn(data)``.

    Each Python worker builds the value on first use and caches it for as long as it holds the broadcast.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build_fn(cache["data"])
        return cache["built"]

    return get_or_build


def build_byte_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a :func:`split_words` translation table that maps ``separators`` to spaces and optionally lowercases A-Z."""
    uppercase = string.ascii_uppercase.encode() if lower_case else b""
    return bytes.maketrans(
        separators + uppercase, b" " * len(separators) + uppercase.lower()
    )


class WordBuffer(NamedTuple):
    """The words of several texts in one buffer, each followed by one space."""

    data: np.ndarray
    starts: (
        np.ndarray
    )  # Byte offset of each word in ``data``, followed by the end offset
    first: (
        np.ndarray
    )  # Index of each text's first word, followed by the total word count

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary, whose entries keep their trailing space."""
        encoded = from_bytes(self.data, self.starts).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def split_words(texts: pa.Array, byte_table: bytes) -> WordBuffer:
    """Translate the bytes of each text with ``byte_table``, then split on spaces."""
    data, offsets = to_bytes(texts)
    data = np.frombuffer(
        np.insert(data, offsets[1:], _SPACE).tobytes().translate(byte_table), np.uint8
    )
    in_word = data != _SPACE
    follows_word = np.roll(in_word, 1)
    boundaries = np.flatnonzero(in_word != follows_word)
    starts, ends = boundaries[::2], boundaries[1::2]
    first_words = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return WordBuffer(
        data[in_word | follows_word], lengths_to_offsets(ends - starts + 1), first_words
    )
