"""Split large web archives at record boundaries so that multiple tasks can read one file in parallel.

An archive has no index, and an apparent record may be nested inside another, for example when a crawler has fetched an
archive. Each byte range of a file therefore starts with a candidate split offset. All parts are then scanned in
parallel, each from its own offset to the next. A scan from a true boundary ends at a true boundary, and the first
offset is one, so by induction all offsets are valid if every scan ends where the next began. On a mismatch, the offset
moves to the end of the preceding scan, and only its part is rescanned.
"""

import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylab.llm import warc
from rallylab.llm.task_files import open_file
from rallylab.workspace import IterationCheckpointer, materialize

PART_BYTES = 256 << 20


class _ByteRangeReader(io.RawIOBase):
    """A file-like view of the byte range ``[start, end)`` of a file."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._start = start
        self._size = end - start
        self._place = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._place

    def seek(self, offset: int) -> int:
        self._place = min(offset, self._size)
        return self._place

    def readinto(self, buffer: memoryview) -> int:
        data = self._file.read_at(
            min(len(buffer), self._size - self._place), self._start + self._place
        )
        buffer[: len(data)] = data
        self._place += len(data)
        return len(data)


def _find_next_boundary(uri: str, start: int, goal: int, end: int) -> int | None:
    """Scan a file from ``start`` to ``end`` and return the first record boundary at or after ``goal``, if any."""
    with open_file(uri) as file:
        offsets = warc.find_split_offsets(
            _ByteRangeReader(file, start, end), warc.is_gzipped(file, uri)
        )
        return next(
            (start + offset for offset in offsets if start + offset >= goal), None
        )


def _find_part_end(uri: str, start: int, goal: int, size: int) -> int:
    """Return the end offset, at or after ``goal``, of the part at ``start``. A part starting past ``goal`` is empty."""
    if start < goal < size:
        return _find_next_boundary(uri, start, goal, size) or size
    return max(start, goal)


def _repartition_by_part(parts_df: DataFrame) -> DataFrame:
    return parts_df.repartitionByRange(max(parts_df.count(), 1), "uri", "start")


def split_archives(listing_df: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Split files (``uri``, ``bytes``) into parts (``uri``, ``start``, ``end``) of about ``part_bytes`` each.

    Smaller files become a single part without being opened. Records are never split, regardless of length, and neither
    are files gzipped as a single stream. Empty files are skipped, duplicate files are dropped, and empty input gives
    empty output.
    """
    if part_bytes < 1:
        raise ValueError("part_bytes must be at least 1.")
    next_boundary_udf, part_end_udf = (
        F.udf(func, "bigint", useArrow=True).asNondeterministic()
        for func in (_find_next_boundary, _find_part_end)
    )
    start = F.col("start")
    size = F.col("bytes")
    file_window = Window.partitionBy("uri").orderBy("guess")

    files_df = listing_df.select("uri", "bytes").where(size > 0).distinct()
    ranges_df = materialize(
        files_df.withColumn(
            "start", F.explode(F.sequence(F.lit(0), size - 1, F.lit(part_bytes)))
        )
    )
    candidate_offset = next_boundary_udf(
        "uri", start, start, F.least(start + part_bytes, size)
    )
    offsets_df = (
        _repartition_by_part(ranges_df.where(start > 0))
        .withColumn("start", candidate_offset)
        .dropna()
        .union(ranges_df.where(start == 0))
    )
    candidate_parts_df = offsets_df.withColumn("guess", start).withColumn(
        "goal", F.coalesce(F.lead("guess").over(file_window), size)
    )

    checkpointer = IterationCheckpointer()
    previous_end = F.lag("end", 1, 0).over(file_window)
    parts_df = checkpointer.advance(
        candidate_parts_df.withColumn("end", F.when(F.col("goal") == size, size))
    )
    while not (unresolved_df := parts_df.where(F.isnull("end"))).isEmpty():
        scanned_df = (
            _repartition_by_part(unresolved_df)
            .withColumn("end", part_end_udf("uri", start, "goal", size))
            .union(parts_df.dropna())
        )
        parts_df = checkpointer.advance(
            scanned_df.withColumns(
                {
                    "start": previous_end,
                    "end": F.when(previous_end == start, F.col("end")),
                }
            )
        )
    return parts_df.where(start < F.col("end")).select("uri", "start", "end")


def read_parts(parts_df: DataFrame) -> DataFrame:
    """The rows that :func:`rallylab.llm.warc.read_archives` gives for the whole files, from a task per part."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in batch.to_pylist()):
            with open_file(part["uri"]) as file:
                yield from warc.iter_record_batches(
                    _ByteRangeReader(file, part["start"], part["end"]), part["uri"]
                )

    return _repartition_by_part(parts_df).mapInArrow(
        read_partition, warc.READ_RECORD_SCHEMA
    )
