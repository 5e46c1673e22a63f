"""A Python streaming data source that tails text files while they are still being written.

Spark's file source reads each file once and ignores later appends. This source tracks each file's length as its offset.
A line belongs to the byte range that contains its trailing newline. As a result, a partial line is deferred to a later
batch, ranges can be split at any byte and read in parallel, and the driver only lists files without opening them.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from rallylab.sources import files

SPLIT_BYTES = 16 << 20

# The cost of opening a file when packing partitions, and the step size when scanning backwards for a line start.
_OPEN_COST_BYTES = 128 << 10
_LOOK_BACK_BYTES = 64 << 10


class _ByteRange(NamedTuple):
    file_name: str
    start: int
    end: int


@dataclass
class _ReadPartition(InputPartition):
    ranges: list[_ByteRange] = field(default_factory=list)
    cost: int = 0


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the start offset of the line containing the byte at ``offset``."""
    while offset:
        block_start = max(offset - _LOOK_BACK_BYTES, 0)
        if (
            newline_index := file.read_at(offset - block_start, block_start).rfind(
                b"\n"
            )
        ) >= 0:
            return block_start + newline_index + 1
        offset = block_start
    return 0


def _read_split_lines(
    file: pa.NativeFile, split: _ByteRange
) -> Iterator[pa.RecordBatch]:
    """Yield the split's lines, newlines included, as slices of the read buffer to avoid per-line Python objects."""
    data = file.read_at(split.end - split.start, split.start)
    if b"\n" not in data:
        return
    first_line_start = _find_line_start(file, split.start)
    data = file.read_at(split.start - first_line_start, first_line_start) + data
    line_offsets = np.r_[
        0, np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1
    ]
    num_lines = len(line_offsets) - 1
    buffers = [None, pa.py_buffer(line_offsets.astype(np.int32)), pa.py_buffer(data)]
    yield pa.record_batch(
        {
            "file_name": pa.repeat(split.file_name, num_lines),
            "split_start": pa.repeat(split.start, num_lines),
            "place": np.arange(num_lines),
            "byte_offset": first_line_start + line_offsets[:-1],
            "content": pa.Array.from_buffers(pa.binary(), num_lines, buffers),
        }
    )


class _GrowingFilesStreamReader(DataSourceStreamReader):
    """Stream reader whose offsets map each file's path, relative to the source directory, to its length in bytes."""

    def __init__(self, options: dict[str, str]):
        self._uri = re.sub(r"\As3[an]:", "s3:", options["path"])
        self._split_bytes = int(options.get("splitBytes", SPLIT_BYTES))
        self._fail_on_loss = options.get("failOnDataLoss", "true").lower() == "true"

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        filesystem, base_dir = fs.FileSystem.from_uri(self._uri)
        listing = filesystem.get_file_info(
            fs.FileSelector(base_dir, allow_not_found=True, recursive=True)
        )
        sizes = sorted(
            (file.path.removeprefix(base_dir).lstrip("/"), file.size)
            for file in listing
            if file.is_file
        )
        return {
            name: size for name, size in sizes if not re.search(r"(\A|/)[._]", name)
        }

    def partitions(self, start: dict, end: dict) -> list[_ReadPartition]:
        partitions = [_ReadPartition()]
        for name, size in end.items():
            if size < start.get(name, 0) and self._fail_on_loss:
                raise OSError(
                    f"{name} has shrunk from {start[name]} to {size} bytes, but logs may only grow."
                )
            for split_start in range(start.get(name, 0), size, self._split_bytes):
                if partitions[-1].cost >= self._split_bytes:
                    partitions.append(_ReadPartition())
                split_end = min(split_start + self._split_bytes, size)
                partitions[-1].ranges.append(_ByteRange(name, split_start, split_end))
                partitions[-1].cost += split_end - split_start + _OPEN_COST_BYTES
        return partitions

    def read(self, partition: _ReadPartition) -> Iterator[pa.RecordBatch]:
        filesystem, base_dir = fs.FileSystem.from_uri(self._uri)
        for split in partition.ranges:
            try:
                with filesystem.open_input_file(
                    f"{base_dir}/{split.file_name}"
                ) as file:
                    yield from _read_split_lines(file, split)
            except FileNotFoundError:
                if self._fail_on_loss:
                    raise


class GrowingFilesDataSource(DataSource):
    """Data source for :func:`tail_files`. Options: ``path`` (a directory), ``splitBytes`` and ``failOnDataLoss``."""

    def schema(self) -> str:
        return "file_name string, split_start bigint, place bigint, byte_offset bigint, content binary"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _GrowingFilesStreamReader(self.options)


def tail_files(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    fail_on_data_loss: bool = True,
) -> DataFrame:
    """Stream all complete lines under ``path``, from both new files and appends to existing ones.

    Each ``line`` comes with its relative ``file_name``, its ``byte_offset`` in that file, and ``place``, its index
    within the split that begins at ``split_start``. Invalid UTF-8 is decoded to replacement characters. Files and
    directories whose names start with a dot or an underscore are ignored. Files may be deleted once read. A file that
    is truncated, or deleted before it is read, fails the stream unless ``fail_on_data_loss`` is false.
    """
    # Spark rejects a source name registered by another session in the application, so use a unique one per stream.
    source_name = f"growing_files_{uuid.uuid4().hex}"

    class UniquelyNamedSource(GrowingFilesDataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

    spark.dataSource.register(UniquelyNamedSource)
    options = {"splitBytes": split_bytes, "failOnDataLoss": fail_on_data_loss}
    raw_df = (
        spark.readStream.format(source_name)
        .options(**options)
        .load(files.qualified_uri(spark, path))
    )
    line = F.make_valid_utf8(
        F.substring("content", 1, F.length("content") - 1).cast("string")
    )
    return raw_df.withColumn("line", line).drop("content")
