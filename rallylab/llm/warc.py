"""Read and write web archives (WARC, ISO 28500).

Each record is a row with ``head`` (the raw version line and header lines) and ``block`` (the content).
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylab.llm.task_files import (
    create_file,
    open_file,
    publish_files,
    repartition_by_file,
)
from rallylab.llm.texts import MAX_BATCH_BYTES

RECORD_SCHEMA = "head string, block binary"
READ_RECORD_SCHEMA = f"{RECORD_SCHEMA}, uri string, error string"
BYTES_PER_FILE = 1 << 30
GZIP_LEVEL = 1

_READ_ARROW_SCHEMA = pa.schema(
    {
        "head": pa.string(),
        "block": pa.binary(),
        "uri": pa.string(),
        "error": pa.string(),
    }
)
_VERSION_PATTERN = re.compile(rb"WARC/\d+\.\d+\r?\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r?\n", re.IGNORECASE
)
_GZIP_MAGIC = b"\x1f\x8b\x08"
_CORRUPT_GZIP_ERROR = "damaged compression"
_MAX_LINE_BYTES = 1 << 20
_READ_CHUNK_BYTES = 1 << 14
_HOLDBACK_BYTES = 64

_ParsedRecord = tuple[str | None, bytes | None, str | None]


def header(name: str, head: Column | str = "head") -> Column:
    """Extract the first value of a header, matching its name case-insensitively. Null if the header is missing."""
    return F.get(
        F.regexp_extract_all(head, F.lit(rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)")), 0
    )


def _read_block(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so an incorrect Content-Length cannot cause a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, MAX_BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


class _GzipMemberReader(io.RawIOBase):
    """Stream that decompresses a file's gzip members from offset ``start``, stopping at the first corrupt member.

    The tail of each member is held back until its checksum is verified, so corruption is detected before its record is
    complete. ``damaged_at`` is the file offset of the corrupt member, if any. ``began`` holds the start offsets of the
    current member in the file and in the decompressed stream.
    """

    def __init__(self, file: io.RawIOBase, start: int):
        self.damaged_at: int | None = None
        self.began, self._place = (start, 0), 0
        self._pieces = filter(None, self._inflate(file, start))
        self._piece = memoryview(b"")

    def _inflate(self, file: io.RawIOBase, start: int) -> Iterator[bytes]:
        file.seek(start)
        data = b""
        while self.damaged_at is None and (
            data := data or file.read(_READ_CHUNK_BYTES)
        ):
            if not (data := data.lstrip(b"\0")):
                continue
            start = file.tell() - len(data)
            decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
            pending = b""
            self.began = start, self._place
            with suppress(zlib.error):
                while not decompressor.eof and (
                    data := data or file.read(_READ_CHUNK_BYTES)
                ):
                    pending += decompressor.decompress(data)
                    data = decompressor.unused_data
                    if not decompressor.eof:
                        yield pending[:-_HOLDBACK_BYTES]
                        pending = pending[-_HOLDBACK_BYTES:]
            self.damaged_at = None if decompressor.eof else start
            yield pending

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._place

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._piece or memoryview(next(self._pieces, b""))
        size = min(len(chunk), len(buffer))
        buffer[:size], self._piece = chunk[:size], chunk[size:]
        self._place += size
        return size


def _find_gzip_member(file: io.RawIOBase, start: int) -> int | None:
    """Return the offset of the first gzip magic bytes at or after ``start``, or None if there are none."""
    while True:
        file.seek(start)
        data = file.read(_READ_CHUNK_BYTES)
        if (match_offset := data.find(_GZIP_MAGIC)) >= 0:
            return start + match_offset
        if len(data) < len(_GZIP_MAGIC):
            return None
        start += len(data) - len(_GZIP_MAGIC) + 1


def _parse_plain_records(stream: io.BufferedReader) -> Iterator[_ParsedRecord]:
    while line := stream.readline(_MAX_LINE_BYTES):
        if not _VERSION_PATTERN.fullmatch(line):
            if line.strip():
                yield None, None, "bytes outside a record"
            continue
        header_lines = [line]
        while (line := stream.readline(_MAX_LINE_BYTES)).strip(b"\r\n"):
            header_lines.append(line)
        head = b"".join(header_lines)
        length_match = _CONTENT_LENGTH_PATTERN.search(head)
        block = _read_block(stream, int(length_match[1])) if length_match else None
        error = (
            "no content length"
            if not length_match
            else "cut off" if len(block) < int(length_match[1]) else None
        )
        yield head.decode(errors="replace"), block, error


def _iter_member_readers(file: io.RawIOBase) -> Iterator[_GzipMemberReader]:
    """Yield gzip readers, starting a new one after each corrupt member. Exhaust each before requesting the next."""
    start = 0
    while start is not None:
        yield (reader := _GzipMemberReader(file, start))
        start = (
            None
            if reader.damaged_at is None
            else _find_gzip_member(file, reader.damaged_at + 1)
        )


def _parse_gzipped_records(file: io.RawIOBase) -> Iterator[_ParsedRecord]:
    for reader in _iter_member_readers(file):
        error = None
        for head, block, error in _parse_plain_records(
            io.BufferedReader(reader, _READ_CHUNK_BYTES)
        ):
            error = error if reader.damaged_at is None else _CORRUPT_GZIP_ERROR
            yield head, block, error
        if reader.damaged_at is not None and error != _CORRUPT_GZIP_ERROR:
            yield None, None, _CORRUPT_GZIP_ERROR


def is_gzipped(file: io.RawIOBase, name: str) -> bool:
    """Detect gzip from the magic bytes, falling back to the extension of ``name`` if they are corrupt.

    The file must be at offset 0 and is rewound afterwards.
    """
    magic = file.read(len(_GZIP_MAGIC))
    file.seek(0)
    return magic == _GZIP_MAGIC or (name.endswith(".gz") and magic != b"WAR")


def parse_records(file: io.RawIOBase, name: str = "") -> Iterator[_ParsedRecord]:
    """Yield ``(head, block, error)`` for every record in a plain or gzipped file.

    After corrupt data, parsing resumes at the next record or gzip member. Corrupt records include whatever could be
    recovered, and each run of unreadable bytes is reported once.
    """
    records = (
        _parse_gzipped_records(file)
        if is_gzipped(file, name)
        else _parse_plain_records(io.BufferedReader(file, _READ_CHUNK_BYTES))
    )
    after_error = False
    for head, block, error in records:
        if head or not after_error:
            yield head, block, error
        after_error = error is not None


def _iter_record_boundaries(content: io.RawIOBase) -> Iterator[int]:
    stream = io.BufferedReader(content, _READ_CHUNK_BYTES)
    for *_, error in _parse_plain_records(stream):
        while stream.peek().startswith((b"\r\n", b"\n")):
            stream.readline()
        if error is None and stream.peek().startswith(b"WARC/"):
            yield stream.tell()


def find_split_offsets(file: io.RawIOBase, gzipped: bool) -> Iterator[int]:
    """Yield file offsets where a record follows a valid record and, if gzipped, also starts a new gzip member."""
    if not gzipped:
        yield from _iter_record_boundaries(file)
        return
    for reader in _iter_member_readers(file):
        for boundary in _iter_record_boundaries(reader):
            file_offset, decompressed_offset = reader.began
            if boundary == decompressed_offset:
                yield file_offset


def iter_record_batches(file: io.RawIOBase, uri: str) -> Iterator[pa.RecordBatch]:
    """Yield a file's records as size-bounded Arrow batches matching ``READ_RECORD_SCHEMA``."""
    rows, batch_bytes = [], 0
    for head, block, error in parse_records(file, uri):
        rows.append((head, block, uri, error))
        batch_bytes += len(head or "") + len(block or b"")
        if batch_bytes >= MAX_BATCH_BYTES:
            yield pa.record_batch(list(zip(*rows)), schema=_READ_ARROW_SCHEMA)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_READ_ARROW_SCHEMA)


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the ``uri`` and ``bytes`` of every plain or gzipped ``.warc``, ``.wat`` and ``.wet`` file under ``path``."""
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.{warc,wat,wet}{,.gz}"}
    return (
        spark.read.load(path, "binaryFile", **options)
        .select("_metadata.file_path", "length")
        .toDF("uri", "bytes")
    )


def read_archives(files_df: DataFrame) -> DataFrame:
    """Stream the file at each ``uri`` into rows of ``head``, ``block``, ``uri`` and ``error`` (null unless corrupt).

    Each file is read by a single task. For arbitrarily large files, see :mod:`rallylab.llm.archive_parts`.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in batches):
            with open_file(uri) as file:
                yield from iter_record_batches(file, uri)

    return repartition_by_file(files_df.select("uri")).mapInArrow(
        read_partition, READ_RECORD_SCHEMA
    )


def get_record_errors(records: DataFrame) -> DataFrame:
    """Return ``uri``, ``record_id`` (if known) and ``error`` for each corrupt row from :func:`read_archives`."""
    return records.where(F.isnotnull("error")).select(
        "uri", header("WARC-Record-ID").alias("record_id"), "error"
    )


def write_archives(
    records: DataFrame,
    path: str,
    bytes_per_file: int = BYTES_PER_FILE,
    gzip_level: int = GZIP_LEVEL,
) -> DataFrame:
    """Overwrite the archives at ``path`` and return ``uri``, ``records`` and ``bytes`` for each new file.

    Each record is written as a separate gzip member, as the standard recommends. Rows with a null head are not records
    and are dropped; a null block is written as empty.
    """

    def write_partition(
        output_dir: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        record_iter = chain.from_iterable(
            batch["record"].to_numpy(zero_copy_only=False) for batch in batches
        )
        for file_index, first_record in enumerate(record_iter):
            name, stream = create_file(output_dir, file_index, ".warc.gz")
            record_count = bytes_written = 0
            with stream:
                for record in chain([first_record], record_iter):
                    record_count += 1
                    bytes_written += stream.write(
                        gzip.compress(record, gzip_level, mtime=0)
                    )
                    if bytes_written >= bytes_per_file:
                        break
            yield pa.record_batch(
                {"file": [name], "records": [record_count], "bytes": [bytes_written]}
            )

    record_parts = (
        F.col("head").cast("binary"),
        F.lit(b"\r\n"),
        F.coalesce("block", F.lit(b"")),
        F.lit(b"\r\n\r\n"),
    )
    serialized_df = records.where(F.col("head").isNotNull()).select(
        F.concat(*record_parts).alias("record")
    )

    def write_files(output_dir: str) -> DataFrame:
        return serialized_df.mapInArrow(
            lambda batches: write_partition(output_dir, batches),
            "file string, records bigint, bytes bigint",
        )

    return publish_files(records.sparkSession, path, write_files)
