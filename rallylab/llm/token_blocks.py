"""The token file format: patched frame-of-reference blocks (Zukowski et al., ICDE 2006).

The token ids of all documents in a file form one sequence, split into blocks of 256. Each block subtracts its
minimum and bit-packs the residuals at the width required by a given percentile of them. A value that does not fit is
an *exception*: its position in the block and its remaining high bits are stored separately. A file has these
sections, all little-endian:

    words        the bit-packed blocks, as 64-bit words
    places       the position of each exception in its block, one byte each
    highs        the high bits of each exception, in 1, 2 or 4 bytes
    blocks       per block, its minimum and its word and exception offsets, followed by the end offsets
    documents    per document, its id, a validity flag for the id, and its token end offset
    footer       the item count of each section, the byte width of ``highs`` entries, and ``MAGIC``
"""

import math

import numpy as np
import pyarrow as pa

from rallylab.llm import bitpack
from rallylab.llm.texts import lengths_to_offsets

MAGIC = b"PFORTOK1"
BLOCK_SIZE = 256
PERCENTILE = 90.0

_WORDS_PER_BIT = BLOCK_SIZE // bitpack.WORD_BITS
_BLOCK_DTYPE = np.dtype([("minimum", "<u4"), ("word", "<u4"), ("exception", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "?"), ("end", "<i8")])
_SECTIONS = ("words", "places", "highs", "blocks", "documents")
_FOOTER_DTYPE = np.dtype(
    [*[(name, "<i8") for name in (*_SECTIONS, "high_bytes")], ("magic", "S8")]
)


def _word_indices(starts: np.ndarray, width: int) -> np.ndarray:
    return (starts[:, None] + np.arange(width * _WORDS_PER_BIT)).ravel()


class TokenWriter:
    """Streams blocks to ``stream``. Only the exception lists and indexes are buffered until :meth:`finish`."""

    def __init__(self, stream: pa.NativeFile, percentile: float = PERCENTILE):
        self.tokens = self.documents = 0
        self._stream = stream
        self._rank = max(math.ceil(BLOCK_SIZE * percentile / 100), 1) - 1
        self._words = self._exceptions = 0
        self._waiting = np.zeros(0, np.uint32)
        self._held = {name: [] for name in _SECTIONS[1:]}

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, with ``offsets`` marking their boundaries in ``token_ids``."""
        columns = doc_ids.fill_null(0), doc_ids.is_valid(), self.tokens + offsets[1:]
        self._held["documents"].append(np.rec.fromarrays(columns, _DOCUMENT_DTYPE))
        self.tokens += len(token_ids)
        self.documents += len(doc_ids)
        token_ids = np.concatenate([self._waiting, token_ids])
        full_blocks, self._waiting = np.split(
            token_ids, [len(token_ids) - len(token_ids) % BLOCK_SIZE]
        )
        self._write_blocks(full_blocks.reshape(-1, BLOCK_SIZE))

    def _write_blocks(self, blocks: np.ndarray) -> None:
        minima = blocks.min(axis=1)
        residuals = blocks - minima[:, None]
        widths = np.frexp(np.partition(residuals, self._rank, axis=1)[:, self._rank])[1]
        high_bits = residuals >> widths[:, None].astype(np.uint32)
        exception_indices = np.flatnonzero(high_bits != 0)
        word_starts = lengths_to_offsets(widths * _WORDS_PER_BIT)
        words = np.empty(word_starts[-1], "<u8")
        for width in np.unique(widths).tolist():
            block_indices = np.flatnonzero(widths == width)
            words[_word_indices(word_starts[block_indices], width)] = bitpack.pack(
                residuals[block_indices] & ((1 << width) - 1), width
            )
        self._stream.write(words)

        exception_starts = np.searchsorted(
            exception_indices, np.arange(len(blocks)) * BLOCK_SIZE
        )
        index_columns = (
            minima,
            self._words + word_starts[:-1],
            self._exceptions + exception_starts,
        )
        self._held["blocks"].append(np.rec.fromarrays(index_columns, _BLOCK_DTYPE))
        self._held["places"].append((exception_indices % BLOCK_SIZE).astype(np.uint8))
        self._held["highs"].append(
            high_bits.ravel()[exception_indices].astype(
                np.min_scalar_type(high_bits.max(initial=0))
            )
        )
        self._words += len(words)
        self._exceptions += len(exception_indices)

    def finish(self) -> None:
        """Pad the last block with its minimum and write the remaining sections."""
        padding = np.repeat(
            np.sort(self._waiting)[:1], -len(self._waiting) % BLOCK_SIZE
        )
        self._write_blocks(
            np.concatenate([self._waiting, padding]).reshape(-1, BLOCK_SIZE)
        )
        self._held["blocks"].append(
            np.array([(0, self._words, self._exceptions)], _BLOCK_DTYPE)
        )
        self._held["documents"].append(np.zeros(0, _DOCUMENT_DTYPE))
        sections = {name: np.concatenate(chunks) for name, chunks in self._held.items()}
        footer = np.array(
            [
                (
                    self._words,
                    *map(len, sections.values()),
                    sections["highs"].itemsize,
                    MAGIC,
                )
            ],
            _FOOTER_DTYPE,
        )
        for section in (*sections.values(), footer):
            self._stream.write(section.tobytes())


class TokenReader:
    """Random-access reader for a token file. A range read fetches only the blocks that overlap the range."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_bytes = file.read_at(
            _FOOTER_DTYPE.itemsize, max(file.size() - _FOOTER_DTYPE.itemsize, 0)
        )
        if len(footer_bytes) < _FOOTER_DTYPE.itemsize or not footer_bytes.endswith(
            MAGIC
        ):
            raise ValueError("This is not a complete token file.")
        footer = dict(
            zip(
                _FOOTER_DTYPE.names,
                np.frombuffer(footer_bytes, _FOOTER_DTYPE)[0].item(),
            )
        )
        dtypes = [
            np.dtype(spec)
            for spec in (
                "<u8",
                "u1",
                f"<u{footer['high_bytes']}",
                _BLOCK_DTYPE,
                _DOCUMENT_DTYPE,
            )
        ]
        section_offsets = lengths_to_offsets(
            [footer[name] * dtype.itemsize for name, dtype in zip(_SECTIONS, dtypes)]
        )
        if section_offsets[-1] + _FOOTER_DTYPE.itemsize != file.size():
            raise ValueError("The token file is not as long as its footer says.")
        self._sections = dict(zip(_SECTIONS, zip(section_offsets, dtypes)))
        documents = self._read("documents", 0, footer["documents"])
        self.doc_ids = pa.array(documents["id"].copy(), mask=~documents["has_id"])
        self.offsets = np.concatenate([[0], documents["end"]])

    def _read(self, section: str, start: int, end: int) -> np.ndarray:
        section_offset, dtype = self._sections[section]
        return np.frombuffer(
            self._file.read_at(
                (end - start) * dtype.itemsize, section_offset + start * dtype.itemsize
            ),
            dtype,
        )

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at file-relative positions ``[start, end)``."""
        if not 0 <= start <= end <= self.offsets[-1]:
            raise IndexError(f"The file has no tokens from {start} to {end}.")
        first_block, offset_in_block = divmod(start, BLOCK_SIZE)
        index = self._read("blocks", first_block, math.ceil(end / BLOCK_SIZE) + 1)
        word_starts = index["word"].astype(np.int64)
        exception_starts = index["exception"].astype(np.int64)
        words = self._read("words", *word_starts[[0, -1]])
        widths = np.diff(word_starts) // _WORDS_PER_BIT
        values = np.empty((len(widths), BLOCK_SIZE), np.uint32)
        for width in np.unique(widths).tolist():
            block_indices = np.flatnonzero(widths == width)
            packed = words[
                _word_indices(word_starts[block_indices] - word_starts[0], width)
            ]
            values[block_indices] = bitpack.unpack(
                packed, width, len(block_indices) * BLOCK_SIZE
            ).reshape(-1, BLOCK_SIZE)

        positions, high_bits = (
            self._read(name, *exception_starts[[0, -1]]) for name in ("places", "highs")
        )
        exception_blocks = np.repeat(np.arange(len(widths)), np.diff(exception_starts))
        values[exception_blocks, positions] |= (
            high_bits << widths[exception_blocks]
        ).astype(np.uint32)
        values += index["minimum"][:-1, None]
        return values.ravel()[offset_in_block : offset_in_block + end - start]
