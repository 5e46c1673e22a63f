"""Tokenizer file helpers, and splitting of texts into pieces that can be encoded independently and cached."""

import os
import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rallylab.llm.texts import WHITESPACE, from_bytes, to_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_SENTENCE_PUNCTUATION = b".,;:!?"

# Byte class flags. A split occurs where a byte's high-nibble flag matches the previous byte's low-nibble flag.
_SPACE = 1
_WORD_START = 1 << 4
_LETTER = 2
_MARK = 2 << 4


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return os.path.join(folder, name)


def read_tokenizer_definition(path: str) -> str:
    """Return a tokenizer file's JSON with all defaults made explicit, and truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


def unpack_token_ids(packed: pa.Array) -> pa.Array:
    """Convert packed token ids (one binary value of little-endian 32-bit integers per text) to a list array."""
    data, offsets = to_bytes(packed)
    return pa.ListArray.from_arrays(
        offsets // TOKEN_ID_DTYPE.itemsize, data.view("<i4")
    )


def packed_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return from_bytes(
        ids.astype(TOKEN_ID_DTYPE, copy=False),
        offsets * TOKEN_ID_DTYPE.itemsize,
        pa.large_binary(),
    )


class PieceEncoder:
    """Encodes texts piece by piece with ``encode_pieces``, caching up to ``cache_size`` pieces.

    A piece starts at the last whitespace before a word, or at sentence punctuation after a letter. The caller must
    ensure that its tokenizer splits at these boundaries; :meth:`respects` checks that added tokens are compatible.
    """

    def __init__(
        self,
        added_tokens: Sequence[dict],
        encode_pieces: Callable[[list[str]], pa.Array],
        cache_size: int,
    ):
        self._encode_pieces = encode_pieces
        self._capacity = cache_size
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())
        byte_classes = np.full(256, _WORD_START, np.uint8)
        byte_classes[list(string.ascii_letters.encode())] |= _LETTER
        byte_classes[list(_SENTENCE_PUNCTUATION)] |= _MARK
        byte_classes[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token["content"].encode()[0] for token in added_tokens),
            ]
        ] = 0
        byte_classes[list(WHITESPACE)] = _SPACE
        self._kinds = byte_classes

    @staticmethod
    def respects(added_tokens: Sequence[dict]) -> bool:
        """Return whether no added token can span a piece boundary or depends on its surrounding context."""
        return not any(
            any(
                token[option]
                for option in ("single_word", "lstrip", "rstrip", "normalized")
            )
            or set(token["content"].encode()) & set(WHITESPACE + _SENTENCE_PUNCTUATION)
            for token in added_tokens
        )

    def starts_anywhere(self, pieces: pa.Array) -> np.ndarray:
        """Return a mask of the pieces that start a new piece regardless of the preceding text."""
        data, offsets = to_bytes(pieces)
        first_class, second_class = (
            self._kinds[data.take(offsets[:-1] + position, mode="clip")]
            for position in (0, 1)
        )
        return (
            (np.diff(offsets) > 1)
            & (first_class == _SPACE)
            & (second_class & _WORD_START > 0)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        data, offsets = to_bytes(texts)
        byte_classes = np.frombuffer(
            data.tobytes().translate(self._kinds.tobytes()), np.uint8
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        transitions = (byte_classes[:-1] & (byte_classes[1:] >> 4)) * ~is_boundary[1:-1]
        is_boundary[:-2] |= transitions == _SPACE
        is_boundary[1:-1] |= transitions == _LETTER
        boundaries = np.flatnonzero(is_boundary)
        pieces = from_bytes(data, boundaries).dictionary_encode()
        ids, id_offsets = to_bytes(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        return from_bytes(
            ids, id_offsets[np.searchsorted(boundaries, offsets)], pa.large_binary()
        )

    def _look_up(self, distinct_pieces: pa.Array) -> pa.Array:
        input_indices = (
            pc.index_in(self._known, distinct_pieces)
            .fill_null(len(distinct_pieces))
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_pieces) + 1, -1)
        cache_indices[input_indices] = np.arange(len(input_indices))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        new_pieces = distinct_pieces.take(cache_misses)
        ids = pa.concat_arrays(
            [
                self._known_ids,
                self._encode_pieces(new_pieces.to_numpy(zero_copy_only=False).tolist()),
            ]
        )

        # Frequent pieces tend to appear first, so evict the newest entries when the cache is full.
        num_retained = (
            len(ids) if len(ids) <= self._capacity else self._capacity * 3 // 4
        )
        self._known, self._known_ids = (
            pa.concat_arrays([self._known, new_pieces])[:num_retained],
            ids[:num_retained],
        )
        return ids.take(cache_indices[:-1])
