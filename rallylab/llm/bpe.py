"""Encoding and decoding with a byte-level BPE tokenizer file, giving the same results as the tokenizers library.

Each task deduplicates the pieces of its texts, splits uncached pieces into words and passes these to
:class:`~rallylab.llm.merges.MergeRules`, which proposes tokens greedily, verifies them and applies the BPE merges
to the words that fail verification. Encoding itself requires no shuffle.
"""

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rallylab.llm.merges import MergeRules
from rallylab.llm.pieces import (
    PieceEncoder,
    unpack_token_ids,
    packed_ids,
    read_tokenizer_definition,
)
from rallylab.llm.texts import (
    map_texts,
    lengths_to_offsets,
    broadcast_with_worker_cache,
    sanitize_text,
    to_bytes,
)
from rallylab.operators.relational import repartition_if_small

PIECE_CACHE_SIZE = 400_000

# The two supported pre-tokenization patterns: one keeps a word's leading space, the other drops whitespace.
SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_SPACE_PREFIXED_WORD_STEPS = [_BYTE_LEVEL_CONFIG | {"use_regex": True}]
_BARE_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": BARE_WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL_CONFIG | {"use_regex": False},
]

# Byte-level tokens represent printable bytes as themselves and all other bytes as code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)


def _token_to_bytes(token: str) -> bytes:
    if all(ord(char) in _CODEPOINT_TO_BYTE for char in token):
        return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
    return token.encode()


def _get_word_pattern(config: dict) -> str:
    """Return the pre-tokenization regex, or raise ``ValueError`` if the tokenizer cannot be reproduced exactly."""
    model = config["model"]
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = [
        *normalizer.get("normalizers", [normalizer]),
        *pre_tokenizer.get("pretokenizers", [pre_tokenizer]),
    ]
    steps = list(filter(None, steps))
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if (
        model["type"] != "BPE"
        or any(model[option] for option in unsupported_options)
        or steps not in (_SPACE_PREFIXED_WORD_STEPS, _BARE_WORD_STEPS)
        or (config["decoder"] or _BYTE_LEVEL_CONFIG)["type"] != "ByteLevel"
        or not PieceEncoder.respects(config["added_tokens"])
    ):
        raise ValueError(
            "Only plain byte-level BPE that splits by SPACED_WORDS or BARE_WORDS is supported."
        )
    return (
        BARE_WORD_PATTERN if steps == _BARE_WORD_STEPS else SPACE_PREFIXED_WORD_PATTERN
    )


class Codec:
    """Encodes and decodes arrays of texts using a tokenizer's JSON ``definition``."""

    def __init__(self, definition: str, cache_size: int = PIECE_CACHE_SIZE):
        config = json.loads(definition)
        model = config["model"]
        pattern = _get_word_pattern(config)
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        byte_chars = [
            chr(codepoint)
            for codepoint in sorted(_CODEPOINT_TO_BYTE, key=_CODEPOINT_TO_BYTE.get)
        ]
        alphabet = [
            vocabulary[char + ending] for ending in ("", suffix) for char in byte_chars
        ]
        self._inner_ids, self._last_ids = np.array(alphabet, np.int32).reshape(2, -1)
        rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in model["merges"]
        ]
        self.merges = MergeRules(alphabet, rules)

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_token_pattern = (
            "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            or "(?!)"
        )
        self._split_added = re.compile(f"({added_token_pattern})").split
        self._is_unusual = re.compile(rf"[^\x00-\u02ff]|{added_token_pattern}").search
        self._find_words = regex.compile(pattern).findall
        self._fold = str.lower if pattern == BARE_WORD_PATTERN else str
        self._splitter = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self.encode = PieceEncoder(
            config["added_tokens"], self._encode_pieces, cache_size
        ).encode

        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._added).items()
        }
        decode_token, self._separator = (
            (_token_to_bytes, b"") if config["decoder"] else (str.encode, b" ")
        )
        token_bytes = [
            decode_token(id_to_token[i]) if i in id_to_token else None
            for i in range(max(id_to_token) + 1)
        ]
        self._spellings = pa.array([*token_bytes, None], pa.large_binary())
        self._is_token = self._spellings.is_valid().to_numpy(zero_copy_only=False)

    def _unusual_words(self, piece: str) -> Iterator[bytes | int]:
        """Yield added tokens as ids, and the remaining text as words split by the tokenizers library.

        The library's pre-tokenizer is needed because Unicode versions disagree outside the Latin range.
        """
        for part in self._split_added(piece):
            if part in self._added:
                yield self._added[part]
            else:
                normalized = (
                    self._splitter.normalizer.normalize_str(part)
                    if self._splitter.normalizer
                    else part
                )
                yield from (
                    _token_to_bytes(word)
                    for word, _ in self._splitter.pre_tokenizer.pre_tokenize_str(
                        normalized
                    )
                )

    def symbols(self, words: list[str | bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token id of each byte in ``words``, and the offset of each word."""
        data, offsets = to_bytes(pa.array(words, pa.large_binary()))
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._last_ids[data[offsets[1:] - 1]]
        return symbols, offsets

    def _encode_pieces(self, pieces: list[str]) -> pa.Array:
        words = []
        piece_offsets = [0]
        added_token_ids = {}
        for piece in pieces:
            if self._is_unusual(piece):
                for word in self._unusual_words(piece):
                    if isinstance(word, int):
                        # A one-byte placeholder encodes to exactly one id, which is overwritten below.
                        added_token_ids[len(words)], word = word, b"?"
                    words.append(word)
            else:
                words += self._find_words(self._fold(piece))
            piece_offsets.append(len(words))
        ids, offsets = self.merges.encode(*self.symbols(words))
        ids[offsets[list(added_token_ids)]] = list(added_token_ids.values())
        return packed_ids(ids, offsets[piece_offsets])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, skipping nulls and out-of-vocabulary ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        in_vocabulary = self._is_token[np.clip(ids, -1, len(self._is_token) - 1)]
        if not in_vocabulary.all():
            ids = ids[in_vocabulary]
            offsets = lengths_to_offsets(in_vocabulary)[offsets]
        tokens = pa.LargeListArray.from_arrays(offsets, self._spellings.take(ids))
        return pc.binary_join(
            tokens, pa.scalar(self._separator, pa.large_binary())
        ).cast(pa.binary())


def _broadcast_codec(df: DataFrame, tokenizer_file: str) -> Callable[[], Codec]:
    definition = read_tokenizer_definition(tokenizer_file)
    _get_word_pattern(json.loads(definition))
    return broadcast_with_worker_cache(df.sparkSession, definition, Codec)


def _select_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return repartition_if_small(
        docs.select(F.col(id_col).alias("doc_id"), sanitize_text(text_col))
    )


def encode(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and the array ``token_ids``.

    No special tokens are added, but any that appear literally in a text are encoded as their ids. Texts are never
    truncated, and null or empty texts produce no ids. Null ids and duplicate rows are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    get_codec = _broadcast_codec(docs, tokenizer_file)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [unpack_token_ids(get_codec().encode(texts))]

    return map_texts(
        _select_texts(docs, id_col, text_col), encode_batch, "token_ids array<int>"
    )


def decode(
    encoded: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Decode each array of token ids, including special tokens, returning ``doc_id`` and ``text``.

    If the tokenizer file has no decoder, tokens are joined with spaces. A null array decodes to an empty string,
    null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    get_codec = _broadcast_codec(encoded, tokenizer_file)

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return get_codec().decode(id_lists)

    text = decode_batch(F.col(ids_col).cast("array<bigint>")).cast("string")
    return encoded.select(F.col(id_col).alias("doc_id"), sanitize_text(text))


def round_trip(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``n_tokens``, ``packed_ids`` and ``decoded``.

    This combines :func:`encode` and :func:`decode`. The ids are packed as little-endian unsigned 32-bit integers,
    the format that data loaders expect.
    """
    get_codec = _broadcast_codec(docs, tokenizer_file)

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        packed = get_codec().encode(texts)
        id_lists = unpack_token_ids(packed)
        return [
            id_lists.value_lengths().cast(pa.int64()),
            packed.cast(pa.binary()),
            get_codec().decode(id_lists),
        ]

    result = map_texts(
        _select_texts(docs, id_col, text_col),
        round_trip_batch,
        "n_tokens bigint, packed_ids binary, decoded binary",
    )
    return result.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )
