"""A corpus as one sequence of token ids, stored in files of :mod:`~rallylab.llm.token_blocks`.

Texts are sorted by id in one range shuffle. Each task then tokenizes its range and streams it into files. Where a
file starts in the whole sequence follows from the token count of every task, so documents need no global window.
"""

import json
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from rallylab.llm.pieces import (
    TOKEN_ID_DTYPE,
    PieceEncoder,
    unpack_token_ids,
    packed_ids,
    read_tokenizer_definition,
)
from rallylab.llm.task_files import (
    create_file,
    open_file,
    publish_files,
    repartition_by_file,
)
from rallylab.llm.texts import (
    lengths_to_offsets,
    broadcast_with_worker_cache,
    iter_bounded_slices,
    split_batches_by_bytes,
    sanitize_text,
    to_bytes,
)
from rallylab.llm.token_blocks import PERCENTILE, TokenReader, TokenWriter
from rallylab.workspace import materialize

TOKENS_PER_FILE = 1 << 26
PIECE_CACHE_SIZE = 1_000_000

_TEXT_BYTES_PER_WRITE = 4 << 20
_MAX_TOKENS_PER_FILE = 1 << 30
_TOKENS_PER_READ = 1 << 20
_PIECES_PER_CALL = 128
_MANIFEST_SCHEMA = "file string, task bigint, start bigint, tokens bigint, documents bigint, bytes bigint"


class TokenizerEncoder:
    """Encodes arrays of texts with the tokenizers library.

    For lossless byte-level BPE tokenizers, each distinct piece is encoded once and cached.
    Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer_json: str, cache_size: int = PIECE_CACHE_SIZE):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        self.encode = self._encode_each
        if self._is_lossless(config) and PieceEncoder.respects(config["added_tokens"]):
            byte_lengths = {
                token_id: len(token)
                for token, token_id in config["model"]["vocab"].items()
            }
            byte_lengths |= {
                token["id"]: len(token["content"].encode())
                for token in config["added_tokens"]
            }
            self._token_bytes = np.bincount(
                list(byte_lengths), list(byte_lengths.values())
            ).astype(np.int64)
            self._pieces = PieceEncoder(
                config["added_tokens"], self._encode_pieces, cache_size
            )
            self.encode = self._pieces.encode

    @staticmethod
    def _is_lossless(config: dict) -> bool:
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        return (
            not config["normalizer"]
            and pre_tokenizer.items()
            >= {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            }.items()
            and model["type"] == "BPE"
            and not any(
                model[option]
                for option in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                )
            )
            and model["vocab"].keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.array(self._ids(text), TOKEN_ID_DTYPE).tobytes()
                for text in texts.to_pylist()
            ],
            pa.large_binary(),
        )

    def _encode_pieces(self, pieces: list[str]) -> pa.Array:
        """Encode pieces, concatenating them where safe to reduce tokenizer calls. Token byte lengths recover the boundaries."""
        piece_array = pa.array(pieces, pa.large_string())
        is_joinable = self._pieces.starts_anywhere(piece_array)
        joinable_pieces = list(compress(pieces, is_joinable))
        chunks = (
            "".join(joinable_pieces[start : start + _PIECES_PER_CALL])
            for start in range(0, len(joinable_pieces), _PIECES_PER_CALL)
        )
        token_ids = np.fromiter(
            chain.from_iterable(map(self._ids, chunks)), TOKEN_ID_DTYPE
        )
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]),
            to_bytes(piece_array.filter(is_joinable))[1],
        )
        encoded = pa.concat_arrays(
            [
                self._encode_each(piece_array.filter(~is_joinable)),
                packed_ids(token_ids, offsets),
            ]
        )
        return encoded.take(
            np.argsort(np.argsort(is_joinable, kind="stable"), kind="stable")
        )


def _range_partition_by_id(df: DataFrame) -> DataFrame:
    """Range-partition and sort by id. Ties are broken by text hash, then input partition, to spread skewed ids."""
    sort_keys = F.asc_nulls_last("doc_id"), "hash", "origin"
    keyed_df = df.withColumns(
        {"hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    return (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(*df.columns)
    )


def write_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    path: str,
    eos_token_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    percentile: float = PERCENTILE,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Overwrite the token files at ``path`` with the documents sorted by integer id, each followed by ``eos_token_id``.

    Returns the manifest, with each file's ``uri``, global ``start`` offset, ``tokens``, ``documents`` and ``bytes``.
    Files roll over shortly after ``tokens_per_file`` tokens, but a document is never split across files. Null and
    empty texts produce only ``eos_token_id``. Duplicate rows are all written, equal ids are ordered by text hash, and
    null ids sort last. Other columns are ignored, and empty input produces no files.
    """
    if not (0 <= percentile <= 100 and 0 < tokens_per_file <= _MAX_TOKENS_PER_FILE):
        raise ValueError(
            f"percentile must be from 0 to 100, and tokens_per_file from 1 to {_MAX_TOKENS_PER_FILE}."
        )
    spark = docs.sparkSession
    get_encoder = broadcast_with_worker_cache(
        spark, read_tokenizer_definition(tokenizer_file), TokenizerEncoder
    )

    def write_partition(
        folder_uri: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        pending = split_batches_by_bytes(batches, size=_TEXT_BYTES_PER_WRITE)
        start = 0
        for file_index, first_batch in enumerate(pending):
            file_name, stream = create_file(folder_uri, file_index, ".tokens")
            with stream:
                writer = TokenWriter(stream, percentile)
                for batch in chain([first_batch], pending):
                    data, offsets = to_bytes(get_encoder().encode(batch["text"]))
                    offsets //= TOKEN_ID_DTYPE.itemsize
                    ids_with_eos = np.insert(
                        data.view(TOKEN_ID_DTYPE), offsets[1:], eos_token_id
                    )
                    writer.add(
                        batch["doc_id"], ids_with_eos, offsets + np.arange(len(offsets))
                    )
                    if writer.tokens >= tokens_per_file:
                        break
                writer.finish()
                file_stats = {
                    "tokens": writer.tokens,
                    "documents": writer.documents,
                    "bytes": stream.tell(),
                }
            yield pa.RecordBatch.from_pylist(
                [{"file": file_name, "task": partition_id, "start": start} | file_stats]
            )
            start += writer.tokens

    def write_files(folder_uri: str) -> DataFrame:
        sorted_df = _range_partition_by_id(
            docs.select(
                F.col(id_col).cast("long").alias("doc_id"), sanitize_text(text_col)
            )
        )
        return _with_global_offsets(
            materialize(
                sorted_df.mapInArrow(
                    lambda batches: write_partition(folder_uri, batches),
                    _MANIFEST_SCHEMA,
                )
            )
        )

    return publish_files(spark, path, write_files)


def _with_global_offsets(manifest: DataFrame) -> DataFrame:
    """Offset ``start`` by the token count of all preceding tasks. Collects one count per task to the driver."""
    task_totals = (
        manifest.groupBy("task")
        .agg(F.sum("tokens").alias("tokens"))
        .toArrow()
        .sort_by("task")
    )
    task_offsets = pa.table(
        {
            "task": task_totals["task"],
            "shift": lengths_to_offsets(task_totals["tokens"].to_numpy())[:-1],
        }
    )
    joined_df = manifest.join(
        manifest.sparkSession.createDataFrame(task_offsets), "task"
    )
    return joined_df.withColumn("start", F.col("start") + F.col("shift")).drop(
        "task", "shift"
    )


def read_tokens(manifest: DataFrame, packed: bool = False) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for every document in the manifest's files.

    Use ``task_files.read_manifest`` to load the manifest of existing files, and filter it to read a subset.
    ``token_ids`` is an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(entry["uri"]) as file:
                reader = TokenReader(file)
                for doc_slice in iter_bounded_slices(reader.offsets, _TOKENS_PER_READ):
                    offsets = reader.offsets[doc_slice.start : doc_slice.stop + 1]
                    token_ids = packed_ids(
                        reader.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": reader.doc_ids[doc_slice],
                            "start": entry["start"] + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "token_ids": (
                                token_ids.cast(pa.binary())
                                if packed
                                else unpack_token_ids(token_ids)
                            ),
                        }
                    )

    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return repartition_by_file(manifest.select("uri", "start")).mapInArrow(
        read_partition, schema
    )
