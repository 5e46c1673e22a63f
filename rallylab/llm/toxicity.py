"""Toxicity scoring with a bidirectional GRU and attention over word and character features.

Each word is represented by its word embedding concatenated with the sum of its character n-gram embeddings, so the
model generalises to unseen spellings. A text is split into overlapping windows that cover all of it, and its score is
the maximum window score, so a single abusive line is not diluted by a long document.

Labels are per document, not per window, so training alternates between selecting each document's highest-scoring
window and fitting the network to those windows. Embeddings are initialised from log-count ratios (Wang and Manning,
2012), which drive the first selection.
"""

import json
import math
import string
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylab.llm.recurrent import (
    Adam,
    Parameters,
    ForwardPass,
    init_parameters,
    sigmoid,
)
from rallylab.llm.samples import LabelledSample, SampleLimits, draw_sample
from rallylab.llm.saved import load_model, save_model
from rallylab.llm.texts import (
    build_byte_table,
    map_texts,
    lengths_to_offsets,
    broadcast_with_worker_cache,
    concat_ranges,
    split_batches_by_bytes,
    split_words,
    sanitize_text,
    to_bytes,
)
from rallylab.operators.relational import repartition_if_small

THRESHOLD = 0.5

_WORD_BYTE_TABLE = build_byte_table(
    bytes(set(range(128)) - set((string.ascii_letters + string.digits).encode())),
    lower_case=True,
)
_WINDOWS_PER_BATCH = 1024
_WORDS_PER_BATCH = 8192


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters. N-gram sizes are in UTF-8 bytes, up to a maximum of eight."""

    window: int = 32
    stride: int = 24
    gram_sizes: tuple[int, ...] = (3, 5, 7)
    vocabulary: int = 50_000
    embedding: int = 8
    hidden: int = 8
    searches: int = 3
    steps_per_search: int = 120
    batch: int = 64
    rate: float = 0.02
    embedding_rate: float = 0.5
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride <= self.window or not all(
            0 < size <= 8 for size in self.gram_sizes
        ):
            raise ValueError(
                "stride must be from 1 to window, and gram sizes from 1 to 8."
            )


class TextWindows:
    """Sliding windows of word ids, which index ``words``. Texts shorter than one window are padded with -1."""

    def __init__(self, texts: pa.Array, settings: NetworkSettings):
        tokens = split_words(texts, _WORD_BYTE_TABLE)
        self.numbers, distinct_words = tokens.numbered()
        self.words = pc.utf8_lower(distinct_words)
        self.word_counts = np.diff(tokens.first)
        max_shifts = np.maximum(self.word_counts - settings.window, 0)
        self.counts = np.where(
            self.word_counts > 0,
            1 + (max_shifts + settings.stride - 1) // settings.stride,
            0,
        )
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        shifts = (
            concat_ranges(np.zeros_like(self.counts), self.counts) * settings.stride
        )
        self._starts = tokens.first[self.owners] + np.minimum(
            shifts, max_shifts[self.owners]
        )
        self._ends = tokens.first[self.owners + 1]
        self._places = np.arange(settings.window)[:, None]

    def read(self, window_indices: np.ndarray | slice) -> np.ndarray:
        """Return the word ids of the given windows, with shape (words, windows)."""
        positions = self._starts[window_indices] + self._places
        return np.where(
            positions < self._ends[window_indices],
            self.numbers.take(positions, mode="clip"),
            -1,
        )

    def each(self) -> Iterator[np.ndarray]:
        for start in range(0, len(self.owners), _WINDOWS_PER_BATCH):
            yield self.read(slice(start, start + _WINDOWS_PER_BATCH))

    def highest(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the highest-valued window for each text that has words."""
        return np.lexsort((values, self.owners))[
            np.cumsum(self.counts[self.counts > 0]) - 1
        ]


def _iter_feature_keys(
    words: pa.Array, gram_sizes: tuple[int, ...]
) -> Iterator[np.ndarray]:
    """Yield the word hashes, then, for each n-gram size, the n-gram key at every byte offset of the words.

    A word's n-grams include its leading and trailing space. The key is 0 where an n-gram would overrun the word.
    """
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    yield np.fromiter(map(xxhash.xxh64_intdigest, word_bytes), np.uint64, len(words))
    data, offsets = to_bytes(words)
    packed_bytes = np.ndarray(
        len(data), "<u8", b" " + data.tobytes() + bytes(8), strides=(1,)
    )
    remaining_bytes = np.repeat(offsets[1:] + 1, np.diff(offsets)) - np.arange(
        len(data)
    )
    for size in gram_sizes:
        yield (packed_bytes & np.uint64((1 << 8 * size) - 1)) * (
            remaining_bytes >= size
        )


class ToxicityModel:
    """A trained toxicity classifier. Its size is bounded by ``settings`` alone.

    ``keys`` holds the word vocabulary, followed by the n-gram vocabulary for each size. ``embeddings`` has one row per
    key, starting at row 1. Row 0 is reserved for out-of-vocabulary features and is always zero.
    """

    def __init__(
        self,
        settings: NetworkSettings,
        keys: list[np.ndarray],
        embeddings: np.ndarray,
        network: Parameters,
    ):
        self.settings = settings
        self.keys = keys
        self.embeddings = embeddings
        self.network = network
        self._indexes = [pd.Index(vocab) for vocab in keys]
        self._first_rows = 1 + lengths_to_offsets([len(vocab) for vocab in keys])

    def state(self) -> tuple:
        """Return the model state as plain values and arrays."""
        return asdict(self.settings), self.keys, self.embeddings, self.network

    @classmethod
    def from_state(cls, state: tuple) -> "ToxicityModel":
        return cls(NetworkSettings(**state[0]), *state[1:])

    def save(self, spark: SparkSession, path: str) -> None:
        feature_arrays = {f"keys_{i}": vocab for i, vocab in enumerate(self.keys)} | {
            "embeddings": self.embeddings
        }
        settings = np.array(json.dumps(asdict(self.settings)))
        save_model(
            spark,
            path,
            "toxicity",
            {"settings": settings, **feature_arrays, **self.network},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        arrays = load_model(spark, path, "toxicity")
        saved_settings = json.loads(arrays.pop("settings").item())
        settings = NetworkSettings(
            **saved_settings | {"gram_sizes": tuple(saved_settings["gram_sizes"])}
        )
        keys = [arrays.pop(f"keys_{i}") for i in range(1 + len(settings.gram_sizes))]
        return cls(settings, keys, arrays.pop("embeddings"), arrays)

    def spell(self, words: pa.Array) -> "_Spelling":
        rows = []
        for index, first_row, keys in zip(
            self._indexes,
            self._first_rows,
            _iter_feature_keys(words, self.settings.gram_sizes),
        ):
            positions = index.get_indexer(keys)
            rows.append(
                np.where(positions < 0, 0, positions + first_row).astype(np.int32)
            )
        return _Spelling(
            self.embeddings, rows[0], np.stack(rows[1:]), to_bytes(words)[1]
        )

    def window_logits(self, windows: TextWindows, lookup: "_Spelling") -> np.ndarray:
        vectors = lookup.all_vectors()
        return np.concatenate(
            [
                ForwardPass(self.network, vectors.take(word_ids, axis=0)).logits
                for word_ids in windows.each()
            ]
        )

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the toxicity score and window count of each text."""
        windows = TextWindows(texts, self.settings)
        scores = np.zeros(len(texts))
        if len(windows.owners):
            logits = self.window_logits(windows, self.spell(windows.words))
            scores[windows.counts > 0] = sigmoid(
                logits[windows.highest(logits)].astype(float)
            )
        return scores, windows.counts


@dataclass(frozen=True)
class _Spelling:
    """Lookup from word ids to their word and n-gram rows in ``embeddings``."""

    embeddings: np.ndarray
    word_rows: np.ndarray
    gram_rows: np.ndarray
    offsets: np.ndarray

    def _grams(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.offsets[word_ids + 1] - self.offsets[word_ids]
        return (
            self.gram_rows.take(concat_ranges(self.offsets[word_ids], lengths), axis=1),
            lengths,
        )

    def vectors(self, word_ids: np.ndarray) -> np.ndarray:
        """Return one vector per word, followed by a zero vector for padding."""
        rows, lengths = self._grams(word_ids)
        byte_vectors = self.embeddings.take(rows, axis=0).sum(axis=0)
        char_vectors = (
            np.add.reduceat(byte_vectors, lengths_to_offsets(lengths)[:-1])
            / np.sqrt(lengths, dtype=np.float32)[:, None]
        )
        return np.pad(
            np.hstack([self.embeddings[self.word_rows[word_ids]], char_vectors]),
            ((0, 1), (0, 0)),
        )

    def all_vectors(self) -> np.ndarray:
        num_words = len(self.word_rows)
        chunks = [
            self.vectors(word_ids)
            for word_ids in np.array_split(
                np.arange(num_words), math.ceil(num_words / _WORDS_PER_BATCH)
            )
        ]
        return np.vstack([chunk[:-1] for chunk in chunks[:-1]] + chunks[-1:])

    def move(self, word_ids: np.ndarray, updates: np.ndarray) -> None:
        """Propagate updates for the vectors of ``word_ids`` to their word and n-gram embeddings, in place."""
        rows, lengths = self._grams(word_ids)
        word_updates, char_updates = np.hsplit(updates, 2)
        byte_updates = np.repeat(
            char_updates / np.sqrt(lengths, dtype=np.float32)[:, None], lengths, axis=0
        )
        for target_rows, deltas in (
            (self.word_rows[word_ids], word_updates),
            *((gram_rows, byte_updates) for gram_rows in rows),
        ):
            _scatter_add_rows(self.embeddings, target_rows, deltas)
        self.embeddings[0] = 0


def _scatter_add_rows(matrix: np.ndarray, rows: np.ndarray, deltas: np.ndarray) -> None:
    width = matrix.shape[1]
    np.add.at(
        matrix.reshape(-1),
        (rows.reshape(-1, 1) * width + np.arange(width)).ravel(),
        deltas.ravel(),
    )


def _init_model(
    windows: TextWindows,
    labels: np.ndarray,
    settings: NetworkSettings,
    rng: np.random.Generator,
):
    """Initialise a model with the most frequent features as its vocabulary.

    The first embedding dimension is a lower confidence bound on the log-count ratio for label 1, clipped at zero.
    """
    num_words = len(windows.words)
    text_word_pairs = np.sort(
        np.repeat(np.arange(len(labels)) * num_words, windows.word_counts)
        + windows.numbers
    )
    text_ids, word_ids = np.divmod(
        text_word_pairs[np.diff(text_word_pairs, prepend=-1) > 0], num_words
    )
    doc_freqs = [
        np.bincount(word_ids[labels[text_ids] == label], minlength=num_words)
        for label in (0, 1)
    ]
    toxic_prior = (doc_freqs[1].sum() + 1) / (len(word_ids) + 2)
    lengths = np.diff(to_bytes(windows.words)[1])

    vocabs, initial_weights = [], [np.zeros(1)]
    for feature_type, keys in enumerate(
        _iter_feature_keys(windows.words, settings.gram_sizes)
    ):
        codes, keys = pd.factorize(keys)
        clean_counts, toxic_counts = (
            np.bincount(codes, np.repeat(doc_freq, lengths if feature_type else 1))
            for doc_freq in doc_freqs
        )
        top_codes = np.argsort(-(clean_counts + toxic_counts), kind="stable")[
            : settings.vocabulary
        ]
        top_codes = top_codes[
            (keys[top_codes] != 0) & ((clean_counts + toxic_counts)[top_codes] > 1)
        ]
        clean_counts = clean_counts[top_codes] + 2 * (1 - toxic_prior)
        toxic_counts = toxic_counts[top_codes] + 2 * toxic_prior
        log_ratio = np.log(
            toxic_counts / toxic_prior * (1 - toxic_prior) / clean_counts
        )
        vocabs.append(keys[top_codes])
        initial_weights.append(
            np.maximum(log_ratio - 2 * np.sqrt(1 / toxic_counts + 1 / clean_counts), 0)
        )

    embeddings = np.zeros(
        (sum(map(len, initial_weights)), settings.embedding), np.float32
    )
    embeddings[:, 0] = np.concatenate(initial_weights)
    network = init_parameters(2 * settings.embedding, settings.hidden, rng)
    return ToxicityModel(settings, vocabs, embeddings, network)


def _build_constant_model(
    settings: NetworkSettings, probability: float
) -> ToxicityModel:
    network = init_parameters(
        2 * settings.embedding, settings.hidden, np.random.default_rng(settings.seed)
    )
    network["output_bias"] += math.log(probability / (1 - probability))
    empty_vocabs = [np.zeros(0, np.uint64)] * (1 + len(settings.gram_sizes))
    return ToxicityModel(
        settings, empty_vocabs, np.zeros((1, settings.embedding), np.float32), network
    )


def fit_sample(
    sample: LabelledSample, settings: NetworkSettings = NetworkSettings()
) -> ToxicityModel:
    """Train the network with Adam and the embeddings with plain SGD, which keeps updates to rare features small."""
    windows = TextWindows(sample.texts, settings)
    if not sample.has_both_labels() or not len(windows.owners):
        return _build_constant_model(
            settings, (sample.totals[1] + 0.5) / (sum(sample.totals) + 2)
        )
    rng = np.random.default_rng(settings.seed)
    model = _init_model(windows, sample.labels, settings, rng)
    lookup = model.spell(windows.words)
    optimizer = Adam(model.network)
    labels = sample.labels[windows.owners].astype(np.float32)

    word_scores = lookup.all_vectors().sum(axis=1)
    top_windows = windows.highest(
        np.concatenate(
            [word_scores[unique_ids].max(axis=0) for unique_ids in windows.each()]
        )
    )
    for iteration in range(settings.searches):
        if iteration:
            top_windows = windows.highest(model.window_logits(windows, lookup))
        lr_scale = 1 - iteration / settings.searches
        for batch in rng.choice(
            top_windows, (settings.steps_per_search, settings.batch)
        ):
            word_ids = windows.read(batch)
            batch_vocab = np.unique(word_ids[word_ids >= 0])
            positions = np.where(
                word_ids >= 0, np.searchsorted(batch_vocab, word_ids), len(batch_vocab)
            )
            vectors = lookup.vectors(batch_vocab)
            forward = ForwardPass(model.network, vectors[positions], learning=True)
            param_grads, input_grads = forward.gradients(
                (sigmoid(forward.logits) - labels[batch]) / len(batch)
            )
            optimizer.step(param_grads, lr_scale * settings.rate)
            _scatter_add_rows(
                vector_grads := np.zeros_like(vectors), positions, input_grads
            )
            lookup.move(
                batch_vocab, -lr_scale * settings.embedding_rate * vector_grads[:-1]
            )
    return model


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    bound: SampleLimits = SampleLimits(),
    settings: NetworkSettings = NetworkSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train on a sample of labelled documents (1 = toxic), limited by ``bound``. Only the text is used as input.

    If either class is missing, every text with words is scored with the smoothed fraction of toxic labels, which is
    0.25 when there are no labels at all.
    """
    return fit_sample(
        draw_sample(docs, labels, label_col, bound, id_col, text_col), settings
    )


def classify(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``windows`` and ``predicted`` (1 if score >= ``threshold``) per row.

    Every window is scored, regardless of text length, and scoring needs no shuffle. Null texts and texts with no
    words score 0. Null ids and duplicate rows are preserved, other columns are ignored, and empty input gives an
    empty result.
    """
    get_model = broadcast_with_worker_cache(
        docs.sparkSession, model.state(), ToxicityModel.from_state
    )
    input_df = repartition_if_small(
        docs.select(F.col(id_col).alias("doc_id"), sanitize_text(text_col))
    )
    scored_df = map_texts(
        input_df, lambda texts: get_model().score(texts), "score double, windows bigint"
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_score(
    spark: SparkSession, model: ToxicityModel, text: Column | str = "text"
) -> Column:
    """Return the :func:`classify` ``score`` as a column. Only the text and score cross the JVM/Python boundary."""
    get_model = broadcast_with_worker_cache(
        spark, model.state(), ToxicityModel.from_state
    )

    def score(texts: pa.Array) -> pa.Array:
        scores = [
            get_model().score(batch["text"])[0]
            for batch in split_batches_by_bytes([pa.record_batch({"text": texts})])
        ]
        pa.default_memory_pool().release_unused()
        return pa.array(np.concatenate([[], *scores]))

    return F.arrow_udf(score, "double")(sanitize_text(text))
