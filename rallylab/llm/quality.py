"""Score document quality by combining text and site signals with hierarchical empirical Bayes.

A logistic classifier on text statistics gives each document a log likelihood ratio (``evidence``). Its prior is
estimated from the other documents: the corpus rate is updated with the host's other paths, then with the other
documents in the same path. Each level weighs its document count against a prior strength estimated from the variance
between hosts and paths, so sparse sites shrink toward the parent level. The score is the posterior probability.
"""

import math
import string
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylab.llm.samples import LabelledSample, SampleLimits, draw_sample
from rallylab.llm.saved import load_model, save_model
from rallylab.llm.texts import (
    WHITESPACE,
    build_byte_table,
    map_texts,
    split_batches_by_bytes,
    split_words,
    sanitize_text,
    to_bytes,
)
from rallylab.operators.relational import join_lookup, repartition_if_small
from rallylab.workspace import materialize

QUALITY_THRESHOLD = 0.5

_WORD_BYTE_TABLE = build_byte_table(WHITESPACE, lower_case=True)
_MAX_WORD_LENGTH = 20
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 50
_MIN_FEATURE_SCALE = 0.02
_PRIOR_STRENGTH_BOUNDS = (1.0, 1e9)
_MIN_RATE = 1e-4

# Byte classes whose proportions are used as features. Unlisted bytes fall into one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)


def _class_proportions(
    class_ids: np.ndarray, num_classes: int, counts: np.ndarray
) -> np.ndarray:
    """Return the class proportions per text, where text ``i`` has ``counts[i]`` consecutive items in ``class_ids``."""
    bin_indices = np.repeat(np.arange(len(counts)) * num_classes, counts) + class_ids
    class_counts = np.bincount(
        bin_indices, minlength=len(counts) * num_classes
    ).reshape(-1, num_classes)
    return class_counts / np.maximum(counts, 1)[:, None]


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: log word count, then proportions of byte classes, word lengths and repetitions."""
    data, offsets = to_bytes(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    words = split_words(texts, _WORD_BYTE_TABLE)
    word_counts = np.diff(words.first)
    word_ids = words.numbered()[0].astype(np.int64)
    text_ids = np.repeat(np.arange(len(texts)), word_counts)

    # Sorting by text, word and position puts each occurrence of a word right after its previous occurrence.
    order = np.argsort(text_ids * len(word_ids) + word_ids, kind="stable")
    current, previous = order[1:], order[:-1]
    is_repeat = (text_ids[current] == text_ids[previous]) & (
        word_ids[current] == word_ids[previous]
    )
    current, previous = current[is_repeat], previous[is_repeat]
    is_bigram_repeat = (previous > words.first[text_ids[current]]) & (
        word_ids[current - 1] == word_ids[previous - 1]
    )
    repeat_rates = [
        np.bincount(text_ids[positions], minlength=len(texts))
        / np.maximum(word_counts, 1)
        for positions in (
            current,
            current[is_bigram_repeat],
            current[current - previous == 1],
        )
    ]
    length_buckets = np.minimum(np.diff(words.starts) - 1, _MAX_WORD_LENGTH) // 2
    proportions = [
        _class_proportions(byte_classes, len(_BYTE_CLASSES) + 1, np.diff(offsets)),
        _class_proportions(length_buckets, _MAX_WORD_LENGTH // 2 + 1, word_counts),
    ]
    return np.column_stack([np.log1p(word_counts), *proportions, *repeat_rates])


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on :func:`extract_text_features`, with the positive rate of the labelled documents."""

    weights: tuple[float, ...]
    bias: float
    base_rate: float

    def save(self, spark: SparkSession, path: str) -> None:
        save_model(
            spark,
            path,
            "quality",
            {name: np.array(value) for name, value in asdict(self).items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        arrays = load_model(spark, path, "quality")
        return cls(
            tuple(arrays["weights"].tolist()),
            arrays["bias"].item(),
            arrays["base_rate"].item(),
        )

    def evidence(self, texts: pa.Array) -> pa.Array:
        """Return each text's log likelihood ratio of high to low quality, or null if it has no words."""
        features = extract_text_features(texts)
        return pa.array(
            self.bias + (features * self.weights).sum(axis=1), mask=features[:, 0] == 0
        )


def fit_sample(sample: LabelledSample) -> QualityModel:
    """Fit a ridge-penalized logistic regression by Newton's method and subtract the sample log odds from the bias."""
    if not sample.has_both_labels():
        return QualityModel((0.0,), 0.0, sample.base_rate())
    features = np.vstack(
        [
            extract_text_features(batch["text"])
            for batch in split_batches_by_bytes(
                [pa.record_batch({"text": sample.texts})]
            )
        ]
    )
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), _MIN_FEATURE_SCALE)
    inputs = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(inputs @ weights / 2)) / 2
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, inputs.T @ (probs - sample.labels) + _RIDGE_PENALTY * weights
        )
    coefficients = weights[:-1] / scale
    positive_rate = sample.labels.mean()
    bias = (
        weights[-1]
        - coefficients @ mean
        - math.log(positive_rate / (1 - positive_rate))
    )
    return QualityModel(tuple(coefficients.tolist()), float(bias), sample.base_rate())


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    bound: SampleLimits = SampleLimits(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit on a sample limited by ``bound``, where label 1 is high quality. Evidence is 0 if either class is missing."""
    return fit_sample(draw_sample(docs, labels, label_col, bound, id_col, text_col))


def url_host(url: Column | str) -> Column:
    """Return the lowercase host without a leading ``www.``, or null if the URL has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"\Awww\.", ""
    )


def url_section(url: Column | str) -> Column:
    """Return the first directory of the URL path, or an empty string for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), r"\A/([^/]*)/", 1)


def _posterior_probability(prior: Column, evidence: Column) -> Column:
    prior = F.least(F.greatest(prior, F.lit(_MIN_RATE)), F.lit(1 - _MIN_RATE))
    return (1 + F.tanh((F.log(prior / (1 - prior)) + evidence) / 2)) / 2


def _prior_strength(residual_variance: float, group_variance: float) -> float:
    """Return the strength of a level's prior as a pseudo-count of documents."""
    lower, upper = _PRIOR_STRENGTH_BOUNDS
    return (
        min(max(residual_variance / group_variance, lower), upper)
        if group_variance > 1e-12
        else upper
    )


def _estimate_hierarchical_priors(
    host_moments: DataFrame, default_rate: float
) -> tuple[float, float, float]:
    """Estimate the corpus rate and the host and path prior strengths by nested ANOVA (method of moments)."""
    doc_count = F.col("host_docs").cast("double")
    score_sum = F.col("host_good")
    sums = host_moments.agg(
        F.count("*").alias("hosts"),
        *[
            F.sum(name).alias(name)
            for name in (
                "host_docs",
                "host_good",
                "squares",
                "paths",
                "path_squares",
                "spread",
            )
        ],
        F.sum(score_sum * score_sum / doc_count).alias("host_squares"),
        F.sum(F.col("spread") / doc_count).alias("spread_within"),
        F.sum(doc_count * doc_count).alias("host_spread"),
    ).first()
    if not sums.hosts:
        return default_rate, _PRIOR_STRENGTH_BOUNDS[1], _PRIOR_STRENGTH_BOUNDS[1]

    def clamped_ratio(numerator: float, denominator: float) -> float:
        return max(numerator, 0) / denominator if denominator > 1e-6 else 0.0

    count = sums.host_docs
    rate = sums.host_good / sums.host_docs
    residual_variance = (
        clamped_ratio(sums.squares - sums.path_squares, count - sums.paths)
        if count > sums.paths
        else rate * (1 - rate)
    )
    between_paths = (
        sums.path_squares
        - sums.host_squares
        - (sums.paths - sums.hosts) * residual_variance
    )
    path_variance = clamped_ratio(between_paths, count - sums.spread_within)
    between_hosts = (
        sums.host_squares - count * rate**2 - (sums.hosts - 1) * residual_variance
    )
    path_contribution = path_variance * (sums.spread_within - sums.spread / count)
    host_variance = clamped_ratio(
        between_hosts - path_contribution, count - sums.host_spread / count
    )
    smoothed_rate = (sums.host_good + default_rate) / (count + 1)
    return (
        smoothed_rate,
        _prior_strength(residual_variance, host_variance),
        _prior_strength(residual_variance, path_variance),
    )


def apply_site_priors(df: DataFrame, base_rate: float) -> DataFrame:
    """Add ``text_score``, ``host_rate``, ``path_rate`` and ``score`` to a materialized DataFrame with ``evidence``.

    The input also needs ``doc_id``, ``host`` and ``path``. Sums are pre-aggregated per path before the shuffle, and
    rates are joined back with a size-checked broadcast or a salted join, so arbitrary host skew is tolerated.
    """
    df = df.withColumn(
        "text_score", _posterior_probability(F.lit(base_rate), F.col("evidence"))
    )
    text_score = F.col("text_score")
    doc_count = F.col("docs").cast("double")
    score_sum = F.col("good")
    path_stats = materialize(
        df.where(text_score.isNotNull())
        .groupBy("host", "path")
        .agg(
            F.count("*").alias("docs"),
            F.sum(text_score).alias("good"),
            F.sum(text_score * text_score).alias("squares"),
        )
    )
    host_moments = path_stats.groupBy("host").agg(
        F.sum("docs").alias("host_docs"),
        F.sum(score_sum).alias("host_good"),
        F.sum("squares").alias("squares"),
        F.count("*").alias("paths"),
        F.sum(score_sum * score_sum / doc_count).alias("path_squares"),
        F.sum(doc_count * doc_count).alias("spread"),
    )
    corpus_rate, host_strength, path_strength = _estimate_hierarchical_priors(
        host_moments, base_rate
    )

    # Downweight large paths so that none contributes more than ``path_strength`` effective documents to its host.
    weight = path_strength / (doc_count + path_strength)
    host_stats = path_stats.groupBy("host").agg(
        F.sum(weight * doc_count).alias("host_docs"),
        F.sum(weight * score_sum).alias("host_good"),
    )
    host_rate = (
        F.col("host_good") - weight * score_sum + host_strength * corpus_rate
    ) / (F.col("host_docs") - weight * doc_count + host_strength)
    site_stats = join_lookup(
        path_stats, materialize(host_stats), ["host"], spread_by="path"
    )
    site_stats = materialize(
        site_stats.select("host", "path", "docs", "good", host_rate.alias("host_rate"))
    )
    path_rate = (score_sum - text_score + path_strength * F.col("host_rate")) / (
        doc_count - 1 + path_strength
    )
    return (
        join_lookup(df, site_stats, ["host", "path"], spread_by="doc_id")
        .select(*df.columns, "host_rate", path_rate.alias("path_rate"))
        .withColumn(
            "score",
            F.coalesce(
                _posterior_probability(F.col("path_rate"), F.col("evidence")),
                F.lit(0.0),
            ),
        )
    )


def classify(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    threshold: float = QUALITY_THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, site, site rates, ``score`` and ``keep`` (true if ``score >= threshold``).

    ``host`` and ``path`` may come from :func:`url_host` and :func:`url_section`; nulls are treated as empty strings.
    Texts are never truncated. A text that is null or has no words scores 0 and does not affect its site's rates.
    Duplicate rows are all counted and get the same score, null ids pass through, other columns are ignored, and
    empty input produces empty output.
    """
    site_cols = [F.coalesce(level.cast("string"), F.lit("")) for level in (host, path)]
    texts_df = repartition_if_small(
        docs.select(id_col, *site_cols, sanitize_text(text_col)).toDF(
            "doc_id", "host", "path", "text"
        )
    )
    evidence_df = materialize(
        map_texts(texts_df, lambda texts: [model.evidence(texts)], "evidence double")
    )
    return apply_site_priors(evidence_df, model.base_rate).withColumn(
        "keep", F.col("score") >= threshold
    )
