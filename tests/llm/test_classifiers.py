import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rallylab.llm import quality, queries, recurrent, toxicity
from rallylab.llm.samples import LabelledSample, SampleLimits, draw_sample
from tests.llm.corpora import TOXIC_WORDS, abusive, prose, spam, table

TEXTS_SCHEMA = "doc_id bigint, text string"
EVIDENCE_SCHEMA = "doc_id int, host string, path string, evidence double"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def make_sample(negatives, positives):
    return LabelledSample(
        pa.array(negatives + positives),
        np.repeat([0, 1], [len(negatives), len(positives)]),
        (len(negatives), len(positives)),
    )


def test_sampling_respects_limits_without_truncating_texts(spark):
    rows = [
        (doc_id, f"text {doc_id:04d}" * (1 + 4 * (doc_id % 2))) for doc_id in range(300)
    ]
    labels = table(
        spark,
        [(doc_id, doc_id % 2, 0) for doc_id in range(200)]
        + [(250, None, 0), (999, 1, 0)],
        LABELS_SCHEMA,
    )

    def sample_rows(rows):
        return draw_sample(
            table(spark, rows, TEXTS_SCHEMA, True),
            labels,
            "quality",
            SampleLimits(20, 460),
            "doc_id",
            "text",
        )

    sample = sample_rows(rows)
    assert np.bincount(sample.labels).tolist() == [20, 10] and sample.totals == (
        100,
        100,
    )
    assert (
        set(sample.texts.to_pylist()) <= {text for _, text in rows}
        and sample_rows(rows[::-1] * 2).texts == sample.texts
    )


@pytest.mark.parametrize(
    "job, label, verdict",
    [("quality_scores", "quality", "keep"), ("toxicity_scores", "toxic", "predicted")],
)
def test_held_out_accuracy(spark, sample_logs, job, label, verdict):
    scored = getattr(queries, job)(spark, sample_logs).toPandas()
    held_out = scored[scored.held_out].merge(
        queries.read_corpus(spark, sample_logs, "labels").toPandas()
    )
    class_recall = (
        (held_out[verdict] == held_out[label]).groupby(held_out[label]).mean()
    )
    assert (
        len(scored) == queries.read_corpus(spark, sample_logs).count()
        and scored.score.between(0, 1).all()
    )
    assert class_recall.min() >= 0.8 and class_recall.mean() >= 0.9


def test_site_priors_decide_borderline_documents_and_shrink_for_sparse_sites(at_scale):
    rng, rows = random.Random(14), []
    for host in range(40):
        host_rate = rng.uniform(0.25, 0.75)
        for path in "abcd":
            rate = host_rate + rng.uniform(-0.25, 0.25)
            rows += [
                (None, str(host), path, 9.0 if rng.random() < rate else -9.0)
                for _ in range(25)
            ]
    rows += [(None, "good", path, 9.0) for path in "abcde" * 40] + [
        (None, "good", "spam", -9.0)
    ] * 60
    rows += [(None, "bad", path, -9.0) for path in "abcde" * 40] + [
        (None, "sparse", "a", -9.0)
    ]
    sites = [
        ("bad", "a"),
        ("bad", "new"),
        ("sparse", "a"),
        ("unseen", "a"),
        ("good", "new"),
        ("good", "a"),
    ]
    rows += [
        (doc_id, *site, 0.0) for doc_id, site in enumerate([*sites, ("good", "spam")])
    ] + [(7, "bad", "a", 12.0)]

    evidence_df = table(at_scale, rows, EVIDENCE_SCHEMA)
    scores = dict(
        quality.apply_site_priors(evidence_df, 0.5)
        .dropna()
        .select("doc_id", "score")
        .collect()
    )

    assert (
        sorted(range(6), key=scores.get) == [*range(6)]
        and scores[0] < 0.1
        and scores[5] > 0.9
    )
    assert scores[2] > 0.3 and scores[6] < 0.2 and scores[7] > 0.99
    assert scores[3] == pytest.approx(
        np.mean([evidence > 0 for *_, evidence in rows]), abs=0.002
    )


def test_posteriors_match_reference_nested_anova(at_scale):
    rng, (n_hosts, n_paths, n_docs) = np.random.default_rng(1), (6, 4, 10)
    evidence = sum(
        rng.standard_normal(shape)
        for shape in [
            (n_hosts, 1, 1),
            (n_hosts, n_paths, 1),
            (n_hosts, n_paths, n_docs),
        ]
    )
    rows = [
        (doc_id, str(index[0]), str(index[1]), value)
        for doc_id, (index, value) in enumerate(np.ndenumerate(evidence))
    ]
    evidence_df = table(
        at_scale, rows, "doc_id bigint, host string, path string, evidence double"
    )

    # In a balanced design, the variance components follow from the standard ANOVA mean squares.
    probs = 1 / (1 + np.exp(-evidence))
    path_means = probs.mean(axis=2)
    within_path_var = probs.var(axis=2, ddof=1).mean()
    between_path_var = path_means.var(axis=1, ddof=1).mean()
    path_variance = between_path_var - within_path_var / n_docs
    host_variance = path_means.mean(axis=1).var(ddof=1) - between_path_var / n_paths
    expected = []
    for host, path, doc in np.ndindex(probs.shape):
        host_estimates = [
            (probs.sum() + 0.5) / (probs.size + 1),
            *np.delete(path_means[host], path),
        ]
        host_rate = np.average(
            host_estimates,
            weights=[1 / host_variance] + [1 / between_path_var] * (n_paths - 1),
        )
        path_estimates = [host_rate, *np.delete(probs[host, path], doc)]
        path_rate = np.average(
            path_estimates,
            weights=[1 / path_variance] + [1 / within_path_var] * (n_docs - 1),
        )
        odds = path_rate / (1 - path_rate) * np.exp(evidence[host, path, doc])
        expected.append((host_rate, path_rate, odds / (1 + odds)))

    actual_df = (
        quality.apply_site_priors(evidence_df, 0.5)
        .orderBy("doc_id")
        .select("host_rate", "path_rate", "score")
    )
    assert np.allclose(actual_df.collect(), expected)


def test_identical_sites_fall_back_to_global_rate(spark):
    rows = [
        (0, host, path, evidence)
        for host in "abc"
        for path in "xy"
        for evidence in (9.0, 9.0, 9.0, -9.0)
    ]
    rates = quality.apply_site_priors(table(spark, rows, EVIDENCE_SCHEMA), 0.75)
    assert [row.path_rate for row in rates.collect()] == pytest.approx(
        [0.75] * len(rows), abs=1e-3
    )


def test_quality_classifier_handles_edge_case_documents(spark):
    rng = random.Random(15)
    lengths = [rng.randint(20, 2_000) for _ in range(50)]
    model = quality.fit_sample(
        make_sample(
            *(
                [make_text(rng, length) for length in lengths]
                for make_text in (spam, prose)
            )
        )
    )
    good_text = prose(rng, 80)
    url = "https://WWW.Example.com/news/1?a=b"
    rows = [
        (1, None, url),
        (2, " \n", None),
        (3, good_text, url),
        (3, good_text, url),
        (None, good_text, "no address"),
    ]
    rows += [(4, spam(rng, 900_000), "http://example.org/top")]
    docs = table(spark, rows, f"{TEXTS_SCHEMA}, url string", clashing=True)

    actual = quality.classify(
        docs, model, quality.url_host("url"), quality.url_section("url")
    ).collect()

    assert len(actual) == 6 and {
        (row.doc_id, row.host, row.path, row.keep) for row in actual
    } == {
        (1, "example.com", "news", False),
        (2, "", "", False),
        (3, "example.com", "news", True),
        (None, "", "", True),
        (4, "example.org", "", False),
    }


def test_forward_pass_matches_reference_gru_with_attention():
    rng, hidden_size = np.random.default_rng(2), 3
    shapes = {
        name: values.shape
        for name, values in recurrent.init_parameters(4, hidden_size, rng).items()
    }
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    windows = rng.normal(size=(5, 7, 4))

    def run_gru(direction, embeddings):
        state, states = np.zeros(hidden_size), []
        for embedding in embeddings:
            input_proj = np.split(
                weights["input"][direction] @ embedding
                + weights["gate_bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["state"][direction] @ state, 3)
            reset, update = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            states.append(
                state := update * state
                + (1 - update) * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )
        return states

    def compute_logit(embeddings):
        states = np.hstack([run_gru(0, embeddings), run_gru(1, embeddings[::-1])[::-1]])
        pooled = np.average(
            states, axis=0, weights=np.exp(states @ weights["attention"])
        )
        return pooled @ weights["output"] + weights["output_bias"][0]

    assert np.allclose(
        recurrent.ForwardPass(weights, windows.swapaxes(0, 1)).logits,
        [*map(compute_logit, windows)],
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(16)
    initial_parameters = recurrent.init_parameters(3, 2, rng)
    parameters = {
        name: rng.standard_normal(values.shape)
        for name, values in initial_parameters.items()
    }
    vectors = rng.standard_normal((5, 4, 3))
    weights = rng.standard_normal(4)
    param_grads, input_grads = recurrent.ForwardPass(
        parameters, vectors, learning=True
    ).gradients(weights)
    loss = recurrent.ForwardPass(parameters, vectors).logits @ weights

    for values, gradient in [
        (vectors, input_grads),
        *((parameters[name], param_grads[name]) for name in parameters),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            loss_delta = (
                recurrent.ForwardPass(parameters, vectors).logits @ weights - loss
            )
            values[index] -= 1e-7
            assert loss_delta / 1e-7 == pytest.approx(gradient[index], abs=1e-4)


def test_windows_overlap_and_cover_every_word():
    texts = [
        " ".join(f"w{length}x{position}" for position in range(length))
        for length in range(100)
    ]
    windows = toxicity.TextWindows(
        pa.array(texts), toxicity.NetworkSettings(window=8, stride=5)
    )
    vocabulary = [*map(str.strip, windows.words.to_pylist()), ""]
    decoded = [
        " ".join(vocabulary[word_id] for word_id in window).strip()
        for window in windows.read(slice(None)).T
    ]
    for doc_index, text in enumerate(texts):
        doc_windows = [
            window
            for window, owner in zip(decoded, windows.owners)
            if owner == doc_index
        ]
        assert all(window in text for window in doc_windows)
        assert all(
            any(
                " ".join(text.split()[start : start + 4]) in window
                for window in doc_windows
            )
            for start in range(doc_index)
        )


def test_detects_single_toxic_word_anywhere_in_edge_case_documents(spark):
    rng = random.Random(17)
    model = toxicity.fit_sample(
        make_sample(
            *(
                [make_text(rng, 120) for _ in range(200)]
                for make_text in (prose, abusive)
            )
        )
    )
    long_text = prose(rng, 200_000)
    rows = [
        (1, None),
        (2, "?!"),
        (3, long_text),
        (4, f"{long_text} {TOXIC_WORDS[0]}"),
        (5, "ZZGRUB!"),
        (5, "ZZGRUB!"),
    ]
    rows += [(None, "kalo"), (6, f"{prose(rng, 50)} zzgrubs {prose(rng, 50)}")]

    actual = toxicity.classify(
        table(spark, rows, TEXTS_SCHEMA, clashing=True), model
    ).collect()

    assert sorted(row.doc_id for row in actual if row.predicted) == [
        4,
        5,
        5,
        6,
    ] and len(actual) == len(rows)
    assert {row.score for row in actual if row.doc_id in (1, 2)} == {0}
    assert max(row.windows for row in actual) == 1 + math.ceil((200_001 - 32) / 24)


def test_toxicity_model_learns_word_order():
    rng = random.Random(18)

    def make_texts(phrase, count):
        return [
            f"{prose(rng, rng.randint(1, 12))} {phrase} {prose(rng, 8)}"
            for _ in range(count)
        ]

    model = toxicity.fit_sample(
        make_sample(make_texts("pest you", 800), make_texts("you pest", 800))
    )

    scores, _ = model.score(
        pa.array(make_texts("pest you", 100) + make_texts("you pest", 100))
    )
    assert np.mean((scores >= 0.5) == np.repeat([False, True], 100)) >= 0.95


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_non_empty_documents_pass_when_trained_without_labels(spark, rows):
    docs = table(spark, rows, TEXTS_SCHEMA)
    labels = table(spark, [], LABELS_SCHEMA)
    quality_rows = quality.classify(
        docs, quality.fit(docs, labels), F.lit("host"), F.lit("path")
    ).collect()
    toxicity_rows = toxicity.classify(docs, toxicity.fit(docs, labels)).collect()
    assert [row.keep for row in quality_rows] == [True] * len(rows)
    assert [row.score for row in toxicity_rows] == pytest.approx([0.25] * len(rows))
