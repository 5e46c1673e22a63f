import random
from collections import Counter
from itertools import cycle, product

import pytest
from pyspark.sql import functions as F

from rallylab.llm import mixing, queries
from tests.llm.corpora import sorted_tuples, table


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0, "e": 5}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert mixing.compute_capped_targets(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "d": 0,
        "e": 0,
    }


@pytest.mark.parametrize("seed", range(20))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = rng.sample(
        [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "c"), ("a", "b", "c")], 3
    )
    sizes = {pattern: rng.choice([8, 16]) for pattern in patterns}
    quotas = {s: rng.randint(0, 25) for s in "abc"}

    def compute_objective(supplies):
        cost = sum(
            (word * 8 // size) ** 2
            for size, supply in zip(sizes.values(), supplies)
            for word in range(supply)
        )
        return sum(supplies), -cost

    def is_feasible(supplies):
        return all(
            sum(supply for supply, chosen in zip(supplies, mask) if chosen)
            <= sum(
                quotas[name]
                for name in {
                    name
                    for names, chosen in zip(patterns, mask)
                    if chosen
                    for name in names
                }
            )
            for mask in product((0, 1), repeat=3)
        )

    flow = mixing.solve_min_cost_flow(sizes, quotas, max_repeats=2)

    assert all(flow[name].total() <= quotas[name] for name in quotas)
    assert all(
        name in pattern and words >= 0
        for name in flow
        for pattern, words in flow[name].items()
    )
    best = max(
        map(
            compute_objective,
            filter(
                is_feasible, product(*(range(2 * size + 1) for size in sizes.values()))
            ),
        )
    )
    assert (
        compute_objective(
            [sum(flow[name][pattern] for name in quotas) for pattern in patterns]
        )
        == best
    )


def test_overlapping_sources_meet_their_targets(spark, at_scale):
    rng = random.Random(13)
    patterns = [["web"]] * 6 + [
        ["web", "news"],
        ["news", "web", "news"],
        ["news"],
        ["news", "code"],
        ["code"],
    ]
    rows = [
        (doc_id, rng.choice(patterns), rng.randint(1, 40)) for doc_id in range(3000)
    ]

    def run_mix(session, rows, seed=0):
        docs_df = table(
            session, rows, "doc_id bigint, source array<string>, tokens int"
        )
        return mixing.mix(
            docs_df, {"web": 1, "news": 2, "code": 2}, seed=seed, size=F.col("tokens")
        )

    mixture = run_mix(spark, rows)
    documents = mixture.documents.collect()
    tokens_by_source = Counter()
    for row in documents:
        assert row.taken == row.size * row.copies <= 3 * row.size and {
            name for name, _ in row.draws
        } <= {*row.sources}
        tokens_by_source.update({name: copies * row.size for name, copies in row.draws})

    assert len(documents) == len(rows)
    assert all(
        abs(tokens_by_source[row.source] - row.target) <= 3 * 40
        for row in mixture.sources.collect()
    )
    assert max(row.copies for row in documents if row.sources == ["web"]) == 1
    assert sorted_tuples(
        run_mix(at_scale, rows[::-1]).documents.collect()
    ) == sorted_tuples(documents)
    assert sorted_tuples(
        run_mix(spark, rows, seed=1).documents.collect()
    ) != sorted_tuples(documents)


def test_sampling_whole_documents_approximates_targets_of_small_sources(
    spark, sample_logs
):
    pdf = queries.source_mixture(spark, sample_logs).toPandas()
    sources = pdf.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "sum", "source_size": "first"}
    )
    assert sources.target.sum() == pytest.approx(pdf["size"].sum()) and sources[
        "size"
    ].equals(sources.source_size)
    assert (pdf.taken <= 3 * pdf["size"]).all()
    assert sources.taken.tolist() == pytest.approx(sources.target.tolist(), rel=0.03)


def test_edge_case_documents(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "empty"),
        (None, "x\ty\u00a0z", "a"),
        (3, "w " * 200_000, None),
    ]
    rows += [(4, "x", "Z"), (4, "x", "Z")]
    mixture = mixing.mix(
        table(spark, rows, "doc_id bigint, text string, source string", True),
        queries.cycled_weights,
    )

    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (None, 2, 6),
        (3, 200_000, 200_000),
        (4, 1, 3),
        (4, 1, 3),
    ]
    assert sorted_tuples(
        mixture.documents.select("doc_id", "size", "taken").collect()
    ) == sorted_tuples(expected)
    assert {row.source: row.target for row in mixture.sources.collect()} == {
        "Z": 6,
        "a": 6,
        "empty": 0,
        None: 199_992,
    }


def test_empty_input(spark):
    mixture = mixing.mix(
        table(spark, [], "doc_id bigint, text string, source string"),
        queries.cycled_weights,
    )
    assert mixture.documents.collect() == mixture.sources.collect() == []


def reference_selection(documents, quota):
    """Select documents round-robin while half of the next fits, then add or drop one to best match the quota."""
    copies, remaining, sizes = dict.fromkeys(dict(documents), 0), quota, dict(documents)
    for doc_id, size in cycle(documents):
        if size // 2 >= remaining:
            break
        copies[doc_id], remaining = copies[doc_id] + 1, remaining - size
    candidates = [
        key
        for key in sizes
        if (copies[key] * sum(sizes.values()) < quota if remaining > 0 else copies[key])
    ]
    best_id = min(
        candidates, key=lambda key: abs(sizes[key] - abs(remaining)), default=None
    )
    if best_id is not None and sizes[best_id] < 2 * abs(remaining):
        copies[best_id] += 1 if remaining > 0 else -1
    return copies


def test_selection_matches_sequential_reference_in_seeded_order(at_scale):
    rng = random.Random(3)
    rows = [
        (doc_id, "aaaaaabbc"[doc_id % 9], rng.randint(1, 400)) for doc_id in range(300)
    ]
    docs_df = table(at_scale, rows, "doc_id bigint, source string, words bigint")

    mixture = mixing.mix(docs_df, {"a": 1, "b": 2, "c": 1}, seed=5, size=F.col("words"))

    shuffled_rows = docs_df.orderBy(
        F.shiftrightunsigned(F.xxhash64(F.lit(5), "doc_id", "words"), 1)
    ).collect()
    expected = {}
    for source, target in mixture.sources.select("source", "target").collect():
        source_docs = [
            (row.doc_id, row.words) for row in shuffled_rows if row.source == source
        ]
        expected |= reference_selection(source_docs, round(target))
    assert dict(mixture.documents.select("doc_id", "copies").collect()) == expected
    assert set(expected.values()) == {0, 1, 2, 3}


def test_rejects_too_many_patterns(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PATTERNS", 2)
    docs_df = table(
        spark,
        [(1, "word", source) for source in "abc"],
        "doc_id int, text string, source string",
    )
    with pytest.raises(ValueError, match="more than 2 patterns"):
        mixing.mix(docs_df, {})
