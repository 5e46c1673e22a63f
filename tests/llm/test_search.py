import math

import duckdb
import numpy as np
import pytest

from rallylab.llm import (
    approximation_files,
    bitpack,
    queries,
    saved,
    shards,
    vantage_trees,
)
from tests.llm.corpora import sorted_tuples, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    (900, None),
    (901, []),
    (902, [None] * 6),
    (903, [math.nan] * 6),
    (904, [-math.inf] * 6),
    (None, [1.0] * 6),
]


def brute_force_top_k(rows, query_ids, score_fn, k):
    vectors, results = dict(rows), []
    for query_id in query_ids:
        candidate_ids = [
            key
            for key in vectors
            if key != query_id and len(vectors[key]) == len(vectors[query_id])
        ]
        ranked = sorted(
            (-score_fn(vectors[query_id], vectors[key]), key) for key in candidate_ids
        )[:k]
        results += [
            (query_id, rank, key, -negated_score)
            for rank, (negated_score, key) in enumerate(ranked, 1)
        ]
    return results


def product(left, right):
    return sum(x * y for x, y in zip(left, right))


def cosine(left, right):
    return (
        product(left, right)
        / math.sqrt(product(left, left))
        / math.sqrt(product(right, right))
    )


@pytest.fixture(scope="module")
def rows():
    """Return test vectors, of which a third are identical and three have a lower dimension than the rest."""
    values = np.random.default_rng(3).standard_normal((600, 6))
    values[::3] = values[0]
    return [
        *enumerate(values.tolist()),
        (700, [1.0, 2.0]),
        (701, [2.0, 1.0]),
        (702, [-1.0, 0.5]),
    ]


def test_tree_search_is_exact_without_relaxation(at_scale, rows):
    vectors_df = table(
        at_scale,
        rows + rows[:20] + INVALID_VECTORS + [(910, [0.0] * 6)],
        VECTORS_SCHEMA,
        clashing=True,
    )
    index = vantage_trees.build_index(vectors_df, leaf_size=4)

    actual = vantage_trees.nearest(
        index, vectors_df.where("vec_id % 10 = 0"), 5, 1, block_values=100
    ).collect()

    expected = brute_force_top_k(
        rows, [key for key, _ in rows if key % 10 == 0], cosine, 5
    )
    assert [row[:3] for row in sorted(actual)] == [row[:3] for row in expected]
    assert [row.score for row in sorted(actual)] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


@pytest.mark.parametrize("length", [8, 64])
def test_relaxation_reduces_comparisons(length):
    vectors = np.random.default_rng(4).standard_normal((4000, length))
    ids = np.arange(len(vectors))
    cosines = vectors[:200] @ vectors.T / np.linalg.norm(vectors, axis=1)
    ground_truth = np.argsort(-cosines, axis=1)[:, 1:6]
    tree = vantage_trees.build_tree(ids, vectors * 1e200)

    exact, relaxed = (
        vantage_trees.TreeSearch(tree, ids[:200], vectors[:200], 5, factor)
        for factor in (1, 6)
    )

    assert np.array_equal(exact.ids, ground_truth)
    assert relaxed.compared < exact.compared <= 200 * len(vectors)


@pytest.mark.parametrize("length", [8, 64])
def test_default_relaxation_meets_recall_target(spark, length):
    values = np.random.default_rng(5).standard_normal((12_000, length))
    cosines = values[::50] @ values.T / np.linalg.norm(values, axis=1)
    ground_truth = [
        (50 * i, key)
        for i, keys in enumerate(np.argsort(-cosines)[:, 1:6].tolist())
        for key in keys
    ]
    vectors_df = table(spark, enumerate(values), VECTORS_SCHEMA)

    result_df = vantage_trees.nearest(
        vantage_trees.build_index(vectors_df), vectors_df.where("vec_id % 50 = 0"), 5
    )

    assert (
        shards.compute_recall(
            result_df, table(spark, ground_truth, "query_id bigint, vec_id bigint")
        )
        >= 0.9
    )


def test_queries_on_clustered_vectors_prune_most_shards(spark, monkeypatch):
    rng = np.random.default_rng(9)
    shard_visits = []
    original_search_regions = vantage_trees.TreeIndex.search_regions
    values = rng.standard_normal((100, 64))[
        rng.integers(100, size=12_000)
    ] + rng.normal(0, 0.3, (12_000, 64))
    cosines = values[::50] @ values.T / np.linalg.norm(values, axis=1)
    ground_truth = {
        (50 * i, key)
        for i, keys in enumerate(np.argsort(-cosines)[:, 1:6].tolist())
        for key in keys
    }
    vectors_df = table(spark, enumerate(values), VECTORS_SCHEMA)
    index = vantage_trees.build_index(vectors_df, shard_values=32_000)

    def spy_search_regions(index, routed_df, **options):
        shard_visits.extend(
            index.top["shards"][row.region]
            for row in routed_df.select("region").collect()
        )
        return original_search_regions(index, routed_df, **options)

    def find_neighbours(relaxation):
        result_df = vantage_trees.nearest(
            index, vectors_df.where("vec_id % 50 = 0"), 5, relaxation
        )
        return set(result_df.select("query_id", "vec_id").collect())

    assert find_neighbours(1) == ground_truth
    monkeypatch.setattr(vantage_trees.TreeIndex, "search_regions", spy_search_regions)
    recall = len(find_neighbours(None) & ground_truth) / len(ground_truth)
    visited_fraction = sum(shard_visits) / len(cosines) / index.shard_count
    assert recall >= 0.9 and visited_fraction < 1 / 3


def test_job_finds_nearest_neighbours_in_sample_embeddings(spark, sample_logs):
    rows = (
        queries.read_corpus(spark, sample_logs, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    exact = {
        row[::2]: row[3]
        for row in brute_force_top_k(
            rows, [key for key, _ in rows if key % 50 == 0], cosine, 5
        )
    }
    actual = {
        row[::2]: row.score
        for row in queries.nearest_neighbours(spark, sample_logs).collect()
    }
    common_pairs = exact.keys() & actual.keys()
    assert len(actual) == len(exact) and len(common_pairs) >= 0.9 * len(exact)
    assert all(
        actual[pair] == pytest.approx(exact[pair], abs=1e-14) for pair in common_pairs
    )


def test_top_products_are_exact(at_scale, rows):
    rows = rows + [(910, [0.0] * 6)]
    vectors_df = table(
        at_scale, rows + rows[:20] + INVALID_VECTORS, VECTORS_SCHEMA, clashing=True
    )
    vectors_df = vectors_df.withColumn(
        "embedding", approximation_files.fixed_point("embedding", 3)
    )
    index = approximation_files.build_index(vectors_df, cell_bits=2)

    actual = approximation_files.top_products(
        index, vectors_df.where("vec_id % 10 = 0"), 7, block_values=100
    ).collect()

    int_rows = [(key, [math.floor(3 * x) for x in vector]) for key, vector in rows]
    assert sorted(map(tuple, actual)) == brute_force_top_k(
        int_rows, [key for key, _ in rows if key % 10 == 0], product, 7
    )


def test_results_are_exact_with_multiple_shards_per_task(spark, rows):
    int_rows = [(key, [math.floor(3 * x) for x in vector]) for key, vector in rows]
    vectors_df = table(spark, int_rows, "vec_id bigint, embedding array<int>")
    index = approximation_files.build_index(
        vectors_df.where("vec_id < 700"), shard_values=50
    )

    actual = approximation_files.top_products(
        index, vectors_df.where("vec_id % 50 = 0"), 12, block_values=30
    ).collect()

    assert index.shard_count == 9 * shards.SHARDS_PER_TASK
    assert sorted(map(tuple, actual)) == brute_force_top_k(
        int_rows, range(0, 600, 50), product, 12
    )


def make_in_memory_shard(ids, vectors):
    return approximation_files.LoadedShard(
        approximation_files.quantize_vectors(ids, vectors)
    )


def test_loads_only_candidate_pages_of_exact_vectors(spark):
    values = np.floor(
        np.random.default_rng(7).standard_normal((16_000, 64)) * 64
    ).astype(np.int64)
    index = approximation_files.build_index(
        table(spark, enumerate(values), "vec_id bigint, embedding array<bigint>")
    )
    serialized_shards = [row.arrays for row in index.shards.collect()]
    loaded_shards = [
        approximation_files.LoadedShard(saved.unpack_arrays(arrays), index.folder)
        for arrays in serialized_shards
    ]

    search = None
    for shard in loaded_shards:
        search = approximation_files.ShardSearch(
            shard, np.array([-1]), -values[:1], 5, search
        )

    assert (
        search.ids[0].tolist()
        == np.argsort(values @ values[0], kind="stable")[:5].tolist()
    )
    assert sum(map(len, serialized_shards)) < values.nbytes / 7
    loaded_fractions = [shard.vectors.loaded.mean() for shard in loaded_shards]
    assert (
        np.mean(loaded_fractions) < 0.1
        and loaded_fractions[-1] < loaded_fractions[0] / 2
    )


@pytest.mark.parametrize("scale", [2, 50, 100_000_000])
def test_search_reads_few_exact_vectors(scale):
    vectors = np.floor(
        np.random.default_rng(6).standard_normal((3000, 16)) * scale
    ).astype(np.int64)
    vectors[2000:] = vectors[0]
    ids = np.arange(len(vectors))
    scores = np.where(ids[:100, None] == ids, -(1 << 62), vectors[:100] @ vectors.T)

    search = approximation_files.ShardSearch(
        make_in_memory_shard(ids, vectors), ids[:100], vectors[:100], 10
    )

    assert np.array_equal(search.ids, np.argsort(-scores, kind="stable")[:, :10])
    assert search.vectors_read < 0.1 * scores.size


def test_raises_on_overflow():
    ids = np.arange(2)
    vectors = np.full((2, 2), 1 << 40)
    with pytest.raises(OverflowError):
        approximation_files.ShardSearch(
            make_in_memory_shard(ids, vectors), ids, vectors, 1
        )


@pytest.mark.parametrize("count", [0, 1])
def test_no_candidates(spark, count):
    vectors_df = table(
        spark, [(0, [1, 2])] * count, "vec_id bigint, embedding array<int>"
    )
    assert (
        vantage_trees.nearest(
            vantage_trees.build_index(vectors_df), vectors_df, 3
        ).collect()
        == []
    )
    assert (
        approximation_files.top_products(
            approximation_files.build_index(vectors_df), vectors_df, 3
        ).collect()
        == []
    )


def test_top_inner_products_match_reference_sql(spark, small_logs):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_logs}/embeddings.parquet").create_view(
        "embeddings"
    )
    result_df = queries.top_inner_products(spark, small_logs)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted_tuples(result_df.collect()) == sorted_tuples(
        connection.sql(queries.TOP_INNER_PRODUCTS_SQL).fetchall()
    )


def test_integer_search_rejects_float_vectors(spark):
    with pytest.raises(TypeError, match="fixed_point"):
        approximation_files.build_index(table(spark, [(0, [0.5])], VECTORS_SCHEMA))


@pytest.mark.parametrize("width", range(33))
def test_bit_packing_round_trips(width):
    values = np.random.default_rng(width).integers(1 << width, size=200)
    words = bitpack.pack(values, width)
    assert len(words) == 4 * width and np.array_equal(
        bitpack.unpack(words, width, 200), values
    )
