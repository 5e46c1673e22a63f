import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rallylab.llm import components, queries, simhash
from tests.llm.corpora import sorted_tuples, prose, table


def reference_fingerprint(text, width=4):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    value = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(hashed >> bit & 1 for hashed in hashes) > len(hashes)
    )
    return value - (value >> 63 << 64)


def reference_components(fingerprints, max_distance):
    """Return (doc_id, fingerprint, component_id) rows using brute-force pairwise comparison."""
    values = np.array([value for _, value in fingerprints]).view(np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.array(
        [np.inf if doc_id is None else doc_id for doc_id, _ in fingerprints]
    )
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, np.inf).min(axis=1)
    ):
        labels = min_labels
    return [
        (*row, None if label == np.inf else int(label))
        for row, label in zip(fingerprints, labels)
    ]


def test_edge_case_texts_match_reference_implementation(spark):
    rng = random.Random(1)
    long_text = prose(rng, 30_000)
    shared_text = prose(rng, 50)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "É é",
        "é é",
        "a b c",
        "a  b\tc\x0bd",
        "a b c d",
        "x\u00a0y",
        "a " * 9,
    ]
    rows = [
        *enumerate(
            [*texts, long_text, f"{long_text} more", prose(rng, 300), shared_text]
        )
    ]
    rows += [
        (3, "One"),
        (None, shared_text),
        (None, "alone without an id"),
        (-5, "A B C"),
        (4, "same id, other text"),
    ]

    actual = simhash.near_duplicates(
        table(spark, rows, "doc_id bigint, text string", clashing=True)
    ).collect()

    assert sorted_tuples(actual) == sorted_tuples(
        reference_components(
            [(doc_id, reference_fingerprint(text)) for doc_id, text in rows], 4
        )
    )
    assert {row.component_id for row in actual if row.doc_id in (12, 13)} == {12}


def test_near_duplicate_groups_returns_hex_fingerprints(spark, small_logs):
    fingerprints = [
        (row.doc_id, reference_fingerprint(row.text))
        for row in queries.read_corpus(spark, small_logs).collect()
    ]
    expected = [
        (doc_id, f"{value % 2**64:016x}", component_id)
        for doc_id, value, component_id in reference_components(fingerprints, 4)
    ]
    assert sorted_tuples(
        queries.near_duplicate_groups(spark, small_logs).collect()
    ) == sorted_tuples(expected)


def test_rows_sent_to_python_grow_at_most_linearly(spark):
    def count_tiles(num_fingerprints):
        unrelated_df = spark.range(num_fingerprints).select(
            F.xxhash64("id").alias("fingerprint")
        )
        return simhash.build_edges_and_tiles(unrelated_df, 12, simhash.BLOCK_SIZE)[
            1
        ].count()

    # At this distance there are 4,096 cells. With few fingerprints, every cell is too small to produce a tile;
    # with many, every cell produces one.
    assert [count_tiles(num_fingerprints) for num_fingerprints in (1000, 50_000)] == [
        0,
        4096,
    ]


@pytest.mark.parametrize("max_distance, block_size", [(0, 8), (4, 8), (7, 8), (4, 40)])
def test_clustering_finds_all_edges_with_skewed_cells_and_scattered_bit_flips(
    at_scale, max_distance, block_size
):
    rng, values = random.Random(max_distance), []

    def flip_random_bits(value, count):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), count))

    centre = rng.getrandbits(64)
    values += [flip_random_bits(centre, rng.randint(0, 6)) for _ in range(300)]
    values += [centre & 0x1FFFFF | rng.getrandbits(43) << 21 for _ in range(60)]
    for _ in range(250):
        values += [
            base := rng.getrandbits(64),
            flip_random_bits(base, max_distance),
            flip_random_bits(base, max_distance + 1),
        ]
    fingerprints = [*enumerate(np.array(values, np.uint64).view(np.int64).tolist())]

    fingerprints_df = table(at_scale, fingerprints, "doc_id bigint, fingerprint bigint")
    actual = simhash.cluster_fingerprints(
        fingerprints_df, max_distance, block_size
    ).collect()

    assert sorted_tuples(actual) == sorted_tuples(
        reference_components(fingerprints, max_distance)
    )


def make_dense_cells(size, max_distance, fixed_bits=21):
    """Build two cells whose fixed bits differ by one bit.

    Corresponding members form pairs at a Hamming distance of ``max_distance`` or just above it.
    """
    rng = random.Random(size)
    left = [rng.getrandbits(64 - fixed_bits) << fixed_bits for _ in range(size)]
    bits_to_flip = (
        rng.sample(range(fixed_bits, 64), max(max_distance - i % 2, 0))
        for i in range(size)
    )
    right = [
        value ^ 1 ^ sum(1 << bit for bit in bits)
        for value, bits in zip(left, bits_to_flip)
    ]
    return np.array([left, right], np.uint64).view(np.int64)


def find_linked_pairs(candidate_batches, max_distance):
    pairs = np.hstack(
        [
            np.reshape(np.broadcast_arrays(*batch), (2, -1))
            for batch in candidate_batches
        ]
    )
    within_distance = (
        np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance
    )
    return set(zip(*pairs[:, within_distance].tolist()))


@pytest.mark.parametrize(
    "max_distance, fixed_bits", [(0, 21), (1, 21), (4, 21), (7, 16), (4, 52), (2, 62)]
)
def test_large_block_join_matches_brute_force(max_distance, fixed_bits):
    left, right = make_dense_cells(700, max_distance, fixed_bits)
    for other in (left, right, right[:1], ~right):
        actual = find_linked_pairs(
            [
                (left[:0], left[:0]),
                *simhash.iter_candidate_pairs(left, other, max_distance),
            ],
            max_distance,
        )
        assert actual == find_linked_pairs([(left[:, None], other)], max_distance)


def test_full_blocks_of_unrelated_fingerprints_yield_few_candidates():
    left, right = make_dense_cells(simhash.BLOCK_SIZE, simhash.MAX_DISTANCE)
    num_candidates = sum(
        np.broadcast(*batch).size
        for batch in simhash.iter_candidate_pairs(left, right, simhash.MAX_DISTANCE)
    )
    assert num_candidates < len(left) * len(right) / 100


def test_clusters_cells_spanning_multiple_large_blocks(at_scale):
    fingerprints = [*enumerate(make_dense_cells(1500, 4).ravel().tolist())]
    fingerprints_df = table(at_scale, fingerprints, "doc_id bigint, fingerprint bigint")
    assert sorted_tuples(
        simhash.cluster_fingerprints(fingerprints_df, block_size=800).collect()
    ) == sorted_tuples(reference_components(fingerprints, 4))


def test_finds_connected_components_spanning_many_tasks(at_scale):
    rng = random.Random(2)
    chain = rng.sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 300)),
        (900, 901),
    ]
    rng.shuffle(edges)
    edges_df = table(
        at_scale, [(max(edge), min(edge)) for edge in edges], components.EDGE_SCHEMA
    )

    actual = dict(
        components.find_connected_components(edges_df, links_per_task=60).collect()
    )

    assert actual == dict.fromkeys(range(1, 120), 0) | dict.fromkeys(
        [*range(201, 300), 500], 200
    ) | {901: 900}


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash.near_duplicates(
            table(spark, [], "doc_id bigint, text string")
        ).collect()
        == []
    )
