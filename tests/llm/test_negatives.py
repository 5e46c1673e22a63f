import math
import random

import pytest

from rallylab.llm import negatives, queries
from rallylab.llm.negatives import MiningWindows
from tests.llm.corpora import sorted_tuples, table

VECTORS_SCHEMA = "vec_id bigint, label string, embedding array<bigint>"


def reference_triplets(rows, is_anchor, windows=MiningWindows()):
    valid_rows = [row for row in rows if None not in row and None not in row[2]]
    deduplicated = {
        vec_id: (label, vector)
        for vec_id, label, vector in sorted(valid_rows, reverse=True)
    }
    for anchor in filter(is_anchor, deduplicated):
        anchor_label, anchor_vector = deduplicated[anchor]
        ranked = sorted(
            (
                -sum(x * y for x, y in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, (label, vector) in deduplicated.items()
            if vec_id != anchor and len(vector) == len(anchor_vector)
        )
        positives, candidates = (
            [
                (-score, key)
                for score, key, same_label in ranked
                if same_label == is_positive
            ]
            for is_positive in (True, False)
        )
        for pos_score, positive in positives[: windows.positives]:
            hard_negatives = [
                (score, key)
                for score, key in candidates
                if windows.percent * pos_score <= 100 * score <= 100 * pos_score
            ]
            for rank, (score, negative) in enumerate(
                hard_negatives[: windows.negatives], 1
            ):
                yield anchor, positive, rank, negative, pos_score, score


def mine_triplets(spark, rows, anchor_filter="true", **options):
    df = table(spark, rows, VECTORS_SCHEMA, clashing=True)
    return sorted_tuples(
        negatives.mine(df, df.where(anchor_filter), **options).collect()
    )


def test_mines_expected_triplets_for_small_example(spark):
    rows = [(0, "a", [1]), (5, "a", [10]), (6, "a", [-10])]
    rows += [
        (1, "b", [11]),
        (2, "b", [10]),
        (3, "c", [8]),
        (4, "b", [7]),
        (7, "b", [-9]),
    ]
    assert mine_triplets(spark, rows, "vec_id = 0") == [
        (0, 5, 1, 2, 10, 10),
        (0, 5, 2, 3, 10, 8),
    ]


@pytest.mark.parametrize(
    "windows", [MiningWindows(), MiningWindows(40, 2, 100), MiningWindows(1, 30, 0)]
)
def test_edge_case_rows_across_many_blocks_match_brute_force(at_scale, windows):
    rng = random.Random(5)
    rows = [
        (vec_id, rng.choice("abc"), [rng.randint(-3, 3) for _ in range(3)])
        for vec_id in range(-60, 60)
    ]
    rows += [(vec_id, rng.choice("ab"), [2, 2, -1]) for vec_id in range(100, 160)]
    rows += [
        (None, "a", [1, 1, 1]),
        (201, None, [3, 3, 3]),
        (204, "a", None),
        (207, "a", [1, None, 1]),
    ]
    rows += [
        (210, "lone", [1, 2, 3]),
        (213, "a", [0, 0, 0]),
        (0, "a", [-3, 0, 0]),
        *rows[:9],
    ]
    rows += [
        (300 + i, "aab"[i % 3], [1] * dim) for i, dim in enumerate([0] * 3 + [5000] * 3)
    ]
    expected = sorted_tuples(
        reference_triplets(rows, lambda vec_id: vec_id % 3 == 0, windows)
    )
    assert len(expected) > 500
    assert (
        mine_triplets(
            at_scale, rows, "vec_id % 3 = 0", windows=windows, block_values=1500
        )
        == expected
    )


def test_large_values_stay_exact_or_raise_on_overflow(spark):
    large, max_id = 3_000_000_001, 2**63 - 1
    rows = [
        (max_id, "a", [large]),
        (-max_id - 1, "a", [large]),
        (1, "b", [large - 1]),
        (2, "b", [large + 1]),
    ]
    assert mine_triplets(spark, rows, f"vec_id = {max_id}") == [
        (max_id, -max_id - 1, 1, 1, large * large, large * (large - 1))
    ]
    with pytest.raises(Exception, match="may not fit in 64 bits"):
        mine_triplets(spark, [(1, "a", [2**32]), (2, "a", [2**32])])


def test_empty_input_or_no_anchors_returns_no_triplets(spark):
    assert (
        mine_triplets(spark, []) == mine_triplets(spark, [(1, "a", [1])], "false") == []
    )


def test_job_matches_brute_force_on_sample_embeddings(spark, sample_logs):
    vectors = queries.read_corpus(spark, sample_logs, "embeddings").collect()
    rows = [
        (row.vec_id, row.label, [math.floor(256 * x) for x in row.embedding])
        for row in vectors
    ]
    expected = sorted_tuples(reference_triplets(rows, lambda vec_id: vec_id % 100 == 0))
    assert (
        expected
        and sorted_tuples(queries.hard_negatives(spark, sample_logs).collect())
        == expected
    )
