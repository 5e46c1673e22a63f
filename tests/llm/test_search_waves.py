"""Large indexes are searched in waves of tasks, pruning by the k-th best score so far. All vectors are synthetic."""

import random

from rallylab.llm import approximation_files
from tests.llm.corpora import sorted_tuples, table

K = 5


def reference_top_dot_products(rows, queries):
    for query_id, query in queries:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        for rank, (negated_score, vec_id) in enumerate(ranked[:K], 1):
            yield query_id, rank, vec_id, -negated_score


def run_search_and_reference(spark, rows, every: int, shard_values: int):
    vectors_df = table(
        spark, rows, "vec_id bigint, embedding array<bigint>", clashing=True
    )
    index = approximation_files.build_index(vectors_df, shard_values=shard_values)
    result_df = approximation_files.top_products(
        index, vectors_df.where(f"vec_id % {every} = 0"), K, first_wave=1
    )
    return sorted_tuples(result_df.collect()), sorted_tuples(
        reference_top_dot_products(rows, [row for row in rows if row[0] % every == 0])
    )


def test_wave_search_handles_ties_and_rare_dimensions(spark):
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.randint(-2, 2) for _ in range(3)]) for vec_id in range(-300, 300)
    ]
    rows += [(1000 + i, [i - 2, 1]) for i in range(4)]
    actual, expected = run_search_and_reference(spark, rows, every=5, shard_values=100)
    assert actual == expected


def test_later_waves_prune_candidates_using_earlier_scores(spark, monkeypatch):
    rows_per_task = []
    original_search_wave = approximation_files._search_wave

    def spy_search_wave(index, queries, wave, *args):
        result_df = original_search_wave(index, queries, wave, *args)
        rows_per_task.append(result_df.count() / len(wave))
        return result_df

    monkeypatch.setattr(approximation_files, "_search_wave", spy_search_wave)
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.randint(-99, 99) for _ in range(8)]) for vec_id in range(2000)
    ]
    actual, expected = run_search_and_reference(spark, rows, every=20, shard_values=200)
    assert actual == expected
    first_wave_rows, _, last_wave_rows = rows_per_task
    assert first_wave_rows == 100 * K and last_wave_rows < first_wave_rows / 4
