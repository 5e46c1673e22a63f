"""Tests for sequence packing. All texts are synthetic."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rallylab.llm import packing, queries
from rallylab.llm.packing import PackingHierarchy
from rallylab.llm.pieces import resolve_tokenizer_path
from tests.llm.corpora import sorted_tuples, prose, table


def reference_best_fit(sizes, capacity):
    fills = []
    for size in sizes:
        candidates = [fill for fill in fills if fill + size <= capacity]
        if candidates:
            fills[fills.index(max(candidates))] += size
        else:
            fills.append(size)
    return sorted(fills)


def reference_chunks(docs, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    for doc_id, text in docs:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            queries.END_ID,
        ]
        boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def validate_and_get_fills(rows, capacity):
    """Assert that no sequence has gaps, overlaps or exceeds capacity, and return the sorted token counts."""
    fills = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == fills[row.sequence_id]
        fills[row.sequence_id] += row.length
    assert max(fills.values()) <= capacity
    return sorted(fills.values())


def pack_and_get_fills(spark, lengths, capacity, hierarchy):
    rows = packing.pack_pieces(
        table(spark, list(enumerate(lengths)), "number int, length int"),
        capacity,
        hierarchy,
    ).collect()
    assert sorted(row[:2] for row in rows) == list(enumerate(lengths))
    return validate_and_get_fills(rows, capacity)


@pytest.mark.parametrize("seed", range(20))
def test_best_fit_matches_linear_scan_reference(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 100])
    sizes = [rng.randint(1, capacity) for _ in range(300)]
    fills = np.bincount(packing.best_fit(sizes, capacity)[0], sizes)
    assert sorted(fills[fills > 0]) == reference_best_fit(sizes, capacity)


def test_later_rounds_merge_underfilled_bins_across_groups(spark):
    assert pack_and_get_fills(
        spark, [3] * 300, 1000, PackingHierarchy(group_size=10, fan_in=3)
    ) == [900]


def test_sorted_input_packs_nearly_as_tightly_as_global_best_fit(at_scale):
    rng = random.Random(1)
    lengths = sorted(
        (min(math.ceil(rng.lognormvariate(3.5, 1)), 256) for _ in range(4000)),
        reverse=True,
    )
    fills = pack_and_get_fills(
        at_scale, lengths, 256, PackingHierarchy(group_size=500, fan_in=4)
    )
    assert len(fills) <= 1.01 * len(reference_best_fit(lengths, 256))


def test_unmergeable_bins_do_not_accumulate_in_last_round(spark, monkeypatch):
    max_group_sizes = []
    original_pack_groups = packing._pack_groups

    def spy_pack_groups(items_df, *args):
        max_group_sizes.append(
            max(row["count"] for row in items_df.groupBy("group").count().collect())
        )
        return original_pack_groups(items_df, *args)

    monkeypatch.setattr(packing, "_pack_groups", spy_pack_groups)
    assert (
        pack_and_get_fills(
            spark, [6] * 900, 10, PackingHierarchy(group_size=100, fan_in=3)
        )
        == [6] * 900
    )
    assert len(max_group_sizes) == 3 and max(max_group_sizes[1:]) <= 100


def test_closing_fuller_bins_early_does_not_miss_merges(spark):
    rng = random.Random(6)
    lengths = [rng.randint(51, 99) for _ in range(1500)] + [
        rng.randint(45, 50) for _ in range(100)
    ]
    fills = pack_and_get_fills(
        spark, lengths, 100, PackingHierarchy(group_size=60, fan_in=3, slack=0)
    )
    assert fills[0] + fills[1] > 100
    assert len(fills) <= 1.02 * len(
        reference_best_fit(sorted(lengths, reverse=True), 100)
    )


def test_unassigned_rows_are_excluded_from_sequences(spark):
    rows = [
        (doc_id, 0, length, b"four" * (length or 0))
        for doc_id, length in enumerate([11, 12, None, 3, 7])
    ]
    chunks_df = table(
        spark, rows, "doc_id bigint, piece int, length bigint, token_ids binary"
    )
    assert [
        row.length
        for row in packing.assemble_sequences(
            packing.pack_pieces(chunks_df, 10)
        ).collect()
    ] == [10]


def test_edge_case_documents_round_trip_through_packing(spark):
    rng = random.Random(2)
    docs = [(doc_id, prose(rng, rng.randint(1, 30))) for doc_id in range(60)]
    docs += [
        docs[0],
        (None, "no id"),
        (61, None),
        (62, ""),
        (63, prose(rng, 40_000)),
        (64, " a" * 63),
    ]
    docs_df = table(spark, docs, "doc_id bigint, text string", clashing=True)
    chunks_df = packing.split_documents(
        docs_df, resolve_tokenizer_path(queries.BYTE_TOKENIZER), queries.END_ID, 64
    )
    expected = list(reference_chunks(docs, 64))
    assert sorted_tuples(chunks_df.collect()) == sorted_tuples(expected)

    rows = packing.assemble_sequences(
        packing.pack_pieces(chunks_df, 64, PackingHierarchy(group_size=16, fan_in=4))
    ).collect()
    unpacked = [
        (
            chunk.doc_id,
            chunk.piece,
            row.token_ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)],
        )
        for row in rows
        for chunk in row.pieces
    ]
    assert sorted_tuples(unpacked) == sorted_tuples(
        (doc_id, chunk_index, ids) for doc_id, chunk_index, *_, ids in expected
    )
    assert all(len(row.token_ids) == 4 * row.length <= 4 * 64 for row in rows)


def test_extra_columns_pass_through_and_invalid_lengths_get_null_offset(spark):
    input_rows = [(length, "old", "mine", "mine") for length in (None, 0, 11, 10, 4, 4)]
    df = table(
        spark,
        input_rows,
        "length int, offset string, item string, bin string",
        clashing=True,
    )
    rows = packing.pack_pieces(df, 10).collect()
    assert sorted_tuples((row.length, row.offset) for row in rows) == sorted_tuples(
        [(None, None), (0, None), (11, None), (10, 0), (4, 0), (4, 4)]
    )
    assert {(row["item"], row.bin, row.size, row.row) for row in rows} == {
        ("mine", "mine", "extra", "extra")
    }


def test_empty_input(spark):
    docs_df = table(spark, [], "doc_id bigint, text string")
    chunks_df = packing.split_documents(
        docs_df, resolve_tokenizer_path(queries.BYTE_TOKENIZER), queries.END_ID
    )
    assert packing.assemble_sequences(packing.pack_pieces(chunks_df)).collect() == []


def test_jobs_pack_sample_corpus_close_to_lower_bound(spark, sample_logs):
    rows = queries.packing_plan(spark, sample_logs).collect()
    docs = queries.read_corpus(spark, sample_logs).select("doc_id", "text").collect()
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in reference_chunks(docs, 1024)
    ]
    assert sorted_tuples(row[:5] for row in rows) == sorted_tuples(expected)
    fills = validate_and_get_fills(rows, 1024)
    assert len(fills) <= 1.005 * sum(fills) / 1024
    assert (
        sorted(
            row.length for row in queries.pack_sequences(spark, sample_logs).collect()
        )
        == fills
    )
