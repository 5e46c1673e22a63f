"""Tests that output tables stay consistent across reruns and interrupted writes."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rallylab.sources import tables
from rallylab.sources.tables import (
    AppendTable,
    KeyedTable,
    VersionedFolder,
    publish,
    read_published,
)
from rallylab.workspace import IterationCheckpointer
from tests.scans import count_scanned_rows

SCHEMA = "owner int, item int, edition int, text string"
KEY = ["owner", "item"]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


def content(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_failed_write_leaves_published_table_intact(spark, rows, tmp_path):
    path = str(tmp_path)
    publish(rows((1, 1, 1, "first")), path)
    with pytest.raises((Py4JJavaError, PySparkException)):
        publish(
            rows((1, 1, 2, "second")).withColumn(
                "text", F.raise_error("text").cast("string")
            ),
            path,
        )
    assert content(read_published(spark, path)) == [(1, 1, 1, "first")]
    publish(rows((1, 1, 3, "third")), path)
    assert content(read_published(spark, path)) == [(1, 1, 3, "third")]


def test_publish_preserves_unrelated_files_in_output_directory(rows, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    publish(rows((1, 1, 1, "first")), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_reading_unpublished_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing has been saved"):
        read_published(spark, f"{tmp_path}/absent")


def test_append_is_idempotent_for_replayed_batch(spark, rows, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert content(table.read()) == []
    for batch_id in (0, 1, 1):
        table.append(rows((1, batch_id, 0, "row")), batch_id)
    assert content(table.read()) == [(1, 0, 0, "row"), (1, 1, 0, "row")]


def test_upsert_keeps_latest_edition_across_out_of_order_writes_and_compaction(
    spark, rows, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, KEY, newest=["edition"], fan_in=2)
    table.create(rows((1, 1, None, "stored"), (1, 2, None, "stored")))
    for edition in (5, 9, 2, 9, 7):
        table.upsert(
            rows(
                (1, 1, edition, None if edition == 9 else "old"),
                (2, edition, edition, "new"),
            )
        )
    assert content(table.read()) == [(1, 1, 9, None), (1, 2, None, "stored")] + [
        (2, n, n, "new") for n in (2, 5, 7, 9)
    ]
    assert [
        version[:2] for version in VersionedFolder(spark, str(tmp_path)).current()
    ] == [(3, 0), (5, 4)]
    assert content(table.read(before=1)) == [
        (1, 1, None, "stored"),
        (1, 2, None, "stored"),
    ]


def test_replace_changes_only_its_scope_and_writes_only_differences(
    spark, rows, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, KEY)
    table.create(
        rows((1, 1, 0, "same"), (1, 2, 0, "old"), (1, 3, 0, "gone"), (2, 1, 0, "other"))
    )
    replacement_df = rows((1, 1, 0, "same"), (1, 2, 0, None), (1, 4, 0, "added"))
    for expected_changes in (3, 0):
        table.replace(replacement_df.select("owner"), replacement_df)
        assert content(table.read()) == content(replacement_df) + [(2, 1, 0, "other")]
        assert read_published(spark, str(tmp_path)).count() == expected_changes


def test_deleted_row_stays_deleted_after_compaction(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, KEY, fan_in=2)
    table.create(rows(*[(owner, 1, owner, "stored") for owner in range(5000)]))
    table.upsert(rows((1, 1, 0, "changed")))
    table.replace(rows((2, 0, 0, "")).select("owner"), rows())
    table.upsert(rows((3, 1, 0, "changed")))
    assert content(table.read().where("owner < 4")) == [
        (0, 1, 0, "stored"),
        (1, 1, 0, "changed"),
        (3, 1, 0, "changed"),
    ]


def test_single_match_read_prunes_other_range_partitions(spark, tmp_path):
    df = spark.range(40).select(
        F.shiftleft(F.col("id") % 10, 22).alias("match_id"), "id"
    )
    table = KeyedTable(spark, str(tmp_path), df.schema.toDDL(), df.columns)
    table.create(df.where("id < 30"))
    table.upsert(df.where("id >= 20"))
    scoped_df = table.read(df.where("id = 3").select("match_id"))
    assert sorted(row.id for row in scoped_df.collect()) == [3, 13, 23, 33]
    assert {Path(file).parent.name for file in scoped_df.inputFiles()} == {
        "matches=22-3"
    }
    assert table.read().count() == 40

    narrow_range_session = spark.newSession()
    narrow_range_session.conf.set(tables.RANGE_BITS_SETTING, "4")
    reopened_table = KeyedTable(
        narrow_range_session, str(tmp_path), df.schema.toDDL(), df.columns
    )
    assert (
        reopened_table.read(
            narrow_range_session.range(3 << 22, (3 << 22) + 1).toDF("match_id")
        ).count()
        == 4
    )


def test_read_from_offset_avoids_full_scan_of_long_match(spark, tmp_path):
    long_match_length = 1_000_000
    num_short_matches = 100
    long_match_df = spark.range(long_match_length).select(
        F.lit(51).cast("long").alias("match_id"), F.col("id").alias("seq")
    )
    short_matches_df = spark.range(num_short_matches * 10).selectExpr(
        "id div 10 * 2", "id % 10"
    )
    table_args = str(tmp_path), long_match_df.schema.toDDL(), long_match_df.columns
    KeyedTable(spark, *table_args).create(
        long_match_df.union(short_matches_df).orderBy(F.xxhash64("match_id", "seq"))
    )

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = KeyedTable(session, *table_args)
    starts = {51: long_match_length - 2} | {
        2 * i: i % 10 for i in range(num_short_matches)
    }
    result_df = table.read_from(
        session.createDataFrame(list(starts.items()), "match_id bigint, start bigint")
    )
    ends = dict.fromkeys(starts, 10) | {51: long_match_length}
    assert content(result_df) == [
        (match, seq)
        for match in sorted(starts)
        for seq in range(starts[match], ends[match])
    ]
    assert 0 < count_scanned_rows(result_df) < long_match_length / 5
    assert (
        content(
            table.read_from(
                session.createDataFrame([], "match_id bigint, start bigint")
            )
        )
        == []
    )


def test_append_table_compacts_history_and_supports_as_of_reads(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "match_id bigint")
    for batch_id in [*range(17), 15]:
        table.append(spark.range(batch_id, batch_id + 1).toDF("match_id"), batch_id)
    match_ranges = tables.MatchRanges.of(spark.range(5, 99).toDF("match_id"))
    assert len(VersionedFolder(spark, str(tmp_path)).current()) == 2
    for before in (15, 17):
        assert content(table.read(match_ranges, before)) == [
            (match_id,) for match_id in range(5, before)
        ]


def test_cleanup_deletes_only_previously_compacted_versions_written_by_this_process(
    spark, rows, tmp_path
):
    def get_version_numbers() -> list[int]:
        return [
            version.number
            for version in VersionedFolder(spark, str(tmp_path)).versions()
        ]

    table = KeyedTable(spark, str(tmp_path), SCHEMA, KEY, fan_in=2)
    table.create(rows((1, 0, 0, "row")))
    (tmp_path / "00000001-00000001-earlier").mkdir()
    (tmp_path / "00000001-00000001-earlier" / "_COMMITTED").touch()
    for version_number in range(2, 6):
        assert get_version_numbers() == list(range(version_number))
        table.upsert(rows((1, version_number, 0, "row")))
    assert get_version_numbers() == [0, 1, 3, 4, 5]
    assert [row[1] for row in content(table.read(before=5))] == [0, 2, 3, 4]


def test_checkpointer_deletes_only_superseded_checkpoints(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.advance(spark.range(3))
    files = [Path(urlparse(file).path) for file in first_df.inputFiles()]
    assert content(
        checkpointer.advance(first_df.select((F.col("id") + 1).alias("id")))
    ) == [(1,), (2,), (3,)]
    assert files and not any(file.exists() for file in files)
