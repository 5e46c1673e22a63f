"""Tests that split and whole-file reads return the same records. All archives, even corrupt ones, are synthetic."""

import gzip
import random
from collections import Counter
from itertools import accumulate

import pytest

from rallylab.llm import archive_parts, queries, warc
from rallylab.sources.tables import read_published
from tests.llm.corpora import prose
from tests.llm.test_warc import make_record_bytes

PART_BYTES = 3000


def uncompressed_gzip_member(record: bytes) -> bytes:
    """Return a gzip member that stores the record's bytes verbatim (compression level 0)."""
    return gzip.compress(record, 0)


def make_synthetic_archives() -> dict[str, list[bytes]]:
    """Map each file name to its byte segments. Segment boundaries are the valid split points."""
    rng = random.Random(0)
    records = [
        make_record_bytes(index, prose(rng, rng.randint(1, 150)).encode())
        for index in range(30)
    ]
    members = list(map(gzip.compress, records))
    bad_crc_member = members[7][:-6] + bytes([members[7][-6] ^ 1]) + members[7][-5:]
    warc_bytes = b"".join(records)
    return {
        "plain.warc": records,
        "members.warc.gz": members,
        "nested.warc": [
            *records[:8],
            make_record_bytes(99, b"".join(records[:12])),
            *records[8:16],
        ],
        "nested.warc.gz": [
            *members[:8],
            uncompressed_gzip_member(make_record_bytes(99, b"".join(members[:16]))),
            *members[8:16],
        ],
        "damaged.warc.gz": [
            *members[:7],
            bad_crc_member,
            *members[8:20],
            b"noise" * 1000,
            *members[20:],
        ],
        "cut_off.warc": [
            *records[:10],
            b"noise\n" * 1000,
            *records[10:15],
            records[15][:-40],
        ],
        "one_member.warc.gz": [uncompressed_gzip_member(warc_bytes)],
        "unaligned.warc.gz": [
            b"".join(
                uncompressed_gzip_member(warc_bytes[start : start + 2003])
                for start in range(0, len(warc_bytes), 2003)
            )
        ],
        "small.warc": records[:1],
        "empty.warc": [],
    }


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives")
    segments_by_file = make_synthetic_archives()
    for name, segments in segments_by_file.items():
        (archive_dir / name).write_bytes(b"".join(segments))
    listing = warc.list_archives(spark, str(archive_dir))
    return (
        segments_by_file,
        listing,
        archive_parts.split_archives(listing.union(listing), PART_BYTES),
    )


def test_parts_cover_each_file_and_align_with_record_boundaries(archives):
    segments_by_file, _, parts = archives
    all_parts = sorted(parts.collect())
    for name, segments in segments_by_file.items():
        file_parts = [part for part in all_parts if part.uri.endswith(f"/{name}")]
        boundaries = list(accumulate(map(len, segments), initial=0))
        assert [*[part.start for part in file_parts], boundaries[-1]] == [
            0,
            *[part.end for part in file_parts],
        ], name
        assert {part.start for part in file_parts} <= set(boundaries), name
        assert (len(file_parts) > 2) == (len(segments) > 1), name
        if name in ("plain.warc", "members.warc.gz"):
            assert max(part.end - part.start for part in file_parts) < 2 * PART_BYTES


def test_split_read_matches_whole_file_read_including_corrupt_records(archives):
    _, listing, parts = archives
    records = archive_parts.read_parts(parts)
    assert Counter(records.collect()) == Counter(warc.read_archives(listing).collect())


def test_derive_archives_splits_large_archive_across_tasks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "large.warc.gz").write_bytes(
        b"".join(make_synthetic_archives()["damaged.warc.gz"])
    )
    files = queries.derive_archives(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", part_bytes=PART_BYTES
    ).collect()
    assert len(files) > 2 and sum(file.records for file in files) == 2 * 29
    assert read_published(spark, f"{tmp_path}/out/damage").count() == 2


def test_empty_listing_returns_no_records(archives):
    _, listing, _ = archives
    assert (
        archive_parts.read_parts(
            archive_parts.split_archives(listing.limit(0))
        ).collect()
        == []
    )
