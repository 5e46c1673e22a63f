"""All URLs, pages and corrupt files in these tests are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import random
import runpy
import zlib
from html.parser import HTMLParser

import pytest

from rallylab.llm import derivatives, queries, warc, web_pages
from rallylab.sources.tables import read_published
from tests.llm.corpora import sorted_tuples, prose, table

PAGE_HTML = (
    '<!DOCTYPE html><html><head><title> A &amp; B </title><meta name=robots content="none"><style>p{}</style>'
    '<script>var t="</p>";</script></head><body><!-- <p>gone</p> --><h1>Caf&eacute;</h1>'
    "<p>one <b>bo</b>ld\n <a title=\"a > b\" HREF='/x?a=1&amp;b=2'>link</a><br>1 < 2<pre>x\ny</pre><img src=i.png>"
)
EXPECTED_TEXT = "Café\none bold link\n1 < 2\nx\ny"


def make_response(
    record_number, body, *http_headers, warc_type="response", digest=None
):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    header = (
        f"WARC/1.0\r\nwarc-type: {warc_type}\r\nWARC-Record-ID: <urn:test:{record_number}>\r\n"
        f"WARC-Date: 2024-05-06T07:08:09Z\r\nWARC-Target-URI: http://example.com/{record_number}\r\n"
        f"X-Note: first\r\nX-Note: folded\r\n line\r\n"
        f"WARC-Block-Digest: sha1:{digest or base64.b32encode(hashlib.sha1(block).digest()).decode()}\r\n"
        f"Content-Length: {len(block)}\r\n"
    )
    return header, block


def derive_metadata_and_text(*record):
    metadata, *conversion = [
        block for _, block in derivatives.derive_from_response(*record)
    ]
    return json.loads(metadata), conversion[0].decode() if conversion else None


def test_parse_page_extracts_text_title_meta_tags_and_links():
    links = [{"tag": "a", "url": "/x?a=1&b=2"}, {"tag": "img", "url": "i.png"}]
    assert web_pages.parse_page(PAGE_HTML) == (
        EXPECTED_TEXT,
        "A & B",
        [{"name": "robots", "content": "none"}],
        links,
    )


@pytest.mark.parametrize("opening", ["<!--", "<script>", "<a href='", "<a b=", "<p "])
def test_unclosed_markup_is_parsed_in_linear_time(opening):
    assert web_pages.parse_page("kept" + opening * 100_000).text == "kept"


@pytest.mark.parametrize(
    "body, headers, text",
    [
        (
            "<p>é".encode("latin-1"),
            ["Content-Type: text/html; charset=ISO-8859-1"],
            "é",
        ),
        ("<meta charset='koi8-r'>ж".encode("koi8-r"), [], "ж"),
        ("<p>é".encode("utf-16"), ["Content-Type: text/html; charset=utf-8"], "é"),
        (b"\xffok", ["Content-Type: text/html; charset=nonsense"], "\ufffdok"),
        (b"2\r\nab\r\n1;x=y\r\nc\r\n0\r\n\r\n", ["Transfer-Encoding: chunked"], "abc"),
        (b"<p>joined", ["Transfer-Encoding: chunked"], "joined"),
        (gzip.compress(b"<p>packed"), ["Content-Encoding: gzip"], "packed"),
        (
            gzip.compress(b"<p>two") + gzip.compress(b" parts") + b"\r\n",
            ["Content-Encoding: gzip"],
            "two parts",
        ),
        (zlib.compress(b"<p>wrapped"), ["Content-Encoding: deflate"], "wrapped"),
        (zlib.compress(b"<p>bare")[2:-4], ["Content-Encoding: deflate"], "bare"),
        (b"x", ["Content-Encoding: unknown"], None),
        (f"ж<!--{' ' * 5000}--><meta charset=koi8-r>".encode("koi8-r"), [], "ж"),
        (
            b"\xe9<meta http-equiv=Content-Type content='text/html; charset=latin1'>",
            [],
            "é",
        ),
        (
            "é<script>charset='koi8-r'</script><meta charset=hex><meta charset=utf-16>".encode(),
            [],
            "é",
        ),
        (b"a <b>", ["Content-Type: text/plain"], "a <b>"),
        (b"\x89PNG", ["Content-Type: image/png"], None),
        (b"\xff\xff", ["Content-Encoding: gzip"], None),
    ],
)
def test_content_is_decoded(body, headers, text):
    assert derive_metadata_and_text(*make_response(1, body, *headers))[1] == text


def test_mismatched_digest_is_preserved_and_reported():
    record = make_response(1, b"x", digest="WRONG")
    assert derive_metadata_and_text(*record)[0]["Block-Digest-Matches"] is False
    assert all(
        "WARC-Source-Block-Digest: sha1:WRONG\r\n" in header
        for header, _ in derivatives.derive_from_response(*record)
    )


def test_derived_records_preserve_lineage_after_round_trip(spark, tmp_path):
    page = make_response(1, PAGE_HTML.encode(), "Set-Cookie: a", "Set-Cookie: b")
    large_page = make_response(2, b"<p>word " * 600_000)
    record_without_id = ("WARC/1.1\r\nWARC-Type: response\r\n", None)
    rows = [
        page,
        page,
        large_page,
        record_without_id,
        make_response(3, b"x", warc_type="request"),
        (None, b"x"),
    ]

    derived_df = derivatives.derive_records(
        table(spark, rows, warc.RECORD_SCHEMA, clashing=True)
    )
    files_df = warc.write_archives(derived_df, str(tmp_path), bytes_per_file=1)
    stored_df = warc.read_archives(warc.list_archives(spark, str(tmp_path)))
    actual = derivatives.parse_derived_records(stored_df).collect()

    assert (
        files_df.count() == len(actual) == 8
        and len({row.record_id for row in actual}) == 6
    )
    assert sorted_tuples(
        (row.head, row.content.encode()) for row in actual
    ) == sorted_tuples(derived_df.collect())
    assert all(
        row.digest_ok and row.refers_to and row.source_payload_digest for row in actual
    )
    by_uri_and_type = {(row.target_uri, row.warc_type): row for row in actual}
    conversion, metadata = (
        by_uri_and_type["http://example.com/1", warc_type]
        for warc_type in ("conversion", "metadata")
    )
    metadata_fields = json.loads(metadata.content)
    assert (
        conversion.content == EXPECTED_TEXT
        and conversion.refers_to == metadata.refers_to == "<urn:test:1>"
    )
    assert (
        conversion.source_block_digest in page[0]
        and "WARC-Date: 2024-05-06T07:08:09Z\r\n" in conversion.head
    )
    assert (
        metadata_fields["Conversion-Record-ID"] == conversion.record_id
        and metadata_fields["Block-Digest-Matches"]
    )
    assert metadata_fields["HTTP-Headers"] == [["Set-Cookie", "a"], ["Set-Cookie", "b"]]
    assert [
        value for name, value in metadata_fields["WARC-Headers"] if name == "X-Note"
    ] == ["first", "folded line"]
    assert (
        by_uri_and_type["http://example.com/2", "conversion"].content.count("word")
        == 600_000
    )
    assert by_uri_and_type[None, "conversion"].content == ""


def test_parser_reports_corrupt_records_and_continues():
    header, block = make_response(1, b"WARC/1.0\r\n\r\ninside")
    valid_record = header.encode() + b"\r\n" + block + b"\r\n\r\n"

    def get_parse_errors(data):
        return [error for *_, error in warc.parse_records(io.BytesIO(data))]

    corrupt_archive = (
        valid_record
        + b"noise\nnoise\n"
        + valid_record
        + b"WARC/1.0\r\n\r\nx\r\n"
        + valid_record[:-9]
    )
    assert get_parse_errors(corrupt_archive) == [
        None,
        "bytes outside a record",
        None,
        "no content length",
        "cut off",
    ]
    assert get_parse_errors(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:-30]
    ) == [None, "damaged compression"]
    assert get_parse_errors(b"") == []


def make_record_bytes(record_number, body):
    header, block = make_response(record_number, body)
    return header.encode() + b"\r\n" + block + b"\r\n\r\n"


@pytest.mark.parametrize("words", [20, 40_000])
@pytest.mark.parametrize(
    "damaged, place", [(3, -6), (3, -1), (3, 0), (3, 200), (0, 0), (99, 200), (3, None)]
)
def test_corrupt_gzip_member_loses_only_one_record(words, damaged, place):
    rng = random.Random(words)
    members = [
        gzip.compress(
            make_record_bytes(n, prose(rng, words if n == damaged else 50).encode())
        )
        for n in range(100)
    ]
    corrupt_member = bytearray(members[damaged])
    if place is None:
        del corrupt_member[len(corrupt_member) // 2 :]
    else:
        corrupt_member[place] ^= 0x55
    members[damaged] = corrupt_member

    records = list(
        warc.parse_records(io.BytesIO(b"".join(members) + bytes(99)), "crawl.warc.gz")
    )

    valid_records = [
        header.encode() + b"\r\n" + block + b"\r\n\r\n"
        for header, block, error in records
        if not error
    ]
    assert valid_records == [
        gzip.decompress(member) for member in members if member is not corrupt_member
    ]
    assert len(records) == 100 and records[damaged][2] == "damaged compression"


def test_truncated_body_is_partially_converted_and_flagged():
    text = " ".join(prose(random.Random(0), 20_000).split())
    record = make_response(
        1, gzip.compress(text.encode())[:9000], "Content-Encoding: gzip"
    )
    metadata, converted = derive_metadata_and_text(*record)
    assert (
        metadata["Error"] == "compressed content is cut off"
        and 9000 < len(converted)
        and text.startswith(converted)
    )
    assert all(
        "WARC-Truncated: unspecified\r\n" in header
        for header, _ in derivatives.derive_from_response(*record)
    )


def test_decompression_size_limit_is_opt_in():
    size = (1 << 28) + (1 << 24)
    record = make_response(
        1, gzip.compress(b" " * (1 << 24), 1) * 17, "Content-Encoding: gzip"
    )
    assert len(web_pages.HttpResponse(record[1]).content().data) == size
    [(_, metadata)] = derivatives.derive_from_response(*record, max_inflated_bytes=1000)
    assert json.loads(metadata)["Error"] == "content unpacks to more than 1000 bytes"


def test_derive_archives_reports_corrupt_records_and_flags_truncated_output(
    spark, tmp_path
):
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "a.warc").write_bytes(
        make_record_bytes(1, b"<p>whole") + make_record_bytes(2, b"<p>cut off")[:-8]
    )
    (tmp_path / "crawl" / "b.warc.gz").write_bytes(
        b"noise" + gzip.compress(make_record_bytes(3, b"<p>found"))
    )

    output_df = warc.read_archives(
        queries.derive_archives(spark, f"{tmp_path}/crawl", f"{tmp_path}/out")
    )

    conversions = (
        derivatives.parse_derived_records(output_df)
        .where("warc_type = 'conversion'")
        .collect()
    )
    assert {row.content: "WARC-Truncated" in row.head for row in conversions} == {
        "whole": False,
        "cut": True,
        "found": False,
    }
    error_rows = sorted(read_published(spark, f"{tmp_path}/out/damage").collect())
    assert [row[1:] for row in error_rows] == [
        ("<urn:test:2>", "cut off"),
        (None, "damaged compression"),
    ]


class VisibleTextParser(HTMLParser):
    def __init__(self, page):
        super().__init__()
        self.text, self.hidden = "", False
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.hidden = tag in ("script", "style", "title")

    def handle_endtag(self, tag):
        self.hidden = False

    def handle_data(self, data):
        self.text += "" if self.hidden else data


def test_extracted_text_matches_stdlib_html_parser(spark, small_logs):
    pages = [
        row.html
        for row in queries.read_corpus(spark, small_logs, "pages").dropna().collect()
    ]
    converted = [
        "".join(derive_metadata_and_text(*make_response(1, page.encode()))[1].split())
        for page in [PAGE_HTML, *pages]
    ]
    assert len(pages) > 10 and converted == [
        "".join(VisibleTextParser(page).text.split()) for page in [PAGE_HTML, *pages]
    ]


def test_derive_archives_runs_from_cli(spark, tmp_path, monkeypatch):
    header, block = make_response(1, PAGE_HTML.encode())
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "a.warc").write_bytes(
        header.encode() + b"\r\n" + block + b"\r\n\r\n"
    )
    monkeypatch.setattr(
        "sys.argv",
        ["llm", "derive_archives", f"{tmp_path}/crawl", "--out-dir", f"{tmp_path}/out"],
    )
    runpy.run_module("rallylab.llm", run_name="__main__")
    [output_path] = tmp_path.glob("out/*/files/*.warc.gz")
    assert gzip.decompress(output_path.read_bytes()).endswith(
        f"\r\n\r\n{EXPECTED_TEXT}\r\n\r\n".encode()
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    files_df = warc.write_archives(
        derivatives.derive_records(table(spark, [], warc.RECORD_SCHEMA)), str(tmp_path)
    )
    assert warc.read_archives(files_df).collect() == []
