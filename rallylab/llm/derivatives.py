"""Derive a metadata record and a plain-text conversion record from each WARC response.

Both reference the response in ``WARC-Refers-To``, copy its target URI, date and digests, and have their own block
digest. The metadata record contains all WARC and HTTP headers of the response, and the id of the conversion record.
Record ids are deterministic, so task retries and reruns produce identical records. No shuffle is required.
"""

import base64
import hashlib
import json
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylab.llm import warc
from rallylab.llm.texts import split_batches_by_bytes
from rallylab.llm.web_pages import HttpResponse, headers_to_dict, parse_header_fields

COPIED_HEADERS = ("WARC-Target-URI", "WARC-Date")

# Maps each header of a derived record to the response header it is copied from.
_REFERENCE_HEADERS = {
    "WARC-Refers-To": "warc-record-id",
    "WARC-Source-Block-Digest": "warc-block-digest",
    "WARC-Source-Payload-Digest": "warc-payload-digest",
    "WARC-Truncated": "warc-truncated",
}
_HTML_CONTENT_TYPES = ("", "text/html", "application/xhtml+xml")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


def _compute_digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _verify_digest(digest: str | None, content: bytes) -> bool | None:
    """Return whether a hex or Base32 ``algorithm:value`` digest matches, or None if it is missing or unsupported."""
    algorithm, _, expected = (
        (digest or "").lower().replace("-", "").rstrip("=").partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, content).digest()
    return expected == actual.hex() or expected == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _extract_content(
    response: HttpResponse, max_inflated_bytes: int | None
) -> tuple[str | None, dict]:
    """Return the text of a response, or None if it has none, and the metadata fields describing its content."""
    is_html = response.media_type in _HTML_CONTENT_TYPES
    if not (is_html or response.media_type.startswith("text/")):
        return None, {}
    try:
        content = response.content(max_inflated_bytes)
    except ValueError as error:
        return None, {"Error": str(error)}
    error_fields = {"Error": content.flaw} if content.flaw else {}
    if not is_html:
        return content.text(), error_fields
    page = content.page()
    return page.text, {
        "Title": page.title,
        "Metas": page.metas,
        "Links": page.links,
        **error_fields,
    }


def derive_from_response(
    head: str,
    block: bytes,
    error: str | None = None,
    copied_headers: Sequence[str] = COPIED_HEADERS,
    max_inflated_bytes: int | None = None,
) -> Iterator[tuple[str, bytes]]:
    """Yield ``(head, block)`` for each record derived from one response. ``error`` is its read error, if any."""
    header_fields = parse_header_fields(head)
    response = HttpResponse(block)
    source_headers = headers_to_dict(header_fields)
    digest_checks = {
        "Block-Digest-Matches": _verify_digest(
            source_headers.get("warc-block-digest"), block
        ),
        "Payload-Digest-Matches": _verify_digest(
            source_headers.get("warc-payload-digest"), response.payload
        ),
    }
    id_seed = head + _compute_digest(block)

    def make_record_id(warc_type: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, warc_type + id_seed).urn}>"

    source_headers["warc-record-id"] = source_headers.get(
        "warc-record-id"
    ) or make_record_id("response")
    source_headers["warc-block-digest"] = source_headers.get(
        "warc-block-digest"
    ) or _compute_digest(block)
    source_headers["warc-payload-digest"] = source_headers.get(
        "warc-payload-digest"
    ) or _compute_digest(response.payload)
    text, content_metadata = _extract_content(response, max_inflated_bytes)
    if error or (text is not None and "Error" in content_metadata):
        source_headers.setdefault("warc-truncated", "unspecified")
    header_mapping = {
        name: name.lower() for name in copied_headers
    } | _REFERENCE_HEADERS
    shared_headers = "".join(
        [
            f"{name}: {source_headers[key]}\r\n"
            for name, key in header_mapping.items()
            if key in source_headers
        ]
    )

    def build_record(
        warc_type: str, record_id: str, media_type: str, text: str
    ) -> tuple[str, bytes]:
        content = text.encode(errors="replace")
        return (
            f"WARC/1.1\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: {record_id}\r\n{shared_headers}"
            f"WARC-Block-Digest: {_compute_digest(content)}\r\nContent-Type: {media_type}\r\nContent-Length: {len(content)}\r\n"
        ), content

    conversion_id = None if text is None else make_record_id("conversion")
    metadata = {
        "WARC-Headers": header_fields,
        "HTTP-Status": response.status,
        "HTTP-Headers": response.fields,
        "Payload-Length": len(response.payload),
        **digest_checks,
        **content_metadata,
        **({"Record-Error": error} if error else {}),
        "Conversion-Record-ID": conversion_id,
    }
    yield build_record(
        "metadata", make_record_id("metadata"), "application/json", json.dumps(metadata)
    )
    if conversion_id:
        yield build_record(
            "conversion", conversion_id, "text/plain; charset=utf-8", text
        )


def derive_records(
    records: DataFrame,
    copied_headers: Sequence[str] = COPIED_HEADERS,
    error_col: str | None = None,
    max_inflated_bytes: int | None = None,
) -> DataFrame:
    """Derive metadata and conversion records from each response in ``records``, carrying over ``copied_headers``.

    Other record types and rows with a null head are skipped. Content that is not text or cannot be decompressed
    produces only a metadata record, in the latter case with an ``Error``. A null or empty block converts to empty
    text, and pages are converted in full regardless of length. A missing id or digest is computed; a mismatched
    digest is kept and reported in the metadata. Duplicate rows produce duplicate records. Other columns are ignored,
    and empty input produces empty output.

    For a corrupt or truncated response, the recoverable content is converted and the derived records are marked
    ``WARC-Truncated``. ``error_col`` names the column in which the reader reported such errors.
    ``max_inflated_bytes`` guards against decompression bombs in untrusted crawls: if set, content whose decompressed
    size exceeds it produces only a metadata record, with an ``Error`` giving the reason.
    """

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "block"):
            rows = zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            )
            derived = (
                record
                for row in rows
                for record in derive_from_response(
                    *row, copied_headers, max_inflated_bytes
                )
            )
            heads, blocks = zip(*derived)
            yield pa.record_batch({"head": heads, "block": blocks})

    responses = records.where(F.lower(F.trim(warc.header("WARC-Type"))) == "response")
    sanitized_cols = F.make_valid_utf8("head").alias("head"), F.coalesce(
        "block", F.lit(b"")
    ).alias("block")
    error = (
        (F.col(error_col) if error_col else F.lit(None)).cast("string").alias("error")
    )
    return responses.select(*sanitized_cols, error).mapInArrow(
        derive_partition, warc.RECORD_SCHEMA
    )


def parse_derived_records(derived: DataFrame) -> DataFrame:
    """Parse derived records into reference and digest columns, plus ``digest_ok``, ``head`` and ``content``."""
    column_to_header = {
        "warc_type": "WARC-Type",
        "record_id": "WARC-Record-ID",
        "refers_to": "WARC-Refers-To",
        "target_uri": "WARC-Target-URI",
        "source_block_digest": "WARC-Source-Block-Digest",
        "source_payload_digest": "WARC-Source-Payload-Digest",
        "block_digest": "WARC-Block-Digest",
    }
    return derived.select(
        *[
            warc.header(header).alias(column)
            for column, header in column_to_header.items()
        ],
        "head",
        "block",
    ).select(
        *column_to_header,
        (
            F.col("block_digest") == F.concat(F.lit("sha256:"), F.sha2("block", 256))
        ).alias("digest_ok"),
        "head",
        F.col("block").cast("string").alias("content"),
    )
