"""HTTP response and HTML page parsers. Both tolerate malformed input and run in linear time."""

import codecs
import html
import io
import math
import re
import zlib
from typing import NamedTuple

_COMPRESSIONS = ("gzip", "x-gzip", "deflate")
_GZIP_MAGIC = b"\x1f\x8b"
_INFLATE_CHUNK_BYTES = 1 << 14
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_HEADER_FIELD_PATTERN = re.compile(r"\n([^:\r\n]+):[ \t]*([^\r\n]*)")
_STATUS_LINE_PATTERN = re.compile(r"HTTP/[\d.]+ +(\d{3})")
_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
_CHUNK_HEADER_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*|\r?)\n"
)
_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# Elements that start a new line of text.
_BLOCK_TAG_NAMES = (
    "address article aside blockquote br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol option p pre section table td th tr ul"
)
_BLOCK_TAGS = frozenset(_BLOCK_TAG_NAMES.split())
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}

# Matches a comment, a non-rendered element or a tag. Each may be unterminated if the page is truncated.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|template|title)(?=[\s/>])[^>]*>?(.*?)(?:</\1\s*>|\Z)
    |(/?[a-z][^\s/>]*|[!?])([^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*)(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


def parse_header_fields(head: str) -> list[tuple[str, str]]:
    """Parse the (name, value) pairs after the first line of a WARC or HTTP header, preserving order and duplicates."""
    return _HEADER_FIELD_PATTERN.findall(
        _HEADER_FOLD_PATTERN.sub(" ", head) if "\n " in head or "\n\t" in head else head
    )


def headers_to_dict(fields: list[tuple[str, str]]) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value.strip() for name, value in reversed(fields)}


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body. Return it unchanged if it has no chunks: some crawlers decode it but keep the header."""
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(body, offset):
        offset = chunk_header.end() + int(chunk_header[1], 16)
        chunks.append(body[chunk_header.end() : offset])
    return b"".join(chunks) if chunks else body


def _inflate(compressed: bytes, max_bytes: float) -> tuple[bytes, str | None]:
    """Decompress multi-member gzip, zlib or raw deflate data. Return the recovered bytes and any error message."""
    header = int.from_bytes(compressed[:2], "big")
    is_zlib = header >> 8 & 15 == zlib.DEFLATED and header % 31 == 0
    wbits = (
        zlib.MAX_WBITS + 32
        if is_zlib or compressed.startswith(_GZIP_MAGIC)
        else -zlib.MAX_WBITS
    )
    output = io.BytesIO()
    decompressor = zlib.decompressobj(wbits)
    offset = 0
    while offset < len(compressed) and (
        not decompressor.eof or compressed.startswith(_GZIP_MAGIC, offset)
    ):
        decompressor = zlib.decompressobj(wbits) if decompressor.eof else decompressor
        chunk = compressed[offset : offset + _INFLATE_CHUNK_BYTES]
        try:
            output.write(decompressor.decompress(chunk))
        except zlib.error:
            return output.getvalue(), "compressed content is damaged"
        if output.tell() > max_bytes:
            raise ValueError(f"content unpacks to more than {max_bytes} bytes")
        offset += len(chunk) - len(decompressor.unused_data)
    return output.getvalue(), (
        None if decompressor.eof or not compressed else "compressed content is cut off"
    )


def _resolve_codec(charset: str | None) -> str | None:
    """Return the Python codec name for a charset, or None if it is unknown or cannot decode arbitrary bytes."""
    try:
        b"\xff".decode(charset or "", "replace")
        return codecs.lookup(charset).name
    except (LookupError, TypeError, ValueError):
        return None


class HttpResponse:
    """A parsed HTTP response. A block that does not start with ``HTTP/`` is treated entirely as payload."""

    def __init__(self, block: bytes):
        head, body = (
            [*_HEADER_END_PATTERN.split(block, 1), b""][:2]
            if block.startswith(b"HTTP/")
            else (b"", block)
        )
        head = head.decode("latin-1")
        status_match = _STATUS_LINE_PATTERN.match(head)
        self.status = int(status_match[1]) if status_match else None
        self.fields = parse_header_fields(head)
        self._headers = headers_to_dict(self.fields)
        self.payload = (
            _decode_chunked_body(body)
            if "chunked" in self._headers.get("transfer-encoding", "").lower()
            else body
        )
        self.media_type = (
            self._headers.get("content-type", "").partition(";")[0].strip().lower()
        )

    def content(self, max_inflated_bytes: int | None = None) -> "Content":
        """Decode the payload according to its Content-Encoding. Raise ValueError if it cannot be decoded."""
        encoding, data, error = (
            self._headers.get("content-encoding", "").lower(),
            self.payload,
            None,
        )
        if encoding in _COMPRESSIONS:
            data, error = _inflate(self.payload, max_inflated_bytes or math.inf)
        if (error and not data) or encoding not in ("", "identity", *_COMPRESSIONS):
            raise ValueError(f"cannot undo content encoding {encoding}")
        bom_codec = next(
            (name for bom, name in _BYTE_ORDER_MARKS.items() if data.startswith(bom)),
            None,
        )
        charset_match = _CHARSET_PATTERN.search(self._headers.get("content-type", ""))
        return Content(
            data, bom_codec or _resolve_codec(charset_match and charset_match[1]), error
        )


class Page(NamedTuple):
    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def _normalize_text(text: str) -> str:
    return " ".join(html.unescape(text).split())


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): html.unescape(a or b or c)
        for name, a, b, c in _ATTRIBUTE_PATTERN.findall(text)
    }


def parse_page(source: str) -> Page:
    """Extract the visible text (one line per block element), title, meta tag attributes and unresolved links."""
    leading_text, *parts = _MARKUP_PATTERN.split(source)
    lines, title, metas, links, in_pre = [[leading_text]], None, [], [], False
    for hidden_tag, content, tag, attributes, text in zip(*[iter(parts)] * 5):
        if tag:
            tag = tag.lower()
            if tag.lstrip("/") in _BLOCK_TAGS:
                in_pre = tag == "pre" or in_pre and tag != "/pre"
                lines.append([])
            elif tag == "meta":
                metas.append(_parse_attributes(attributes))
            elif tag in _LINK_ATTRIBUTES and (
                url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag])
            ):
                links.append({"tag": tag, "url": url})
        elif title is None and hidden_tag and hidden_tag.lower() == "title":
            title = _normalize_text(content)
        if text:
            text, *extra_lines = text.split("\n") if in_pre else [text]
            lines[-1].append(text)
            lines += [[line] for line in extra_lines]
    return Page(
        "\n".join(
            filter(None, [_normalize_text("".join(line)) for line in lines if line])
        ),
        title,
        metas,
        links,
    )


def _declared_charset(page: Page) -> str | None:
    """Return the non-UTF codec declared in a meta tag, if any. Tags that parsed as UTF-8 rule out UTF-16 and UTF-32."""
    for meta in page.metas:
        charset_match = meta.get(
            "http-equiv", ""
        ).lower() == "content-type" and _CHARSET_PATTERN.search(meta.get("content", ""))
        if codec := _resolve_codec(
            charset_match[1] if charset_match else meta.get("charset")
        ):
            return None if codec.startswith("utf") else codec
    return None


class Content(NamedTuple):
    """A response body, its ``charset`` from the BOM or header, and any decompression error as ``flaw``."""

    data: bytes
    charset: str | None
    flaw: str | None

    def text(self) -> str:
        return self.data.decode(self.charset or "utf-8", "replace")

    def page(self) -> Page:
        """Parse the body as HTML. Without a charset, assume UTF-8 and reparse if any meta tag declares another."""
        page = parse_page(self.text())
        meta_charset = None if self.charset else _declared_charset(page)
        return (
            parse_page(self.data.decode(meta_charset, "replace"))
            if meta_charset
            else page
        )
