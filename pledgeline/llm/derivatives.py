"""Generate a metadata record (WAT) and a plain-text record (WET) for each response in a web archive.

Each response is parsed once in Python. Spark SQL renders the text, serializes the JSON, and builds the records with
their IDs and digests. No shuffle is required.

Both derivatives reference the response in `WARC-Refers-To` and each other in `WARC-Concurrent-To`. The metadata
includes every WARC and HTTP header in order, the declared digests, and whether the content matches those digests.
"""

import base64
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pledgeline.llm.html_text import BLOCK_LIST_TYPE, extract_blocks, render_blocks
from pledgeline.llm.html_tree import Page
from pledgeline.llm.warc import build_record, digest, record_id
from pledgeline.llm.words import text_slices

# Decompression stops once a body exceeds this size, and the error is reported in `problem`.
MAX_DECOMPRESSED_BYTES = 1 << 27

_HEADERS_TYPE = pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))
_RESPONSE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            (
                "refers_to",
                "target_uri",
                "date",
                "block_digest",
                "payload_digest",
                "problem",
            ),
            pa.string(),
        ),
        "digests_match": pa.bool_(),
        "warc_headers": _HEADERS_TYPE,
        "status_line": pa.string(),
        "http_headers": _HEADERS_TYPE,
        "payload_length": pa.int64(),
        "title": pa.string(),
        "metas": _HEADERS_TYPE,
        "links": pa.list_(pa.struct({"tag": pa.string(), "url": pa.string()})),
        "blocks": BLOCK_LIST_TYPE,
    }
)

_BLANK_LINE = re.compile(rb"\n\r?\n")
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,8})[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build WAT and WET records, one per output row, from the responses in the binary `record` column.

    Output columns are `warc_type` (`metadata` or `conversion`), `record_id`, `refers_to`, `concurrent_to`,
    `target_uri`, `source_block_digest`, `source_payload_digest`, `block_digest`, `problem` and the new `record`,
    which can be written with `write_records`. Digests missing from a response are computed.

    Every response produces a metadata record. Responses with a readable HTML or plain-text body, even an empty
    one, also produce a conversion record. Null or malformed records produce a metadata record with `problem` set.
    Other record types are skipped. IDs are deterministic, so duplicate responses produce identical derivatives.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in text_slices(batch["record"]):
                responses = filter(
                    None, map(_parse_response, batch["record"][batch_slice].to_pylist())
                )
                yield pa.RecordBatch.from_pylist(list(responses), _RESPONSE_SCHEMA)

    def build_derivative(
        warc_type: str, concurrent_to: Column, content_type: str, block: Column
    ) -> Column:
        return F.struct(
            F.lit(warc_type).alias("warc_type"),
            F.col(f"{warc_type}_id").alias("record_id"),
            concurrent_to.alias("concurrent_to"),
            F.lit(content_type).alias("content_type"),
            block.cast("binary").alias("block"),
        )

    key_cols = [
        F.col(name) for name in ("refers_to", "target_uri", "date", "block_digest")
    ]
    responses_df = (
        records.select("record")
        .mapInArrow(parse_batches, from_arrow_schema(_RESPONSE_SCHEMA))
        .withColumns(
            {
                "metadata_id": record_id(F.lit("metadata"), *key_cols),
                "conversion_id": F.when(
                    F.isnotnull("blocks"), record_id(F.lit("conversion"), *key_cols)
                ),
            }
        )
    )
    derivative_structs = F.array(
        build_derivative(
            "metadata",
            F.col("conversion_id"),
            "application/json",
            _build_metadata_json(),
        ),
        build_derivative(
            "conversion",
            F.col("metadata_id"),
            "text/plain; charset=utf-8",
            render_blocks(F.col("blocks")),
        ),
    )
    derivatives_df = (
        responses_df.select("*", F.inline(derivative_structs))
        .where("record_id IS NOT NULL")
        .withColumnsRenamed(
            {
                "block_digest": "source_block_digest",
                "payload_digest": "source_payload_digest",
            }
        )
        .withColumn("block_digest", digest(F.col("block")))
    )
    header_cols = {
        "WARC-Type": "warc_type",
        "WARC-Record-ID": "record_id",
        "WARC-Date": "date",
        "WARC-Target-URI": "target_uri",
        "WARC-Refers-To": "refers_to",
        "WARC-Concurrent-To": "concurrent_to",
        "WARC-Block-Digest": "block_digest",
        "Content-Type": "content_type",
    }
    return derivatives_df.select(
        *("warc_type", "record_id", "refers_to", "concurrent_to", "target_uri"),
        *("source_block_digest", "source_payload_digest", "block_digest", "problem"),
        build_record(
            {name: F.col(column) for name, column in header_cols.items()},
            F.col("block"),
        ).alias("record"),
    )


def _build_metadata_json() -> Column:
    return F.expr("""to_json(named_struct('Envelope', named_struct(
            'Format', 'WARC',
            'WARC-Headers', warc_headers,
            'Block-Digest', block_digest,
            'Digests-Match', digests_match,
            'Problem', problem,
            'HTTP-Response-Metadata', named_struct(
                'Status-Line', status_line,
                'Headers', http_headers,
                'Entity-Length', payload_length,
                'Entity-Digest', payload_digest,
                'HTML-Metadata', named_struct('Title', title, 'Metas', metas, 'Links', links)))),
        map('ignoreNullFields', 'true'))""")


def _parse_message(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Split a WARC record or HTTP message into its start line, headers and body."""
    head, *body = _BLANK_LINE.split(data, 1)
    start_line, *lines = head.decode(errors="replace").split("\n")
    headers: list[tuple[str, str]] = []
    for line in lines:
        if headers and line.startswith((" ", "\t")):
            headers[-1] = headers[-1][0], f"{headers[-1][1]} {line.strip()}"
        elif line.strip():
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return start_line.strip(), headers, b"".join(body)


def _parse_response(record: bytes | None) -> dict | None:
    """Parse a response into a `_RESPONSE_SCHEMA` row. Return None for other WARC record types."""
    version, warc_headers, block = _parse_message(record or b"")
    if not version.startswith("WARC/"):
        return {
            "problem": "not a WARC record",
            "block_digest": _verify_digest(None, record or b"")[0],
        }
    headers = {name.lower(): value for name, value in reversed(warc_headers)}
    if headers.get("warc-type", "").lower() != "response":
        return None

    status_line, http_headers, payload = (
        _parse_message(block) if block.startswith(b"HTTP/") else (None, [], block)
    )
    block_digest, block_matches = _verify_digest(
        headers.get("warc-block-digest"), block
    )
    payload_digest, payload_matches = _verify_digest(
        headers.get("warc-payload-digest"), payload
    )
    row = {
        "refers_to": headers.get("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "block_digest": block_digest,
        "payload_digest": payload_digest,
        "digests_match": block_matches and payload_matches,
        "problem": (
            None
            if headers.get("content-length", "").lstrip("0") == str(len(block) or "")
            else "wrong length"
        ),
        "warc_headers": warc_headers,
        "status_line": status_line,
        "http_headers": http_headers,
        "payload_length": len(payload),
    }
    try:
        return row | _extract_content(
            {name.lower(): value.lower() for name, value in reversed(http_headers)},
            payload,
        )
    except (ValueError, zlib.error) as error:
        return row | {"problem": f"unreadable body: {error}"}


def _verify_digest(declared: str | None, data: bytes) -> tuple[str, bool]:
    """Return the declared digest (or a computed SHA-1 if missing) and whether the data matches it."""
    algorithm, _, expected = (declared or "sha1").partition(":")
    if (algorithm := algorithm.lower().replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        return declared, False
    actual = hashlib.new(algorithm, data).digest()
    actual_base32 = base64.b32encode(actual).decode().rstrip("=")
    if not declared:
        return f"sha1:{actual_base32}", True
    return declared, expected.upper().rstrip("=") in (
        actual_base32,
        actual.hex().upper(),
    )


def _extract_content(headers: dict[str, str], payload: bytes) -> dict:
    """Extract text blocks from a payload, plus the title, meta tags and links if it is HTML."""
    content_type = headers.get("content-type") or (
        "text/html" if payload[:256].lstrip().startswith(b"<") else ""
    )
    if not content_type.startswith(("text/html", "application/xhtml", "text/plain")):
        return {}
    text = _decode_text(_decode_payload(headers, payload), content_type)
    if content_type.startswith("text/plain"):
        return {"blocks": [(0, "", [[text]])]}

    page = Page(text)
    titles, metas, links = [], [], []
    for element in page.elements:
        attributes = element.attributes
        if element.tag == "title":
            titles.append(" ".join("".join(element.children).split()))
        elif element.tag == "meta" and "content" in attributes:
            name = (
                attributes.get("name")
                or attributes.get("property")
                or attributes.get("http-equiv")
            )
            metas.append((name, attributes["content"]))
        elif attributes and (url := attributes.get("href") or attributes.get("src")):
            links.append((element.tag, url))
    return {
        "title": next(iter(titles), None),
        "metas": metas,
        "links": links,
        "blocks": extract_blocks(page),
    }


def _decode_payload(headers: dict[str, str], payload: bytes) -> bytes:
    """Decode a payload's HTTP transfer and content encodings."""
    if "chunked" in headers.get("transfer-encoding", "") and _CHUNK_HEADER.match(
        payload
    ):
        chunks, pos = [], 0
        while (chunk_header := _CHUNK_HEADER.match(payload, pos)) and (
            size := int(chunk_header[1], 16)
        ):
            chunks.append(
                payload[chunk_header.end() : (pos := chunk_header.end() + size)]
            )
        payload = b"".join(chunks)
    encoding = headers.get("content-encoding") or "identity"
    if encoding == "identity":
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    is_raw_deflate = encoding == "deflate" and not payload.startswith(b"\x78")
    decompressor = zlib.decompressobj(
        -zlib.MAX_WBITS if is_raw_deflate else 32 + zlib.MAX_WBITS
    )
    body = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES + 1)
    if len(body) > MAX_DECOMPRESSED_BYTES:
        raise ValueError(f"more than {MAX_DECOMPRESSED_BYTES} bytes when unpacked")
    return body


def _decode_text(body: bytes, content_type: str) -> str:
    """Decode text using the byte order mark, header charset or in-page charset, in that order. Default to UTF-8."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        body[:1024].decode("latin-1")
    )
    charset = (
        charset_match[1].lower()
        if charset_match and not body.startswith(codecs.BOM_UTF8)
        else "utf-8"
    )
    try:
        if charset != "utf-8":
            # Browsers treat ISO-8859-1 and US-ASCII as Windows-1252.
            body = body.decode(
                "cp1252" if charset in ("iso-8859-1", "us-ascii") else charset,
                "replace",
            ).encode()
    except (LookupError, UnicodeError):
        pass
    return body.decode("utf-8-sig", "replace")
