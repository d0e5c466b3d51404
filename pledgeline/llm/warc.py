"""Build, read and write web archive (WARC, ISO 28500) records as a binary column.

A `record` is a header, a blank line and a content block, without the two CRLFs that follow it in a file.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pledgeline.llm.spans import let
from pledgeline.llm.steps import use_small_batches

RECORD_END = "\r\n\r\n"
GZIP_BY_RECORD = "gzip-by-record"

_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*([0-9]{1,10})\s*$", re.IGNORECASE | re.MULTILINE
)
_BATCH_BYTES = 1 << 23
_RECORD_SCHEMA = pa.schema(
    {"file": pa.string(), "offset": pa.int64(), "record": pa.binary()}
)


def digest(data: Column) -> Column:
    """Return a digest in the conventional WARC format: `sha1:` followed by the Base32-encoded hash."""

    def hex_to_base32(hex_digest: Column) -> Column:
        parts = (
            F.lpad(F.conv(F.substring(hex_digest, pos, 10), 16, 32), 8, "0")
            for pos in range(1, 41, 10)
        )
        return F.translate(
            F.concat(*parts),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return F.concat(F.lit("sha1:"), let(F.sha1(data), hex_to_base32))


def record_id(*names: Column) -> Column:
    """Return a name-based UUID, so record ids are deterministic across reruns and task retries."""
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    template = "<urn:uuid:$1-$2-3$3-8$4-$5>"
    return F.regexp_replace(F.md5(F.concat_ws("\n", *names)), pattern, template)


def build_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Build a record from header fields and a binary content block.

    Null fields are omitted, and line breaks in field values are replaced with spaces.
    """
    lines = (
        F.concat(F.lit(f"{name}: "), F.translate(value, "\r\n", "  "))
        for name, value in fields.items()
    )
    length_header = F.concat(
        F.lit("Content-Length: "), F.length(block).cast("string"), F.lit(RECORD_END)
    )
    return F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, length_header).cast("binary"),
        block,
    )


def split_records(content: bytes) -> Iterator[tuple[int, bytes | None]]:
    """Yield the offset and bytes of each record in a file, which may be gzipped as a whole or per record.

    Offsets count uncompressed bytes. Extra lines between records are skipped, and truncated records are
    returned as is. Corrupt compressed data is signalled by a final entry whose record is `None`.
    """
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    end = 0
    try:
        for offset, record in _iter_records(stream):
            yield offset, record
            end = offset + len(record)
    except (EOFError, OSError, zlib.error):
        yield end, None


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read `file`, `offset` and `record` from all archives under `path`, parsing them with `split_records`.

    Each task loads one whole file (at most 2 GB) at a time. For large gzipped archives, use `stream_records`.
    """

    def parse(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, int, bytes | None]]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                yield from (
                    (file_path, *entry) for entry in split_records(content.as_py())
                )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        lambda batches: _batch_records(parse(batches)),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def stream_records(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_records`, but for `.gz` archives of any size, keeping only a few megabytes or one record in memory.

    Spark decompresses each file on read and splits it at blank lines; the chunks are reassembled using each
    record's length. The job fails on corrupt compressed data, or if Spark splits an uncompressed file across tasks.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, bytes]]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["file"].to_pylist(), batch["piece"].to_pylist())
        )
        for file_path, file_rows in groupby(rows, itemgetter(0)):
            stream = io.BufferedReader(
                _JoinedChunkStream(map(itemgetter(1), file_rows))
            )
            yield from ((file_path, *entry) for entry in _iter_records(stream))

    use_small_batches(spark)
    error_expr = "raise_error(concat('not gzipped and too large for one task: ', _metadata.file_path))"
    chunks = spark.read.text(path, lineSep=RECORD_END).selectExpr(
        f"if(_metadata.file_block_length < _metadata.file_size, {error_expr}, _metadata.file_path) AS file",
        "binary(value) AS piece",
    )
    return chunks.mapInArrow(
        lambda batches: _batch_records(parse(batches)),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def write_records(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the non-null values of `record` to a new folder, as one archive per task.

    Spark codecs compress each archive as a whole. `GZIP_BY_RECORD` writes each record as a separate gzip
    member, which allows random access through an index; Spark still gives these files a `.txt` extension.
    Spark's text writer copies the bytes unchanged, and its commit protocol makes task retries safe.
    """

    def gzip_records(values: pa.Array) -> pa.Array:
        return pa.array(
            [_gzip_member(record.as_py())[:-1] for record in values], pa.binary()
        )

    lines = records.select("record").dropna()
    line_sep = RECORD_END
    if compression == GZIP_BY_RECORD:
        # The writer requires a line separator, so use it to supply each member's trailing zero byte.
        lines = lines.select(
            F.arrow_udf(gzip_records, "binary")("record").alias("record")
        )
        compression, line_sep = "none", "\0"
    lines.select(F.col("record").cast("string")).write.text(
        path, compression=compression, lineSep=line_sep
    )


class _JoinedChunkStream(io.RawIOBase):
    """Readable stream over a file's chunks that restores the `RECORD_END` separator between them."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._current = io.BytesIO(next(chunks))
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        if (
            not (bytes_read := self._current.readinto(buffer))
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._current = io.BytesIO(RECORD_END.encode() + chunk)
            bytes_read = self._current.readinto(buffer)
        self._position += bytes_read
        return bytes_read


def _iter_records(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            offset = stream.tell() - len(line)
            header = bytearray(line)
            while line.strip():
                header += (line := stream.readline())
            length_match = _CONTENT_LENGTH.search(header)
            yield offset, bytes(header) + stream.read(
                int(length_match[1]) if length_match else 0
            )


def _batch_records(
    records: Iterable[tuple[str, int, bytes | None]],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file_path, offset, record in records:
        rows.append({"file": file_path, "offset": offset, "record": record})
        if (buffered_bytes := buffered_bytes + len(record or b"")) >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _gzip_member(record: bytes) -> bytes:
    """Gzip a record, ensuring that the output ends in a zero byte.

    The last byte is the high byte of the uncompressed length. If it is non-zero, an empty member is appended.
    """
    member = gzip.compress(record + RECORD_END.encode(), 6, mtime=0)
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)
