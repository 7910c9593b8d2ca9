"""Read and write WARC files (ISO 28500) as DataFrames with one binary ``record`` per row."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.batches import BATCH_BYTES
from cartwise.llm.frames import use_small_arrow_batches

BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"

Headers = list[tuple[str, str]]


def parse_message(message: bytes) -> tuple[str, Headers, bytes]:
    """Parse a WARC record or HTTP message into its start line, ordered headers and body."""
    newline = b"\r\n" if message.partition(b"\n")[0].endswith(b"\r") else b"\n"
    head, _, body = message.partition(2 * newline)
    start_line, *lines = head.decode(errors="replace").split(newline.decode())
    headers = []
    for line in lines:
        if line[:1] in (" ", "\t") and headers:
            headers[-1] = headers[-1][0], f"{headers[-1][1]} {line.strip()}"
        elif line:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return start_line, headers, body


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def content_length(headers: dict[str, str]) -> int | None:
    """Return the declared Content-Length, or None if it is missing or invalid."""
    value = headers.get("content-length", "")
    return int(value) if value.isdecimal() and len(value) < 19 else None


def digest(content: bytes) -> str:
    """Return the content's digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(expected: str | None, content: bytes) -> bool | None:
    """Check a base32 or hex digest against the content. Return None if it is missing or unsupported."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def build_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialise a WARC record, omitting None headers and replacing line breaks in values with spaces."""
    lines = [
        f"{name}: {' '.join(value.splitlines())}"
        for name, value in headers
        if value is not None
    ]
    return BLANK_LINE.join(
        [
            "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode(),
            block,
            b"",
        ]
    )


def split_records(content: bytes) -> Iterator[bytes]:
    """Yield the records of a plain or gzipped WARC file.

    Unparseable bytes between records, or a corrupt tail, are yielded as a single chunk.
    """
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(_GZIP_MAGIC)
        else io.BytesIO(content)
    )
    buffer = bytearray()
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                if buffer.strip():
                    yield bytes(buffer)
                buffer.clear()
            buffer += line
            if not line.strip() and buffer.startswith(b"WARC/"):
                remaining = (
                    content_length(headers_to_dict(parse_message(bytes(buffer))[1]))
                    or 0
                )
                while remaining and (chunk := stream.read(min(remaining, BATCH_BYTES))):
                    buffer += chunk
                    remaining -= len(chunk)
                yield bytes(buffer) + (b"" if remaining else BLANK_LINE)
                buffer.clear()
    except (EOFError, OSError, zlib.error):
        yield bytes(buffer)
    else:
        if buffer.strip():
            yield bytes(buffer)


def _extract_file_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"path": pa.string(), "position": pa.int64(), "record": pa.binary()}
    )
    rows, buffered_bytes = [], 0
    for file in (file for batch in batches for file in batch.to_pylist()):
        for position, record in enumerate(split_records(file["content"])):
            rows.append({"path": file["path"], "position": position, "record": record})
            buffered_bytes += len(record)
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of ``path``, ``position`` and ``record``.

    Each task holds one raw file in memory and decompresses it record by record. Corrupt data is also
    emitted as rows, so nothing is silently dropped.
    """
    use_small_arrow_batches(spark)
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(
        _extract_file_records, "path string, position long, record binary"
    )


def write_warc(records_df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write non-null ``record`` values to a new directory, with one WARC file per partition."""
    record = F.col("record")
    # Spark's text writer preserves raw bytes and adds the WARC record terminator back as its line separator.
    unterminated = F.substring(record, 1, F.length(record) - len(BLANK_LINE)).cast(
        "string"
    )
    records_df.filter(record.isNotNull()).select(unterminated).write.text(
        path, compression, BLANK_LINE.decode()
    )
