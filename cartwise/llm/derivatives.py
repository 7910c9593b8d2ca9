"""Derive linked metadata and plain-text conversion records from WARC response records."""

import codecs
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm import markup, warc
from cartwise.llm.batches import slice_texts_by_bytes
from cartwise.llm.frames import (
    scratch_tables,
    unique_column_name,
    use_small_arrow_batches,
)

_STRING_FIELDS = (
    "warc_type",
    "record_id",
    "refers_to",
    "target_uri",
    "warc_date",
    "source_block_digest",
)
_STRING_FIELDS += ("source_payload_digest", "block_digest", "problem")
_DERIVED_RECORD_TYPE = pa.struct(
    dict.fromkeys(_STRING_FIELDS, pa.string())
    | {"digests_match": pa.bool_(), "record": pa.binary()}
)
# The URL attribute of each tag that links to another resource.
_URL_ATTRIBUTE_BY_TAG = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "form": "action",
}
_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[^\n]*\n")
# Bodies that decompress beyond this limit are treated as decompression bombs and reported.
_MAX_DECOMPRESSED_BYTES = 256 << 20


def _decode_http_body(body: bytes, http_headers: dict[str, str]) -> bytes:
    """Dechunk and decompress an HTTP body. Raise ValueError if it cannot be decoded."""
    if "chunked" in http_headers.get("transfer-encoding", "").lower():
        chunks, offset = [], 0
        while (size_match := _CHUNK_SIZE_PATTERN.match(body, offset)) and (
            size := int(size_match[1], 16)
        ):
            offset = size_match.end() + size
            chunks.append(body[size_match.end() : offset])
        if not size_match:
            raise ValueError("broken chunked body")
        body = b"".join(chunks)
    encoding = http_headers.get("content-encoding", "").lower()
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding {encoding}")
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    with suppress(zlib.error):
        body = decompressor.decompress(body, _MAX_DECOMPRESSED_BYTES)
    if not decompressor.eof:
        raise ValueError("broken or oversized compressed body")
    return body


def _decode_text(body: bytes, content_type: str) -> str:
    """Decode a body using the charset declared in the header or page head, falling back to UTF-8."""
    charset_match = _CHARSET_PATTERN.search(content_type) or _CHARSET_PATTERN.search(
        body[:1024].decode("latin-1")
    )
    if charset_match and not body.startswith(codecs.BOM_UTF8):
        with suppress(LookupError, ValueError):
            return body.decode(charset_match[1], "replace")
    return body.decode("utf-8-sig", "replace")


def _parse_html(html: str) -> tuple[str, dict]:
    """Extract a page's full text (title, then one block per line) and metadata (title, meta tags, links)."""
    lines = []
    fragments = []
    metadata = {"Title": None, "Metas": [], "Links": []}
    for text, tag, source in markup.tokens(html):
        if text:
            fragments.append(text)
        if tag in _URL_ATTRIBUTE_BY_TAG and (
            url := markup.parse_attributes(source).get(_URL_ATTRIBUTE_BY_TAG[tag])
        ):
            metadata["Links"].append({"tag": tag, "url": url})
        elif tag == "meta":
            metadata["Metas"].append(markup.parse_attributes(source))
        elif tag == "#title" and metadata["Title"] is None:
            metadata["Title"] = markup.normalize_block_text(
                [re.sub(r"^[^>]*>|</\w+\s*>$", "", source)]
            )
        if (
            fragments
            and tag
            and tag[0] != "#"
            and tag.lstrip("/") not in markup.INLINE_TAGS
        ):
            lines.append(markup.normalize_block_text(fragments))
            fragments = []
    return "\n".join(filter(None, [metadata["Title"], *lines])), metadata


def _parse_response(block: bytes) -> tuple[bytes, dict, str | None, str | None]:
    """Parse a response into its payload, metadata, plain text (if any) and error message (if any)."""
    if not block.startswith(b"HTTP/"):
        return block, {}, None, None
    status, headers, payload = warc.parse_message(block)
    metadata = {
        "Status-Line": status,
        "Headers": headers,
        "Entity-Length": len(payload),
    }
    http_headers = warc.headers_to_dict(headers)
    content_type = http_headers.get("content-type", "text/html").lower()
    if not content_type.startswith(("text/html", "application/xhtml", "text/plain")):
        return payload, metadata, None, None
    try:
        text = _decode_text(_decode_http_body(payload, http_headers), content_type)
    except ValueError as error:
        return payload, metadata, None, str(error)
    if not content_type.startswith("text/plain"):
        text, metadata["HTML-Metadata"] = _parse_html(text)
    return payload, metadata, text, None


def derive_rows(record: bytes | None) -> list[dict]:
    """Return the :func:`build_derivative_records` output rows for one WARC record."""
    version, headers, body = warc.parse_message(record or b"")
    fields = warc.headers_to_dict(headers)
    length = warc.content_length(fields)
    source_fields = {
        "refers_to": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "warc_date": fields.get("warc-date"),
        "source_block_digest": fields.get("warc-block-digest"),
        "source_payload_digest": fields.get("warc-payload-digest"),
    }
    if (
        not version.startswith("WARC/")
        or length is None
        or length > len(body)
        or not source_fields["refers_to"]
    ):
        return [source_fields | {"problem": "not a whole WARC record"}]
    if fields.get("warc-type", "").lower() != "response":
        return []

    block = body[:length]
    payload, metadata, text, source_fields["problem"] = _parse_response(block)
    digest_checks = {
        warc.digest_matches(source_fields["source_block_digest"], block),
        warc.digest_matches(source_fields["source_payload_digest"], payload),
    } - {None}
    source_fields["digests_match"] = all(digest_checks) if digest_checks else None
    envelope = {
        "Format": version,
        "WARC-Headers": headers,
        "Digests-Match": source_fields["digests_match"],
        "HTTP-Response": metadata,
    }
    blocks = {"metadata": ("application/json", json.dumps({"Envelope": envelope}))}
    if text is not None:
        blocks["conversion"] = "text/plain; charset=utf-8", text
    record_ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, warc_type + source_fields['refers_to']).urn}>"
        for warc_type in blocks
    }

    rows = []
    for warc_type, (content_type, content) in blocks.items():
        content = content.encode(errors="replace")
        derived_fields = {
            "warc_type": warc_type,
            "record_id": record_ids[warc_type],
            "block_digest": warc.digest(content),
        }
        derived_headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_ids[warc_type],
            "WARC-Date": source_fields["warc_date"],
            "WARC-Target-URI": source_fields["target_uri"],
            "WARC-Refers-To": source_fields["refers_to"],
            "WARC-Concurrent-To": (
                record_ids.get("conversion") if warc_type == "metadata" else None
            ),
            "WARC-Block-Digest": derived_fields["block_digest"],
            "Source-Block-Digest": source_fields["source_block_digest"],
            "Source-Payload-Digest": source_fields["source_payload_digest"],
            "Content-Type": content_type,
        }
        rows.append(
            source_fields
            | derived_fields
            | {"record": warc.build_record(derived_headers.items(), content)}
        )
    return rows


def _derive_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for records in batches:
        for batch_slice in slice_texts_by_bytes(records):
            yield pa.array(
                [derive_rows(record) for record in records[batch_slice].to_pylist()],
                pa.list_(_DERIVED_RECORD_TYPE),
            )


def build_derivative_records(records: DataFrame) -> DataFrame:
    """Build a metadata record for each response in ``record``, plus a conversion record for text content.

    The metadata record is JSON containing all WARC and HTTP headers in their original order, and the
    page's title, meta tags and links. The conversion record contains the page's full plain text. Both
    reference the response and copy its date, URI and digests, and the metadata record also references
    the conversion record. Record IDs are derived from the response ID, so duplicate rows and reruns
    produce identical bytes.

    The output columns are ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``, ``warc_date``,
    ``source_block_digest``, ``source_payload_digest``, ``digests_match`` (whether the source digests
    match the response), the derived ``block_digest``, the full ``record`` and ``problem``.

    Null, empty or malformed input produces one row with a ``problem`` and a null ``record``. A body that
    cannot be decoded produces only a metadata row, with a ``problem``. Non-response records are dropped,
    and an empty DataFrame produces an empty result. Other columns pass through unless an output column
    has the same name.
    """
    use_small_arrow_batches(records.sparkSession)
    fields_ddl = ", ".join(
        [
            *(f"{name}: string" for name in _STRING_FIELDS),
            "digests_match: boolean",
            "record: binary",
        ]
    )
    derive_udf = F.arrow_udf(_derive_batches, f"array<struct<{fields_ddl}>>")
    temp_column = unique_column_name(records, "derived")
    derived_records = records.withColumn(
        temp_column, F.explode_outer(derive_udf(F.col("record").cast("binary")))
    ).dropna(subset=temp_column)
    return derived_records.withColumns(
        {field.name: F.col(temp_column)[field.name] for field in _DERIVED_RECORD_TYPE}
    ).drop(temp_column)


def write_derivatives(records: DataFrame, metadata_path: str, text_path: str) -> None:
    """Compute the metadata and conversion records once and write them as WARC files to two new directories."""
    with scratch_tables(records.sparkSession) as materialize:
        derived_records = materialize(
            build_derivative_records(records.select("record")).select(
                "warc_type", "record"
            )
        )
        warc.write_warc(
            derived_records.filter(F.col("warc_type") == "metadata"), metadata_path
        )
        warc.write_warc(
            derived_records.filter(F.col("warc_type") == "conversion"), text_path
        )
