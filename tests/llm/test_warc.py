"""Test WARC file I/O and derived metadata and text records using synthetic data."""

import base64
import gzip
import hashlib
import json

import pytest

from cartwise.llm import warc
from cartwise.llm.derivatives import (
    build_derivative_records,
    derive_rows,
    write_derivatives,
)

PAGE = """<title>Caf&eacute;</title><meta name=robots content="noindex"><script>var p = "<p>"</script>
    <p>Hello <a href="/w?a=1&amp;b=2">wor</a>ld<p>Grüße<img src=cup.png>""".encode()
TEXT = "Café\nHello world\nGrüße".encode()


def response(body=PAGE, *http_headers, number=1, kind="response"):
    head = "\r\n".join(
        [
            "HTTP/1.1 200 OK",
            *(http_headers or ["Content-Type: text/html"]),
            "Via: a",
            "Via: b,",
            " c",
        ]
    )
    block = head.encode() + b"\r\n\r\n" + body
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2024-05-01T00:00:00Z",
        "WARC-Target-URI": "https://shop.test/",
        "WARC-Block-Digest": warc.digest(block),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(body).hexdigest()}",
    }
    return warc.build_record(headers.items(), block)


def parts(record):
    """Validate a derived record's framing and digest, then return its headers and content block."""
    head, _, rest = bytes(record).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:-4]
    assert rest.endswith(b"\r\n\r\n") and int(headers["Content-Length"]) == len(block)
    assert (
        base64.b32decode(headers["WARC-Block-Digest"][5:])
        == hashlib.sha1(block).digest()
    )
    return headers, block


def test_derivatives_reference_response_and_preserve_headers_and_digests():
    rows = derive_rows(response())
    source_headers = warc.parse_message(response())[1]
    (metadata, envelope), (conversion, text) = (parts(row["record"]) for row in rows)
    assert text == TEXT and all(row["digests_match"] for row in rows)
    assert (
        metadata["WARC-Concurrent-To"]
        == conversion["WARC-Record-ID"]
        != metadata["WARC-Record-ID"]
    )
    copied_headers = [
        "WARC-Refers-To",
        "WARC-Date",
        "WARC-Target-URI",
        "Source-Block-Digest",
        "Source-Payload-Digest",
    ]
    for headers in (metadata, conversion):
        assert [headers[name] for name in copied_headers] == [
            value for _, value in source_headers[1:6]
        ]

    envelope = json.loads(envelope)["Envelope"]
    assert envelope["WARC-Headers"] == list(map(list, source_headers))
    assert envelope["HTTP-Response"]["Headers"][1:] == [["Via", "a"], ["Via", "b, c"]]
    assert envelope["HTTP-Response"]["HTML-Metadata"] == {
        "Title": "Café",
        "Metas": [{"name": "robots", "content": "noindex"}],
        "Links": [{"tag": "a", "url": "/w?a=1&b=2"}, {"tag": "img", "url": "cup.png"}],
    }


@pytest.mark.parametrize(
    ("body", "http", "text"),
    [
        (gzip.compress(PAGE, mtime=0), "Content-Encoding: gzip", TEXT),
        (b"3\r\n<p>\r\n2;x=y\r\nhi\r\n0\r\n\r\n", "Transfer-Encoding: chunked", b"hi"),
        (b"<p>\xe9", "Content-Type: text/html; charset=ISO-8859-1", "é".encode()),
        (b"<meta charset=latin1>\xe9", "Content-Type: text/html", "é".encode()),
        (b"<b>\xff", "Content-Type: text/plain; charset=nonsense", "<b>�".encode()),
        (b"", "Content-Type: text/html", b""),
    ],
)
def test_decompresses_and_decodes_http_bodies(body, http, text):
    assert parts(derive_rows(response(body, http))[1]["record"])[1] == text


@pytest.mark.parametrize(
    ("http", "problem"),
    [
        ("Content-Type: image/png", None),
        ("Content-Encoding: gzip", "broken or oversized compressed body"),
        ("Content-Encoding: br", "unsupported content encoding br"),
        ("Transfer-Encoding: chunked", "broken chunked body"),
    ],
)
def test_body_without_extractable_text_yields_only_metadata(http, problem):
    assert [
        (row["warc_type"], row["problem"]) for row in derive_rows(response(PAGE, http))
    ] == [("metadata", problem)]


def test_modified_response_fails_digest_validation():
    assert [
        row["digests_match"]
        for row in derive_rows(response().replace(b"Hello", b"Jello"))
    ] == [False, False]


def test_reports_malformed_records_and_skips_non_response_types(spark):
    large_body = b"word " * 300_000
    records = [
        None,
        b"",
        b"junk",
        response()[:-30],
        response(kind="request"),
        response(large_body),
        response(large_body),
    ]
    df = spark.createDataFrame(
        list(enumerate(records)), "derived int, record binary"
    ).selectExpr("*", "1 problem")
    rows = build_derivative_records(df).orderBy("derived", "warc_type").collect()
    assert [(row.derived, row.problem) for row in rows[:4]] == [
        (n, "not a whole WARC record") for n in range(4)
    ]
    assert [row.derived for row in rows[4:]] == [5, 5, 6, 6]
    assert (
        rows[4].record == rows[6].record
        and parts(rows[4].record)[1] == large_body.strip()
    )
    assert build_derivative_records(df.filter("derived < 0")).collect() == []


def test_recovers_intact_records_from_corrupt_file():
    first = response(number=1)
    second = response(number=2)
    assert list(warc.split_records(first + b"junk\n" + second)) == [
        first,
        b"\r\n\r\njunk\n",
        second,
    ]
    intact, truncated = warc.split_records(
        gzip.compress(first) + gzip.compress(second)[:-40]
    )
    assert intact == first and derive_rows(truncated)[0]["problem"]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_files_round_trip_byte_for_byte(spark, tmp_path, compression):
    records = [
        response(bytes(range(256)), number=1),
        response(response(), number=2),
        response(b"", number=3),
    ]
    df = spark.createDataFrame(
        [(record,) for record in [*records, None]], "record binary"
    ).coalesce(2)
    warc.write_warc(df, str(tmp_path / "crawl"), compression)
    assert sorted(
        row.record for row in warc.read_warc(spark, str(tmp_path / "crawl")).collect()
    ) == sorted(records)


def test_writes_metadata_and_text_files_from_crawl_file(spark, tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(gzip.compress(response(number=n)) for n in range(3))
    )
    output_dirs = str(tmp_path / "metadata"), str(tmp_path / "text")
    write_derivatives(
        warc.read_warc(spark, str(tmp_path / "crawl.warc.gz")), *output_dirs
    )
    for kind, output_dir in zip(("metadata", "conversion"), output_dirs):
        record_headers = [
            parts(row.record)[0] for row in warc.read_warc(spark, output_dir).collect()
        ]
        actual = sorted(
            (headers["WARC-Type"], headers["WARC-Refers-To"])
            for headers in record_headers
        )
        assert actual == [(kind, f"<urn:test:{n}>") for n in range(3)]
