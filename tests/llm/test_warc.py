"""Tests for WARC processing. All records in this module, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib

import pytest
import zstandard
from pyspark.sql import functions as F

from cohortline.llm.warc import build_derivatives, read_records, write_derivatives
from tests.helpers import make_df, collect_sorted
from tests.llm import corpora
from tests.llm.corpora import collect_by_id

PAGE_HTML = '<title>Café</title><meta name=a content="b"><p>Déjà <a href="/x?a=1&amp;b">vu</a><script>no</script><p>Fin'
EXPECTED_TEXT = "Déjà vu\nFin"


def sha1_digest(data):
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def make_response_record(
    payload, *http_headers, kind="response", digest=None, name="1"
):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + payload
    header = f"""WARC/1.0
WARC-Type: {kind}
WARC-Record-ID: <urn:test:{name}>
WARC-Date: 2024-01-02T03:04:05Z
warc-target-uri: http://a.example/é
WARC-Block-Digest: {sha1_digest(block)}
WARC-Payload-Digest: {digest or sha1_digest(payload)}
Content-Length: {len(block)}\n\n"""
    return header.replace("\n", "\r\n").encode() + block + b"\r\n\r\n"


def parse_warc_record(record):
    raw_headers, _, rest = bytes(record).partition(b"\r\n\r\n")
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    block = rest[:-4]
    assert raw_headers.startswith(b"WARC/1.1\r\n") and rest.endswith(b"\r\n\r\n")
    assert (headers["Content-Length"], headers["WARC-Block-Digest"]) == (
        str(len(block)),
        sha1_digest(block),
    )
    return headers, block.decode()


def collect_derived_records(spark, records, **options):
    results = collect_by_id(
        build_derivatives(
            make_df(spark, "number long, record binary", list(enumerate(records))),
            **options,
        )
    )
    return [results[i] for i in range(len(records))]


def test_derived_records_are_linked_and_preserve_source_headers_and_digests(spark):
    (row,) = collect_derived_records(
        spark,
        [
            make_response_record(
                PAGE_HTML.encode(),
                "Content-Type: text/html",
                "Vary: a,\r\n b",
                "Vary: c",
            )
        ],
    )
    (metadata_headers, envelope), (conversion_headers, text) = parse_warc_record(
        row.metadata_record
    ), parse_warc_record(row.conversion_record)
    assert (row.status, row.digests_match, row.payload_digest, text) == (
        "converted",
        True,
        sha1_digest(PAGE_HTML.encode()),
        EXPECTED_TEXT,
    )
    assert (
        metadata_headers["WARC-Concurrent-To"],
        conversion_headers.get("WARC-Concurrent-To"),
    ) == (row.conversion_id, None)
    for kind, headers in (
        ("metadata", metadata_headers),
        ("conversion", conversion_headers),
    ):
        assert (headers["WARC-Type"], headers["WARC-Record-ID"]) == (
            kind,
            row[f"{kind}_id"],
        )
        assert headers["WARC-Refers-To"] == row.refers_to == "<urn:test:1>"
        assert (headers["WARC-Target-URI"], headers["WARC-Date"]) == (
            "http://a.example/é",
            "2024-01-02T03:04:05Z",
        )
        assert headers["WARC-Source-Payload-Digest"] == row.payload_digest
    envelope = json.loads(envelope)["Envelope"]
    http_metadata, html_metadata = envelope["Payload-Metadata"].values()
    assert ["warc-target-uri", "http://a.example/é"] in envelope["WARC-Header-Metadata"]
    assert http_metadata["Headers"] == [
        ["Content-Type", "text/html"],
        ["Vary", "a, b"],
        ["Vary", "c"],
    ]
    assert html_metadata["Head"] == {
        "Title": "Café",
        "Metas": [{"name": "a", "content": "b"}],
    }
    assert html_metadata["Links"] == [{"path": "A@/href", "url": "/x?a=1&b"}]


def test_decodes_http_encodings_and_charsets(spark):
    gzipped = gzip.compress(PAGE_HTML.encode())
    chunked = b"a;note\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:10],
        len(gzipped) - 10,
        gzipped[10:],
    )
    records = [
        make_response_record(
            chunked,
            "Transfer-Encoding: chunked",
            "Content-Encoding: gzip",
            digest=sha1_digest(gzipped),
        ),
        make_response_record(
            PAGE_HTML.encode(),
            "Transfer-Encoding: chunked",
            "Content-Type: text/html; charset=nonsense",
        ),
        make_response_record(
            zlib.compress(PAGE_HTML.encode()), "Content-Encoding: deflate"
        ),
        make_response_record(
            zlib.compress(PAGE_HTML.encode())[2:-4], "Content-Encoding: deflate"
        ),
        make_response_record(
            zstandard.compress(PAGE_HTML.encode()), "Content-Encoding: zstd"
        ),
        make_response_record(
            PAGE_HTML.encode("latin-1"), "content-type: TEXT/HTML; charset=ISO-8859-1"
        ),
        make_response_record(f"<meta charset='cp1252'>{PAGE_HTML}".encode("cp1252")),
        make_response_record(
            EXPECTED_TEXT.encode(),
            "Content-Type: text/plain",
            digest=f"md5:{hashlib.md5(EXPECTED_TEXT.encode()).hexdigest()}",
        ),
    ]
    for row in collect_derived_records(spark, records):
        assert (parse_warc_record(row.conversion_record)[1], row.digests_match) == (
            EXPECTED_TEXT,
            True,
        )


def test_decompresses_multi_member_payloads_and_flags_truncation(spark):
    text = corpora.generate_text(0, 60_000).encode()
    content_type = "Content-Type: text/plain"
    complete, truncated = [], []
    for encoding, compress in (("gzip", gzip.compress), ("zstd", zstandard.compress)):
        payload = compress(text[:9]) + compress(text[9:])
        complete.append(
            make_response_record(
                payload + b"\r\n", content_type, f"Content-Encoding: {encoding}"
            )
        )
        truncated.append(
            make_response_record(
                payload[:-500], content_type, f"Content-Encoding: {encoding}"
            )
        )
    truncated.append(
        make_response_record(text[:50], content_type).replace(
            b"\r\n", b"\r\nWARC-Truncated: length\r\n", 1
        )
    )
    for row, reason in zip(
        collect_derived_records(spark, complete + truncated),
        [None, None, "unspecified", "unspecified", "length"],
    ):
        headers, converted = parse_warc_record(row.conversion_record)
        assert (row.status, headers.get("WARC-Truncated")) == (
            "truncated" if reason else "converted",
            reason,
        )
        assert len(converted) > 9 and text.decode().startswith(converted)
        assert (len(converted) < len(text)) == bool(reason)


def test_assigns_status_to_every_edge_case_record(spark):
    cases = [
        (None, "malformed", None),
        (b"", "malformed", None),
        (make_response_record(b"cut short")[:-9], "malformed", None),
        (make_response_record(b"", kind="request"), "not_response", None),
        (make_response_record(b"").replace(b"HTTP/", b"DNS?/"), "not_http", None),
        (make_response_record(b"\x89PNG", "Content-Type: image/png"), "not_text", True),
        (
            make_response_record(b"not zipped", "Content-Encoding: gzip"),
            "undecodable",
            True,
        ),
        (
            make_response_record(gzip.compress(b" " * 5_000), "Content-Encoding: gzip"),
            "undecodable",
            True,
        ),
        (
            make_response_record(b"\xff altered", digest=sha1_digest(b"original")),
            "converted",
            False,
        ),
        (make_response_record(b""), "converted", True),
        (make_response_record(b"<p>word" * 100_000), "converted", True),
    ]
    rows = collect_derived_records(
        spark, [record for record, *_ in cases], max_expanded_bytes=1_000
    )
    for row, (_, status, digests_match) in zip(rows, cases):
        assert (row.status, row.digests_match) == (status, digests_match)
        assert (row.metadata_id is None, row.conversion_id is None) == (
            digests_match is None,
            status != "converted",
        )
    assert parse_warc_record(rows[-1].conversion_record)[1] == "\n".join(
        ["word"] * 100_000
    )


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    records_df = corpora.with_conflicting_columns(
        make_df(spark, "record binary", [(make_response_record(b"text"),)] * 2)
    )
    first, second = build_derivatives(
        records_df.withColumn("status", F.lit(0))
    ).collect()
    assert first == second and (first.status, first["a.b"]) == ("converted", "a.b")
    assert collect_sorted(build_derivatives(records_df.limit(0))) == []


@pytest.mark.parametrize("compress", [bytes, gzip.compress])
def test_warc_files_round_trip(spark, tmp_path, compress):
    payloads = [PAGE_HTML.encode(), b"WARC/1.0\r\n\r\ninside\r\n\r\n", b""]
    records = [
        make_response_record(payload, "Content-Type: text/plain", name=str(i))
        for i, payload in enumerate(payloads)
    ]
    (tmp_path / "crawl.warc").write_bytes(
        b"".join(map(compress, records)) + compress(records[0])[:60]
    )
    derivatives_df = build_derivatives(read_records(spark, f"{tmp_path}/crawl.warc"))
    assert {row.status for row in derivatives_df.collect()[3:]} == {"malformed"}
    write_derivatives(derivatives_df, f"{tmp_path}/out")
    for kind in ("metadata", "conversion"):
        written = collect_sorted(
            read_records(spark, f"{tmp_path}/out/kind={kind}"), "record"
        )
        assert len(written) == 3
        assert [(record + b"\r\n\r\n",) for (record,) in written] == collect_sorted(
            derivatives_df.select(f"{kind}_record").dropna()
        )
