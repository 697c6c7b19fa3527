"""Derive a metadata record (WAT) and a plain-text record (WET) from each response in a web archive.

Both reference their response in ``WARC-Refers-To``. The WAT record also references the WET record in
``WARC-Concurrent-To``, a field that the standard does not allow on conversion records. Their ids are
derived from the response's id and they reuse its date, so a retried task writes identical bytes.
Records are converted independently within each partition, without a shuffle.
"""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.batches import SLICE_BYTES, as_bytes, sliced_udf
from cohortline.llm.frames import unused_column_name
from cohortline.llm.markup import Page, parse_attributes
from cohortline.llm.warc_format import (
    GZIP_MAGIC,
    RECORD_END,
    Message,
    is_digest_mismatch,
    decode_text,
    decompress,
    digest,
    dechunk_body,
    format_record,
    parse_message,
    parse_record,
    split_records,
)

# Guards against decompression bombs. An oversized response keeps its metadata record and is marked undecodable.
MAX_EXPANDED_BYTES = 256 << 20

_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "img": "src",
    "link": "href",
}
_DERIVED_TYPE = pa.struct(
    {
        "status": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "payload_digest": pa.string(),
        "digests_match": pa.bool_(),
        "metadata_id": pa.string(),
        "metadata_record": pa.binary(),
        "conversion_id": pa.string(),
        "conversion_record": pa.binary(),
    }
)


def _page_metadata(page: Page) -> dict:
    link_elements = (
        element for element in page.elements if element.tag in _LINK_ATTRIBUTES
    )
    targets = (
        (
            element.tag,
            parse_attributes(element.source).get(_LINK_ATTRIBUTES[element.tag]),
        )
        for element in link_elements
    )
    metas = [
        parse_attributes(element.source)
        for element in page.elements
        if element.tag == "meta"
    ]
    links = [
        {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
        for tag, url in targets
        if url
    ]
    return {"Head": {"Title": page.title, "Metas": metas}, "Links": links}


def _read_payload(
    response: Message, payload: bytes, max_bytes: int
) -> tuple[str, str | None, dict | None]:
    """Return the conversion status, extracted text and HTML metadata of a response."""
    content_type = response.get("Content-Type") or "text/html"
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("text/html", "application/xhtml+xml", "text/plain"):
        return "not_text", None, None
    try:
        decompressed, is_complete = decompress(
            payload, response.get("Content-Encoding"), max_bytes
        )
    except ValueError:
        return "undecodable", None, None
    status = "converted" if is_complete else "truncated"
    source = decode_text(decompressed, content_type)
    if media_type == "text/plain":
        return status, source, None
    page = Page(source)
    return status, "\n".join(line.text for line in page.lines), _page_metadata(page)


def _build_envelope(
    record: Message, response: Message, payload_digest: str, html_metadata: dict | None
) -> bytes:
    status_line = dict(
        zip(("Version", "Status", "Reason"), response.first_line.split(None, 2))
    )
    http_metadata = {
        "Response-Message": status_line,
        "Headers": response.headers,
        "Entity-Digest": payload_digest,
    }
    envelope = {
        "Format": record.first_line,
        "WARC-Header-Metadata": record.headers,
        "Payload-Metadata": {
            "HTTP-Response-Metadata": http_metadata,
            "HTML-Metadata": html_metadata,
        },
    }
    return json.dumps({"Envelope": envelope}, separators=(",", ":")).encode()


def _derive_record(data: bytes, max_bytes: int) -> dict:
    try:
        record = parse_record(data)
    except ValueError:
        return {"status": "malformed"}
    source_id, uri, date = (
        record.get(name) for name in ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date")
    )
    source_fields = {"refers_to": source_id, "target_uri": uri}
    if (record.get("WARC-Type") or "").lower() != "response":
        return {"status": "not_response", **source_fields}
    try:
        response = parse_message(record.body, "HTTP/")
    except ValueError:
        return {"status": "not_http", **source_fields}

    payload = dechunk_body(response)
    payload_digest = digest(payload)
    status, text, html_metadata = _read_payload(response, payload, max_bytes)
    truncation_reason = record.get("WARC-Truncated") or (
        "unspecified" if status == "truncated" else None
    )
    if truncation_reason and text is not None:
        status = "truncated"
    source_block_digest = record.get("WARC-Block-Digest")
    source_payload_digest = record.get("WARC-Payload-Digest")
    # Crawlers disagree on whether the payload digest covers the chunk framing.
    payload_mismatch = is_digest_mismatch(
        source_payload_digest, payload
    ) and is_digest_mismatch(source_payload_digest, response.body)
    blocks = {
        "metadata": (
            "application/json",
            _build_envelope(record, response, payload_digest, html_metadata),
        )
    }
    if text is not None:
        blocks["conversion"] = (
            "text/plain; charset=utf-8",
            text.encode(errors="replace"),
        )
    record_ids = {
        kind: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{kind}').urn}>"
        for kind in blocks
    }

    digests_match = not (
        payload_mismatch or is_digest_mismatch(source_block_digest, record.body)
    )
    derived = {
        "status": status,
        **source_fields,
        "payload_digest": payload_digest,
        "digests_match": digests_match,
    }
    for kind, (content_type, block) in blocks.items():
        headers = {
            "WARC-Type": kind,
            "WARC-Record-ID": record_ids[kind],
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": (
                record_ids.get("conversion") if kind == "metadata" else None
            ),
            "WARC-Truncated": truncation_reason if kind == "conversion" else None,
            "WARC-Source-Block-Digest": source_block_digest,
            "WARC-Source-Payload-Digest": source_payload_digest,
            "WARC-Block-Digest": digest(block),
            "Content-Type": content_type,
        }
        derived |= {
            f"{kind}_id": record_ids[kind],
            f"{kind}_record": format_record(headers, block) + RECORD_END,
        }
    return derived


def build_derivatives(
    records: DataFrame, max_expanded_bytes: int = MAX_EXPANDED_BYTES
) -> DataFrame:
    """Replace the binary ``record`` column with the derived WAT and WET columns, keeping all rows.

    ``metadata_record`` and ``conversion_record`` are complete WARC records. The former contains all of the
    source's WARC and HTTP headers, in order, plus its title and links; the latter contains all its visible
    text. Both copy the source's declared digests. The output also includes their ids, ``refers_to``,
    ``target_uri``, the computed ``payload_digest``, and ``digests_match``, which validates the declared digests.

    ``status`` is one of:

    - ``converted``.
    - ``truncated``: the crawler flagged truncation or the compressed payload is incomplete. The partial
      text is kept and marked with ``WARC-Truncated``.
    - ``not_text`` or ``undecodable``: only the metadata record is produced.
    - ``not_response``, ``not_http`` or ``malformed`` (including null and empty records): neither is produced.

    Payloads are converted in full, and an empty payload gives empty text. Duplicate records give identical
    rows, and empty input gives empty output. Other columns pass through unless an output column overwrites them.
    """

    def derive_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                _derive_record(data, max_expanded_bytes)
                for data in as_bytes(batch).to_pylist()
            ],
            _DERIVED_TYPE,
        )

    temp_col = unused_column_name(records)
    derived = records.withColumn(
        temp_col, F.explode(F.array(sliced_udf(derive_batch, _DERIVED_TYPE)("record")))
    )
    return derived.withColumns(
        {name: F.col(temp_col)[name] for name in _DERIVED_TYPE.names}
    ).drop(temp_col, "record")


def _iter_records(content: bytes) -> Iterator[bytes | None]:
    stream = io.BytesIO(content)
    try:
        yield from split_records(
            gzip.GzipFile(fileobj=stream) if content.startswith(GZIP_MAGIC) else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(path: pa.Scalar, records: list[bytes | None]) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "path": pa.repeat(path, len(records)),
                "record": pa.array(records, pa.binary()),
            }
        )

    for path, content in (
        file for batch in batches for file in zip(batch["path"], batch["content"])
    ):
        buffer, buffered_bytes = [], 0
        for record in _iter_records(content.as_py()):
            buffer.append(record)
            buffered_bytes += len(record or b"")
            if buffered_bytes >= SLICE_BYTES:
                yield to_record_batch(path, buffer)
                buffer, buffered_bytes = [], 0
        yield to_record_batch(path, buffer)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read uncompressed or gzipped WARC files into ``path`` and ``record`` columns.

    Each task holds one file in memory at a time. A corrupt gzip stream ends with a single null record,
    so that the corruption is reported as ``malformed``.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_split_files, "path string, record binary")


def write_derivatives(derived: DataFrame, output_dir: str) -> None:
    """Write gzipped WARC files to a new directory in one pass, partitioned by ``kind`` (metadata or conversion)."""
    map_args = (
        arg
        for kind in ("metadata", "conversion")
        for arg in (F.lit(kind), F.col(f"{kind}_record"))
    )
    records = derived.select(
        F.explode(F.create_map(*map_args)).alias("kind", "record")
    ).filter("record IS NOT NULL")
    unterminated = F.substring("record", 1, F.length("record") - len(RECORD_END)).cast(
        "string"
    )
    writer = records.select("kind", unterminated).write.partitionBy("kind")
    writer.text(output_dir, compression="gzip", lineSep=RECORD_END.decode())
