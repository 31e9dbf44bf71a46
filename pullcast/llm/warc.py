"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a folder containing ``bundles/*.warc.zst`` and ``index.parquet``, which maps each record id to its
bundle, frame and offset within that frame. Payloads are deduplicated: one page stores the payload, and the
duplicates are written as revisit records.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    floor,
    isnull,
    lit,
    nvl,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pullcast.llm import task_files
from pullcast.llm.arrays import iter_text_blocks
from pullcast.llm.seekable import FrameReader, FrameWriter
from pullcast.llm.tables import digest, materialize_lookup
from pullcast.session import get_shuffle_partitions
from pullcast.sources import files

FRAME_BYTES = 2**20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC requires a target URI, so pages without a URL use this placeholder.
MISSING_URL = "about:invalid"

_TEXT, _NUMBER = pa.string(), pa.int64()
_INDEX_SCHEMA = pa.schema(
    dict(
        record_id=_TEXT,
        page_id=_NUMBER,
        bundle=_TEXT,
        frame=_NUMBER,
        offset=_NUMBER,
        length=_NUMBER,
    )
)
_RECORD_SCHEMA = pa.schema(
    dict(
        record_id=_TEXT,
        page_id=_NUMBER,
        url=_TEXT,
        record_type=_TEXT,
        refers_to=_NUMBER,
        refers_to_record=_TEXT,
        payload_bytes=_NUMBER,
        payload_digest=_TEXT,
        payload=pa.binary(),
    )
)
_FRAMES_PER_READ = 16
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_archive(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    frame_bytes: int = FRAME_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``pages_df`` (``page_id``, ``url``, ``html``) to a new archive.

    The payload is the full HTML encoded as UTF-8, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes the response record and the rest
    become revisit records. Rows tied for that id are all responses, and null ids sort last. Record ids are derived
    from the row contents, so duplicate rows share an id. Spaces and control characters in URLs are percent-encoded.
    Other columns are ignored, and empty input produces an empty index.
    """
    folder = files.qualify_path(pages_df.sparkSession, folder)
    hashed_df = pages_df.select(
        col("page_id").cast("bigint"), "url", col("html").alias("text"), digest("html")
    )
    eligible_df = hashed_df.where(
        nvl(octet_length("text"), lit(0)) >= min_revisit_bytes
    )
    first_page = F.min(struct(isnull("page_id").alias("last"), "page_id", "url")).alias(
        "first"
    )
    duplicates_df = (
        eligible_df.groupBy("digest")
        .agg(first_page, count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(_write_bundle, f"{folder}/bundles", frame_bytes, date)
    index_df = hashed_df.join(
        materialize_lookup(duplicates_df), "digest", "left"
    ).mapInArrow(write_fn, from_arrow_schema(_INDEX_SCHEMA))
    index_df.write.parquet(f"{folder}/index.parquet")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index.parquet"
    )


def read_archive(
    spark: SparkSession, folder: str, record_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read all records, or only those whose ``record_id`` is in ``record_ids_df``, fetching just the frames needed.

    All values are parsed from the bundles, and a payload that does not match its digest raises an error. A revisit
    record has a null ``payload``, but carries the original's size and digest and references its page and record ids.
    """
    index_df = read_index(spark, folder)
    if record_ids_df is not None:
        index_df = index_df.join(
            record_ids_df.select("record_id"), "record_id", "left_semi"
        )
    # Each read covers a few adjacent frames, so its size is bounded regardless of the bundle size.
    index_df = index_df.withColumn("read", floor(col("frame") / _FRAMES_PER_READ))
    reads = index_df.repartition(
        get_shuffle_partitions(spark), "bundle", "read"
    ).groupBy("bundle", "read")
    reads = reads.agg(
        sort_array(collect_list(array("frame", "offset", "length"))).alias("places")
    )
    read_fn = partial(_read_records, f"{files.qualify_path(spark, folder)}/bundles")
    return reads.mapInArrow(read_fn, from_arrow_schema(_RECORD_SCHEMA))


def _write_bundle(
    folder: str, frame_bytes: int, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = iter_text_blocks(batches)
    if (first_block := next(blocks, None)) is None:
        return
    bundle_name = task_files.new_file_name("warc.zst")
    with task_files.create(folder, bundle_name) as file:
        writer = FrameWriter(file, frame_bytes)
        for block in chain([first_block], blocks):
            index_entries = []
            for page in block.to_pylist():
                record_id, record = _build_record(date, **page)
                entry = (
                    record_id,
                    page["page_id"],
                    bundle_name,
                    *writer.append(record),
                    len(record),
                )
                index_entries.append(dict(zip(_INDEX_SCHEMA.names, entry)))
            yield pa.RecordBatch.from_pylist(index_entries, _INDEX_SCHEMA)
        writer.finish()


def _read_records(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bundle, locations in zip(batch["bundle"].to_pylist(), batch["places"]):
            spans_by_frame: dict[int, list[slice]] = {}
            for frame_index, offset, length in locations.as_py():
                spans_by_frame.setdefault(frame_index, []).append(
                    slice(offset, offset + length)
                )
            with task_files.open_seekable(folder, bundle) as file:
                reader = FrameReader(file)
                for frame_index, spans in spans_by_frame.items():
                    frame = reader.frame(frame_index)
                    yield pa.RecordBatch.from_pylist(
                        [_parse_record(frame[span]) for span in spans], _RECORD_SCHEMA
                    )


def _build_record(
    date: str,
    page_id: int | None,
    url: str | None,
    text: str | None,
    digest: bytes,
    first: dict | None,
) -> tuple[str, bytes]:
    """Return a record's id and serialized bytes. ``first`` is the canonical page if the payload has duplicates."""
    payload = (text or "").encode()
    is_revisit = first is not None and first["page_id"] != page_id
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    content = http_header if is_revisit else http_header + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _to_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{_sha1_base32(payload)}",
        "Page-ID": page_id,
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(first["page_id"], first["url"], digest),
            "WARC-Refers-To-Target-URI": _to_target_uri(first["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": first["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(content),
    }
    return (
        fields["WARC-Record-ID"],
        _format_header("WARC/1.1", fields) + content + b"\r\n\r\n",
    )


def _parse_record(record: bytes) -> dict:
    fields, body = _split_header(record)
    http_fields, payload = _split_header(body[: int(fields["Content-Length"])])
    is_response = fields["WARC-Type"] == "response"
    payload_digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if is_response and _sha1_base32(payload) != payload_digest:
        raise ValueError(
            f"The payload of record {fields['WARC-Record-ID']} does not match its digest."
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "record_id": fields["WARC-Record-ID"],
        "page_id": page_id,
        "url": (
            None
            if fields["WARC-Target-URI"] == MISSING_URL
            else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload_bytes": int(http_fields["Content-Length"]),
        "payload_digest": payload_digest,
        "payload": payload if is_response else None,
    }


def _format_header(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _make_record_id(page_id: int | None, url: str | None, payload_key: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_to_target_uri(url)} {page_id} {payload_key.hex()}').urn}>"


def _to_target_uri(url: str | None) -> str:
    return (
        _UNSAFE_URL_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else MISSING_URL
    )


def _sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
