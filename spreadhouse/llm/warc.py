"""Read and write WARC files (ISO 28500), one row per record. Files of any size are streamed."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadhouse import storage
from spreadhouse.llm import files
from spreadhouse.llm.batches import Batches, batch_rows, map_batches

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "http_headers": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_READ_BYTES = 1 << 20
_ROW_BYTES = 2000
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE_PATTERN = re.compile(r"\r?\n[ \t]+")
_HEADER_FIELD_PATTERN = re.compile(r"^([^:\r\n]+):[ \t]*([^\r\n]*)", re.MULTILINE)


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in Base32, the encoding used in WARC headers."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.transform(
        hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")
    )
    alphabets = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return F.translate(F.array_join(digits, ""), *alphabets)


def serialize_record(headers: Mapping[str, Column], block: Column) -> Column:
    """Serialize a WARC record, omitting null headers. Headers must not contain line breaks."""
    header_lines = [
        F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()
    ]
    length_header = F.concat(
        F.lit("Content-Length: "), F.octet_length(block).cast("string")
    )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines, length_header)
    separator = F.lit(b"\r\n\r\n")
    return F.concat(header.cast("binary"), separator, block.cast("binary"), separator)


def write_warc(df: DataFrame, output_dir: str, *, compression_level: int = 1) -> None:
    """Write the ``records`` column to a new directory, one WARC file per non-empty partition.

    ``records`` holds arrays of :func:`serialize_record` output. Each record is written as a separate
    gzip member, and records from the same row stay contiguous.
    """
    spark = df.sparkSession
    output_dir = files.create_output_dir(spark, output_dir)
    schema = pa.schema({"file": pa.string()})

    def write_partition(batches: Batches) -> Batches:
        records = (
            record.as_buffer() for batch in batches for record in batch[0].flatten()
        )
        if (first := next(records, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        with files.publishing(f"{output_dir}/{file_name}") as stream:
            for record in chain([first], records):
                stream.write(gzip.compress(record, compression_level, mtime=0))
        yield pa.record_batch([[file_name]], schema=schema)

    map_batches(df.select("records"), write_partition, schema).write.format(
        "noop"
    ).mode("append").save()
    storage.touch(spark, f"{output_dir}/_SUCCESS")


def read_warc(
    spark: SparkSession, input_dir: str, *, with_payload: bool = True
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``input_dir`` into ``RECORD_SCHEMA`` rows.

    The payload is the raw content block without any HTTP headers. Its size and digest are computed
    from the data, except that revisit records use their declared digest. If ``with_payload`` is
    false, the payload is null and is not retained in memory. ``fields`` holds a parsed
    ``warc-fields`` block with lowercase keys, keeping the last value for duplicate keys. A missing
    record ID defaults to the file path and record number. Malformed or truncated files raise an error.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )

    def iter_records_with_size(batches: Batches) -> Iterator[tuple[dict, int]]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with files.open_input_stream(path) as stream:
                for record in _parse_records(stream, path, with_payload):
                    yield record, _ROW_BYTES + len(record["payload"] or b"")

    paths = files.repartition_by_file(
        reader.load(storage.escape_glob(input_dir)).select("path")
    )
    return map_batches(
        paths,
        lambda batches: batch_rows(iter_records_with_size(batches), RECORD_SCHEMA),
        RECORD_SCHEMA,
    )


def _parse_header_fields(data: bytes) -> list[tuple[str, str]]:
    text = data.decode(errors="replace")
    if "\n " in text or "\n\t" in text:
        text = _FOLDED_LINE_PATTERN.sub(" ", text)
    return [
        (name.lower(), value.rstrip(" \t"))
        for name, value in _HEADER_FIELD_PATTERN.findall(text)
    ]


def _parse_records(stream: BinaryIO, path: str, with_payload: bool) -> Iterator[dict]:
    for record_no, version in enumerate(filter(bytes.strip, stream), start=1):
        header_lines = []
        while (line := stream.readline()).strip():
            header_lines.append(line)
        header_fields = _parse_header_fields(b"".join(header_lines))
        headers = dict(header_fields)
        if (
            not version.startswith(b"WARC/")
            or not headers.get("content-length", "").isdigit()
        ):
            raise ValueError(f"record {record_no} of {path} is malformed")

        record = {
            "record_id": headers.get("warc-record-id") or f"{path}#{record_no}",
            "record_type": headers.get("warc-type"),
            "target_uri": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"),
            "concurrent_to": [
                value for name, value in header_fields if name == "warc-concurrent-to"
            ],
            "refers_to": headers.get("warc-refers-to"),
            **_block(stream, headers, with_payload, f"record {record_no} of {path}"),
        }
        if record["record_type"] == "revisit":
            declared_digest = headers.get("warc-payload-digest", "")
            record["payload_digest"] = (
                declared_digest.rpartition(":")[2].upper() or None
            )
        yield record


def _block(
    stream: BinaryIO, headers: dict[str, str], with_payload: bool, record_label: str
) -> dict:
    """Read one record's content block and return its metadata and optional payload."""

    def read_chunks(remaining_bytes: int) -> Iterator[bytes]:
        while remaining_bytes:
            if not (chunk := stream.read(min(remaining_bytes, _READ_BYTES))):
                raise ValueError(f"{record_label} is cut short")
            remaining_bytes -= len(chunk)
            yield chunk

    chunks = read_chunks(int(headers["content-length"]))
    first_chunk = next(chunks, b"")
    content_type = headers.get("content-type", "").lower()
    http_headers = None
    if content_type.startswith("application/http"):
        raw_headers, *body = _BLANK_LINE_PATTERN.split(first_chunk, maxsplit=1)
        http_headers = raw_headers.decode(errors="replace")
        first_chunk = b"".join(body)

    has_fields = content_type.startswith("application/warc-fields")
    digest = hashlib.sha1()
    size = 0
    payload_chunks = []
    for chunk in chain([first_chunk], chunks):
        digest.update(chunk)
        size += len(chunk)
        if with_payload or has_fields:
            payload_chunks.append(chunk)
    payload = b"".join(payload_chunks)
    return {
        "http_headers": http_headers,
        "fields": dict(_parse_header_fields(payload)) if has_fields else None,
        "payload_bytes": size,
        "payload_digest": base64.b32encode(digest.digest()).decode(),
        "payload": payload if with_payload else None,
    }
