"""Archive pages as WARC transactions and reassemble WARC records into captures.

A crawler stores one fetch as request, response and metadata records, linked only by their
``WARC-Concurrent-To`` headers. Links may point in either direction and may span files.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadhouse.llm.rows import null_to_empty, stored
from spreadhouse.llm.warc import (
    RECORD_SCHEMA,
    payload_digest,
    serialize_record,
    write_warc,
)
from spreadhouse.operators.frames import with_columns_evaluated_once, union_all
from spreadhouse.operators.joins import lookup_join

_ANCHOR_RECORD_TYPES = ("response", "revisit", "resource")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write each page (``page_id``, ``url``, ``html``) as a WARC transaction to a new directory.

    A transaction is a request, a response with the HTML in UTF-8, and metadata with the
    ``page-id``. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    largest id stores the payload, and its duplicates are written as revisit records. A null id
    ranks lowest, and a hash of the URL breaks ties.

    Null HTML becomes an empty payload, and HTML may have any length. A null URL becomes
    ``about:invalid``, and spaces, tabs and line breaks in a URL are percent-encoded. Duplicate rows
    get the same record ids, so they assemble into one capture. Other columns are ignored, and empty
    input writes no file.
    """
    payload = null_to_empty("html").cast("binary")
    payloads = pages.select(
        "page_id", _target_uri().alias("uri"), payload.alias("payload")
    )
    # SHA-1 collisions can be crafted, so a second hash must also match.
    content = F.struct(
        payload_digest(F.col("payload")).alias("digest"),
        F.xxhash64("payload").alias("check"),
        F.octet_length("payload").alias("size"),
    )
    capture_key = F.concat_ws(" ", "page_id", "uri", "content.digest", "content.check")
    hashed_pages = with_columns_evaluated_once(payloads, content=content).withColumn(
        "capture", F.md5(capture_key)
    )

    revisits = stored(
        _find_revisits(stored(hashed_pages.drop("payload")), min_revisit_bytes)
    )
    responses = lookup_join(
        hashed_pages, revisits.select("capture"), ["capture"], "left_anti"
    )
    timestamp = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    records = _build_transaction_records(f"{timestamp:%Y-%m-%dT%H:%M:%SZ}").alias(
        "records"
    )
    write_warc(union_all([responses, revisits]).select(records), output_dir)


def assemble_captures(records: DataFrame, *, max_nested: int = 1000) -> DataFrame:
    """Nest the records from :func:`~spreadhouse.llm.warc.read_warc` into one row per capture.

    Columns: ``capture_id``, ``part``, ``response`` (the response, revisit or resource record whose
    id is the capture id), and the arrays ``requests`` and ``metadata``, sorted by record id.

    Each record is assigned to the response that is the fewest concurrent-to links away, in either
    direction; ties go to the smaller id. A record with no reachable response forms its own capture
    with a null ``response``. Records of other types or without an id are dropped, and the rest are
    deduplicated by id. Other columns are ignored, and empty input returns an empty DataFrame.

    ``part`` is 0 unless a capture exceeds ``max_nested`` records. Such a capture is split across
    rows of about that size, so no record is lost and no single task has to hold them all.
    """
    record_type = F.col("record_type")
    is_anchor = record_type.isin(*_ANCHOR_RECORD_TYPES)
    is_capture_record = F.col("record_id").isNotNull() & (
        is_anchor | record_type.isin("request", "metadata")
    )
    records = stored(records.select(*RECORD_SCHEMA.names).filter(is_capture_record))

    assignments = _assign_capture_ids(records, records.filter(is_anchor))
    part_counts = assignments.groupBy("capture_id").agg(
        F.ceil(F.count("*") / max_nested).alias("parts")
    )
    members = (
        records.dropDuplicates(["record_id"])
        .join(assignments, "record_id", "left")
        .withColumn("capture_id", F.coalesce("capture_id", "record_id"))
    )
    members = lookup_join(
        members, stored(part_counts.filter(F.col("parts") > 1)), ["capture_id"], "left"
    )
    part_index = F.when(~is_anchor, F.pmod(F.xxhash64("record_id"), F.col("parts")))

    record = F.struct(*RECORD_SCHEMA.names)
    nested = members.groupBy(
        "capture_id", F.coalesce(part_index, F.lit(0)).alias("part")
    ).agg(F.array_sort(F.collect_list(record), _compare_record_ids).alias("records"))

    def filter_by_type(*types: str) -> Column:
        return F.filter("records", lambda member: member["record_type"].isin(*types))

    return nested.select(
        "capture_id",
        "part",
        F.get(filter_by_type(*_ANCHOR_RECORD_TYPES), 0).alias("response"),
        filter_by_type("request").alias("requests"),
        filter_by_type("metadata").alias("metadata"),
    )


def extract_archived_pages(captures: DataFrame) -> DataFrame:
    """Extract pages from assembled captures, resolving each revisit to its original payload.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to`` (the page id of a revisit's
    response), ``payload_bytes``, ``payload_digest``, ``payload`` and ``n_records``. A revisit whose
    response is missing has only its declared digest.
    """
    page_ids = F.transform(
        "metadata.fields", lambda fields: fields["page-id"].try_cast("bigint")
    )
    pages = stored(
        captures.filter(F.col("response").isNotNull()).select(
            F.array_max(page_ids).alias("page_id"),
            (1 + F.size("requests") + F.size("metadata")).alias("n_records"),
            F.col("response.target_uri").alias("url"),
            *(f"response.{name}" for name in ("record_id", "record_type", "refers_to")),
            *(
                f"response.{name}"
                for name in ("payload_bytes", "payload_digest", "payload")
            ),
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    payload_cols = ["payload_bytes", "payload_digest", "payload"]
    originals = pages.filter(~is_revisit)
    original_lookup = originals.select(
        F.col("record_id").alias("refers_to"),
        F.struct("page_id", *payload_cols).alias("original"),
    )
    resolved_revisits = lookup_join(
        pages.filter(is_revisit), original_lookup, ["refers_to"], "left"
    ).withColumns(
        {
            "refers_to": F.col("original.page_id"),
            "payload_bytes": F.col("original.payload_bytes"),
            "payload_digest": F.coalesce("original.payload_digest", "payload_digest"),
            "payload": F.col("original.payload"),
        }
    )
    return union_all([originals.drop("refers_to"), resolved_revisits]).select(
        "page_id", "url", "record_type", "refers_to", *payload_cols, "n_records"
    )


def _target_uri() -> Column:
    uri = F.coalesce("url", F.lit("about:invalid"))
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri


def _find_revisits(hashed_pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return duplicate-content captures with their ``original``, without shuffling payloads."""
    originals = (
        hashed_pages.filter(F.col("content.size") >= min_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "capture")).alias("top"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .select("content", F.col("top.capture").alias("original"))
    )
    duplicates = lookup_join(hashed_pages, originals, ["content"], likely_small=True)
    return duplicates.filter(F.col("capture") != F.col("original")).distinct()


def _record_id(capture: Column, record_type: str) -> Column:
    """Build a name-based UUID, so that a retried task writes the same record id."""
    digest = F.md5(F.concat(capture, F.lit(record_type)))
    layout = (
        ("<urn:uuid:", 1, 8),
        ("-", 9, 4),
        ("-3", 14, 3),
        ("-8", 18, 3),
        ("-", 21, 12),
    )
    parts = (
        F.concat(F.lit(prefix), F.substring(digest, *span)) for prefix, *span in layout
    )
    return F.concat(*parts, F.lit(">"))


def _build_transaction_records(date: str) -> Column:
    """Serialize the request, response or revisit, and metadata records of a hashed page."""
    capture, uri = F.col("capture"), F.col("uri")
    is_revisit = F.col("original").isNotNull()
    concurrent_headers = {"WARC-Concurrent-To": _record_id(capture, "response")}

    def build_record(
        record_type: str, content_type: str, headers: dict[str, Column], block: Column
    ) -> Column:
        common_headers = {
            "WARC-Type": F.lit(record_type),
            "WARC-Record-ID": _record_id(capture, record_type),
            "WARC-Date": F.lit(date),
            "WARC-Target-URI": uri,
            "Content-Type": F.lit(content_type),
        }
        return serialize_record({**common_headers, **headers}, block)

    host, target = (
        F.regexp_extract(uri, r"://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    request = F.concat(
        F.lit("GET /"), target, F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n")
    )
    response_head = F.concat(
        F.lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        F.col("content.size").cast("string"),
        F.lit("\r\n\r\n"),
    )
    response = F.concat(response_head.cast("binary"), F.coalesce("payload", F.lit(b"")))
    payload_headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "content.digest"),
        "WARC-Refers-To": _record_id(F.col("original"), "response"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
    }
    fields = null_to_empty(
        F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n"))
    )
    return F.array(
        build_record(
            "request", "application/http; msgtype=request", concurrent_headers, request
        ),
        build_record(
            "response", "application/http; msgtype=response", payload_headers, response
        ),
        build_record("metadata", "application/warc-fields", concurrent_headers, fields),
    )


def _assign_capture_ids(records: DataFrame, anchors: DataFrame) -> DataFrame:
    """Map each reachable non-anchor ``record_id`` to a ``capture_id`` by breadth-first search."""
    directed_edges = records.select(
        "record_id", F.explode("concurrent_to").alias("neighbour")
    )
    edges = directed_edges.union(
        directed_edges.select("neighbour", "record_id")
    ).dropna()
    frontier = anchors.select("record_id", F.col("record_id").alias("capture_id"))
    assignments = [frontier.limit(0)]
    while not frontier.isEmpty():
        edges = stored(
            lookup_join(edges, frontier.select("record_id"), ["record_id"], "left_anti")
        )
        if edges.isEmpty():
            break
        candidates = lookup_join(
            edges, frontier.toDF("neighbour", "capture_id"), ["neighbour"]
        )
        frontier = stored(
            candidates.groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))
        )
        assignments.append(frontier)
    return union_all(assignments)


def _compare_record_ids(left: Column, right: Column) -> Column:
    left_id = left["record_id"]
    right_id = right["record_id"]
    return F.when(left_id < right_id, -1).when(left_id > right_id, 1).otherwise(0)
