"""Read the source system's CSV exports, resolving columns by name.

Files for the same entity may have reordered or extra columns. Spark's CSV reader applies one
schema to all files by position, so lines are read as text and parsed against their own file's
header. Large files are still split across tasks.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadhouse.functions.csv_text import field_text, split_fields
from spreadhouse.functions.numbers import parse_amount, parse_long
from spreadhouse.functions.times import parse_instant
from spreadhouse.operators.frames import with_columns_evaluated_once
from spreadhouse.operators.joins import lookup_join
from spreadhouse.schemas import ENTITY_COLUMNS, EXPORT_LINE, RECORD
from spreadhouse.sources.text_lines import with_line_numbers
from spreadhouse.storage import exists

OK = "ok"
MISSING_COLUMN = "missing_column"

# The source system's export file name for each entity.
EXPORT_NAMES = {
    "users": "user_id_sample_data.csv",
    "deposits": "deposit_sample_data.csv",
    "withdrawals": "withdrawals_sample_data.csv",
    "events": "event_sample_data.csv",
}

# A large export may be stored as chunks that each repeat its header. Partition values identify the
# export and the chunk's first data line number; a Parquet table maps exports to their source paths.
CHUNK_PARTITION_COLUMNS = ("export", "first_line", "name")
CHUNK_SOURCES = "piece_sources"

_PARSERS = {
    "id": parse_long,
    "event_timestamp": partial(parse_instant, allow_space=True, assume_utc=True),
    "amount": parse_amount,
}


def _entity_from_path(path: Column) -> Column:
    """Infer the entity from the file name, else the parent directory minus any ``key=`` prefix."""
    entity_map = F.map_from_arrays(
        F.lit([*EXPORT_NAMES.values()]), F.lit([*EXPORT_NAMES])
    )
    parent_dir = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    candidate_names = F.substring_index(path, "/", -1), F.substring_index(
        parent_dir, "=", -1
    )
    return F.coalesce(*(entity_map[name] for name in candidate_names))


def read_export_lines(spark: SparkSession, raw_root: str) -> DataFrame:
    """Read exports under ``raw_root`` as ``file_path``, ``line_no``, ``entity`` and ``line_text``.

    Exports are discovered recursively. Each is either a file named in ``EXPORT_NAMES`` or a
    directory of that name whose files each have a header. Other files are not read. The chunks of
    a restored export are read back as the original file.
    """
    path = F.col("_metadata.file_path")
    text_df = spark.read.text(raw_root, lineSep="\n", recursiveFileLookup=True)
    lines_df = with_line_numbers(
        text_df.filter(_entity_from_path(path).isNotNull()), path
    )
    lines_df = lines_df.withColumn("entity", _entity_from_path(F.col("file_path")))
    if exists(spark, f"{raw_root}/{CHUNK_SOURCES}"):
        reader = spark.read.schema("export string, file_path string")
        lines_df = _reassemble_chunks(
            lines_df, reader.parquet(f"{raw_root}/{CHUNK_SOURCES}")
        )
    return lines_df.select(*EXPORT_LINE.names)


def _reassemble_chunks(lines_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Restore the original paths and line numbers of chunked exports and deduplicate headers."""
    chunk_pattern = r"/export=(\w+)/first_line=(-?\d+)/[^/]+/[^/]+\z"
    export_id, first_line = (
        F.regexp_extract("file_path", chunk_pattern, group) for group in (1, 2)
    )
    lookup_df = sources_df.withColumnRenamed("file_path", "source")
    joined_df = lookup_join(
        lines_df.withColumn("export", export_id), lookup_df, ["export"], "left"
    )

    is_header = F.col("line_no") == 1
    path_override = {"file_path": F.coalesce("source", "file_path")}
    line_offset = F.when(
        F.col("source").isNotNull(), first_line.try_cast("bigint") - 2
    ).otherwise(0)
    records_df = joined_df.filter(~is_header).withColumns(
        {**path_override, "line_no": F.col("line_no") + line_offset}
    )
    headers_df = (
        joined_df.filter(is_header)
        .withColumns(path_override)
        .dropDuplicates(["file_path"])
    )
    return records_df.filter(~is_header).unionByName(headers_df)


def _entity_has_column(column: str) -> Column:
    return F.col("entity").isin(
        [e for e, columns in ENTITY_COLUMNS.items() if column in columns]
    )


def _parse_header_layouts(lines_df: DataFrame) -> DataFrame:
    """Return each file's field count and each known column's 1-based position (null if absent)."""
    header_names = F.transform(split_fields(F.col("line_text")), field_text)
    headers_df = with_columns_evaluated_once(
        lines_df.filter(F.col("line_no") == 1), names=header_names
    )
    positions = (
        F.nullif(F.array_position("names", name).cast("int"), F.lit(0)).alias(name)
        for name in RECORD.names
    )
    return headers_df.select(
        "file_path",
        F.array_size("names").alias("width"),
        F.struct(*positions).alias("place"),
    )


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Parse export lines into typed records, tagging invalid ones with a failure reason.

    Returns the four input columns, an ``outcome`` and the ``RECORD`` columns. The outcome is the
    first of ``missing_column``, ``field_count``, ``bad_id``, ``bad_timestamp`` and ``bad_amount``
    that applies, or ``ok``; entity columns are populated only for ``ok`` rows. Empty fields become
    null, values are not trimmed, and timestamps without an offset are treated as UTC.
    """
    lines_df = lines_df.withColumn("line_text", F.rtrim("line_text", F.lit("\r")))
    records_df = lines_df.filter(
        (F.col("line_no") != 1)
        & (F.col("line_text") != "")
        & F.col("entity").isin(*ENTITY_COLUMNS)
    )
    records_df = lookup_join(
        records_df,
        _parse_header_layouts(lines_df),
        ["file_path"],
        "left",
        likely_small=True,
    )
    records_df = with_columns_evaluated_once(
        records_df, fields=split_fields(F.col("line_text"))
    )

    def extract_field(name: str) -> Column:
        return F.when(
            _entity_has_column(name), F.try_element_at("fields", F.col(f"place.{name}"))
        )

    def parse_field(name: str) -> Column:
        text = F.col(f"{name}_text")
        return _PARSERS[name](text) if name in _PARSERS else text

    # Separate steps also keep each generated method small enough for the JVM to compile.
    col_names = RECORD.names
    records_df = with_columns_evaluated_once(
        records_df, **{f"{name}_field": extract_field(name) for name in col_names}
    )
    records_df = with_columns_evaluated_once(
        records_df, **{f"{n}_text": field_text(F.col(f"{n}_field")) for n in col_names}
    )
    records_df = with_columns_evaluated_once(
        records_df, **{name: parse_field(name) for name in col_names}
    )
    records_df = records_df.withColumn("outcome", _classify_outcome())
    return records_df.select(
        "file_path",
        "line_no",
        "entity",
        "line_text",
        "outcome",
        *(
            F.when(F.col("outcome") == OK, F.col(name)).alias(name)
            for name in RECORD.names
        ),
    )


def _classify_outcome() -> Column:
    def has_parse_error(name: str) -> Column:
        return F.col(f"{name}_text").isNotNull() & F.col(name).isNull()

    has_missing_column = reduce(
        or_,
        (
            _entity_has_column(name) & F.col(f"place.{name}").isNull()
            for name in RECORD.names
        ),
    )
    return (
        F.when(has_missing_column, MISSING_COLUMN)
        .when(~F.array_size("fields").eqNullSafe(F.col("width")), "field_count")
        .when(has_parse_error("id"), "bad_id")
        .when(has_parse_error("event_timestamp"), "bad_timestamp")
        .when(has_parse_error("amount"), "bad_amount")
        .otherwise(OK)
    )
