"""Read the legacy spread lake, laid out as ``BOOK/bid_ask_spread/yyyyMMdd/HH/NAME.csv``.

Its files were appended to line by line. Some have no header, most use CRLF line endings and a few
lines are malformed, so each line is validated independently.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadhouse.functions.csv_text import FIELD_PATTERN, field_text
from spreadhouse.functions.numbers import NUMBER_PATTERN
from spreadhouse.functions.times import parse_instant
from spreadhouse.operators.frames import with_columns_evaluated_once
from spreadhouse.schemas import FILE_LINE, SPREAD_ROW, TEXT, schema_of
from spreadhouse.sources.text_lines import with_line_numbers
from spreadhouse.storage import empty_dataframe, escape_glob, glob_paths

# The lake's dataset directory name and CSV header.
DATASET = "bid_ask_spread"
HEADER = "timestamp,book,bid,ask,spread"

PARTITION_COLUMNS = ("lake_book", "lake_day", "lake_hour")

# Matches the last five components of a lake file path; the book cannot be "." or "..".
_LAKE_FILE_PATTERN = rf"\A(?!\.\.?/)[^/]++/{DATASET}/\d{{8}}/\d\d/[^/]+\.csv\z"
# Matches a timestamp, a non-empty book and three numbers, each optionally quoted.
_ROW_PATTERN = rf'\A(?:"[^",]++"|[^",]++),(?!"",)({FIELD_PATTERN})(?:,{NUMBER_PATTERN}|,"{NUMBER_PATTERN}"){{3}}\r?\z'


def with_path_partitions(lines_df: DataFrame) -> DataFrame:
    """Keep lines whose ``file_path`` matches the lake layout and add its raw partition values."""
    if set(PARTITION_COLUMNS) <= set(lines_df.columns):
        return lines_df

    def get_path_suffix(depth: int) -> Column:
        return F.substring_index("file_path", "/", -depth)

    depths = {"lake_book": 5, "lake_day": 3, "lake_hour": 2}
    partition_exprs = {
        name: F.substring_index(get_path_suffix(n), "/", 1)
        for name, n in depths.items()
    }
    return lines_df.filter(get_path_suffix(5).rlike(_LAKE_FILE_PATTERN)).withColumns(
        partition_exprs
    )


def _case_insensitive_glob(name: str) -> str:
    return "".join(
        f"[{c.lower()}{c.upper()}]" if c.lower() != c.upper() else escape_glob(c)
        for c in name
    )


def _time_globs(day: date | None, hour: int | None) -> tuple[str, str]:
    return "*" if day is None else f"{day:%Y%m%d}", (
        "*" if hour is None else f"{hour:02d}"
    )


def read_lake_lines(
    spark: SparkSession,
    markets_root: str,
    *,
    book: str | None = None,
    day: date | None = None,
    hour: int | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Read lines as ``file_path`` and ``line_text``, listing only the matching partitions.

    ``markets_root`` contains the book directories, which are matched to ``book`` case-insensitively.
    Filters can be combined freely, e.g. one hour across all days and books. ``numbered`` adds the
    ``line_no`` column required for audits, at the cost of a scratch copy.
    """
    glob_parts = (
        escape_glob(markets_root),
        "*" if book is None else _case_insensitive_glob(book),
        DATASET,
        *_time_globs(day, hour),
    )
    partition_paths = glob_paths(spark, "/".join(glob_parts))
    if not partition_paths:
        empty_df = empty_dataframe(spark, FILE_LINE)
        return empty_df if numbered else empty_df.drop("line_no")
    text_df = spark.read.text(
        list(map(escape_glob, partition_paths)), lineSep="\n", pathGlobFilter="*.csv"
    )
    # Spark returns percent-encoded paths. Escape "+" so url_decode does not turn it into a space.
    encoded_path = F.col("_metadata.file_path")
    decoded_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    path = F.when(encoded_path.contains("%"), decoded_path).otherwise(encoded_path)
    if numbered:
        return with_line_numbers(text_df, path)
    return with_columns_evaluated_once(text_df, file_path=path).select(
        "file_path", F.col("value").alias("line_text")
    )


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add the partition columns, the five parsed fields and a ``kind`` to each lake line.

    ``kind`` is ``row``, ``header``, ``empty`` or ``unreadable``. Source values are preserved: the
    spread is not recomputed, and each row keeps the partition it was read from.
    """
    line = F.col("line_text")

    def get_last_fields(count: int) -> Column:
        return F.substring_index(line, ",", -count)

    def get_first_field(text: Column) -> Column:
        return F.btrim(F.substring_index(text, ",", 1), F.lit('"\r'))

    # A single regex validates the line and extracts the book, the only field that may have commas.
    extracted_df = with_columns_evaluated_once(
        with_path_partitions(lines_df),
        _book=F.regexp_extract(line, _ROW_PATTERN, 1),
        _time=get_first_field(line),
    )
    is_well_formed = F.col("_book") != ""
    numeric_fields = {
        "bid": get_last_fields(3),
        "ask": get_last_fields(2),
        "spread": get_last_fields(1),
    }
    parsed_df = with_columns_evaluated_once(
        extracted_df,
        orderbook_timestamp=F.when(
            is_well_formed, parse_instant(F.col("_time"), allow_space=True)
        ),
        book=field_text(F.col("_book")),
        **{
            n: F.when(is_well_formed, get_first_field(text).cast("double"))
            for n, text in numeric_fields.items()
        },
    )
    all_finite = F.greatest(*map(F.abs, numeric_fields)) < float("inf")
    kind = (
        F.when(F.col("orderbook_timestamp").isNotNull() & all_finite, "row")
        .when(line.isin(HEADER, f"{HEADER}\r"), "header")
        .when(line.isin("", "\r"), "empty")
        .otherwise("unreadable")
    )
    return parsed_df.withColumn("kind", kind).drop("_book", "_time")


def lake_rows(lines_df: DataFrame) -> DataFrame:
    """Return the valid rows, with partition columns first and ``lake_book`` lowercased."""
    valid_df = classify_lines(lines_df).filter(F.col("kind") == "row")
    return valid_df.withColumn("lake_book", F.lower("lake_book")).select(
        *PARTITION_COLUMNS, *SPREAD_ROW.names
    )


def scan_lake(
    spark: SparkSession,
    markets_root: str,
    *,
    book: str | None = None,
    day: date | None = None,
    hour: int | None = None,
) -> DataFrame:
    """Read valid rows for the given book, day and hour; an omitted filter matches all partitions.

    Also supports restored lakes, which use Hive-style ``key=value`` partitions.
    """
    is_restored = bool(
        glob_paths(spark, f"{escape_glob(markets_root)}/{PARTITION_COLUMNS[0]}=*")
    )
    read_lines = _read_restored_lines if is_restored else read_lake_lines
    return lake_rows(read_lines(spark, markets_root, book=book, day=day, hour=hour))


def has_legacy_layout(spark: SparkSession, markets_root: str) -> bool:
    """Return whether ``markets_root`` contains book directories in the legacy layout."""
    return bool(glob_paths(spark, f"{escape_glob(markets_root)}/*/{DATASET}"))


def _read_restored_lines(
    spark: SparkSession,
    markets_root: str,
    *,
    book: str | None,
    day: date | None,
    hour: int | None,
) -> DataFrame:
    """Read ``line_text`` and the partition columns from a restored lake.

    Spark escapes book names in partition paths, so pruning by book is left to Spark.
    """
    glob_parts = [
        f"{name}={glob}"
        for name, glob in zip(PARTITION_COLUMNS, ("*", *_time_globs(day, hour)))
    ]
    while len(glob_parts) > 1 and glob_parts[-1].endswith("*"):
        glob_parts.pop()
    schema = schema_of(**dict.fromkeys(("line_text", *PARTITION_COLUMNS), TEXT))
    partition_paths = glob_paths(
        spark, "/".join([escape_glob(markets_root), *glob_parts])
    )
    if not partition_paths:
        return empty_dataframe(spark, schema)
    reader = spark.read.schema(schema).option("basePath", markets_root)
    lines_df = reader.text(list(map(escape_glob, partition_paths)), lineSep="\n")
    return (
        lines_df
        if book is None
        else lines_df.filter(F.lower("lake_book") == F.lower(F.lit(book)))
    )
