"""Decode raw order-book responses written by a collector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from spreadhouse.functions.numbers import parse_long
from spreadhouse.functions.times import parse_instant
from spreadhouse.operators.frames import with_columns_evaluated_once
from spreadhouse.schemas import BOOK_SIDE, BOOK_SIDE_PRICES, RESPONSE_BODY

OK = "ok"

# JSON path of the body after it is wrapped in an array for parsing.
_BODY_JSON_PATH = "$[0]"

_STRICT_UNLIMITED_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
_JSON_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
# Matches every JSON string. For long keys, only the prefix and the closing quote are captured.
_LONG_KEY_PATTERN = rf'("{_JSON_CHAR_PATTERN}{{64}}+){_JSON_CHAR_PATTERN}++(")(?=\s*+:)|("(?:[^"\\]++|\\.)*+")'


def _parse_bodies(responses: DataFrame) -> DataFrame:
    """Add ``_json`` and the typed ``_body``, which is null unless the body is one JSON object."""
    # Spark's JSON parsers ignore anything after the first value. Wrap the body in an array and
    # append a sentinel element to detect trailing text.
    body = F.col("response_body")
    sentinel = F.xxhash64(body)
    wrapped = F.concat(
        F.lit("["), body, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    parsed = with_columns_evaluated_once(responses, _quick=F.try_parse_json(wrapped))

    fast_json = F.col("_quick")
    # All parsers reject very long keys. The schema has no long keys, so truncating them is safe.
    fallback_body = F.when(
        fast_json.isNull(), F.regexp_replace(body, _LONG_KEY_PATTERN, "$1$2$3")
    )
    document = F.when(
        F.col("_refused").isNotNull(), _parse_body_fallback(F.col("_refused"))
    ).when(F.try_variant_get(fast_json, "$[1]", "bigint") == sentinel, fast_json)
    parsed = with_columns_evaluated_once(
        with_columns_evaluated_once(parsed, _refused=fallback_body), _json=document
    )
    return with_columns_evaluated_once(
        parsed.drop("_quick", "_refused"), _body=_part(_BODY_JSON_PATH, RESPONSE_BODY)
    )


def _parse_body_fallback(body: Column) -> Column:
    """Parse a body that ``try_parse_json`` rejected, returning null if it is malformed.

    ``try_parse_json`` also rejects duplicate keys, deep nesting and very long numbers. This
    fallback skips fields outside the schema and keeps the last value of a duplicate key.
    """

    def parse_json(text: Column, schema: str) -> Column:
        return F.from_json(text, schema, _STRICT_UNLIMITED_JSON_OPTIONS)

    def is_null_or_starts_with(raw: Column, bracket: str) -> Column:
        # from_json would keep an earlier value of a duplicate key if the last has the wrong type.
        return F.coalesce(raw.startswith(bracket), F.lit(True))

    def parse_side(name: str) -> Column:
        def parse_as(data_type: str) -> Column:
            return parse_json(body, f"payload struct<{name}: {data_type}>")["payload"][
                name
            ]

        # Parsing per level isolates malformed levels; parsing the whole array can skip any nesting.
        level_schema = BOOK_SIDE.elementType.simpleString()
        parsed_per_level = F.transform(
            parse_as("array<string>"), lambda text: parse_json(text, level_schema)
        )
        levels = F.coalesce(parsed_per_level, parse_as(f"array<{level_schema}>"))
        return F.when(is_null_or_starts_with(parse_as("string"), "["), levels)

    sentinel = F.xxhash64(body).cast("string")
    wrapped = F.concat(F.lit("["), body, F.lit(',{"_seal":"'), sentinel, F.lit('"}]'))
    objects = parse_json(wrapped, "array<struct<_seal: string>>")
    is_single_object = body.rlike(r"\A\s*+\{") & (
        F.get(objects, 1)["_seal"] == sentinel
    )

    payload = parse_json(body, RESPONSE_BODY.simpleString())["payload"]
    payload = payload.withField("bids", parse_side("bids")).withField(
        "asks", parse_side("asks")
    )
    payload = F.when(
        is_null_or_starts_with(parse_json(body, "payload string")["payload"], "{"),
        payload,
    )
    return F.when(
        is_single_object,
        F.to_variant_object(F.array(F.struct(payload.alias("payload")))),
    )


def _part(path: str, schema: DataType) -> Column:
    """Extract ``path`` from the parsed JSON, nulling only the values that don't fit ``schema``."""
    return F.try_variant_get("_json", path, schema.simpleString())


def decode_responses(responses: DataFrame, *, amounts: bool = True) -> DataFrame:
    """Decode batch or streaming responses into snapshots with an ``outcome`` column.

    The outcome is the first of ``http_error``, ``bad_json``, ``no_payload`` and ``bad_time`` that
    applies, or ``ok``. Only ok rows have ``updated_at``, ``sequence_no``, ``bids`` and ``asks``.
    With ``amounts=False``, levels contain only the price, which is cheaper to decode.
    """
    payload = F.col("_body.payload")
    is_http_ok = F.col("http_status").eqNullSafe(200)
    updated_at = F.when(is_http_ok, parse_instant(payload["updated_at"]))
    is_ok = F.col("updated_at").isNotNull()
    outcome = (
        F.when(~is_http_ok, "http_error")
        .when(F.col("_body").isNull(), "bad_json")
        .when(payload.isNull(), "no_payload")
        .when(~is_ok, "bad_time")
        .otherwise(OK)
    )
    side_schema = BOOK_SIDE if amounts else BOOK_SIDE_PRICES
    decoded = with_columns_evaluated_once(
        _parse_bodies(responses), updated_at=updated_at
    ).withColumns(
        {
            "outcome": outcome,
            "sequence_no": F.when(is_ok, parse_long(payload["sequence"])),
            "bids": F.when(
                is_ok, _part(f"{_BODY_JSON_PATH}.payload.bids", side_schema)
            ),
            "asks": F.when(
                is_ok, _part(f"{_BODY_JSON_PATH}.payload.asks", side_schema)
            ),
        }
    )
    return decoded.drop("_json", "_body")
