"""Test that valid response bodies are decoded and synthetic malformed ones are rejected."""

import pytest

from spreadhouse.schemas import BOOK_RESPONSE
from spreadhouse.sources.responses import decode_responses
from tests.support import at, create_df


def make_response_body(top="", payload="", level="", bids='{"price":"1"}', after=""):
    """Build a valid response body with optional extra root, payload and price level fields."""
    sides = f'"bids":[{bids}],"asks":[{{{level}"price":2.5,"amount":"3"}}]'
    return f'{{{top}"payload":{{{payload}{sides},"updated_at":"2022-05-23T10:00:00Z"{after}}}}}'


def decoded(spark, bodies):
    rows = [
        (n, "usd_mxn", at("2022-05-23"), 200, body) for n, body in enumerate(bodies)
    ]

    def get_prices(side):
        return side and [level and level.price for level in side]

    result_df = decode_responses(create_df(spark, rows, BOOK_RESPONSE)).orderBy(
        "response_id"
    )
    return [
        (row.outcome, get_prices(row.bids), get_prices(row.asks))
        for row in result_df.collect()
    ]


EXTRA_JSON_FIELDS = {
    "repeated key": '"note":1,"note":{"a":1,"a":2},',
    "deep nesting": f'"note":{"[" * 5_000}{"]" * 5_000},',
    "long number": f'"note":{"7" * 5_000},',
    "long key": '"' + 'k\\"' * 30_000 + '" :1,',
}


@pytest.mark.parametrize("extra", EXTRA_JSON_FIELDS.values(), ids=EXTRA_JSON_FIELDS)
def test_extra_fields_are_ignored(spark, extra):
    bodies = [
        make_response_body(**{location: extra})
        for location in ("top", "payload", "level")
    ]
    assert decoded(spark, bodies) == [("ok", ["1"], ["2.5"])] * 3


def test_duplicate_keys_use_last_value(spark):
    cases = {
        make_response_body(top='"payload":{"updated_at":"never"},'): (
            "ok",
            ["1"],
            ["2.5"],
        ),
        make_response_body(payload='"bids":[{"price":"9"}],', level='"price":"9",'): (
            "ok",
            ["1"],
            ["2.5"],
        ),
        make_response_body(after=',"bids":"none"'): ("ok", None, ["2.5"]),
        make_response_body(after=',"updated_at":7'): ("bad_time", None, None),
        make_response_body()[:-1] + ',"payload":5}': ("no_payload", None, None),
        make_response_body(top='"a":1,"a":1,', bids='5,null,[1],{"price":"1"}'): (
            "ok",
            [None, None, None, "1"],
            ["2.5"],
        ),
    }
    assert decoded(spark, cases) == list(cases.values())


@pytest.mark.parametrize("top", ["", EXTRA_JSON_FIELDS["repeated key"]])
def test_body_must_be_single_valid_json_object(spark, top):
    valid_body = make_response_body(top=top)
    bodies = [
        *(
            valid_body + suffix
            for suffix in (" x", "]", ",{}", valid_body, '],{"_seal":"1"}]')
        ),
        valid_body[:-1],
        f"[{valid_body}]",
        valid_body.replace('"3"', "'3'"),
        valid_body.replace("2.5", "NaN"),
        valid_body.replace("2.5", "02.5"),
        valid_body.replace("}]", "},]"),
        "null",
        "",
        None,
    ]
    assert decoded(spark, bodies) == [("bad_json", None, None)] * len(bodies)
