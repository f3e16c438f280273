"""Small synthetic corpora, including edge cases that every operator must handle."""

import random
import re
import string

from tests.support import create_df

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally, plus two that require backtick quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "group",
    "count",
    "size",
    "words",
    "score",
    "kept",
    "_salt",
    "a.b",
    "with space",
)

# Null and duplicate ids, duplicate rows, and null or blank texts.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (None, "a text that has no id at all"),
    (None, None),
    (904, "this row comes twice over"),
    (904, "this row comes twice over"),
    (904, "and another text shares its id"),
]

UNICODE_TEXTS = [
    "It's  2024!\n\nThey'll say 'HELLO', won't they?  ",
    "Straße İstanbul ΟΔΟΣ naïve é 한 東京 🙂👍🏽",
    "a   b  c\u0085 d\x1c e \x00 f\r\n\tg",
    "end<|endoftext|> two  <|endoftext|>\n\n<|startoftext|>x<|ENDOFTEXT|>",
    "...'s x''t ½ ² 1,000.5 a≮b",
]


def lower_ascii(text):
    return (text or "").translate(_ASCII_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def generate_words(seed, count):
    """Generate random words that are unlikely to repeat within or across seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(count)]


def generate_text(seed, count):
    return " ".join(generate_words(seed, count))


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame of ``rows`` in up to three partitions, adding ``CONFLICTING_COLUMNS``."""
    extra_columns = (f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return create_df(spark, rows, schema).coalesce(3).selectExpr("*", *extra_columns)


def assert_columns_unchanged(result_df, docs_df):
    assert result_df.dtypes == docs_df.dtypes
    extra_values = (
        result_df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS))
        .distinct()
        .collect()
    )
    assert [tuple(row) for row in extra_values] in ([], [CONFLICTING_COLUMNS])
