"""Tests that word index lookups are exact, even when fingerprints collide."""

import pyarrow as pa
import pytest

from spreadhouse.llm.word_index import WordIndex, argsort_for_index

SHARED_AFFIX_WORDS = [f"abcdefgh{n:03}stuvwxyz" for n in range(200)]
WORDS = [
    "",
    "\0",
    "a\0",
    "é",
    "日本語",
    *("a" * size for size in range(1, 40)),
    *SHARED_AFFIX_WORDS,
]


@pytest.mark.parametrize("listed", [[], [""], WORDS[::2], WORDS[1::2], WORDS[::-1]])
@pytest.mark.parametrize("skipped", [0, 3, len(WORDS)])
def test_lookup_finds_only_indexed_words(listed, skipped):
    sorted_words = [listed[i] for i in argsort_for_index(pa.array(listed, pa.string()))]
    positions = WordIndex(pa.array(sorted_words, pa.string())).places(
        pa.array(WORDS)[skipped:]
    )
    expected = [
        sorted_words.index(word) if word in listed else -1 for word in WORDS[skipped:]
    ]
    assert positions.tolist() == expected
