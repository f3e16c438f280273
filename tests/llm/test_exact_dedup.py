"""Test that radix partitioning groups texts if and only if they are exact duplicates."""

from collections import Counter, defaultdict

import pytest

from spreadhouse.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_unchanged,
    documents,
    lower_ascii,
)
from tests.support import collect_multiset


def brute_force_dedup(rows, normalise):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normalise(text)].append(doc_id)
    expected = Counter()
    for ids in groups.values():
        ranked_ids = sorted(
            ids, key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True
        )
        expected.update(
            (doc_id, ranked_ids[0], len(ids), rank == 0)
            for rank, doc_id in enumerate(ranked_ids)
        )
    return expected


def test_distinguishes_texts_differing_at_any_radix_depth(spark, both_plan_sizes):
    # The last byte of each text falls just before, on or after a radix digit boundary.
    lengths = (63, 64, 65, 4_096, 4_097, 4_160, 4_161, 266_240, 266_304, 300_000)
    texts = [
        "x" * (length - 1) + last_char for length in lengths for last_char in "aAb"
    ]
    texts += [
        "é" * 40 + "Z",
        "é" * 40 + "z",
        "É" * 40 + "z",
        "a" + "é" * 32,
        "a" + "é" * 31 + "è",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, "a ", "a", "a\0", *["hot copy"] * 600]),
    ]
    marked_df = mark_exact_duplicates(documents(spark, rows))
    assert collect_multiset(
        marked_df, "doc_id", "keep_id", "group_size", "kept"
    ) == brute_force_dedup(rows, lower_ascii)


@pytest.mark.parametrize(("ignore_case", "kept"), [(True, [2]), (False, [1, 2])])
def test_keeps_one_row_per_text_and_preserves_columns(spark, ignore_case, kept):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (1, "Same"), (2, "same")])
    result_df = drop_exact_duplicates(docs_df, ignore_case=ignore_case)
    assert collect_multiset(result_df, "doc_id") == Counter(
        (doc_id,) for doc_id in [*kept, 902, 903, None, 904, 904]
    )
    assert_columns_unchanged(result_df, docs_df)


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).count() == 0
