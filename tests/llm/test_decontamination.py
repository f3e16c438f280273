"""Test spaced-seed overlap detection against a brute-force sliding window search."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from spreadhouse.llm import queries
from spreadhouse.llm.decontamination import (
    SeedFamily,
    drop_contaminated,
    find_overlaps,
    mark_contaminated,
)
from spreadhouse.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_unchanged,
    documents,
    generate_text,
    generate_words,
)
from tests.support import collect_multiset, collect_tuples

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_spans(docs, items):
    spans = Counter()
    for doc_id, doc_words in ((doc_id, text.split()) for doc_id, text in docs):
        for item_id, item_words in ((item_id, text.split()) for item_id, text in items):
            for offset in range(-len(item_words), len(doc_words)):
                starts = [
                    start
                    for start in range(
                        max(offset, 0),
                        min(len(doc_words), len(item_words) + offset) - 12,
                    )
                    if sum(
                        doc_words[i] != item_words[i - offset]
                        for i in range(start, start + 13)
                    )
                    <= 2
                ]
                if starts:
                    spans[
                        doc_id, item_id, starts[0], starts[-1] + 13, starts[0] - offset
                    ] += 1
    return spans


def flagged(marked_df):
    return {
        doc_id
        for (doc_id,) in collect_tuples(marked_df.filter("contaminated"), "doc_id")
    }


def test_matches_with_two_word_substitutions_but_not_three(spark):
    item_words = generate_words(1, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (
            doc_id,
            " ".join(
                "other" if i in positions else word for i, word in enumerate(item_words)
            ),
        )
        for doc_id, positions in enumerate(substitutions)
    ]
    benchmark_df = documents(spark, [(1, " ".join(item_words))], BENCHMARK_SCHEMA)
    marked_df = mark_contaminated(documents(spark, rows), benchmark_df)
    assert flagged(marked_df) == {
        doc_id for doc_id, positions in enumerate(substitutions) if len(positions) == 2
    }


@pytest.mark.parametrize("max_broadcast_seeds", [2_000_000, 250])
def test_spans_match_brute_force_with_single_or_multiple_blocks(
    spark, cluster_like, max_broadcast_seeds
):
    rng = random.Random(2)
    items = list(
        enumerate(
            [
                generate_text(1, 20),
                generate_text(2, 77),
                generate_text(3, 200),
                "la di " * 9,
            ]
        )
    )
    rows = []
    for doc_id in range(40):
        item_words = rng.choice(items)[1].split()
        start = rng.randrange(len(item_words) // 2)
        passage = item_words[start : start + rng.randrange(150)]
        noisy_passage = [word if rng.random() > 0.12 else "x" for word in passage]
        padding = generate_words(100 + doc_id, rng.randrange(4))
        rows.append((doc_id, " ".join([*padding, *noisy_passage, *padding])))
    docs_df = documents(spark, rows)
    benchmark_df = documents(spark, items, BENCHMARK_SCHEMA)
    overlaps_df = find_overlaps(
        docs_df, benchmark_df, max_broadcast_seeds=max_broadcast_seeds
    )
    assert (
        collect_multiset(overlaps_df.drop("key"))
        == brute_force_spans(rows, items)
        != Counter()
    )


def test_handles_edge_cases_short_items_and_long_texts(spark):
    item = generate_text(1, 30)
    short_item = generate_text(2, 8)
    too_short_item = generate_text(3, 6)
    items = [
        (1, item),
        (1, item),
        (None, short_item),
        (2, too_short_item),
        (3, None),
        (4, ""),
    ]
    contaminated_rows = [
        (1, f"{generate_text(4, 100_000)} {item.upper().replace(' ', ', ')}"),
        (None, f"before {short_item} after"),
        *[(904, item)] * 2,
    ]
    clean_rows = [
        *EDGE_CASE_ROWS,
        (2, too_short_item),
        (3, short_item.rpartition(" ")[0] + " changed"),
    ]
    docs_df = documents(spark, [*contaminated_rows, *clean_rows])
    benchmark_df = documents(spark, items, BENCHMARK_SCHEMA)

    marked_df = mark_contaminated(docs_df, benchmark_df)
    assert collect_multiset(marked_df.filter("contaminated")) == Counter(
        [(1, True, 1, 1, 30), (None, True, 1, None, 8), *[(904, True, 1, 1, 30)] * 2]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(clean_rows)
    assert_columns_unchanged(clean_df, docs_df)


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        mark_contaminated(
            documents(spark, []), documents(spark, rows, BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(spark, rows), documents(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="no mask survives"):
        SeedFamily(masks=("111111",))


def test_flagged_sample_documents_are_bounded_by_ngram_overlap(spark, sample_dir):
    def read_words_by_id(table, id_column):
        rows = collect_tuples(
            read_corpus_table(spark, sample_dir, table), id_column, "text"
        )
        return {row_id: re.findall(r"[^\W_]+", text.lower()) for row_id, text in rows}

    def extract_ngrams(words, n):
        return set(zip(*(words[offset:] for offset in range(n))))

    def find_overlapping_ids(n):
        benchmark_ngrams = set().union(
            *(extract_ngrams(item_words, n) for item_words in items.values())
        )
        return {
            doc_id
            for doc_id, doc_words in docs.items()
            if extract_ngrams(doc_words, n) & benchmark_ngrams
        }

    docs = read_words_by_id("documents", "doc_id")
    items = read_words_by_id("benchmark", "item_id")
    flagged_ids = flagged(queries.benchmark_contamination(spark, sample_dir))
    assert set() < find_overlapping_ids(13) <= flagged_ids <= find_overlapping_ids(6)
