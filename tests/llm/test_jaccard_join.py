"""Test the token-group Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from spreadhouse.llm.jaccard_join import (
    _find_candidate_pairs,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from spreadhouse.llm.rows import stored
from spreadhouse.llm.token_groups import find_component_roots
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_unchanged,
    documents,
    generate_text,
    generate_words,
    split_words,
)
from tests.support import collect_multiset, create_df, get_physical_plan


def brute_force_jaccard_join(rows, shingle_size, threshold_percent):
    shingle_sets = []
    for words in (split_words(text) for _, text in rows):
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees.update([a, b])
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged

    def get_min_doc_id(members):
        return min(
            (rows[i][0] for i in members if rows[i][0] is not None), default=None
        )

    return Counter(
        (row[0], len(shingle_sets[i]), get_min_doc_id(components[i]), degrees[i])
        for i, row in enumerate(rows)
    )


def generate_near_duplicates(seed):
    """Generate text variants near the similarity threshold, plus texts that share a passage."""
    rng, texts = random.Random(seed), []
    shared_passage = generate_words(0, 60)
    for group_seed, (length, count) in enumerate(
        [(120, 70), (40, 25), (12, 15), (400, 8), (3, 4)], 1
    ):
        variants = [generate_words(group_seed, length)]
        for _ in range(count):
            words = list(rng.choice([variants[0], variants[-1]]))
            position = rng.choice([rng.randrange(len(words) + 1), len(words)])
            words[position : position + rng.randrange(2)] = rng.choices(
                "xyZ", k=rng.randrange(3)
            )
            variants.append(words)
        texts += variants
    texts += [shared_passage + generate_words(100 + n, n) for n in range(25)]
    rng.shuffle(texts)
    return list(enumerate(" ".join(words) for words in texts))


@pytest.mark.parametrize(
    ("size", "percent", "options"),
    [(4, 85, {}), (5, 80, {"group_members": 4}), (1, 50, {"sketch_bits": 8})],
)
def test_clusters_and_degrees_match_brute_force(spark, size, percent, options):
    rows = [*generate_near_duplicates(percent), *EDGE_CASE_ROWS]
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), shingle_words=size, threshold=percent / 100, **options
    )
    assert collect_multiset(clusters_df) == brute_force_jaccard_join(
        rows, size, percent
    )


def test_similarity_threshold_is_inclusive_for_short_and_long_texts(
    spark, cluster_like
):
    words = generate_words(1, 100_003)
    lengths = {1: 100_003, 2: 85_003, 3: 72_252, 4: 23, 5: 20, 6: 17}
    rows = [(doc_id, " ".join(words[:length])) for doc_id, length in lengths.items()]
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), shingle_words=4, threshold=0.85
    )
    expected = {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6}
    assert collect_multiset(clusters_df, "doc_id", "component_id") == Counter(
        expected.items()
    )


def test_keeps_lowest_id_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 100)
    near_duplicates = [
        (5, text),
        (3, f"{text} more"),
        (None, text.upper()),
        (904, f"so {text}"),
    ]
    docs_df = documents(spark, [*EDGE_CASE_ROWS, *near_duplicates])
    result_df = drop_near_duplicates(docs_df)
    assert collect_multiset(result_df, "doc_id", "text") == Counter(
        [*EDGE_CASE_ROWS, near_duplicates[1]]
    )
    assert_columns_unchanged(result_df, docs_df)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_has_no_matches(spark, rows):
    assert collect_multiset(
        cluster_near_duplicates(documents(spark, rows))
    ) == brute_force_jaccard_join(rows, 5, 80)


def test_candidate_pair_search_reuses_shuffle_exchange(spark):
    rows = [(group, [7, 8], 1, 0, 9, 9) for group in (1, 2)]
    schema = "group long, rare array<long>, members long, surplus long, smallest long, largest long"
    pairs_df = _find_candidate_pairs(
        stored(create_df(spark, rows, schema)), Fraction(4, 5)
    )
    assert collect_multiset(pairs_df) == Counter([(1, 2)])
    assert "ReusedExchange" in get_physical_plan(pairs_df)


def test_bipartite_path_graph_forms_single_component():
    adjacency = (np.eye(6, 7) + np.eye(6, 7, 1)).astype(bool)[[3, 1, 5, 0, 4, 2]]
    row_roots, column_roots = find_component_roots(adjacency)
    assert not row_roots.any() and not column_roots.any()
