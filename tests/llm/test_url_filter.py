"""Tests that listed URL rules take precedence and mined rules match a brute-force search."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from spreadhouse.llm.queries import URL_RULES
from spreadhouse.llm.url_filter import (
    classify_urls,
    mine_block_rules,
    assign_weak_labels,
)
from tests.llm.corpus import documents, generate_words
from tests.support import collect_multiset, get_physical_plan, collect_tuples

LABELLED_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed, count):
    """Yield synthetic (url, blocked) rows that block one entire host and one host/page pair."""
    rng = random.Random(seed)
    for _ in range(count):
        host = rng.choice(["news", "shop", "free", "blog", "lucky"])
        page = rng.choice(["about", "prize", "help", "cart"])
        url = (
            f"https://{host}.example/{page}/{rng.randrange(999)}?{rng.choice('abc')}=1"
        )
        yield url, host == "lucky" or (host, page) == ("free", "prize")


@pytest.mark.parametrize("basket_tokens", [12, 3])
def test_mined_rules_match_brute_force(spark, both_plan_sizes, basket_tokens):
    rng = random.Random(1)
    rows = [
        (url, blocked != (rng.random() < 0.1))
        for url, blocked in generate_labelled_urls(1, 400)
    ]
    total_counts = Counter()
    blocked_counts = Counter()
    for url, blocked in rows:
        host, page, query = re.match(
            r"https://(\w+)\.example/(\w+)/\d+\?(\w)", url
        ).groups()
        tokens = sorted(
            [f"host:{host}", "host:example", f"path:{page}", f"query:{query}"]
        )
        for itemset in (s for size in (1, 2, 3) for s in combinations(tokens, size)):
            total_counts[itemset] += 1
            blocked_counts[itemset] += blocked
    candidates = [
        itemset
        for itemset in total_counts
        if blocked_counts[itemset] >= 4
        and blocked_counts[itemset] / total_counts[itemset] >= 0.92
    ]
    expected = {
        itemset: (
            blocked_counts[itemset] / 400,
            blocked_counts[itemset] / total_counts[itemset],
        )
        for itemset in candidates
        if not any(set(other) < set(itemset) for other in candidates)
    }
    labelled_df = documents(
        spark, [*rows, ("https://no.label/", None)], LABELLED_SCHEMA
    )
    mined_rules = mine_block_rules(
        labelled_df, min_support=0.01, min_confidence=0.92, basket_tokens=basket_tokens
    ).collect()
    assert (
        {tuple(row.tokens): (row.support, row.confidence) for row in mined_rules}
        == expected
        != {}
    )


def test_mines_rule_from_lowest_confidence_tokens_of_long_url(spark):
    # Synthetic URLs with 23 frequent tokens, blocked only when three low-confidence tokens co-occur.
    filler = generate_words(4, 20)
    rule_tokens = ["a", "m", "z"]

    def build_url(segments):
        return "http:///" + "/".join(segments)

    pairs = list(combinations(rule_tokens, 2))
    allowed_urls = [
        *(build_url([*filler, *pair]) for pair in pairs),
        *map(build_url, pairs * 5),
    ]
    rows = [(build_url(filler + rule_tokens), True)] * 3 + [
        (url, False) for url in allowed_urls
    ]
    mined_rules = mine_block_rules(documents(spark, rows, LABELLED_SCHEMA)).collect()
    assert [(row.tokens, row.confidence) for row in mined_rules] == [
        (["path:a", "path:m", "path:z"], 1)
    ]


def test_mines_four_and_five_token_rules_from_long_urls(spark, both_plan_sizes):
    # Synthetic URLs that share 20 tokens, blocked only when all tokens of a rule co-occur.
    filler = generate_words(4, 20)
    rules = ["abcd", "vwxyz"]
    rows = [
        ("http:///" + "/".join([*filler, *letters]), size == len(rule))
        for rule in rules
        for size in (len(rule) - 1, len(rule))
        for letters in combinations(rule, size)
    ]
    labelled_df = documents(spark, rows * 3, LABELLED_SCHEMA)
    mined_rules_df = mine_block_rules(labelled_df)
    expected = [([f"path:{letter}" for letter in rule], 1) for rule in rules]
    assert (
        sorted((row.tokens, row.confidence) for row in mined_rules_df.collect())
        == expected
    )
    classified_df = classify_urls(labelled_df, [], mined_rules_df)
    assert set(collect_tuples(classified_df, "blocked", "verdict")) == {
        (True, "block"),
        (False, "allow"),
    }


def test_rules_generalize_to_unseen_urls_despite_skew_from_long_url(spark):
    hot_row = ("http://spam.test/" + "/".join(generate_words(1, 14)), True)
    labelled_rows = [*generate_labelled_urls(2, 300), *[hot_row] * 150, (None, True)]
    mined_rules_df = mine_block_rules(documents(spark, labelled_rows, LABELLED_SCHEMA))
    classified_df = classify_urls(
        documents(spark, [*generate_labelled_urls(3, 200), hot_row], LABELLED_SCHEMA),
        [],
        mined_rules_df,
    )
    assert set(collect_tuples(classified_df, "blocked", "verdict")) == {
        (True, "block"),
        (False, "allow"),
    }
    assert ("host:free path:prize",) in collect_tuples(classified_df, "mined_rule")
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(classified_df)
    )


def test_longest_listed_rule_takes_precedence_for_edge_case_urls(spark):
    long_path = "/x" * 50_000
    expected = {
        "http://A.Example.NET/en/1?q#f": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "ftp://net/": ("net", "/", "net/", "block"),
        "http://example.net?next=http://b.org/fr/": ("example.net", "", None, "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://É.example.com:80/de/\n": ("É.example.com:80", "/de/\n", None, "allow"),
        "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
        "http://casino.org/es/": ("casino.org", "/es/", None, "block"),
        f"http://a.net{long_path}": ("a.net", long_path, "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = documents(
        spark, [(url, "old") for url in expected] * 3, "url string, Host string"
    )
    classified_df = classify_urls(
        pages_df, URL_RULES, mine_block_rules(assign_weak_labels(pages_df, URL_RULES))
    )
    result = collect_multiset(
        classified_df, "url", "host", "path", "rule", "verdict", "`a.b`"
    )
    assert result == {(url, *outcome, "a.b"): 3 for url, outcome in expected.items()}


@pytest.mark.parametrize("rows", [[], [("http://a.org/", False)], [(None, True)] * 5])
def test_allows_all_urls_without_usable_training_data(spark, rows):
    pages_df = documents(spark, rows, LABELLED_SCHEMA)
    classified_df = classify_urls(pages_df, URL_RULES, mine_block_rules(pages_df))
    assert collect_tuples(classified_df, "verdict") == [("allow",)] * len(rows)
