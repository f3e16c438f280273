"""URL filtering with allow/block lists and association rules mined from labelled URLs.

FP-growth finds frequent token itemsets among blocked URLs. Those with enough support and
confidence become rules, and an inverted index looks up the candidate rules for each URL
(Liu, Hsu and Ma, "Integrating Classification and Association Rule Mining", 1998). No Python runs
on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spreadhouse.llm.rows import lower_ascii, null_to_empty, stored
from spreadhouse.operators.frames import union_all
from spreadhouse.operators.joins import lookup_join
from spreadhouse.session import get_shuffle_partitions
from spreadhouse.storage import empty_dataframe

# Hostname keywords that indicate gambling, drug, adult and advertising sites.
SPAM_TERMS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "slots",
    "pills",
    "viagra",
    "porn",
    "xxx",
    "ads",
    "adserver",
    "tracker",
)

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"
_RULE_SCHEMA = "tokens array<string>, token string, support double, confidence double"
_PROPOSED_TOKENS = 3
_RESULT_COLS = ("host", "path", "rule", "verdict", "mined_rule", "confidence")


class ListedRule(NamedTuple):
    """Allows or blocks the paths that start with ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return lower_ascii(F.regexp_extract(null_to_empty(url), _URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(null_to_empty(url), _URL_PATTERN, 2)


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct lowercase words, prefixed with their component, e.g. ``host:shop``."""

    def tokenize(component: str, group: int) -> Column:
        text = F.lower(F.regexp_extract(null_to_empty(url), _URL_PATTERN, group))
        words = F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    return F.array_distinct(
        F.concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def assign_weak_labels(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    spam_terms: Sequence[str] = SPAM_TERMS,
) -> DataFrame:
    """Return ``url`` and a heuristic ``blocked`` label for each page of an unlabelled crawl.

    A matching listed rule takes precedence. Otherwise a URL is blocked if its host has a spam term.
    """
    url = F.col("url")
    spam_tokens = F.lit([f"host:{term}" for term in spam_terms]).cast("array<string>")
    parsed_urls = pages.select(
        url, url_host(url).alias("host"), url_path(url).alias("path")
    )
    blocked_by_rule = _match_longest_listed_rule(listed_rules)["verdict"] == "block"
    blocked = F.coalesce(
        blocked_by_rule, F.arrays_overlap(url_tokens(url), spam_tokens)
    )
    return parsed_urls.select(url, blocked.alias("blocked"))


def mine_block_rules(
    labelled_urls: DataFrame,
    *,
    min_support: float = 0.002,
    min_count: int = 3,
    min_confidence: float = 0.95,
    max_rule_tokens: int | None = None,
    basket_tokens: int = 12,
) -> DataFrame:
    """Mine rules (``tokens``, ``support``, ``confidence``) from rows of ``url`` and ``blocked``.

    Support is the fraction of all rows that contain the tokens and are blocked; a rule needs at
    least ``min_count`` such rows. Confidence is the fraction of rows containing the tokens that are
    blocked. Supersets of other rules are pruned. ``token`` is the rule's rarest token and serves as
    its index key. Rule length is unlimited unless ``max_rule_tokens`` is set.

    FP-growth would enumerate every subset of a long, frequently repeated URL. To avoid this, such a
    URL is split into transactions of at most ``basket_tokens`` tokens that together cover all its
    candidate rules of up to three tokens, and FP-growth's candidates are recounted against the
    input. This limit affects only performance. Frequent itemsets below ``min_confidence`` are then
    extended one token at a time until no candidates remain.

    Rows with a null label are ignored and duplicates are each counted. The result is empty if there
    are too few blocked rows.
    """
    valid_rows = labelled_urls.filter(F.col("blocked").isNotNull())
    baskets = stored(
        valid_rows.groupBy(url_tokens(F.col("url")).alias("basket")).agg(
            F.count("*").alias("seen"), F.count_if("blocked").alias("blocked")
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("seen", "blocked")]
    total_rows = baskets.agg(F.sum("seen")).first()[0] or 0
    min_freq = max(min_count, math.ceil(min_support * total_rows), 1)
    is_frequent = F.col("blocked") >= min_freq
    confidence = F.col("blocked") / F.col("seen")

    token_counts = (
        baskets.withColumn("token", F.explode("basket"))
        .groupBy("token")
        .agg(*sum_exprs)
    )
    frequent_tokens = stored(
        token_counts.filter(is_frequent).withColumn(
            "is_rule", confidence >= min_confidence
        )
    )
    if frequent_tokens.isEmpty():
        return empty_dataframe(
            labelled_urls.sparkSession, StructType.fromDDL(_RULE_SCHEMA)
        )

    def count_frequent(itemsets: DataFrame) -> DataFrame:
        candidates = stored(_index_by_rarest_token(itemsets, frequent_tokens))
        counts = (
            _match_rules(baskets, candidates).groupBy("tokens", "token").agg(*sum_exprs)
        )
        return stored(counts.filter(is_frequent))

    max_size = math.inf if max_rule_tokens is None else max_rule_tokens
    size = min(_PROPOSED_TOKENS, max_size)
    weighted = _build_weighted_transactions(
        baskets, frequent_tokens, size, basket_tokens
    )
    transactions = stored(_replicate_transactions(weighted, min_freq))
    fp_growth = FPGrowth(
        itemsCol="items", minSupport=(min_freq - 0.5) / transactions.count()
    )
    levels = [
        count_frequent(
            fp_growth.fit(transactions).freqItemsets.filter(F.size("items") <= size)
        )
    ]

    extendable = levels[0].filter(confidence < min_confidence)
    while size < max_size:
        longest = levels[-1].filter(
            (F.size("tokens") == size) & (confidence < min_confidence)
        )
        extendable = stored(_prune_itemsets(longest, extendable))
        if extendable.isEmpty():
            break
        levels.append(count_frequent(_extend_itemsets(extendable, size)))
        size += 1

    support = (F.col("blocked") / total_rows).alias("support")
    scored = union_all(levels).select(
        "tokens", "token", support, confidence.alias("confidence")
    )
    rules = stored(scored.filter(F.col("confidence") >= min_confidence))
    matches = _match_rules(rules.select(F.col("tokens").alias("basket")), rules)
    redundant = (
        matches.filter(F.size("tokens") < F.size("basket"))
        .select("basket")
        .toDF("tokens")
    )
    return stored(rules.join(redundant, "tokens", "left_anti"))


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and its ``confidence``.

    The longest matching listed ``rule`` takes precedence, with ties broken by list order. If none
    matches, a URL is blocked if it contains all tokens of a mined rule. The reported mined rule is
    the first by descending confidence, support and tokens.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. URL length is
    unlimited and duplicate rows are preserved. Existing columns with the output names are replaced,
    all others pass through, and an empty input produces an empty result.
    """
    url = F.col("url")
    urls = pages.select(F.struct("*").alias("row"), null_to_empty(url).alias("url"))
    matches = _match_rules(
        urls.select(url, url_tokens(url).alias("basket")), mined_rules
    )
    best_matches = matches.groupBy(url).agg(
        F.max(F.struct("confidence", "support", "tokens")).alias("mined")
    )
    classified = (
        lookup_join(urls, stored(best_matches), ["url"], "left")
        .withColumns({"host": url_host(url), "path": url_path(url)})
        .withColumn("listed", _match_longest_listed_rule(listed_rules))
    )
    mined_verdict = F.when(F.col("mined").isNotNull(), "block").otherwise("allow")
    return classified.select(
        *(
            F.col("row")[name].alias(name)
            for name in pages.columns
            if name.lower() not in _RESULT_COLS
        ),
        "host",
        "path",
        "listed.rule",
        F.coalesce("listed.verdict", mined_verdict).alias("verdict"),
        F.array_join("mined.tokens", " ").alias("mined_rule"),
        "mined.confidence",
    )


def _match_longest_listed_rule(listed_rules: Sequence[ListedRule]) -> Column:
    """Return ``rule`` and ``verdict`` for the longest match on ``host`` and ``path``, or null."""
    dotted_host = F.concat(F.lit("."), "host")
    case_expr = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for verdict, host, path in sorted(
        listed_rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        is_match = dotted_host.endswith(f".{host}") & F.col("path").startswith(path)
        result = F.struct(
            F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")
        )
        case_expr = case_expr.when(is_match, result)
    return case_expr


def _build_weighted_transactions(
    baskets: DataFrame, frequent_tokens: DataFrame, rule_tokens: int, basket_tokens: int
) -> DataFrame:
    """Build ``items`` covering every candidate rule, weighted by blocked URL count (``repeats``).

    A token that is a rule by itself gets a singleton transaction, since its supersets would be
    pruned. A URL's other frequent tokens are split into parts, and each combination of
    ``rule_tokens`` parts forms a transaction. A URL with few such tokens produces only one.
    """
    tokens = baskets.filter(F.col("blocked") > 0).select(
        F.md5(F.array_join("basket", " ")).alias("basket_id"), "blocked", "basket"
    )
    tokens = tokens.select("basket_id", "blocked", F.explode("basket").alias("token"))
    combinations = (
        lookup_join(
            tokens, frequent_tokens.filter(~F.col("is_rule")).select("token"), ["token"]
        )
        .groupBy("basket_id", "blocked")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        .withColumns({"part": F.lit(-1), "items": F.array().cast("array<string>")})
    )
    part_size = max(basket_tokens // rule_tokens, 1)
    part = F.col("part")
    n_parts = F.greatest(F.ceil(F.size("tokens") / part_size), F.lit(rule_tokens)).cast(
        "int"
    )
    for remaining in range(rule_tokens, 0, -1):
        combinations = combinations.withColumn(
            "part", F.explode(F.sequence(part + 1, n_parts - remaining))
        )
        part_tokens = F.slice("tokens", part * part_size + 1, part_size)
        combinations = combinations.withColumn("items", F.concat("items", part_tokens))
    singletons = frequent_tokens.filter("is_rule").withColumn("items", F.array("token"))
    weight = F.col("blocked").alias("repeats")
    return union_all(df.select("items", weight) for df in (combinations, singletons))


def _replicate_transactions(transactions: DataFrame, min_freq: int) -> DataFrame:
    """Replicate each transaction ``repeats`` times, since FP-growth does not support weights.

    Copies are capped at ``min_freq``, which is already enough to make an itemset frequent.
    """
    n_copies = F.least("repeats", F.lit(min_freq))
    # Explode in two stages to keep the arrays small for a hot URL.
    chunk_size, chunk_start = 10_000, F.col("first")
    chunk_starts = F.explode(F.sequence(F.lit(1), n_copies, F.lit(chunk_size)))
    copy_ids = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + chunk_size - 1, n_copies))
    )
    replicated = transactions.withColumn("first", chunk_starts).withColumn(
        "copy", copy_ids
    )
    return replicated.select("items").repartition(
        get_shuffle_partitions(transactions.sparkSession)
    )


def _prune_itemsets(itemsets: DataFrame, extendable: DataFrame) -> DataFrame:
    """Keep itemsets whose immediate subsets are all in ``extendable`` and match more rows.

    A token that filters out no rows is redundant in any longer rule, so that rule would be pruned.
    This avoids enumerating the subsets of tokens that always co-occur.
    """
    subsets = F.transform(
        "tokens", lambda token: F.array_except("tokens", F.array(token))
    )
    exploded = itemsets.select("tokens", "seen", F.explode(subsets).alias("subset"))
    subset_counts = extendable.select("tokens", "seen").toDF("subset", "subset_seen")
    more_frequent = lookup_join(exploded, subset_counts, ["subset"]).filter(
        F.col("subset_seen") > F.col("seen")
    )
    return (
        more_frequent.groupBy("tokens", "seen")
        .count()
        .filter(F.col("count") == F.size("tokens"))
    )


def _extend_itemsets(itemsets: DataFrame, size: int) -> DataFrame:
    """Generate candidate ``items`` by joining ``size``-itemsets that differ only in the last token."""
    keyed = itemsets.select(
        F.slice("tokens", 1, size - 1), F.element_at("tokens", size)
    )
    pairs = lookup_join(
        keyed.toDF("stem", "last"), keyed.toDF("stem", "added"), ["stem"]
    )
    items = F.concat("stem", F.array("last", "added")).alias("items")
    return pairs.filter(F.col("last") < F.col("added")).select(items)


def _index_by_rarest_token(
    itemsets: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Return each itemset as sorted ``tokens``, with its rarest ``token`` as the index key."""
    tokens = F.sort_array("items").alias("tokens")
    exploded = itemsets.select(tokens, F.explode("items").alias("token"))
    rarest = F.min(F.struct("seen", "token"))["token"]
    return (
        lookup_join(exploded, frequent_tokens, ["token"])
        .groupBy("tokens")
        .agg(rarest.alias("token"))
    )


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose tokens are all in its ``basket``, using the inverted index."""
    candidates = lookup_join(
        baskets.withColumn("token", F.explode("basket")), rules, ["token"]
    )
    return candidates.filter(F.size(F.array_except("tokens", "basket")) == 0)
