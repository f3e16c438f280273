"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021):

1. Identical shingle sets are deduplicated, and sets of similar size that share a min-hash pivot
   form groups of bounded size. Poor grouping affects performance but never loses a match.
2. Two sets can be similar only if they share one of their rarest shingles (prefix filtering). The
   matrix rows of those shingles bound the overlap of two groups, pruning nearly all group pairs.
3. Each remaining group stores the union of its sets. A query that overlaps the union enough is
   compared with all of the group's members in one matrix product.
4. Tasks emit matches as counts and spanning edges instead of listing every pair.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadhouse.llm.batches import (
    Batches,
    batch_rows,
    map_batches,
    lengths_to_offsets,
    slices,
)
from spreadhouse.llm.rows import document_key, stored, exclude_documents
from spreadhouse.llm.shingles import ShingleFrequencySketch, iter_shingle_sets
from spreadhouse.llm.token_groups import TokenGroup, find_component_roots
from spreadhouse.operators.components import connected_components
from spreadhouse.operators.frames import union_all
from spreadhouse.operators.joins import lookup_join, split_join_candidates

_DOCUMENT_KEY_TYPE = pa.struct(
    {"lacks_id": pa.bool_(), "doc_id": pa.int64(), "text_hash": pa.int64()}
)
# When sizing groups, a large set counts as one member per this many shingles.
_SHINGLES_PER_MEMBER = 512
# Set sizes within a group differ by less than this factor, which keeps the group's bounds tight.
_SIZE_BAND_RATIO = 1.05
# Index one extra shingle beyond the minimum prefix per this many shingles in a set.
_SURPLUS_DIVISOR = 32
_ROW_BYTES = 500
_JOIN_SIDE_COLS = ("asks", "answers")


def cluster_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Assign each row to a cluster of near-duplicates.

    Columns: ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Texts are ASCII-lowercased and split on ASCII whitespace. Two rows match if the Jaccard
    similarity of their shingle sets is greater than or equal to the threshold. ``n_links`` counts
    the other rows a row matches, and ``component_id`` is the smallest id in its connected component.

    A text shorter than a shingle produces one shingle; a null or blank text produces none and never
    matches. Texts may have any length. Duplicate rows match each other, a null id ranks last, other
    columns are ignored, and empty input returns an empty DataFrame.

    Options: ``shingle_words`` (5), ``threshold`` (0.8), and two that affect only performance:
    ``group_members`` (512) and ``sketch_bits`` (22; raise it for corpora of many terabytes).
    """
    return _assign_clusters(docs, **options).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("component.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each cluster from :func:`cluster_near_duplicates`.

    Columns are unchanged. A hash of the text breaks ties between equal ids. Rows with the same id
    and text count as one document and are kept or dropped together.
    """
    duplicates = _assign_clusters(docs, **options).filter(
        F.col("key") != F.col("component")
    )
    return exclude_documents(docs, duplicates.select("key").distinct())


def _assign_clusters(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_members: int = 512,
    sketch_bits: int = 22,
) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must be in (0, 1] and shingle_words at least 1")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(document_key().alias("key"), "text")
    sketch = ShingleFrequencySketch(texts, shingle_words, sketch_bits)
    profiles = stored(
        _build_shingle_profiles(texts, shingle_words, min_similarity, sketch)
    )

    shingle_sets = stored(
        profiles.filter(F.col("size") > 0)
        .groupBy("fingerprint", "size", "surplus", "pivot")
        .agg(
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
            F.first("rare").alias("rare"),
        )
    )
    grouped_sets = _assign_groups(shingle_sets, group_members)
    pairs = stored(
        _find_candidate_pairs(
            stored(_union_rare_shingles(grouped_sets)), min_similarity
        )
    )
    matrix = stored(_build_group_matrix(texts, grouped_sets, pairs, shingle_words))
    edges = stored(_verify_candidate_pairs(pairs, matrix, min_similarity))

    match_counts = edges.groupBy("key").agg(F.sum("partners").alias("partners"))
    components = connected_components(edges, "key", "root").withColumnRenamed(
        "node", "key"
    )
    matched_sets = (
        shingle_sets.join(match_counts, "key", "left")
        .join(components, "key", "left")
        .select(
            "fingerprint",
            F.coalesce("component", "key").alias("component"),
            (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
    )
    doc_fingerprints = profiles.select("key", "size", "fingerprint")
    return lookup_join(
        doc_fingerprints, matched_sets, ["fingerprint"], "left"
    ).withColumns(
        {
            "component": F.coalesce("component", "key"),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
    )


def _build_shingle_profiles(
    texts: DataFrame,
    shingle_words: int,
    min_similarity: Fraction,
    sketch: ShingleFrequencySketch,
) -> DataFrame:
    """Summarize each shingle set as its ``size``, ``fingerprint``, ``rare`` shingles and ``pivot``.

    A similar set must contain more than ``surplus`` of the rare shingles. The pivot is the smallest
    hash among the most frequent of them, so variants of a heavily duplicated text are grouped
    together despite their individual edits.
    """
    broadcast_sketch = texts.sparkSession.sparkContext.broadcast(sketch)
    schema = pa.schema(
        {
            "key": _DOCUMENT_KEY_TYPE,
            "size": pa.int64(),
            "surplus": pa.int64(),
            "fingerprint": pa.binary(),
            "pivot": pa.int64(),
            "rare": pa.list_(pa.int64()),
        }
    )

    def profile_set(
        shingles: np.ndarray,
    ) -> tuple[int, int, bytes, int | None, np.ndarray]:
        frequency_levels = broadcast_sketch.value.of(shingles)
        min_overlap = math.ceil(min_similarity * len(shingles))
        surplus = min(2 + len(shingles) // _SURPLUS_DIVISOR, max(min_overlap - 1, 0))
        rare_indices = np.argsort(frequency_levels, kind="stable")[
            : len(shingles) - min_overlap + 1 + surplus
        ]
        rare_shingles = shingles.view(np.int64)[rare_indices]
        pivot = (
            int(rare_shingles[frequency_levels[rare_indices].argmax()])
            if len(rare_shingles)
            else None
        )
        return (
            len(shingles),
            surplus,
            xxhash.xxh3_128_digest(shingles),
            pivot,
            rare_shingles,
        )

    def profile_batches(batches: Batches) -> Batches:
        for batch in slices(batches):
            *columns, rare_shingles = zip(
                *map(profile_set, iter_shingle_sets(batch["text"], shingle_words))
            )
            offsets = pa.array(
                lengths_to_offsets([len(row) for row in rare_shingles]), pa.int32()
            )
            rare_lists = pa.ListArray.from_arrays(
                offsets, np.concatenate(rare_shingles)
            )
            keys = batch["key"].cast(_DOCUMENT_KEY_TYPE)
            yield pa.record_batch(
                [keys, *map(list, columns), rare_lists], schema=schema
            )

    return map_batches(texts, profile_batches, schema)


def _assign_groups(shingle_sets: DataFrame, group_members: int) -> DataFrame:
    """Assign each set a ``group`` by pivot and size band, salting oversized groups."""
    size_band = F.floor(F.log(_SIZE_BAND_RATIO, "size"))
    shingle_sets = shingle_sets.withColumn("family", F.xxhash64("pivot", size_band))
    weight = F.greatest(F.col("size") / _SHINGLES_PER_MEMBER, F.lit(1))
    split_counts = shingle_sets.groupBy("family").agg(
        F.ceil(F.sum(weight) / group_members).alias("pieces")
    )
    sets_with_splits = lookup_join(
        shingle_sets,
        stored(split_counts.filter(F.col("pieces") > 1)),
        ["family"],
        "left",
    )
    salt = F.pmod(F.xxhash64("fingerprint"), F.col("pieces"))
    return sets_with_splits.withColumn("group", F.xxhash64("family", salt))


def _union_rare_shingles(grouped_sets: DataFrame) -> DataFrame:
    return grouped_sets.groupBy("group").agg(
        F.array_distinct(F.flatten(F.collect_list("rare"))).alias("rare"),
        F.count("*").alias("members"),
        F.min("surplus").alias("surplus"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
    )


def _find_candidate_pairs(
    group_unions: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return the pairs (``group``, ``other``) that may contain a match, including self-pairs.

    At threshold t, similar sets of sizes m <= n have m >= t * n, and share more than
    t / (1 + t) * (m - t * n) of their rare shingles beyond the smaller surplus. Each group's size
    range turns both conditions into bounds for all its members.
    """
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator
    # Both sides of the join have an identical plan, without inferred null filters, so that Spark
    # shuffles the postings only once.
    group_cols = ("group", "smallest", "largest", "surplus")
    postings = group_unions.fillna(0, group_cols).select(
        F.explode("rare").alias("shingle"), *group_cols
    )
    groups, min_sizes, max_sizes, surpluses = (
        [F.col(f"a.{name}"), F.col(f"b.{name}")] for name in group_cols
    )

    passes_size_filter = (
        F.least(*max_sizes) * denominator >= F.greatest(*min_sizes) * numerator
    )
    slack = F.least(*min_sizes) * denominator - F.greatest(*max_sizes) * numerator
    min_extra_overlap = F.greatest(
        F.floor(slack * (numerator / (denominator * (numerator + denominator)))),
        F.lit(1),
    )
    cross_pairs = (
        postings.alias("a")
        .join(postings.alias("b").hint("merge"), "shingle")
        .filter((groups[0] < groups[1]) & passes_size_filter)
        .groupBy(groups[0].alias("group"), groups[1].alias("other"))
        .agg(
            (F.count("*") >= F.min(min_extra_overlap + F.least(*surpluses))).alias(
                "shares_enough"
            )
        )
        .filter("shares_enough")
    )
    self_pairs = group_unions.filter(F.col("members") > 1).withColumn(
        "other", F.col("group")
    )
    return union_all(
        pairs.select("group", "other") for pairs in (cross_pairs, self_pairs)
    )


def _build_group_matrix(
    texts: DataFrame, grouped_sets: DataFrame, pairs: DataFrame, shingle_words: int
) -> DataFrame:
    """Build one row per group in ``pairs``, with its members and the union of their shingles.

    ``asks`` and ``answers`` flag whether the group is on the left (query) or right (target) side,
    respectively, of any cross-group pair.
    """
    schema = pa.schema(
        {
            "group": pa.int64(),
            **dict.fromkeys(_JOIN_SIDE_COLS, pa.bool_()),
            "keys": pa.list_(_DOCUMENT_KEY_TYPE),
            "copies": pa.list_(pa.int64()),
            "sizes": pa.list_(pa.int64()),
            "union": pa.binary(),
            "holders": pa.binary(),
        }
    )

    def iter_members(batches: Batches) -> Iterator[tuple[dict, np.ndarray]]:
        for batch in slices(batches):
            rows = batch.drop_columns("text").to_pylist()
            yield from zip(rows, iter_shingle_sets(batch["text"], shingle_words))

    def iter_group_rows(batches: Batches) -> Iterator[tuple[dict, int]]:
        for group_id, members in groupby(
            iter_members(batches), lambda member: member[0]["group"]
        ):
            rows, shingle_sets = zip(*members)
            group = TokenGroup.of(shingle_sets)
            row = {
                "group": group_id,
                **{side: rows[0][side] for side in _JOIN_SIDE_COLS},
                "keys": [member["key"] for member in rows],
                "copies": [member["copies"] for member in rows],
                "sizes": group.sizes,
                "union": group.union.tobytes(),
                "holders": group.holders.tobytes(),
            }
            yield row, group.union.nbytes + group.holders.nbytes + _ROW_BYTES * len(
                rows
            )

    is_cross_pair = (F.col("group") != F.col("other")).alias("is_between")
    endpoints = pairs.select(
        is_cross_pair, F.posexplode(F.array("group", "other")).alias("side", "group")
    )
    side_flags = (
        F.bool_or(F.col("is_between") & (F.col("side") == side)) for side in (0, 1)
    )
    candidate_groups = (
        endpoints.groupBy("group").agg(*side_flags).toDF("group", *_JOIN_SIDE_COLS)
    )
    candidate_members = stored(
        grouped_sets.join(candidate_groups, "group").select(
            "key", "group", "copies", *_JOIN_SIDE_COLS
        )
    )
    candidate_texts, _ = split_join_candidates(texts, candidate_members, ["key"])
    # A single aggregation joins the texts and deduplicates rows, with map-side deduplication.
    agg_exprs = (
        F.any_value(name, True).alias(name)
        for name in (*candidate_members.columns[1:], "text")
    )
    member_texts = (
        union_all([candidate_members, candidate_texts])
        .groupBy("key")
        .agg(*agg_exprs)
        .dropna(subset="group")
    )
    sorted_members = member_texts.repartition("group").sortWithinPartitions(
        "group", "key"
    )
    return map_batches(
        sorted_members,
        lambda batches: batch_rows(iter_group_rows(batches), schema),
        schema,
    )


def _verify_candidate_pairs(
    pairs: DataFrame, matrix: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return each matched ``key`` per group pair, with its component ``root`` and match count."""
    schema = pa.schema(
        {"key": _DOCUMENT_KEY_TYPE, "root": _DOCUMENT_KEY_TYPE, "partners": pa.int64()}
    )

    def load_group(row: dict) -> TokenGroup:
        return TokenGroup.from_bytes(row["union"], row["holders"], row["sizes"])

    def iter_edges(left: dict, right: dict | None) -> Iterator[tuple[dict, int]]:
        query_indices, match_matrix = load_group(left).links(
            load_group(right or left), min_similarity
        )
        if not match_matrix.any():
            return
        query_keys = [left["keys"][index] for index in query_indices]
        query_copies = np.array(left["copies"])[query_indices]
        row_roots, column_roots = find_component_roots(match_matrix)
        if right is None:
            sides = [
                (
                    query_keys,
                    row_roots,
                    match_matrix @ np.array(left["copies"]) - query_copies,
                )
            ]
        else:
            sides = [
                (query_keys, row_roots, match_matrix @ np.array(right["copies"])),
                (right["keys"], column_roots, query_copies @ match_matrix),
            ]
        for side in sides:
            for key, root, match_count in zip(*side):
                if match_count:
                    yield {
                        "key": key,
                        "root": query_keys[root],
                        "partners": match_count,
                    }, _ROW_BYTES

    def verify_batches(batches: Batches) -> Batches:
        group_pairs = (
            pair for batch in batches for pair in zip(batch["left"], batch["right"])
        )
        edges = (
            edge
            for left, right in group_pairs
            for edge in iter_edges(left.as_py(), right.as_py())
        )
        return batch_rows(edges, schema)

    group_struct = F.struct(*matrix.drop("group", *_JOIN_SIDE_COLS).columns).alias(
        "left"
    )
    left_groups, right_groups = (
        matrix.filter(side).select("group", group_struct).hint("merge")
        for side in _JOIN_SIDE_COLS
    )
    pairs_with_left = pairs.filter(F.col("group") != F.col("other")).join(
        left_groups, "group"
    )
    cross_pairs = pairs_with_left.join(
        right_groups.toDF("other", "right"), "other"
    ).select("left", "right")
    self_pairs = matrix.filter(F.size("keys") > 1).select(group_struct)
    return map_batches(union_all([cross_pairs, self_pairs]), verify_batches, schema)
