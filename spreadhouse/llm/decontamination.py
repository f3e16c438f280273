"""Detect benchmark passages in training texts, allowing for word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions (Ma,
Tromp and Li, "PatternHunter", 2002). Matching seeds give candidate alignments between a text and a
benchmark item, which are then verified word by word. Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadhouse.llm.rows import (
    doc_id,
    document_key,
    null_to_empty,
    stored,
    exclude_documents,
)
from spreadhouse.operators.frames import with_columns_evaluated_once, union_all
from spreadhouse.operators.joins import lookup_join

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
# Items are indexed in overlapping segments, so the work per hit does not grow with their length.
_SEGMENT_STRIDE = 64


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, flag in enumerate(mask) if flag == "1"]


@dataclass(frozen=True)
class SeedFamily:
    """Seed masks for matching ``window`` consecutive words with up to ``substitutions`` mismatches.

    The masks must be lossless: wherever the mismatches occur, at least one seed must still match.
    """

    masks: tuple[str, ...] = ("1111011", "111001011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"no mask survives replacing the words at {mismatch_positions}"
                )

    @property
    def shortest(self) -> int:
        """The minimum number of words needed to produce a seed."""
        return min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    seeds: SeedFamily = SeedFamily(),
    max_broadcast_seeds: int = 2_000_000,
) -> DataFrame:
    """Return one row per alignment where a document overlaps an item (``item_id``, ``text``).

    Columns: the document's ``key``, ``doc_id``, ``item_id``, ``start_word`` and ``end_word``
    (zero-based, end exclusive), and ``item_start_word``. The span runs from the alignment's first
    matching window to its last. Words are runs of letters and digits, compared case-insensitively.

    An item shorter than the window must match exactly and in full; one shorter than every mask is
    ignored as too common a phrase. Null and empty texts never match, texts may have any length, ids
    may be null, and duplicate rows in either input are reported once. Other columns are ignored.

    The corpus is never shuffled. The benchmark's seeds are broadcast in blocks of about
    ``max_broadcast_seeds``, with one corpus scan per block.
    """
    segments = stored(_segment_benchmark(benchmark, seeds))
    word_count = segments.agg(F.sum(F.size("words"))).first()[0] or 0
    block_count = max(1, math.ceil(word_count * len(seeds.masks) / max_broadcast_seeds))
    block = F.pmod(F.xxhash64("segment"), F.lit(block_count))
    texts = with_columns_evaluated_once(
        docs.select(document_key().alias("key"), "text"), words=_word_hashes()
    )
    alignments = union_all(
        stored(
            _find_candidate_alignments(
                texts, segments.filter(block == block_index), seeds
            )
        )
        for block_index in range(block_count)
    )
    return _verify_alignments(lookup_join(alignments, segments, ["segment"]), seeds)


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return a contamination flag and overlap statistics for each row.

    Columns: ``doc_id``, ``contaminated``, ``n_items``, ``first_item_id`` and ``longest_span``.

    See :func:`find_overlaps` for options and edge cases. Duplicate rows are preserved, an empty
    benchmark flags no rows, and an empty corpus returns an empty DataFrame.
    """
    overlap_stats = (
        find_overlaps(docs, benchmark, **options)
        .groupBy("key")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.min("item_id").alias("first_item_id"),
            F.max(F.col("end_word") - F.col("start_word")).alias("longest_span"),
        )
    )
    doc_keys = docs.select(doc_id(), document_key().alias("key"))
    return lookup_join(doc_keys, stored(overlap_stats), ["key"], "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "first_item_id",
        F.coalesce("longest_span", F.lit(0)).alias("longest_span"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows matched by :func:`find_overlaps`, leaving all columns unchanged."""
    contaminated_keys = (
        find_overlaps(docs, benchmark, **options).select("key").distinct()
    )
    return exclude_documents(docs, contaminated_keys)


def _word_hashes() -> Column:
    words = F.regexp_extract_all(
        F.lower(null_to_empty("text")), F.lit(_WORD_PATTERN), 0
    )
    return F.transform(words, lambda word: F.xxhash64(word))


def _segment_benchmark(benchmark: DataFrame, seeds: SeedFamily) -> DataFrame:
    """Split items into numbered segments so that each window is contained in exactly one."""
    items = with_columns_evaluated_once(
        benchmark.select("item_id", "text").distinct(), words=_word_hashes()
    )
    last_window_start = F.greatest(F.size("words") - seeds.window, F.lit(0))
    offsets = F.sequence(F.lit(0), last_window_start, F.lit(_SEGMENT_STRIDE))
    return (
        items.filter(F.size("words") >= seeds.shortest)
        .withColumn("offset", F.explode(offsets))
        .select(
            F.monotonically_increasing_id().alias("segment"),
            "item_id",
            "offset",
            F.slice(
                "words", F.col("offset") + 1, _SEGMENT_STRIDE + seeds.window - 1
            ).alias("words"),
        )
    )


def _explode_seeds(df: DataFrame, seeds: SeedFamily) -> DataFrame:
    """Return one row per word position and mask; ``seed`` is null if the mask runs past the end."""
    position = F.col("place")

    def hash_seed(mask_index: int, mask: str) -> Column:
        selected_words = (
            F.get("words", position + offset) for offset in _mask_offsets(mask)
        )
        return F.when(
            position + len(mask) <= F.size("words"),
            F.xxhash64(F.lit(mask_index), *selected_words),
        )

    seed_hashes = [
        hash_seed(mask_index, mask) for mask_index, mask in enumerate(seeds.masks)
    ]
    exploded = df.select("*", F.posexplode("words").alias("place", "word"))
    return exploded.select("*", F.explode(F.array(*seed_hashes)).alias("seed"))


def _find_candidate_alignments(
    texts: DataFrame, segments: DataFrame, seeds: SeedFamily
) -> DataFrame:
    """Return distinct segment-to-text alignments that share a seed, with the aligned text words.

    ``shift`` is the position of the segment's first word in the text and may be negative.
    """
    seed_index = _explode_seeds(segments, seeds).select(
        "seed",
        "segment",
        F.col("place").alias("item_place"),
        F.size("words").alias("length"),
    )
    hits = _explode_seeds(texts, seeds).join(F.broadcast(seed_index), "seed")
    shift = F.col("place") - F.col("item_place")
    text_start = F.greatest(shift, F.lit(0))
    text_words = F.slice("words", text_start + 1, shift + F.col("length") - text_start)
    return hits.select(
        "key", "segment", shift.alias("shift"), text_words.alias("beneath")
    ).distinct()


def _verify_alignments(alignments: DataFrame, seeds: SeedFamily) -> DataFrame:
    """Compare alignments word by word and keep those with a window within the mismatch limit."""
    left_overhang = F.greatest(-F.col("shift"), F.lit(0))
    window_size = F.least(F.size("words"), F.lit(seeds.window))
    max_mismatches = F.when(window_size == seeds.window, seeds.substitutions).otherwise(
        0
    )

    item_words = F.slice("words", left_overhang + 1, F.size("beneath"))
    match_flags = F.zip_with(
        "beneath", item_words, lambda a, b: F.when(a == b, "=").otherwise("x")
    )
    compared = with_columns_evaluated_once(
        alignments.filter(F.size("beneath") >= window_size),
        marks=F.array_join(match_flags, ""),
    )

    def is_overlap(start: Column) -> Column:
        return (
            F.length(F.replace(F.substr("marks", start + 1, window_size), F.lit("=")))
            <= max_mismatches
        )

    match_starts = F.filter(
        F.sequence(F.lit(0), F.length("marks") - window_size), is_overlap
    )
    matched = with_columns_evaluated_once(compared, starts=match_starts).filter(
        F.size("starts") > 0
    )
    text_start = F.col("shift") + left_overhang
    spans = matched.groupBy(
        "key", "item_id", (F.col("shift") - F.col("offset")).alias("lag")
    ).agg(
        F.min(text_start + F.array_min("starts")).alias("start_word"),
        F.max(text_start + F.array_max("starts") + window_size).alias("end_word"),
    )
    return spans.select(
        "key",
        "key.doc_id",
        "item_id",
        "start_word",
        "end_word",
        (F.col("start_word") - F.col("lag")).alias("item_start_word"),
    )
