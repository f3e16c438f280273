"""Word shingle sets, and the frequency sketch that orders shingles for a similarity join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from spreadhouse.llm.batches import (
    Batches,
    RaggedArray,
    DictionaryEncodedWords,
    map_batches,
    run_starts,
    slices,
)
from spreadhouse.llm.rows import stored
from spreadhouse.session import get_shuffle_partitions

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SKETCH_STRIPES = 256


def iter_shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``size``-word shingles.

    A shorter text produces a single shingle of all its words; a text without words produces none.
    """
    distinct_words, (indices, offsets) = DictionaryEncodedWords.of(texts)
    word_bytes = distinct_words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    # Zero-pad each text so that short texts fill a shingle and no shingle crosses a text boundary.
    padded_hashes = np.insert(hashes.take(indices), np.repeat(offsets[1:], size - 1), 0)
    shingles = np.zeros(len(padded_hashes) - size + 1, np.uint64)
    for shift in range(size):
        shingles += padded_hashes[shift : shift + len(shingles)]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> 32

    for row, (offset, count) in enumerate(
        zip(offsets.tolist(), np.diff(offsets).tolist())
    ):
        start = offset + row * (size - 1)
        sorted_shingles = np.sort(
            shingles[start : start + max(count - size + 1, min(count, 1))]
        )
        yield sorted_shingles[run_starts(sorted_shingles)]


class ShingleFrequencySketch:
    """Approximate document frequency of each shingle, on a log2 scale where 0 means rare.

    The sketch has a fixed size of ``2 ** bits`` counters shared by all texts. Hash collisions can
    only overestimate a frequency, which may slow down a join but never causes a missed match.
    """

    def __init__(self, docs: DataFrame, size: int, bits: int):
        counts = _count_shingles(docs.select("text"), size, bits)
        median_count = np.median(counts[:: max(1, len(counts) >> 16)])
        # Subtract the noise floor: two standard deviations above the count expected by chance.
        counts -= np.float32(median_count + 2 * np.sqrt(median_count) + 2)
        self._levels = np.frexp(np.maximum(counts, 0, out=counts).round(out=counts))[
            1
        ].astype("u1")

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the frequency level of each shingle."""
        return self._levels.take(_counter_indices(shingles, len(self._levels)))


def _counter_indices(shingles: np.ndarray, counter_count: int) -> np.ndarray:
    return shingles.view(np.int64) & counter_count - 1


def _count_shingles(texts: DataFrame, size: int, bits: int) -> np.ndarray:
    """Count shingles in each task, then merge the partial counters by stripe."""
    schema = pa.schema({"stripe": pa.int32(), "counts": pa.binary()})
    stripe_offsets = np.linspace(0, 1 << bits, _SKETCH_STRIPES + 1, dtype=np.int64)

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(1 << bits, np.float32)
        for batch in slices(batches):
            shingles = np.concatenate(list(iter_shingle_sets(batch["text"], size)))
            np.add.at(counts, _counter_indices(shingles, len(counts)), np.float32(1))
        if counts.any():
            stripes = np.arange(_SKETCH_STRIPES, dtype=np.int32)
            packed = RaggedArray(counts, stripe_offsets).to_binary()
            yield pa.record_batch([stripes, packed], schema=schema)

    def merge_counts(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = RaggedArray.from_binary(batch["counts"], "f4").rows()
            for stripe, counts in zip(batch["stripe"].to_pylist(), rows):
                sums[stripe] = sums.get(stripe, 0) + counts
        if sums:
            packed = [row.tobytes() for row in sums.values()]
            yield pa.record_batch([list(sums), packed], schema=schema)

    n_partitions = min(get_shuffle_partitions(texts.sparkSession), _SKETCH_STRIPES)
    partial_df = map_batches(texts, count_partition, schema).repartitionById(
        n_partitions, "stripe"
    )
    totals = np.zeros(1 << bits, np.float32)
    for stripe, counts in stored(
        map_batches(partial_df, merge_counts, schema)
    ).collect():
        totals[stripe_offsets[stripe] : stripe_offsets[stripe + 1]] = np.frombuffer(
            counts, "f4"
        )
    return totals
