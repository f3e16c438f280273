"""Score documents by their likelihood under a language model trained on the corpus.

The model is the self-attention network in :mod:`~spreadhouse.llm.attention`, over the subword ids
of a public tokenizer. A word unigram model with add-one smoothing provides a baseline score, using
exact counts from the full training corpus. Frequent words are broadcast and the rest are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadhouse.llm.attention import (
    WINDOW,
    AttentionModel,
    flatten,
    shuffled_batches,
    unflatten,
)
from spreadhouse.llm.batches import (
    Batches,
    RaggedArray,
    DictionaryEncodedWords,
    map_batches,
    slices,
    sum_over_partitions,
)
from spreadhouse.llm.rows import doc_id, stored
from spreadhouse.llm.subwords import LibraryTokenizer
from spreadhouse.llm.word_index import WordIndex, argsort_for_index
from spreadhouse.operators.joins import lookup_join

_MAX_BROADCAST_WORD_BYTES = 32
_MAX_PENDING_WORDS = 1_000_000
_BATCH_WINDOWS = 256
_PASSAGE_WINDOWS = 32
_WORDS_PER_WINDOW = 4


class EncodedTexts(NamedTuple):
    """Texts encoded as ``words`` and subword ``ids``; ``counts`` is 0 for out-of-lexicon words."""

    words: DictionaryEncodedWords
    counts: np.ndarray
    ids: RaggedArray


@dataclass(frozen=True)
class Lexicon:
    """The tokenizer, and the frequent words in index order with training counts and subword ids."""

    tokenizer: LibraryTokenizer
    words: pa.Array
    counts: np.ndarray
    ids: pa.Array

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Encode each text as subword ids and append an EOS id outside the tokenizer's range."""
        words = DictionaryEncodedWords.of(texts)
        positions = self._index.places(words.distinct)
        hits = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(positions < 0)
        counts = np.zeros(len(positions), np.int64)
        counts[hits] = self.counts[positions[hits]]

        encoded_misses = _spell(self.tokenizer, words.distinct.take(misses))
        encodings = pa.concat_arrays([self.ids.take(positions[hits]), encoded_misses])
        positions[np.concatenate([hits, misses])] = np.arange(len(positions))
        ids_by_word = RaggedArray.from_binary(
            encodings.take(positions.take(words.indices.values))
        )
        ids, offsets = ids_by_word.joined(words.indices.offsets)
        with_eos = np.insert(ids, offsets[1:], self.tokenizer.id_count)
        return EncodedTexts(
            words, counts, RaggedArray(with_eos, offsets + np.arange(len(offsets)))
        )

    @cached_property
    def _index(self) -> WordIndex:
        """Word index, built lazily on each worker to keep it out of the broadcast."""
        return WordIndex(self.words)


@dataclass(frozen=True)
class CorpusModel:
    """Result of :func:`train_corpus_model`. ``vocabulary`` has counts for every training word."""

    network: AttentionModel
    lexicon: Broadcast
    vocabulary: DataFrame
    document_count: int
    token_count: int
    distinct_tokens: int


def train_corpus_model(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    gradient_share: float = 1,
    epochs: int = 1,
    warm_up_windows: int = 100_000,
    max_broadcast_words: int = 1_000_000,
) -> CorpusModel:
    """Train the attention network and the unigram baseline on ``docs``.

    Each text is tokenized into its words plus one EOS token. Null texts are treated as empty, and
    duplicate rows count each time.

    Word and subword counts cover every text. The network is warmed up on a sample of at most
    ``warm_up_windows`` windows. In each epoch every task then trains a replica on all its
    documents, and the replicas are averaged. The averaged weights depend on the input partitioning.
    With empty input, all subwords are equally likely.

    A ``gradient_share`` below 1 limits each epoch to that fraction of the documents, sampled by
    hash; the network does not learn word order from the rest.

    At most ``max_broadcast_words`` short words are broadcast; this limit does not affect results.
    """
    spark = docs.sparkSession
    tokenizer = LibraryTokenizer(tokenizer_path)
    vocabulary = stored(_build_vocabulary(docs, tokenizer))
    document_count = docs.count()

    # Collect at most a few hundred log-scale frequency bins and scan the most frequent first.
    histogram_df = vocabulary.groupBy(F.floor(4 * F.log2("count")).alias("band")).agg(
        F.min("count").alias("least"),
        F.count("*").alias("words"),
        F.sum("count").alias("tokens"),
    )
    word_count = 0
    token_count = document_count
    is_frequent = F.lit(False)
    for freq_bin in sorted(histogram_df.collect(), reverse=True):
        word_count = word_count + freq_bin.words
        token_count = token_count + freq_bin.tokens
        if word_count <= max_broadcast_words:
            is_frequent = F.col("count") >= freq_bin.least
    is_short = F.octet_length("word") <= _MAX_BROADCAST_WORD_BYTES
    top_words = (
        vocabulary.filter(is_frequent & is_short)
        .select("word", "count", "ids")
        .toArrow()
    )
    top_words = top_words.take(argsort_for_index(top_words["word"].combine_chunks()))
    words, counts, ids = (column.combine_chunks() for column in top_words.columns)
    lexicon = spark.sparkContext.broadcast(
        Lexicon(tokenizer, words, counts.to_numpy(), ids)
    )

    subword_counts = _count_subwords(vocabulary, tokenizer.id_count)
    network = AttentionModel(np.append(subword_counts, document_count))
    warm_up_fraction = warm_up_windows * _WORDS_PER_WINDOW / max(token_count, 1)
    _warm_up(
        network,
        lexicon,
        _sample_texts(docs, warm_up_fraction, seed=-1),
        warm_up_windows,
    )
    for epoch in range(epochs):
        _train_and_average(
            network, lexicon, _sample_texts(docs, gradient_share, seed=epoch)
        )
    vocabulary_size = word_count + min(document_count, 1)
    return CorpusModel(
        network, lexicon, vocabulary, document_count, token_count, vocabulary_size
    )


def score_documents(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Score each document with the attention network and the unigram baseline.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``n_subwords``.

    Tokens are the words split on ASCII whitespace, with A-Z lowercased, plus one EOS token.
    ``n_known`` counts the tokens seen in training. ``score`` is the log10 probability of the full
    text under the network, and ``base_score`` is the same under the unigram model.

    A null or blank text has only the EOS token, and texts may be of any length. Rows are scored
    independently, so null ids and duplicate rows pass through. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    scored_df = stored(
        _compute_partial_scores(docs, model).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    lexicon_misses_df = scored_df.select("row", F.explode("unlisted").alias("word"))
    rare_stats_df = (
        lookup_join(
            lexicon_misses_df, model.vocabulary.select("word", "count"), ["word"]
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
        )
    )
    word_log_sum = F.col("listed_logs") + F.coalesce("rare_logs", F.lit(0))
    log_eos_count = math.log10(model.document_count + 1)
    log_denominator = math.log10(model.token_count + model.distinct_tokens + 1)
    n_known = (
        F.col("n_listed")
        + F.coalesce("n_rare", F.lit(0))
        + min(model.document_count, 1)
    )
    return scored_df.join(rare_stats_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        (word_log_sum + log_eos_count - F.col("n_tokens") * log_denominator).alias(
            "base_score"
        ),
        "score",
        "n_subwords",
    )


def _spell(tokenizer: LibraryTokenizer, words: pa.Array) -> pa.Array:
    """Tokenize each word with a leading space and return its packed subword ids."""
    return tokenizer.encode_each(
        pc.binary_join_element_wise("", words, " ")
    ).to_binary()


def _build_vocabulary(docs: DataFrame, tokenizer: LibraryTokenizer) -> DataFrame:
    """Return every distinct ``word`` with its ``count`` and subword ``ids``."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    count_schema = pa.schema({"word": pa.string(), "count": pa.int64()})
    vocab_schema = count_schema.append(pa.field("ids", pa.binary()))

    def merge_counts(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        by_word = pa.Table.from_batches(batches, count_schema).group_by(
            "word", use_threads=False
        )
        sums = by_word.aggregate([("count", "sum")]).select(["word", "count_sum"])
        return sums.rename_columns(count_schema.names).to_batches(1 << 16)

    def count_partition(batches: Batches) -> Batches:
        pending: list[pa.RecordBatch] = []
        for batch in slices(batches):
            words, indices = DictionaryEncodedWords.of(batch["text"])
            pending.append(
                pa.record_batch(
                    [words, np.bincount(indices.values)], schema=count_schema
                )
            )
            if sum(map(len, pending)) > _MAX_PENDING_WORDS:
                yield from merge_counts(pending)
                pending = []
        yield from merge_counts(pending)

    def tokenize(batches: Batches) -> Batches:
        for batch in slices(batches, "word"):
            words = batch["word"].cast(pa.string())
            ids = _spell(tokenizer_bc.value, words)
            yield pa.record_batch([words, batch["count"], ids], schema=vocab_schema)

    partial_df = map_batches(docs.select("text"), count_partition, count_schema)
    return map_batches(
        partial_df.groupBy("word").agg(F.sum("count").alias("count")),
        tokenize,
        vocab_schema,
    )


def _count_subwords(vocabulary: DataFrame, id_count: int) -> np.ndarray:
    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros(id_count)
        for batch in batches:
            ids = RaggedArray.from_binary(batch["ids"])
            weights = np.repeat(batch["count"].to_numpy(), ids.lengths)
            counts += np.bincount(ids.values, weights, id_count)
        return counts

    return sum_over_partitions(
        vocabulary.select("count", "ids"), count_partition, id_count
    )


def _sample_texts(docs: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample roughly ``fraction`` of the texts by hash, deterministically across retries."""
    sample_hash = F.pmod(F.xxhash64(F.lit(seed), doc_id(), "text"), F.lit(1 << 53))
    return docs.filter(sample_hash < fraction * (1 << 53)).select("text")


def _warm_up(
    network: AttentionModel, lexicon: Broadcast, texts: DataFrame, limit: int
) -> None:
    """Pretrain on a bounded sample so that per-task replicas stay close enough to be averaged."""
    network_bc = texts.sparkSession.sparkContext.broadcast(network)
    schema = pa.schema({"windows": pa.binary()})

    def iter_passages(batches: Batches) -> Batches:
        for batch in slices(batches):
            windows = network_bc.value.windows(lexicon.value.encode(batch["text"]).ids)
            passages = [
                doc_windows[start : start + _PASSAGE_WINDOWS].tobytes()
                for doc_windows in windows.rows()
                for start in range(0, len(doc_windows), _PASSAGE_WINDOWS)
            ]
            yield pa.record_batch([passages], schema=schema)

    passages_df = map_batches(texts, iter_passages, schema).orderBy(
        F.xxhash64("windows")
    )
    sample = b"".join(
        row.windows for row in passages_df.take(limit // _PASSAGE_WINDOWS)
    )
    windows = np.frombuffer(sample, np.int32).reshape(-1, WINDOW)
    network.weights, _ = network.fitted(
        shuffled_batches(windows, _BATCH_WINDOWS, 0), rate=0.03
    )


def _train_and_average(
    network: AttentionModel, lexicon: Broadcast, texts: DataFrame
) -> None:
    """Train one replica per task and average the parameters, weighted by window count."""
    network_bc = texts.sparkSession.sparkContext.broadcast(network)

    def iter_minibatches(batches: Batches) -> Iterator[np.ndarray]:
        for seed, batch in enumerate(slices(batches)):
            ids = lexicon.value.encode(batch["text"]).ids
            yield from network_bc.value.shuffled_windows(ids, _BATCH_WINDOWS, seed)

    def train_partition(batches: Batches) -> np.ndarray:
        weights, window_count = network_bc.value.fitted(
            iter_minibatches(batches), rate=0.01
        )
        return np.append(flatten(weights), 1.0) * window_count

    sums = sum_over_partitions(
        texts, train_partition, len(flatten(network.weights)) + 1
    )
    if sums[-1]:
        network.weights = unflatten(sums[:-1] / sums[-1], network.weights)


def _compute_partial_scores(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Compute the network score and the unigram terms for words in the lexicon.

    Out-of-lexicon words are returned in the ``unlisted`` column.
    """
    network_bc = docs.sparkSession.sparkContext.broadcast(model.network)
    lexicon = model.lexicon
    schema = pa.schema(
        {
            **dict.fromkeys(
                ("doc_id", "n_tokens", "n_subwords", "n_listed"), pa.int64()
            ),
            **dict.fromkeys(("listed_logs", "score"), pa.float64()),
            "unlisted": pa.list_(pa.string()),
        }
    )

    def score_partition(batches: Batches) -> Batches:
        for batch in slices(batches):
            (distinct_words, (indices, offsets)), counts, ids = lexicon.value.encode(
                batch["text"]
            )
            misses = np.flatnonzero((counts == 0).take(indices))
            miss_offsets = np.searchsorted(misses, offsets)
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets) + 1,
                "n_subwords": ids.lengths,
                "n_listed": np.diff(offsets - miss_offsets),
                "listed_logs": RaggedArray(
                    np.log10(counts + 1).take(indices), offsets
                ).sums(),
                "score": network_bc.value.log10_probabilities(ids),
                "unlisted": pa.ListArray.from_arrays(
                    pa.array(miss_offsets, pa.int32()),
                    distinct_words.take(indices[misses]),
                ),
            }
            yield pa.RecordBatch.from_pydict(columns, schema)

    return map_batches(docs.select(doc_id(), "text"), score_partition, schema)
