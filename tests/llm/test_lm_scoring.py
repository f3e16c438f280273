"""Tests that the network is a trainable causal language model and unigram statistics are exact."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spreadhouse.llm import attention, queries
from spreadhouse.llm.attention import STRIDE, AttentionModel, shuffled_batches
from spreadhouse.llm.batches import RaggedArray, lengths_to_offsets
from spreadhouse.llm.lm_scoring import score_documents, train_corpus_model
from spreadhouse.llm.subwords import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    UNICODE_TEXTS,
    documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples


def to_ragged(rows):
    return RaggedArray(
        np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])
    )


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture
def network():
    """Return a model with a 3,000-token vocabulary and random double-precision weights."""
    rng = np.random.default_rng(1)
    model = AttentionModel(rng.permutation(100_000 // np.arange(1, 3_001)))
    model.weights = {
        name: w + rng.normal(0, 0.3, w.shape) for name, w in model.weights.items()
    }
    return model


@pytest.mark.parametrize("length", [1, 7, 8, 9, 16, 41])
def test_overlapping_windows_score_every_token_once(network, length):
    rows = [np.arange(length), np.arange(100, 103), np.arange(200, 200 + length)]
    for row, windows in zip(rows, network.windows(to_ragged(rows)).rows()):
        targets = windows[:, STRIDE + 1 :].ravel()
        assert targets[targets != network.padding].tolist() == row.tolist()
        assert set(windows.ravel()) <= {*row, network.padding}


@pytest.mark.parametrize("length", [3, 8, 21])
def test_next_token_probabilities_sum_to_one(network, length):
    context = np.random.default_rng(length).integers(3_000, size=length)
    rows = [context, *(np.append(context, token) for token in range(3_000))]
    context_score, *extended_scores = network.log10_probabilities(to_ragged(rows))
    assert (10 ** (np.array(extended_scores) - context_score)).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(2)
    sequences = to_ragged([rng.integers(3_000, size=size) for size in (5, 30)])
    base_weights = network.weights
    for name, gradient in network.gradients(
        base_weights, network.windows(sequences).values
    ).items():
        direction = rng.normal(size=gradient.shape)
        losses = []
        for step in (1e-3, -1e-3):
            network.weights = {
                **base_weights,
                name: base_weights[name] + step * direction,
            }
            losses.append(-network.log10_probabilities(sequences).sum() * math.log(10))
        slope = (losses[0] - losses[1]) / 2e-3
        assert slope == pytest.approx(
            (gradient * direction).sum(), rel=1e-2, abs=1e-2
        ), name


def test_gradient_step_scatters_one_row_per_input_token(network, monkeypatch):
    scatter_sizes = []
    original_sum_by = attention._sum_by

    def spy_sum_by(indices, rows, count):
        scatter_sizes.append(indices.size)
        return original_sum_by(indices, rows, count)

    monkeypatch.setattr(attention, "_sum_by", spy_sum_by)
    windows = network.windows(to_ragged([np.arange(100)])).values
    network.gradients(network.weights, windows)
    assert sum(scatter_sizes) == windows[:, :-1].size


def test_gradient_steps_reuse_buffers_from_first_step(network):
    windows = network.windows(to_ragged([np.arange(256 * STRIDE)])).values

    def generate_batches():
        yield windows
        tracemalloc.start()
        yield from (windows, windows)

    try:
        network.fitted(generate_batches(), 0.01)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert 0 < peak_bytes < 1 << 20


def test_scoring_embeds_each_token_once_across_overlapping_windows(network):
    lookup_sizes = []

    class EmbeddingSpy(np.ndarray):
        def take(self, indices, **kwargs):
            if self is network.weights["embedding"]:
                lookup_sizes.append(indices.size)
            return np.asarray(self).take(indices, **kwargs)

    network.weights["embedding"] = network.weights["embedding"].view(EmbeddingSpy)
    network.log10_probabilities(to_ragged([np.arange(3_000)]))
    assert 3_000 <= sum(lookup_sizes) < 3_100


def test_batched_scores_match_individual_scores(network):
    rng = np.random.default_rng(4)
    rows = [
        rng.integers(3_000, size=size)
        for size in (*range(26), 9_000, 0, 4_087, 4_096, 1)
    ]
    individual_scores = [
        network.log10_probabilities(to_ragged([row]))[0] for row in rows
    ]
    assert network.log10_probabilities(to_ragged(rows)) == pytest.approx(
        individual_scores
    )


def test_training_batches_contain_every_window_once(network):
    sequences = to_ragged([np.arange(size) + size for size in (1, 7, 0, 8, 9, 500)])
    batches = np.concatenate(list(network.shuffled_windows(sequences, 16, 0)))
    assert sorted(batches.tolist()) == sorted(
        network.windows(sequences).values.tolist()
    )


def test_attention_learns_to_copy_earlier_token():
    def generate_sequences(seed):
        first_tokens = np.random.default_rng(seed).integers(1, 9, size=3_000)
        return to_ragged([np.array([token, 0, 0, 0, token]) for token in first_tokens])

    model = AttentionModel(np.bincount(generate_sequences(1).values))
    model.weights, _ = model.fitted(
        shuffled_batches(model.windows(generate_sequences(1)).values, 16, 0), 0.03
    )
    # The random first token adds log10(8) to the loss; failing to copy it would double that.
    assert model.log10_probabilities(generate_sequences(2)).mean() > -1.2 * math.log10(
        8
    )


@pytest.mark.parametrize("max_broadcast_words", [1_000_000, 3, 0])
def test_unigram_statistics_are_exact_for_any_broadcast_limit(
    spark, path, cluster_like, max_broadcast_words
):
    long_word = "w" * 500
    train_rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*UNICODE_TEXTS, f"A a a the the {long_word}"]),
    ]
    rows = [*train_rows, (50, f"a {long_word} unseen " + generate_text(1, 40_000))]
    model = train_corpus_model(
        documents(spark, train_rows), path, max_broadcast_words=max_broadcast_words
    )
    scored_df = score_documents(documents(spark, rows), model)

    reference_tokenizer = Tokenizer.from_file(path)
    end_token = None
    counts = Counter(
        token for _, text in train_rows for token in [*split_words(text), end_token]
    )
    expected = []
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        token_counts = [counts[token] for token in [*words, end_token]]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        n_subwords = (
            sum(
                map(
                    len,
                    reference_tokenizer.encode_batch([f" {word}" for word in words]),
                )
            )
            + 1
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                base_score,
                n_subwords,
            )
        )
    assert_same_rows(collect_tuples(scored_df.drop("score")), expected)
    assert all(-math.inf < score < 0 for (score,) in collect_tuples(scored_df, "score"))


def test_encoding_avoids_full_lexicon_scan(spark, path, monkeypatch):
    train_df = documents(spark, [(1, " ".join(f"w{n}" for n in [*range(5_000), 7]))])
    lexicon = train_corpus_model(train_df, path).lexicon.value
    search_sizes, original_index_in = [], pc.index_in

    def spy_index_in(values, value_set):
        search_sizes.append(len(values) + len(value_set))
        return original_index_in(values, value_set)

    monkeypatch.setattr(pc, "index_in", spy_index_in)
    assert lexicon.encode(pa.array(["w7 unseen w4999"])).counts.tolist() == [2, 0, 1]
    assert sum(search_sizes) < 10


def test_executor_only_training_scores_held_out_text_above_shuffled_text(spark, path):
    rng = random.Random(3)

    def generate_sentences():
        parts = [
            ["the cat", "a dog"],
            ["sees", "likes"],
            ["my house", "our tree"],
            ["today"],
        ]
        return " ".join(rng.choice(options) for options in parts * 300)

    train_df = documents(spark, [(n, generate_sentences()) for n in range(150)])
    model = train_corpus_model(
        train_df, path, gradient_share=1, epochs=2, warm_up_windows=0
    )
    words = generate_sentences().split()
    word_orders = [words, rng.sample(words, len(words))]
    held_out_df = documents(spark, enumerate(map(" ".join, word_orders)))
    original, shuffled = score_documents(held_out_df, model).orderBy("doc_id").collect()
    assert original.score > original.base_score / 2 > shuffled.score


def test_learns_word_order_from_every_training_document(spark, path):
    # Each synthetic text cycles through its own three letters. Unigram counts cannot reveal the order.
    cycles = ["abc", "def", "ghi", "jkl", "mno", "pqr", "stu", "vwx"]
    train_df = documents(spark, enumerate(" ".join(cycle * 10_000) for cycle in cycles))
    model = train_corpus_model(train_df.coalesce(1), path, warm_up_windows=0)
    texts = [" ".join(order * 20) for cycle in cycles for order in (cycle, cycle[::-1])]
    scored_rows = (
        score_documents(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    for cycle, forward, backward in zip(
        cycles, scored_rows[::2], scored_rows[1::2], strict=True
    ):
        assert forward.score > backward.score / 2, cycle


def test_empty_tables(spark, path):
    model = train_corpus_model(documents(spark, []), path)
    assert score_documents(documents(spark, []), model).count() == 0
    scored_df = score_documents(documents(spark, [(1, "the")]), model)
    uniform_score = round(-2 * math.log10(50_258), 3)
    metric_columns = "n_tokens", "n_known", "base_score", F.round("score", 3)
    assert collect_tuples(scored_df, *metric_columns) == [(2, 0, 0, uniform_score)]
