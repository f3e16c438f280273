"""Test the language classifier against reference naive Bayes scores and held-out documents."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spreadhouse.llm import queries
from spreadhouse.llm.language_id import (
    NgramHasher,
    drop_unidentified,
    identify_language,
    train_language_model,
)
from spreadhouse.llm.tables import read_corpus_table
from tests.llm.corpus import assert_columns_unchanged, documents
from tests.support import collect_multiset, collect_tuples

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
TRAINING_ROWS = [
    (1, "The cat sat on the mat, with the other cats.", "en"),
    (1, "The cat sat on the mat, with the other cats.", "en"),
    (None, "Die Katze schläft auf der großen Matte.", "de"),
    (3, None, "de"),
    (4, "sin etiqueta", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, TRAINING_ROWS, LABELLED_SCHEMA), hasher=NgramHasher(3, 22)
    )


def extract_ngrams(text):
    padded = "^^" + re.sub(r"[\W\d_]+", " ", f" {text or ''} ".lower())
    return [
        padded[end - n : end] for end in range(3, len(padded) + 1) for n in (1, 2, 3)
    ]


def test_scores_match_naive_bayes_over_unhashed_ngrams(model):
    counts_by_lang = {"de": Counter(), "en": Counter()}
    for _, text, lang in TRAINING_ROWS[:-1]:
        counts_by_lang[lang].update(extract_ngrams(text))
    vocabulary = counts_by_lang["de"] + counts_by_lang["en"]

    def compute_log_joint(text, counts):
        total = counts.total() + 0.1 * len(vocabulary)
        terms = (
            math.log((counts[ngram] + 0.1) / total)
            for ngram in extract_ngrams(text)
            if ngram in vocabulary
        )
        return math.log(0.5) + sum(terms)

    texts = ["THE MAT", "x", "die   Katze!! 12", "the große cat. " * 10_000, "on"]
    expected = [
        compute_log_joint(text, counts)
        for text in texts
        for counts in counts_by_lang.values()
    ]
    assert model.log_joint(texts).ravel().tolist() == pytest.approx(expected, rel=1e-6)


def test_handles_edge_cases_and_scores_long_texts_in_full(spark, model):
    long_text = "the cat sat " * 20_000 + "die Katze schläft " * 60_000
    non_alphabetic_rows = [(1, None), (2, ""), (3, "12 -- 🙂")]
    docs_df = documents(
        spark,
        [*non_alphabetic_rows, (None, "the mat"), (None, "the mat"), (4, long_text)],
    )
    result_df = identify_language(docs_df, model)
    assert collect_multiset(
        result_df, "doc_id", "lang_pred", F.round("score", 2)
    ) == Counter(
        [
            *((doc_id, "und", 0) for doc_id, _ in non_alphabetic_rows),
            (None, "en", 1),
            (None, "en", 1),
            (4, "de", 1),
        ]
    )
    identified_df = drop_unidentified(docs_df, model)
    assert collect_multiset(identified_df, "doc_id") == Counter(
        [(None,), (None,), (4,)]
    )
    assert_columns_unchanged(identified_df, docs_df)


def test_tied_scores_predict_first_language_and_are_dropped(spark):
    docs_df = documents(spark, [(1, "same", "b"), (2, "same", "a")], LABELLED_SCHEMA)
    model = train_language_model(docs_df)
    assert set(
        collect_tuples(identify_language(docs_df, model), "lang_pred", "score")
    ) == {("a", 0.5)}
    assert drop_unidentified(docs_df, model).count() == 0
    with pytest.raises(ValueError, match="more than 1"):
        train_language_model(docs_df, max_languages=1)


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_language(documents(spark, []), model).count() == 0
    untrained_model = train_language_model(documents(spark, [], LABELLED_SCHEMA))
    docs_df = documents(spark, [(1, "words"), (2, "123")])
    assert set(
        collect_tuples(
            identify_language(docs_df, untrained_model), "lang_pred", "score"
        )
    ) == {("und", 0)}
    assert collect_tuples(drop_unidentified(docs_df, untrained_model), "doc_id") == [
        (1,)
    ]


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labelled_df = read_corpus_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    outcome_counts = collect_multiset(held_out_df, F.col("lang_pred") == F.col("lang"))
    assert outcome_counts[True,] >= 0.98 * outcome_counts.total() > 200
