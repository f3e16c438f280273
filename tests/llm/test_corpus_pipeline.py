"""Test that each corpus pipeline stage drops exactly the documents it targets."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from spreadhouse.llm.tables import CORPUS_SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_unchanged,
    documents,
    generate_text,
)
from tests.support import collect_multiset, collect_tuples

BENCHMARK_TEXT = generate_text(0, 20)


def corpus(spark, rows):
    padded_rows = [
        (doc_id, text, "en" if doc_id else None, None, None) for doc_id, text in rows
    ]
    return documents(spark, padded_rows, CORPUS_SCHEMAS["documents"])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_TEXT), (2, None)], CORPUS_SCHEMAS["benchmark"]
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_pipeline_keeps_and_encodes_only_clean_documents(spark, folder):
    texts = {
        1: generate_text(1, 80),
        2: "12345 !!!",
        3: generate_text(3, 80),
        4: generate_text(3, 80).upper(),
        5: generate_text(5, 80),
        6: generate_text(5, 80) + " footer",
        7: f"{generate_text(7, 80)} {BENCHMARK_TEXT}",
    }
    corpus(spark, texts.items()).write.parquet(f"{folder}/documents.parquet")
    decoded_by_id = dict(collect_tuples(run(spark, folder), "doc_id", "decoded"))
    assert decoded_by_id == {doc_id: texts[doc_id].lower() for doc_id in (1, 4, 5)}


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [901, 902, 903, None]),
        ("exact_dedup", [901, None, 904]),
        ("jaccard_join", []),
        ("decontamination", []),
        ("bpe_encoding", []),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, name, dropped):
    stage = dict(STAGES)[name]
    docs_df = corpus(spark, [*EDGE_CASE_ROWS, (1, generate_text(1, 50_000))])
    result_df = stage(spark, docs_df, folder)
    assert collect_multiset(result_df, "doc_id") + Counter(
        (doc_id,) for doc_id in dropped
    ) == collect_multiset(docs_df, "doc_id")
    if stage is not STAGES[-1][1]:
        assert_columns_unchanged(result_df, docs_df)
    assert stage(spark, corpus(spark, []), folder).count() == 0
