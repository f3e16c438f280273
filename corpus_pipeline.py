"""Corpus preprocessing pipeline: language ID, deduplication, decontamination and tokenization.

Each stage takes a session, the previous stage's output and the data directory. The four filter
stages preserve all input columns, regardless of their names. Every stage handles null ids and
texts, texts of any length, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spreadhouse.llm import bpe
from spreadhouse.llm.decontamination import drop_contaminated
from spreadhouse.llm.exact_dedup import drop_exact_duplicates
from spreadhouse.llm.jaccard_join import drop_near_duplicates
from spreadhouse.llm.language_id import drop_unidentified, train_language_model
from spreadhouse.llm.queries import WORD_TOKENIZER
from spreadhouse.llm.rows import stored
from spreadhouse.llm.subwords import resolve_tokenizer_path
from spreadhouse.llm.tables import read_corpus_table


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on labelled rows and drop texts it cannot confidently classify.

    Null texts and texts without letters are always dropped; if no row has a ``lang``, nothing else
    is. Duplicate rows are kept or dropped together.
    """
    return drop_unidentified(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Null and empty texts are treated as equal, and null ids rank lowest. Exactly one row is kept
    among tied or duplicate rows.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each cluster.

    Documents match at a Jaccard threshold of 0.8 on five-word shingles. Null and blank texts never
    match and are kept. Null ids sort last, and duplicate rows are kept or dropped together.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 13-gram with a benchmark item, allowing two mismatched words.

    Null and empty texts are kept, and rows with null ids are still checked. Duplicate rows are
    kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``token_ids`` and ``decoded`` text.

    Null and blank texts produce no tokens. Null ids and duplicate rows are preserved.
    """
    return bpe.encode_and_decode(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), readable=True
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
