"""Queries that run the corpus operators on the full tables in a data directory.

Each takes a SparkSession and the directory. Queries that write files use a new scratch directory
and return what they read back. Tokenizer files are loaded from TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadhouse.llm import bpe
from spreadhouse.llm.captures import (
    archive_pages,
    extract_archived_pages,
    assemble_captures,
)
from spreadhouse.llm.decontamination import mark_contaminated
from spreadhouse.llm.exact_dedup import mark_exact_duplicates
from spreadhouse.llm.jaccard_join import cluster_near_duplicates
from spreadhouse.llm.language_id import identify_language, train_language_model
from spreadhouse.llm.lm_scoring import score_documents, train_corpus_model
from spreadhouse.llm.rows import lower_ascii, null_to_empty
from spreadhouse.llm.subwords import resolve_tokenizer_path
from spreadhouse.llm.tables import read_corpus_table
from spreadhouse.llm.token_files import read_token_files, write_token_files
from spreadhouse.llm.url_filter import (
    ListedRule,
    classify_urls,
    mine_block_rules,
    assign_weak_labels,
)
from spreadhouse.llm.warc import read_warc
from spreadhouse.storage import scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

URL_RULES = (
    ListedRule("block", "net", "/"),
    ListedRule("allow", "example.net", "/en/"),
    ListedRule("block", "example.com", "/de/"),
    ListedRule("allow", "org", "/fr/"),
)


def _is_held_out(fold_count: int) -> Column:
    """Return whether a document is in the holdout fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % fold_count).eqNullSafe(2)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages as WARC transactions with deduplicated payloads, then reassemble them."""
    warc_dir = scratch_folder(spark, "warc")
    archive_pages(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    captures = assemble_captures(read_warc(spark, warc_dir, with_payload=False))
    return extract_archived_pages(captures).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "n_records",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.encode_and_decode(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), packed=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or near-exact match of a benchmark passage."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mark_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to rules mined from the crawl."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = mine_block_rules(assign_weak_labels(pages, URL_RULES))
    return classify_urls(pages, URL_RULES, mined_rules).drop("url")


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents (Jaccard similarity >= 0.85 over four-word shingles)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, shingle_words=4, threshold=0.85)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return each one's offset, length and checksum."""
    token_dir = scratch_folder(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, token_dir, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=0)
    return read_token_files(spark, token_dir, packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the document to keep in each group."""
    marked_df = mark_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(lower_ascii(null_to_empty("text")), 256)
    return marked_df.select(
        "doc_id", "keep_id", "group_size", "kept", digest.alias("text_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents and predict on all of them."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(4)
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on six sevenths of the documents and score all of them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_corpus_model(
        docs.filter(~_is_held_out(7)), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return score_documents(docs, model).select(
        "doc_id",
        _is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.token_count).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "n_subwords",
    )
