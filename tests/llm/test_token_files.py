"""Tests that token files round-trip the reference tokenizer's ids in document order."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spreadhouse.llm import queries
from spreadhouse.llm.subwords import LibraryTokenizer, resolve_tokenizer_path
from spreadhouse.llm.tables import read_corpus_table
from spreadhouse.llm.token_files import (
    encode_stream_vbyte,
    read_token_files,
    decode_stream_vbyte,
    write_token_files,
)
from tests import support
from tests.llm.corpus import EDGE_CASE_ROWS, UNICODE_TEXTS, documents, generate_text

TEXT_FRAGMENTS = [*"'stre.,!<|  \n\t  \x1c\x85é1—", "<|endoftext|>", "the"]
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def both_tokenizers(path):
    return LibraryTokenizer(path), Tokenizer.from_file(path)


def test_stream_vbyte_stores_lengths_in_control_bytes_and_values_in_data_bytes():
    control, data = encode_stream_vbyte(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 255])
    )
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [*range(1, 11), 255, 0, 0, 0]


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_stream_vbyte_round_trip(numbers):
    assert (
        decode_stream_vbyte(
            *encode_stream_vbyte(np.array(numbers)), len(numbers)
        ).tolist()
        == numbers
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join), min_size=1
    )
)
@example(texts=["ends in blanks\n\n", "next"])
def test_chunked_encoding_matches_full_text_encoding(both_tokenizers, texts):
    chunked_tokenizer, reference_tokenizer = both_tokenizers
    rows = [row.tolist() for row in chunked_tokenizer.encode(pa.array(texts)).rows()]
    assert rows == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "end_id"), [(queries.BYTE_TOKENIZER, 0), (queries.WORD_TOKENIZER, 70_000)]
)
def test_edge_case_and_long_texts_round_trip_in_order(spark, tmp_path, name, end_id):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*UNICODE_TEXTS, generate_text(1, 90_000)], start=-3),
    ]
    docs_df = documents(spark, rows)
    with support.settings(spark, NO_COALESCE_CONF):
        write_token_files(
            docs_df, str(tmp_path), resolve_tokenizer_path(name), end_id=end_id
        )
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = Counter(
        (doc_id, (*reference_tokenizer.encode(text or "").ids, end_id))
        for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, tuple(row.token_ids)) for row in stored_rows) == expected
    )
    doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *doc_ids]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    assert len(list(tmp_path.glob("*.svb"))) > 1

    token_counts = Counter(token for row in stored_rows for token in row.token_ids)
    counts_by_rank = [
        token_counts[token]
        for token in np.fromfile(tmp_path / "ranks.bin", "<u4").tolist()
    ]
    assert counts_by_rank == sorted(counts_by_rank, reverse=True)


def test_empty_table_round_trip(spark, tmp_path, path):
    write_token_files(documents(spark, []), str(tmp_path), path, end_id=0)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_reading_truncated_file_raises(spark, tmp_path, path):
    write_token_files(
        documents(spark, [(1, "some text")]), str(tmp_path), path, end_id=0
    )
    # Simulate corruption by truncating the file to its magic bytes.
    next(tmp_path.glob("*.svb")).write_bytes(b"SVB1")
    with pytest.raises(Exception, match="does not hold the tokens"):
        read_token_files(spark, str(tmp_path)).collect()


def test_sample_document_checksums_match_reference_tokenizer(
    spark, sample_dir, both_tokenizers
):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    expected, offset = [], 0
    for doc_id, text in sorted(support.collect_tuples(docs_df, "doc_id", "text")):
        token_ids = np.array([*both_tokenizers[1].encode(text).ids, 0], "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert (
        sorted(support.collect_tuples(queries.token_file_contents(spark, sample_dir)))
        == expected
    )
