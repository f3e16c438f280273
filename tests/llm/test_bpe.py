"""Test the streaming BPE encoder and decoder against the tokenizers library."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spreadhouse.llm import bpe, queries
from spreadhouse.llm.subwords import resolve_tokenizer_path
from spreadhouse.llm.tables import read_corpus_table
from spreadhouse.llm.transducer import MergeList, TextDecoder, WordTransducer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    UNICODE_TEXTS,
    documents,
    generate_text,
    generate_words,
)
from tests.support import collect_multiset, collect_tuples

TEXT_FRAGMENTS = [*"'stre.,!<| \n ́é1Σ한", "<|endoftext|>", "thethethe", "......"]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def tokenizer(path):
    return bpe.WordEndTokenizer(path)


def encode_with_reference(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


def test_round_trip_matches_reference_for_edge_cases_and_long_texts(
    spark, path, library
):
    long_texts = [
        generate_text(1, 30_000),
        "".join(generate_words(2, 8_000)),
        "a" * 20_001,
        "!" * 9_000,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate([*UNICODE_TEXTS, *long_texts])]
    expected = Counter(
        (doc_id, len(ids), tuple(ids), library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in (
            (doc_id, encode_with_reference(library, text)) for doc_id, text in rows
        )
    )
    result = bpe.encode_and_decode(documents(spark, rows), path).collect()
    assert (
        Counter(
            (doc_id, count, tuple(ids), text) for doc_id, count, ids, text in result
        )
        == expected
    )


@pytest.mark.parametrize("packed", [False, True])
def test_readable_decoding_restores_normalised_words(spark, path, packed):
    encoded_df = bpe.encode(
        documents(spark, [(1, "Naïve,  東京 🙂"), (2, None)]), path, packed=packed
    )
    assert sorted(collect_tuples(bpe.decode(encoded_df, path, readable=True))) == [
        (1, "naïve , 東京 🙂"),
        (2, ""),
    ]


def test_decode_skips_null_and_unknown_token_ids(spark, path):
    rows = [(1, [None, -5, 0, 999_999]), (2, None)]
    encoded_df = documents(spark, rows, "doc_id int, token_ids array<int>")
    assert sorted(collect_tuples(bpe.decode(encoded_df, path))) == [(1, "!"), (2, "")]


def test_empty_input_returns_no_rows(spark, path):
    assert bpe.decode(bpe.encode(documents(spark, []), path), path).count() == 0


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    st.integers(1, 14),
)
def test_token_ids_are_independent_of_chunking_and_read_size(
    tokenizer, library, text, read_size
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bpe, "_READ_CHARACTERS", read_size)
        patch.setattr(tokenizer.memory, "max_bytes", 2000)
        streamed_ids = [
            token for token_batch in tokenizer.stream(text) for token in token_batch
        ]
        chunked_ids = tokenizer.encode(pa.array([text])).values.tolist()
    assert streamed_ids == chunked_ids == encode_with_reference(library, text)


def test_lookahead_covers_full_merge_chain():
    # Each rule competes for the previous rule's left symbol, so the first token depends on the
    # last input symbol.
    merges = MergeList((left, left + 1, 100 + left) for left in reversed(range(8)))
    assert merges.lookahead == 9
    assert merges.apply(range(8))[0] != merges.apply(range(9))[0]


@pytest.mark.parametrize("seed", range(30))
def test_transducer_matches_batch_merge_with_bounded_buffer(seed):
    rng = random.Random(seed)
    tokens, rules = [0, 1, 2], {}
    while len(rules) < 12:
        pair = rng.choice(tokens), rng.choice([*tokens, 3, 4, 5])
        if pair not in rules:
            rules[pair] = 10 + len(rules)
            tokens.append(rules[pair])
    merges = MergeList((*pair, merged) for pair, merged in rules.items())
    transducer = WordTransducer(merges, inner=[0, 1, 2], final=[3, 4, 5])

    word, emitted = rng.choices(range(3), k=3_000), []
    for byte in word:
        emitted += transducer.feed(bytes([byte]))
        assert len(transducer.pending) <= 4 * merges.lookahead
    assert emitted
    assert emitted + transducer.end_word() == merges.apply([*word[:-1], word[-1] + 3])


def test_decodes_multibyte_character_split_across_chunks():
    decoder = TextDecoder(pa.array([b"\xe6\x9d", b"\xb1 ", b"x"]))
    chunks = [decoder.feed(np.array([token])) for token in (0, 1, 2, 0)]
    assert [*chunks, decoder.end_text()] == ["", "東", " x", "", "�"]


def test_rejects_unsupported_tokenizers_and_invalid_merges():
    with pytest.raises(ValueError, match="word ends"):
        bpe.WordEndTokenizer(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    with pytest.raises(ValueError, match="already made or used"):
        MergeList([(5, 0, 6), (0, 0, 5)])


def test_sample_document_digests_match_reference(spark, sample_dir, library):
    expected = Counter()
    for doc_id, text in collect_tuples(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = encode_with_reference(library, text)
        payloads = (
            np.array(ids, "<u4"),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected[
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        ] += 1
    assert collect_multiset(queries.bpe_round_trip(spark, sample_dir)) == expected
