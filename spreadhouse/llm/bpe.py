"""Byte-pair encoding (BPE) and decoding of documents, without a shuffle.

The tokenizer file defines the vocabulary, merges, normalisation and pre-tokenization. The
bounded-lookahead transducer applies the merges, and its state machine handles decoding.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer

from spreadhouse.llm.batches import (
    Batches,
    RaggedArray,
    map_batches,
    lengths_to_offsets,
    slices,
)
from spreadhouse.llm.rows import doc_id
from spreadhouse.llm.subwords import (
    ChunkCache,
    has_plain_added_tokens,
    to_token_ids_array,
    token_ids_type,
)
from spreadhouse.llm.transducer import MergeList, TextDecoder, WordTransducer

# Preprocessing expected of word-end tokenizers. It determines where text can be split safely.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_LONGEST_CONTRACTION = 3

_READ_CHARACTERS = 4096
_DECODE_IDS = 1 << 16
# Use small slices because token IDs and decoded text are several times the size of the input.
_SLICE_BYTES = 1 << 20
_CACHE_BYTES = 14 << 20


def encode(docs: DataFrame, tokenizer_path: str, *, packed: bool = False) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``n_tokens`` and ``token_ids``.

    Token IDs match those of the tokenizers library. They are returned as an array or, if ``packed``,
    as little-endian uint32 bytes. No special tokens are added, but any that appear in the text are
    mapped to their IDs. Null or blank text produces no tokens. Texts and words may have any length.
    Rows are processed independently, so null document IDs and duplicate rows are preserved. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    return _encode(docs, tokenizer_path, packed, decoding=None)


def encode_and_decode(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    packed: bool = False,
    readable: bool = False,
) -> DataFrame:
    """Run :func:`encode` and add the ``decoded`` column of :func:`decode` in the same pass."""
    return _encode(
        docs, tokenizer_path, packed, decoding="readable" if readable else "verbatim"
    )


def decode(
    encoded_df: DataFrame, tokenizer_path: str, *, readable: bool = False
) -> DataFrame:
    """Decode packed or unpacked ``token_ids`` and return ``doc_id`` and ``decoded`` for each row.

    These tokenizer files define no decoder, so by default the token strings are joined with spaces,
    as in the tokenizers library. Set ``readable`` to return the normalised words instead. Null and
    unknown IDs are skipped, and a null or empty list decodes to an empty string.
    """
    broadcast_tokenizer = encoded_df.sparkSession.sparkContext.broadcast(
        WordEndTokenizer(tokenizer_path)
    )
    schema = pa.schema({"doc_id": pa.int64(), "decoded": pa.string()})
    packed = isinstance(encoded_df.select("token_ids").schema[0].dataType, BinaryType)
    non_null_ids = (
        F.coalesce("token_ids", F.lit(b"")) if packed else F.array_compact("token_ids")
    )

    def extract_token_ids(column: pa.Array) -> RaggedArray:
        if packed:
            return RaggedArray.from_binary(column)
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return RaggedArray(
            column.flatten().to_numpy().astype(np.uint64), lengths_to_offsets(lengths)
        )

    def decode_partition(batches: Batches) -> Batches:
        for batch in batches:
            ids = extract_token_ids(batch["token_ids"])
            decoded = broadcast_tokenizer.value.decode(
                ids, "readable" if readable else "verbatim"
            )
            yield pa.record_batch([batch["doc_id"], decoded], schema=schema)

    input_df = encoded_df.select(doc_id(), non_null_ids.alias("token_ids"))
    return map_batches(input_df, decode_partition, schema)


def _encode(
    docs: DataFrame, tokenizer_path: str, packed: bool, decoding: str | None
) -> DataFrame:
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        WordEndTokenizer(tokenizer_path)
    )
    fields = {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": token_ids_type(packed),
    }
    schema = pa.schema({**fields, "decoded": pa.string()} if decoding else fields)

    def encode_partition(batches: Batches) -> Batches:
        for batch in slices(batches, max_bytes=_SLICE_BYTES):
            ids = broadcast_tokenizer.value.encode(batch["text"])
            columns = [
                batch["doc_id"],
                ids.lengths.astype(np.int64),
                to_token_ids_array(ids, packed),
            ]
            if decoding:
                columns.append(broadcast_tokenizer.value.decode(ids, decoding))
            yield pa.record_batch(columns, schema=schema)

    return map_batches(docs.select(doc_id(), "text"), encode_partition, schema)


def _byte_alphabet() -> list[str]:
    """Return the byte-level BPE alphabet. Non-visible bytes map to code points from 256 upwards."""
    fallback_code_points = iter(range(256, 512))
    chars = map(chr, range(256))
    return [
        c if c.isprintable() and c != " " else chr(next(fallback_code_points))
        for c in chars
    ]


class WordEndTokenizer:
    """A lowercasing byte-level BPE tokenizer with an end-of-word suffix."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        self._suffix = model.get("end_of_word_suffix")
        pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
        if not (
            self._suffix
            and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
            and pre_tokenizers[0].get("pattern") == _WORD_PATTERN
            and has_plain_added_tokens(config)
        ):
            raise ValueError(
                f"{path} is not a lower-casing BPE tokenizer with word ends"
            )

        hf_tokenizer = Tokenizer.from_file(path)
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer[0]
        vocabulary = model["vocab"]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = MergeList(
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs
        )
        self._transducer = WordTransducer(
            self.merges,
            inner=[vocabulary[char] for char in _byte_alphabet()],
            final=[vocabulary[char + self._suffix] for char in _byte_alphabet()],
        )
        self._spellings = self._spell({**vocabulary, **self._special})
        self.memory = ChunkCache(list(self._special), _CACHE_BYTES)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as token IDs. Words are cached per worker to avoid repeating merges."""
        return self.memory.encode(texts, self._encode_chunks)

    def stream(self, text: str) -> Iterator[list[int]]:
        """Yield the token IDs of ``text`` incrementally, using constant working memory."""
        start = 0
        for special_match in self._special_pattern.finditer(text):
            yield from self._stream_words(text, start, special_match.start())
            yield [self._special[special_match[0]]]
            start = special_match.end()
        yield from self._stream_words(text, start, len(text))

    def decode(self, ids: RaggedArray, mode: str) -> pa.Array:
        """Decode each row of token IDs to text in ``verbatim`` or ``readable`` mode."""
        decoder = TextDecoder(self._spellings[mode])

        def decode_row(row: np.ndarray) -> str:
            chunks = (
                row[start : start + _DECODE_IDS]
                for start in range(0, len(row), _DECODE_IDS)
            )
            return "".join(map(decoder.feed, chunks)) + decoder.end_text()

        return pa.array(map(decode_row, ids.rows()), pa.string())

    def _stream_words(self, text: str, start: int, end: int) -> Iterator[list[int]]:
        """Tokenize ``text[start:end]`` in chunks, carrying over characters that need lookahead."""
        transducer, carryover = self._transducer, ""
        while start < end:
            chunk_end = min(start + _READ_CHARACTERS, end)
            while chunk_end < end and _may_compose(text[chunk_end]):
                chunk_end += 1
            window = carryover + self._normalizer.normalize_str(text[start:chunk_end])
            safe_end = len(window) - (_LONGEST_CONTRACTION if chunk_end < end else 0)
            start, carryover = chunk_end, ""
            for word, (word_start, word_end) in self._splitter.pre_tokenize_str(window):
                if word_end > safe_end:
                    # Carry over enough of an incomplete word for the pattern to resume matching.
                    is_long_word = word_start < safe_end - 2 * _LONGEST_CONTRACTION
                    split_index = (
                        safe_end - _LONGEST_CONTRACTION if is_long_word else word_start
                    )
                    yield transducer.feed(window[word_start:split_index].encode())
                    carryover = window[split_index:]
                    break
                yield transducer.feed(word.encode()) + transducer.end_word()

    def _encode_chunks(self, chunks: pa.Array) -> RaggedArray:
        transducer = self._transducer
        ids, offsets = array("I"), [0]
        for chunk in chunks.to_numpy(zero_copy_only=False):
            if chunk.isascii() and (word := chunk.lstrip(" ")).isalpha():
                ids.extend(
                    transducer.feed(word.lower().encode()) + transducer.end_word()
                )
            else:
                for emitted_ids in self.stream(chunk):
                    ids.extend(emitted_ids)
            offsets.append(len(ids))
        return RaggedArray(np.array(ids, "<u4"), np.array(offsets))

    def _spell(self, ids: dict[str, int]) -> dict[str, pa.Array]:
        """Build a lookup table from token ID to bytes for each decoding mode."""
        char_to_byte = {char: byte for byte, char in enumerate(_byte_alphabet())}
        verbatim = [b""] * (max(ids.values()) + 1)
        readable = list(verbatim)
        for token, token_id in ids.items():
            verbatim[token_id] = readable[token_id] = f"{token} ".encode()
            if token not in self._special:
                chars = token.removesuffix(self._suffix)
                readable[token_id] = bytes(map(char_to_byte.get, chars)) + b" " * (
                    chars != token
                )
        return {"verbatim": pa.array(verbatim), "readable": pa.array(readable)}


def _may_compose(char: str) -> bool:
    """Return whether NFC may compose ``char`` with the previous character (marks, Hangul jamo)."""
    return unicodedata.category(char)[0] == "M" or 0x1160 <= ord(char) <= 0x11FF
