"""Batch tokenization that encodes each distinct word only once.

A tokenizer never merges across pre-tokenization boundaries, such as the space before a word. Texts
are split into chunks at these boundaries, and each Python worker caches the token ids per chunk.
"""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spreadhouse.llm.batches import RaggedArray, lengths_to_offsets, find_indices

_CACHE_BYTES = 48 << 20
_CHUNKS_PER_SEQUENCE = 128
_SEQUENCES_PER_CALL = 64

# UTF-8 lead bytes of every character that may be treated as whitespace.
_WHITESPACE_LEAD_BYTES = (
    string.whitespace.encode() + b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"
)

Encoder = Callable[[pa.Array], RaggedArray]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def token_ids_type(packed: bool) -> pa.DataType:
    """Return the Arrow type for token ids: an int32 list, or little-endian uint32 bytes if packed."""
    return pa.binary() if packed else pa.list_(pa.int32())


def to_token_ids_array(ids: RaggedArray, packed: bool) -> pa.Array:
    """Convert token ids to an Arrow array of type :func:`token_ids_type`."""
    if packed:
        return ids.to_binary()
    return pa.ListArray.from_arrays(
        pa.array(ids.offsets, pa.int32()), ids.values.view(np.int32)
    )


def has_plain_added_tokens(config: dict) -> bool:
    """Return whether all added tokens match literally, without stripping adjacent whitespace."""
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    return not any(token[flag] for token in config["added_tokens"] for flag in flags)


class ChunkCache:
    """Cache of token ids by text chunk, limited to roughly ``max_bytes``.

    A chunk starts at the last whitespace character before a word, or at punctuation that follows a
    letter, unless the split could affect an added token.
    """

    def __init__(self, added_tokens: list[str], max_bytes: int):
        self.max_bytes = max_bytes
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())

        # Byte class lookup tables. Chunk boundaries depend on the classes of adjacent bytes.
        reserved = set("".join(added_tokens).encode())
        self._is_blank = _build_byte_mask(set(string.whitespace.encode()) - reserved)
        self._opens_word = _build_word_start_mask(added_tokens)
        self._is_letter = _build_byte_mask(set(string.ascii_letters.encode()))
        self._is_punctuation = _build_byte_mask(
            set(string.punctuation.encode()) - reserved
        )

    def encode(self, texts: pa.Array, encoder: Encoder) -> RaggedArray:
        """Encode each text, calling ``encoder`` for cache misses. Null texts produce no ids."""
        data, text_offsets = RaggedArray.from_binary(texts.fill_null(""), "u1")
        boundaries = self._cuts(data.tobytes(), text_offsets)
        chunks = pc.dictionary_encode(RaggedArray(data, boundaries).to_binary())
        ids = self._ids_of(chunks.dictionary, encoder).take(chunks.indices)
        return RaggedArray.from_binary(ids).joined(
            np.searchsorted(boundaries, text_offsets)
        )

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        def match_bytes(table: bytes) -> np.ndarray:
            return np.frombuffer(data.translate(table), bool)

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (
            match_bytes(self._is_blank)[:-1] & match_bytes(self._opens_word)[1:]
        )
        # Don't split at a text's final whitespace: the next byte belongs to another text.
        is_boundary[text_offsets - 1] = False
        is_boundary[1:-1] |= (
            match_bytes(self._is_letter)[:-1] & match_bytes(self._is_punctuation)[1:]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, distinct_chunks: pa.Array, encoder: Encoder) -> pa.Array:
        while self._chunks.nbytes + self._ids.nbytes > self.max_bytes:
            # Evict the newest entries, since frequent chunks tend to be cached first.
            keep_count = len(self._chunks) * 3 // 4
            self._chunks, self._ids = self._chunks[:keep_count], self._ids[:keep_count]
        indices = find_indices(distinct_chunks, self._chunks)
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._chunks) + np.arange(len(misses))
        new_chunks = distinct_chunks.take(misses)
        new_ids = encoder(new_chunks.cast(pa.string())).to_binary()
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(indices)


def _build_byte_mask(byte_values: set[int]) -> bytes:
    return bytes(value in byte_values for value in range(256))


def _build_word_start_mask(added_tokens: list[str]) -> bytes:
    """Build a mask of the bytes that cannot start whitespace or an added token."""
    reserved = {token.encode()[0] for token in added_tokens}
    return _build_byte_mask(set(range(256)) - set(_WHITESPACE_LEAD_BYTES) - reserved)


class LibraryTokenizer:
    """Broadcastable wrapper that lazily loads a Hugging Face ``tokenizers`` tokenizer.

    It does not add special tokens, truncate or pad.
    """

    def __init__(self, path: str):
        self._json = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._spells_out_bytes = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config["model"].get("end_of_word_suffix")
            and not config["model"].get("continuing_subword_prefix")
            and has_plain_added_tokens(config)
        )
        self.id_count = max(Tokenizer.from_str(self._json).get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids for each text. Null texts produce no ids."""
        if self._spells_out_bytes:
            return self._memory.encode(texts, self.encode_each)
        return self.encode_each(texts.fill_null(""))

    def encode_each(self, texts: pa.Array) -> RaggedArray:
        """Encode each text without the chunk cache. Suitable for lists of distinct words."""
        if not self._spells_out_bytes:
            return self._call_library(texts)
        # Call overhead exceeds the cost of encoding a word, so append texts that start with a space
        # and a word to the previous text. Token byte lengths then recover the text boundaries.
        data, offsets = RaggedArray.from_binary(texts, "u1")
        eligible = np.flatnonzero(np.diff(offsets) > 1)
        is_word_start = np.frombuffer(_build_word_start_mask(self._added_tokens), bool)
        can_append = np.zeros(len(offsets), bool)
        can_append[eligible] = (data[offsets[eligible]] == ord(" ")) & is_word_start[
            data[offsets[eligible] + 1]
        ]
        can_append[::_CHUNKS_PER_SEQUENCE] = False
        ids = self._call_library(
            RaggedArray(data, offsets[~can_append]).to_binary()
        ).values
        return RaggedArray(
            ids, np.searchsorted(lengths_to_offsets(self._widths[ids]), offsets)
        )

    def _call_library(self, texts: pa.Array) -> RaggedArray:
        ids, offsets = array("I"), [0]
        for start in range(0, len(texts), _SEQUENCES_PER_CALL):
            sequences = (
                texts[start : start + _SEQUENCES_PER_CALL].cast(pa.string()).to_pylist()
            )
            for encoding in self._library.encode_batch_fast(
                sequences, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return RaggedArray(np.array(ids, "<u4"), np.array(offsets))

    @cached_property
    def _library(self) -> Tokenizer:
        # Avoid oversubscribing the CPU: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memory(self) -> ChunkCache:
        return ChunkCache(self._added_tokens, _CACHE_BYTES)

    @cached_property
    def _widths(self) -> np.ndarray:
        """Byte length of each token's text, indexed by token id."""
        byte_lengths = np.zeros(self.id_count, np.int32)
        for token, token_id in self._library.get_vocab().items():
            byte_lengths[token_id] = len(
                token.encode() if token in self._added_tokens else token
            )
        return byte_lengths
