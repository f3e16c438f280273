"""Streaming byte-pair encoding (BPE) with memory usage independent of word length.

Further input can change only the last few tokens. The required lookahead depends only on the merge
list (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023), so all earlier tokens are
emitted and dropped from the buffer.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa

from spreadhouse.llm.batches import RaggedArray

_MERGED_SENTINEL = -1


class MergeList:
    """BPE merge rules ``(left id, right id, merged id)``, highest priority first.

    Each merged token must be produced by exactly one rule before any rule uses it, as is the case
    for a trained merge list.
    """

    def __init__(self, rules: Iterable[tuple[int, int, int]]):
        self._ranks: dict[tuple[int, int], int] = {}
        self._rules = list(rules)
        self._widths: dict[int, int] = {}
        for rank, (left, right, merged) in enumerate(self._rules):
            width = self._widths.setdefault(left, 1) + self._widths.setdefault(right, 1)
            if merged in self._widths:
                raise ValueError(
                    f"merge {rank} makes a token that is already made or used"
                )
            self._widths[merged] = width
            self._ranks[left, right] = rank
        self.lookahead = self._sufficient_lookahead()

    def _sufficient_lookahead(self) -> int:
        """Return an upper bound on the number of trailing symbols that more input can retokenize.

        Changes propagate left one rule at a time: a rule makes its left token unstable if its right
        token starts with one that an earlier rule made unstable. The longest such chain gives the
        bound. The last symbol is always unstable, since it may turn out to end the word.
        """
        left_child = {merged: left for left, _, merged in self._rules}
        lookaheads: dict[int, int] = {}
        for left, right, _ in self._rules:
            right_lookahead, prefix = 0, right
            while prefix is not None:
                right_lookahead = max(right_lookahead, lookaheads.get(prefix, 0))
                prefix = left_child.get(prefix)
            lookaheads[left] = max(
                lookaheads.get(left, 0), right_lookahead + self._widths[left]
            )
        return max(lookaheads.values(), default=0) + 1

    def width(self, token: int) -> int:
        """Return the number of base symbols in a token."""
        return self._widths.get(token, 1)

    def apply(self, symbols: Sequence[int]) -> list[int]:
        """Merge adjacent pairs in priority order, leftmost first on ties, until no rule applies."""
        get_rank, rules = self._ranks.get, self._rules
        # The sentinel acts as both the last symbol's successor and the first symbol's predecessor.
        tokens = [*symbols, _MERGED_SENTINEL]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(symbols)))
        ranks = map(get_rank, zip(symbols, symbols[1:]))
        queue = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapify(queue)
        while queue:
            rank, pos = heappop(queue)
            left, right, merged = rules[rank]
            right_pos = next_pos[pos]
            if tokens[pos] != left or tokens[right_pos] != right:
                continue
            before, after = prev_pos[pos], next_pos[right_pos]
            tokens[pos], tokens[right_pos] = merged, _MERGED_SENTINEL
            next_pos[pos], prev_pos[after] = after, pos
            if (rank := get_rank((tokens[before], merged))) is not None:
                heappush(queue, (rank, before))
            if (rank := get_rank((merged, tokens[after]))) is not None:
                heappush(queue, (rank, pos))
        return [token for token in tokens if token != _MERGED_SENTINEL]


class WordTransducer:
    """Incrementally encodes words as token ids, buffering at most ``4 * merges.lookahead`` bytes.

    ``inner`` and ``final`` map each byte to its word-internal and word-final symbol, respectively.
    """

    def __init__(self, merges: MergeList, inner: Sequence[int], final: Sequence[int]):
        self._merges = merges
        self._inner = inner
        self._final = final
        self._capacity = 4 * merges.lookahead
        self.pending = b""

    def feed(self, data: bytes) -> list[int]:
        """Consume more bytes of the current word and return the tokens that are now stable."""
        stable_tokens: list[int] = []
        consumed = 0
        while len(data) - consumed > (free_bytes := self._capacity - len(self.pending)):
            window = self.pending + data[consumed : consumed + free_bytes]
            consumed += free_bytes
            emitted = 0
            for token in self._merges.apply([self._inner[byte] for byte in window]):
                if (
                    emitted + self._merges.width(token)
                    > len(window) - self._merges.lookahead
                ):
                    break
                stable_tokens.append(token)
                emitted += self._merges.width(token)
            self.pending = window[emitted:]
        self.pending += data[consumed:]
        return stable_tokens

    def end_word(self) -> list[int]:
        """Flush the buffer and return the remaining tokens of the current word."""
        word, self.pending = self.pending, b""
        if not word:
            return []
        symbols = [self._inner[byte] for byte in word]
        symbols[-1] = self._final[word[-1]]
        return self._merges.apply(symbols)


class TextDecoder:
    """Incrementally decodes token ids to text; ``token_bytes`` maps each id to its bytes.

    It buffers any incomplete UTF-8 sequence, and defers a trailing space until more text follows.
    Unknown ids are skipped, and invalid byte sequences are replaced with U+FFFD.
    """

    def __init__(self, token_bytes: pa.Array):
        self._spellings = token_bytes
        self._characters = codecs.getincrementaldecoder("utf-8")(errors="replace")
        self._owed = ""

    def feed(self, ids: np.ndarray) -> str:
        """Consume more token ids and return the text that can no longer change."""
        known_ids = ids[ids < len(self._spellings)]
        data = RaggedArray.from_binary(self._spellings.take(known_ids), "u1").values
        text = self._owed + self._characters.decode(data.tobytes())
        self._owed = " " if text.endswith(" ") else ""
        return text.removesuffix(" ")

    def end_text(self) -> str:
        """Flush the decoder and return any remaining text."""
        pending_space, self._owed = self._owed, ""
        remainder = self._characters.decode(b"", final=True)
        return pending_space + remainder if remainder else ""
