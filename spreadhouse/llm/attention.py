"""A one-layer causal self-attention language model, small enough to score a corpus on CPUs.

Each window has ``2 * STRIDE`` input tokens and predicts the next token at each of its last
``STRIDE`` positions. Windows overlap by half, so every token is scored once with more than
``STRIDE`` tokens of context.

A softmax over the full vocabulary would cost a thousand times as much as the rest of the model.
Tokens are therefore binned by frequency into 256 classes, and the most frequent tokens each get
their own class. The network predicts the class as two base-16 digits, and a token's probability
within its class comes from the corpus counts
(Goodman, "Classes for Fast Maximum Entropy Training", 2001).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache

import numpy as np
from numpy.lib.stride_tricks import as_strided

from spreadhouse.llm.batches import RaggedArray, lengths_to_offsets

STRIDE = 8
WINDOW = 2 * STRIDE + 1

# Number of tokens in a window before its first target.
_LEAD = STRIDE + 1
# Hidden states, attention weights and digit logits have the same width, so they can share buffers.
_WIDTH = 16
_BASE = 16
_CLASSES = _BASE * _BASE
# Number of frequent tokens with their own embedding. Rarer tokens share their class's embedding.
_OWN_EMBEDDINGS = 2048
_PADDING_SYMBOL = _OWN_EMBEDDINGS + _CLASSES
_SCORING_WINDOWS = 512
# Logits are clipped to this magnitude so that `exp` cannot overflow or underflow in float32.
_MAX_EXPONENT = 40
# Too small to change a weight, but keeps inactive Adam moments from decaying into slow subnormals.
_GRADIENT_FLOOR = 1e-15
_CACHE_LINE_BYTES = 64

_DISTANCE = STRIDE + np.arange(STRIDE)[:, None] - np.arange(2 * STRIDE)
_CAUSAL_MASK = (_DISTANCE >= 0).astype(np.float32)
_LOOK_BACK = np.maximum(_DISTANCE, 0)

Weights = dict[str, np.ndarray]


class _Workspace:
    """Preallocated buffers that are overwritten on each gradient step.

    The arithmetic is cheap, so speed depends on using few buffers and keeping them in CPU cache.
    """

    def __init__(self, count: int, dtype: np.dtype):
        """Allocate buffers for ``count`` windows. All except the inputs have one row per target."""
        shapes = [(count, 2 * STRIDE, _WIDTH)] * 2 + [(count * STRIDE, _WIDTH)] * 10
        self.inputs, self.input_columns, *buffers = _allocate_aligned_zeros(
            shapes, dtype
        )
        self.asking, self.queries, self.attention, self.attended, self.hidden = buffers[
            :5
        ]
        self.gate, self.gated, self.first_odds, self.second_odds, self.spare = buffers[
            5:
        ]
        self.one_hot = np.eye(_BASE, dtype=dtype)


class _Scorer:
    """Inference-only forward pass over consecutive windows of a token stream.

    The windows are views into one embedding sequence, so each token is looked up once even though
    it appears in two windows. Queries are precomputed, and no activations are saved for backprop.
    """

    def __init__(self, weights: Weights):
        self._weights = weights | _compute_shared_factors(weights)
        self._queries = weights["embedding"] @ self._weights["match"]
        num_rows = (_SCORING_WINDOWS + 1) * STRIDE
        self._arrays = list(
            _allocate_aligned_zeros([(num_rows, _WIDTH)] * 4, self._queries.dtype)
        )
        self._row_starts = np.arange(num_rows) * _BASE

    def add_logs(
        self, log_probs: np.ndarray, symbols: np.ndarray, digits: np.ndarray
    ) -> None:
        """Add the log probability of the target ``digits`` for each symbol after the first stride."""
        weights, (first_digits, second_digits) = self._weights, digits
        inputs, columns = (array[: len(symbols)] for array in self._arrays[:2])
        scratch, states, odds = (array[: len(log_probs)] for array in self._arrays[1:])
        columns = columns.reshape(_WIDTH, -1).T
        np.copyto(columns, _take_rows(weights["embedding"], symbols, inputs))

        queries = _take_rows(self._queries, symbols[STRIDE:], states)
        attention = _compute_attention_weights(
            queries,
            _sliding_window_view(columns).swapaxes(1, 2),
            weights,
            odds,
            scratch,
        )
        attended = _matmul_by_window(attention, _sliding_window_view(inputs), scratch)
        hidden = np.matmul(attended, weights["value"], out=states)
        hidden += inputs[STRIDE:]

        log_probs += self._logs(_first_digit_odds(hidden, weights, odds), first_digits)
        hidden *= _take_rows(weights["gate"], first_digits, scratch)
        log_probs += self._logs(
            _second_digit_odds(hidden, first_digits, weights, odds, scratch),
            second_digits,
        )

    def _logs(self, odds: np.ndarray, digits: np.ndarray) -> np.ndarray:
        return np.log(
            odds.take(self._row_starts[: len(digits)] + digits) / _row_sums(odds)
        )


class AttentionModel:
    """A self-attention language model, initialised to the unigram model of ``token_counts``."""

    def __init__(self, token_counts: np.ndarray):
        token_probs = (token_counts + 0.5) / (token_counts + 0.5).sum()
        ids_by_rank = np.argsort(-token_probs, kind="stable")
        rank = np.argsort(ids_by_rank)
        exclusive_cdf = (
            np.cumsum(token_probs[ids_by_rank]) - token_probs[ids_by_rank]
        )[rank]
        token_class = np.minimum(
            rank, np.minimum(exclusive_cdf * _CLASSES, _CLASSES - 1).astype(int)
        )
        class_probs = np.bincount(token_class, token_probs, _CLASSES)

        # An extra token ID pads both ends of each text. It is used as input but never scored.
        self.padding = len(token_probs)
        token_to_symbol = np.where(
            rank < _OWN_EMBEDDINGS, rank, _OWN_EMBEDDINGS + token_class
        )
        self._symbol = np.append(token_to_symbol, _PADDING_SYMBOL).astype(np.uint16)
        self._digits = np.zeros((2, _PADDING_SYMBOL + 1), np.intp)
        self._digits[:, token_to_symbol] = np.divmod(token_class, _BASE)
        self._log_share = np.append(
            np.log(token_probs / class_probs[token_class]), 0
        ).astype(np.float32)

        rng = np.random.default_rng(0)
        joint_probs = np.maximum(class_probs, 1e-15).reshape(_BASE, _BASE)
        shapes = {
            "embedding": (_PADDING_SYMBOL + 1, _WIDTH),
            **dict.fromkeys(("query", "key", "value"), (_WIDTH, _WIDTH)),
        }
        weights = {
            **{name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()},
            "distance": -0.2 * np.arange(2 * STRIDE),
            "first": np.zeros((_WIDTH, _BASE)),
            "first_bias": np.log(joint_probs.sum(axis=1)),
            "gate": rng.normal(1, 0.5, (_BASE, _WIDTH)),
            "second": np.zeros((_WIDTH, _BASE)),
            "second_bias": np.log(joint_probs / joint_probs.sum(axis=1, keepdims=True)),
        }
        self.weights: Weights = {
            name: array.astype(np.float32) for name, array in weights.items()
        }

    def windows(self, texts: RaggedArray) -> RaggedArray:
        """Split each text into windows of ``WINDOW`` token IDs: the inputs plus the last target."""
        stream, text_offsets = self._padded(texts)
        starts, window_offsets = _window_starts(texts.lengths, text_offsets)
        return RaggedArray(
            _gather_windows(stream, starts).astype(np.int32), window_offsets
        )

    def shuffled_windows(
        self, texts: RaggedArray, size: int, seed: int
    ) -> Iterator[np.ndarray]:
        """Return :func:`shuffled_batches` of the texts' windows, building each batch lazily."""
        stream, text_offsets = self._padded(texts)
        starts = _window_starts(texts.lengths, text_offsets).values
        return (
            _gather_windows(stream, batch)
            for batch in shuffled_batches(starts, size, seed)
        )

    def log10_probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Return the base-10 log probability of each row of token IDs."""
        stream, text_offsets = self._padded(texts)
        scorer = _Scorer(self.weights)
        window_log_probs = np.empty(text_offsets[-1] // STRIDE)
        for start in range(0, len(window_log_probs), _SCORING_WINDOWS):
            end = start + _SCORING_WINDOWS
            ids = stream[start * STRIDE : end * STRIDE + _LEAD].astype(np.intp)
            symbols = self._symbol.take(ids).astype(np.intp)
            log_probs = self._log_share.take(ids[_LEAD:])
            targets = symbols[_LEAD:]
            scorer.add_logs(log_probs, symbols[:-1], self._digits.take(targets, axis=1))
            log_probs[targets == _PADDING_SYMBOL] = 0
            window_log_probs[start:end] = log_probs.reshape(-1, STRIDE) @ np.ones(
                STRIDE
            )
        return RaggedArray(window_log_probs, text_offsets // STRIDE).sums() / np.log(10)

    def fitted(self, batches: Iterable[np.ndarray], rate: float) -> tuple[Weights, int]:
        """Run one Adam step per batch and return the new weights and the number of windows seen."""
        initial_params = flatten(self.weights)
        params, grad, first_moment, second_moment = _allocate_aligned_zeros(
            [initial_params.shape] * 4, np.float32
        )
        params[:] = initial_params
        weights = unflatten(params, self.weights)
        workspace = None
        num_windows = 0
        for step, windows in enumerate(batches, start=1):
            if workspace is None or len(workspace.inputs) != len(windows):
                workspace = _Workspace(len(windows), params.dtype)
            num_windows += len(windows)
            step_size = (
                rate / (1 + step / 200) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            )
            flatten(weights | self.gradients(weights, windows, workspace), out=grad)
            grad += _GRADIENT_FLOOR
            first_moment *= 0.9
            first_moment += 0.1 * grad
            second_moment *= 0.99
            second_moment += np.multiply(np.square(grad, out=grad), 0.01, out=grad)
            update = np.sqrt(second_moment, out=grad)
            update += 0.01
            params -= np.multiply(
                np.divide(first_moment, update, out=update), step_size, out=update
            )
        return weights, num_windows

    def gradients(
        self, weights: Weights, windows: np.ndarray, run: _Workspace | None = None
    ) -> Weights:
        """Compute gradients of the negative log-likelihood (in nats) summed over ``windows``.

        The backward pass writes each intermediate gradient into a buffer of the ``run`` workspace
        that is no longer needed.
        """
        weights = weights | _compute_shared_factors(weights)
        run = run or _Workspace(len(windows), weights["embedding"].dtype)
        self._forward(weights, windows, run)
        (padding_indices,) = (run.targets == _PADDING_SYMBOL).nonzero()

        def compute_logit_grads(odds: np.ndarray, digits: np.ndarray) -> np.ndarray:
            grad_logits = _normalize_rows(odds, run.spare)
            grad_logits -= _take_rows(run.one_hot, digits, run.spare)
            grad_logits[padding_indices] = 0
            return grad_logits

        grad_second = compute_logit_grads(run.second_odds, run.second)
        grad_first = compute_logit_grads(run.first_odds, run.first)
        first_one_hot = run.spare
        grads = {
            "first": run.hidden.T @ grad_first,
            "first_bias": _ones(len(grad_first), grad_first.dtype) @ grad_first,
            "second": run.gated.T @ grad_second,
            "second_bias": first_one_hot.T @ grad_second,
        }
        grad_gated = np.matmul(
            grad_second, _transpose_copy(weights["second"]), out=run.gated
        )
        grads["gate"] = first_one_hot.T @ np.multiply(
            grad_gated, run.hidden, out=run.hidden
        )
        grad_hidden = np.matmul(
            grad_first, _transpose_copy(weights["first"]), out=run.hidden
        )
        grad_hidden += np.multiply(grad_gated, run.gate, out=grad_gated)
        grads["value"] = run.attended.T @ grad_hidden
        grad_attended = np.matmul(
            grad_hidden, _transpose_copy(weights["value"]), out=run.attended
        )

        grad_scores = _matmul_by_window(grad_attended, run.input_columns, grad_first)
        grad_scores -= _broadcast_row_sums(
            np.multiply(grad_scores, run.attention, out=grad_second), run.spare
        )
        grad_scores *= run.attention
        grad_by_position = _reshape_by_window(grad_scores).sum(axis=0).ravel()
        grad_distance = np.bincount(_LOOK_BACK.ravel(), grad_by_position, 2 * STRIDE)
        grad_queries = _matmul_by_window(grad_scores, run.inputs, run.spare)
        grad_query_key = run.asking.T @ grad_queries

        grad_query_inputs = np.matmul(
            grad_queries, _transpose_copy(weights["match"]), out=run.asking
        )
        grad_query_inputs += grad_hidden
        grad_inputs = _weighted_sums_by_input(grad_scores, run.queries, run.inputs)
        grad_inputs += _weighted_sums_by_input(
            run.attention, grad_attended, run.input_columns
        )
        grad_inputs[:, STRIDE:] += _reshape_by_window(grad_query_inputs)
        return grads | {
            "embedding": _sum_by(run.symbols, grad_inputs, len(weights["embedding"])),
            "query": grad_query_key @ weights["key"],
            "key": grad_query_key.T @ weights["query"],
            "distance": grad_distance.astype(grad_scores.dtype),
        }

    def _padded(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate left-padded texts and return the stream and their stride-aligned offsets."""
        text_offsets = STRIDE * lengths_to_offsets(
            -(-(_LEAD + texts.lengths) // STRIDE)
        )
        stream = np.full(
            text_offsets[-1] + _LEAD, self.padding, np.min_scalar_type(self.padding)
        )
        for offset, ids in zip(text_offsets.tolist(), texts.rows()):
            stream[offset + _LEAD : offset + _LEAD + len(ids)] = ids
        return stream, text_offsets

    def _forward(self, weights: Weights, windows: np.ndarray, run: _Workspace) -> None:
        """Run the forward pass, storing activations and unnormalised digit probabilities in ``run``.

        Attention operates directly on the embeddings: the key matrix is applied to the queries, and
        the value matrix to the attention-weighted sum. Lookups and gradient accumulation therefore
        use one table instead of four.
        """
        symbols = self._symbol.take(windows)
        run.symbols = symbols[:, :-1].astype(np.intp)
        run.targets = symbols[:, _LEAD:].astype(np.intp).ravel()
        run.first, run.second = self._digits.take(run.targets, axis=1)

        _take_rows(weights["embedding"], run.symbols, run.inputs)
        np.copyto(run.input_columns, run.inputs.swapaxes(1, 2))
        np.copyto(_reshape_by_window(run.asking), run.inputs[:, STRIDE:])
        np.matmul(run.asking, weights["match"], out=run.queries)
        _compute_attention_weights(
            run.queries, run.input_columns, weights, run.attention, run.spare
        )
        _matmul_by_window(run.attention, run.inputs, run.attended)
        np.matmul(run.attended, weights["value"], out=run.hidden)
        run.hidden += run.asking

        _first_digit_odds(run.hidden, weights, run.first_odds)
        np.multiply(
            run.hidden, _take_rows(weights["gate"], run.first, run.gate), out=run.gated
        )
        _second_digit_odds(run.gated, run.first, weights, run.second_odds, run.spare)


def shuffled_batches(windows: np.ndarray, size: int, seed: int) -> Iterator[np.ndarray]:
    """Iterate over one epoch of ``windows`` in shuffled mini-batches."""
    order = np.random.default_rng(seed).permutation(len(windows))
    return (
        windows[order[start : start + size]] for start in range(0, len(order), size)
    )


def flatten(weights: Weights, out: np.ndarray | None = None) -> np.ndarray:
    """Concatenate all weights into one vector."""
    return np.concatenate([array.ravel() for array in weights.values()], out=out)


def unflatten(vector: np.ndarray, template: Weights) -> Weights:
    """Invert :func:`flatten`. If ``vector`` is float32, the returned weights are views into it."""
    offsets = lengths_to_offsets([array.size for array in template.values()])
    parts = RaggedArray(vector.astype(np.float32, copy=False), offsets)
    return {
        name: part.reshape(template[name].shape)
        for name, part in zip(template, parts.rows())
    }


def _compute_shared_factors(weights: Weights) -> Weights:
    """Precompute the query-key product, distance-weighted mask and bias shared by all windows."""
    return {
        "match": weights["query"] @ weights["key"].T,
        "mask": _exp_in_place(weights["distance"][_LOOK_BACK]) * _CAUSAL_MASK,
        "first_biases": weights["first_bias"][None].repeat(STRIDE, axis=0),
    }


def _compute_attention_weights(
    queries: np.ndarray,
    columns: np.ndarray,
    weights: Weights,
    out: np.ndarray,
    scratch: np.ndarray,
) -> np.ndarray:
    """Compute each target's attention weights over its window's inputs, given as ``columns``."""
    exp_scores = _reshape_by_window(
        _exp_in_place(_matmul_by_window(queries, columns, out))
    )
    exp_scores *= weights["mask"]
    return _normalize_rows(out, scratch)


def _first_digit_odds(
    hidden: np.ndarray, weights: Weights, out: np.ndarray
) -> np.ndarray:
    """Compute unnormalised probabilities for each target's first digit."""
    logits = _reshape_by_window(np.matmul(hidden, weights["first"], out=out))
    logits += weights["first_biases"]
    return _exp_in_place(out)


def _second_digit_odds(
    gated: np.ndarray,
    first: np.ndarray,
    weights: Weights,
    out: np.ndarray,
    scratch: np.ndarray,
) -> np.ndarray:
    """Compute unnormalised probabilities for each target's second digit, given its ``first``."""
    logits = np.matmul(gated, weights["second"], out=out)
    logits += _take_rows(weights["second_bias"], first, scratch)
    return _exp_in_place(logits)


def _window_starts(lengths: np.ndarray, text_offsets: np.ndarray) -> RaggedArray:
    """Return the start positions of each text's windows in the padded stream."""
    window_counts = -(-lengths // STRIDE)
    window_offsets = lengths_to_offsets(window_counts)
    shifts = np.repeat(text_offsets[:-1] - window_offsets[:-1] * STRIDE, window_counts)
    return RaggedArray(np.arange(window_offsets[-1]) * STRIDE + shifts, window_offsets)


def _gather_windows(stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Gather the windows at ``starts``. Viewing each as one void item makes copying much faster."""
    num_positions = max(len(stream) - WINDOW + 1, 0)
    window_dtype = f"V{WINDOW * stream.itemsize}"
    window_view = np.ndarray(
        num_positions, window_dtype, stream, strides=stream.strides
    )
    return window_view[starts].view(stream.dtype).reshape(-1, WINDOW)


def _sliding_window_view(rows: np.ndarray) -> np.ndarray:
    """Return a strided view of a stream's per-token rows with one matrix per window."""
    shape = (len(rows) // STRIDE - 1, 2 * STRIDE, _WIDTH)
    return as_strided(rows, shape, (STRIDE * rows.strides[0], *rows.strides))


def _allocate_aligned_zeros(
    shapes: list[tuple[int, ...]], dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Allocate zeroed arrays in one block, each aligned to a cache line for SIMD performance."""
    sizes = [math.prod(shape) * np.dtype(dtype).itemsize for shape in shapes]
    offsets = _CACHE_LINE_BYTES * lengths_to_offsets(
        [size // _CACHE_LINE_BYTES + 1 for size in sizes]
    )
    block = np.zeros(offsets[-1] + _CACHE_LINE_BYTES, np.uint8)
    offsets += -block.ctypes.data % _CACHE_LINE_BYTES
    return (
        np.ndarray(shape, dtype, block, offset)
        for shape, offset in zip(shapes, offsets)
    )


def _take_rows(table: np.ndarray, indices: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Gather rows at in-bounds ``indices``. Clip mode avoids the copy ``take`` makes by default."""
    return table.take(indices, axis=0, out=out, mode="clip")


def _reshape_by_window(rows: np.ndarray) -> np.ndarray:
    """Return a view of per-target rows with one matrix per window."""
    return rows.reshape(-1, STRIDE, _WIDTH)


def _matmul_by_window(
    rows: np.ndarray, matrices: np.ndarray, out: np.ndarray
) -> np.ndarray:
    """Multiply each target's row by its window's matrix."""
    np.matmul(_reshape_by_window(rows), matrices, out=_reshape_by_window(out))
    return out


def _weighted_sums_by_input(
    coefficients: np.ndarray, rows: np.ndarray, out: np.ndarray
) -> np.ndarray:
    """For each input of a window, sum the target rows weighted by that input's coefficients."""
    return np.matmul(
        _reshape_by_window(coefficients).swapaxes(1, 2),
        _reshape_by_window(rows),
        out=out,
    )


def _transpose_copy(matrices: np.ndarray) -> np.ndarray:
    """Return a transposed copy. A transposed view is a much slower right operand in small matmuls."""
    return np.ascontiguousarray(matrices.swapaxes(-1, -2))


def _exp_in_place(logits: np.ndarray) -> np.ndarray:
    """Clip and exponentiate ``logits`` in place."""
    return np.exp(logits.clip(-_MAX_EXPONENT, _MAX_EXPONENT, out=logits), out=logits)


@lru_cache(maxsize=16)
def _ones(shape: int | tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    return np.ones(shape, dtype)


def _row_sums(rows: np.ndarray) -> np.ndarray:
    """Sum each row. For short rows, a matmul is much faster than ``sum``."""
    return rows @ _ones(_WIDTH, rows.dtype)


def _broadcast_row_sums(rows: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Repeat each row's sum in every column. For short rows, matmul is faster than broadcasting."""
    return np.matmul(rows, _ones((_WIDTH, _WIDTH), rows.dtype), out=out)


def _normalize_rows(values: np.ndarray, scratch: np.ndarray) -> np.ndarray:
    """Normalise each row in place so that it sums to 1."""
    return np.divide(values, _broadcast_row_sums(values, scratch), out=values)


@cache
def _flat_indices(rows: int, columns: int) -> np.ndarray:
    return np.arange(rows * columns).reshape(rows, columns)


def _sum_by(indices: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Sum the rows that share an index (scatter-add). The row width must be even."""
    # View the values as complex numbers to add two at a time.
    pairs = rows.view(np.result_type(rows, np.complex64))
    flat_indices = _flat_indices(count, pairs.shape[-1])
    sums = np.zeros(flat_indices.size, pairs.dtype)
    np.add.at(sums, flat_indices.take(indices, axis=0).ravel(), pairs.ravel())
    return sums.view(rows.dtype).reshape(count, -1)
