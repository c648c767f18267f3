"""The language model network: a gated recurrent unit (GRU) with a class-factored softmax output layer.

See Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014), and Goodman, "Classes for
Fast Maximum Entropy Training" (2001). Sequences are processed in batches, one window of time steps at a time.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise, starmap
from typing import NamedTuple, Self

import numpy as np

from tillhouse.llm.optimizer import CACHE_LINE_BYTES, Adam, SparseAdam, aligned_empty

_SCORING_BATCH_SIZE = 256
_SCORING_CELLS = 4096
# Approximate number of logits per softmax tile, chosen so that a tile stays in the CPU cache.
_TILE_SCORES = 2**17
_FLOATS_PER_CACHE_LINE = CACHE_LINE_BYTES // np.float32().itemsize
# Number of hidden states buffered during scoring, to amortize the cost of loading each class's layer.
_POOLED_CELLS = 2**15
# Gate pre-activations are clipped to this value. Above it the sigmoid is saturated and `exp` could overflow.
_SATURATION_LIMIT = 40.0
# Approximate number of weights per gradient update, so that they are updated while still in the CPU cache.
_GROUP_WEIGHTS = 2**15

# Receives an offset into `Weights.layers` and the gradients starting there. It may update those weights immediately.
_UpdateCallback = Callable[[int, np.ndarray], None]


class NetworkShape(NamedTuple):
    """Network dimensions. The first `word_classes` classes have `class_words` symbols each; the rest have one.

    The last symbol marks the end of a text. It is also the next text's first input, where it resets the hidden state.
    """

    word_classes: int = 16
    class_words: int = 32
    single_classes: int = 48
    embedding: int = 16
    hidden: int = 24

    @property
    def words(self) -> int:
        """The total number of symbols in the word classes."""
        return self.word_classes * self.class_words

    @property
    def end(self) -> int:
        """The end-of-text symbol."""
        return self.words + self.single_classes - 1

    def holding(self, words: int) -> Self:
        """Return this shape, enlarged if needed to fit `words` words. Prediction cost is O(sqrt(words))."""
        if words <= self.words:
            return self
        class_words = max(self.class_words, math.isqrt(words))
        return self._replace(
            word_classes=-(-words // class_words), class_words=class_words
        )

    def classes(self, symbols: np.ndarray) -> np.ndarray:
        """Return the class ID of each symbol."""
        return np.where(
            symbols < self.words,
            symbols // self.class_words,
            symbols - self.words + self.word_classes,
        )


class Weights:
    """Named views into the flat parameter vector used for optimization, transfer and averaging.

    The last column of the input and output layers holds their biases. `layers` covers everything but the embeddings.
    """

    def __init__(self, shape: NetworkShape, flat: np.ndarray | None = None) -> None:
        num_classes = shape.word_classes + shape.single_classes
        gate_units = 3 * shape.hidden
        shapes = [
            (shape.end + 1, shape.embedding),
            (gate_units, shape.embedding + 1),
            (gate_units, shape.hidden),
            (num_classes, shape.hidden + 1),
            (shape.word_classes, shape.class_words, shape.hidden + 1),
        ]
        ends = list(accumulate(map(math.prod, shapes)))
        self.flat = np.zeros(ends[-1], np.float32) if flat is None else flat
        views = [
            part.reshape(dims)
            for part, dims in zip(np.split(self.flat, ends[:-1]), shapes, strict=True)
        ]
        self.embeddings, self.input, self.recurrent, self.classes, self.words = views
        self.layers = self.flat[ends[0] :]
        starts = [end - ends[0] for end in ends[:-1]]
        self.input_start, self.recurrent_start, self.classes_start, self.words_start = (
            starts
        )


class _ForwardCache(NamedTuple):
    """A window's activations, saved for the backward pass. The last four fields have shape (steps, units, batch)."""

    embedded: np.ndarray
    starts_text: list[bool]
    carries_on: np.ndarray
    before: list[np.ndarray]
    gates: np.ndarray
    recalled: np.ndarray
    states: np.ndarray


def initialize_weights(
    shape: NetworkShape, masses: np.ndarray, seed: int
) -> np.ndarray:
    """Return random initial weights that make symbol probabilities roughly proportional to `masses`."""
    weights = Weights(shape)
    rng = np.random.default_rng(seed)
    for view, std in (
        (weights.embeddings, 0.5),
        (weights.input[:, :-1], 0.25),
        (weights.recurrent, 0.1),
    ):
        view[:] = rng.normal(0, std, view.shape)
    # Vary the update gate biases so that initial memory timescales range from one word to a long paragraph.
    weights.input[: shape.hidden, -1] = np.linspace(-1, 4, shape.hidden)
    weights.classes[:, -1] = np.log(
        np.bincount(shape.classes(np.arange(len(masses))), masses) / masses.sum()
    )
    weights.words[..., -1] = np.log(masses[: shape.words] / masses.sum()).reshape(
        shape.word_classes, -1
    )
    return weights.flat


class Network:
    """A GRU network with the given weights. Not thread-safe, because it reuses its scratch buffers."""

    def __init__(self, shape: NetworkShape, flat: np.ndarray) -> None:
        self.shape = shape
        self.weights = Weights(shape, aligned_empty(flat.shape, flat.dtype))
        self.weights.flat[:] = flat
        classes = shape.classes(np.arange(shape.end + 1))
        self._classes = classes.astype(np.min_scalar_type(classes[-1]))
        self._word_layers, self._unbiased_word_layers = list(self.weights.words), list(
            self.weights.words[..., :-1]
        )
        self._spaces: dict[str, np.ndarray] = {}

    def train(
        self, symbols: np.ndarray, batch_size: int, window: int, learning_rate: float
    ) -> None:
        """Train for one epoch on concatenated texts. States carry across windows, but backpropagation is truncated."""
        length = -(-len(symbols) // batch_size)
        state = self._blank_state(batch_size)
        inputs, targets = (
            np.resize(seq, (batch_size, length)).T.copy()
            for seq in (np.roll(symbols, 1), symbols)
        )
        layer_optimizer = Adam(self.weights.layers)
        embedding_optimizer = SparseAdam(self.weights.embeddings)
        for start in range(0, length, window):
            steps = slice(start, start + window)
            decayed_lr = learning_rate * (1 - start / length)
            unique_ids, inverse = _unique_with_inverse(
                inputs[steps], self.shape.end + 1
            )
            embedding_optimizer.refresh(unique_ids)
            layer_optimizer.begin_step(decayed_lr)
            _, grad_input, state = self._learn(
                inputs[steps], targets[steps], state, layer_optimizer.move
            )
            embedding_optimizer.step_rows(
                unique_ids, _sum_gradients_by_input(grad_input, inverse), decayed_lr
            )
        embedding_optimizer.refresh(np.arange(self.shape.end + 1))

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the total log-likelihood (natural log) of each text."""
        log_probs, pending_indices, num_pending = (
            np.empty(len(symbols), self.weights.flat.dtype),
            [],
            0,
        )
        cells = self._with_ones(
            "cells",
            min(len(symbols), _POOLED_CELLS + _SCORING_CELLS),
            self.shape.hidden,
        )

        def score_pending() -> None:
            indices = np.concatenate(pending_indices)
            log_probs[indices], _ = self._predict(cells[:num_pending], symbols[indices])

        for indices, states in self._states(symbols, offsets):
            if num_pending >= _POOLED_CELLS:
                score_pending()
                pending_indices, num_pending = [], 0
            pending_indices.append(indices)
            cells[num_pending : num_pending + len(indices), :-1] = states
            num_pending += len(indices)
        if pending_indices:
            score_pending()
        return np.add.reduceat(log_probs, offsets[:-1], dtype=np.float64)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the summed loss, its gradient and the final hidden state for a (steps, batch) window."""
        grads = Weights(self.shape, np.zeros_like(self.weights.flat))

        def store_gradient(offset: int, grad: np.ndarray) -> None:
            grads.layers[offset : offset + grad.size] = grad.ravel()

        loss, grad_input, state = self._learn(inputs, targets, state, store_gradient)
        unique_ids, inverse = _unique_with_inverse(inputs, self.shape.end + 1)
        grads.embeddings[unique_ids] = _sum_gradients_by_input(grad_input, inverse)
        return loss, grads.flat, state

    def _learn(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
        update_fn: _UpdateCallback,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Pass each layer's gradients to `update_fn`. Return the loss, embedded input gradients and final state."""
        weights = self.weights
        hidden_size = self.shape.hidden
        cache = self._forward(inputs, state)
        cells = self._with_ones("cells", *inputs.shape, hidden_size)
        cells[..., :-1] = cache.states.mT
        log_probs, grad_output = self._predict(
            cells.reshape(inputs.size, -1), targets.ravel(), update_fn
        )
        grad_output = grad_output.reshape(*inputs.shape, hidden_size).mT

        grad_state, grad_direct, grad_candidate, scratch = self._space(
            "carried", 4, *state.shape
        )
        grad_state[:] = 0
        grad_recurrent = np.zeros_like(weights.recurrent)
        grad_proj = self._space("fed_back", *cache.gates[0].shape)
        grad_update, grad_reset, grad_candidate_proj = grad_proj.reshape(
            3, hidden_size, -1
        )
        update_gates, reset_gates, candidates = _split_gates(cache.gates)
        for step in reversed(range(len(inputs))):
            # Each step's gate activations are overwritten with their gradients after use.
            update_gate = update_gates[step]
            candidate = candidates[step]
            prev_state = cache.before[step]
            grad_state += grad_output[step]
            np.subtract(
                grad_state,
                np.multiply(grad_state, update_gate, out=grad_direct),
                out=grad_candidate,
            )
            np.multiply(grad_candidate, update_gate, out=grad_update)
            grad_update *= np.subtract(prev_state, candidate, out=scratch)
            np.subtract(1, np.multiply(candidate, candidate, out=scratch), out=scratch)
            grad_preact = np.multiply(grad_candidate, scratch, out=candidate)
            np.multiply(grad_preact, reset_gates[step], out=grad_candidate_proj)
            np.multiply(
                np.subtract(grad_preact, grad_candidate_proj, out=scratch),
                cache.recalled[step],
                out=grad_reset,
            )
            cache.gates[step, : 2 * hidden_size] = grad_proj[: 2 * hidden_size]
            grad_recurrent += grad_proj @ prev_state.T
            np.matmul(weights.recurrent.T, grad_proj, out=grad_state)
            grad_state += grad_direct
            if cache.starts_text[step]:
                grad_state *= cache.carries_on[step]

        grad_input = weights.input[:, :-1].T @ cache.gates
        update_fn(weights.input_start, (cache.gates @ cache.embedded).sum(0))
        update_fn(weights.recurrent_start, grad_recurrent)
        return -float(log_probs.sum()), grad_input, cache.states[-1].copy()

    def _states(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices into `symbols` and the states that predict them. Uses one sequence per text, longest first."""
        inputs = np.roll(symbols, 1)
        lengths = np.diff(offsets)
        by_length = np.argsort(-lengths, kind="stable")
        for batch in np.split(
            by_length, range(_SCORING_BATCH_SIZE, len(by_length), _SCORING_BATCH_SIZE)
        ):
            state, start = self._blank_state(len(batch)), 0
            while len(batch := batch[lengths[batch] > start]):
                steps = np.arange(
                    start, min(start + _SCORING_CELLS // len(batch), lengths[batch[0]])
                )[:, None]
                indices = np.minimum(offsets[batch] + steps, len(symbols) - 1)
                is_valid = steps < lengths[batch]
                states = self._forward(inputs[indices], state[:, : len(batch)]).states
                yield indices[is_valid], states.mT[is_valid]
                state = states[-1].copy()
                start = start + len(steps)

    def _blank_state(self, batch_size: int) -> np.ndarray:
        return np.zeros((self.shape.hidden, batch_size), self.weights.flat.dtype)

    def _space(self, name: str, *shape: int) -> np.ndarray:
        """Return a scratch buffer, reusing the allocation for `name` since it is likely still in the CPU cache."""
        size = math.prod(shape)
        if name not in self._spaces or len(self._spaces[name]) < size:
            self._spaces[name] = aligned_empty((size,), self.weights.flat.dtype)
        return self._spaces[name][:size].reshape(shape)

    def _with_ones(self, name: str, *shape: int) -> np.ndarray:
        """Return a scratch buffer with a bias column of ones appended along the last axis."""
        buffer = self._space(name, *shape[:-1], shape[-1] + 1)
        buffer[..., -1] = 1
        return buffer

    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        weights, units, (steps, batch) = self.weights, self.shape.hidden, inputs.shape
        embedded = self._with_ones("embedded", steps, batch, self.shape.embedding)
        embedded[..., :-1] = weights.embeddings.take(inputs, axis=0)
        gates = np.matmul(
            weights.input,
            embedded.mT,
            out=self._space("gates", steps, 3 * units, batch),
        )
        is_end = inputs == self.shape.end
        state_mask = (~is_end).astype(gates.dtype)
        starts_text = is_end.any(1).tolist()
        prev_states, (gated_proj, states) = [], self._space(
            "states", 2, steps, units, batch
        )
        proj, (clip_max, ones) = self._space("fed_back", 3 * units, batch), self._space(
            "limits", 2, 2 * units, batch
        )
        clip_max[:], ones[:] = _SATURATION_LIMIT, 1
        sigmoid_proj = proj[: 2 * units]
        candidate_proj = proj[2 * units :]
        state = np.ascontiguousarray(state, gates.dtype)
        gates_by_step = zip(gates[:, : 2 * units], *_split_gates(gates), strict=True)
        for step, (sigmoid_gates, update_gate, reset_gate, candidate) in enumerate(
            gates_by_step
        ):
            if starts_text[step]:
                state = state * state_mask[step]
            prev_states.append(state)
            weights.recurrent.dot(state, out=proj)
            sigmoid_gates += sigmoid_proj
            np.exp(
                np.minimum(sigmoid_gates, clip_max, out=sigmoid_gates),
                out=sigmoid_gates,
            )
            sigmoid_gates /= np.add(sigmoid_gates, ones, out=sigmoid_proj)
            candidate += np.multiply(reset_gate, candidate_proj, out=gated_proj[step])
            np.tanh(candidate, out=candidate)
            state = np.subtract(state, candidate, out=states[step])
            state *= update_gate
            state += candidate
        return _ForwardCache(
            embedded, starts_text, state_mask, prev_states, gates, gated_proj, states
        )

    def _predict(
        self,
        cells: np.ndarray,
        targets: np.ndarray,
        update_fn: _UpdateCallback | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Compute each target's log probability as log P(class) + log P(target | class).

        Each row of `cells` is a hidden state followed by a 1 for the bias. If `update_fn` is given, pass it the
        output layer gradients and also return the hidden state gradients.
        """
        classes = self._classes.take(targets)
        log_probs, grad_state = self._predict_classes(cells, classes, update_fn)
        order = np.argsort(classes, kind="stable")
        bounds = np.searchsorted(
            classes[order], np.arange(self.shape.word_classes + 1)
        ).tolist()
        # A layer's gradient is one matrix product over all rows of its class, so training tiles never split a class.
        for first_class, edges in _word_tiles(
            bounds, self.shape.class_words, whole_classes=update_fn is not None
        ):
            rows = order[edges[0] : edges[-1]]
            spans = [
                slice(start - edges[0], end - edges[0])
                for start, end in pairwise(edges)
            ]
            word_logp, grad = self._predict_words(
                cells.take(rows, axis=0), targets[rows], first_class, spans, update_fn
            )
            log_probs[rows] += word_logp
            if update_fn is not None:
                grad += grad_state.take(rows, axis=0)
                grad_state[rows] = grad
        return log_probs, grad_state

    def _predict_classes(
        self, cells: np.ndarray, classes: np.ndarray, update_fn: _UpdateCallback | None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Compute the log P(class) term of `_predict`."""
        layer = self.weights.classes
        log_probs = np.empty(len(cells), cells.dtype)
        grad_state = None
        if update_fn is not None:
            # Pad the rows to avoid the cache conflict misses caused by a power-of-two stride.
            grad_logits = self._space(
                "by_class", len(layer), len(cells) + _FLOATS_PER_CACHE_LINE
            )[:, : len(cells)]
            grad_state = self._space("by_state", len(cells), self.shape.hidden)
        for tile in starmap(slice, pairwise(_tile_bounds(len(cells), len(layer)))):
            logits = np.matmul(
                layer,
                cells[tile].T,
                out=self._space("scores", len(layer), tile.stop - tile.start),
            )
            log_probs[tile] = _log_softmax(
                logits, classes[tile], leave_slopes=update_fn is not None
            )
            if update_fn is not None:
                np.matmul(logits.T, layer[:, :-1], out=grad_state[tile])
                grad_logits[:, tile] = logits
        if update_fn is not None:
            update_fn(self.weights.classes_start, grad_logits @ cells)
        return log_probs, grad_state

    def _predict_words(
        self,
        cells: np.ndarray,
        targets: np.ndarray,
        first_class: int,
        spans: list[slice],
        update_fn: _UpdateCallback | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Compute the within-class term of `_predict`. `spans` selects each class's rows, from `first_class` on."""
        logits = self._space("scores", self.shape.class_words, len(cells))
        columns = np.ascontiguousarray(cells.T)
        blocks = [
            (class_id, span, logits[:, span])
            for class_id, span in enumerate(spans, first_class)
        ]
        for class_id, span, block in blocks:
            if width := span.stop - span.start:
                np.matmul(
                    self._word_layers[class_id],
                    columns[:, span] if width > 1 else cells[span].T,
                    out=block,
                )
        log_probs = _log_softmax(
            logits, targets % self.shape.class_words, leave_slopes=update_fn is not None
        )
        if update_fn is None:
            return log_probs, None
        grad_state = self._space("by_cell", len(cells), self.shape.hidden)
        layer = self._word_layers[0]
        grad_layers = self._space(
            "by_layers", max(1, _GROUP_WEIGHTS // layer.size), *layer.shape
        )
        for start in range(0, len(blocks), len(grad_layers)):
            group = blocks[start : start + len(grad_layers)]
            for (class_id, span, grad_logits), grad_layer in zip(
                group, grad_layers, strict=False
            ):
                # Use `dot` for outer products, where it is faster than `matmul`.
                product = np.matmul if span.stop - span.start > 1 else np.dot
                product(grad_logits, cells[span], out=grad_layer)
                np.matmul(
                    grad_logits.T,
                    self._unbiased_word_layers[class_id],
                    out=grad_state[span],
                )
            update_fn(
                self.weights.words_start + (first_class + start) * layer.size,
                grad_layers[: len(group)],
            )
        return log_probs, grad_state


def _tile_bounds(cells: int, choices: int) -> list[int]:
    """Return cache-line-aligned bounds that split `cells` states with `choices` logits each into near-equal tiles."""
    tiles = max(
        1,
        min(math.ceil(cells * choices / _TILE_SCORES), cells // _FLOATS_PER_CACHE_LINE),
    )
    return [
        *(
            cells // _FLOATS_PER_CACHE_LINE * tile // tiles * _FLOATS_PER_CACHE_LINE
            for tile in range(tiles)
        ),
        cells,
    ]


def _word_tiles(
    bounds: list[int], choices: int, whole_classes: bool
) -> Iterator[tuple[int, list[int]]]:
    """Split rows with class boundaries `bounds` into tiles, yielding each tile's first class and class boundaries."""
    splits = _tile_bounds(bounds[-1], choices)
    if whole_classes:
        for first, last in pairwise(
            sorted(
                {
                    *(bisect_left(bounds, split) for split in splits[:-1]),
                    len(bounds) - 1,
                }
            )
        ):
            yield first, bounds[first : last + 1]
    else:
        for start, end in pairwise(splits):
            next_class = bisect_right(bounds, start)
            yield next_class - 1, [
                start,
                *bounds[next_class : bisect_left(bounds, end)],
                end,
            ]


def _split_gates(gates: np.ndarray) -> np.ndarray:
    """Split a window's activations into update gates, reset gates and candidate states."""
    return gates.reshape(len(gates), 3, -1, gates.shape[-1]).swapaxes(0, 1)


def _unique_with_inverse(
    inputs: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique symbols in `inputs` and the inverse indices, without running a sort."""
    inputs = inputs.astype(np.intp).ravel()
    seen = np.zeros(vocab_size, bool)
    lookup = np.empty(vocab_size, np.intp)
    seen[inputs] = True
    unique_ids = np.flatnonzero(seen)
    lookup[unique_ids] = np.arange(len(unique_ids))
    return unique_ids, lookup[inputs]


def _sum_gradients_by_input(grad_input: np.ndarray, inverse: np.ndarray) -> np.ndarray:
    """Sum gradients of shape (steps, units, batch) into one row per unique input symbol."""
    columns = (
        grad_input.swapaxes(0, 1)
        .astype(np.float64, order="C")
        .reshape(-1, len(inverse))
    )
    return np.array(
        [np.bincount(inverse, column) for column in columns], grad_input.dtype
    ).T


def _log_softmax(
    logits: np.ndarray, targets: np.ndarray, leave_slopes: bool
) -> np.ndarray:
    """Return each column's target log probability. Overwrites `logits`, with the loss gradients if `leave_slopes`."""
    flat = logits.reshape(-1)
    target_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    logits -= logits.max(0)
    target_logits = flat[target_indices]
    sum_exp = np.exp(logits, out=logits).sum(0)
    if leave_slopes:
        logits /= sum_exp
        flat[target_indices] -= 1
    return target_logits - np.log(sum_exp)
