"""Adam optimizers for the small NumPy models in this package."""

import math
from itertools import pairwise

import numpy as np

CACHE_LINE_BYTES = 64

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-8
# A step makes many passes over its parameters, so it processes them in blocks that fit in the CPU cache.
_BLOCK_PARAMETERS = 2**15


def aligned_empty(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array, so that SIMD loads and stores do not cross cache lines."""
    size = math.prod(shape) * dtype.itemsize
    buffer = np.empty(size + CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % CACHE_LINE_BYTES)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class _Moments:
    """Adam's first and second moment estimates for a flat parameter vector. See Kingma and Ba, "Adam" (2015)."""

    def __init__(self, parameters: np.ndarray, block_size: int) -> None:
        self._parameters = parameters
        self._mean, self._square = (
            aligned_empty(parameters.shape, parameters.dtype) for _ in range(2)
        )
        self._mean[:] = self._square[:] = 0
        self._space = aligned_empty((2, block_size), parameters.dtype)
        # Store scalars as 0-d arrays, or NumPy would convert them again in each of a step's many calls.
        (
            self._mean_rate,
            self._square_rate,
            self._epsilon,
            self._pace,
            self._square_share,
        ) = (
            np.array(scalar, parameters.dtype)
            for scalar in (1 - _MEAN_DECAY, 1 - _SQUARE_DECAY, _EPSILON, 0, 0)
        )
        self._steps = 0

    def begin_step(self, learning_rate: float) -> None:
        """Increment the step count and update the step size and bias corrections."""
        self._steps += 1
        self._pace[()] = learning_rate / (1 - _MEAN_DECAY**self._steps)
        self._square_share[()] = 1 - _SQUARE_DECAY**self._steps

    def _follow(
        self,
        mean: np.ndarray,
        square: np.ndarray,
        gradient: np.ndarray,
        scratch: np.ndarray,
    ) -> None:
        """Update the moment estimates in place from `gradient`. `scratch` is overwritten."""
        mean += np.multiply(
            np.subtract(gradient, mean, out=scratch), self._mean_rate, out=scratch
        )
        np.subtract(np.square(gradient, out=scratch), square, out=scratch)
        square += np.multiply(scratch, self._square_rate, out=scratch)

    def _descend(self, block: slice) -> None:
        parameters = self._parameters[block]
        update = self._space[0, : len(parameters)]
        denominator = self._space[1, : len(parameters)]
        np.sqrt(
            np.divide(self._square[block], self._square_share, out=denominator),
            out=denominator,
        )
        denominator += self._epsilon
        np.multiply(self._mean[block], self._pace, out=update)
        parameters -= np.divide(update, denominator, out=update)


class Adam(_Moments):
    """Adam optimizer that updates a flat parameter vector in place."""

    def __init__(self, parameters: np.ndarray) -> None:
        super().__init__(parameters, _BLOCK_PARAMETERS)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Perform one optimization step with `gradient`."""
        self.begin_step(learning_rate)
        self.move(0, gradient)

    def move(self, offset: int, gradient: np.ndarray) -> None:
        """Apply part of the current step: update the parameters starting at `offset` with their `gradient`."""
        gradient = gradient.reshape(-1)
        for start in range(0, len(gradient), _BLOCK_PARAMETERS):
            block_gradient = gradient[start : start + _BLOCK_PARAMETERS]
            block = slice(offset + start, offset + start + len(block_gradient))
            self._follow(
                self._mean[block],
                self._square[block],
                block_gradient,
                self._space[0, : len(block_gradient)],
            )
            self._descend(block)


class SparseAdam(_Moments):
    """Equivalent of `Adam` for a table in which only a few rows have a gradient at each step.

    A row does not change until its first gradient. Rows are therefore updated in a working copy, ordered by when
    they first received one, so a step only processes the rows seen so far. `refresh` copies them back to the table.
    """

    def __init__(self, table: np.ndarray) -> None:
        self._block_rows = math.ceil(_BLOCK_PARAMETERS / table.shape[1])
        self._table = table
        self._moved = aligned_empty(table.shape, table.dtype)
        self._slots = np.full(len(table), -1)
        self._reached = 0
        super().__init__(self._moved.reshape(-1), self._block_rows * table.shape[1])

    def refresh(self, rows: np.ndarray) -> None:
        """Copy the latest values of `rows` from the working copy back to the table."""
        rows = rows[self._slots[rows] >= 0]
        self._table[rows] = self._moved.take(self._slots[rows], axis=0)

    def step_rows(
        self, rows: np.ndarray, gradients: np.ndarray, learning_rate: float
    ) -> None:
        """Perform one step with `gradients` for `rows`, which must be distinct, and a zero gradient elsewhere."""
        self.begin_step(learning_rate)
        self._reach(rows[self._slots[rows] < 0])
        order = np.argsort(self._slots[rows])
        width = self._table.shape[1]
        slots = self._slots[rows[order]]
        gradients = gradients.take(order, axis=0)
        means = self._mean.reshape(-1, width)
        squares = self._square.reshape(-1, width)
        mean = means.take(slots, axis=0)
        square = squares.take(slots, axis=0)
        self._follow(mean, square, gradients, np.empty_like(gradients))

        bounds = [*range(0, self._reached, self._block_rows), self._reached]
        for (first, last), (start, end) in zip(
            pairwise(bounds), pairwise(slots.searchsorted(bounds)), strict=True
        ):
            block = slice(first * width, last * width)
            scratch = self._space[0, : (last - first) * width]
            for moment, rate in (
                (self._mean[block], self._mean_rate),
                (self._square[block], self._square_rate),
            ):
                moment -= np.multiply(moment, rate, out=scratch)
            means[slots[start:end]], squares[slots[start:end]] = (
                mean[start:end],
                square[start:end],
            )
            self._descend(block)

    def _reach(self, rows: np.ndarray) -> None:
        start, self._reached = self._reached, self._reached + len(rows)
        self._slots[rows] = np.arange(start, self._reached)
        self._moved[start : self._reached] = self._table[rows]
