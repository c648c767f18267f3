"""Column expressions for score ranking, vector normalization and similarity."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    forall,
    greatest,
    least,
    lit,
    rint,
    sqrt,
    try_divide,
)

# Rankings treat scores as equal when they agree to nine decimal places.
RANK_SCALE = 1e9


def rank_key(score: Column | str) -> Column:
    """Quantize a score into a sort key so that floating-point error does not break ties."""
    return rint((col(score) if isinstance(score, str) else score) * RANK_SCALE)


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def dot(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Compute the dot product of two vectors stored as one column per dimension."""
    return reduce(add, (a * b for a, b in zip(left, right, strict=True)))


def normalize_vector(values: Sequence[Column]) -> list[Column]:
    """L2-normalize a vector, leaving a zero vector unchanged."""
    norm = sqrt(dot(values, values))
    return [divide_or_zero(value, norm) for value in values]


def cosine_similarity(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Compute the cosine similarity of two vectors, returning 0 if either is null or all zeros."""
    similarity = divide_or_zero(
        dot(left, right), sqrt(dot(left, left) * dot(right, right))
    )
    return greatest(lit(-1.0), least(lit(1.0), similarity))


def is_finite_vector(column: str, dimensions: int) -> Column:
    """Check whether an array has exactly `dimensions` values, none of them null, NaN or infinite."""
    all_finite = forall(
        column, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    return coalesce((array_size(column) == dimensions) & all_finite, lit(False))
