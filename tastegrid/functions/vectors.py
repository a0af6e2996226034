"""Arithmetic on ``array<double>`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastegrid.functions.numbers import is_finite

# A longer chain of additions would nest too deeply for Spark's analyser.
_MAX_UNROLLED_WIDTH = 128


def zeros(width: int) -> Column:
    """Return a zero vector with ``width`` elements."""
    return F.array_repeat(F.lit(0.0), width)


def is_nonzero(vector: str) -> Column:
    """Check whether any element is non-zero."""
    return F.exists(vector, lambda x: x != 0)


def all_finite(vector: str) -> Column:
    """Check that no element is NaN or infinite, ignoring null elements."""
    return F.coalesce(
        is_finite(F.array_max(vector)) & is_finite(F.array_min(vector)), F.lit(True)
    )


def dot(left: str, right: str, width: int) -> Column:
    """Return the dot product, or 0 if either vector is null. Equal inputs give identical output."""
    if width > _MAX_UNROLLED_WIDTH:
        products = F.zip_with(left, right, lambda a, b: a * b)
        total = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    else:
        terms = (f"get(`{left}`, {i}) * get(`{right}`, {i})" for i in range(width))
        total = F.expr(" + ".join(["0D", *terms]))
    # The lambda in ``is_nonzero`` also keeps the sum out of whole-stage codegen. Fusing it with a
    # join generates a method too large for the JIT compiler, which runs over ten times slower.
    return F.coalesce(F.when(is_nonzero(left), total), F.lit(0.0))


def length(vector: Column) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two vectors."""
    return length(F.zip_with(left, right, lambda a, b: a - b))
