"""Check that an embedding can be scored by cosine."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSIONS = 384


def is_valid_embedding(embedding: Column, dimensions: int = DIMENSIONS) -> Column:
    """Whether the vector has the right size and finite, non-null values that are not all zero."""
    # NaN counts as the greatest value, and a search that finds nothing gives null if it passed a null.
    magnitude = F.greatest(F.array_max(embedding), -F.array_min(embedding))
    complete = ~F.array_contains(embedding, F.lit(math.inf).cast("float"))
    usable = (
        (F.size(embedding) == dimensions)
        & complete
        & (magnitude > 0)
        & (magnitude < math.inf)
    )
    return F.coalesce(usable, F.lit(False))


def embedding_validation_error(
    embedding: Column, dimensions: int = DIMENSIONS
) -> Column:
    """The first reason why the vector is not usable, or null if it is."""
    return (
        F.when(is_valid_embedding(embedding, dimensions), None)
        .when(embedding.isNull(), "missing")
        .when(F.size(embedding) != dimensions, "wrong_size")
        .when(F.exists(embedding, F.isnull), "null_value")
        .when(F.exists(embedding, lambda value: F.abs(value) >= math.inf), "not_finite")
        .otherwise("all_zero")
    )
