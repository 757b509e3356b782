"""Helpers for validating embeddings and converting them to NumPy matrices."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.functions.columns import null_to_false
from payloom.llm.arrays import ArrowColumn, RaggedArray


def finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one row per `vec_id`, with its `embedding` cast to a `vector` of doubles.

    The vector is null if the embedding is null or has a null or non-finite component. Rows with a null id
    are dropped, and duplicate ids keep the maximum vector.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda component: null_to_false(F.abs(component) < float("inf"))
    )
    grouped = embeddings.filter("vec_id IS NOT NULL").groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return grouped.agg(F.max(F.when(is_finite, vector)).alias("vector"))


def to_padded_matrices(*columns: ArrowColumn) -> list[np.ndarray]:
    """Convert each vector column to a matrix, zero-padding all matrices to the same width."""
    ragged_arrays = [RaggedArray.of_lists(column) for column in columns]
    width = max(int(ragged.lengths.max(initial=1)) for ragged in ragged_arrays)
    matrices = [np.zeros((len(ragged), width)) for ragged in ragged_arrays]
    for matrix, ragged in zip(matrices, ragged_arrays, strict=True):
        matrix[np.arange(width) < ragged.lengths[:, None]] = ragged.values
    return matrices
