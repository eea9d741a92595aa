"""Helpers for embeddings as Spark columns and as NumPy matrices within tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit

from tallymark.llm.arrays import blocks

_ELEMENTS_PER_BATCH = 2**18


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null, non-zero and finite, as cosine similarity requires."""
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a matrix with one row per vector."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


class Vectors:
    """Double-precision vectors for computing exact cosine similarities."""

    def __init__(self, vectors: pa.Array | pa.ChunkedArray) -> None:
        values = as_matrix(vectors).astype(np.float64)
        # Scale by a power of two so squaring doesn't overflow or underflow; cosines are unaffected.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.values * self.values).sum(axis=1))

    def directions(self) -> np.ndarray:
        """Return unit vectors in single precision, which is sufficient for similarity search."""
        return (self.values / self.norms[:, None]).astype(np.float32)

    def cosines(
        self, rows: np.ndarray, other: "Vectors", other_rows: np.ndarray
    ) -> np.ndarray:
        products = paired_dot_products(self.values, rows, other.values, other_rows)
        return products / (self.norms[rows] * other.norms[other_rows])


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of ``left[left_rows[i]]`` and ``right[right_rows[i]]`` for each i."""
    products = np.empty(len(left_rows), left.dtype)
    for chunk in blocks(len(products), max(_ELEMENTS_PER_BATCH // left.shape[1], 1)):
        a = left.take(left_rows[chunk], axis=0)
        b = right.take(right_rows[chunk], axis=0)
        products[chunk] = np.einsum("ij,ij->i", a, b)
    return products
