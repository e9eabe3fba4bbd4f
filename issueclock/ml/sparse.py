"""Sparse feature matrix for one Arrow batch of documents.

Spark SQL has no constant-time map lookup, so matching tokens to a vocabulary requires a join and
two aggregations over every token, and Spark ML's transformers box each token. These vectorized
operations do the lookup within each batch and are about three times as fast.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SparseBatch:
    """A sparse matrix in coordinate (COO) format, sorted by row and then column.

    Duplicate coordinates are merged, and ``counts`` records how often each occurred. An entry's
    value is that count, or the sum of its input ``values`` if they are provided.
    """

    def __init__(
        self,
        num_rows: int,
        num_cols: int,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray | None = None,
    ):
        self.height, self.width = num_rows, num_cols
        flat_indices = rows * num_cols + columns
        unique_indices, self.counts = np.unique(flat_indices, return_counts=True)
        self.rows, self.columns = np.divmod(unique_indices, max(num_cols, 1))
        sums = (
            self.counts
            if values is None
            else np.bincount(unique_indices.searchsorted(flat_indices), values)
        )
        self.values = sums.astype(float)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix of shape ``(width, k)``."""
        products = [
            self.values * output_weights[self.columns] for output_weights in weights.T
        ]
        return np.column_stack(
            [np.bincount(self.rows, product, self.height) for product in products]
        )

    def per_row(self, entries: pa.Array | np.ndarray) -> pa.ListArray:
        """Group an array with one item per stored entry into one list per row."""
        offsets = np.searchsorted(self.rows, np.arange(self.height + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, entries)

    def vectors(self) -> pa.StructArray:
        """Return the rows in the storage layout of Spark ML's sparse vectors."""
        return to_struct_array(
            type=np.zeros(self.height, np.int8),
            size=np.full(self.height, self.width, np.int32),
            indices=self.per_row(self.columns.astype(np.int32)),
            values=self.per_row(self.values),
        )


def featurize(
    tokens: pa.Array,
    language: pa.Array,
    terms: Sequence[str],
    idf: Sequence[float],
    languages: Sequence[str],
) -> SparseBatch:
    """Build each document's L2-normalized TF-IDF vector, followed by its one-hot language."""
    num_rows = len(tokens)
    term_indices = _lookup_indices(pc.list_flatten(tokens), terms)
    language_indices = _lookup_indices(language, languages)
    rows = np.concatenate([pc.list_parent_indices(tokens), np.arange(num_rows)])
    columns = np.concatenate([term_indices, len(terms) + language_indices])
    is_known = np.concatenate([term_indices, language_indices]) >= 0
    batch = SparseBatch(
        num_rows, len(terms) + len(languages), rows[is_known], columns[is_known]
    )

    tfidf = (
        batch.values * np.concatenate([idf, np.zeros(len(languages))])[batch.columns]
    )
    norms = np.sqrt(np.bincount(batch.rows, tfidf**2, num_rows))
    np.divide(
        tfidf, norms[batch.rows], out=batch.values, where=batch.columns < len(terms)
    )
    return batch


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _lookup_indices(values: pa.Array, vocabulary: Sequence[str]) -> np.ndarray:
    """Return each value's index in ``vocabulary``, or -1 if it is not found."""
    return (
        pc.index_in(values, value_set=pa.array(vocabulary, values.type))
        .fill_null(-1)
        .to_numpy()
    )
