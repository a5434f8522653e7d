"""Size-limited text samples as sparse feature vectors, used to train classifiers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubewright.llm.batches import Columns, map_text_batches, sizes_to_offsets


def document_sample_value() -> Column:
    """Return a value in [0, 1) for each document, deterministic across runs and task retries."""
    return F.pmod("text_key", F.lit(2**40)) / 2**40


@dataclass(frozen=True)
class SparseMatrix:
    """A CSR matrix. Row `i` is the slice `offsets[i]:offsets[i + 1]` of `features` and `values`."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray
    labels: np.ndarray | None

    @classmethod
    def collect(
        cls,
        texts: DataFrame,
        vectorise: Callable[[pa.RecordBatch], Columns],
        max_rows: int,
    ) -> SparseMatrix:
        """Collect vectors for up to `max_rows` texts in hash order, with `label` if present."""
        is_labelled = "label" in texts.columns
        schema = "text_key long, features array<int>, values array<float>"
        vectors = map_text_batches(
            texts, vectorise, schema + ", label int" * is_labelled
        )
        table = (
            vectors.orderBy("text_key", *["label"] * is_labelled)
            .limit(max_rows)
            .toArrow()
        )
        features, values = (
            table[name].combine_chunks() for name in ("features", "values")
        )
        return cls(
            sizes_to_offsets(features.value_lengths().to_numpy()),
            features.flatten().to_numpy(),
            values.flatten().to_numpy(),
            table["label"].to_numpy() if is_labelled else None,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a vector of per-feature weights."""
        return np.bincount(self.rows, self.values * weights[self.features], len(self))
