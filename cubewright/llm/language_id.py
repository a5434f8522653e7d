"""Language identification using sparse multinomial logistic regression on character n-grams.

N-grams are hashed and weighted by TF-IDF. Follow-the-regularised-leader (FTRL) with an elastic-net
penalty drives most weights to exactly zero (McMahan et al., KDD 2013). Temperature scaling, fitted
on a holdout set, converts the margins into calibrated probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.llm.batches import (
    Columns,
    to_list_array,
    map_text_batches,
    value_counts,
)
from cubewright.llm.documents import select_keyed_texts
from cubewright.llm.examples import SparseMatrix, document_sample_value

UNDETERMINED = "und"
LONGEST_GRAM, FEATURE_BITS = 3, 18
# Every Nth example of each language is held out for temperature calibration.
CALIBRATION_STEP = 5

_LETTER = r"\p{L}"
_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limit and hyperparameters for training.

    Document frequencies are computed over all labelled texts. Weights are fitted on a hash-based
    sample of at most `max_examples` texts, with an equal quota for each language.
    """

    max_examples: int = 4_000
    epochs: int = 3
    learning_rate: float = 2.0
    l1: float = 0.02
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. `weights` has a row per language and a column per `features` entry."""

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, predicted language `lang_pred`, and probability `score`.

        The prediction is `und` with a score of 0 if the text is null or has no letters, or if the
        model has no languages. Ties are broken alphabetically.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return map_text_batches(
            select_keyed_texts(docs).drop("text_key"),
            lambda batch: broadcast_model.value._predict(batch["text"]),
            "doc_id long, lang_pred string, score double",
            batch_bytes=_BATCH_BYTES,
        )

    def _predict(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        margins = _compute_margins(
            _tfidf_vectors(texts, self.idf), self.features, self.weights
        )
        probabilities = _softmax(margins / self.temperature)
        has_letter = pc.match_substring_regex(texts, _LETTER)
        predictions = pa.array(self.languages).take(probabilities.argmax(axis=1))
        return {
            "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
            "score": pc.if_else(has_letter, probabilities.max(axis=1), 0.0),
        }


def fit_language_model(
    docs: DataFrame, label: str = "lang", training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier on rows with a non-null `label` column and text containing a letter."""
    texts = select_keyed_texts(docs, F.col(label).cast("string").alias("language"))
    texts = texts.where(F.isnotnull("language") & F.col("text").rlike(_LETTER))
    class_counts = dict(
        texts.groupBy("language").count().limit(training.max_examples + 1).collect()
    )
    if len(class_counts) > training.max_examples:
        raise ValueError(f"{label} has more values than there may be examples")
    languages = sorted(class_counts)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros(0, int), np.zeros((0, 0)), 1.0)
    idf = _compute_idf(texts, sum(class_counts.values()))

    def vectorise(batch: pa.RecordBatch) -> Columns:
        vectors = _tfidf_vectors(batch["text"], idf)
        return {
            name: to_list_array(vectors.offsets, getattr(vectors, name))
            for name in ("features", "values")
        }

    label_index = (F.array_position(F.lit(languages), F.col("language")) - 1).cast(
        "int"
    )
    sample_rates = F.lit(
        [
            training.max_examples / len(class_counts) / class_counts[name]
            for name in languages
        ]
    )
    sampled = texts.withColumn("label", label_index).where(
        document_sample_value() < F.get(sample_rates, "label")
    )
    examples = SparseMatrix.collect(sampled, vectorise, training.max_examples)

    holdout_mask = np.zeros(len(examples), bool)
    for language in range(len(languages)):
        class_rows = np.flatnonzero(examples.labels == language)
        holdout_mask[class_rows[CALIBRATION_STEP - 1 :: CALIBRATION_STEP]] = True
    features, weights = _fit_ftrl(examples, ~holdout_mask, len(languages), training)
    margins = _compute_margins(examples, features, weights)[holdout_mask]
    temperature = _fit_temperature(margins, examples.labels[holdout_mask])
    return LanguageModel(languages, idf, features, weights, temperature)


def _compute_idf(texts: DataFrame, n_texts: int) -> np.ndarray:
    def count_doc_frequencies(batch: pa.RecordBatch) -> Columns:
        counts = np.bincount(_count_ngrams(batch["text"]).features)
        return {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}

    schema = "feature int, texts long"
    batch_counts = map_text_batches(
        texts.select("text"), count_doc_frequencies, schema, batch_bytes=_BATCH_BYTES
    )
    totals = (
        batch_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.zeros(1 << FEATURE_BITS)
    frequencies[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + n_texts) / (1 + frequencies))).astype(np.float32)


def _count_ngrams(texts: pa.Array) -> SparseMatrix:
    """Count hashed n-grams per text, after lowercasing and padding each end with a space."""
    ngram_counts = []
    for text in pc.utf8_lower(texts).to_pylist():
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        hashes = [np.ones(len(code_points) + 1, np.uint32)]
        for size in range(LONGEST_GRAM):
            hashes.append(
                (hashes[-1][:-1] ^ code_points[size:]) * np.uint32(0x9E3779B1)
            )
        ngram_counts.append(
            value_counts(np.concatenate(hashes[1:]) >> np.uint32(32 - FEATURE_BITS))
        )
    features, counts = zip(*ngram_counts)
    offsets = np.cumsum([0, *map(len, features)])
    return SparseMatrix(
        offsets, np.concatenate(features).view(np.int32), np.concatenate(counts), None
    )


def _tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> SparseMatrix:
    """Return L2-normalised TF-IDF vectors with sublinear term frequency."""
    counts = _count_ngrams(texts)
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.features]
    norms = np.sqrt(np.add.reduceat(values**2, counts.offsets[:-1]))
    return SparseMatrix(
        counts.offsets, counts.features, values / norms[counts.rows], None
    )


def _fit_ftrl(
    examples: SparseMatrix,
    train_mask: np.ndarray,
    n_languages: int,
    training: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Train with FTRL-Proximal and return the features with a non-zero weight and their weights."""
    features, feature_indices = np.unique(examples.features, return_inverse=True)
    linear_acc, squared_acc = np.zeros((2, len(features), n_languages))

    def compute_weights(indices: np.ndarray | slice) -> np.ndarray:
        thresholded = np.sign(linear_acc[indices]) * (
            np.abs(linear_acc[indices]) - training.l1
        ).clip(0)
        return -thresholded / (
            (1 + np.sqrt(squared_acc[indices])) / training.learning_rate + training.l2
        )

    for row in np.tile(np.flatnonzero(train_mask), training.epochs):
        row_slice = slice(*examples.offsets[row : row + 2])
        indices, values = feature_indices[row_slice], examples.values[row_slice]
        weights = compute_weights(indices)
        old_squared = squared_acc[indices]
        errors = _softmax(values @ weights)
        errors[examples.labels[row]] -= 1
        gradient = np.outer(values, errors)
        squared_acc[indices] = new_squared = old_squared + gradient**2
        sigma = (np.sqrt(new_squared) - np.sqrt(old_squared)) / training.learning_rate
        linear_acc[indices] += gradient - sigma * weights
    weights = compute_weights(slice(None))
    nonzero_mask = weights.any(axis=1)
    return features[nonzero_mask], weights[nonzero_mask].T.astype(np.float32)


def _compute_margins(
    examples: SparseMatrix, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    margins = []
    dense_weights = np.zeros(1 << FEATURE_BITS, np.float32)
    for language_weights in weights:
        dense_weights[features] = language_weights
        margins.append(examples.times(dense_weights))
    return np.column_stack(margins)


def _fit_temperature(margins: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy, or 1 if there are no examples.

    Label smoothing allows for one more error than was observed. Without it, a perfectly classified
    holdout set would push every later prediction to a probability of 1.
    """
    if not len(labels):
        return 1.0
    n_examples, n_languages = margins.shape
    targets = (np.eye(n_languages)[labels] * n_examples + 1 / n_languages) / (
        n_examples + 1
    )
    candidates = np.geomspace(0.02, 50, 200)
    losses = [
        -(targets * np.log(_softmax(margins / t) + 1e-300)).sum() for t in candidates
    ]
    return float(candidates[np.argmin(losses)])


def _softmax(margins: np.ndarray) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=-1, keepdims=True)
