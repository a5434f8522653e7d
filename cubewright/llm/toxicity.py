"""Toxicity scoring with a classifier trained by positive-unlabelled (PU) learning.

Unlabelled data is a mixture of toxic and clean text. Given the class prior, the loss on clean text
is the loss on the unlabelled data minus the prior-weighted loss on the toxic examples. A flexible
model can overfit and drive this estimate below zero, so training reverses its gradient whenever
that happens (Kiryo, Niu, du Plessis and Sugiyama, NeurIPS 2017).

Features are word stem frequencies, which also match inflected and compound forms of abusive words.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.llm.batches import (
    SMALL_BATCH_CONF,
    Columns,
    TokenizedTexts,
    to_list_array,
    map_text_batches,
    sizes_to_offsets,
    value_counts,
)
from cubewright.llm.documents import select_keyed_texts
from cubewright.llm.examples import SparseMatrix, document_sample_value
from cubewright.scratch import cached_on_disk
from cubewright.session import session_settings

# Stems are word prefixes. A trailing space marks the end of a word, so short words are stems too.
STEM_CHARS = (3, 4, 5, 6, 7, 8, 12)
# Smoothing term added to each text's word count so that one word cannot dominate a short text.
PADDING_WORDS = 50


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and hyperparameters for training.

    Feature selection takes the `max_candidates` stems with the highest weight in the toxic texts
    and keeps the `max_stems` most overrepresented relative to the whole corpus, requiring a
    log-likelihood ratio of at least `min_evidence`. Weights are fitted on hash-based samples of at
    most `max_toxic` and `max_unlabelled` texts.
    """

    max_candidates: int = 50_000
    max_stems: int = 2_000
    min_evidence: float = 3.0
    max_toxic: int = 10_000
    max_unlabelled: int = 40_000
    steps: int = 400
    learning_rate: float = 0.05
    l1: float = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    stems: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score` in [0, 1]. Null or empty text scores lowest."""

        def score_batch(batch: pa.RecordBatch) -> Columns:
            stem_rates = _compute_stem_rates(batch["text"], self.stems)
            weighted_sums = np.bincount(
                stem_rates.texts,
                stem_rates.rates * self.weights[stem_rates.numbers],
                len(batch),
            )
            return {"score": _sigmoid(self.bias + weighted_sums)}

        return map_text_batches(
            select_keyed_texts(docs).drop("text_key"),
            score_batch,
            "doc_id long, score double",
        )


def fit_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on `toxic` and `unlabelled` documents.

    `prior` is the fraction of unlabelled documents that are toxic. If either input is empty, or the
    prior is 0 or 1, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the toxic share lies from 0 to 1, not at {prior}")
    toxic = select_keyed_texts(toxic)
    unlabelled = select_keyed_texts(unlabelled)
    with session_settings(toxic.sparkSession, SMALL_BATCH_CONF), cached_on_disk(toxic):
        return _fit(toxic, unlabelled, prior, training)


def _fit(
    toxic: DataFrame, unlabelled: DataFrame, prior: float, config: TrainingConfig
) -> ToxicityModel:
    n_toxic = toxic.count()
    n_unlabelled = unlabelled.count()
    bias = float(np.log((prior + 1e-9) / (1 - prior + 1e-9)))
    if not (n_toxic and n_unlabelled and 0 < prior < 1):
        return ToxicityModel(pa.array([], pa.string()), np.zeros(0), bias)

    stems = _select_discriminative_stems(
        toxic, unlabelled, n_toxic / n_unlabelled, config
    )

    def extract_features(batch: pa.RecordBatch) -> Columns:
        stem_rates = _compute_stem_rates(batch["text"], stems)
        offsets = sizes_to_offsets(np.bincount(stem_rates.texts, minlength=len(batch)))
        return {
            "features": to_list_array(offsets, stem_rates.numbers),
            "values": to_list_array(offsets, stem_rates.rates),
        }

    x_toxic, x_unlabelled = (
        SparseMatrix.collect(
            texts.where(document_sample_value() < max_rows / n_rows),
            extract_features,
            max_rows,
        )
        for texts, n_rows, max_rows in (
            (toxic, n_toxic, config.max_toxic),
            (unlabelled, n_unlabelled, config.max_unlabelled),
        )
    )
    params = _minimise_risk(
        x_toxic, x_unlabelled, prior, np.append(np.zeros(len(stems)), bias), config
    )
    is_nonzero = params[:-1] > 0
    return ToxicityModel(
        stems.filter(is_nonzero), params[:-1][is_nonzero], float(params[-1])
    )


def _minimise_risk(
    x_toxic: SparseMatrix,
    x_unlabelled: SparseMatrix,
    prior: float,
    params: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Minimise the non-negative PU risk with sigmoid loss using Adam. `params[-1]` is the bias.

    Weights are clipped at zero so that padding a text with harmless words is not evidence that it
    is clean.
    """

    def compute_gradient(examples: SparseMatrix, logit_grads: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            examples.features, examples.values * logit_grads[examples.rows], len(params)
        )
        return np.append(sums[:-1], logit_grads.sum()) / max(len(logit_grads), 1)

    l1_grad = np.append(
        np.full(len(params) - 1, config.l1 * prior / max(len(x_toxic), 1)), 0
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, config.steps + 1):
        toxic_scores, unlabelled_scores = (
            _sigmoid(x.times(params) + params[-1]) for x in (x_toxic, x_unlabelled)
        )
        toxic_grad = -prior * compute_gradient(
            x_toxic, toxic_scores * (1 - toxic_scores)
        )
        clean_grad = (
            compute_gradient(x_unlabelled, unlabelled_scores * (1 - unlabelled_scores))
            + toxic_grad
        )
        is_risk_negative = unlabelled_scores.sum() * len(
            toxic_scores
        ) < prior * toxic_scores.sum() * len(unlabelled_scores)
        grad = -clean_grad if is_risk_negative else toxic_grad + clean_grad + l1_grad
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.999 * second_moment + 0.001 * grad**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        params = params - config.learning_rate * update
        params[:-1] = params[:-1].clip(0)
    return params


def _select_discriminative_stems(
    toxic: DataFrame, unlabelled: DataFrame, size_ratio: float, config: TrainingConfig
) -> pa.Array:
    """Select the stems most overrepresented in the toxic texts relative to the unlabelled texts."""
    top_stems = (
        _sum_stem_weights(toxic)
        .orderBy(F.desc("weight"), "stem")
        .limit(config.max_candidates)
    )
    candidates = top_stems.toArrow()
    stems = candidates["stem"].combine_chunks().cast(pa.string())
    background = _sum_stem_weights(unlabelled, stems).toArrow()
    background_weights = (
        background["weight"]
        .take(pc.index_in(stems, background["stem"]))
        .fill_null(0)
        .to_numpy()
    )
    observed = candidates["weight"].to_numpy()
    expected = size_ratio * (background_weights + 1)
    llr = np.where(
        observed > expected,
        observed * np.log(observed / expected) - observed + expected,
        0,
    )
    top_indices = np.argsort(-llr, kind="stable")[: config.max_stems]
    return stems.take(top_indices[llr[top_indices] >= config.min_evidence])


def _sum_stem_weights(texts: DataFrame, stems: pa.Array | None = None) -> DataFrame:
    """Sum each stem's rates over all texts, in integer thousandths to be independent of order."""

    def sum_batch_weights(batch: pa.RecordBatch) -> Columns:
        stem_rates = _compute_stem_rates(batch["text"], stems)
        sums = np.bincount(
            stem_rates.numbers, np.ceil(1000 * stem_rates.rates), len(stem_rates.stems)
        )
        return {
            "stem": stem_rates.stems.filter(sums > 0),
            "weight": sums[sums > 0].astype(np.int64),
        }

    weights = map_text_batches(
        texts.select("text"), sum_batch_weights, "stem string, weight long"
    )
    return weights.groupBy("stem").agg((F.sum("weight") / 1000).alias("weight"))


class _StemRates(NamedTuple):
    """A sparse text-by-stem matrix in coordinate (COO) format. `numbers` indexes into `stems`."""

    stems: pa.Array
    texts: np.ndarray
    numbers: np.ndarray
    rates: np.ndarray


def _compute_stem_rates(texts: pa.Array, stems: pa.Array | None) -> _StemRates:
    """Compute each stem's log-scaled percentage of each text's words. None selects all stems."""
    tokens = TokenizedTexts.of(texts)
    encoded = tokens.values.dictionary_encode()
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+", " "
    )
    words = TokenizedTexts.of(normalised)
    terminated_words = pc.binary_join_element_wise(
        words.values.cast(pa.string()), "", " "
    )
    prefixes = pa.concat_arrays(
        [pc.utf8_slice_codeunits(terminated_words, 0, length) for length in STEM_CHARS]
    )
    is_new_prefix = (
        pc.utf8_length(terminated_words).to_numpy()
        > np.array([0, *STEM_CHARS[:-1]])[:, None]
    )
    stems = prefixes.unique() if stems is None else stems
    stem_indices = (
        pc.index_in(prefixes, stems)
        .fill_null(-1)
        .to_numpy()
        .reshape(is_new_prefix.shape)
    )

    # Compute stems once per distinct token, then look them up for each occurrence.
    is_match = ((stem_indices >= 0) & is_new_prefix).T
    stem_lookup = to_list_array(
        sizes_to_offsets(is_match.sum(axis=1))[words.offsets], stem_indices.T[is_match]
    )
    token_stems = stem_lookup.take(encoded.indices)
    row_indices = tokens.owners()[token_stems.value_parent_indices().to_numpy()]
    pair_keys, counts = value_counts(
        row_indices << 32 | token_stems.flatten().to_numpy()
    )
    frequencies = counts / (tokens.counts()[pair_keys >> 32] + PADDING_WORDS)
    return _StemRates(
        stems, pair_keys >> 32, pair_keys & (2**32 - 1), np.log1p(100 * frequencies)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
