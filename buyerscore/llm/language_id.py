"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled documents. The weights are fitted on a bounded
sample by follow-the-regularised-leader (FTRL) with L1 and L2 penalties (McMahan et al., "Ad Click
Prediction: a View from the Trenches", KDD 2013). A fifth of that sample is held out to calibrate
the probabilities by temperature scaling (Guo et al., ICML 2017).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscore.llm.arrays import run_start_mask, segment_sums
from buyerscore.llm.documents import SampleLimits, select_id_and_text, sanitized_text
from buyerscore.llm.texts import Characters, rebatch_by_bytes

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HOLDOUT_INTERVAL = 5
_TEMPERATURES = np.geomspace(0.02, 20, 301)

_SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Sample limits and FTRL hyperparameters: learning rate, L1/L2 penalties and epochs."""

    sample: SampleLimits = SampleLimits(documents=8000, text_bytes=16 << 20)
    alpha: float = 0.3
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 2


@dataclass(frozen=True)
class LanguageModel:
    """Per-language ``weights`` for the ``features`` with a nonzero weight, and all IDF values."""

    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on ``text`` and ``lang`` only, skipping rows with no language or no letters."""
    labelled_docs = docs.select(
        sanitized_text().alias("text"), F.col("lang").cast("string")
    ).filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    idf = _compute_idf(labelled_docs)
    sample = config.sample.draw(labelled_docs).toArrow().sort_by("draw")
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    vectors = [
        vector
        for batch in rebatch_by_bytes(sample.to_batches())
        for vector in _HashedNgrams(batch["text"]).vectors(idf)
    ]

    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[_HOLDOUT_INTERVAL - 1 :: _HOLDOUT_INTERVAL]
        ] = True
    examples = [(vectors[row], labels[row]) for row in np.flatnonzero(~is_holdout)]
    weights = _fit_ftrl(examples, len(languages), config)
    logits = [
        vectors[row][1] @ weights[vectors[row][0]] for row in np.flatnonzero(is_holdout)
    ]
    temperature = (
        _fit_temperature(np.array(logits), labels[is_holdout]) if logits else 1.0
    )
    features = np.flatnonzero(weights.any(axis=1))
    return LanguageModel(
        tuple(languages), idf, features, weights[features], temperature
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each text's language ``lang_pred`` and its calibrated probability ``score``.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    had no training data. Each input row yields one row with its ``doc_id``, even if the id is null
    or duplicated. Ties are broken by language name. Predictions depend only on ``text``.
    """

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Features without weights all map to a trailing row of zeros.
        weights = np.vstack([model.weights, np.zeros(len(model.languages), np.float32)])
        feature_to_row = np.full(_NUM_FEATURES, -1)
        feature_to_row[model.features] = np.arange(len(model.features))
        for batch in rebatch_by_bytes(batches):
            ngrams = _HashedNgrams(batch["text"])
            predictions = [UNDETERMINED] * len(batch)
            scores = np.zeros(len(batch))
            for i, (features, values) in enumerate(ngrams.vectors(model.idf)):
                if ngrams.has_letter[i] and model.languages:
                    logits = (values @ weights[feature_to_row[features]]).astype(
                        np.float64
                    )
                    probs = _softmax(logits / model.temperature)
                    predictions[i], scores[i] = (
                        model.languages[probs.argmax()],
                        probs.max(),
                    )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": predictions, "score": scores}
            )

    return select_id_and_text(docs).mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )


class _HashedNgrams:
    """Hashed character n-grams for a small batch of texts, with non-letters treated as spaces.

    The distinct ``features`` of text ``i`` and their ``counts`` start at ``offsets[i]``.
    """

    def __init__(self, column: pa.Array) -> None:
        characters = Characters(column, padding=" " * (_MAX_NGRAM_LENGTH - 1))
        self.has_letter = segment_sums(characters.is_letter, characters.offsets) > 0
        size = len(characters.codes)
        codes = np.pad(characters.codes * characters.is_letter, (0, _MAX_NGRAM_LENGTH))
        first_keys = np.arange(len(column) + 1, dtype=np.uint32) << _FEATURE_BITS
        key_prefixes = np.repeat(first_keys[:-1], np.diff(characters.offsets))

        keys, hashes = [], np.zeros(size, np.uint32)
        for length in range(_MAX_NGRAM_LENGTH):
            hashes = (
                (hashes ^ hashes >> 15) + codes[length : length + size] + 1
            ) * _HASH_MULTIPLIER
            keys.append(key_prefixes | hashes >> (32 - _FEATURE_BITS))
        sorted_keys = np.sort(np.concatenate(keys))
        run_starts = np.flatnonzero(run_start_mask(sorted_keys))
        self.features = sorted_keys[run_starts] & (_NUM_FEATURES - 1)
        self.counts = np.diff(run_starts, append=len(sorted_keys))
        self.offsets = np.searchsorted(sorted_keys[run_starts], first_keys)

    def vectors(self, idf: np.ndarray) -> Iterator[_SparseVector]:
        """Yield each text's L2-normalized sparse TF-IDF vector, using sublinear term frequency."""
        values = (1 + np.log(self.counts, dtype=np.float32)) * idf[self.features]
        for start, stop in pairwise(self.offsets):
            yield self.features[start:stop], values[start:stop] / np.linalg.norm(
                values[start:stop]
            )


def _compute_idf(labelled_docs: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last entry holds the total document count.
        doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in rebatch_by_bytes(batches):
            np.add.at(doc_freqs, _HashedNgrams(batch["text"]).features, 1)
            doc_freqs[-1] += len(batch)
        features = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": features, "documents": doc_freqs[features]})

    totals = (
        labelled_docs.select("text")
        .mapInArrow(count_doc_freqs, "feature long, documents long")
        .groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit_ftrl(
    examples: Sequence[tuple[_SparseVector, int]],
    num_classes: int,
    config: TrainingConfig,
) -> np.ndarray:
    """Fit weights by feature and class with FTRL. The L1 penalty keeps most at exactly 0."""
    linear_terms, squared_gradients = np.zeros(
        (2, _NUM_FEATURES, num_classes), np.float32
    )

    def compute_weights(linear: np.ndarray, sum_squares: np.ndarray) -> np.ndarray:
        thresholded = np.clip(linear, -config.l1, config.l1) - linear
        return thresholded / (
            (config.beta + np.sqrt(sum_squares)) / config.alpha + config.l2
        )

    for _ in range(config.epochs):
        for (features, values), label in examples:
            linear, sum_squares = linear_terms[features], squared_gradients[features]
            weights = compute_weights(linear, sum_squares)
            errors = _softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            new_sum_squares = sum_squares + gradient**2
            sigma = (np.sqrt(new_sum_squares) - np.sqrt(sum_squares)) / config.alpha
            linear_terms[features] = linear + gradient - sigma * weights
            squared_gradients[features] = new_sum_squares
    return compute_weights(linear_terms, squared_gradients)


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy on the holdout set.

    Label smoothing allows for one unseen error. Without it, a perfectly accurate model would drive
    the temperature towards zero.
    """
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )

    def loss(temperature: float) -> float:
        scaled = logits.astype(np.float64) / temperature
        return (
            targets * (np.logaddexp.reduce(scaled, axis=1, keepdims=True) - scaled)
        ).sum()

    return float(min(_TEMPERATURES, key=loss))
