"""Toxicity scoring with multiple-instance learning: train on document labels, score sentences.

A document is toxic if any of its sentences is. Each sentence gets a logistic score from its *cues*
(selected word and prefix features), and the scores are combined with a noisy-OR. Fitting this to
document labels attributes toxicity to individual sentences without sentence-level labels.

A prefix counts once per distinct word that starts with it. Several inflections of an insult thus
outweigh one isolated word, and the model generalizes to unseen inflections from few labels.

A sentence with no cues scores 0, and a *leak* term accounts for toxic documents that no cue
explains. This keeps the score of a clean text from growing with its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerscore.distributed.scratch import materialize
from buyerscore.llm.arrays import (
    find_sorted,
    hash_slices,
    mix64,
    offsets_to_parent_indices,
    find_true_runs,
    segment_sums,
)
from buyerscore.llm.documents import SampleLimits, select_id_and_text, sanitized_text
from buyerscore.llm.texts import Characters, rebatch_by_bytes

# Prefixes of these lengths act as stems, so that inflections of a word share weights.
_STEM_LENGTHS = (4, 5, 6, 7)
# Sentence logit before cue weights are added. Fixed, since a fitted bias would absorb the weights.
_BIAS = -4.0
_UNCONDITIONAL_TERMINATORS = [ord(mark) for mark in "\n。！？"]
_TERMINATORS_BEFORE_SPACE = [ord(mark) for mark in ".!?"]

_SCORES_SCHEMA = (
    "score double, sentences array<struct<start: bigint, end: bigint, score: double>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Sample limits, cue selection thresholds and optimizer hyperparameters.

    A feature is a candidate cue if it is overrepresented in toxic documents with a log-likelihood
    ratio of at least ``min_evidence``. The top ``max_cues`` candidates by that ratio are fitted,
    and those with a weight below ``min_weight`` are pruned.
    """

    sample: SampleLimits = SampleLimits(documents=20_000, text_bytes=48 << 20)
    min_evidence: float = 6.0
    max_cues: int = 5000
    min_weight: float = 0.5
    l2: float = 0.15
    steps: int = 400
    learning_rate: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of ``cues`` with their ``weights``, and the logit of the ``leak`` term."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the texts in ``docs``, using ``labels`` with columns ``doc_id`` and ``toxic``.

    Null labels and labels with no matching document are ignored. Unless both classes are present,
    the model has no cues and gives every text the same score.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(
        config.sample.documents
    )
    labelled_docs = select_id_and_text(docs).join(
        F.broadcast(materialize(sampled_labels)), "doc_id"
    )
    sample = materialize(config.sample.draw(labelled_docs.select("text", "toxic")))
    cues = _select_candidate_cues(sample, config)
    schema = "draw long, toxic boolean, sentences array<long>, cues array<long>"
    bags = (
        sample.mapInArrow(partial(_build_bags, cues), schema).toArrow().sort_by("draw")
    )
    initial_fit = _fit(
        bags, ToxicityModel(cues, np.full(len(cues), -_BIAS / 2), _BIAS), config
    )
    # Refit after pruning, because sentences that lose all their cues no longer contribute.
    keep_mask = initial_fit.weights >= config.min_weight
    return _fit(
        bags,
        replace(
            initial_fit, cues=cues[keep_mask], weights=initial_fit.weights[keep_mask]
        ),
        config,
    )


def toxicity(model: ToxicityModel, threshold: float = 0.5) -> Column:
    """Score the ``text`` column, returning a struct of ``score`` (0 to 1) and flagged ``sentences``.

    Sentences scoring at least ``threshold`` are flagged, each with its ``start`` and ``end`` in
    code points and its ``score``. If a text reaches the threshold only in aggregate, its top-scoring
    sentences are flagged. Texts with no cues, including null or empty ones, get the leak probability.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_score(batch["text"], model, threshold) for batch in batches]
        )

    return F.arrow_udf(score_texts, _SCORES_SCHEMA)(sanitized_text())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and the ``toxicity`` fields for every row, even with a null or duplicate ID.

    Other columns are ignored.
    """
    scored = docs.select(
        F.col("doc_id").cast("long"), toxicity(model, threshold).alias("found")
    )
    return scored.select("doc_id", "found.*")


def _score(texts: pa.Array, model: ToxicityModel, threshold: float) -> pa.Array:
    parsed = _Sentences(texts)
    sentence_ids, cue_indices = parsed.with_cues(model.cues)
    matched_ids, inverse = np.unique(sentence_ids, return_inverse=True)
    hazards = _logit_to_hazard(_BIAS + np.bincount(inverse, model.weights[cue_indices]))
    doc_offsets = np.searchsorted(matched_ids, parsed.offsets)
    doc_scores = _hazard_to_probability(
        _logit_to_hazard(model.leak) + segment_sums(hazards, doc_offsets, np.float64)
    )

    sentence_scores = _hazard_to_probability(hazards)
    doc_indices = offsets_to_parent_indices(doc_offsets)
    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, doc_indices, sentence_scores)
    is_flagged = (doc_scores[doc_indices] >= threshold) & (
        sentence_scores >= np.minimum(max_scores, threshold)[doc_indices]
    )
    span_fields = [*parsed.spans(matched_ids[is_flagged]), sentence_scores[is_flagged]]
    flagged_sentences = pa.ListArray.from_arrays(
        np.searchsorted(matched_ids[is_flagged], parsed.offsets).astype(np.int32),
        pa.StructArray.from_arrays(span_fields, ["start", "end", "score"]),
    )
    return pa.StructArray.from_arrays(
        [doc_scores, flagged_sentences], ["score", "sentences"]
    )


def _logit_to_hazard(logits: np.ndarray | float) -> np.ndarray:
    """Return the negative log probability of being non-toxic, which is additive under noisy-OR."""
    return np.logaddexp(0, logits)


def _hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazards)


class _Sentences:
    """A small batch of texts split into sentences. Those of text ``i`` start at ``offsets[i]``.

    ``features`` holds the hashes of all words and their prefixes. The parallel arrays ``words`` and
    ``sentences`` hold each feature's source word hash and sentence index.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._characters = characters = Characters(texts, padding="\n")
        codes = characters.codes
        is_end = np.isin(codes, _TERMINATORS_BEFORE_SPACE, kind="sort") & (
            np.roll(codes, -1) <= ord(" ")
        )
        self._ends = np.flatnonzero(
            is_end | np.isin(codes, _UNCONDITIONAL_TERMINATORS, kind="sort")
        )
        self.offsets = np.searchsorted(self._ends, characters.offsets)

        starts, stops = find_true_runs(characters.is_letter, characters.offsets)
        data = codes.astype("<u2").view(np.uint8)
        word_hashes = hash_slices(data, 2 * starts, 2 * stops)
        feature_chunks = [word_hashes]
        index_chunks = [np.arange(len(word_hashes))]
        for length in _STEM_LENGTHS:
            longer_words = np.flatnonzero(stops - starts > length)
            feature_chunks.append(
                ~hash_slices(
                    data, 2 * starts[longer_words], 2 * (starts[longer_words] + length)
                )
            )
            index_chunks.append(longer_words)
        word_indices = np.concatenate(index_chunks)
        self.features = np.concatenate(feature_chunks).view(np.int64)
        self.words, self.sentences = (
            word_hashes[word_indices],
            np.searchsorted(self._ends, starts)[word_indices],
        )

    def with_cues(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (sentence index, cue index) pairs, one per distinct word matching the cue."""
        cue_indices = find_sorted(cues, self.features)
        matches = np.flatnonzero(cue_indices >= 0)
        matches = matches[
            _distinct_row_indices(
                self.sentences[matches], self.words[matches], cue_indices[matches]
            )
        ]
        packed_pairs = np.sort(self.sentences[matches] << 32 | cue_indices[matches])
        return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF

    def spans(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each sentence's start and end offsets in its text, with whitespace trimmed."""
        non_whitespace = np.flatnonzero(self._characters.codes > ord(" "))
        starts = non_whitespace[
            np.searchsorted(non_whitespace, self._ends[sentence_ids - 1], "right")
        ]
        inclusive_ends = non_whitespace[
            np.searchsorted(non_whitespace, self._ends[sentence_ids], "right") - 1
        ]
        text_starts = (
            self._characters.offsets[
                offsets_to_parent_indices(self.offsets)[sentence_ids]
            ]
            + 1
        )
        return starts - text_starts, inclusive_ends + 1 - text_starts


def _distinct_row_indices(*columns: np.ndarray) -> np.ndarray:
    """Return one row index per distinct combination of values in the integer columns."""
    keys = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        keys = mix64(keys + column.view(np.uint64))
    return np.unique(keys, return_index=True)[1]


def _select_candidate_cues(sample: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Select features overrepresented in toxic documents, relative to the rate over all features."""
    counts = materialize(
        sample.mapInArrow(
            _count_feature_occurrences, "feature long, toxic long, uses long"
        )
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses"))
    )
    base_rate = counts.agg(F.try_divide(F.sum("toxic"), F.sum("uses"))).first()[0]
    if base_rate in (None, 0, 1):
        return np.empty(0, np.int64)
    rate = F.col("toxic") / F.col("uses")
    clean_term = F.when(
        rate < 1, (1 - rate) * F.ln((1 - rate) / (1 - base_rate))
    ).otherwise(0)
    top_features = (
        counts.filter(rate > base_rate)
        .withColumn(
            "evidence", F.col("uses") * (rate * F.ln(rate / base_rate) + clean_term)
        )
        .filter(F.col("evidence") >= config.min_evidence)
        .orderBy(F.desc("evidence"), "feature")
        .limit(config.max_cues)
    )
    return np.sort(np.array([row.feature for row in top_features.collect()], np.int64))


def _count_feature_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each feature's total and toxic occurrences, deduplicating words within a document."""
    for batch in rebatch_by_bytes(batches, 2 << 20):
        parsed = _Sentences(batch["text"])
        doc_indices = offsets_to_parent_indices(parsed.offsets)[parsed.sentences]
        distinct_rows = _distinct_row_indices(
            doc_indices, parsed.words, parsed.features
        )
        features, inverse = np.unique(
            parsed.features[distinct_rows], return_inverse=True
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[
            doc_indices[distinct_rows]
        ]
        yield pa.record_batch(
            {
                "feature": features,
                "toxic": np.bincount(inverse[is_toxic], minlength=len(features)),
                "uses": np.bincount(inverse),
            }
        )


def _build_bags(
    cues: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert each document to a training bag: its label and its (sentence, cue) pairs."""
    for batch in rebatch_by_bytes(batches):
        parsed = _Sentences(batch["text"])
        sentence_ids, cue_indices = parsed.with_cues(cues)
        doc_offsets = np.searchsorted(sentence_ids, parsed.offsets).astype(np.int32)
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "toxic": batch["toxic"],
                "sentences": pa.ListArray.from_arrays(doc_offsets, sentence_ids),
                "cues": pa.ListArray.from_arrays(doc_offsets, cues[cue_indices]),
            }
        )


def _fit(bags: pa.Table, model: ToxicityModel, config: TrainingConfig) -> ToxicityModel:
    """Maximize the likelihood of the document labels with AdaGrad, keeping weights non-negative."""
    labels = bags["toxic"].to_numpy()
    cue_lists = bags["cues"].combine_chunks()
    cue_indices = find_sorted(model.cues, cue_lists.flatten().to_numpy())
    sentence_keys = bags["sentences"].combine_chunks().flatten().to_numpy()
    sentence_keys = (
        offsets_to_parent_indices(cue_lists.offsets.to_numpy()) << 32 | sentence_keys
    )[cue_indices >= 0]
    unique_keys, sentence_ids = np.unique(sentence_keys, return_inverse=True)
    cue_indices = cue_indices[cue_indices >= 0]
    doc_indices = unique_keys >> 32

    parameters = np.append(model.weights, model.leak)
    weights = parameters[:-1]
    squared_grad_sum = np.ones(len(parameters))
    for _ in range(config.steps):
        hazards = _logit_to_hazard(
            _BIAS + np.bincount(sentence_ids, weights[cue_indices])
        )
        leak_hazard = _logit_to_hazard(parameters[-1])
        doc_scores = _hazard_to_probability(
            leak_hazard + np.bincount(doc_indices, hazards, len(labels))
        )
        hazard_grad = 1 - labels / doc_scores
        logit_grad = hazard_grad[doc_indices] * _hazard_to_probability(hazards)
        weight_grad = (
            np.bincount(cue_indices, logit_grad[sentence_ids], len(weights))
            + config.l2 * weights
        )
        weight_grad[(weights == 0) & (weight_grad > 0)] = 0
        gradient = np.append(
            weight_grad, hazard_grad.sum() * _hazard_to_probability(leak_hazard)
        )
        squared_grad_sum += gradient**2
        parameters -= config.learning_rate * gradient / np.sqrt(squared_grad_sum)
        np.maximum(weights, 0, out=weights)
    return ToxicityModel(model.cues, weights, float(parameters[-1]))
