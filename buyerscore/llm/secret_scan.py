"""Detects credentials using regex patterns and formats inferred from their matches.

Pattern matches in a corpus are labelled as credentials, and long words and numbers are labelled as
ordinary strings. One automaton is inferred per label. The automata use character classes, so no
credential leaves the executors or is stored in the model. Every long token is then scored by its
likelihood under the credential formats relative to ordinary text and noise. This detects, for
example, an upper-case token with no preceding keyword.
"""

from __future__ import annotations

import heapq
import math
import re
import string
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from buyerscore.distributed.scratch import materialize
from buyerscore.llm.automata import Automaton
from buyerscore.llm.documents import select_id_and_text
from buyerscore.llm.texts import rebatch_by_bytes

# Base patterns by kind: (regex, capture group of the value, minimum value length).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
INFERRED = "inferred"

_ORDINARY = "ordinary"
_CANDIDATE_PATTERN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
_LETTER_AND_DIGIT_PATTERN = re.compile(r"(?=.*[A-Za-z]).*[0-9]")
_MAX_EXAMPLE_LENGTH = 128

# Character classes that form the automata's alphabet.
_CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
    *"+/_.=-",
)
_CHAR_TO_CLASS = bytes.maketrans(
    "".join(_CHAR_CLASSES).encode(),
    bytes(i for i, chars in enumerate(_CHAR_CLASSES) for _ in chars),
)

_EXAMPLES_SCHEMA = pa.schema(
    {"label": pa.string(), "draw": pa.int64(), "shape": pa.binary()}
)
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_FINDINGS_SCHEMA = pa.schema({"doc_id": pa.int64(), "spans": pa.list_(_SPAN_TYPE)})


class _Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    value: str


@dataclass(frozen=True)
class CredentialFormats:
    """An automaton for each kind of credential that had examples, and one for ordinary strings."""

    kinds: Mapping[str, Automaton]
    ordinary: Automaton

    def score(self, value: str) -> float:
        """Return the best format's likelihood, normalized to [0, 1] against ordinary text and noise."""
        if not self.kinds:
            return 0.0
        shape = _encode_shape(value)
        credential_ll = max(
            automaton.log_likelihood(shape) for automaton in self.kinds.values()
        )
        noise_ll = -(len(shape) + 1) * math.log(len(_CHAR_CLASSES) + 1)
        log_likelihoods = [credential_ll, self.ordinary.log_likelihood(shape), noise_ll]
        likelihoods = [math.exp(ll - max(log_likelihoods)) for ll in log_likelihoods]
        return likelihoods[0] / sum(likelihoods)


def infer_formats(
    docs: DataFrame, max_examples: int = 2000, alpha: float = 0.01
) -> CredentialFormats:
    """Infer the formats of the credentials that the base patterns find in ``docs``.

    Each automaton is fitted on at most ``max_examples`` distinct values of up to 128 characters,
    sampled by hash from the whole corpus. ``alpha`` is the significance level of the merge test.
    """
    examples_df = materialize(
        select_id_and_text(docs)
        .mapInArrow(
            partial(_sample_examples, max_examples), from_arrow_schema(_EXAMPLES_SCHEMA)
        )
        .distinct()
    )

    def collect_shapes(label: str) -> list[bytes]:
        sample_df = (
            examples_df.where(F.col("label") == label)
            .orderBy("draw")
            .limit(max_examples)
        )
        return [bytes(row.shape) for row in sample_df.collect()]

    infer = partial(Automaton.infer, alphabet_size=len(_CHAR_CLASSES), alpha=alpha)
    automata = {
        kind: infer(shapes) for kind in PATTERNS if (shapes := collect_shapes(kind))
    }
    return CredentialFormats(automata, infer(collect_shapes(_ORDINARY)))


def scan_secrets(
    docs: DataFrame, formats: CredentialFormats, min_score: float = 0.99
) -> DataFrame:
    """Return each document's secret ``spans``: ``kind``, ``start``, ``end`` and format ``score``.

    All base pattern matches are reported, leftmost and non-overlapping within a kind. Any other
    token of 16 or more characters with letters and digits is reported as ``inferred`` if it scores
    at least ``min_score``. Offsets are in code points. Spans are ordered by start and then kind.

    Returns one row per input row with its ``doc_id``, even if the id is null or duplicated. A null
    or empty text has no spans, and other columns are ignored.
    """

    def find_spans(text: str) -> list[tuple]:
        scored = [
            (candidate, formats.score(candidate.value))
            for candidate in _find_candidates(text)
        ]
        return [
            (candidate.kind, candidate.start, candidate.end, score)
            for candidate, score in scored
            if candidate.kind in PATTERNS
            or (candidate.kind == INFERRED and score >= min_score)
        ]

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            spans = [find_spans(text) for text in batch["text"].to_pylist()]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "spans": spans}, _FINDINGS_SCHEMA
            )

    return select_id_and_text(docs).mapInArrow(
        scan_partition, from_arrow_schema(_FINDINGS_SCHEMA)
    )


def _encode_shape(value: str) -> bytes:
    return value.encode().translate(_CHAR_TO_CLASS)


def _find_candidates(text: str) -> list[_Candidate]:
    """Return the base pattern matches and the long tokens that do not overlap them."""
    candidates = [
        _Candidate(kind, *match.span(), match[group])
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    matched_mask = bytearray(len(text))
    for _, start, end, _ in candidates:
        matched_mask[start:end] = b"\1" * (end - start)
    for match in _CANDIDATE_PATTERN.finditer(text):
        if matched_mask.find(1, *match.span()) < 0:
            kind = INFERRED if _LETTER_AND_DIGIT_PATTERN.match(match[0]) else _ORDINARY
            candidates.append(_Candidate(kind, *match.span(), match[0]))
    return sorted(candidates, key=lambda candidate: candidate.start)


def _sample_examples(
    limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield, per label, the shapes of the ``limit`` values with the smallest hashes in a partition."""
    samples: dict[str, set[tuple[int, bytes]]] = {
        label: set() for label in (*PATTERNS, _ORDINARY)
    }
    for batch in rebatch_by_bytes(batches, 4 << 20):
        for text in batch["text"].to_pylist():
            for label, _, _, value in _find_candidates(text):
                if label in samples and len(value) <= _MAX_EXAMPLE_LENGTH:
                    samples[label].add(
                        (xxh3_64_intdigest(value) >> 1, _encode_shape(value))
                    )
        samples = {
            label: set(heapq.nsmallest(limit, examples))
            for label, examples in samples.items()
        }
    rows = [
        {"label": label, "draw": value_hash, "shape": shape}
        for label, examples in samples.items()
        for value_hash, shape in examples
    ]
    yield pa.RecordBatch.from_pylist(rows, _EXAMPLES_SCHEMA)
