"""Test secret scanning with base patterns and inferred formats. All credentials are synthetic."""

from __future__ import annotations

import math
import random
import string

import pytest

from buyerscore.llm.automata import Automaton
from buyerscore.llm.secret_scan import infer_formats, scan_secrets
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns


def generate_random_string(alphabet, length, seed):
    return "".join(random.Random(seed).choices(alphabet, k=length))


HEX = "0123456789abcdef"
UPPER = string.ascii_uppercase + string.digits
ALPHANUMERIC = string.ascii_letters + string.digits


@pytest.fixture(scope="module")
def formats(spark):
    texts = [
        f"api_key = zz_{generate_random_string(ALPHANUMERIC, 24, n)} and AKIA{generate_random_string(UPPER, 16, n)} in "
        f"{generate_random_string(HEX, 40, n)} {generate_random_string(string.ascii_lowercase, 18, n)} {generate_random_string(HEX[:10], 16, n)}"
        for n in range(400)
    ]
    return infer_formats(documents(spark, list(enumerate(texts))), max_examples=300)


def collect_secret_spans(spark, formats, texts):
    rows = scan_secrets(documents(spark, list(enumerate(texts))), formats).collect()
    return [[tuple(span)[:3] for span in row.spans] for row in sorted(rows)]


def test_state_merging_recovers_a_small_grammar():
    rng = random.Random(0)
    examples = [b"\0" + b"\1\2" * int(rng.expovariate(0.4)) for _ in range(2000)]
    automaton = Automaton.infer(examples, alphabet_size=3, alpha=0.01)
    assert len(automaton.moves) == 3
    unseen_log_likelihood = automaton.log_likelihood(b"\0" + b"\1\2" * 50)
    assert unseen_log_likelihood == pytest.approx(
        -0.4 * 50 + math.log(1 - math.exp(-0.4)), rel=0.1
    )
    assert (
        automaton.log_likelihood(b"\0\1\1") < -10 < automaton.log_likelihood(b"\0\1\2")
    )


def test_base_patterns(spark, formats):
    cases = {
        '😀 PassWord" : "abcdefgh"': [("assign", 2, 23)],
        "token=abcdefg apikey:\nabcdefgh ſecret=abcdefgh": [],
        "token:secret: abcdefgh": [],
        f"AKIA{'A' * 11} xAKIA{'B' * 12}": [("access", 17, 33)],
        f"{'a' * 31} g{'a' * 32}g": [("hex", 33, 65)],
        f"secret={'0' * 32}": [("assign", 0, 39), ("hex", 7, 39)],
    }
    assert collect_secret_spans(spark, formats, cases) == list(cases.values())


def test_inferred_formats_detect_secrets_missed_by_base_patterns(spark, formats):
    secrets = [
        f"zz_{generate_random_string(ALPHANUMERIC, 24, 'new')}",
        f"ASIA{generate_random_string(UPPER, 16, 'new')}",
    ]
    secrets.append(generate_random_string(HEX, 24, "new"))
    non_secrets = [
        "internationalisation",
        "4000123412341234",
        "docs/reports/summary-2024/index",
    ]
    actual = collect_secret_spans(
        spark, formats, [f"see {token}." for token in secrets + non_secrets]
    )
    assert actual == [[("inferred", 4, 4 + len(token))] for token in secrets] + [[]] * 3


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    rows = make_edge_case_rows() * 2 + [(None, "f" * 32)]
    docs = with_conflicting_columns(documents(spark, rows))
    output_rows = scan_secrets(docs, infer_formats(docs)).collect()
    spans = [
        (row.doc_id, span.kind, span.end) for row in output_rows for span in row.spans
    ]
    assert len(output_rows) == len(rows)
    assert sorted(spans, key=repr) == [(6, "hex", 30_000)] * 2 + [(None, "hex", 32)]


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert scan_secrets(docs, infer_formats(docs)).collect() == []
