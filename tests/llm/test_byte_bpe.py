"""Test the SentencePiece model built from a rank table for tiktoken parity and round-tripping."""

from __future__ import annotations

import base64
import os
import random
import sys
from functools import cache
from pathlib import Path

import pytest
import tiktoken

from buyerscore.llm.byte_bpe import SPLIT_PATTERN, BytePairModel, decode, encode
from buyerscore.llm.inputs import RANK_FILE, read_tokenizer
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@cache
def tiktoken_encoding():
    lines = map(
        bytes.split,
        Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def model():
    return read_tokenizer()


def assert_round_trip(docs, rows, model):
    texts = [(doc_id, text or "") for doc_id, text, *_ in rows]
    expected = [
        (doc_id, tiktoken_encoding().encode_ordinary(text), text.encode())
        for doc_id, text in texts
    ]
    assert_same_rows(decode(encode(docs, model), model), expected)


def test_round_trips_random_edge_case_text(spark, model):
    fragments = [
        *"aaeht \n\t\r\x00\x1c\x85\xa0 ▁ĀſéЖ漢😀½٣7.!",
        "'s",
        "'LL",
        "  ",
        "<unk>",
    ]
    rng, fragments = random.Random(3), [*fragments, "<|endoftext|>", "é", "﻿", "�"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(60)))) for n in range(1500)
    ]
    assert_round_trip(documents(spark, rows), rows, model)


def test_matches_tiktoken_for_all_code_points(spark, model):
    chars = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    rows = [
        (n, "'s".join(chars[n : n + 256]) + "'s") for n in range(0, len(chars), 256)
    ]
    assert_round_trip(documents(spark, rows), rows, model)


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark, model):
    rows = make_edge_case_rows() * 2 + [(None, "no id")]
    assert_round_trip(with_conflicting_columns(documents(spark, rows)), rows, model)


def test_merges_lowest_rank_first_and_breaks_ties_left_to_right(spark):
    model = BytePairModel.from_ranks(
        SINGLE_BYTE_VOCAB | {b"ab": 900, b"bc": 300, b"aa": 400}
    )
    encoded = encode(documents(spark, [(1, "abc"), (2, "aaa")]), model)
    assert_same_rows(
        decode(encoded, model), [(1, [97, 300], b"abc"), (2, [400, 97], b"aaa")]
    )


def test_unknown_ids_decode_to_null(spark, model):
    id_lists = [None, [1, None], [-1], [10**6], []]
    encoded = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<int>"
    )
    decoded = decode(encoded.coalesce(1), model).collect()
    assert [row.decoded for row in decoded] == [None] * 4 + [b""]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256"):
        BytePairModel.from_ranks({b"a": 0})


def test_empty_table(spark, model):
    assert_round_trip(documents(spark, []), [], model)
