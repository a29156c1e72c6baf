"""Byte-level BPE using a SentencePiece model built directly from a rank table.

SentencePiece operates on characters and always merges the adjacent pair that forms the highest
scoring piece. Mapping each byte to one character and scoring each piece by its negative rank
reproduces the merge rule of a byte-level rank table exactly. No training is needed.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, pre_tokenizers

from buyerscore.llm.documents import select_id_and_text
from buyerscore.llm.texts import rebatch_by_bytes

# Pre-tokenization pattern, as published with the 50k rank tables.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b maps to the character U+0100 + b, which has no special meaning in SentencePiece.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}

_PRE_TOKEN_CACHE_SIZE = 1 << 18
_MAX_CACHED_LENGTH = 64
_DECODE_BATCH_SIZE = 256


@dataclass(frozen=True)
class BytePairModel:
    """A serialised SentencePiece model and its pre-tokenization pattern. Piece 0 is ``<unk>``."""

    serialised: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairModel:
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return cls.from_ranks(ranks, pattern)

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> BytePairModel:
        """Build a model from a vocabulary whose ranks are both merge order and token ids."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("the vocabulary must have all 256 single bytes")
        if max(ranks.values()) >= 1 << 24:
            raise ValueError("ranks from 2 ** 24 on do not fit a piece's score")
        # Field numbers and enum values come from sentencepiece_model.proto.
        unk_piece = _encode_protobuf_message({1: "<unk>", 3: 2})
        pieces = [
            _encode_protobuf_message({1: _bytes_to_chars(token), 2: -float(rank)})
            for token, rank in ranks.items()
        ]
        trainer_spec = _encode_protobuf_message({3: 2})
        normalizer_spec = _encode_protobuf_message(
            {1: "identity", 3: False, 4: False, 5: False}
        )
        encoded_pieces = b"".join(
            _encode_protobuf_message({1: piece}) for piece in [unk_piece, *pieces]
        )
        return cls(
            encoded_pieces
            + _encode_protobuf_message({2: trainer_spec, 3: normalizer_spec}),
            pattern,
        )

    def load(self) -> tuple[SentencePieceProcessor, list[int]]:
        """Return the SentencePiece processor and the rank of each of its pieces."""
        processor = SentencePieceProcessor(model_proto=self.serialised)
        return processor, [
            int(-processor.get_score(piece)) for piece in range(len(processor))
        ]


def encode(docs: DataFrame, model: BytePairModel) -> DataFrame:
    """Tokenize each text into ``ids``, encoding pre-tokens independently with no special tokens.

    Returns one row per input row with its ``doc_id``, even if that is null or duplicated. Null or
    empty text produces no tokens, and other columns are ignored.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokenize = _build_pre_tokenizer(model.pattern)
        encoder = _Encoder(model)
        for batch in rebatch_by_bytes(batches):
            texts = batch["text"].to_pylist()
            packed = [
                b"".join(map(encoder.__getitem__, pre_tokenize(text))) for text in texts
            ]
            ids = pa.array(
                [np.frombuffer(ids, np.int32) for ids in packed], pa.list_(pa.int32())
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return select_id_and_text(docs).mapInArrow(
        encode_batches, "doc_id long, ids array<int>"
    )


def decode(encoded_df: DataFrame, model: BytePairModel) -> DataFrame:
    """Decode token ids to bytes, returning ``doc_id``, ``ids`` and ``decoded``.

    ``decoded`` is null if ``ids`` is null or contains a null or out-of-vocabulary id.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = _tokens_by_rank(model)
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                chunk = batch.slice(start, _DECODE_BATCH_SIZE)
                yield chunk.append_column("decoded", _join_tokens(chunk["ids"], vocab))

    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "CAST(ids AS array<int>) AS ids"
    )
    return ids_df.mapInArrow(
        decode_batches, "doc_id long, ids array<int>, decoded binary"
    )


def _build_pre_tokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Return a function that splits a text into pre-tokens.

    ``regex`` is faster, but classifies as letters some recent Unicode characters that tiktoken does
    not. Texts that may contain them fall back to ``tokenizers``, which shares tiktoken's tables.
    """
    fast_regex = regex.compile(pattern)
    fallback = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)

    def pre_tokenize(text: str) -> list[str]:
        if text.replace("\n", " ").replace("\r", " ").replace("\t", " ").isprintable():
            return fast_regex.findall(text)
        return [pre_token for pre_token, _ in fallback.pre_tokenize_str(text)]

    return pre_tokenize


class _Encoder(dict):
    """Maps pre-tokens to packed token ids, with a bounded cache for short pre-tokens."""

    def __init__(self, model: BytePairModel) -> None:
        super().__init__()
        self._processor, self._ranks = model.load()

    def __missing__(self, pre_token: str) -> bytes:
        pieces = self._processor.encode(_bytes_to_chars(pre_token.encode()))
        packed = struct.pack(f"{len(pieces)}i", *map(self._ranks.__getitem__, pieces))
        if len(self) >= _PRE_TOKEN_CACHE_SIZE:
            self.clear()
        if len(pre_token) <= _MAX_CACHED_LENGTH:
            self[pre_token] = packed
        return packed


def _bytes_to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _tokens_by_rank(model: BytePairModel) -> pa.Array:
    """Return the bytes of each token, indexed by rank, with null for unused ranks."""
    processor, ranks = model.load()
    tokens: list[bytes | None] = [None] * (max(ranks) + 1)
    for piece in range(1, len(ranks)):
        tokens[ranks[piece]] = (
            processor.id_to_piece(piece).translate(_CHAR_TO_BYTE).encode("latin-1")
        )
    return pa.array(tokens, pa.binary())


def _join_tokens(id_lists: pa.ListArray, vocab: pa.Array) -> pa.Array:
    offsets = id_lists.offsets.to_numpy()
    ids = id_lists.values[offsets[0] : offsets[-1]]
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(vocab)))
    tokens = vocab.take(pc.if_else(in_range, ids, None))
    tokens_by_row = pa.ListArray.from_arrays(
        offsets - offsets[0], tokens, mask=id_lists.is_null()
    )
    return pc.binary_join(tokens_by_row, b"")


def _encode_protobuf_message(fields: Mapping[int, int | float | str | bytes]) -> bytes:
    """Encode a mapping of field numbers to values in the protobuf wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            data = value.encode() if isinstance(value, str) else value
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(data)),
                data,
            ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
