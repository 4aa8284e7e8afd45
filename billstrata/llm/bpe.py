"""Byte-level BPE tokenization from a rank file, backed by sentencepiece.

sentencepiece merges characters rather than bytes, so each byte is mapped to a unique character. It merges the pair
with the highest-scoring piece first, so each token's score is its negated rank. With all normalization disabled, the
model then merges a pre-token exactly as tiktoken does. No training is involved.
"""

import base64
import codecs
import os
import struct
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from billstrata.llm.batches import map_chunks
from billstrata.llm.columns import expand_struct

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Visible ASCII maps to itself; every other byte is offset by 0x100 into the Latin Extended range.
_BYTE_CHARACTERS = "".join(
    chr(byte if 0x21 <= byte <= 0x7E else 0x100 + byte) for byte in range(256)
)
# sentencepiece requires an unknown piece. No byte maps to this character, so it is never emitted.
_UNKNOWN_PIECE = "\N{REPLACEMENT CHARACTER}"
# A task clears its pre-token cache once the estimated size exceeds _CACHE_BYTES.
_CACHE_BYTES = 48 * 1024 * 1024
_CACHE_ENTRY_BYTES = 150


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes ordered by rank, which is also the token id, and the pre-tokenization pattern."""

    tokens: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        distinct = set(self.tokens) - {b""}
        if len(distinct) != len(self.tokens) or not distinct.issuperset(
            bytes([byte]) for byte in range(256)
        ):
            raise ValueError(
                "tokens must be distinct and non-empty, and include every single byte"
            )

    @classmethod
    def read(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a local file with one base64 token and its rank per line. The default file is in `$TOKENIZER_DIR`."""
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        entries = map(bytes.split, filter(None, rank_file.read_bytes().splitlines()))
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
        if sorted(tokens_by_rank) != list(range(len(tokens_by_rank))):
            raise ValueError(f"the ranks in {rank_file} do not run from 0 without gaps")
        return cls(
            tuple(tokens_by_rank[rank] for rank in range(len(tokens_by_rank))), pattern
        )

    def sentencepiece_model(self) -> bytes:
        """Build a serialized sentencepiece `ModelProto` whose piece ids equal the token ranks."""
        # Field numbers and enum values come from sentencepiece_model.proto.
        pieces = [
            _encode_protobuf_message({1: _token_to_piece(token), 2: -float(rank)})
            for rank, token in enumerate(self.tokens)
        ]
        unknown_piece = _encode_protobuf_message({1: _UNKNOWN_PIECE, 2: 0.0, 3: 2})
        trainer_spec = _encode_protobuf_message({3: 2})
        # Disable the character map, the dummy prefix, and whitespace collapsing and escaping.
        normalizer_spec = _encode_protobuf_message({1: "identity", 3: 0, 4: 0, 5: 0})
        serialized_pieces = b"".join(
            _encode_protobuf_message({1: piece}) for piece in (*pieces, unknown_piece)
        )
        return serialized_pieces + _encode_protobuf_message(
            {2: trainer_spec, 3: normalizer_spec}
        )


def encode_documents(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize `text` into a `token_ids` column, without truncation or special tokens.

    Null or empty text yields an empty array. Rows are encoded independently, regardless of `doc_id` or duplicates.
    """
    broadcast = docs_df.sparkSession.sparkContext.broadcast(
        (vocabulary.sentencepiece_model(), vocabulary.pattern)
    )
    return docs_df.withColumn(
        "token_ids",
        map_chunks(col("text"), lambda: BpeEncoder(*broadcast.value), "array<int>"),
    )


def decode_documents(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, null if the array is null or has a null or unknown id."""
    broadcast = docs_df.sparkSession.sparkContext.broadcast(vocabulary.tokens)
    return docs_df.withColumn(
        "decoded",
        map_chunks(col("token_ids"), lambda: BpeDecoder(broadcast.value), "binary"),
    )


def encode_and_decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Equivalent to `encode_documents` followed by `decode_documents`, with one Python worker per task, not two."""
    model = vocabulary.sentencepiece_model()
    broadcast = docs_df.sparkSession.sparkContext.broadcast(
        ((model, vocabulary.pattern), vocabulary.tokens)
    )

    def make_mapper():
        encode = BpeEncoder(*broadcast.value[0])
        decode = BpeDecoder(broadcast.value[1])

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return pa.StructArray.from_arrays(
                [ids, decode(ids)], ["token_ids", "decoded"]
            )

        return round_trip

    return expand_struct(
        docs_df,
        map_chunks(col("text"), make_mapper, "token_ids array<int>, decoded binary"),
    )


class BpeEncoder:
    """Encodes an array of strings into token id lists. Pre-tokens are cached because most of them recur often."""

    def __init__(self, model: bytes, pattern: str) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._ranks = {
            piece: rank
            for rank, piece in enumerate(
                self._model.id_to_piece(list(range(len(self._model))))
            )
        }
        self._split = regex.compile(pattern).findall
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        pre_tokenized = [
            self._split(text or "", concurrent=False) for text in texts.to_pylist()
        ]
        self._learn(
            list(set(chain.from_iterable(pre_tokenized)).difference(self._known))
        )
        packed_ids = [
            b"".join(map(self._known.__getitem__, pre_tokens))
            for pre_tokens in pre_tokenized
        ]
        offsets = pa.array(
            accumulate((len(ids) // 4 for ids in packed_ids), initial=0), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), np.int32)
        )

    def _learn(self, pre_tokens: list[str]) -> None:
        pieces = [_token_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        for pre_token, piece, ids in zip(
            pre_tokens, pieces, self._model.encode(pieces, num_threads=1)
        ):
            # A pre-token found in the vocabulary maps directly to its id, even if no merge sequence produces it.
            if piece in self._ranks:
                ids = [self._ranks[piece]]
            self._known[pre_token] = struct.pack(f"{len(ids)}i", *ids)
        self._known_bytes += _CACHE_ENTRY_BYTES * len(pieces) + 4 * sum(
            map(len, pieces)
        )


class BpeDecoder:
    """Decodes an array of token id lists into bytes by looking up each id in the vocabulary."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        self._tokens = pa.array(tokens, pa.binary())

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        id_lists = pa.concat_arrays([id_lists])
        ids = id_lists.values
        in_vocabulary = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_vocabulary, ids, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, tokens, mask=id_lists.is_null()),
            b"",
        )


def _token_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_CHARACTERS)[0]


def _encode_protobuf_message(fields: dict[int, int | float | str | bytes]) -> bytes:
    """Serialize a mapping of field numbers to values as a protobuf message."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, int):
            parts += _encode_varint(field_number << 3), _encode_varint(value)
        elif isinstance(value, float):
            parts += _encode_varint(field_number << 3 | 5), struct.pack("<f", value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            parts += (
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            )
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
