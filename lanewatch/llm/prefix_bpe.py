"""Byte-level BPE by dynamic programming over prefixes.

For each prefix of a piece the last token of its encoding is unique, and the
encoding of the prefix before that token is the rest. One table of last tokens
therefore holds the encodings of all prefixes: bytes can be appended without
starting again, and an edit only disturbs the entries after it.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces, and bytes of pieces, that one task remembers.
_REMEMBERED = 300_000
_LONG_PIECE = 64
_HEAD = 8


class PrefixEncoder:
    """Encoder for byte-level merge ranks, where a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self.fits: dict[tuple[int | None, int], bool] = {}
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.heads: dict[bytes, list[int]] = {}

    @classmethod
    def from_file(cls, path: str) -> PrefixEncoder:
        """Read a rank file: a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())})

    def merge(self, piece: bytes, down_to: int = 1) -> list[bytes]:
        """Merge the lowest-ranked pair again and again, until ``down_to`` parts are left."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > down_to:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], len(self.ranks)), i) for i in range(len(parts) - 1))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; null for a single byte or a token that no merge reaches."""
        if token not in self.halves:
            parts = self.merge(self.tokens[token], 2)
            self.halves[token] = tuple(self.ranks[p] for p in parts) if len(parts) == 2 else None
        return self.halves[token]

    def _follows(self, before: int | None, token: int) -> bool:
        """Whether ``token`` can stand after ``before`` in an encoding.

        It cannot if, while both were being built, their touching parts would have
        merged first. The merges are undone from the latest one back.
        """
        if len(self.fits) > 8 * _REMEMBERED:
            self.fits.clear()
        left, right, limit = before, token, len(self.ranks)
        fits = len(self.tokens[token]) == 1 or self._halves(token) is not None
        while fits and left is not None:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right])
            if joined is not None and joined < limit:
                fits = False
                break
            on_left, on_right = self._halves(left), self._halves(right)
            if on_left and (left > right or not on_right):
                limit, left = left, on_left[1]
            elif on_right:
                limit, right = right + 1, on_right[0]
            else:
                break
        self.fits[before, token] = fits
        return fits

    def last_tokens(self, piece: bytes, table: list[int] | None = None) -> list[int]:
        """The last token of the encoding of each non-empty prefix.

        ``table`` may hold the entries of a prefix that is already known; only the
        rest is worked out. After an edit at byte ``i``, pass the first ``i`` entries.
        """
        table = list(table or [])
        token_of, fits, follows = self.ranks.get, self.fits.get, self._follows
        for end in range(len(table) + 1, len(piece) + 1):
            for start in range(max(0, end - self.longest), end):
                token = token_of(piece[start:end])
                if token is None:
                    continue
                before = table[start - 1] if start else None
                known = fits((before, token))
                if follows(before, token) if known is None else known:
                    table.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks a single byte")
        return table

    def read(self, table: list[int], end: int | None = None) -> list[int]:
        """The encoding of the prefix of ``end`` bytes (default: all) from its table."""
        at, out = len(table) if end is None else end, []
        while at:
            out.append(table[at - 1])
            at -= len(self.tokens[out[-1]])
        return out[::-1]

    def encode_piece(self, piece: bytes) -> list[int]:
        token = self.ranks.get(piece)
        if token is not None:
            return [token]
        # Words often begin alike: continue from the table of the first bytes.
        head = piece[:_HEAD]
        table = self.heads.get(head)
        if table is None:
            if len(self.heads) > _REMEMBERED:
                self.heads.clear()
            table = self.heads[head] = self.last_tokens(head)
        return self.read(self.last_tokens(piece, table))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class TextEncoder:
    """Encodes whole texts piece by piece, remembering frequent pieces."""

    def __init__(self, encoder: PrefixEncoder, split: str = SPLIT) -> None:
        self.encoder, self.pieces, self.known = encoder, regex.compile(split).findall, {}

    def _encode(self, piece: str) -> tuple[int, ...]:
        ids = self.known.get(piece)
        if ids is None:
            ids = tuple(self.encoder.encode_piece(piece.encode("utf-8", "replace")))
            if len(piece) <= _LONG_PIECE:
                if len(self.known) > _REMEMBERED:
                    self.known.clear()
                self.known[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self._encode, self.pieces(text))))


# The encoder of this process, kept between tasks for what it remembers.
_READY: dict[int, TextEncoder] = {}


def _encoder_for(ranks) -> TextEncoder:
    key = id(ranks)
    if key not in _READY:
        _READY.clear()
        _READY[key] = TextEncoder(PrefixEncoder(ranks))
    return _READY[key]


def encode_texts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", keep_ids: bool = True) -> DataFrame:
    """Encode each whole text, and decode its ids again.

    ``vocabulary`` is the path of a rank file on the driver, which sends the ranks
    to the tasks. Returns one row per input row: the
    id column, ids (unless ``keep_ids`` is false), n_tokens, ids_sha256 (of the ids
    as little-endian 32-bit integers) and decoded_sha256 (of the bytes that the ids
    decode to). A null text counts as empty and has no ids. Other columns are ignored.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(PrefixEncoder.from_file(os.fspath(vocabulary)).ranks)

    def encode(batches):
        encoder = _encoder_for(ranks.value)
        for batch in batches:
            out = []
            for text in batch.column(1).to_pylist():
                ids = encoder.encode(text)
                out.append((np.array(ids, dtype="<u4"), hashlib.sha256(encoder.encoder.decode(ids)).hexdigest()))
            columns = {
                "id": batch.column(0), "n_tokens": pa.array([len(i) for i, _ in out], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(i.tobytes()).hexdigest() for i, _ in out], pa.string()),
                "decoded_sha256": pa.array([d for _, d in out], pa.string()),
            }
            if keep_ids:
                columns["ids"] = pa.array([i.astype(np.int32) for i, _ in out], pa.list_(pa.int32()))
            yield pa.record_batch(columns)

    schema = "id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce("text", F.lit("")))
    return texts.mapInArrow(encode, schema).withColumnRenamed("id", id_column)
