"""Compare how two tokenizers cut the same texts.

Each distinct text is tokenised and aligned once, however often it occurs; how
often two tokens end at the same place is counted with the text's number of
copies. The measures then return to every document that has the text.

Two tokens can only end at the same place when the bytes of one end with the
bytes of the other, so the vocabularies alone bound the number of token pairs.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lanewatch.llm.folding import SLICES, folded
from lanewatch.llm.hot_keys import attach
from lanewatch.llm.kept import kept
from lanewatch.llm.storage import stored
from lanewatch.llm.words import grouped

# Neither tokenizer joins a space to what lies before it, so a text can be cut there. The exception
# is a longer run of white space: it is cut only where a single space and a word follow.
_PARTS = re.compile(r" +[^ ]+(?:(?<=\s)(?! \S) +[^ ]+)*(?: +\Z)?| +\Z")
# Different parts that a task remembers before it starts afresh.
_REMEMBERED = 300_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones for themselves, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabularies:
    """A byte-level BPE vocabulary (A) and a sentencepiece model (B), with the bytes of their tokens."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        self.a, self.b = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True  # their names in a text are ordinary text
        letters = _byte_letters()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(map(letters.__getitem__, token))
        piece = self.b.id_to_piece
        self.b_bytes = [bytes([int(piece(i)[3:5], 16)]) if self.b.is_byte(i) else piece(i).replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size())]

    def possible_pairs(self) -> np.ndarray:
        """All pairs whose tokens can end at the same place, as A's id times B's size plus B's id, ascending."""
        a_ids, b_ids = defaultdict(list), defaultdict(list)
        for ids, tokens in ((a_ids, self.a_bytes), (b_ids, self.b_bytes)):
            for i, token in enumerate(tokens):
                ids[token].append(i)
        found = [a * len(self.b_bytes) + b for a, token in enumerate(self.a_bytes)
                 for k in range(len(token)) for b in b_ids.get(token[k:], ())]
        found += [a * len(self.b_bytes) + b for b, token in enumerate(self.b_bytes)
                  for k in range(1, len(token)) for a in a_ids.get(token[k:], ())]
        return np.unique(np.array(found, dtype=np.int64))


class Aligner:
    """Aligns texts part by part, and remembers parts seen before."""

    def __init__(self, vocabularies: Vocabularies, pairs: np.ndarray) -> None:
        self.words, self.pairs = vocabularies, pairs
        self.a_sizes = [len(t) for t in vocabularies.a_bytes]
        self.b_sizes = [len(t) for t in vocabularies.b_bytes]
        self.names = [str(i) for i in range(max(len(self.a_sizes), len(self.b_sizes)))]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        # Per part: tokens of A and B, and groups; where its links begin, and whether the tokens spell it.
        self.counts = np.zeros((0, 3), dtype=np.int64)
        self.first = np.zeros(1, dtype=np.int64)
        self.links = np.zeros(0, dtype=np.int32)
        self.spelt = np.zeros(0, dtype=bool)

    def _align(self, part: str, a: list[int], b: list[int]) -> tuple[str, list[int], bool]:
        """The groups as text, the pairs that end together, and whether both tokenizers spell the part (A always does)."""
        if b"".join(map(self.words.b_bytes.__getitem__, b)) != part.encode():
            return "", [], False
        size, names, sizes = len(self.b_sizes), self.names, self.b_sizes
        ends = dict(zip(accumulate(map(self.a_sizes.__getitem__, a)), range(1, len(a) + 1), strict=True))
        groups, links, i, j, end = [], [], 0, 0, 0
        for k, token in enumerate(b, 1):
            end += sizes[token]
            n = ends.get(end)
            if n:
                if n == i + 1 and k == j + 1:
                    groups.append(names[a[i]] + "|" + names[token])
                else:
                    groups.append(",".join([names[x] for x in a[i:n]]) + "|" + ",".join([names[x] for x in b[j:k]]))
                links.append(a[n - 1] * size + token)
                i, j = n, k
        return ";".join(groups), links, True

    def _learn(self, parts: list[str]) -> None:
        a = [e.ids for e in self.words.a.encode_batch(parts, add_special_tokens=False)]
        b = self.words.b.encode([p[1:] for p in parts], num_threads=1)  # this model puts the first space itself
        found = [self._align(*x) for x in zip(parts, a, b, strict=True)]
        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts)), strict=True))
        self.groups += [f[0] for f in found]
        sizes = [len(f[1]) for f in found]
        self.counts = np.concatenate([self.counts, np.array([list(map(len, a)), list(map(len, b)), sizes]).T])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])
        keys = np.array([key for f in found for key in f[1]], dtype=np.int64)
        self.links = np.concatenate([self.links, np.searchsorted(self.pairs, keys).astype(np.int32)])
        self.spelt = np.concatenate([self.spelt, np.array([f[2] for f in found], dtype=bool)])

    def align(self, texts: list[str]) -> list[tuple[int, int, int, str, np.ndarray]]:
        """Per text: tokens of A and of B, groups, the groups' SHA-256, and the places of its links in ``pairs``."""
        if len(self.known) > _REMEMBERED:
            self._forget()
        cut = [_PARTS.findall(" " + t) if t else [] for t in texts]
        new = list(dict.fromkeys(p for parts in cut for p in parts if p not in self.known))
        if new:
            self._learn(new)
        out = []
        for parts in cut:
            at = np.fromiter(map(self.known.__getitem__, parts), dtype=np.int64, count=len(parts))
            if not parts or not self.spelt[at].all():
                out.append((0, 0, 0, "", self.links[:0]))
                continue
            sizes = self.counts[at, 2]
            place = np.arange(sizes.sum()) + np.repeat(self.first[at] - np.cumsum(sizes) + sizes, sizes)
            groups = hashlib.sha256(";".join(map(self.groups.__getitem__, at.tolist())).encode()).hexdigest()
            out.append((*self.counts[at].sum(axis=0).tolist(), groups, self.links[place]))
        return out


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align the tokens of a byte-level BPE (A) and a sentencepiece model (B) on all documents.

    ``byte_level`` and ``pieces`` are paths of the vocabularies on the driver. A
    reads a space and then the text; B adds this space itself. Places where
    tokens of both end cut them into groups; the two last tokens of a group are linked.

    Returns one row per input row: the id column, n_a and n_b (tokens), n_groups,
    n_links, n_best (links whose pair is the most frequent one of its B token in
    all documents, ties included), count_sum (the links' pair counts, added up)
    and groups_sha256. A null or empty text, and one that the tokens do not
    spell byte by byte, has zeros and an empty digest. Null and repeated ids are
    kept; other columns are ignored.
    """
    with open(os.fspath(byte_level), encoding="utf-8") as a, open(os.fspath(pieces), "rb") as b:
        files = a.read(), b.read()
    pairs = Vocabularies(*files).possible_pairs()
    b_size = len(Vocabularies(*files).b_bytes)
    shared = docs.sparkSession.sparkContext.broadcast((files, pairs))

    def align(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        files, pairs = shared.value
        aligner = kept(("aligner", zlib.crc32(files[1])), lambda: Aligner(Vocabularies(*files), pairs))
        # A batch can hold many texts: only some are Python objects at a time.
        few = (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256))
        rows = (row for b in few for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for group in grouped(rows, lambda row: len(row[0]), 1 << 20):
            found = aligner.align([r[0] for r in group])
            n_a, n_b, n_groups, digests, links = zip(*found, strict=True)
            ends = np.cumsum([0, *map(len, links)])
            yield pa.record_batch({
                "digest": pa.array([hashlib.sha256(r[0].encode()).digest() for r in group]), "copies": pa.array([r[1] for r in group]),
                "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups), "groups_sha256": pa.array(digests),
                "links": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(links)))})

    text = F.coalesce(F.col(text_column), F.lit(""))
    distinct = docs.groupBy(text.alias("text")).agg(F.count("*").alias("copies"))
    measures = "digest binary, copies long, n_a long, n_b long, n_groups long, groups_sha256 string"
    aligned = stored(distinct.mapInArrow(align, measures + ", links array<int>"), "aligned-texts")

    def flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        return column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())

    def count(total, batches):
        for batch in batches:
            links, sizes = flat(batch.column(1))
            np.add.at(total, links, np.repeat(batch.column(0).to_numpy(), sizes))

    counts = folded(aligned.select("copies", "links"), -(-len(pairs) // SLICES) * SLICES, count, np.add)[: len(pairs)]
    highest = np.zeros(b_size, dtype=np.int64)
    np.maximum.at(highest, pairs % b_size, counts)
    scores = docs.sparkSession.sparkContext.broadcast((counts, counts == highest[pairs % b_size]))

    def score(batches):
        often, best = scores.value
        for batch in batches:
            links, sizes = flat(batch.column(batch.num_columns - 1))
            ends = np.concatenate([[0], np.cumsum(sizes)])
            sums = [np.concatenate([[0], np.cumsum(values[links], dtype=np.int64)]) for values in (best, often)]
            yield pa.record_batch([*batch.columns[:-1], *(pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums)],
                                  [*batch.schema.names[:-1], "n_best", "count_sum"])

    scored = stored(aligned.mapInArrow(score, measures + ", n_best long, count_sum long"), "text-measures")
    ids = stored(docs.select(F.col(id_column).cast("long").alias("id"), F.unhex(F.sha2(text, 256)).alias("digest")), "text-digests")
    return attach(ids, scored, ["digest"], "copies").select(
        F.col("id").alias(id_column), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
