"""Pack documents into fixed windows of tokens, by the sum-of-squares rule.

A document goes to the fill level that keeps the sum of squared counts of partly
filled windows smallest: no level then gathers windows that nothing fits into.
"""

from __future__ import annotations

import os
import re
import zlib
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lanewatch.llm.kept import kept
from lanewatch.session import small_batches

WINDOW = 4096
# Partly filled windows that a task keeps open.
_OPEN = 2048
# Finished windows that a task returns at a time.
_TOGETHER = 64
_REMEMBERED = 500_000
# Lower-case letters, which normalisation leaves as they are. Marks behind a word are tokens of their own.
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_WORD = re.compile(rf"([{_LETTERS}]+)([!-/:-@\[-`{{-~]*)")


class WordTokens(dict):
    """Token ids of whole texts, for a lower-case vocabulary whose tokens never cross white space.

    Keeps the ids of the words it has met, as little-endian unsigned 32-bit integers.
    """

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        # How the vocabulary writes each letter.
        self.spelling = str.maketrans({letter: split(letter)[0][0] for letter in _LETTERS})

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        parts = _WORD.fullmatch(text)
        if parts and parts[2]:
            ids = self[parts[1].encode()] + self[parts[2].encode()]
        else:
            if parts:
                # Nothing to normalise or to split, which takes most of the tokenizer's time.
                found = [token.id for token in self.model.tokenize(text.translate(self.spelling))]
            else:
                # One at a time: a batch would start threads beside the task's own.
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = pack(f"<{len(found)}I", *found)
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        text = text.encode("utf-8", "replace").replace(b"\n", b" ")
        # The tokenizer folds case itself, but only in lower case is <|endoftext|> a special token.
        words = (text if b"<|" in text else text.lower()).split(b" ")
        return b"".join(map(self.__getitem__, words))


class SumOfSquares:
    """Open windows by fill level. Items are lists (document, start, ids as bytes, tokens of the document)."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.counts = np.zeros(window + 1, dtype=np.int64)
        self.levels: dict[int, list[list]] = {}
        self.open = 0

    def _take(self, level: int) -> list:
        if not level:
            return []
        self.counts[level] -= 1
        self.open -= 1
        return self.levels[level].pop()

    def place(self, item: tuple) -> list | None:
        """Add an item; returns its window if that is now full."""
        size = len(item[2]) // 4
        # What the move of a window from each filled level does to the sum of squares.
        levels = np.flatnonzero(self.counts[: self.window + 1 - size])
        level, best = 0, 2 * self.counts[size] + 1
        if len(levels):
            change = 2 * (self.counts[levels + size] - self.counts[levels]) + 2 - (levels + size == self.window)
            at = int(change.argmin())
            if change[at] < best:
                level = int(levels[at])
        window = self._take(level)
        window.append(item)
        level += size
        if level == self.window:
            return window
        self.levels.setdefault(level, []).append(window)
        self.counts[level] += 1
        self.open += 1
        return None

    def pour(self) -> list[list]:
        """Close all open windows: cut the items of the emptiest to fill up the fullest."""
        windows = [w for level in sorted(self.levels, reverse=True) for w in self.levels[level]]
        self.__init__(self.window)
        done, first, last = [], 0, len(windows) - 1
        while first <= last:
            window = windows[first]
            free = self.window - sum(len(i[2]) for i in window) // 4
            while free and last > first:
                doc, start, ids, total = windows[last].pop()
                window.append((doc, start, ids[: 4 * free], total))
                if len(ids) > 4 * free:
                    windows[last].append((doc, start + free, ids[4 * free :], total))
                free -= len(window[-1][2]) // 4
                if not windows[last]:
                    last -= 1
            done.append(window)
            first += 1
        return done


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int = 2, window: int = WINDOW, id_column: str = "doc_id", keep_ids: bool = True
) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    ``vocabulary`` is the path of a tokenizers file on the driver. Each document is
    its token ids and ``end_id``; a null text is just that. Documents longer than
    a window fill whole windows first; the rest is placed by the sum-of-squares
    rule. A task keeps at most 2048 sequences open: when it has as many, and at its end, it cuts
    documents to fill up what is open, which leaves at most one sequence short each time.

    Returns one row per piece: the id column, start (tokens of its document before
    it), length, ids (unless ``keep_ids`` is false), ids_crc32, doc_tokens,
    sequence_id and offset (its place in the sequence). Other columns are ignored.
    """
    small_batches(docs.sparkSession)
    with open(os.fspath(vocabulary), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack_task(batches):
        tokens = kept(("tokens", zlib.crc32(shared.value.encode())), lambda: WordTokens(shared.value))
        bins = SumOfSquares(window)
        sequence = TaskContext.get().partitionId() << 32

        def tables(windows):
            for at in range(0, len(windows), _TOGETHER):
                yield rows(windows[at : at + _TOGETHER])

        def rows(windows):
            nonlocal sequence
            out = []
            for items in windows:
                offset = 0
                for doc, start, ids, total in items:
                    n = len(ids) // 4
                    out.append((doc, start, n, zlib.crc32(ids), total, sequence, offset, *([np.frombuffer(ids, "<i4")] * keep_ids)))
                    offset += n
                sequence += 1
            types = [pa.int64()] * 7 + [pa.list_(pa.int32())] * keep_ids
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

        for batch in batches:
            full = []
            for doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = tokens.encode(text) + end
                total, at = len(ids) // 4, 0
                while total - at >= window:
                    full.append([(doc, at, ids[4 * at : 4 * (at + window)], total)])
                    at += window
                if at < total:
                    done = bins.place((doc, at, ids[4 * at :], total))
                    if done:
                        full.append(done)
                    if bins.open >= _OPEN:
                        full += bins.pour()
            yield from tables(full)
        yield from tables(bins.pour())

    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * keep_ids
    schema = ", ".join(f"{n} long" for n in names[:7]) + ", ids array<int>" * keep_ids
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce("text", F.lit("")))
    return texts.mapInArrow(pack_task, schema).withColumnRenamed("id", id_column)
