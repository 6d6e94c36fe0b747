"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
A word that the toxic dictionary compresses better speaks like toxic text; a
text's words add up.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.samples import labelled_sample

DICTIONARY_BYTES = 32768
# Windows are runs of letters in lower case; ASCII marks and digits separate them.
_FOLD = bytes(ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)) + bytes(range(128, 256))
# Shorter word starts than this many bytes are too short for zstandard to match.
SHORTEST = 3
# Both dictionaries and all windows end with this text: zstandard never matches the
# last bytes of its input, and this costs both sides the same.
_TAIL = b"0123456789abcdefghijklmnopqrstuvwxyz"
# Word windows and their weights that one task remembers.
_REMEMBERED = 300_000
# Bytes that the toxic dictionary saves of a word; more count as this many.
_MOST_SAVED = 15
# Evidence is calibrated in quarters, from this much against toxicity to this much for it.
_RANGE = 20


def _dictionary(scored: list[tuple[float, bytes]]) -> bytes:
    """Raw dictionary of the best words or word starts, the best last (cheapest to reach)."""
    content = b" "
    for _, word in sorted(scored, reverse=True):
        if b" " + word in content:
            continue
        if len(content) + len(word) + 1 > DICTIONARY_BYTES:
            break
        content = b" " + word + content
    return b"\n" * 8 + content + _TAIL


def _starts(word: bytes) -> list[bytes]:
    """The word with a space after it, and all its beginnings that end with a whole character."""
    ends = [k for k in range(SHORTEST, len(word) + 1) if k == len(word) or word[k] & 0xC0 != 0x80]
    return [word[:k] for k in ends] + [word + b" "]


def _words(text: bytes) -> set[bytes]:
    return set(text.translate(_FOLD).split())


def _train(texts: list[bytes], toxic: list[int]) -> tuple[bytes, bytes]:
    """The ordinary dictionary holds its class's most common words, the toxic one what sets it apart.

    Word starts count too, since inflected and compound words rarely return whole.
    One enters when chance alone would hardly make any of them so frequent in
    toxic texts; how frequent others are does not matter, so rarer languages count.
    """
    words, seen = Counter(), Counter()
    for text, label in zip(texts, toxic, strict=True):
        if label:
            seen.update({start for word in _words(text) for start in _starts(word)})
        else:
            words.update(_words(text))
    n = toxic.count(0) + 0.2, toxic.count(1) + 0.2
    least = math.log(len(seen) + 1)

    def significance(start: bytes, ordinary: int) -> float:
        """Minus the logarithm of a bound on the chance of so many toxic texts (Chernoff)."""
        chance = (ordinary + 0.5) * n[1] / n[0]
        return seen[start] * (math.log(seen[start] / chance) - 1) + chance if seen[start] > chance else 0.0

    # A start is at least as common as each of its words, which rules most starts out.
    common: dict[bytes, int] = {start: 0 for start in seen if significance(start, 0) > least}
    for word, count in words.items():
        for start in _starts(word):
            if common.get(start, count) < count:
                common[start] = count
    ordinary = {start: 0 for start, count in common.items() if significance(start, count) > least}
    marked = {word: found for word in words if (found := [s for s in _starts(word) if s in ordinary])}
    for text, label in zip(texts, toxic, strict=True):
        if not label:
            for start in {s for word in _words(text) & marked.keys() for s in marked[word]}:
                ordinary[start] += 1
    apart = [(score, start) for start, count in ordinary.items() if (score := significance(start, count)) > least]
    chosen = {start for _, start in apart}
    rest = [(count, word) for word, count in words.items() if len(word) > 2 and chosen.isdisjoint(marked.get(word, ()))]
    return _dictionary(rest), _dictionary(apart)


class ToxicityModel:
    """Both dictionaries, the weight of each saving and the calibrated score of each sum of weights."""

    def __init__(self, texts: list[bytes], toxic: list[int]) -> None:
        labels = np.array(toxic, dtype=np.int64)
        self.dictionaries = _train(texts, toxic)
        # At first a word weighs what the toxic dictionary saves of it.
        self.weights = list(range(_MOST_SAVED + 1))
        saved = np.zeros((2, _MOST_SAVED + 1))
        for text, label in zip(texts, toxic, strict=True):
            for word in _words(text):
                saved[label, self.weight(word)] += 1
        # Then it weighs how much more often words with this saving, or more, stand in toxic texts.
        usual = (saved[1].sum() + 0.5) / (saved.sum() + 1)
        share = _rising(saved[1] + usual, saved.sum(axis=0) + 1)
        self.weights = (np.log(share / (1 - share)) - math.log(usual / (1 - usual))).tolist()
        self.known = {}
        # The share of toxic texts at each sum, never falling as sums rise.
        gains = np.array([self.gain(t) for t in texts], dtype=np.int64)
        prior = sum(toxic) / max(1, len(toxic))
        total = np.bincount(gains, minlength=8 * _RANGE + 1)
        self.scores = _rising(np.bincount(gains, labels, minlength=len(total)) + prior, total + 1)

    def __getstate__(self) -> dict:
        return {"dictionaries": self.dictionaries, "weights": self.weights, "scores": self.scores}

    def _compressors(self) -> list:
        if not hasattr(self, "ready"):
            self.ready, self.known = [], {}
            for content in self.dictionaries:
                shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                level = zstandard.ZstdCompressionParameters.from_level(
                    3, write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
                shared.precompute_compress(compression_params=level)
                self.ready.append(zstandard.ZstdCompressor(dict_data=shared, compression_params=level).compress)
        return self.ready

    def weight(self, word: bytes) -> float:
        """What a word says for toxicity, by the bytes that the toxic dictionary saves of it."""
        ordinary, toxic = self._compressors()
        known = self.known.get(word)
        if known is None:
            if len(self.known) > _REMEMBERED:
                self.known.clear()
            window = b" " + word + b" " + _TAIL
            known = self.known[word] = self.weights[min(_MOST_SAVED, max(0, len(ordinary(window)) - len(toxic(window))))]
        return known

    def gain(self, text: bytes) -> int:
        """The sum of the weights of a text's distinct words, in quarters above the least."""
        total = math.fsum(map(self.weight, _words(text)))
        return round(4 * (min(_RANGE, max(-_RANGE, total)) + _RANGE))

    def score(self, text: bytes) -> float:
        return float(self.scores[self.gain(text)])


def _rising(hits: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Shares hits/total, with neighbours pooled where they would fall."""
    blocks: list[list[float]] = []
    for h, t in zip(hits, total, strict=True):
        blocks.append([h, t, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            h2, t2, k2 = blocks.pop()
            blocks[-1] = [blocks[-1][0] + h2, blocks[-1][1] + t2, blocks[-1][2] + k2]
    return np.concatenate([np.full(int(k), h / t) for h, t, k in blocks])


def score_toxicity(
    docs: DataFrame, labelled: DataFrame, labels: DataFrame, id_column: str = "doc_id", sample: int = 10_000
) -> DataFrame:
    """Toxicity of each whole text, from 0 to 1.

    The dictionaries and the calibration learn ``toxic`` (0 or 1) from at most
    ``sample`` rows of ``labels`` with a text in ``labelled``. Returns one row per
    input row: the id column, score, and predicted (1 from a score of 0.5). A null
    or empty text gets the score of a text whose words say nothing either way;
    without labels every score is 0. Other columns are ignored.
    """
    rows = labelled_sample(labelled, labels, "toxic", sample, id_column).select("text", F.col("label").cast("int")).toPandas()
    model = docs.sparkSession.sparkContext.broadcast(ToxicityModel(rows["text"].map(bytes).tolist(), rows["label"].tolist()))

    def score(batches):
        for batch in batches:
            scores = np.array([model.value.score(t) for t in batch.column(1).to_pylist()], dtype=float)
            yield pa.record_batch({"id": batch.column(0), "score": scores, "predicted": (scores >= 0.5).astype(np.int32)})

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce("text", F.lit("")).cast("binary"))
    return texts.mapInArrow(score, "id long, score double, predicted int").withColumnRenamed("id", id_column)
