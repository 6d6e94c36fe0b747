"""Quality rules: document statistics, two fixed rules and a boosted-tree verdict."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.boosted_trees import fit_boosted_trees
from lanewatch.llm.samples import labelled_sample
from lanewatch.llm.words import grouped, mix, shingles, words_of
from lanewatch.session import small_batches

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Each feature and how it may move the quality: -1 never up, 0 freely.
FEATURES = {
    "words": 0, "word length": 0, "symbols per word": -1, "duplicate lines": -1, "repeated words": -1,
    "upper case": -1, "digits": 0, "punctuation": 0, "distinct words": 0,
}


def _marks(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_SYMBOL = _marks(b"#*$%&|<>")
_UPPER = _marks(bytes(range(65, 91)))
_DIGIT = _marks(b"0123456789")
_PUNCTUATION = _marks(b"!?;:\"'()[]{}/\\=+_~^@")
_CHARACTER = np.ones(256, dtype=bool)
_CHARACTER[[32, 9, 10, 11, 12, 13]] = False
_CHARACTER[128:192] = False  # continuation bytes of UTF-8


def statistics(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Counts (columns as in COUNTS) and features (as in FEATURES) of each text."""
    words = words_of(texts)
    n = np.diff(words.bounds)

    def per_text(table: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(table[words.data], dtype=np.int64)])
        return np.diff(total[words.text_start])

    duplicates = []
    for text in texts:
        lines = [line for line in text.split(b"\n") if line.strip()] if b"\n" in text else []
        duplicates.append(len(lines) - len(set(lines)))

    # Mark every word that lies in a 3-word window occurring twice in its text.
    grams, bounds = shingles(words, 3)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    _, which, seen = np.unique(mix(grams ^ mix(owner.astype(np.uint64) + np.uint64(1))), return_inverse=True, return_counts=True)
    first = (words.bounds[owner] + np.arange(len(grams)) - bounds[owner])[seen[which] > 1]
    open_windows = np.bincount(first, minlength=len(words.code) + 3) - np.bincount(first + 3, minlength=len(words.code) + 3)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(open_windows)[: len(words.code)] > 0)])
    repeated = np.diff(covered[words.bounds])

    text_of = np.repeat(np.arange(len(texts)), n)
    distinct = np.bincount(_distinct_owner(text_of, words.code), minlength=len(texts))
    chars, symbols = per_text(_CHARACTER), per_text(_SYMBOL)
    counts = np.stack([n, chars, symbols, np.array(duplicates, dtype=np.int64), repeated], axis=1)
    w, c = np.maximum(n, 1), np.maximum(chars, 1)
    features = np.stack([
        np.log1p(n), chars / w, symbols / w, counts[:, 3] / w, repeated / w,
        per_text(_UPPER) / c, per_text(_DIGIT) / c, per_text(_PUNCTUATION) / c, distinct / np.sqrt(w),
    ], axis=1)
    return counts, features


def _distinct_owner(text_of: np.ndarray, code: np.ndarray) -> np.ndarray:
    """The text of each distinct (text, word)."""
    _, first = np.unique(mix(code ^ mix(text_of.astype(np.uint64) + np.uint64(1))), return_index=True)
    return text_of[first]


def score_quality(
    docs: DataFrame, labelled: DataFrame, labels: DataFrame, id_column: str = "doc_id", sample: int = 10_000,
    threshold: float = 0.5,
) -> DataFrame:
    """Statistics and a verdict for each document.

    The trees learn ``quality`` (0 or 1) from at most ``sample`` rows of ``labels``
    with a text in ``labelled``. Symbols, upper case and repetition can only lower
    a document's quality.

    Returns one row per input row: the id column, the counts n_words, word_chars,
    n_symbols, n_dup_lines and n_repeat_words, base_failed (under 50 words, or more
    than half of them repeated), quality (0 to 1) and kept (not base_failed, and
    quality at least ``threshold``). A null text counts as empty; without labels the
    fixed rules alone decide. Other columns are ignored.
    """

    def learn(batches):
        for batch in batches:
            for group in grouped(zip(*(c.to_pylist() for c in batch.columns), strict=True), lambda r: len(r[0])):
                _, features = statistics([r[0] for r in group])
                yield pa.record_batch({"x": features.tolist(), "y": pa.array([r[1] for r in group], pa.int32())})

    small_batches(docs.sparkSession)
    rows = labelled_sample(labelled, labels, "quality", sample, id_column).select("text", F.col("label").cast("int")) \
        .mapInArrow(learn, "x array<double>, y int").toPandas()
    y = rows["y"].to_numpy(dtype=float)
    x = np.array(rows["x"].tolist()).reshape(len(y), len(FEATURES))
    model = docs.sparkSession.sparkContext.broadcast(fit_boosted_trees(x, y, list(FEATURES.values())))

    def score(batches):
        for batch in batches:
            for group in grouped(zip(*(c.to_pylist() for c in batch.columns), strict=True), lambda r: len(r[1])):
                counts, features = statistics([r[1] for r in group])
                quality = model.value.predict(features)
                failed = (counts[:, 0] < 50) | (100 * counts[:, 4] > 50 * counts[:, 0])
                good = quality >= threshold if len(y) else np.ones(len(group), dtype=bool)
                yield pa.record_batch({
                    "id": pa.array([r[0] for r in group], pa.int64()), **dict(zip(COUNTS, counts.T, strict=True)),
                    "base_failed": failed, "quality": quality, "kept": ~failed & good,
                })

    schema = "id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, quality double, kept boolean"
    texts = docs.select(F.col(id_column).cast("long"), F.coalesce("text", F.lit("")).cast("binary"))
    return texts.mapInArrow(score, schema).withColumnRenamed("id", id_column)
