"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A letter n-gram is the
product of its letters' vectors, each rotated by its place; a text is the sum of
its n-grams, and a language the sum of its texts. The prediction is the language
with the largest cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.kept import kept
from lanewatch.llm.samples import labelled_sample
from lanewatch.session import small_batches

DIMENSIONS = 1024
NGRAM = 3
UNKNOWN = "und"
# Letters are folded into this many classes; class 0 stands for anything between words.
_CLASSES = 256
# Different n-grams of a text whose vectors are in memory at a time.
_AT_A_TIME = 1024

_signs = np.random.Generator(np.random.PCG64(7)).integers(0, 2, (_CLASSES, DIMENSIONS), dtype=np.int8) * 2 - 1
_ROTATED = [np.roll(_signs, place, axis=1) for place in range(NGRAM)]


def _letter_classes() -> np.ndarray:
    table = np.zeros(0x110000, dtype=np.uint8)
    for code in range(0x40000):  # no later plane holds letters
        if chr(code).isalpha():
            table[code] = 1 + ord(chr(code).lower()[0]) % (_CLASSES - 1)
    return table


def profile(text: str) -> np.ndarray | None:
    """The text's vector, of length 1; null if it has no letters."""
    letters = kept("letters", _letter_classes)[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)]
    if not letters.any():
        return None
    # One gap before, after and between words.
    letters = np.concatenate([[0], letters, np.zeros(NGRAM - 1, dtype=np.uint8)]).astype(np.int64)
    letters = letters[np.concatenate([[True], (letters[1:] > 0) | (letters[:-1] > 0)])]
    letters = np.concatenate([letters, np.zeros(max(0, NGRAM - len(letters)), dtype=np.int64)])
    windows = len(letters) - NGRAM + 1
    grams = sum(letters[k : k + windows] * _CLASSES**k for k in range(NGRAM))
    grams, times = np.unique(grams, return_counts=True)
    bundle = np.zeros(DIMENSIONS, dtype=np.float32)
    for at in range(0, len(grams), _AT_A_TIME):
        some = grams[at : at + _AT_A_TIME]
        bound = _ROTATED[0][some % _CLASSES]
        for k in range(1, NGRAM):
            bound *= _ROTATED[k][some // _CLASSES**k % _CLASSES]
        bundle += times[at : at + _AT_A_TIME].astype(np.float32) @ bound.astype(np.float32)
    return bundle / max(float(np.linalg.norm(bundle)), 1e-9)


def identify_language(
    docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", language: str = "lang", sample: int = 20_000
) -> DataFrame:
    """Language of each whole text.

    The language profiles bundle at most ``sample`` rows of ``labelled`` whose
    ``language`` is not null. Returns one row per input row: the id column,
    lang_pred (a learned language; "und" for a null text or one without letters)
    and score, the cosine with that language's profile cut to 0 to 1. Ties go to
    the language first in the alphabet. Without labelled texts all are "und".
    """
    small_batches(docs.sparkSession)
    ids = labelled.select(F.col(id_column), F.col(language).alias("named"))

    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, name in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = profile(text)
                if own is not None:
                    sums[name] = sums.get(name, 0) + own.astype(np.float64)
        if sums:
            yield pa.record_batch({"name": list(sums), "total": [s.tolist() for s in sums.values()]})

    totals = labelled_sample(labelled, ids, "named", sample, id_column).select(F.col("text").cast("string"), "label") \
        .mapInArrow(bundle, "name string, total array<double>").toPandas()
    names = sorted(set(totals["name"]))
    vectors = np.array([np.sum(totals["total"][totals["name"] == n].tolist(), axis=0) for n in names]).reshape(len(names), DIMENSIONS)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    model = docs.sparkSession.sparkContext.broadcast((names, vectors.astype(np.float32)))

    def predict(batches):
        known, profiles = model.value
        for batch in batches:
            found, scores = [], []
            for text in batch.column(1).to_pylist():
                own = profile(text) if known else None
                cosines = profiles @ own if own is not None else None
                found.append(UNKNOWN if cosines is None else known[int(cosines.argmax())])
                scores.append(0.0 if cosines is None else float(min(1.0, max(0.0, cosines.max()))))
            yield pa.record_batch({"id": batch.column(0), "lang_pred": pa.array(found, pa.string()), "score": pa.array(scores, pa.float64())})

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce("text", F.lit("")))
    return texts.mapInArrow(predict, "id long, lang_pred string, score double").withColumnRenamed("id", id_column)
