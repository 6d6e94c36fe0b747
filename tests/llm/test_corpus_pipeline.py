"""Stages of the corpus pipeline, alone and together."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lanewatch.llm.language import profile
from lanewatch.llm.quality import statistics
from lanewatch.llm.words import grouped

DOCS = "doc_id long, text string, lang string, row_key string, file_path string"


@pytest.fixture(params=["in memory", "from files"])
def table(request, spark, scratch_dir):
    def make(rows):
        docs = spark.createDataFrame([(*r, "own", "own") for r in rows], DOCS)
        if request.param == "in memory":
            return docs
        docs.repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
        return spark.read.parquet(f"{scratch_dir}/documents.parquet")

    return make


def prose(seed, letters, n=120):
    """Invented words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(n))


def kept(spark, stage, docs, tables=""):
    found = stage(spark, docs, tables)
    assert found.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_rows_are_rejected_one_by_one(spark, table):
    text = "these are some words of an invented document"
    rows = [(None, "a text without an id that stands alone"), (None, text), (1, text), (1, text), (1, "another text under the same id"), (2, text), (3, None)]
    found = kept(spark, corpus_pipeline.one_of_each, table([(*r, "en") for r in rows]))
    assert found == sorted([rows[0], rows[2], rows[4], rows[6]], key=str)


def test_documents_without_language_go(spark, table):
    rows = [(i, prose(i, "abcde" if i % 2 else "vwxyz"), "one" if i % 2 else "two") for i in range(20)]
    odd = [(20, None, "one"), (20, "", None), (None, "12 34", "two"), (None, rows[0][1], None)]
    found = kept(spark, corpus_pipeline.known_language, table(rows + odd))
    assert found == sorted([r[:2] for r in [*rows, odd[3]]], key=str)


def test_bad_documents_go(spark, table, scratch_dir):
    good = [(i, prose(i, "abcdefgh"), "en") for i in range(40)]
    bad = [(40 + i, prose(i, "abcdefgh") + " $#* |<> &%" * 60, "en") for i in range(40)] + [(90, "too short", "en"), (91, None, "en"), (92, "again " * 90, "en")]
    tables = f"{scratch_dir}/tables"
    spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id long, quality int").write.parquet(f"{tables}/labels.parquet")
    assert kept(spark, corpus_pipeline.good_quality, table(good + bad), tables) == sorted((r[:2] for r in good), key=str)


def test_workers_get_long_texts_in_small_batches(spark, sf0001):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": pa.array([batch.nbytes])})

    docs = spark.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 100_000).alias("text"), F.lit("en").alias("lang"))
    for _, stage in corpus_pipeline.STAGES:
        spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
        stage(spark, docs, sf0001)
        assert docs.select("text").mapInArrow(sizes, "size long").agg(F.max("size")).first()[0] < 8 << 20


@pytest.mark.parametrize("work", [
    lambda texts: [statistics(group) for group in grouped(texts, len)],
    lambda texts: [profile(text.decode()) for text in texts],
], ids=["quality", "language"])
def test_workers_need_little_memory_beside_their_texts(work):
    texts = [prose(i, "abcdefghijklmnopqrstuvwxyz", 30_000).encode() for i in range(12)]
    tracemalloc.start()
    try:
        work(texts)
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()


def test_all_stages(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001).collect()
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
    ids = {r.doc_id for r in docs.collect()}
    assert 50 < len(ids) < 200 and {p.doc_id for p in pieces} == ids
    lengths = {}
    for p in pieces:
        lengths[p.doc_id] = lengths.get(p.doc_id, 0) + p.length
    assert all(lengths[p.doc_id] == p.doc_tokens for p in pieces)


def test_no_documents(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch_dir).count() == 0
