"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns a table;
the stages' tables are written as Parquet and read again. All stages but the last
return whole documents.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.llm.filters import with_hint
from lanewatch.llm.jaccard_join import ngram_components
from lanewatch.llm.language import UNKNOWN, identify_language
from lanewatch.llm.packing import pack_documents
from lanewatch.llm.quality import score_quality
from lanewatch.llm.storage import stored


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents (column doc) with a key of their own (row_key), since ids may be missing or repeated.

    The key is the row's place in its file, so no copy of the texts is made. Only
    documents that do not come straight from files are stored first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = stored(docs, "documents")
    place = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.row_index").alias("row"))
    files = sorted(r.file for r in place.select("file").distinct().collect())
    # As an Arrow table, since a list of rows would start Python workers that then stay in memory.
    numbers = docs.sparkSession.createDataFrame(pa.table({"number": pa.array(range(len(files)), pa.int64()), "file": pa.array(files, pa.string())}))
    return place.join(F.broadcast(numbers), "file").select("doc", (F.shiftleft("number", 40) + F.col("row")).alias("row_key"))


def _by_key(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("row_key").alias("doc_id"), "doc.text")


def _without(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose key is not among the rejected ones (column doc_id). Only texts that may be rejected are shuffled."""
    rejected = stored(rejected.select(F.col("doc_id").alias("row_key")), "rejected-documents")
    hinted = with_hint(keyed, rejected, ["row_key"])
    return hinted.where("not maybe").select("doc.*").union(
        hinted.where("maybe").join(rejected, "row_key", "left_anti").select("doc.*"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the corpus's languages; null texts and those without letters go."""
    keyed = _keyed(docs)
    return _without(keyed, identify_language(_by_key(keyed), docs).where(f"lang_pred = '{UNKNOWN}'"))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules; a null text counts as empty and goes."""
    keyed = _keyed(docs)
    return _without(keyed, score_quality(_by_key(keyed), docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).where("not kept"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80% of its 5-word n-grams.

    Of documents without an id, one stays only if no other of its group has one.
    Texts without words are like no other and stay.
    """
    keyed = _keyed(docs)
    groups = stored(ngram_components(_by_key(keyed)).select(F.col("doc_id").alias("row_key"), "component_id")
                    .join(keyed.select("row_key", "doc.doc_id"), "row_key"), "document-groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    return _without(keyed, groups.select(F.col("row_key").alias("doc_id")).join(
        first.select(F.col("first.row_key").alias("doc_id")), "doc_id", "left_anti"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 4096, one row per piece of a document; a null text is only its end token."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language ID", known_language),
    ("quality rules", good_quality),
    ("n-gram Jaccard join", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
