"""The operators of this package, each applied to a whole table with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.llm.compression import score_toxicity
from lanewatch.llm.exact_dedup import find_copies
from lanewatch.llm.jaccard_join import ngram_components
from lanewatch.llm.language import identify_language
from lanewatch.llm.metric_join import near_vectors
from lanewatch.llm.packing import pack_documents
from lanewatch.llm.prefix_bpe import encode_texts
from lanewatch.llm.quality import score_quality
from lanewatch.llm.samples import fold_of
from lanewatch.llm.sharding import shard_documents
from lanewatch.llm.token_alignment import align_tokenizers
from lanewatch.llm.warc import assemble, read_records, write_archives
from lanewatch.llm.wrappers import extract_pages
from lanewatch.session import work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their 4-word n-grams."""
    return ngram_components(_table(spark, tables_dir, "documents"), width=4, percent=85)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to train on."""
    docs = _table(spark, tables_dir, "documents")
    return score_quality(docs, docs, _table(spark, tables_dir, "labels"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    docs, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    scored = score_toxicity(docs, docs, labels.where(fold_of("doc_id", 5) != 0))
    return scored.select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the labelled ones is held out."""
    docs = _table(spark, tables_dir, "documents")
    named = identify_language(docs, docs.where(fold_of("doc_id", 4) != 2))
    return named.select("doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document under the 50k byte-level vocabulary."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_texts(_table(spark, tables_dir, "documents"), vocabulary, keep_ids=False)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    return shard_documents(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(_table(spark, tables_dir, "documents"), vocabulary, keep_ids=False)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.98 or more."""
    return near_vectors(_table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(_table(spark, tables_dir, "pages"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every web page to WARC archives and read them back."""
    path = work_dir(spark, "archives")
    write_archives(_table(spark, tables_dir, "pages"), path)
    number = lambda name: F.regexp_extract(name, r"(-?\d+)$", 1).try_cast("long")
    return assemble(read_records(spark, path)).select(
        number("id").alias("page_id"), "payload_bytes", F.regexp_replace("digest", "^sha1:", "").alias("payload_digest"),
        F.col("type").alias("record_type"), number("refers_to").alias("refers_to"), "complete")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of the documents with exactly its text stays."""
    found = find_copies(spark, f"{tables_dir}/documents.parquet", work_dir(spark, "document-copies"))
    return found.select("doc_id", "keep_id", F.col("copies").alias("group_size"), "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"), "keep_file", "keep_row")


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece vocabulary cut every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"))
