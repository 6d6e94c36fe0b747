"""Exact deduplication of a growing table, as a stream with keyed state.

A first stream reads each text once and keeps its digest, its id and where it
lies. A second one holds, per digest, the number of copies and the copy that
stays; this state is on disk and never expires, so a copy is found however late
it arrives. Equal digests only suggest equal texts: the bytes of all texts that
share one are compared before anything is called a copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewatch.llm.filters import with_hint
from lanewatch.llm.hot_keys import attach
from lanewatch.llm.storage import stored
from lanewatch.sinks.keyed_table import KeyedTable
from lanewatch.streaming.jobs import Trigger, await_all, start_upserts

ROWS = "id long, digest binary, file string, row long"
PLACE = T.StructType().add("id", "long").add("file", "string").add("row", "long")
GROUPS = T.StructType().add("digest", "binary").add("copies", "long").add("keep", PLACE)


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _located(texts: DataFrame, id_column: str, text_column: str, digest: Callable[[Column], Column]) -> DataFrame:
    """Each text as bytes, with its id, its digest, its file and its row there."""
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    return texts.select(F.col(id_column).cast("long").alias("id"), digest(text).alias("digest"),
                        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"), text.alias("text"))


def _read_on(spark: SparkSession, path: str, folder: str, id_column: str, text_column: str,
             digest: Callable[[Column], Column], files_per_batch: int | None) -> KeyedTable:
    """Run both streams over the files that they have not read yet."""
    session = spark.newSession()
    for setting, value in (
        ("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")),
        ("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"),
        # Else each partition of the state takes several megabytes before it holds anything.
        ("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false"),
    ):
        session.conf.set(setting, value)
    # Written as a pattern, the path may name a single file as well as a folder.
    reader = session.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = reader.parquet(f"{path[:-1]}[{path[-1]}]")
    digests = _located(source, id_column, text_column, digest).drop("text").writeStream.format("parquet") \
        .option("path", f"{folder}/digests").option("checkpointLocation", f"{folder}/digests-progress")
    await_all([Trigger().apply(digests).start()])

    copies = session.readStream.schema(ROWS).parquet(f"{folder}/digests").groupBy("digest").agg(
        F.count("*").alias("copies"), F.max(F.struct("id", "file", "row")).alias("keep"))
    groups = KeyedTable(f"{folder}/groups", GROUPS, key=["digest"])
    await_all([start_upserts(copies, groups, f"{folder}/groups-progress", "update")])
    return groups


def find_copies(spark: SparkSession, path: str, folder: str, id_column: str = "doc_id", text_column: str = "text",
                digest: Callable[[Column], Column] = sha256, files_per_batch: int | None = None) -> DataFrame:
    """Find equal texts among all rows of the Parquet table at ``path``, a file or a folder.

    Of equal texts, the row with the largest id stays. ``folder`` keeps the
    streams' progress and state: a later call with the same folder reads only
    the files that were added since.

    Returns one row per row read: the id column, keep_id (the id of the row that
    stays), copies (rows with this text, itself included), kept, digest, and
    keep_file and keep_row (where the text that stays lies). A null text counts as empty. A
    null id is smaller than any other; of rows with equal id and text, the last
    by file and row stays. Other columns are ignored.
    """
    groups = stored(_read_on(spark, path, folder, id_column, text_column, digest, files_per_batch).read(spark), "text-groups")
    rows = spark.read.schema(ROWS).parquet(f"{folder}/digests")
    labelled = stored(attach(rows, groups, ["digest"], "copies"), "labelled-texts")

    texts = _located(spark.read.parquet(path), id_column, text_column, digest)
    found = with_hint(texts, labelled.where("copies > 1"), ["file", "row"]).where("maybe")
    mixed = stored(found.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
                   .where("low <> high").select("digest"), "mixed-digests")
    if not mixed.isEmpty():  # different texts share a digest: group those by the texts themselves
        apart = texts.join(mixed, "digest", "left_semi")
        own = apart.groupBy("digest", "text").agg(F.count("*").alias("copies"), F.max(F.struct("id", "file", "row")).alias("keep"))
        labelled = labelled.join(mixed, "digest", "left_anti").unionByName(apart.join(own, ["digest", "text"]).drop("text"))
    return labelled.select(
        F.col("id").alias(id_column), F.col("keep.id").alias("keep_id"), "copies",
        ((F.col("file") == F.col("keep.file")) & (F.col("row") == F.col("keep.row"))).alias("kept"),
        "digest", F.col("keep.file").alias("keep_file"), F.col("keep.row").alias("keep_row"))
