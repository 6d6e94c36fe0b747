"""Even shards from indivisible groups, by the differencing method of Karmarkar and Karp.

A partial partition is a vector of shard loads. The two partial partitions with
the largest spread are combined again and again, the heaviest load of one meeting
the lightest of the other. Groups are combined in cells of bounded size; each cell
leaves one partial partition, and those are combined in the same way one level up,
until a single one is left.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.llm.storage import stored

# Partial partitions that one task combines at a time.
CELL = 4096
# Rows that are numbered in one sort.
_RUN = 50_000


def difference(loads: list[list[int]]) -> tuple[list[int], list[list[int]]]:
    """Combine load vectors into one; also tell where each vector's parts went.

    Returns the combined loads and, for each input vector, the slot of each of its parts.
    """
    width = len(loads[0])
    heap = []
    for i, load in enumerate(loads):
        order = sorted(range(width), key=lambda s: -load[s])
        parts = [(load[s], (i, s)) for s in order]
        heap.append((parts[-1][0] - parts[0][0], i, parts))
    heapq.heapify(heap)
    count = len(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        parts = sorted(((x + y, (m, n)) for (x, m), (y, n) in zip(a, reversed(b), strict=True)), key=lambda p: -p[0])
        heapq.heappush(heap, (parts[-1][0] - parts[0][0], count, parts))
        count += 1
    places = [[0] * width for _ in loads]
    for slot, (_, tree) in enumerate(heap[0][2]):
        open_trees = [tree]
        while open_trees:
            x, y = open_trees.pop()
            if isinstance(x, tuple):
                open_trees += [x, y]
            else:
                places[x][y] = slot
    return [load for load, _ in heap[0][2]], places


def _combine(rows: DataFrame) -> DataFrame:
    """Combine the load vectors (columns cell, item, loads) of each cell.

    Each input row comes back with the slots of its parts; one more row for each
    cell, without an item, has the combined loads.
    """

    def run(batches):
        group: list[tuple] = []

        def result():
            loads, places = difference([r[2] for r in group])
            return pa.record_batch({
                "cell": [group[0][0]] * (len(group) + 1), "item": pa.array([r[1] for r in group] + [None], pa.int64()),
                "slots": pa.array([*places, loads], pa.list_(pa.int64())),
            })

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if group and group[-1][0] != row[0]:
                    yield result()
                    group = []
                group.append(row)
        if group:
            yield result()

    placed = rows.select("cell", "item", "loads").repartition("cell").sortWithinPartitions("cell", "item")
    return placed.mapInArrow(run, "cell long, item long, slots array<long>")


def balance_groups(groups: DataFrame, shards: int) -> DataFrame:
    """Assign each group (columns item, size; items are distinct) to one of ``shards`` shards."""
    loads = F.concat(F.array("size"), F.array_repeat(F.lit(0).cast("long"), shards - 1))
    level, count = groups.select("item", loads.alias("loads")), groups.count()
    tables = []
    while True:
        cells = -(-count // CELL)
        done = stored(_combine(level.withColumn("cell", F.pmod(F.xxhash64("item"), F.lit(cells)))), "shard-level")
        tables.append(done.where("item is not null"))
        level = done.where("item is null").select(F.col("cell").alias("item"), F.col("slots").alias("loads"))
        if cells <= 1:
            break
        count = cells
    out = tables[0].select("item", "cell", F.col("slots")[0].alias("shard"))
    for table in tables[1:]:
        above = table.select(F.col("item").alias("cell"), F.col("cell").alias("next"), "slots")
        out = out.join(above, "cell").select("item", F.col("next").alias("cell"), F.get("slots", F.col("shard").cast("int")).alias("shard"))
    return out.select("item", F.col("shard").cast("int").alias("shard"))


def number_rows(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Add ``slot``: a number for each row of a group, from 0 without gaps.

    Rows are sorted in runs of bounded size, so a large group takes many tasks.
    """
    runs = max(1, rows.count() // _RUN)
    rows = rows.withColumn("_run", F.pmod(F.xxhash64(*order), F.lit(runs)).cast("int"))
    before = Window.partitionBy(group).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "_run").agg(F.count("*").alias("_n")) \
        .select(group, "_run", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group, "_run").orderBy(*order))
    return rows.withColumn("_row", within).join(starts, [group, "_run"]) \
        .withColumn("slot", F.col("_start") + F.col("_row") - 1).drop("_run", "_row", "_start")


def shard_documents(docs: DataFrame, shards: int = 8, id_column: str = "doc_id") -> DataFrame:
    """Deal documents into shards of nearly equal bytes; equal texts stay together.

    Returns one row per input row: the id column, size (UTF-8 bytes plus 1; a null
    text has no bytes), text_crc32 (of an empty text for null), shard (from 0) and
    slot (the row's place in its shard, gapless from 0). Other columns are ignored.
    An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    sized = stored(docs.select(
        F.col(id_column).cast("long").alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("crc"), F.xxhash64(text, F.col("text").isNull()).alias("item"),
    ), "shard-sizes")
    groups = sized.groupBy("item").agg(F.sum("size").alias("size"))
    placed = sized.join(balance_groups(groups, shards), "item") if not sized.isEmpty() else sized.withColumn("shard", F.lit(0))
    numbered = number_rows(stored(placed, "shards"), "shard", [F.col("id"), F.col("item")])
    return numbered.select(F.col("id").alias(id_column), "size", F.col("crc").alias("text_crc32"), "shard", F.col("slot").cast("long"))
