"""Exact range join of embeddings by pivots.

Unit vectors whose cosine reaches the threshold lie within a fixed distance of each
other. Every vector belongs to the cell of its nearest pivot, and is also copied
to each cell whose border it may be that close to. By the triangle inequality all
of a vector's neighbours then lie in its own cell, so cells are joined one by one.

Copies cost more than comparisons, so vectors of a label are only split into as many
cells as they fill blocks: a label that fits into one block is one cell, without copies.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.components import connected_components
from lanewatch.llm.storage import stored

# About as many vectors of a cell are looked up at a time, among about as many others.
BLOCK = 8192
# So many of them at once, which bounds the table of cosines.
ROWS = 64


def _unit(vectors: np.ndarray) -> np.ndarray:
    out = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))


def _unit_rows(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unit vectors from an Arrow column of lists of one length."""
    return _unit(np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1))


def _cells(vectors: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and whether it may have neighbours in each cell."""
    squares = np.maximum(0, 2 - 2 * vectors @ pivots.T)
    own = squares.argmin(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))[own]
    least = squares[np.arange(len(vectors)), own][:, None]
    border = (squares - least) / np.maximum(2 * apart, 1e-12)
    near = (border <= reach) & (np.sqrt(squares) - np.sqrt(least) <= 2 * reach)
    near[np.arange(len(vectors)), own] = True
    return own, near


def _block_pairs(placed: DataFrame, cell: list[str]) -> DataFrame:
    """Deal each cell into pairs of blocks: native vectors that ask, and any of its vectors that answer.

    Every native vector meets every vector of its cell in exactly one pair. Both
    blocks have a bounded size, however crowded the cell is.
    """
    # Only cells of several blocks are listed, so the list stays short and joins without a shuffle of the vectors.
    sizes = stored(placed.groupBy(*cell).agg(
        F.ceil(F.count_if("native") / BLOCK).cast("int").alias("askers"), F.ceil(F.count("*") / BLOCK).cast("int").alias("answers")
    ).where("answers > 1"), "vector-cell-sizes")
    own = lambda blocks: F.array(F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int"))
    every = lambda blocks: F.sequence(F.lit(0), F.col(blocks) - 1)
    dealt = placed.join(sizes, cell, "left").fillna(1, ["askers", "answers"]).where("askers > 0")
    rows = dealt.withColumn("asks", F.explode(F.when(F.col("native"), F.array(F.lit(True), F.lit(False)))
                                              .otherwise(F.array(F.lit(False)))))
    return rows.withColumn("part", F.explode(F.when(F.col("asks"), own("askers")).otherwise(every("askers")))) \
        .withColumn("against", F.explode(F.when(F.col("asks"), every("answers")).otherwise(own("answers")))) \
        .select(*cell, "part", "against", "asks", "id", "copies", "v")


def near_vectors(
    rows: DataFrame, threshold: float = 0.98, pivots: int = 32, id_column: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Returns one row per input row: the id column, n_links (other rows linked
    directly), component_id (the smallest id reachable over links) and kept
    (whether that is its own id). A null label, and a vector that is null, empty, zero or
    holds null or non-finite numbers, has no links; vectors of different length never link.
    Ids should be distinct. Other columns are ignored.
    """
    spark = rows.sparkSession
    sound = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    found = stored(rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
        F.col(vector).cast("array<double>").alias("v"), F.xxhash64(vector).alias("same"),
    ).withColumn("size", F.when(F.col("label").isNotNull() & sound, F.size("v"))), "vectors")
    group = ["label", "size", "same"]
    usable = found.where("size IS NOT NULL")
    distinct = stored(usable.groupBy(*group).agg(F.count("*").alias("copies"), F.min("id").alias("id"), F.min("v").alias("v")), "distinct-vectors")

    # Pivots only shape the cells: any choice gives the same links.
    chosen = distinct.select("size", "v", F.xxhash64("v").alias("h")).orderBy("h").limit(pivots).collect()
    centres = spark.sparkContext.broadcast({s: _unit(np.array([r.v for r in chosen if r["size"] == s])) for s in {r["size"] for r in chosen}})
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9
    crowded = stored(distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1"),
                     "crowded-labels")

    def place(batches):
        for batch in batches:
            sizes, blocks = (np.asarray(batch[c]) for c in ("size", "blocks"))
            own, cells = np.zeros(len(sizes), dtype=np.int32), [[0]] * len(sizes)
            for size, most in {*zip(sizes.tolist(), blocks.tolist(), strict=True)}:
                if most > 1 and size in centres.value:
                    at = np.flatnonzero((sizes == size) & (blocks == most))
                    own[at], near = _cells(_unit_rows(batch["v"].take(pa.array(at))), centres.value[size][:most], reach)
                    for i, row in zip(at.tolist(), near, strict=True):
                        cells[i] = np.flatnonzero(row)
            yield pa.record_batch([*batch.columns[:-1], pa.array(own), pa.array(cells, pa.list_(pa.int32()))],
                                  [*batch.schema.names[:-1], "own", "cells"])

    counted = distinct.join(crowded, ["label", "size"], "left").select(
        "label", "size", "id", "copies", "v", F.coalesce("blocks", F.lit(1)).alias("blocks"))
    placed = stored(counted.mapInArrow(
        place, "label string, size int, id long, copies long, v array<double>, own int, cells array<int>"), "vector-cells")
    placed = placed.withColumn("cell", F.explode("cells")).withColumn("native", F.col("cell") == F.col("own"))
    cell = ["label", "size", "cell"]

    def search(pair: pa.Table) -> pa.Table:
        asking, others = pair.filter(pair["asks"]), pair.filter(pc.invert(pair["asks"]))
        names, ids = (np.array(side["id"].to_pylist()) for side in (asking, others))
        links, joined = np.zeros(len(names), dtype=np.int64), [[]] * len(names)
        if len(names) and len(ids):
            wanted, vectors = _unit_rows(asking["v"]), _unit_rows(others["v"])
            copies, team = np.asarray(others["copies"]), np.arange(len(ids))
        for start in range(0, len(names) if len(ids) else 0, ROWS):
            rows = slice(start, start + ROWS)
            own = names[rows, None] == ids
            row, near = np.nonzero((wanted[rows] @ vectors.T >= threshold) | own)
            itself = own[row, near]
            links[rows] = np.bincount(row, copies[near] - itself, len(own))
            for i in np.unique(row[~itself]).tolist():
                teams = np.unique(team[near[slice(*np.searchsorted(row, [i, i + 1]))]])
                # One link to each group that this vector joins is enough to connect them.
                joined[start + i] = [int(ids[t]) for t in teams if ids[t] != names[start + i]]
                if len(teams) > 1:
                    team[np.isin(team, teams)] = teams[0]
        return pa.table({"id": asking["id"], "n_links": links, "joined": pa.array(joined, pa.list_(pa.int64()))})

    links = stored(_block_pairs(placed, cell).groupBy(*cell, "part", "against").applyInArrow(search, "id long, n_links long, joined array<long>"),
                   "vector-links")
    teams = connected_components(links.select(F.col("id").alias("a"), F.explode("joined").alias("b")))
    firsts = distinct.select(*group, "id").join(links.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id") \
        .join(teams.withColumnRenamed("node", "id"), "id", "left").select(*group, "n_links", F.coalesce("component", "id").alias("component"))
    known = usable.select("id", *group).join(firsts, group).select("id", "n_links", "component")
    rest = found.where("size IS NULL").select("id", F.lit(0).cast("long"), "id")
    return known.union(rest).select(F.col("id").alias(id_column), "n_links", F.col("component").alias("component_id"),
                                    (F.col("id") == F.col("component")).alias("kept"))
