"""The trie of all conversations: which of them begin with the same turns, and what sharing that saves.

Turn sequences are cut at half their depth, and the halves again, down to single
turns. All cuts are handled at once, so the number of passes does not grow with
the length of conversations:

1. The content of every upper half is hashed. A prefix gets its name from the
   upper halves that make it up, and equal names are one node of the trie.
2. Going back up, the totals of the forest below each cut are grafted onto the
   cut prefix and the nodes above it in the upper half.

A node is referred to by the smallest conversation that runs through it and its
depth, so joins meet single rows however many conversations share a node.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.llm.hot_keys import attach
from lanewatch.llm.storage import stored

# Turns of one conversation, or ends of one node, that are handled as one group.
BLOCK = 4096

# The cuts (as powers of two) that have depth ``d`` in their upper half, with something below; and in their lower half.
_ABOVE = "filter(sequence(0, cast(log2(greatest(turns, 1)) as int)), k -> shiftright(d, k) % 2 = 0 and shiftleft(shiftright(d, k) + 1, k) <= turns)"
_BELOW = "filter(sequence(0, cast(log2(greatest(d, 1)) as int)), k -> shiftright(d, k) % 2 = 1)"
_CUT = "shiftleft(shiftright(d, k) + {}, k)"


def numbered(turns: DataFrame, conv_column: str = "conv_id", turn_column: str = "turn") -> DataFrame:
    """Number each conversation's turns from 1 in the order of ``turn_column``, null first: columns d and turns (their count).

    Turns with the same number are ordered by a digest of their role and text.
    Long conversations are numbered in blocks.
    """
    key = F.xxhash64("role", "text")
    rows = turns.withColumn("_block", F.floor(F.col(turn_column) / BLOCK)).withColumn("_block", F.coalesce("_block", F.lit(-(2**62))))
    blocks = rows.groupBy(conv_column, "_block").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(conv_column).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(conv_column, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                           F.sum("_n").over(Window.partitionBy(conv_column)).alias("turns"))
    own = Window.partitionBy(conv_column, "_block").orderBy(F.col(turn_column).asc_nulls_first(), key)
    return rows.withColumn("_rank", F.row_number().over(own)).join(blocks, [conv_column, "_block"]) \
        .withColumn("d", F.col("_before") + F.col("_rank")).drop("_block", "_before", "_rank")


def _named(turns: DataFrame) -> DataFrame:
    """The name (one, two) of the first ``d`` turns of each conversation, for every d."""
    upper = turns.select("conv", "turns", "d", "one", "two", F.explode(F.expr(_ABOVE)).alias("k")) \
        .groupBy("conv", "k", F.expr(_CUT.format(1)).alias("cut")).agg(F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"), F.max("turns").alias("turns"))
    # A long lower half is named in blocks, each with its own copy of what lies above.
    last = F.least("turns", F.expr("cut + shiftleft(1L, k) - 1"))
    upper = upper.withColumn("block", F.explode(F.sequence(F.floor(F.col("cut") / BLOCK), F.floor(last / BLOCK))))
    lower = turns.select("conv", "d", F.floor(F.col("d") / BLOCK).alias("block"), F.explode(F.expr(_BELOW)).alias("k")).withColumn("cut", F.expr(_CUT.format(0)))
    parts = lower.join(upper, ["conv", "k", "cut", "block"]).select("conv", "d", "one", "two", F.lit(0).alias("chars"), F.lit(0).alias("turns"))
    return turns.select("conv", "d", "one", "two", "chars", "turns").union(parts).groupBy("conv", "d").agg(
        F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"), F.max("chars").alias("chars"), F.max("turns").alias("turns"))


def _subtree_sums(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """The sums of ``leaf`` and ``saved`` over each node (conv, d) and all nodes below it."""
    sums = [F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved")]
    at = paths.select(F.col("conv").alias("via"), "d", F.col("node").alias("conv"))
    # What lies in the lower half of each cut, first per conversation, then per cut prefix.
    below = nodes.select("conv", "d", "leaf", "saved", F.explode(F.expr(_BELOW)).alias("k")) \
        .groupBy(F.col("conv").alias("via"), "k", (F.expr(_CUT.format(0)) - 1).alias("d")).agg(*sums)
    below = below.join(at, ["via", "d"]).groupBy("conv", "d", "k").agg(*sums)
    grafts = below.select(F.col("conv").alias("via"), "leaf", "saved", F.explode(F.expr("sequence(d - shiftleft(1L, k) + 1, d)")).alias("d"))
    return nodes.select("conv", "d", "leaf", "saved").union(grafts.join(at, ["via", "d"]).select("conv", "d", "leaf", "saved")) \
        .groupBy("conv", "d").agg(*sums)


def _ends(paths: DataFrame) -> DataFrame:
    """Per node at which conversations end, the SHA-256 of their ids in ascending order, joined by commas."""
    blocks = paths.where("d = turns").groupBy("node", "d", F.floor(F.col("conv") / BLOCK).alias("block")) \
        .agg(F.array_join(F.sort_array(F.collect_list("conv")), ",").alias("ids"))

    def digest(batches):
        node, state, done = None, None, []
        for batch in batches:
            for conv, depth, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (conv, depth) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (conv, depth), hashlib.sha256(ids.encode())
            if done:
                yield pa.record_batch([pa.array(c) for c in zip(*done, strict=True)], ["conv", "d", "ends"])
                done = []
        if node:
            yield pa.record_batch({"conv": [node[0]], "d": [node[1]], "ends": [state.hexdigest()]})

    return blocks.repartition("node", "d").sortWithinPartitions("node", "d", "block").mapInArrow(digest, "conv long, d long, ends string")


def prefix_trie(turns: DataFrame, conversations: DataFrame, conv_column: str = "conv_id", turn_column: str = "turn") -> DataFrame:
    """Build the trie of the conversations' turns.

    ``turns`` has a conversation's id, a turn number, role and text; a null role
    or text is empty. ``conversations`` lists all ids, once each: one without turns ends
    at the root. Turns count as equal when role and text are.

    Returns one row per node: conv_id (its smallest conversation), depth,
    parent_conv_id (null for the root), n_convs, n_children, n_leaves (childless
    nodes below, or itself), saved_chars (characters that need not be read again
    if each node below and including this one is read once) and ends_sha256 (of the ids of
    the conversations that end there). Without conversations there are no nodes.
    Null ids are left out. Other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    narrow = turns.where(F.col(conv_column).isNotNull()).select(
        F.col(conv_column).cast("long").alias("conv"), F.col(turn_column).alias("turn"), content.alias("role"), F.lit("").alias("text"),
        F.length(text).cast("long").alias("chars"))
    rows = stored(numbered(narrow, "conv").select(
        "conv", "turns", "d", F.xxhash64("role", "d").alias("one"), F.xxhash64("d", "role").alias("two"), "chars"), "numbered-turns")
    lengths = rows.where("d = 1").select("conv", "turns")
    roots = conversations.where(F.col(conv_column).isNotNull()).select(F.col(conv_column).cast("long").alias("conv")).join(lengths, "conv", "left") \
        .select("conv", F.coalesce("turns", F.lit(0)).alias("turns"), *(F.lit(0).cast("long").alias(c) for c in ("d", "one", "two", "chars")))
    named = stored(_named(rows.unionByName(roots)), "named-prefixes")

    groups = stored(named.groupBy("d", "one", "two").agg(
        F.min("conv").alias("node"), F.count("*").alias("convs"), F.max("chars").alias("last_chars")), "prefix-nodes")
    paths = stored(attach(named.drop("chars"), groups, ["d", "one", "two"], "convs").select("conv", "d", "turns", "node"), "trie-paths")
    nodes = groups.select(F.col("node").alias("conv"), "d", "convs", ((F.col("convs") - 1) * F.col("last_chars")).alias("saved"))

    parents = nodes.select("conv", (F.col("d") - 1).alias("d")).join(paths.select("conv", "d", F.col("node").alias("parent")), ["conv", "d"]) \
        .select("conv", (F.col("d") + 1).alias("d"), "parent")
    children = parents.groupBy(F.col("parent").alias("conv"), (F.col("d") - 1).alias("d")).agg(F.count("*").alias("children"))
    nodes = stored(nodes.join(parents, ["conv", "d"], "left").join(children, ["conv", "d"], "left").withColumn(
        "leaf", F.col("children").isNull().cast("long")), "trie-nodes")
    totals = _subtree_sums(nodes, paths)
    return nodes.drop("leaf", "saved").join(totals, ["conv", "d"]).join(_ends(paths), ["conv", "d"], "left").select(
        F.col("conv").alias("conv_id"), F.col("d").alias("depth"), F.col("parent").alias("parent_conv_id"), F.col("convs").alias("n_convs"),
        F.coalesce("children", F.lit(0)).alias("n_children"), F.col("leaf").alias("n_leaves"), F.col("saved").alias("saved_chars"),
        F.coalesce("ends", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
