"""Exact similarity join of documents on their word n-grams.

Two documents link when the Jaccard similarity of their sets of n-grams reaches
a threshold. The join returns each document's connected component.

1. Documents with equal sets collapse into one representative.
2. All n-grams get one global order, rare ones first. Sets that are similar
   enough must share an n-gram among the first few of each (how many follows
   from the threshold alone), so those route documents into cells.
3. Each document first meets the others in the cell of its rarest shared
   n-gram. This joins most groups of near copies in a single cheap pass.
4. Cells whose documents still lie in different groups are searched in full.

Within a cell a signature tree finds the pairs to compare; only documents in
such pairs are compared by their whole texts. A crowded cell is dealt
into buckets, and each pair of buckets is searched on its own; documents of its
largest group only meet the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.llm.components import connected_components
from lanewatch.llm.folding import folded, maybe_in
from lanewatch.llm.signature_tree import link_sets, may_link, signature
from lanewatch.llm.storage import stored
from lanewatch.llm.words import grouped, mix, shingles, words_of
from lanewatch.session import small_batches

# The n-gram frequency sketch has two to this power counters.
SKETCH_BITS = 20
# Least number of bits of the set signature that each document carries while cells are narrowed; large sets have more.
SIGNATURE_BITS = 2048
# Documents that one task compares with each other at a time.
BLOCK = 512


def _text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
    return grouped(rows, lambda row: len(row[-1]))


def _frequency_order(texts: DataFrame, width: int) -> np.ndarray:
    """A coarse rank of how often the n-grams of each hash bucket occur.

    Counts cover all documents. The result has one byte per bucket, whatever
    the number of documents.
    """

    def count(total, batches):
        for group in _text_groups(batches):
            grams, _ = shingles(words_of([r[-1] for r in group], lower=True), width)
            total += np.bincount((grams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(total))

    counts = folded(texts.select("text"), 1 << SKETCH_BITS, count, np.add)
    return np.minimum(127, 4 * np.log2(1 + counts)).astype(np.uint8)


def _profiles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: set size, a 128-bit hash of the set, and its routing n-grams."""
    order = texts.sparkSession.sparkContext.broadcast(_frequency_order(texts, width))

    def profile(batches):
        for group in _text_groups(batches):
            grams, bounds = shingles(words_of([r[-1] for r in group], lower=True), width)
            size, one, two, bitmap, routes = [], [], [], [], []
            for i in range(len(group)):
                own = np.unique(grams[bounds[i] : bounds[i + 1]])
                n = len(own)
                size.append(n)
                one.append(int(own.sum(dtype=np.uint64).astype(np.int64)))
                two.append(int(mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).astype(np.int64)))
                bitmap.append(signature(own, max(SIGNATURE_BITS, 1 << (n - 1).bit_length() if n else 0)).tobytes())
                # A similar set shares at least percent% of these n tokens.
                first = n - -(-percent * n // 100) + 1 if n else 0
                rank = order.value[own >> np.uint64(64 - SKETCH_BITS)].astype(np.uint64) if n else own
                key = (rank << np.uint64(56)) | (mix(own) >> np.uint64(8))
                routes.append((np.partition(key, first - 1)[:first] if first < n else key).astype(np.int64))
            flat = pa.array(np.concatenate(routes))
            yield pa.record_batch({
                "id": pa.array([r[0] for r in group], pa.int64()), "size": pa.array(size, pa.int64()),
                "one": pa.array(one, pa.int64()), "two": pa.array(two, pa.int64()),
                "bitmap": pa.array(bitmap, pa.binary()),
                "routes": pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(r) for r in routes]), pa.int32()), flat),
            })

    return texts.mapInArrow(profile, "id long, size long, one long, two long, bitmap binary, routes array<long>")


def _by_cell(rows: DataFrame, handle: Callable[[list[tuple]], list[tuple]], schema: str) -> DataFrame:
    """Run ``handle`` on the rows of each (cell, block) that has several, and return its rows."""
    names = [part.split()[0] for part in schema.split(", ")]

    def search(batches):
        group: list[tuple] = []
        found: list[tuple] = []

        def output():
            return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if group and group[-1][:2] != row[:2]:
                    found += handle(group) if len(group) > 1 else []
                    group = []
                group.append(row)
            if found:
                yield output()
                found = []
        found = handle(group) if len(group) > 1 else []
        if found:
            yield output()

    return rows.repartition("cell", "block").sortWithinPartitions("cell", "block", "id").mapInArrow(search, schema)


def _likely(bitmaps: list[bytes], sizes: np.ndarray, teams: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may link to one of another team, by signatures whose length grows with the set.

    Similar sets have signatures of equal length, or one is twice as long: it is then folded in half.
    """
    lengths, keep = np.array([len(b) for b in bitmaps]), np.zeros(len(sizes), dtype=bool)
    for length in np.unique(lengths).tolist():
        same = lengths == length
        longer = (lengths == 2 * length) & (percent * sizes <= 100 * sizes[same].max())
        at = np.flatnonzero(same | longer)
        folded_maps = [np.bitwise_or.reduce(np.frombuffer(bitmaps[i], dtype=np.uint64).reshape(-1, length // 8), axis=0) for i in at]
        keep[at] |= may_link(np.array(folded_maps), sizes[at], teams[at], percent)
    return keep


def _merged(likely: DataFrame) -> DataFrame:
    """Put cells that share documents together, so that each text is sent and compared once.

    Cells that hang together in more than ``BLOCK`` documents stay as they are.
    """
    first = likely.groupBy("cell", "block").agg(F.min("id").alias("a"))
    whole = connected_components(likely.join(first, ["cell", "block"]).select("a", F.col("id").alias("b")))
    few = whole.groupBy("component").agg(F.count("*").alias("n")).where(F.col("n") <= BLOCK)
    placed = likely.join(whole.join(few, "component").select(F.col("node").alias("id"), "component"), "id", "left")
    apart = F.col("component").isNull()
    return placed.select(F.when(apart, F.col("cell")).otherwise(F.col("component")).alias("cell"),
                         F.when(apart, F.col("block")).otherwise(-1).alias("block"), "id", "team").distinct()


def _cell_links(rows: DataFrame, sets: DataFrame, texts: DataFrame, width: int, percent: int, merge: bool = False) -> DataFrame:
    """Links found within each (cell, block) of ``rows``: columns cell, block, id, team.

    The signatures first narrow the cells to documents that may have a partner;
    only those fetch their texts for the exact comparison.
    """

    def narrow(group: list[tuple]) -> list[tuple]:
        teams = {t: i for i, t in enumerate(dict.fromkeys(r[3] for r in group))}
        keep = _likely([r[5] for r in group], np.array([r[4] for r in group]), np.array([teams[r[3]] for r in group]), percent)
        return [group[i][:4] for i in np.flatnonzero(keep)]

    def links(group: list[tuple]) -> list[tuple]:
        ids, teams = [r[2] for r in group], [r[3] for r in group]
        found = []
        for part in grouped(group, lambda r: len(r[-1])):
            grams, bounds = shingles(words_of([r[-1] for r in part], lower=True), width)
            found += [np.unique(grams[bounds[i] : bounds[i + 1]]) for i in range(len(part))]
        return [(ids[i], ids[j]) for i, j in link_sets(found, teams, percent)]

    signed = rows.join(sets.select("id", "size", "bitmap"), "id").select("cell", "block", "id", "team", "size", "bitmap")
    likely = stored(_by_cell(signed, narrow, "cell long, block long, id long, team long"), "ngram-candidates")
    # Similar documents share many n-grams, so many cells now hold the same few documents.
    one_each = likely.groupBy("cell", "block").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("members")) \
        .groupBy("n", "members").agg(F.min(F.struct("cell", "block")).alias("first")).select("first.*")
    likely = likely.join(one_each, ["cell", "block"], "left_semi")
    if merge:
        likely = stored(_merged(likely), "ngram-candidates")
    texts = texts.where(maybe_in(likely.select("id"))(F.col("id")))
    return _by_cell(likely.join(texts, "id").select("cell", "block", "id", "team", "text"), links, "a long, b long")


def _blocks(rows: DataFrame) -> DataFrame:
    """Deal the rows of each cell (columns cell, id, team) into blocks of about ``BLOCK`` at most.

    A crowded cell is dealt into buckets of half a block, and a block holds two
    of them, so each pair of documents from different teams meets in some block.
    The largest team has buckets of its own, which need not meet each other.
    """
    teams = rows.groupBy("cell", "team").agg(F.count("*").alias("n"))
    half = lambda n: F.ceil(2 * n / BLOCK).cast("int")
    most, crowded = F.col("most.n"), F.col("n") > BLOCK
    cells = teams.groupBy("cell").agg(F.sum("n").alias("n"), F.max(F.struct("n", "team")).alias("most")).where("n > 1").select(
        "cell", F.when(crowded, F.col("most.team")).alias("main"),
        F.when(crowded, half(F.col("n") - most)).otherwise(1).alias("others"),
        F.when(crowded, half(most)).otherwise(0).alias("mains"))
    inside, total = F.coalesce(F.col("team") == F.col("main"), F.lit(False)), F.col("others") + F.col("mains")
    bucket = F.when(inside, F.col("others") + F.pmod(F.xxhash64("id"), F.col("mains"))).otherwise(F.pmod(F.xxhash64("id"), F.col("others")))
    partners = F.when(F.col("others") == 0, F.array().cast("array<int>")).otherwise(
        F.sequence(F.lit(0), F.when(inside, F.col("others")).otherwise(total) - 1))
    met = rows.join(cells, "cell").select("cell", "id", "team", total.alias("total"), bucket.alias("own"), F.explode(partners).alias("other"))
    # Documents of one bucket meet wherever it is paired with another.
    return met.where("own <> other or total = 1").select(
        "cell", "id", "team", (F.least("own", "other") * F.col("total") + F.greatest("own", "other")).alias("block"))


def ngram_components(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose word n-grams are at least ``percent``% alike.

    Words are runs of bytes other than white space, with A-Z folded; a document's
    set holds its distinct runs of ``width`` words, or its whole word sequence
    when that is shorter. Returns one row per input row: the id column, n_shingles
    (the set's size) and component_id (the smallest id reachable over links).

    A null text, or one without words, has an empty set and links with nothing.
    Repeated ids give repeated rows; null ids are kept, with a null component.
    Other columns are ignored, whatever their names.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"),
                        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    profiles = stored(_profiles(texts, width, percent), "ngram-profiles")
    same = ["size", "one", "two"]
    firsts = profiles.where("size > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("id"))
    sets = stored(profiles.join(firsts, ["id", *same], "left_semi"), "ngram-sets")

    routes = sets.select("id", F.explode("routes").alias("cell"))
    shared = routes.groupBy("cell").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("members")
    ).where("n > 1")
    cells = stored(routes.join(shared, "cell"), "ngram-cells")

    homes = cells.groupBy("id").agg(F.max_by("cell", F.struct("n", "cell")).alias("cell")).withColumn("team", F.col("id"))
    spread = homes.groupBy("cell").agg(F.count("*").alias("n"), F.min("id").alias("lead")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = homes.join(spread, "cell").select("cell", "id", "team", F.explode(
        F.when(F.col("id") == F.col("lead"), F.sequence(F.lit(0), blocks - 1))
        .otherwise(F.array(F.pmod(F.xxhash64("id"), blocks).cast("int")))
    ).alias("block"))
    near = stored(_cell_links(placed, sets, texts, width, percent), "ngram-links")
    teams = stored(connected_components(near), "ngram-teams").withColumnsRenamed({"node": "id", "component": "team"})

    # Cells with equal members need one search; those within one team need none.
    one_each = cells.groupBy("n", "members").agg(F.min("cell").alias("cell")).select("cell")
    open_cells = cells.join(one_each, "cell", "left_semi").join(teams, "id", "left").select(
        "cell", "id", F.coalesce("team", "id").alias("team"))
    mixed = open_cells.groupBy("cell").agg(F.min("team").alias("low"), F.max("team").alias("high")).where("low < high")
    rest = stored(open_cells.join(mixed, "cell", "left_semi"), "ngram-open-cells")
    far = _cell_links(_blocks(rest), sets, texts, width, percent, merge=True)
    groups = connected_components(near.union(far)).withColumnsRenamed({"node": "id"})

    labels = firsts.join(groups, "id", "left").select(*same, F.coalesce("component", "id").alias("component"))
    return profiles.select("id", *same).join(labels, same, "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
    )
