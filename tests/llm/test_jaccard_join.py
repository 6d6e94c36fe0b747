"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from lanewatch.llm import jaccard_join
from lanewatch.llm.jaccard_join import ngram_components
from lanewatch.llm.signature_tree import Forest, link_sets


def sets_of(text, width):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width, percent):
    ids, sets = [r[0] for r in rows], [sets_of(r[1], width) for r in rows]
    forest = Forest(len(rows))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                forest.join(i, j)
    low = {}
    for i, d in enumerate(ids):
        low[forest.root(i)] = min(d, low.get(forest.root(i), d))
    return {d: (len(sets[i]), low[forest.root(i)]) for i, d in enumerate(ids)}


def documents():
    """Invented word lists: copies, chains of edits, a shared passage, and odd texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 4)))
    passage = [word() for _ in range(30)]
    texts = []
    for _ in range(25):
        base = [word() for _ in range(rng.choice([3, 12, 60, 150]))]
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(base))
            base = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                base[rng.randrange(len(base))] = word()
    texts += [" ".join(passage + [word() for _ in range(rng.randint(2, 40))]) for _ in range(40)]
    texts += [None, "", " \n\t", "one", "ONE", "one two", "É é", "a b c", "same " * 500, "same " * 900]
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.mark.parametrize(("width", "percent", "block"), [(4, 85, 512), (5, 80, 7)])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rows = documents()
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, cell string, team int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(docs, width=width, percent=percent).collect()}
    assert got == expected(rows, width, percent)


def test_blocks_of_a_crowded_cell_are_bounded_and_every_pair_meets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 40)
    team = {i: i if i < 200 else 200 for i in range(300)}
    rows = spark.createDataFrame([(1, i, t) for i, t in team.items()] + [(2, 1, 1), (2, 2, 2)], "cell long, id long, team long")
    blocks = {}
    for r in jaccard_join._blocks(rows).collect():
        blocks.setdefault((r.cell, r.block), []).append(r.id)
    assert max(map(len, blocks.values())) <= 80
    met = {(i, j) for (cell, _), ids in blocks.items() if cell == 1 for i in ids for j in ids if team[i] < team[j]}
    assert met == {(i, j) for i in team for j in team if team[i] < team[j]}
    assert [sorted(ids) for (cell, _), ids in blocks.items() if cell == 2] == [[1, 2]]


def test_no_rows_and_repeated_or_null_ids(spark):
    schema = "doc_id long, text string"
    assert ngram_components(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "a b c"), (3, None)]
    got = ngram_components(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in got) == [
        (0, 1, None), (1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 0, 3)]


@pytest.mark.parametrize("seed", range(6))
def test_signature_tree_joins_every_similar_pair(seed):
    rng = np.random.default_rng(seed)
    base = [rng.integers(0, 2**63, 80, dtype=np.uint64) for _ in range(12)]
    sets = []
    for _ in range(150):
        tokens = base[rng.integers(12)].copy()
        edits = rng.integers(0, 14)
        tokens[rng.integers(0, 80, edits)] = rng.integers(0, 2**63, edits, dtype=np.uint64)
        sets.append(np.unique(tokens[: rng.integers(60, 81)]))
    got, want = Forest(150), Forest(150)
    for i, j in link_sets(sets, list(range(150)), 85):
        got.join(i, j)
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(np.intersect1d(a, sets[j]))
            if 100 * common >= 85 * (len(a) + len(sets[j]) - common):
                want.join(i, j)
    assert (got.roots() == want.roots()).all()
