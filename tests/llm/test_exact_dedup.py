"""Exact deduplication of a growing folder, also when different texts share a digest."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lanewatch.llm import hot_keys
from lanewatch.llm.exact_dedup import find_copies, sha256
from lanewatch.llm.hot_keys import attach

ROWS = [(1, "one"), (2, "two"), (3, "one"), (4, None), (5, ""), (6, "Two"), (7, "one "), (8, "é"), (9, "é"), (10, "long " * 50_000), (11, "long " * 50_000)]


def expected(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[text or ""].append(doc)
    return {(doc, max(groups[text or ""]), len(groups[text or ""])) for doc, text in rows}


def add(spark, rows, path):
    spark.createDataFrame([(*r, 0, "own") for r in rows], "doc_id long, text string, copies int, keep string").write.mode("append").parquet(path)


@pytest.mark.parametrize("digest", [sha256, lambda text: F.substring(sha256(text), 1, 1) == F.lit(b"never").cast("binary")])
def test_copies_in_files_that_arrive_later(spark, scratch_dir, digest):
    # The second digest is made up: it is the same for all texts.
    one = digest if digest is sha256 else lambda text: digest(text).cast("string").cast("binary")
    path, folder = f"{scratch_dir}/documents", f"{scratch_dir}/work"
    add(spark, ROWS, path)
    for later in ([], [(20, "two"), (21, "new"), (0, "one")]):
        if later:
            add(spark, later, path)
        found = find_copies(spark, path, folder, digest=one, files_per_batch=2).collect()
        rows = ROWS + later
        assert {(r.doc_id, r.keep_id, r.copies) for r in found} == expected(rows) and len(found) == len(rows)
        assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_repeated_and_null_ids(spark, scratch_dir):
    add(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (2, "c")], f"{scratch_dir}/documents")
    found = find_copies(spark, f"{scratch_dir}/documents", f"{scratch_dir}/work").collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.copies, r.kept) for r in found) == [
        (0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, False), (1, 1, 3, True), (2, 2, 1, True)]


def test_no_documents(spark, scratch_dir):
    add(spark, [], f"{scratch_dir}/documents")
    assert find_copies(spark, f"{scratch_dir}/documents", f"{scratch_dir}/work").count() == 0


def test_hot_and_rare_keys_get_their_groups(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "SHARE", 4)
    rows = spark.range(100).selectExpr("id", "case when id < 50 then -1 else id div 3 end as k")
    groups = rows.groupBy("k").agg(F.count("*").alias("n"), F.max("id").alias("top"))
    assert sorted(map(tuple, attach(rows, groups, ["k"], "n").select("id", "k", "n", "top").collect())) == sorted(
        map(tuple, rows.join(groups, "k").select("id", "k", "n", "top").collect()))
