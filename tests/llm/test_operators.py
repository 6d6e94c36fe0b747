"""Text operators on small invented tables, against plain statements of their results."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from lanewatch.llm import metric_join
from lanewatch.llm.boosted_trees import fit_boosted_trees
from lanewatch.llm.compression import score_toxicity
from lanewatch.llm.language import identify_language
from lanewatch.llm.metric_join import near_vectors
from lanewatch.llm.packing import WordTokens, pack_documents
from lanewatch.llm.prefix_bpe import SPLIT, PrefixEncoder, TextEncoder, encode_texts
from lanewatch.llm.quality import score_quality
from lanewatch.llm.sharding import difference, shard_documents
from lanewatch.llm.signature_tree import Forest
from lanewatch.llm.warc import assemble, page_records, parse_archive, read_records, write_archives
from lanewatch.llm.wrappers import extract_pages, infer_wrapper

DOCS = "doc_id long, text string, lang string, source string, score int"
ODD = [None, "", " \n", "a", "Ünï çødé 漢字 😀", "same words " * 3000, "x\x1cy\tz", "twice", "twice", "<|endoftext|> don't"]


def table(spark, texts, langs=None):
    return spark.createDataFrame([(i, t, langs[i] if langs else None, "s", 1) for i, t in enumerate(texts)], DOCS)


def labels(spark, rows, name):
    return spark.createDataFrame(rows, f"doc_id long, {name} int")


def invented(rng, letters, n):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_encoding_equals_the_reference_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoder = PrefixEncoder.from_file(path)
    known = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=encoder.ranks, special_tokens={})
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("abcdé \n!1漢😀\t'") for _ in range(200)) for _ in range(50)]
    assert [TextEncoder(encoder).encode(t or "") for t in texts] == [known.encode_ordinary(t or "") for t in texts]
    for row in encode_texts(table(spark, texts), path).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == known.encode_ordinary(text)
        assert row.n_tokens == len(row.ids) and row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    piece = b"unbelievably"
    entries = encoder.last_tokens(piece)
    edited = piece[:5] + b"Q" + piece[6:]
    assert encoder.last_tokens(edited, entries[:5]) == encoder.last_tokens(edited)
    assert encoder.read(entries, 7) == known.encode_ordinary("unbelie")


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = ODD + [invented(random.Random(i), "abcdefg", 5 + i % 40) for i in range(400)]
    rows = shard_documents(table(spark, texts), 4).collect()
    assert len(rows) == len(texts) and all(r.size == len((texts[r.doc_id] or "").encode()) + 1 for r in rows)
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    homes = defaultdict(set)
    for r in rows:
        homes[texts[r.doc_id]].add(r.shard)
    assert all(len(s) == 1 for s in homes.values())
    assert shard_documents(table(spark, [])).count() == 0


def test_differencing_keeps_every_load():
    rng = np.random.default_rng(2)
    loads = [[int(x), 0, 0] for x in rng.integers(1, 1000, 300)]
    total, places = difference(loads)
    again = [0, 0, 0]
    for load, place in zip(loads, places, strict=True):
        assert sorted(place) == [0, 1, 2]
        for x, slot in zip(load, place, strict=True):
            again[slot] += x
    assert again == total and max(total) - min(total) <= 5


def test_packing_places_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    marks = ["<|ENDOFTEXT|>", "a<|endoftext|>B", "Word <|EndOfText|>, Word", "<|startoftext|> <|STARTOFTEXT|>"]
    texts = ODD + marks + [invented(random.Random(i), "abcdefg", i * 3) for i in range(60)]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(table(spark, texts).coalesce(1), path, window=256).collect():
        pieces[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    tokenizer = Tokenizer.from_file(path)
    for doc, text in enumerate(texts):
        joined = [i for start, ids in sorted(pieces[doc]) for i in ids]
        assert joined == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    ends = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        ends.append(at)
    assert max(ends) <= 256 and sum(e < 256 for e in ends) <= 1


def test_plain_words_are_not_normalised_one_by_one():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens, rng = WordTokens(tokenizer.to_str()), random.Random(4)
    calls = []

    class Counted:
        def encode(self, text, **options):
            calls.append(text)
            return tokenizer.encode(text, **options)

    tokens.tokenizer = Counted()
    plain = invented(rng, "abcdefghijklmnopqrstuvwxyzßàéîõüÿ", 3000).replace("a ", "a, ").replace("b ", "b.*** ").replace("é ", "é! ")
    # Made up for this test: words that need the tokenizer's normalisation or splitting.
    mixed = " ".join("".join(rng.choice("aest'lÉÜßéñ\u0301İΣςж漢1-.,<|>«\t\x1c") for _ in range(rng.randint(1, 6))) for _ in range(3000))
    for text, most in ((plain, 5), (mixed, 3000)):
        calls.clear()
        ids = np.frombuffer(tokens.encode(text), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert len(calls) <= most


def test_quality_counts_and_verdict(spark):
    rng = random.Random(3)
    good = [invented(rng, "abcdefghij", 120) for _ in range(150)]
    bad = [" ".join(w + "$$$" for w in invented(rng, "abcdefghij", 120).split()) for _ in range(150)]
    texts = [*good, *bad, None, "", "a b c\na b c\n \n#", "a b c d " * 40]
    docs = table(spark, texts)
    learned = labels(spark, [(i, int(i < 150)) for i in range(0, 300, 2)], "quality")
    got = {r.doc_id: r for r in score_quality(docs, docs, learned).collect()}
    assert all(got[i].kept == (i < 150) for i in range(300))
    assert tuple(got[302])[1:7] == (7, 7, 1, 1, 6, True)
    assert got[303].n_repeat_words == 160 and got[303].base_failed
    assert tuple(got[300])[1:7] == tuple(got[301])[1:7] == (0, 0, 0, 0, 0, True)
    assert score_quality(table(spark, []), docs, learned).count() == 0
    assert score_quality(docs, docs, learned.limit(0)).where("kept").count() == 300


def test_trees_keep_their_constraints():
    rng = np.random.default_rng(0)
    x = rng.random((2000, 2))
    y = ((x[:, 0] + np.sin(9 * x[:, 1]) / 3 + rng.normal(0, 0.2, 2000)) > 0.5).astype(float)
    model = fit_boosted_trees(x, y, [1, 0])
    grid = np.stack([np.linspace(0, 1, 200), np.full(200, 0.4)], axis=1)
    assert (np.diff(model.predict(grid)) >= -1e-12).all()
    assert ((model.predict(x) > 0.5) == y).mean() > 0.8


def test_languages_and_texts_without_letters(spark):
    rng = random.Random(4)
    texts = [invented(rng, ("abcde", "opqrst")[i % 2], 40) for i in range(80)] + [None, "", "123 !?", "ab"]
    docs = table(spark, texts, [("xx", "yy")[i % 2] for i in range(80)] + [None] * 4)
    got = {r.doc_id: r for r in identify_language(docs, docs.where("doc_id < 40")).collect()}
    assert all(got[i].lang_pred == ("xx", "yy")[i % 2] for i in range(80))
    assert [got[i].lang_pred for i in range(80, 84)] == ["und", "und", "und", "xx"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in identify_language(docs, docs.limit(0)).collect()} == {"und"}


def test_toxic_words_are_found_in_held_out_texts(spark):
    rng = random.Random(5)
    texts = []
    for i in range(300):  # "zonkish" stands for an insult
        words = invented(rng, "abcdefghij", 60).split()
        texts.append(" ".join(words + ["zonkish"] * (i % 3 == 0)))
    docs = table(spark, [*texts, None, ""])
    learned = labels(spark, [(i, int(i % 3 == 0)) for i in range(200)], "toxic")
    got = {r.doc_id: r for r in score_toxicity(docs, docs, learned).collect()}
    assert all(got[i].predicted == int(i % 3 == 0) for i in range(300))
    assert got[300].score == got[301].score < 0.5
    assert {r.score for r in score_toxicity(docs, docs, learned.limit(0)).collect()} == {0.0}


def test_letters_of_late_planes_are_letters(spark):
    docs = table(spark, ["\U00030010\U00031000", "plain words", "\U0001f600"], ["zh", "en", None])
    assert {r.doc_id: r.lang_pred for r in identify_language(docs, docs).collect()} == {0: "zh", 1: "en", 2: "und"}


def test_toxic_words_of_a_rarer_language_are_found(spark):
    rng = random.Random(8)
    texts, toxic = [], []
    for i in range(600):  # invented insults: "zonkish" returns whole, "grümpf" only as the start of longer words
        words = invented(rng, "abcdefghij", 60).split()
        if i % 3 == 0:
            words += ["zonkish"] if i % 10 else ["grümpf" + invented(rng, "klmno", 1) for _ in range(3)]
        texts.append(" ".join(words))
        toxic.append(int(i % 3 == 0))
    docs = table(spark, texts)
    got = {r.doc_id: r.predicted for r in score_toxicity(docs, docs, labels(spark, list(enumerate(toxic))[:400], "toxic")).collect()}
    assert [got[i] for i in range(600)] == toxic


@pytest.mark.parametrize("block", [2048, 5])
def test_vector_links_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(metric_join, "BLOCK", block)
    rng = np.random.default_rng(6)
    base = rng.normal(size=(12, 8))
    vectors = [(base[rng.integers(12)] + rng.normal(size=8) * rng.choice([0, 0.05, 0.2])).astype(np.float32).tolist() for _ in range(200)]
    vectors += [None, [], [0.0] * 8, [float("nan")] * 8, [None, 1.0], [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v, None if i % 50 == 7 else i % 2) for i, v in enumerate(vectors)]
    rows[-1] = (*rows[-1][:2], rows[-2][2])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in
           near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), pivots=6).collect()}
    forest, links = Forest(len(rows)), [0] * len(rows)
    unit = {i: np.array(v, float) / np.linalg.norm(v) for i, v, x in rows if x is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    for i in unit:
        for j in unit:
            if i < j and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.98:
                forest.join(i, j)
                links[i] += 1
                links[j] += 1
    assert got == {i: (links[i], forest.root(i), forest.root(i) == i) for i in range(len(rows))}


def test_both_sides_of_a_crowded_vector_cell_are_split(spark, monkeypatch):
    monkeypatch.setattr(metric_join, "BLOCK", 20)
    rows = [("a", 2, 0, i < 100, i, 1, [1.0, float(i)]) for i in range(300)]
    placed = spark.createDataFrame(rows, "label string, size int, cell int, native boolean, id long, copies long, v array<double>")
    pairs = defaultdict(lambda: ([], []))
    for r in metric_join._block_pairs(placed, ["label", "size", "cell"]).collect():
        pairs[r.part, r.against][r.asks].append(r.id)
    assert max(len(side) for pair in pairs.values() for side in pair) <= 50
    assert sorted((i, j) for others, asking in pairs.values() for i in asking for j in others) == [(i, j) for i in range(100) for j in range(300)]


@pytest.mark.parametrize(("block", "copied"), [(1000, False), (60, True)])
def test_vectors_are_copied_only_between_cells_of_crowded_labels(spark, monkeypatch, block, copied):
    monkeypatch.setattr(metric_join, "BLOCK", block)
    placed, deal = [], metric_join._block_pairs
    monkeypatch.setattr(metric_join, "_block_pairs", lambda rows, cell: placed.append(rows) or deal(rows, cell))
    vectors = np.random.default_rng(3).normal(size=(300, 16)).tolist()
    rows = spark.createDataFrame([(i, v, int(i < 250)) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    assert near_vectors(rows).count() == 300
    lies_in = {r.id: r["count"] for r in placed[0].groupBy("id", "label").count().collect() if r.label == "1"}
    assert len(lies_in) == 250 and (max(lies_in.values()) > 1) == copied
    assert placed[0].where("label = '0'").count() == 50


def test_vectors_with_repeated_rows_and_ids(spark):
    high = 2**60 + 1
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0), (3, [0.0, 1.0], 0), (3, [0.0, 1.0], 1), (4, [0.01, 1.0], 1),
            (high, [-1.0, 0.0], 0), (high + 1, [-2.0, 0.0], 0), (5, [1.0, 0.0], None), (6, None, 0), (7, [], 0), (None, [1.0, -1.0], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert sorted(tuple(r) for r in near_vectors(vectors).collect()) == [
        (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 1, 3, True), (3, 1, 3, True), (4, 1, 3, False), (5, 0, 5, True),
        (6, 0, 6, True), (7, 0, 7, True), (high, 1, high, True), (high + 1, 1, high, False)]
    assert near_vectors(vectors.limit(0)).count() == 0


def test_archives_return_every_page(spark, scratch_dir):
    pages = [None, "", "<p>é</p>", "<p>é</p>", "long\r\n\r\nWARC/1.1\r\n" * 9000, "x" * 40_000]
    rows = spark.createDataFrame([(i, f"http://h/{i}" if i else None, h) for i, h in enumerate(pages)], "page_id long, url string, html string")
    write_archives(rows, scratch_dir + "/archive", segment_bytes=10_000)
    got = {int(r.id.split(":")[-1]): r for r in assemble(read_records(spark, scratch_dir + "/archive")).collect()}
    assert len(got) == 6 and all(r.complete for r in got.values())
    assert {i: r.payload_bytes for i, r in got.items()} == {i: len((h or "").encode()) for i, h in enumerate(pages)}
    assert [got[i].type for i in range(6)] == ["revisit", "response", "revisit", "response", "response", "response"]
    assert got[2].refers_to == "urn:page:3" and bytes(got[4].payload) == pages[4].encode()


def test_rows_that_share_a_page_id_keep_their_own_records(spark, scratch_dir):
    rows = [(7, "u", "a" * 30_000), (7, "u", "a" * 30_000), (7, "u", "b" * 25_000), (None, None, "c" * 20_000), (None, None, "short"), (1, "v", "a" * 30_000)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch_dir + "/shared", segment_bytes=10_000)
    got = assemble(read_records(spark, scratch_dir + "/shared")).collect()
    assert all(r.complete for r in got) and len({r.id for r in got}) == len(rows)
    assert sorted((r.id.split(":")[-1], r.payload_bytes, r.type) for r in got) == [
        ("1", 30_000, "revisit"), ("7", 25_000, "response"), ("7", 30_000, "response"), ("7", 30_000, "response"),
        ("None", 5, "response"), ("None", 20_000, "response")]


def test_a_missing_segment_is_reported(spark):
    parts = [parse_archive(r)[0] for r in page_records("urn:page:1", None, b"y" * 500, None, 200, 100)]
    schema = "type string, id string, uri string, digest string, refers_to string, segment int, origin string, total long, block binary"
    whole = lambda rows: assemble(spark.createDataFrame(rows, schema)).collect()
    assert [r.complete for r in whole(parts[::-1])] == [True]
    assert [r.complete for r in whole([parts[0], parts[-1]])] == [False]


def test_article_without_its_surroundings(spark):
    def page(i, body):  # an invented site template around each article
        return (f'<html><head><title>T{i}</title><script>"<p>no</p>"</script></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy {i}</div>'
                f'<article><h1>Head &amp; {i}</h1>{body}</article><div id="comments"><p>me too</p></div><footer>&copy; site</footer></body></html>')

    bodies = ["<p>one\n two</p><p>three", "<p>a<b>b</b> c</p>" * 2, ""]
    rows = [(i, "http://h.example/x", page(i, b)) for i, b in enumerate(bodies)] + [(3, None, None), (4, "http://h.example/y", "plain &lt;text&gt;")]
    got = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "Head & 0\none two\nthree", 1: "Head & 1\nab c\nab c", 2: "Head & 2", 3: "", 4: "plain <text>"}
    marks = [m for _, _, _, m in infer_wrapper([r[2] for r in rows[:3]])]
    assert "+" in marks or "?" in marks


def test_pages_without_article_marks_keep_their_text_and_lose_the_template(spark):
    page = ('<body class="has-sidebar"><div class="wrap"><h1>Headline {0}</h1><div class="box">Read our paper</div>'
            '<div class="content">' + "long text {0} " * 30 + "</div></div></body>")
    teaser = '<body><article class="post comments-open">short {0}</article><div class="story">' + "other story {0} " * 30 + "</div></body>"
    rows = [(i, f"http://h/{i}", (teaser if i > 20 else page).format(i)) for i in range(24)]
    got = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Headline {i}\n" + " ".join([f"long text {i}"] * 30) for i in range(21))
    assert all(got[i] == f"short {i}\n" + " ".join([f"other story {i}"] * 30) for i in range(21, 24))
