"""Token alignment against a plain comparison of whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

from lanewatch.llm import token_alignment
from lanewatch.llm.token_alignment import Vocabularies, align_tokenizers

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(words, texts):
    """Per text, its tokens' groups and links, from one call of each tokenizer on the whole text."""
    found = []
    for text in texts:
        a = words.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = words.b.encode(text) if text else []
        if not text or any(b"".join(t[i] for i in ids) != (" " + text).encode() for t, ids in ((words.a_bytes, a), (words.b_bytes, b))):
            found.append((0, 0, [], []))
            continue
        ends = []
        for tokens, ids in ((words.a_bytes, a), (words.b_bytes, b)):
            at = 0
            ends.append([at := at + len(tokens[i]) for i in ids])
        both = sorted(set(ends[0]) & set(ends[1]))
        groups = [([i for i, e in zip(a, ends[0]) if low < e <= high], [i for i, e in zip(b, ends[1]) if low < e <= high])
                  for low, high in zip([0, *both], both)]
        links = [(i, j) for i, e in zip(a, ends[0]) for j, f in zip(b, ends[1]) if e == f]
        found.append((len(a), len(b), groups, links))
    return found


def expected(rows):
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        found = plain(Vocabularies(a.read(), b.read()), [t or "" for _, t in rows])
    counts = Counter(link for f in found for link in f[3])
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    out = []
    for (doc, _), (n_a, n_b, groups, links) in zip(rows, found):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out.append((doc, n_a, n_b, len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links),
                    sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if n_a else ""))
    return out


def texts():
    """Invented texts with odd white space, letters of several scripts and names of special tokens."""
    rng = random.Random(3)
    pieces = ["the", "don't", "street", "é", "漢字", "😀", "12345", "\n", "\n\n", "\t", " ", "  ", "   ", "　", "\xa0", "<s>", "<|endoftext|>", "a\x1c", "Straße", "...", "\r\n"]
    mixed = ["".join(rng.choice(pieces) + rng.choice(["", " ", " "]) for _ in range(rng.randint(1, 60))) for _ in range(400)]
    return [None, "", " ", "  ", "a ", " a", "a  \n  b", "▁ is a block", "é", "\x00", "<0x41>", "again and again", "again and again", "word " * 5000, *mixed]


def test_measures_equal_those_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "_REMEMBERED", 50)
    rows = list(enumerate(texts())) + [(None, "no id"), (3, "repeated id"), (3, "repeated id")]
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, n_a int, digest string")
    got = align_tokenizers(docs, *FILES)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected(rows), key=str)


def test_no_documents(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
