"""Encoding, ranked search and clustering against plain versions of their rules, on small made-up rows."""

import os
import random
import re
from hashlib import sha256
from math import floor, log

import numpy as np
import pytest
from tokenizers import Tokenizer

from pagewright.llm import byte_pairs, centroids, search

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoding_equals_the_library_and_decodes_to_the_text(spark):
    library = Tokenizer.from_file(VOCABULARY)
    rng = random.Random(5)
    parts = [*" \n\t", "  ", " ", "　", "​", "\x1c", "\x85", "᠎", "'s", "'", "re", "aaa", " the", "ing", "123", "é", "中文", "🙂", "...", "<|endoftext|>", "<|", "՘", "\0"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(3000)] + [None, "", "x" * 50_000, "ab" * 9000]
    docs = spark.createDataFrame([(i // 2 or None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = byte_pairs.encode_texts(docs, VOCABULARY).collect()
    want = [(i // 2 or None, library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in enumerate(texts)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert byte_pairs.encode_texts(docs.limit(0), VOCABULARY).count() == 0


def _ranked(docs, items, k):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = lambda text: pattern.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    held = [(i, lower(text)) for i, text in docs]
    documents, length = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(lower(text))
    out = []
    for item, found in wanted.items():
        weight = {t: floor(1000 * log((2 * documents + 2) / (2 * sum(t in h for _, h in held) + 1))) for t in found}
        scores = [(sum(weight[t] * (10**9 * h.count(t) // (1000 * h.count(t) + 8 * (10 + 90 * len(h) * documents // length))) for t in found if t in h), i) for i, h in held]
        best = sorted((-s, i) for s, i in scores if s)[:k]
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("block", [7, 1000])
def test_search_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK", block)
    monkeypatch.setattr(search, "FIRST_READ", 2)
    rng = random.Random(7)
    words = ["The", "the", "é", "Été", "x1", "rare", *"abcdefgh"]
    docs = [(i, " ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randrange(30)))) for i in range(300)]
    docs += [(1000 + i, "tie tie, same") for i in range(30)] + [(2000, None), (2001, ""), (2002, "?!")]
    items = [(1, "the rare É"), (2, "tie"), (2, "SAME"), (3, None), (4, "absent"), (5, "a b c d e f g h x1"), (5, "a b c d e f g h x1")]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    got = search.search_documents(table, spark.createDataFrame(items, "item_id long, text string"), k=10)
    assert sorted(map(tuple, got.collect())) == _ranked(docs, items, 10)
    assert search.search_documents(table.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert search.search_documents(table, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_items_beyond_one_pass_take_several(spark, monkeypatch):
    monkeypatch.setattr(search, "PASS_BYTES", 4)
    docs, items = [(i, f"word{i % 5} all") for i in range(20)], [(i, f"word{i}") for i in range(5)]
    got = search.search_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == _ranked(docs, items, 10)


def _clustered(rows, k, rounds):
    kept = [(i, [floor(256 * c) for c in v]) for i, v in rows]
    centres = [v for _, v in sorted(kept, key=lambda r: (sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for last in [False] * rounds + [True]:
        near = [min(range(len(centres)), key=lambda c: (distance(v, centres[c]), c)) for _, v in kept]
        if last:
            return sorted((i, c, distance(v, centres[c]), centres[c]) for (i, v), c in zip(kept, near, strict=True))
        for c in range(len(centres)):
            if own := [v for (_, v), n in zip(kept, near, strict=True) if n == c]:
                centres[c] = [sum(x) // len(own) for x in zip(*own, strict=True)]


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=4) + 3 * (i % 3)).tolist()) for i in range(200)] + [(500, [0.0] * 4), (501, [-0.001] * 4)]
    rows += rows[:20] + [(600 + i, rows[7][1]) for i in range(15)]
    bad = [(900, None), (901, [1.0]), (902, [1.0, None, 1.0, 1.0]), (903, [float("nan")] * 4), (904, [float("inf")] * 4)]
    docs = spark.createDataFrame([(i, v, 0) for i, v in rows + bad], "vec_id long, embedding array<double>, cluster int")
    for k, rounds in ((6, 5), (6, 0), (500, 2)):
        got = centroids.cluster_vectors(docs, k=k, rounds=rounds, dims=4).collect()
        want = _clustered(rows, k, rounds)
        assert sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in got) == want
        assert {r.inertia for r in got} == {sum(w[2] for w in want)}
        assert all(r.cluster_inertia == sum(w[2] for w in want if w[1] == r.cluster) for r in got)
    assert centroids.cluster_vectors(docs.limit(0), dims=4).count() == 0
