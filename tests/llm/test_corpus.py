"""Each corpus operator against a plain version of its rule, on small made-up rows."""

import os
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pagewright.llm import language, lines, near, neighbours, packing, pieces, quality, repeats, secrets, shards
from pagewright.llm.components import components
from pagewright.llm.tokens import WordCachingEncoder, default_ranks, read_ranks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up rows with nulls, empty texts, ties, repeated rows and columns whose names operators use inside.
LONG = " ".join(f"word{i}" for i in range(300))
ROWS = [
    (1, LONG, "s"), (2, LONG, "s"), (3, LONG.replace("word7 ", "other "), "s"), (4, None, None), (5, "", ""),
    (6, "Die tz.", "t"), (7, "a  b\n\nline\nline\n", "t"), (7, "a  b\n\nline\nline\n", "t"), (8, "x" * 9000, "t"),
    (9, 'é token = "abcdefgh1" ' + "0f" * 20, "t"), (10, " ".join(["one two three four five six seven eight"] * 5), "t"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, text, "en", source, 0, "m", "h") for i, text, source in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_lines string, id string")


def _rows(df):
    return [(r.doc_id, r.text or "") for r in df.select("doc_id", "text").collect()]


def test_repeats_equal_a_search_for_every_string(odd_docs):
    first = {}
    rows = [(i, t.encode()) for i, t in _rows(odd_docs)]
    for i, data in rows:
        for p in range(len(data) - 49):
            first[data[p : p + 50]] = min(i, first.get(data[p : p + 50], i))
    want = []
    for i, data in rows:
        gone = {q for p in range(len(data) - 49) if first[data[p : p + 50]] < i for q in range(p, p + 50)}
        kept = bytes(b for q, b in enumerate(data) if q not in gone)
        want.append((i, len(data), len(gone), sum(q - 1 not in gone for q in gone), sha256(kept).hexdigest()))
    got = repeats.drop_repeats(odd_docs).drop("kept").collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert repeats.drop_repeats(odd_docs.limit(0)).count() == 0


def test_few_stretches_stand_for_all_passages():
    noise = np.random.default_rng(1).integers(97, 123, 20_000).astype(np.uint8)
    for data, most in ((noise, len(noise) // 14), (np.full(9000, 45, np.uint8), 9000 // 31 + 1), (noise[:50], 1), (noise[:49], 0)):
        anchor, first, last = repeats._anchors(data)
        assert len(anchor) <= most and (last - first < 31).all()
        assert [s for a, b in zip(first, last, strict=True) for s in range(a, b + 1)] == list(range(len(data) - 49))
    whole, part = (dict(zip(f.tolist(), a.tolist(), strict=True)) for a, f, _ in map(repeats._anchors, (noise, noise[1000:2000])))
    assert {f + 1000: a for f, a in part.items() if f}.items() <= whole.items()  # wherever a passage stands


def test_shards_are_gapless_contiguous_and_even(odd_docs):
    rows = sorted(map(tuple, shards.balanced_shards(odd_docs, 3).select("doc_id", "size", "shard", "slot").collect()))
    assert [r[2] for r in rows] == sorted(r[2] for r in rows) and len(rows) == odd_docs.count()
    for shard in {r[2] for r in rows}:
        assert sorted(r[3] for r in rows if r[2] == shard) == list(range(sum(r[2] == shard for r in rows)))
    target, largest = sum(r[1] for r in rows) / 3, max(r[1] for r in rows)
    assert all(abs(sum(r[1] for r in rows if r[2] == s) - target) <= largest for s in range(3))
    assert shards.balanced_shards(odd_docs.limit(0), 3).count() == 0


def test_a_small_last_document_stays_in_the_last_shard(spark):
    docs = spark.range(801).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 800, F.repeat(F.lit("x"), 1_000_000)).alias("text"))
    found = {r.doc_id: r.shard for r in shards.balanced_shards(docs, 40).collect()}
    assert found == {i: min(i // 20, 39) for i in range(801)}


def test_neighbours_equal_a_full_search_on_one_part(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 8)).astype(np.float32)
    vectors[7] = vectors[3]
    bad = [(100, None), (101, [0.0] * 8), (102, [float("nan")] * 8), (103, [None] * 8), (104, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + bad, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(table.union(table.limit(3)), F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    scores = vectors.astype(float) @ vectors.astype(float).T
    want = {q: sorted((i for i in range(60) if i != q), key=lambda i: (-round(scores[q, i], 9), i))[:5] for q in (0, 20, 40)}
    assert got == want
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_balanced_parts_keep_clusters(spark):
    x = np.concatenate([np.random.default_rng(2).normal(c, 0.05, (100, 2)) for c in ([1, 0], [0, 1])])
    part = neighbours.balanced_parts(neighbour_graph := neighbours.neighbour_graph(x, 5), 2)
    assert len(neighbour_graph) == 200 and set(np.bincount(part, minlength=2)) <= set(range(85, 116))


def test_packing_round_trip(odd_docs):
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(default_ranks().replace(".tiktoken", ".json"))
    texts = [t for _, t in _rows(odd_docs)] + ["a \n b", "  x", "don't  \t", "<|endoftext|>", "a <|endoftext|>b <|endoftext|>", "中文 🙂"]
    encoded = WordCachingEncoder(read_ranks(default_ranks())).encode(texts)
    assert [np.frombuffer(e, "<u4").tolist() for e in encoded] == [plain.encode(t, add_special_tokens=False).ids for t in texts]

    capacity = packing.Capacity(512, 4, 512 * 512)
    packed = packing.pack(packing.token_pieces(odd_docs, default_ranks(), 512), capacity).collect()
    by = {}
    for r in packed:
        by.setdefault(r.sequence_id, []).append(r)
    for group in by.values():
        group.sort(key=lambda r: r.offset)
        assert [r.offset for r in group] == np.cumsum([0, *(r.length for r in group)])[:-1].tolist()
        assert sum(r.length for r in group) <= 512 and len(group) <= 4
    want = Counter((i, len(plain.encode(t, add_special_tokens=False).ids) + 1) for i, t in _rows(odd_docs))
    copies = Counter(r.doc_id for r in packed if r.piece == 0)
    totals = Counter()
    for r in packed:
        totals[r.doc_id] += r.length
    assert Counter({(i, totals[i] // n): n for i, n in copies.items()}) == want


def test_language_accuracy_and_rejection(spark):
    words = {"en": "the house and this that with from have".split(), "de": "das haus und nicht diese mit wird haben".split()}
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(words[lang], 40)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    docs = spark.createDataFrame(rows + [(900, None, "en"), (901, "12 ²½ %", "en"), (902, "", None)], "doc_id long, text string, lang string")
    known = language.learn_languages(docs.where(language.learnable()))
    found = docs.withColumn("p", language.predict_language(F.col("text"), known)).withColumn("sure", language.confident(F.col("p"))).collect()
    assert all(r.p.lang == r.lang and r.sure and 0 <= r.p.margin <= 1 for r in found if r.doc_id < 900)
    assert all(r.p.lang == "und" and not r.sure for r in found if r.doc_id >= 900)
    assert language.learn_languages(docs.limit(0)) == {}
    long = spark.createDataFrame([(i, "la maison et les avec pour dans " * 700, "fr") for i in range(3)], docs.schema)
    assert set(language.learn_languages(docs.union(long))) == {"en", "de", "fr"}


def test_secrets_equal_regular_expressions(spark, odd_docs):
    # Made-up credentials and near misses.
    parts = ["token", "=", ":", " ", '"', "API_key", "\n", "é", "a" * 9, "0f" * 17, "AKIA", "ABCD1234WXYZ", "."]
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(parts, 12)) for _ in range(2000)]
    for text, spans in secrets._scanned(texts):
        want = []
        for k, (pattern, least) in enumerate(((secrets.BASE_RULES[0].pattern, 8), ("AKIA[A-Z0-9]+", 16), ("[0-9a-f]+", 32))):
            for m in re.finditer(pattern, text, re.ASCII | (re.IGNORECASE if not k else 0)):
                if len(m.group(0 if k else 2)) >= least:
                    want.append((m.start(), k, m.end()))
        assert [s for s in spans if s[1] < 3] == sorted(want)
    masked = {r.doc_id: r.t for r in odd_docs.select("doc_id", secrets.mask_secrets(F.col("text")).alias("t")).collect()}
    assert masked[9] == 'é [assign]" [hex]' and masked[4] is None and masked[5] == ""


def test_boilerplate_lines(spark, odd_docs):
    pages = spark.createDataFrame([(i, f"menu \nown {i}\n\nmenu", "a") for i in range(6)] + [(9, "menu", "b"), (10, None, "a")], "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in lines.drop_boilerplate(pages, max_ratio=0.5).collect()}
    assert got == {i: (f"own {i}\n", 4, 2) for i in range(6)} | {9: ("menu", 1, 0), 10: (None, 0, 0)}
    out = lines.drop_boilerplate(odd_docs)
    assert out.count() == odd_docs.count() and out.columns == [*odd_docs.columns, "_n_lines", "n_dropped"]


def test_copies_of_a_document_are_no_boilerplate(spark):
    """A third of the made-up pages copies one document exactly, a third another with one word changed."""
    rng = np.random.default_rng(3)
    prose = lambda: [[f"w{x}" for x in rng.integers(0, 5000, 12)] for _ in range(15)]
    exact, near_copy, rows = prose(), prose(), []
    for i in range(120):
        page = [list(line) for line in (exact, near_copy)[i % 3]] if i % 3 < 2 else prose()
        if i % 3 == 1:
            page[int(rng.integers(0, 15))][int(rng.integers(0, 12))] = f"changed{i}"
        rows.append((i, "\n".join(["home news contact", *map(" ".join, page)]), "en", "s", 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    bare = {r[0]: r[1].split("\n", 1)[1] for r in rows}
    assert dict(_rows(lines.drop_boilerplate(docs))) == bare
    left = corpus_pipeline.without_near_copies(spark, corpus_pipeline.without_boilerplate(spark, docs, ""), "")
    assert dict(_rows(left)) == {i: text for i, text in bare.items() if i < 2 or i % 3 == 2}


def test_pages_that_are_mostly_boilerplate_lose_it(spark):
    rng = np.random.default_rng(4)
    menu = "\n".join(f"menu entry {i} of this site" for i in range(12))
    for own in (1, 5, 40):
        bodies = [" ".join(f"w{x}" for x in rng.integers(0, 5000, own)) for _ in range(200)]
        pages = spark.createDataFrame([(i, f"{menu}\n{body}", "s") for i, body in enumerate(bodies)], "doc_id long, text string, source string")
        assert dict(_rows(lines.drop_boilerplate(pages))) == dict(enumerate(bodies))


def test_quality_measures_and_ablation(odd_docs):
    want = []
    for i, text in _rows(odd_docs):
        words, seen = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[a : a + 8]) for a in range(len(words) - 7)]
        count = Counter(windows)
        covered = {b for a, w in enumerate(windows) if count[w] > 1 for b in range(a, a + 8)}
        want.append((i, len(words), sum(map(len, words)), len(seen) - len(set(seen)), len(covered)))
    ledger = quality.quality_ledger(odd_docs)
    assert sorted(map(tuple, ledger.select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words").collect())) == sorted(want)
    failed = {r.rule: r.n_failed for r in quality.ablation(ledger, "base").collect()}
    assert failed == {"few_words": sum(w[1] < 20 for w in want), "repeated_passages": sum(100 * w[4] > 30 * w[1] for w in want)}


def test_segmentations_are_the_best_of_all():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = pieces.PieceModel(file.read(), 3)

    def every(text):
        if not text:
            return [0.0]
        out = []
        for b in range(1, len(text) + 1):
            score = model.plain[text[:b]][1] if text[:b] in model.plain else model.fallback * len(text[0].encode()) if b == 1 else None
            out += [] if score is None else [score + rest for rest in every(text[b:])]
        return out

    for text in ("the cat", " a  b", "▁é\n x", "", "ontion, th"):
        ids, ranked = model.encode(text)
        assert model.decode(ids.tolist()) == text
        assert np.allclose([score for score, _ in ranked], sorted(every(" " + text), reverse=True)[:3])


def test_near_duplicates_equal_all_pairs(spark, odd_docs):
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(w if rng.random() > 0.02 else f"z{rng.integers(9)}" for w in base) for _ in range(40)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    sets = {}
    for i, text in _rows(docs):
        words = WORD.findall(text.lower())
        sets[i] = {tuple(words[a : a + 3]) for a in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near.near_duplicates(docs, k=3, percent=90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets} and len(got) == docs.count()
    assert sorted(r.doc_id for r in near.without_near_duplicates(odd_docs).collect()) == [1, 4, 5, 6, 7, 8, 9, 10]
    unnamed = odd_docs.where("doc_id IN (1, 4)").withColumn("doc_id", F.lit(None).cast("long"))
    left = near.without_near_duplicates(odd_docs.union(unnamed)).collect()
    assert sorted(r.doc_id or 0 for r in left) == [0, 0, 1, 4, 5, 6, 7, 8, 9, 10]


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 40).selectExpr("id AS a", "id + 1 AS b")
    assert {(r.node, r.component) for r in components(chain).collect()} == {(i, 1) for i in range(1, 41)}


def test_sketches_never_tell_similar_sets_apart():
    rng = np.random.default_rng(9)
    for n in (1, 12, 64, 65, 900):
        base = rng.integers(0, 1 << 61, n, np.uint64)
        for change in range(0, n // 9 + 1, max(1, n // 40)):
            other = np.concatenate([base[change:], rng.integers(0, 1 << 61, change // 2, np.uint64)])
            both, union = len(np.intersect1d(base, other)), len(np.union1d(base, other))
            unrelated = rng.integers(0, 1 << 61, n, np.uint64)
            sets = [np.unique(s) for s in (base, other, unrelated)]
            found = near._paired(np.array([len(s) for s in sets]), [near._sketch(s) for s in sets], 80)
            assert found[:2].all() or 100 * both < 80 * union
            assert n < 64 or not found[2]


def test_segmenting_a_table_keeps_every_row(odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = pieces.PieceModel(file.read(), 3)
    got = pieces.segment_texts(odd_docs, path).collect()
    assert sorted((r.doc_id, model.decode(r.ids)) for r in got) == sorted(_rows(odd_docs)) and all(r.round_trip for r in got)
    for r in got:
        for other in r.alternatives:
            ids, moved = list(r.ids), 0
            for c in other.changes:
                ids[c["at"] + moved : c["at"] + moved + c.replaced] = c.ids
                moved += len(c.ids) - c.replaced
            assert other.score <= r.score and model.decode(ids) == model.decode(r.ids)
    assert pieces.segment_texts(odd_docs.limit(0), path).count() == 0
