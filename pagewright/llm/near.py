"""Exact Jaccard join of word shingles in metric space, and the groups of near copies it gives.

One minus the Jaccard similarity is a metric, so a document's distance to a pivot bounds its distance
to others. On shingles nearly all documents are at distance 1 from each other, where the bound says
nothing; so pivots are chosen where documents can be close at all: sets similar enough must share one
of their first shingles in any fixed order, and the smallest document with such a shingle is the
pivot for all that have it. Each pivot's region is then joined by the triangle inequality.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pagewright.llm.components import components
from pagewright.llm.frames import free_name, staged, table

#: In this many sampled texts, words of COMMON_TEXTS texts and shingles of two are common. They only
#: decide which shingles come first, hence the amount of work, never the result.
SAMPLED_TEXTS, COMMON_TEXTS = 4000, 20
#: Documents of one region that one task compares with as many others.
CELL = 512
MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd constant that spreads bits


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()  # of bytes: A-Z and ASCII white space only


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


class Common(NamedTuple):
    """Sorted hashes of what many texts share."""

    words: np.ndarray
    shingles: np.ndarray


def _shingles(words: list[bytes], k: int, common: Common) -> np.ndarray:
    """Sorted distinct shingles, each a 61-bit hash; above it 7 if it is common, or else how many of its words are."""
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    usual = _among(each, common.words).astype(np.uint64)
    width = min(k, len(each))
    count, code = np.zeros(len(each) - width + 1, np.uint64), np.full(len(each) - width + 1, width, np.uint64)
    for i in range(width):
        code = (code ^ each[i : i + len(code)]) * MIX
        code ^= code >> np.uint64(29)
        count += usual[i : i + len(count)]
    code >>= np.uint64(3)
    count = np.where(_among(code, common.shingles), np.uint64(7), np.minimum(count, np.uint64(6)))
    return np.unique((count << np.uint64(61)) | code)


def _common(docs: DataFrame, k: int) -> Common:
    """Both lists are bounded by the sample's words."""
    none = np.empty(0, np.uint64)
    texts = staged(docs.where(F.col("text").isNotNull()).orderBy(F.xxhash64("id"), "text").limit(SAMPLED_TEXTS).repartition(16), "sampled-texts")
    shared = lambda sets, least: np.array(
        [r["s"] for r in sets.select(F.explode("shingles").alias("s")).groupBy("s").count().where(F.col("count") >= least).collect()], np.int64
    ).view(np.uint64)
    low = np.uint64((1 << 61) - 1)
    words = np.unique(shared(_with_sets(texts, 1, Common(none, none), None, raw=True), COMMON_TEXTS))
    return Common(words, np.unique(shared(_with_sets(texts, k, Common(none, none), None), 2) & low))


def _sketch(shingles: np.ndarray) -> bytes:
    """For each of about as many buckets as there are shingles, one bit: whether it holds an odd number of them.

    Where two sketches differ, the sets do: the differing bits never outnumber the shingles that only one set has.
    """
    size = max(64, 1 << (len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1, bitorder="little").tobytes()


def _with_sets(docs: DataFrame, k: int, common: Common, percent: int | None, raw: bool = False) -> DataFrame:
    """id, n, sha, sketch, shingles: all of a set or, given percent, those of which similar sets share one; raw: hashed words."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, text in zip(batch["id"], batch["text"], strict=True):
                words = _words(text)
                found = np.array([xxh3_64_intdigest(w) for w in set(words)], np.uint64) if raw else _shingles(words, k, common)
                n = len(found)
                first = n if percent is None else n - -(-n * percent // 100) + 1 if n else 0
                key = xxh3_64_intdigest(found.tobytes()) ^ n, xxh3_64_intdigest(found.tobytes(), 1)
                rows.append((i, n, b"".join(x.to_bytes(8, "big") for x in key), _sketch(found) if n and percent else None, found[:first].view(np.int64)))
            yield pd.DataFrame(rows, columns=["id", "n", "sha", "sketch", "shingles"]).astype({"id": "Int64"})

    return docs.select("id", "text").mapInPandas(sets, "id long, n long, sha binary, sketch binary, shingles array<long>")


def _linked(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect what the similar pairs among sets connect."""
    sizes = np.array([len(s) for s in sets])
    values, at, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.cumsum(seen > 1) - 1
    keep = seen[at] > 1
    owner, column = owner[keep], shared[at[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int((seen > 1).sum()), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        both += has @ has.T
    both = both.astype(np.int64)
    similar = 100 * both >= percent * (sizes[:, None] + sizes - both)
    left = np.ones(len(sets), bool)
    for root in range(len(sets)):
        if left[root]:
            left[root], todo = False, [root]
            while todo:
                x = todo.pop()
                for y in np.flatnonzero(similar[x] & left).tolist():
                    left[y] = False
                    todo.append(y)
                    yield x, y


def _in_cells(members: DataFrame, centre: bool) -> DataFrame:
    """pivot, pair, id: documents of one region grouped so that all of the same ring or of neighbouring ones meet.

    members: pivot, id, ring. Rings are cut into cells of about 512 documents, and each pair of cells is one
    group. centre: documents of ring 0 need not meet each other.
    """
    inner = "ring > 0" if centre else "true"
    rings = members.groupBy("pivot", "ring").agg(F.ceil(F.count("*") / CELL).cast("int").alias("cells"), F.count("*").alias("members"))
    up = rings.select("pivot", (F.col("ring") - 1).alias("ring"), F.col("cells").alias("cells_up"))
    down = rings.select("pivot", (F.col("ring") + 1).alias("ring"), F.col("cells").alias("cells_down"))
    around = rings.join(up, ["pivot", "ring"], "left").join(down, ["pivot", "ring"], "left").na.fill(0)
    # A ring alone with one document and without neighbours holds no pair.
    around = around.where(f"({inner} AND members > 1) OR cells_up > 0 OR cells_down > 0")
    cell = members.join(around, ["pivot", "ring"]).withColumn("cell", F.pmod(F.xxhash64("id"), F.col("cells")).cast("int"))
    own = f"""transform(IF({inner}, sequence(0, cells - 1), CAST(array() AS ARRAY<INT>)),
        c -> struct(ring AS r, least(c, cell) AS a, ring AS q, greatest(c, cell) AS b))"""
    above = "transform(IF(cells_up = 0, CAST(array() AS ARRAY<INT>), sequence(0, cells_up - 1)), c -> struct(ring AS r, cell AS a, ring + 1 AS q, c AS b))"
    below = "transform(IF(cells_down = 0, CAST(array() AS ARRAY<INT>), sequence(0, cells_down - 1)), c -> struct(ring - 1 AS r, c AS a, ring AS q, cell AS b))"
    return cell.select("pivot", "id", F.explode(F.expr(f"concat({own}, {above}, {below})")).alias("pair"))


def _paired(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """Which sets may be similar to another one, as far as their sketches tell."""
    bits = [np.frombuffer(s, np.uint64) for s in sketches]
    width, found = min(map(len, bits)), np.zeros(len(bits), bool)
    words = np.stack([np.bitwise_xor.reduce(b.reshape(-1, width)) for b in bits])  # a wider sketch folds into a narrower one
    for i in range(len(bits)):
        if not found[i]:
            apart = np.bitwise_count(words ^ words[i]).sum(1, dtype=np.int64)
            close = (100 + percent) * apart <= (100 - percent) * (sizes + sizes[i])
            close[i] = False
            found |= close
            found[i] = close.any()
    return found


def _promising(candidates: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The candidates that may have a link in their pivot's region. Sketches decide, so that few whole sets travel.

    Here rings are classes of set sizes: similar sets are of the same class or of neighbouring ones.
    """
    members = candidates.select("pivot", "id").union(candidates.select("pivot", F.col("pivot").alias("id")).distinct())
    ring = F.floor(F.log(F.col("n").cast("double")) / (np.log(100 / percent) * (1 + 1e-9))).cast("int")
    placed = _in_cells(members.join(sketches.select("id", "n"), "id").select("pivot", "id", ring.alias("ring")), centre=False)

    def paired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [ids[_paired(n, sketches.tolist(), percent)] for ids, n, sketches in zip(batch["ids"], batch["n"], batch["sketches"], strict=True)]
            yield pd.DataFrame({"pivot": batch["pivot"].repeat([len(f) for f in found]).to_numpy(), "id": np.concatenate([np.empty(0, np.int64), *found])})

    # A group has two cells at most, so its lists are short; regions are many, and a batch holds many of them.
    lists = [F.collect_list(c).alias(name) for c, name in (("id", "ids"), ("n", "n"), ("sketch", "sketches"))]
    found = placed.join(sketches, "id").groupBy("pivot", "pair").agg(*lists).mapInPandas(paired, "pivot long, id long")
    return found.where("id <> pivot").distinct()


def _region_links(stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among the documents of each pivot's region, other than with the pivot.

    Rings as wide as the allowed distance lie around the pivot. By the triangle inequality a link joins
    documents of the same ring or of neighbouring ones. The innermost ring is linked through the pivot
    already.
    """
    ring = F.expr(f"CAST(ceil((n_union - n_both) * 100 / CAST(n_union * {100 - percent} AS DECIMAL(38,0))) AS INT)")
    placed = _in_cells(stars.select("pivot", "id", F.greatest(F.lit(0), ring - 1).alias("ring")), centre=True)

    def join(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        found = list(_linked([np.asarray(s) for s in group["shingles"]], percent)) if len(ids) > 1 else []
        return pd.DataFrame([(ids[x], ids[y]) for x, y in found], columns=["a", "b"])

    return placed.join(sets.select("id", "shingles"), "id").groupBy("pivot", "pair").applyInPandas(join, "a long, b long")


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id for every row of docs, by whole texts.

    Documents link when the Jaccard similarity of their k-word shingle sets is percent or more;
    component_id is the smallest id that links lead to. A text with fewer than k words is one shingle; a
    null text, or one without words, has none and links with nothing. Rows that share an id count as
    one document. No link is missed, however large a group of copies is: equal sets are joined as
    one, and the others as the module describes.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    common = _common(docs, k)
    first = staged(_with_sets(docs, k, common, percent), "shingles")
    members = first.select("id", "n", "sha")
    one = F.min_by(F.struct("n", "shingles", "sketch"), "id")
    same = staged(first.where("n > 0").groupBy("sha").agg(F.min("id").alias("id"), one.alias("set")).select("sha", "id", "set.*"), "distinct")
    keys = same.select("id", F.explode("shingles").alias("key"))
    pivots = keys.groupBy("key").agg(F.min("id").alias("pivot"), F.count("*").alias("m")).where("m > 1").drop("m")
    sharing = staged(keys.join(pivots, "key").where("id <> pivot").select("id", "pivot").distinct(), "sharing")
    involved = sharing.select("id").union(sharing.select("pivot")).distinct()
    sketches = staged(same.select("id", "n", "sketch").join(involved, "id", "left_semi"), "sketches")
    candidates = staged(_promising(sharing, sketches, percent), "candidates")
    close = candidates.select("id").union(candidates.select("pivot")).distinct()
    sets = staged(_with_sets(docs.join(close, "id", "left_semi"), k, common, None), "sets")
    own = sets.select("id", F.size("shingles").alias("n"), F.col("shingles").alias("x"))
    other = sets.select(F.col("id").alias("pivot"), F.size("shingles").alias("m"), F.col("shingles").alias("y"))
    both = candidates.join(own, "id").join(other, "pivot").select("id", "pivot", "n", "m", F.size(F.array_intersect("x", "y")).alias("n_both"))
    stars = staged(both.select("id", "pivot", "n_both", (F.col("n") + F.col("m") - F.col("n_both")).alias("n_union")), "stars")
    by_pivot = stars.where(F.col("n_both") * 100 >= F.col("n_union") * percent).select(F.col("id").alias("a"), F.col("pivot").alias("b"))
    groups = components(by_pivot.union(_region_links(stars, sets, percent)))
    equal = same.select("sha", F.col("id").alias("first_id"))
    found = members.join(equal, "sha", "left").join(groups, F.col("first_id") == F.col("node"), "left")
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", F.when(F.col("n") > 0, F.col("first_id")), "id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """docs with the smallest doc_id of each group of near copies; of rows that share an id, one stays.

    Rows without a doc_id can't be told apart by it: all of them stay, and none stands for a group.
    """
    everything, docs = docs, docs.where("doc_id IS NOT NULL")
    verdict, keep, rows = near_duplicates(docs, k, percent), free_name(docs, "keep_id"), free_name(docs, "id_rows")
    kept = staged(verdict.groupBy(F.col("doc_id").alias(keep)).agg(F.min("component_id").alias("c"), F.count("*").alias(rows)).where(F.col(keep) == F.col("c")).drop("c"), "kept")
    left = docs.join(kept, F.col("doc_id") == F.col(keep))
    once = left.where(F.col(rows) == 1).unionByName(left.where(F.col(rows) > 1).dropDuplicates([keep]))
    return once.select(*[F.col(f"`{c}`") for c in docs.columns]).unionByName(everything.where("doc_id IS NULL"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose 3-word shingles agree to 90 percent or more."""
    return near_duplicates(table(spark, base, "documents"), k=3, percent=90)
