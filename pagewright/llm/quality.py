"""Quality rules kept as a ledger: a bitmask of failed rules and the measurements behind it.

Every rule is evaluated once per document. A policy is a named set of rules, so a new policy, or
the question what one rule costs, reads the narrow ledger and never the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.llm.frames import bound, table

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8

#: Rule name to its failing condition over the measurements. A rule's place is its bit, so new rules go last.
RULES: dict[str, Column | str] = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "long_or_short_words": "word_chars > 20 * n_words OR word_chars < 2 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}
#: Policy version to the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "v1": ("few_words", "repeated_passages", "many_symbols", "long_or_short_words", "repeated_lines"),
}


def mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _repeated_words(words: Column) -> Column:
    """Words inside 8-word windows that occur twice or more in the text."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(rows: Column) -> Column:
            same = lambda i, j: F.coalesce(F.get(rows, i)["h"] == F.get(rows, j)["h"], F.lit(False))
            marked = F.transform(rows, lambda r, i: F.when(same(i, i - 1) | same(i, i + 1), r["i"]))
            return F.sort_array(F.filter(marked, lambda i: i.isNotNull()))

        def length(at: Column) -> Column:
            gaps = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
            return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

        return bound(bound(placed, starts), length)

    def count(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(covered(windows))

    def joined(hashes: Column, apart: int) -> Column:
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + apart)))

    def windowed(hashes: Column) -> Column:
        """Hashes of 1 word become those of 2, 4 and 8 words; the last 7 lack words and go."""
        eight = bound(bound(joined(hashes, 1), lambda two: joined(two, 2)), lambda four: joined(four, 4))
        return bound(F.slice(eight, 1, F.size(hashes) - (WINDOW - 1)), count)

    # Two windows at least, or nothing can repeat.
    return F.when(F.size(words) > WINDOW, bound(F.transform(words, lambda w: F.xxhash64(w)), windowed)).otherwise(F.lit(0))


def quality_ledger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: doc_id, the measurements, and `failures`, a bit for each failed rule.

    A null text counts as an empty one: every measurement is 0 and `few_words` fails. Repeated rows
    each get their own row; other columns of docs are ignored. No shuffle takes place.
    """
    body = F.coalesce(F.col(text), F.lit(""))

    def measured(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    def line_counts(lines: Column) -> Column:
        return F.struct(F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))

    ledger = docs.select(
        F.col(doc_id).alias("doc_id"),
        bound(F.array_remove(F.split(body, SPACE), ""), measured).alias("m"),
        bound(F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")), line_counts).alias("l"),
        F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
    ).select("doc_id", "m.*", "n_symbols", "l.*")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return ledger.withColumn("failures", failures.cast("long"))


def rejected(policy: str) -> Column:
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of the policy: documents that fail it, and those that only this rule rejects."""
    names = list(RULES)
    hit = F.col("failures").bitwiseAND(F.lit(mask(policy)))
    sums = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(hit.bitwiseAND(F.lit(bit)) != 0).alias("n_failed"),
            F.count_if(hit == bit).alias("n_failed_only_this"),
        )
        for rule in POLICIES[policy]
        for bit in [1 << names.index(rule)]
    ]
    return ledger.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every document's measurements and verdicts: `base_failed` by the base policy, `kept` by the whole one."""
    ledger = quality_ledger(table(spark, base, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        rejected("base").alias("base_failed"),
        (~rejected("base") & ~rejected("v1")).alias("kept"),
        "failures",
    )
