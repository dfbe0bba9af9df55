"""Finds and masks credentials: one automaton for all rules, scanned over whole texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StringType, StructType

from pagewright.llm.automaton import StartScanner
from pagewright.llm.frames import free_name, table


class Rule(NamedTuple):
    """Matches of pattern whose group (0: all of it) has least characters or more; shorter ones are passed over."""

    kind: str
    pattern: str
    group: int
    least: int
    any_case: bool = False


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # A run of 32 or more; without the count every lone a or e would start a match.
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
RULES = BASE_RULES + (
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
)
#: No rule matches a line end, so texts joined by one never share a match.
BETWEEN = b"\n"
SCAN_BYTES = 8 << 20
REPORT = StructType()
for _name, _type in (("n_assign", LongType()), ("n_access", LongType()), ("n_hex", LongType()), ("base_sha256", StringType()), ("spans", StringType())):
    REPORT.add(_name, _type)


@cache
def _compiled() -> tuple[StartScanner, list[re.Pattern[bytes]]]:
    patterns = [re.compile(r.pattern.encode(), re.IGNORECASE * r.any_case) for r in RULES]
    return StartScanner([(r.pattern, r.any_case) for r in RULES]), patterns


def _spans(texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
    """For each text (start, rule, end) in bytes, in order; leftmost matches that don't overlap within a rule."""
    scanner, patterns = _compiled()
    data = BETWEEN.join(texts)
    edges = np.cumsum([0] + [len(t) + 1 for t in texts])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    free = [0] * len(RULES)
    for start, marks in scanner.starts(np.frombuffer(data, np.uint8)):
        for k, rule in enumerate(RULES):
            if marks >> k & 1 and start >= free[k]:
                match = patterns[k].match(data, start)
                free[k] = match.end()
                if match.end(rule.group) - match.start(rule.group) >= rule.least:
                    i = int(np.searchsorted(edges, start, side="right")) - 1
                    found[i].append((start - int(edges[i]), k, match.end() - int(edges[i])))
    return found


def _scanned(texts: pd.Series) -> Iterator[tuple[str, list[tuple[int, int, int]]]]:
    """Each text with its (start, rule, end) in characters. Texts are scanned some megabytes at a time."""
    block, size = [], 0
    values = [t or "" for t in texts]
    for i, text in enumerate(values):
        block.append(text.encode())
        size += len(block[-1])
        if size >= SCAN_BYTES or i == len(values) - 1:
            for raw, spans in zip(block, _spans(block), strict=True):
                if spans and not raw.isascii():
                    before = np.concatenate([[0], np.cumsum(np.frombuffer(raw, np.int8) >= -64)])  # characters that begin before each byte
                    spans = [(int(before[a]), k, int(before[b])) for a, k, b in spans]
                yield raw.decode(), spans
            block, size = [], 0


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{RULES[k].kind}:{a}:{b}" for a, k, b in spans)


@pandas_udf(REPORT)
def _report(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for _, spans in _scanned(texts):
        base = [s for s in spans if s[1] < len(BASE_RULES)]
        counts = [sum(s[1] == k for s in base) for k in range(len(BASE_RULES))]
        rows.append((*counts, sha256(_joined(base).encode()).hexdigest(), _joined(spans)))
    return pd.DataFrame(rows, columns=REPORT.names)


@pandas_udf(StringType())
def _masked(texts: pd.Series) -> pd.Series:
    out = []
    for original, (text, spans) in zip(texts, _scanned(texts), strict=True):
        parts, at = [], 0
        for a, k, b in spans:
            if a >= at:
                parts += [text[at:a], f"[{RULES[k].kind}]"]
            at = max(at, b)
        out.append(None if original is None else "".join(parts) + text[at:])
    return pd.Series(out, dtype=object)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with a column `secrets` (underscored if taken): counts by kind and all spans as kind:start:end.

    Positions count characters, the end exclusive. Matches never cross texts; a null text has none.
    Every row stays, repeated rows and other columns too.
    """
    return docs.withColumn(free_name(docs, "secrets"), _report(F.col(text)))


def mask_secrets(text: Column) -> Column:
    """text with each secret replaced by its kind in brackets, overlapping ones by that of the first; null stays null."""
    return _masked(text)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """What secrets every document holds, and where."""
    return find_secrets(table(spark, base, "documents").select("doc_id", "text")).select("doc_id", "secrets.*")
