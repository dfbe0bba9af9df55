"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

In a byte-pair encoding every prefix of a word has one last token, and it does not depend on what
follows. An automaton finds the tokens that end at each byte; the last one is that which may follow
the last token of the text before it. The ids are read back from the end of the word.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from pagewright.llm.frames import Found, table
from pagewright.llm.tokens import PATTERN

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: No token reaches over the ends of such a part, nor does what is beyond them matter to its tokens.
PART = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?=[{SPACE}][^{SPACE}])|[{SPACE}](?=[^{SPACE}])|[{SPACE}]+")
#: Splits Latin text as the tokenizers library does. On later characters the two may know different versions of Unicode.
WORD, LATIN_END = regex.compile(PATTERN), "\u0370"
NEVER = 1 << 62


def _letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary file: itself if it prints, else one from U+0100 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(0x100, 0x200))
    return [chr(b if b in prints else next(other)) for b in range(256)]


class BytePairs:
    """Encodes and decodes by a byte-level vocabulary with ranked merges, in the JSON form of public tokenizers."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        ids = spec["model"]["vocab"]
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec.get("normalizer") or not set(_letters()) <= ids.keys():
            raise ValueError("not a byte-level vocabulary")
        self._split_any = pre_tokenizers.ByteLevel(add_prefix_space=spec["pre_tokenizer"]["add_prefix_space"]).pre_tokenize_str
        self._rank: dict[tuple[int, int], int] = {}
        self._made: dict[int, tuple[int, int, int]] = {}  # token: rank of its merge, left part, right part
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            pair = ids[left], ids[right]
            self._rank[pair] = rank
            self._made.setdefault(ids[left + right], (rank, *pair))
        self._automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            if i not in self._made or self._may_follow(*self._made[i][1:], self._made[i][0]):
                self._automaton.add_word(token, (i, len(token), Found(partial(self._may_follow, i))))
        self._automaton.make_automaton()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = {text: np.array([i], np.int32).tobytes() for text, i in special.items()}
        self._special_text = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        byte, self._letters = {letter: b for b, letter in enumerate(_letters())}, dict(enumerate(_letters()))
        self._bytes = np.full(max(*ids.values(), *special.values()) + 1, b"", object)
        for token, i in ids.items():
            self._bytes[i] = bytes(map(byte.__getitem__, token))
        for text, i in special.items():
            self._bytes[i] = text.encode()
        self._parts = Found(self._encode_part)  # ids of stretches of text, and of the words in them
        self._words = Found(self._encode_word)  # ids of words in byte letters
        self._start = None, 0, dict.fromkeys(ids.values(), True)  # any token may begin a word

    def _may_follow(self, left: int, right: int, before: int = NEVER) -> bool:
        """Whether left and right stay apart when their joint text is encoded, up to merge number `before`.

        Merges happen in the order of their ranks, and of equal ones the leftmost comes first. So the two
        tokens are taken apart again, the latest merge first; no two parts that ever lay side by side
        may have a merge that comes before the next one of either.
        """
        left_until = right_until = before
        rank, made = self._rank, self._made
        while True:
            together = rank.get((left, right), NEVER)
            if together < left_until and together <= right_until and together < before:
                return False
            left_made, right_made = made.get(left), made.get(right)
            if left_made and (not right_made or left_made[0] > right_made[0]):
                left_until, _, left = left_made
            elif right_made:
                right_until, right, _ = right_made
            else:
                return True

    def _encode_word(self, word: str) -> bytes:
        last, n = [self._start], 0  # last: for the text up to each letter its last token, with its length and what may follow it
        for end, token in self._automaton.iter(word):
            if end == n and last[n + 1 - token[1]][2][token[0]]:
                last.append(token)
                n += 1
        ids = []
        while n:
            token, length, _ = last[n]
            ids.append(token)
            n -= length
        return array("i", reversed(ids)).tobytes()

    def _encode_part(self, part: str) -> bytes:
        letters = part.removeprefix(" ")
        if letters.isascii() and letters.isalpha():  # most parts are one plain word
            return self._encode_word(part.replace(" ", self._letters[32]))
        if max(part) >= LATIN_END:
            return b"".join([self._words[word] for word, _ in self._split_any(part)])
        words = [part] if letters.isalpha() else WORD.findall(part)
        if len(words) > 1:
            return b"".join(map(self._parts.__getitem__, words))
        return self._encode_word(part.encode().decode("latin-1").translate(self._letters))

    def _encode_plain(self, text: str) -> bytes:
        return b"".join(map(self._parts.__getitem__, PART.findall(text)))

    def encode(self, text: str) -> np.ndarray:
        """Ids of the text; a special token's own text gives its id."""
        self._parts, self._words = self._parts.renewed(), self._words.renewed()
        parts = self._special_text.split(text) if self._special_text else [text]
        return np.frombuffer(b"".join([self._special[part] if i % 2 else self._encode_plain(part) for i, part in enumerate(parts)]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Bytes that are no UTF-8 become replacement characters."""
        return b"".join(self._bytes[ids]).decode(errors="replace")


@lru_cache(maxsize=1)
def byte_pairs(definition: str) -> BytePairs:
    """Made once in a Python worker, so that later tasks find the words of earlier ones."""
    return BytePairs(definition)


def encode_texts(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, ids, decoded for every row of docs: the token ids of the whole text, and the text they decode to.

    vocabulary: path of the JSON file. A null text counts as an empty one, which has no ids.
    """
    definition = Path(vocabulary).read_text(encoding="utf-8")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = byte_pairs(definition)
        for batch in batches:
            ids = [pairs.encode(t or "") for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "ids": ids, "decoded": [pairs.decode(i) for i in ids]})

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(encode, "doc_id long, ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to.

    vocabulary: by default byte_bpe_50k.json in TOKENIZER_DIR.
    """
    encoded = encode_texts(table(spark, base, "documents"), vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
