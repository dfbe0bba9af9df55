"""Token ids of whole texts under a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import numpy as np
import tiktoken

#: How this vocabulary splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space and a white space after it: there, splitting at spaces would cut what belongs together.
MERGING = tuple(" " + chr(c) for c in range(0x3001) if chr(c).isspace())
CACHED_WORDS = 600_000
#: The vocabulary's special token: this text in a document gives its id. The file of ranks leaves it out.
SPECIAL_TEXT, SPECIAL_ID = "<|endoftext|>", 50256


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id, from a file of `base64 id` lines."""
    return {base64.b64decode(token): int(i) for token, i in map(bytes.split, Path(path).read_bytes().splitlines())}


class WordCachingEncoder:
    """Encodes texts word by word and remembers the words; ids equal those of encoding the text at once."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._words: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self._words) > CACHED_WORDS:
            self._words.clear()
        special = np.array([SPECIAL_ID], "<u4").tobytes()
        return [special.join(map(self._encode_plain, text.split(SPECIAL_TEXT))) for text in texts]

    def _encode_plain(self, text: str) -> bytes:
        if any(pair in text for pair in MERGING):
            return self._ids(text)
        words = self._words
        first, *rest = text.split(" ")
        for word in {word for word in rest if word not in words}:
            words[word] = self._ids(" " + word)
        return self._ids(first) + b"".join(map(words.__getitem__, rest))
