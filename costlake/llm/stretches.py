"""Encode columns of text with public tokenizers, each distinct stretch of text once per batch.

Neither tokenizer joins a space to the character in front of it, unless that is white space too. So
a text can be cut before such a space, and the pieces encode to the same ids as the whole.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken

from costlake.llm.pieces import spread
from costlake.llm.words import span_keys, text_bytes

BYTE_FILE = "byte_bpe_50k.json"
#: How the byte-level tokenizer splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space in front of a word from which the pattern would search too long; its last character belongs to the word.
_LONG_SPACE = re.compile(r"\s{1000,}(?=\s\S)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_values() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies: printable Latin-1
    characters for themselves, the other bytes in turn for characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteTokenizer:
    """A byte-level BPE vocabulary file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        values = byte_values()
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        ranks = {bytes(values[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in self.special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self.size = 1 + max([*ranks.values(), *self.special.values()])
        self.length = np.zeros(self.size, np.int64)
        self.length[list(ranks.values())] = [len(token) for token in ranks]
        for token, i in self.special.items():
            self.length[i] = len(token.encode())

    def encode(self, text: str, special: bool = False) -> list[int]:
        """The ids of a text. With ``special``, the strings of special tokens count as these tokens."""
        if special and any(token in text for token in self.special):
            return self.encoding.encode(text, allowed_special="all")
        out, at = [], 0
        for space in _LONG_SPACE.finditer(text):
            out += self.encoding.encode_ordinary(text[at:space.start()]) + self.encoding.encode_ordinary(space.group())
            at = space.end()
        return out + self.encoding.encode_ordinary(text[at:])

    def encode_stretches(self, parts: "Stretches") -> tuple[np.ndarray, np.ndarray]:
        """The ids of all distinct stretches, flat, and their number for each."""
        start, end = parts.start[parts.one], parts.end[parts.one]
        # Stretches that start with a single space and end in a character are safe to encode side by side.
        joined = (parts.data[start] == 32) & parts.closed[end] & (end > start + 1) & ~white_space(parts.data[np.minimum(start + 1, end - 1)])
        side, size = np.flatnonzero(joined), (end - start)[joined]
        text = parts.data[spread(start[side], size)].tobytes().decode()
        ids = np.array(self.encode(text), np.int64)
        edges = np.searchsorted(np.cumsum(self.length[ids]), np.cumsum(size)) + 1
        alone = [(i, self.encode(parts.data[start[i]:end[i]].tobytes().decode())) for i in np.flatnonzero(~joined)]
        return merged(len(start), side, ids, np.diff(edges, prepend=0), alone)


def merged(count: int, side: np.ndarray, ids: np.ndarray, length: np.ndarray, alone: list) -> tuple[np.ndarray, np.ndarray]:
    """Put the id lists of the stretches ``side`` and those of ``alone`` (number, ids) in order."""
    lengths = np.zeros(count, np.int64)
    lengths[side] = length
    for i, own in alone:
        lengths[i] = len(own)
    out, first = np.empty(int(lengths.sum()), np.int64), np.cumsum(lengths) - lengths
    out[spread(first[side], lengths[side])] = ids
    for i, own in alone:
        out[first[i]:first[i] + len(own)] = own
    return out, lengths


def white_space(data: np.ndarray) -> np.ndarray:
    """Bytes that are, or may belong to, white space or control characters."""
    return (data <= 32) | (data == 127) | (data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))


@dataclass
class Stretches:
    """Row i holds the stretches ``first[i]`` to ``first[i + 1]``, each the bytes ``data[start:end]``. Stretch
    ``one[which[k]]`` is the first with the content of stretch k. ``closed[i]`` says whether the character
    before byte i is known to be no white space."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    one: np.ndarray
    which: np.ndarray
    closed: np.ndarray


def split_stretches(texts: pa.Array, space_first: bool = False) -> Stretches:
    """Cut texts where a space follows a character. With ``space_first``, each non-empty text gets a space in front."""
    data, offsets = text_bytes(texts)
    if space_first:
        full = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][full], 32)
        offsets = offsets + np.concatenate([[0], np.cumsum(full)])
    body = data[:-8]
    closed = np.zeros(len(body) + 1, bool)
    closed[1:] = (body > 32) & (body < 127)
    closed[2:] |= (body[1:] >= 0x80) & (body[:-1] >= 0xC3) & (body[:-1] <= 0xDF)
    closed[3:] |= (body[2:] >= 0x80) & (body[1:-1] >= 0x80) & (body[1:-1] < 0xC0) & (body[:-2] >= 0xE4) & (body[:-2] <= 0xEF)
    starts = (body == 32) & closed[:-1]
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(starts)
    end = np.append(start[1:], len(body)) if len(start) else start
    which, distinct = pd.factorize(span_keys(data, start, end))
    one = np.zeros(len(distinct), np.int64)
    one[which[::-1]] = np.arange(len(start))[::-1]  # the first of each content is written last
    return Stretches(data, start, end, np.searchsorted(start, offsets), one, which, closed)
