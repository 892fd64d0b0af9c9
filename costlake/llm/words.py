"""Split whole columns of text into words with numpy, without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: ASCII letters and digits and every byte of a non-ASCII character.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
#: Folds A-Z to a-z and leaves other bytes alone.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD = 1024


@dataclass
class Words:
    """The words of a column: bytes ``data[start:end]``, a 64-bit ``key`` of the content and the
    ``row`` of each word; row i holds the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    row: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column, eight zeros behind them, and the offset of each row.
    Null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    data = np.zeros(high - low + 8, np.uint8)
    if high > low:
        data[:-8] = np.frombuffer(texts.buffers()[2], np.uint8)[low:high]
    return data, offsets - low


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def span_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit key of the bytes of each span. ``data`` must end with eight spare bytes."""
    lanes = np.ndarray(len(data) - 7, "<u8", buffer=data, strides=(1,))
    left = end - start
    key = mix(left.astype(np.uint64))
    if not len(key):
        return key
    key = mix(key ^ (lanes[start] & _FIRST_BYTES[np.minimum(left, 8)]))
    more = np.flatnonzero(left > 8)
    at, left = start[more] + 8, left[more] - 8
    for _ in range(_LONG_WORD // 8):
        if not len(more):
            return key
        key[more] = mix(key[more] ^ (lanes[at] & _FIRST_BYTES[np.minimum(left, 8)]))
        longer = left > 8
        more, at, left = more[longer], at[longer] + 8, left[longer] - 8
    for i in more:
        key[i] = xxhash.xxh3_64_intdigest(data[start[i]:end[i]])
    return key


def split_words(texts: pa.Array, word_bytes: np.ndarray, fold: np.ndarray | None = None) -> Words:
    """The maximal runs of ``word_bytes`` in every row, after ``fold`` has replaced each byte."""
    data, offsets = text_bytes(texts)
    if fold is not None:
        data[:-8] = fold[data[:-8]]
    inside = word_bytes[data[:-8]]
    starts, ends = inside.copy(), np.zeros(len(inside) + 1, bool)
    starts[1:] &= ~inside[:-1]
    ends[1:] = inside
    ends[1:-1] &= ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(inside))]
    starts[edge], ends[edge] = inside[edge], inside[edge - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(data, start, end, span_keys(data, start, end), row, first)


def phrase_keys(key: np.ndarray, size: int) -> np.ndarray:
    """A key for each ``size`` consecutive word keys; phrases may cross rows."""
    count = max(0, len(key) - size + 1)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += key[i:i + count]
    return mix(out)


def phrases(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the key of every phrase of ``size`` words that lies in one row."""
    keys = phrase_keys(words.key, size)
    whole = np.flatnonzero(words.row[:len(keys)] == words.row[size - 1:]) if len(keys) else np.zeros(0, np.int64)
    return whole, keys[whole]
