"""SentencePiece segmentation by merges, with seeded merge-dropout, and its inverse.

Segmentation works on the pieces of an existing model file. Merges are taken from an agenda,
best score first. With dropout, a keyed hash decides for each candidate whether it is skipped. The key is
made of the seed, the whole text and the word's place in it, so every occurrence of a word draws
its own merges, and a seed gives the same segmentation on every machine. Every segmentation
decodes to exactly the text it came from.
"""

from __future__ import annotations

import heapq
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlake.llm.batches import annotate, lists
from costlake.llm.words import mix, span_keys, text_bytes
from costlake.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
DROPOUT, SEED = 0.1, 17
#: Words with more merges than this are segmented at each occurrence; nearly all of them skip one.
SHARED_MERGES = 64

SPACE = "▁"
#: Stands for a space sign that is itself part of the text; no piece holds it.
_LITERAL_SPACE_SIGN = "\0" + SPACE
_MASK = (1 << 64) - 1

ENCODED = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("lossless", T.BooleanType())])


@dataclass
class Pieces:
    """``score`` and ``number`` of each piece, the ids of the 256 byte pieces, and the bytes of every id."""

    score: dict[str, float]
    number: dict[str, int]
    byte_ids: list[int]
    content: list[bytes]

    @classmethod
    def load(cls, path: str) -> "Pieces":
        """Read a SentencePiece model with byte fallback."""
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        score, number, content, byte_ids = {}, {}, [], [0] * 256
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                content.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                content.append(b"")
            else:
                score[piece], number[piece] = model.get_score(i), i
                content.append(piece.replace(SPACE, " ").encode())
        return cls(score, number, byte_ids, content)

    def segment(self, word: str, dropout: float = 0.0, key: int = 0, taken: list | None = None) -> list[int]:
        """The ids of a word with its leading spaces. The place and size of each merge go to ``taken``."""
        symbols = [SPACE if c == " " else _LITERAL_SPACE_SIGN if c == SPACE else c for c in word]
        count, score = len(symbols), self.score
        after, before, agenda = list(range(1, count + 1)), list(range(-1, count - 1)), []

        def propose(at: int) -> None:
            both = symbols[at] + symbols[after[at]]
            if (value := score.get(both)) is not None:
                heapq.heappush(agenda, (-value, at, len(both)))

        for i in range(count - 1):
            propose(i)
        limit = int(dropout * (1 << 32))
        while agenda:
            _, at, size = heapq.heappop(agenda)
            then = after[at]
            if not symbols[at] or then >= count or len(symbols[at]) + len(symbols[then]) != size:
                continue  # one of the two has been merged with another neighbour
            if limit and _draw(key, at, size) < limit:
                continue
            if taken is not None:
                taken.append((at, size))
            symbols[at] += symbols[then]
            symbols[then] = ""
            after[at] = after[then]
            if after[at] < count:
                before[after[at]] = at
                propose(at)
            if before[at] >= 0:
                propose(before[at])
        out = []
        for symbol in filter(None, symbols):
            if (i := self.number.get(symbol)) is not None:
                out.append(i)
            else:
                out += [self.byte_ids[b] for b in symbol.removeprefix("\0" if symbol == _LITERAL_SPACE_SIGN else "").encode()]
        return out


def _draw(key: int, at: int, size: int) -> int:
    """A keyed hash of a merge candidate, as 32 random bits."""
    x = (key + at * 0x9E3779B97F4A7C15 + size * 0xC2B2AE3D27D4EB4F) & _MASK
    x = ((x ^ x >> 32) * 0xD6E8FEB86659FD93) & _MASK
    return ((x ^ x >> 29) * 0xD6E8FEB86659FD93 & _MASK) >> 32


class Merges:
    """The agenda of ``Pieces.segment`` for many short words at once: one row of a matrix per word."""

    WIDTHS = (8, 16, 32, 64)
    _NONE = np.iinfo(np.int32).max

    def __init__(self, pieces: Pieces):
        size = len(pieces.content)
        pairs = {pieces.number[p[:i]] * size + pieces.number[p[i:]]: n for p, n in pieces.number.items()
                 for i in range(1, len(p)) if p[:i] in pieces.number and p[i:] in pieces.number}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()], np.int32)
        # Equal scores share a rank, so that the leftmost candidate goes first.
        self.rank = np.full(size + 1, self._NONE, np.int32)
        numbers = list(pieces.number.values())
        self.rank[numbers] = np.unique([-pieces.score[p] for p in pieces.number], return_inverse=True)[1]
        self.size = size
        self.symbol = np.full(0x110000, -1, np.int32)
        self.symbol[:128] = pieces.byte_ids[:128]
        for piece, number in pieces.number.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = number
        self.symbol[ord(" ")], self.symbol[ord(SPACE)] = self.symbol[ord(SPACE)], -1

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two neighbours make; the number of pieces if they make none."""
        pair = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], self.size)

    def segment(self, symbols: np.ndarray, length: np.ndarray, dropout: float, key: np.ndarray,
                taken: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """``symbols``: a row per word, of ``length`` symbols. Returns the flat ids and their count per word.
        The row, place and size of the merges go to ``taken``, a tuple of arrays for each step."""
        count, width = symbols.shape
        place = np.arange(width)
        after = np.tile(np.arange(1, width + 1, dtype=np.int32), (count, 1))
        before = np.tile(np.arange(-1, width - 1, dtype=np.int32), (count, 1))
        made = np.full((count, width), self.size, np.int32)
        row, at = np.nonzero(place + 1 < length[:, None])
        made[row, at] = self.join(symbols[row, at], symbols[row, at + 1])
        agenda, alive = self.rank[made], place < length[:, None]
        limit, row = int(dropout * (1 << 32)), np.arange(count)
        while True:
            at = agenda[row].argmin(axis=1)
            open_ = agenda[row, at] < self._NONE
            row, at = row[open_], at[open_]
            if not len(row):
                return symbols[alive], alive.sum(axis=1)
            then = after[row, at]
            end = after[row, then]
            agenda[row, at] = self._NONE
            goes = np.ones(len(row), bool) if not limit else _draws(key[row], at, end - at) >= limit
            r, a, t, e = row[goes], at[goes], then[goes], end[goes]
            if taken is not None:
                taken.append((r, a, e - a))
            symbols[r, a] = made[r, a]
            alive[r, t], agenda[r, t], after[r, a] = False, self._NONE, e
            inside = e < length[r]
            before[r[inside], e[inside]] = a[inside]
            self._propose(symbols, made, agenda, r[inside], a[inside], e[inside])
            back = before[r, a]
            inside = back >= 0
            self._propose(symbols, made, agenda, r[inside], back[inside], a[inside])

    def _propose(self, symbols, made, agenda, row, at, then) -> None:
        made[row, at] = self.join(symbols[row, at], symbols[row, then])
        agenda[row, at] = self.rank[made[row, at]]


def _draws(key: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``_draw`` for arrays."""
    x = key + at.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + size.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ x >> np.uint64(29)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)


class Encoder:
    """Encodes text columns. Each distinct word of a column is segmented once without dropout; only
    occurrences that skip one of its merges are segmented on their own."""

    def __init__(self, pieces: Pieces, dropout: float, seed: int):
        self.pieces, self.merges, self.dropout = pieces, Merges(pieces), dropout
        self.seed = mix(np.array([seed], np.uint64))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """One list of ids per text. Each non-empty text gets a space in front, as the model expects."""
        data, offsets = text_bytes(texts)
        size = np.diff(offsets)
        full = np.flatnonzero(size)
        data = np.insert(data, offsets[full], ord(" "))
        offsets = offsets + np.concatenate([[0], np.cumsum(size > 0)])
        # No piece goes on behind a word into the next spaces, so each run of spaces starts a part.
        space = data[:-8] == ord(" ")
        starts = space.copy()
        starts[1:] &= ~space[:-1]
        starts[offsets[:-1][full]] = True
        start = np.flatnonzero(starts)
        end = np.append(start[1:], len(space)) if len(start) else start
        first = np.searchsorted(start, offsets)
        _, one, which = np.unique(span_keys(data, start, end), return_index=True, return_inverse=True)
        taken = [] if self.dropout else None
        ids, length = self.segment(data, start[one], end[one], 0.0, np.zeros(len(one), np.uint64), taken)
        if self.dropout:
            words = np.diff(first)
            place = np.arange(len(start)) - np.repeat(first[:-1], words)
            text = mix(span_keys(data, offsets[:-1], offsets[1:]) + self.seed)
            key = mix(np.repeat(text, words) + place.astype(np.uint64))
            own = self.skipping(taken, which, len(one), key)
            more, count = self.segment(data, start[own], end[own], self.dropout, key[own])
            which[own] = len(one) + np.arange(len(own))
            ids, length = np.concatenate([ids, more]), np.concatenate([length, count])
        flat = ids[spread((np.cumsum(length) - length)[which], length[which])]
        total = np.concatenate([[0], np.cumsum(length[which])])
        return lists(pa.array(flat), np.diff(total[first]))

    def skipping(self, taken: list, which: np.ndarray, count: int, key: np.ndarray) -> np.ndarray:
        """The occurrences that skip a merge of their word. ``taken`` holds the merges of ``count`` words
        and ``which`` the word of each occurrence."""
        word, at, size = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*taken)) if taken else np.zeros((3, 0), np.int64)
        order = np.argsort(word, kind="stable")
        at, size, merges = at[order], size[order], np.bincount(word, minlength=count)
        begin, limit = np.cumsum(merges) - merges, int(self.dropout * (1 << 32))
        skips = merges[which] > SHARED_MERGES
        left = np.flatnonzero(~skips)
        for i in range(SHARED_MERGES):
            left = left[merges[which[left]] > i]
            if not len(left):
                break
            merge = begin[which[left]] + i
            skipped = _draws(key[left], at[merge], size[merge]) < limit
            skips[left[skipped]] = True
            left = left[~skipped]
        return np.flatnonzero(skips)

    def segment(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, dropout: float, key: np.ndarray,
                taken: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words ``data[start:end]``, flat, and their number for each word. The word, place
        and size of the merges go to ``taken``."""
        text = data[spread(start, end - start)]
        letters = np.concatenate([[0], np.cumsum(text & 0xC0 != 0x80)])[np.concatenate([[0], np.cumsum(end - start)])]
        symbols = self.merges.symbol[np.frombuffer(text.tobytes().decode().encode("utf-32-le"), np.uint32)]
        chars, begin = np.diff(letters), letters[:-1]
        strange = np.diff(np.concatenate([[0], np.cumsum(symbols < 0)])[letters]) > 0
        width = np.searchsorted(self.merges.WIDTHS, chars)
        width[strange] = len(self.merges.WIDTHS)
        parts = []
        for i, columns in enumerate(self.merges.WIDTHS):
            word = np.flatnonzero(width == i)
            if len(word):
                at = np.minimum(begin[word, None] + np.arange(columns), len(symbols) - 1)
                steps = None if taken is None else []
                parts.append((word, *self.merges.segment(symbols[at], chars[word], dropout, key[word], steps)))
                if steps:
                    taken += [(word[row], at, size) for row, at, size in steps]
        # Long words, and those with characters that are written as several bytes, go one by one.
        for word in np.flatnonzero(width == len(self.merges.WIDTHS)).tolist():
            steps = None if taken is None else []
            ids = self.pieces.segment(data[start[word]:end[word]].tobytes().decode(), dropout, int(key[word]), steps)
            if steps:
                taken.append((np.full(len(steps), word), *np.array(steps).T))
            parts.append((np.array([word]), np.array(ids, np.int32), np.array([len(ids)])))
        length = np.zeros(len(start), np.int64)
        for word, _, count in parts:
            length[word] = count
        out, first = np.empty(int(length.sum()), np.int32), np.cumsum(length) - length
        for word, ids, count in parts:
            out[spread(first[word], count)] = ids
        return out, length


def spread(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + length - 1`` of every pair, one after the other."""
    return np.arange(int(length.sum())) + np.repeat(start - (np.cumsum(length) - length), length)


class Decoder:
    """Turns id lists back into text."""

    def __init__(self, pieces: Pieces):
        self.content = np.frombuffer(b"".join(pieces.content), np.uint8)
        self.length = np.array([len(c) for c in pieces.content])
        self.start = np.cumsum(self.length) - self.length

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat, count = ids.flatten().to_numpy(zero_copy_only=False), np.diff(ids.offsets.to_numpy())
        data = self.content[spread(self.start[flat], self.length[flat])]
        total = np.concatenate([[0], np.cumsum(self.length[flat])])[np.concatenate([[0], np.cumsum(count)])]
        full = np.diff(total) > 0
        data = np.delete(data, total[:-1][full])  # the space that encoding put in front
        offsets = total - np.concatenate([[0], np.cumsum(full)])
        return pa.LargeStringArray.from_buffers(len(count), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))


def encode_texts(documents: DataFrame, pieces: Pieces, text: str = "text", dropout: float = DROPOUT, seed: int = SEED,
                 keep: list[str] | None = None) -> DataFrame:
    """Segment each whole text into piece ids and check that they decode to it.

    Returns ``kept`` (the document's columns) and ``found``: ``ids`` and ``lossless``. Null and
    empty texts have no ids. A seed and a text fix the ids, wherever the row is processed.
    """
    def prepare():
        encoder, decoder = Encoder(pieces, dropout, seed), Decoder(pieces)

        def find(texts: pa.Array) -> list[pa.Array]:
            ids = encoder.encode(texts)
            plain = texts.cast(pa.large_string()).fill_null("")
            return [ids, pa.compute.equal(decoder.decode(ids), plain)]
        return find
    return annotate(documents, [documents[text]], ENCODED, prepare, keep)


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_documents(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``ids`` and ``lossless`` of every document."""
    found = encode_texts(documents, Pieces.load(model_path(folder)), keep=["doc_id"])
    return found.select("kept.doc_id", F.size("found.ids").cast("long").alias("n_pieces"), "found.ids", "found.lossless")


def segmentation(spark: SparkSession, root: str) -> DataFrame:
    """Every document as piece ids, segmented with merge-dropout."""
    return encode_documents(read_table(spark, root, "documents").select("doc_id", "text"))
