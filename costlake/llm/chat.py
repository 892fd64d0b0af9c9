"""Format conversations for training, with a mask over what the model should learn to say.

Turns are written column-wise: the lengths of all headers, contents and ends give the place of
each, and numpy copies them into one buffer that Arrow uses as it is. Control strings inside
roles and texts are escaped, so the formatted text can be read back exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlake.llm.batches import byte_sizes, slices
from costlake.llm.pieces import spread
from costlake.llm.words import text_bytes
from costlake.session import ship_package

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

FORMATTED = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("formatted", T.StringType()),
    T.StructField("mask_start", T.IntegerType()), T.StructField("mask_end", T.IntegerType())])
READ_BACK = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("n_turns", T.LongType()), T.StructField("turns_sha256", T.StringType()),
    T.StructField("loss_chars", T.LongType()), T.StructField("loss_sha256", T.StringType()), T.StructField("formatted_chars", T.LongType())])


def escape(texts: pa.Array) -> pa.Array:
    """Put a backslash behind each ``<`` that a bar follows, at once or after backslashes, so that no
    text holds the start of a control string."""
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<\\(\\*)\|", r"<\1|")


def escape_role(roles: pa.Array) -> pa.Array:
    """A role ends at a line feed, so its own line feeds and backslashes are written as letters."""
    return escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\b"), "\n", "\\n"))


def unescape_role(roles: pa.Array) -> pa.Array:
    return pc.replace_substring(pc.replace_substring(unescape(roles), "\\n", "\n"), "\\b", "\\")


def assemble(parts: list[pa.Array]) -> pa.Array:
    """Join the strings of several columns row by row, in one buffer of exactly the needed size."""
    sources = [text_bytes(p) for p in parts]
    lengths = np.stack([np.diff(offsets) for _, offsets in sources])
    begin = np.concatenate([[0], np.cumsum(lengths.T.reshape(-1))])
    out = np.empty(int(begin[-1]), np.uint8)
    for i, ((data, _), length) in enumerate(zip(sources, lengths)):
        out[spread(begin[i:-1:len(parts)], length)] = data[:-8]
    offsets = np.ascontiguousarray(begin[::len(parts)])
    return pa.LargeStringArray.from_buffers(len(parts[0]), pa.py_buffer(offsets), pa.py_buffer(out))


def format_batch(role: pa.Array, text: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The formatted turns, and where the learned text of each starts and ends, in characters."""
    role, text = (x.cast(pa.large_string()).fill_null("") for x in (role, text))
    fixed = lambda s: pa.array([s] * len(role), pa.large_string())
    content = escape(text)
    header = assemble([fixed(START), escape_role(role), fixed("\n")])
    start = pc.utf8_length(header).to_numpy(zero_copy_only=False).astype(np.int64)
    learned = pc.equal(role, LEARNED_ROLE).to_numpy(zero_copy_only=False)
    end = start + np.where(learned, pc.utf8_length(content).to_numpy(zero_copy_only=False), 0)
    return assemble([header, content, fixed(END + "\n")]), start, end


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns of each conversation together and in order. Conversations are not gathered into one
    value: a long one streams through a task in batches."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``turns``: ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.

    Returns a row for each turn, in order within each conversation: ``conv_id``, ``formatted`` and
    ``mask_start``, ``mask_end``, the characters of it to learn from (none but in assistant turns).
    A conversation's text is its turns' texts joined. Null roles and texts count as empty; turns
    with one number go by role, then text; repeated rows stay.
    """
    ship_package(turns.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(byte_sizes(batch.column(2))):
                part = batch.slice(first, last - first)
                formatted, start, end = format_batch(part.column(1), part.column(2))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), formatted.cast(pa.string()), pa.array(start, pa.int32()), pa.array(end, pa.int32())],
                    names=FORMATTED.fieldNames())

    ordered = _in_order(turns.select(F.col("conv_id").cast("long"), "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(work, FORMATTED)


def parse_batch(formatted: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The roles and texts of formatted turns."""
    found = pc.extract_regex(formatted, r"(?s)\A<\|im_start\|>(?P<role>[^\n]*)\n(?P<text>.*)<\|im_end\|>\n\z")
    return unescape_role(found.field("role")), unescape(found.field("text"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse what ``format_conversations`` returned and describe each conversation.

    Digests are fed turn by turn, so memory does not depend on the length of a conversation.
    ``turns_sha256`` is over role, line feed, text and line feed of every turn, ``loss_sha256`` over
    all text under the mask.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state = None, None
        for batch in batches:
            done = []
            role, text = parse_batch(batch.column(1))
            start, end = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            whole = batch.column(1).to_pylist()
            learned = unescape(pa.array([w[a:b] for w, a, b in zip(whole, start, end)], pa.string())).to_pylist()
            for conv, r, t, w, loss in zip(batch.column(0).to_pylist(), role.to_pylist(), text.to_pylist(), whole, learned):
                if state is None or conv != name:
                    if state is not None:
                        done.append((name, *_described(state)))
                    name, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{r}\n{t}\n".encode())
                state[2] += len(loss)
                state[3].update(loss.encode())
                state[4] += len(w)
            yield _rows(done)
        if state is not None:
            yield _rows([(name, *_described(state))])
    return formatted.mapInArrow(work, READ_BACK)


def _described(state: list) -> list:
    return [x.hexdigest() if hasattr(x, "hexdigest") else x for x in state]


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = list(zip(*rows)) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=READ_BACK.fieldNames())


def formatting_report(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back and describe each."""
    return read_back(format_conversations(turns))
