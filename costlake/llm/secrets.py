"""Find credentials in text: plain patterns, and encoded keys confirmed by their structure.

Plain patterns report assignments, access key ids and long hexadecimal strings. Encoded
candidates are reported only if they decode to what they look like: a private key whose
nested lengths add up, or a signed token whose header names an algorithm.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlake.llm.batches import annotate
from costlake.sources.tables import read_table

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "private_key", "signed_token")
MASK = "[SECRET]"

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGNMENT_WORDS = ("passw", "secret", "token", "api")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{32,}")

#: Between the lines of an encoded key: a line break, or one written out as in JSON and .env files, and indentation.
LINE_BREAK = re.compile(r"(?:\r?\n|(?:\\+r)?\\+n)[ \t]*")
#: Encoded keys are long; shorter runs cannot hold one.
BASE64_LINES = re.compile(rf"[A-Za-z0-9+/]{{60,}}(?:{LINE_BREAK.pattern}[A-Za-z0-9+/]+)*={{0,2}}")
OPENSSH_NAME = b"openssh-key-v1\0"
HEX_KEY = re.compile(r"(?:[0-9A-Fa-f]{2}){40,}")
#: The first part of a signed token, whole, with the two parts behind it. The header in it starts with ``eyJ``.
TOKEN_PARTS = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]++(?=\.[A-Za-z0-9_-]++\.([A-Za-z0-9_-]*+))")

SPANS = T.StructType([T.StructField("spans", T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])))])


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tags and contents of consecutive DER values, or None unless their lengths fill ``data``."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at:at + width], "big"), at + width
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is a DER private key (RSA, EC or PKCS #8) or an OpenSSH private key."""
    if data.startswith(OPENSSH_NAME):
        return _is_openssh_key(data[len(OPENSSH_NAME):])
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = der_items(outer[0][1])
    if not inner or inner[0][0] != 0x02:
        return False
    tags = [tag for tag, _ in inner]
    version = int.from_bytes(inner[0][1], "big")
    rsa = version <= 1 and len(tags) >= 9 and set(tags[:9]) == {0x02}
    wrapped = version <= 1 and tags[1:3] == [0x30, 0x04] and bool(der_items(inner[1][1]))
    curve = version == 1 and tags[1:2] == [0x04] and len(inner[1][1]) in range(16, 67)
    return rsa or wrapped or curve


def _is_openssh_key(data: bytes) -> bool:
    """Cipher, key derivation and its options as length-prefixed strings, a key count, then the
    public keys and the private part, to the end."""
    def strings(at: int, count: int) -> int:
        for _ in range(count):
            if at < 0 or at + 4 > len(data):
                return -1
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at if at <= len(data) else -1

    at = strings(0, 3)
    if at < 0 or at + 4 > len(data):
        return False
    keys = int.from_bytes(data[at:at + 4], "big")
    return 1 <= keys <= 64 and strings(at + 4, keys + 1) == len(data)


def is_signed_token(token: str) -> bool:
    """Whether the first part decodes to a JSON object that names an algorithm, and the second to an object."""
    try:
        header, claims = (json.loads(base64.urlsafe_b64decode(x + "=" * (-len(x) % 4))) for x in token.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def _decoded(text: str) -> bytes:
    """A base64 string without padding, decoded; a single character left over is ignored."""
    text = text[:-1] if len(text) % 4 == 1 else text
    return base64.b64decode(text + "=" * (-len(text) % 4))


def _key_size(text: str, start: int) -> int:
    """The bytes that a key encoded from ``start`` on has by its own length fields; 0 if none starts there."""
    def number(at: int, size: int) -> int:
        group = start + at // 3 * 4
        return int.from_bytes(_decoded(text[group:group + 8])[at % 3:at % 3 + size], "big")

    if text[start] == "M" and number(0, 1) == 0x30:
        size = number(1, 1)
        width = size & 0x7F if size >= 0x80 else 0
        return 2 + width + (number(2, width) if width else size) if width <= 4 else 0
    if text[start] == "b" and _decoded(text[start:start + 20]) == OPENSSH_NAME:
        at = len(OPENSSH_NAME)
        for _ in range(3):
            at += 4 + number(at, 4)
        keys, at = number(at, 4), at + 4
        for _ in range(keys + 1 if keys <= 64 else 0):
            at += 4 + number(at, 4)
        return at
    return 0


def _private_keys(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Start and end of every private key in the base64 lines ``text[start:end]``. A key fills whole
    lines; lines around it may look like a part of it."""
    breaks = [m.span() for m in LINE_BREAK.finditer(text, start, end)]
    starts, ends = [start, *(b for _, b in breaks)], [*(a for a, _ in breaks), end]
    if not any(text[a] in "Mb" for a in starts):
        return
    lines = [text[a:b].rstrip("=") for a, b in zip(starts, ends)]
    bare, first = "".join(lines), [0, *accumulate(map(len, lines))]
    line_at, i = {at: i for i, at in enumerate(first)}, 0
    while i < len(lines):
        stop = first[i] + (_key_size(bare, first[i]) * 4 + 2) // 3
        after = line_at.get(stop, i)
        if after > i and is_private_key(_decoded(bare[first[i]:stop])):
            yield starts[i], ends[after - 1]
            i = after
        else:
            i += 1


def _token_spans(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of whatever has the form of a signed token; its header has 11 characters or more."""
    end = 0
    for m in TOKEN_PARTS.finditer(text):
        start = text.find("eyJ", max(m.start(), end), m.end())
        if 0 <= start <= m.end() - 11:
            end = m.end(1)
            yield start, end


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters) of every secret, by start and then by kind."""
    return sorted(_spans(text), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _spans(text: str) -> Iterator[tuple[str, int, int]]:
    lowered = text.lower()
    if any(word in lowered for word in ASSIGNMENT_WORDS):
        yield from (("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8)
    if "AKIA" in text:
        yield from (("access", *m.span()) for m in ACCESS_KEY.finditer(text))
    yield from (("hex", *m.span()) for m in HEXADECIMAL.finditer(text))
    for m in BASE64_LINES.finditer(text):
        # The letter of a written-out line break in front is not part of the first line.
        escaped = m[0][0] in "nrt" and text.endswith("\\", 0, m.start())
        yield from (("private_key", *span) for span in _private_keys(text, m.start() + escaped, m.end()))
    for m in HEX_KEY.finditer(text):
        if m[0][:2] in ("30", "6f", "6F") and is_private_key(bytes.fromhex(m[0])):
            yield "private_key", *m.span()
    if "eyJ" in text:
        yield from (("signed_token", *span) for span in _token_spans(text) if is_signed_token(text[slice(*span)]))


def mask(text: str) -> str:
    """The text with every secret replaced by ``[SECRET]``; overlapping secrets become one."""
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(documents: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Find the secrets of each whole text.

    Returns ``kept`` (the document's columns) and ``found.spans``: kind, start and end in
    characters, ordered by start and then as in ``KINDS``. Spans of different kinds may overlap.
    Null and empty texts have none; repeated rows are scanned alike.
    """
    def prepare():
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

        def find(texts: pa.Array) -> list[pa.Array]:
            rows = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t or "")] for t in texts.to_pylist()]
            return [pa.array(rows, pa.list_(span))]
        return find
    return annotate(documents, [documents[text]], SPANS, prepare, keep)


def secrets_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document: how many secrets of each plain kind it holds, and all spans."""
    found = scan_secrets(read_table(spark, root, "documents").select("doc_id", "text"), keep=["doc_id"])
    spans, plain = F.col("found.spans"), KINDS[:3]

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    joined = lambda s: F.concat_ws(",", F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))
    return found.select("kept.doc_id", *map(count, plain),
                        F.sha2(joined(F.filter(spans, lambda s: s["kind"].isin(*plain))), 256).alias("base_sha256"),
                        joined(spans).alias("spans"))


def mask_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace every secret by ``[SECRET]``. All rows and columns stay, null texts stay null, and
    ``n_chars``, where there is one, follows the new text."""
    def prepare():
        return lambda texts: [pa.array([None if t is None else mask(t) for t in texts.to_pylist()], pa.string())]

    found = annotate(documents, [documents[text]], T.StructType([T.StructField("masked", T.StringType())]), prepare,
                     [c for c in documents.columns if c != text])
    new = {text: F.col("found.masked"), "n_chars": F.length("found.masked").cast("long")}
    return found.select(*[new[c].alias(c) if c in new else F.col(f"kept.`{c}`") for c in documents.columns])
