"""Corpus operators on inputs that are unusual but allowed: shared and missing ids, long vectors, long runs. All made up."""

from __future__ import annotations

import re
import time

import numpy as np
from pyspark.sql import functions as F

from costlake.llm import archives, passages, secrets, vectors

WORDS = np.array([f"w{i}" for i in range(5000)])


def prose(start: int, count: int = 40) -> str:
    return " ".join(WORDS[start:start + count])


def test_repeated_ids_with_different_texts(spark):
    rows = [(1, prose(0)), (5, prose(0)), (5, prose(100)), (5, f"{prose(200)} {prose(0, 20)}"), (7, prose(100)), (7, prose(300)), (None, prose(0))]
    documents = spark.createDataFrame([(*r, "own", 1) for r in rows], "doc_id long, text string, _spans string, _id int")
    got = passages.remove_repeats(documents).select("kept.*", "found.n_removed", F.col("found.text").alias("left")).collect()
    assert all((r._spans, r._id) == ("own", 1) for r in got)
    want = {(1, prose(0)): 0, (5, prose(0)): 40, (5, prose(100)): 0, (5, rows[3][1]): 20, (7, prose(100)): 40, (7, prose(300)): 0, (None, prose(0)): 0}
    assert {(r.doc_id, r.text): r.n_removed for r in got} == want


def test_archives_of_pages_that_share_or_lack_an_id(spark, tmp_path):
    rows = [(5, "a"), (5, "b"), (7, "a"), (None, "a"), (None, "only here"), (8, "b"), (8, "b")]
    pages = spark.createDataFrame([(i, "https://p.example.org", h) for i, h in rows], "page_id long, url string, html string")
    written = archives.write_archives(pages, f"file:{tmp_path}/warc")
    got = archives.merge_runs(archives.index_archives(written, f"file:{tmp_path}/runs")).collect()
    assert sorted(((r.page_id or 0), r.payload_bytes, r.record_type, r.refers_to or 0) for r in got) == [
        (0, 1, "response", 0), (0, 9, "response", 0), (5, 1, "revisit", 7), (5, 1, "revisit", 8), (7, 1, "response", 0), (8, 1, "response", 0), (8, 1, "response", 0)]
    assert archives.write_archives(pages.where("false"), f"file:{tmp_path}/none") is not None


def test_long_and_equal_vectors(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(6, 1536))
    near = base[:3] + 0.2 * draw.normal(size=(3, 1536))
    every = np.concatenate([base, near, base[:1], base[:1], base[5:], 3 * base[1:2]])
    rows = [(i, v.tolist()) for i, v in enumerate(every)] + [(90, None), (91, None), (92, [0.0] * 1536), (93, [0.0] * 1536), (94, [1.0, 2.0]), (95, [1.0, 2.0])]
    got = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    unit = every / np.linalg.norm(every, axis=1)[:, None]
    links = ((unit @ unit.T) >= vectors.COSINE).sum(axis=1) - 1
    assert {r.id: r.n_links for r in got} == {**dict(enumerate(links)), 90: 0, 91: 0, 92: 0, 93: 0, 94: 1, 95: 1}
    assert {r.id for r in got if r.kept} == {0, 1, 2, 3, 4, 5, 90, 91, 92, 93, 94}


def test_signed_token_spans_equal_a_plain_search():
    plain = re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
    draw = np.random.default_rng(8)
    for _ in range(3000):
        text = "".join(draw.choice(["eyJ", "abcdefgh", "x", ".", ".", " ", "-_"], int(draw.integers(1, 25))))
        assert list(secrets._token_spans(text)) == [m.span() for m in plain.finditer(text)]


def test_a_long_run_of_token_starts_is_read_once():
    start = time.process_time()
    assert secrets.find_secrets("eyJ" * 3_500_000) == []
    assert time.process_time() - start < 20
