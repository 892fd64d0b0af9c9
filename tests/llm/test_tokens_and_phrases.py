"""Token alignment, packing and collocations against plain versions that follow their definitions.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from costlake.llm import alignment, collocations, packing
from costlake.llm.pieces import MODEL_FILE
from costlake.llm.stretches import BYTE_FILE, ByteTokenizer, byte_values, tokenizer_path

TEXTS = ["the red house by the sea", "the red house by the sea", "The red house, by  the old sea.\nA new line\r\n\tand more ", "",
         None, " ", "   leading", "a▁b holds the sign for spaces", "été à l’île 中文 字 😀 x", "<|endoftext|> as text <s>",
         "no break  spaces  here", "x" * 3000, "many " * 3000, " " * 2500 + "end", "I'm sure you're 12 34ab", "\0 and \x1f\x7f"]


@pytest.fixture(scope="module")
def texts(spark):
    """Odd texts with repeated and missing ids, and a column that clashes with the operators' own names."""
    rows = [(i if i != 5 else None, t, "odd") for i, t in enumerate(TEXTS)] + [(0, "another text of the same id", "odd")]
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


@pytest.fixture(scope="module")
def byte_tokenizer():
    return ByteTokenizer(tokenizer_path(BYTE_FILE))


def plain_alignment(rows):
    """Walk through both token lists of each text and link what overlaps."""
    first = tokenizers.Tokenizer.from_file(tokenizer_path(BYTE_FILE))
    first.encode_special_tokens = True
    second, values = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(MODEL_FILE)), byte_values()
    found = []
    for doc, text in rows:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        bytes_a = [bytes(values[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        links, groups = [], []
        if text and b"".join(bytes_a) == b"".join(bytes_b) == b" " + text.encode():
            ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]), np.cumsum([len(x) for x in bytes_b])
            i = j = from_i = from_j = 0
            while i < len(a):
                links.append((a[i], b[j]))
                step_a, step_b = ends_a[i] <= ends_b[j], ends_b[j] <= ends_a[i]
                i, j = i + int(step_a), j + int(step_b)
                if step_a and step_b:
                    groups.append(",".join(map(str, a[from_i:i])) + "|" + ",".join(map(str, b[from_j:j])))
                    from_i, from_j = i, j
        else:
            a = b = []
        found.append((doc, len(a), len(b), groups, links))
    documents = Counter(pair for *_, links in found for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    return [(doc, n_a, n_b, len(groups), len(links), sum(documents[p] == most[p[0]] for p in links), sum(documents[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if links else "") for doc, n_a, n_b, groups, links in found]


@pytest.mark.parametrize("at_once", [alignment.PAIRS_AT_ONCE, 50])
def test_alignment_follows_both_token_lists(spark, texts, byte_tokenizer, monkeypatch, at_once):
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", at_once)  # 50: the counts are sent in many turns
    second = alignment.PieceTokenizer.load(tokenizer_path(MODEL_FILE))
    got = [tuple(r) for r in alignment.align_documents(texts, byte_tokenizer, second).collect()]
    assert sorted(got, key=str) == sorted(plain_alignment([(r.doc_id, r.text) for r in texts.collect()]), key=str)


def test_alignment_of_no_documents(texts, byte_tokenizer):
    second = alignment.PieceTokenizer.load(tokenizer_path(MODEL_FILE))
    assert alignment.align_documents(texts.where("false"), byte_tokenizer, second).count() == 0


def plain_pieces(rows):
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(BYTE_FILE))
    for doc, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        cuts = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            yield doc, piece, a, b - a, zlib.crc32(struct.pack(f"<{b - a}I", *ids[a:b]))


def sequences(rows):
    """Check that pieces lie in their sequences without gaps; return the number of sequences."""
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE
    return len(held)


def test_packed_pieces_hold_all_tokens(texts, byte_tokenizer):
    got = packing.pack_documents(texts, byte_tokenizer).collect()
    assert sorted([tuple(r)[:5] for r in got], key=str) == sorted(plain_pieces([(r.doc_id, r.text) for r in texts.collect()]), key=str)
    sequences(got)
    assert packing.pack_documents(texts.where("false"), byte_tokenizer).count() == 0


def test_small_groups_merge_what_they_leave_over(spark, tmp_path):
    length = np.random.default_rng(5).integers(1, 700, 3000)
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(length)], "item long, length long").write.parquet(str(tmp_path / "items"))
    got = packing.pack(spark.read.parquet(str(tmp_path / "items")), group=40).collect()
    assert sorted(r.item for r in got) == list(range(3000))
    apart = sum(packing.best_fit(length[i:i + 40])[0].max() + 1 for i in range(0, 3000, 40))
    assert -(-length.sum() // packing.SEQUENCE) <= sequences(got) < apart


def plain_collocations(rows):
    """Count every phrase on its own."""
    count, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, lowered = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            count[lang].update(tuple(w[i:i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    for lang, f in count.items():
        kept, found = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}, []
        for p, a in kept.items():
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if not any(2 * b >= a for q, b in kept.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:2000], 1):
            yield lang, rank, phrase.decode(), -a, left, right, words[lang], -score


@pytest.mark.parametrize("common", [collocations.COMMON, 3])
def test_collocations_match_separate_counts(spark, monkeypatch, common):
    monkeypatch.setattr(collocations, "BATCH_BYTES", 3000)  # many batches and groups; with 3, most pairs are common in a batch
    monkeypatch.setattr(collocations, "COMMON", common)
    rng, vocabulary = np.random.default_rng(3), ["Steel", "bar", "ready-mixed", "concrete", "of", "the", "été", "中文", "x,", "end.", "a b", "line\n"]
    rows = [(["en", "fr", None, "und"][i % 4], " ".join(rng.choice(vocabulary, 60, p=np.arange(12, 0, -1) / 78))) for i in range(150)]
    rows += [("en", "the very same row " * 5)] * 20 + [("en", None), ("fr", ""), ("de", "rare words")]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, rank int")
    got = [tuple(r) for r in collocations.mine_collocations(documents).collect()]
    assert sorted(got) == sorted(plain_collocations(rows))
    assert collocations.mine_collocations(documents.where("false")).count() == 0
