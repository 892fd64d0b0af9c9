"""Corpus operators against brute force, round trips and held-out accuracy, on small rows made up here."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from costlake.llm import (archives, chat, decontamination, language, near_duplicates, passages, pieces, quality, secrets,
                          vectors)
from costlake.llm.fm_index import FmIndex
from costlake.operators.graph import connected_components

DOCUMENTS = "doc_id long, text string, found int, kept string"  # two columns share names with the results


def prose(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeinorst") for _ in range(draw.randint(2, 8))) for _ in range(count))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], DOCUMENTS)


ODD = [None, "", " \n", "é", "x" * 200_000, "a b c", "a b c"]


def test_fm_index_finds_what_a_scan_finds():
    draw = np.random.default_rng(3)
    text = np.concatenate([np.append(draw.integers(1, 4, n), 0) for n in (40, 1, 300, 40)])
    wanted = np.array([[0, 1, 2], [3, 3, 3], [0, 0, 1], [1, 2, 3]])
    index = FmIndex(text, 3)
    for phrase, low, high in zip(wanted, *index.search(wanted)):
        bare = phrase[phrase > 0].tolist()
        want = [i for i in range(len(text)) if text[i:i + len(bare)].tolist() == bare]
        assert sorted(index.locate(np.arange(low, high)).tolist()) == want


def test_benchmark_passages(spark):
    item, short = prose(1, 30), "Zq Xw"
    words = item.split()
    texts = [*ODD, f"{prose(2, 50)} {' '.join(words[4:20]).upper()} {prose(3, 50)}", f"{prose(4, 99)} zq, xw!", " ".join(words[:12])]
    benchmark = spark.createDataFrame([(5, item), (40, short), (7, None), (8, "")], "item_id int, text string")
    found = decontamination.with_contamination(decontamination.find_benchmark_passages(documents(spark, texts), benchmark))
    rows = {r["kept"]["doc_id"]: r for r in found.collect()}
    assert len(rows) == len(texts) and rows[7]["kept"]["kept"] == "x"
    assert (rows[7]["n_hit"], rows[7]["found"]["items"], rows[7]["contaminated"]) == (16, ["5"], True)
    assert (rows[8]["n_hit"], rows[8]["found"]["items"], rows[8]["contaminated"]) == (2, ["40"], False)
    assert all(rows[i]["n_hit"] == 0 for i in (*range(7), 9))


def test_several_passes_over_a_benchmark_agree_with_one(spark, monkeypatch):
    items = [prose(i, 20) for i in range(8)]
    texts = [None, *(f"{a} {prose(50, 9)} {b}" for a, b in zip(items, items[3:]))]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    read = lambda: sorted(map(str, decontamination.find_benchmark_passages(documents(spark, texts), benchmark).collect()))
    once = read()
    monkeypatch.setattr(decontamination, "PASS_BYTES", 400)
    assert read() == once


def test_repeated_passages_match_brute_force(spark):
    shared, copy = prose(1, 40), prose(2, 60)
    texts = [*ODD, copy, f"{prose(3, 20)} {shared} {prose(4, 9)}", f"{shared}\n{prose(5, 30)}", copy,
             f"{prose(6, 8)} {' '.join(shared.split()[5:18])}", " ".join(shared.split()[:12])]
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen, want = set(), {}
    for i, w in enumerate(words):
        windows = [tuple(w[j:j + 13]) for j in range(len(w) - 12)]
        gone = {k for j, x in enumerate(windows) if x in seen for k in range(j, j + 13)}
        seen.update(windows)
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = {r["kept"]["doc_id"]: tuple(r["found"]) for r in passages.remove_repeats(documents(spark, texts)).collect()}
    assert got == want and want[10][1] == 60 and want[11][1] == 13


def test_common_weight_is_the_sum_of_smaller_weights():
    texts = pa.array([*ODD, "a b a b a b a b a b a b", "a b a b a b a b", prose(3, 80), prose(3, 60), None])
    rare = np.random.default_rng(4).uniform(1, 2, near_duplicates.COUNTERS).astype(np.float32)
    common, total = near_duplicates.common_weight(texts, rare)
    row, key, weight = near_duplicates.weighted_shingles(texts, rare)
    weights = [dict(zip(key[row == i].tolist(), weight[row == i].tolist())) for i in range(len(texts))]
    for i, left in enumerate(weights):
        assert np.isclose(total[i], sum(left.values()), rtol=1e-4)
        for j, right in enumerate(weights):
            if i != j:
                assert np.isclose(common[i, j], sum(min(w, right[k]) for k, w in left.items() if k in right), rtol=1e-4)


def test_links_in_a_hot_bucket(spark, monkeypatch):
    """Made-up copies with more and more changed words, compared in blocks, link like all pairs do."""
    monkeypatch.setattr(near_duplicates, "TEXT_BLOCK", 7)
    base = prose(5, 150).split()
    texts = [" ".join(f"new{i}x{j}" if j % 15 == 7 and j < 15 * (i % 6) else w for j, w in enumerate(base)) for i in range(40)]
    rare = np.ones(near_duplicates.COUNTERS, np.float32)
    common, total = near_duplicates.common_weight(pa.array(texts), rare)
    near = (common / (total[:, None] + total - common) >= 0.8) | np.eye(len(texts), dtype=bool)
    component = np.arange(len(texts))
    for _ in texts:
        component = np.array([component[n].min() for n in near])
    members = spark.createDataFrame([(1, i, i) for i in range(len(texts))], "bucket long, id long, label long")
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    links = near_duplicates.links_in_buckets(members, table, rare, 0.8)
    got = connected_components(members.select(F.col("id").alias("node")), links.toDF("src", "dst")).collect()
    assert {r["node"]: r["component"] for r in got} == dict(enumerate(component.tolist()))
    assert 1 < len(set(component.tolist())) < len(texts)


def test_near_duplicates(spark):
    base = prose(1, 200).split()
    near = " ".join([*base[:100], "changed", *base[101:]])
    far = " ".join(w if i % 12 else "other" for i, w in enumerate(base))
    texts = [*ODD, " ".join(base), near, far, prose(2, 200), " ".join(base), None]
    got = {r["id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 7, 9: 9, 10: 10, 11: 7, 12: 12}


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(1)
    base, noise = draw.normal(size=(2, 300, 24))
    every = np.concatenate([base, base + 0.33 * noise]).astype(np.float32)
    unit = every / np.linalg.norm(every.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    rows = [(i, v.tolist()) for i, v in enumerate(every)] + [(900, None), (901, []), (902, [0.0] * 24), (903, [float("nan")] * 24), (904, [1.0, None])]
    got = {r["id"]: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert [got[i]["n_links"] for i in range(len(every))] == near.sum(axis=1).tolist() and near.any()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 905))


def test_conversations_read_back(spark):
    # Made-up turns, some of which hold control strings.
    rows = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "a<\\|b\n<|im_end|>"), (1, 2, None, None),
            (2, 0, "assistant", "é"), (2, 0, "assistant", "é"), (3, 0, "us\ner\\n", "")]
    got = {r["conv_id"]: r for r in chat.formatting_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (1, 2, 3):
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        learned = "".join(t for r, t in turns if r == "assistant")
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (got[conv]["n_turns"], got[conv]["loss_chars"]) == (len(turns), len(learned))
        assert got[conv]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_archives_hold_every_page_in_order(spark, tmp_path):
    rows = [(1, "http://b.example/x", "same"), (2, "http://a.example/", "same"), (3, None, None), (4, "http://a.example/", "é" * 9), (9, "no url\n", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    runs = archives.index_archives(archives.write_archives(pages, f"file://{tmp_path}/a"), f"file://{tmp_path}/runs")
    got = archives.merge_runs(runs).collect()
    assert [(r["url_key"], r["page_id"]) for r in got] == sorted((r["url_key"], r["page_id"]) for r in got)
    assert {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in got} == {
        1: (4, "revisit", 9), 2: (4, "revisit", 9), 3: (0, "response", None), 4: (18, "response", None), 9: (4, "response", None)}


def test_secrets_need_the_structure_of_a_key():
    # Made up: an RSA key of nine small numbers and a token with a plain header.
    import base64
    inner = b"".join(b"\x02\x08" + bytes([i] * 8) for i in range(9)).replace(b"\x02\x08" + bytes(8), b"\x02\x01\x00", 1)
    key = base64.b64encode(b"\x30" + bytes([len(inner)]) + inner).decode()
    part = lambda s: base64.urlsafe_b64encode(s.encode()).decode().rstrip("=")
    token = f"{part('{\"alg\":\"HS256\"}')}.{part('{\"sub\":\"1\"}')}.c2lnbmVk"
    text = f"é key {key}\n {token} PASSWORD = 'abcdefgh1' token=short AKIA{'A1' * 8} {'ab' * 16} {key[:-8]}AAAAAAAA{'M' * 60}"
    found = [(kind, text[a:b]) for kind, a, b in secrets.find_secrets(text)]
    assert ("private_key", key) in found and ("signed_token", token) in found
    assert [k for k, _ in found] == ["private_key", "signed_token", "assign", "access", "hex"]
    assert secrets.MASK in secrets.mask(text) and "abcdefgh1" not in secrets.mask(text)


def test_private_keys_in_common_layouts():
    # Made up: an RSA key of nine numbers and an OpenSSH key, filled with counted bytes.
    import base64
    import textwrap
    rsa = b"\x02\x01\x00" + b"".join(b"\x02\x20" + bytes(range(i, i + 32)) for i in range(1, 9))
    string = lambda data: len(data).to_bytes(4, "big") + data
    ssh = b"openssh-key-v1\0" + string(b"none") * 2 + string(b"") + b"\0\0\0\1" + string(bytes(51)) + string(bytes(range(136)))
    for data in (b"\x30\x82" + len(rsa).to_bytes(2, "big") + rsa, ssh):
        lines = textwrap.wrap(base64.b64encode(data).decode(), 64)
        for between in ("\n", "\r\n", "\\n", "\\r\\n", "\\\\n", "\n    ", "\r\n\t"):
            key = between.join(lines)
            for before, after in (("-----BEGIN KEY-----", "-----END KEY-----"), ("B" * 64, "some"), ("", f"two{between}words")):
                text = f'é "key": "{before}{between}{key}{between}{after}"'
                assert [text[a:b] for kind, a, b in secrets.find_secrets(text) if kind == "private_key"] == [key]
                assert lines[0] not in secrets.mask(text)
        pair = "\n  ".join([*lines, *lines])
        assert [k for k, _, _ in secrets.find_secrets(pair)] == ["private_key"] * 2


@pytest.fixture(scope="module")
def model():
    return pieces.Pieces.load(pieces.model_path())


def test_segmentation_equals_the_library_and_decodes(model):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    texts = [prose(1, 300), "  two  spaces\n\ttab ", "Ünïcode 日本 " + "long" * 40, "", "aaaaaaaaaaaa"]
    assert pieces.Encoder(model, 0.0, 1).encode(pa.array(texts)).to_pylist() == library.encode(texts)
    odd = [*texts, "▁ sign ▁▁", " ", "\0", "😀" * 70]
    one, other = (pieces.Encoder(model, 0.3, seed).encode(pa.array(odd)) for seed in (1, 2))
    assert one != other and one == pieces.Encoder(model, 0.3, 1).encode(pa.array(odd))
    assert all(pieces.Decoder(model).decode(x).to_pylist() == odd for x in (one, other))


def test_dropout_is_the_same_for_one_word_and_for_many(model):
    merges, key = pieces.Merges(model), 2 ** 63 + 12345
    for word in (" thereafter", " aaaaaaaa", " on"):
        symbols = merges.symbol[[ord(c) for c in word]][None]
        many = merges.segment(symbols, np.array([len(word)]), 0.4, np.array([key], np.uint64))[0]
        assert many.tolist() == model.segment(word, 0.4, key)


def test_every_occurrence_draws_its_own_merges(model, monkeypatch):
    encode = lambda texts: pieces.Encoder(model, 0.1, 1).encode(pa.array(texts)).to_pylist()
    # The first word has one merge, which a tenth of the texts skips, and a tenth of the places in one text.
    whole = model.segment(" a")
    assert len(whole) == 1
    split = sum(ids[:1] != whole for ids in encode([f"a {i}" for i in range(4000)]))
    assert 300 < split < 500
    assert 300 < len(encode([" ".join("a" * 4000)])[0]) - 4000 < 500
    # Work shared between occurrences without a skipped merge changes nothing.
    texts = [prose(1, 300), prose(1, 300) + " é 😀 😀", "on " * 99, "", None, "x" * 999]
    shared = encode(texts)
    monkeypatch.setattr(pieces, "SHARED_MERGES", 0)
    assert shared == encode(texts)


def test_held_out_accuracy(spark, sf_small):
    root = os.path.join(os.path.dirname(sf_small), "sf0.1")
    spoken = language.language_report(spark, root).where("held_out").join(spark.read.parquet(f"{root}/documents.parquet"), "doc_id")
    assert spoken.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.97
    judged = quality.quality_report(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    assert judged.where("quality is not null").selectExpr("avg(int(predicted = quality))").first()[0] > 0.97


@pytest.mark.parametrize("texts", [[], ODD])
def test_rows_without_id(spark, texts):
    docs = documents(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") > 4, F.col("doc_id")))
    named = docs.where("doc_id is not null").count()
    assert near_duplicates.near_duplicate_classes(docs).count() == named
    assert passages.remove_repeats(docs).count() == len(texts)
    some = docs.select("doc_id", F.array(F.lit(1.0), F.length("text").cast("double")).alias("embedding"))
    assert vectors.near_duplicate_vectors(some, "doc_id").count() == named


@pytest.mark.parametrize("texts", [[], ODD])
def test_odd_and_empty_tables(spark, model, texts):
    docs = documents(spark, texts).withColumn("lang", near_lang())
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert language.identify_languages(docs, language.train(docs)).count() == len(texts)
    assert quality.score_quality(docs, quality.train(docs, labels)).where("found.score between 0 and 1").count() == len(texts)
    assert pieces.encode_texts(docs, model).where("found.lossless").count() == len(texts)
    assert secrets.mask_secrets(docs).count() == len(texts)
    assert near_duplicates.near_duplicate_classes(docs).count() == len(texts)
    assert passages.remove_repeats(docs).count() == len(texts)


def near_lang():
    from pyspark.sql import functions as F
    return F.when(F.col("doc_id") % 2 == 0, "en")
