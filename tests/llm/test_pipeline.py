"""The corpus pipeline on small made-up tables with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeinorst") for _ in range(draw.randint(2, 8))) for _ in range(count))


def write(spark, folder, texts, items):
    rows = [(i, t, "en" if i is None or i % 2 else None, None, len(t or "")) for i, t in texts]
    spark.createDataFrame(rows, COLUMNS).withColumn("found", F.lit(1)).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_takes_effect(spark, tmp_path):
    item, base = prose(1, 20), prose(2, 150).split()
    near = " ".join([*base[:70], "changed", *base[71:]])
    secret = f"{prose(3, 60)} password = made0up0secret"
    texts = [(0, None), (1, ""), (2, " 12 \n"), (3, " ".join(base)), (4, near), (5, f"{prose(4, 30)} {item}"), (6, secret),
             (7, prose(5, 90)), (7, prose(5, 90)), (None, prose(6, 40)), (9, "y" * 100_000)]
    root = write(spark, tmp_path, texts, [("a", item), ("b", None)])
    encoded = corpus_pipeline.run(spark, root).collect()
    # Without letters: 0 to 2; near copy: 4; benchmark text: 5; repeated row: the second 7.
    assert sorted((r["doc_id"] or -1) for r in encoded) == [-1, 3, 6, 7, 9]
    assert all(r["lossless"] and r["n_pieces"] for r in encoded)


def test_stages_but_the_last_keep_the_columns(spark, tmp_path):
    root = write(spark, tmp_path, [(1, prose(1, 50)), (2, f"{prose(2, 60)} password = made0up0secret")], [("a", prose(3, 20))])
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns
    masked = {r["doc_id"]: r for r in docs.collect()}
    assert masked[2]["text"].endswith(" [SECRET]") and masked[2]["n_chars"] == len(masked[2]["text"])


@pytest.mark.parametrize("items", [[], [("a", None)]])
def test_empty_tables(spark, tmp_path, items):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], items)).count() == 0
