"""The whole corpus pipeline on made-up documents, of which each stage has something to drop."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from .conftest import prose

GOOD, BAD = "river stone garden window letter morning".split(), "zzkq xxvw qqjj wwzx kkqz vvxj".split()


def text_of(vocabulary, seed, count=60):
    pick = random.Random(seed)
    return " ".join(f"{pick.choice(vocabulary)}{pick.randrange(40)}" for _ in range(count))


@pytest.fixture()
def folder(spark, tmp_dir):
    item = prose(99, 40).replace("\n", " ")
    line = "this line stands in two documents and goes from the later one"
    texts = {i: text_of(GOOD, i) for i in range(30)} | {i: text_of(BAD, i) for i in range(30, 60)}
    texts[1] = texts[0] + " changed"                         # a near copy
    texts[3] += "\n" + line
    texts[4] += "\n" + line                                  # a repeated line
    texts[5] += " " + item                                   # a leaked benchmark item
    rows = [(i, t, "abc"[i % 3], len(t), i, 0.25, "mine", i) for i, t in texts.items()]
    rows += [(100, None, "a", None, 100, 0.25, "mine", 100), (101, "", None, 0, 101, 0.25, "mine", 101), rows[7]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int, size int, score double, `my col` string, n_lines int")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i < 30)) for i in texts], "doc_id long, quality int").write.parquet(f"{tmp_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    return tmp_dir


def test_each_stage_drops_its_own(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns + (["taken"] if name == "mix" else [])
        docs = corpus_pipeline.cut_lineage(out)
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert set(kept["quality"]) - {100, 101} == set(range(30))
    assert kept["lines"][4].text == text_of(GOOD, 4) and kept["lines"][4].n_chars == len(text_of(GOOD, 4))
    assert "stands in two" in kept["lines"][3].text
    assert len({0, 1} & set(kept["similar documents"])) == 1
    assert set(kept["similar documents"]) - set(kept["benchmark"]) == {5}
    assert all(r.size == i and r.score == 0.25 and r["my col"] == "mine" and r.n_lines == i for i, r in kept["mix"].items())
    assert kept["mix"] and all(r.taken > 0 for r in kept["mix"].values())


def test_no_documents(spark, folder, tmp_dir):
    none = spark.read.parquet(f"{folder}/documents.parquet").filter("false")
    for _, stage in corpus_pipeline.STAGES:
        none = corpus_pipeline.cut_lineage(stage(spark, none, folder))
    assert none.count() == 0 and none.columns[-1] == "taken"
