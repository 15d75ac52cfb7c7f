"""The corpus pipeline: the effect of each stage, and rows without an id of their own."""

import zlib

import pytest

import corpus_pipeline
from paystar.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=60):
    return " ".join(f"w{zlib.crc32(f'{seed}-{k}'.encode()) % 5000}" for k in range(n))


def rows(spark, pairs):
    return spark.createDataFrame([(i, t, "en", "site", len(t or "")) for i, t in pairs], SCHEMA)


def kept(df):
    return sorted(((r.doc_id if r.doc_id is not None else -1, r.text) for r in df.collect()), key=str)


def test_one_of_each_group_stays(spark):
    a, b, c = prose("a"), prose("b"), prose("c")
    docs = rows(spark, [(5, a), (3, a), (7, b), (7, b), (7, c), (None, c), (None, prose("d")), (None, prose("d")), (None, a)])
    got = corpus_pipeline.drop_copies(spark, docs, "")
    assert got.columns == docs.columns
    assert kept(got) == sorted([(3, a), (7, b), (7, c), (-1, prose("d"))], key=str)
    assert corpus_pipeline.drop_copies(spark, docs.limit(0), "").collect() == []


def test_leaks_go_whatever_their_id(spark, scratch_dir):
    item = prose("item", 30)
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = rows(spark, [(None, f"{prose('x')} {item} end"), (None, prose("y")), (4, item), (4, prose("z")), (5, None)])
    got = corpus_pipeline.drop_leaks(spark, docs, scratch_dir)
    assert kept(got) == sorted([(-1, prose("y")), (4, prose("z")), (5, None)], key=str)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_whole_run(spark, data_root, sample):
    docs = spark.read.parquet(f"{data_root}/{sample}/documents.parquet")
    stages = {}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, f"{data_root}/{sample}")
        stages[name] = (docs.count(), after.count())
        if name != "packing":
            assert after.schema.names == docs.schema.names
            docs = after
    toxic = queries.score_toxicity(spark, f"{data_root}/{sample}").filter("predicted = 1").count()
    assert stages["toxicity"][0] - stages["toxicity"][1] == toxic
    assert stages["line dedup"][0] == stages["line dedup"][1]
    packed = corpus_pipeline.run(spark, f"{data_root}/{sample}")
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert packed.count() == stages["packing"][1]
