"""A training corpus from raw documents: drop toxic texts, boilerplate lines, near
duplicates and benchmark leaks, then pack what is left into sequences.

Each stage takes (spark, docs, data_dir) and works on all that the stage before
kept.  All but the last return the columns of ``documents``.  ``run`` stores
every stage's result before the next one reads it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm import queries
from paystar.llm.boilerplate import drop_boilerplate
from paystar.llm.decontamination import find_leaks
from paystar.llm.frames import broadcast_if_small, checkpointed
from paystar.llm.packing import pack
from paystar.llm.simhash import fingerprint, near_duplicates
from paystar.llm.toxicity import toxicity
from paystar.operators.keys import ensure_checkpoint_dir


def _without(docs: DataFrame, rejected: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` but for those whose ``key`` is in ``rejected``."""
    return docs.join(broadcast_if_small(checkpointed(rejected.select(key).distinct())), key, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts that score below the toxicity limit."""
    grammar = queries.toxicity_grammar(spark, data_dir)
    return docs.filter(toxicity(F.col("text"), grammar) < queries.TOXIC_SCORE)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All texts, without the boilerplate lines of their source."""
    return drop_boilerplate(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates.

    Of rows that share an id, or have none, one of each fingerprint stays; those
    without an id go if a document with an id is like them."""
    groups = checkpointed(near_duplicates(docs, shingle=3, radius=2))
    kept = _without(docs, groups.filter("doc_id != component_id")).select(docs.columns)
    shared = checkpointed(groups.groupBy("doc_id").count().filter("doc_id is null or count > 1").select(F.col("doc_id").alias("_id")))
    if shared.isEmpty():
        return kept
    same = F.col("doc_id").eqNullSafe(F.col("_id"))
    known = groups.filter("doc_id is null and component_id is not null").select("fingerprint").distinct()
    rest = (kept.join(broadcast_if_small(shared), same, "left_semi")
            .withColumn("fingerprint", F.lower(F.lpad(F.hex(fingerprint(F.col("text"), 3)), 16, "0")))
            .dropDuplicates(["doc_id", "fingerprint"]))
    named = rest.filter("doc_id is not null").unionByName(rest.filter("doc_id is null").join(known, "fingerprint", "left_anti"))
    return kept.join(broadcast_if_small(shared), same, "left_anti").unionByName(named.select(docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    told = docs.withColumn("_text_hash", F.xxhash64("text"))  # by text, as ids may be missing or repeated
    leaks = find_leaks(told, spark.read.parquet(f"{data_dir}/benchmark.parquet"), id_col="_text_hash")
    return _without(told, leaks, "_text_hash").select(docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The kept documents' pieces with their places in training sequences."""
    return pack(docs, queries.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near duplicates", drop_copies),
    ("decontamination", drop_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Stages' results go to a new folder below the shared checkpoint folder; each is
    removed once the next is stored."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    paths = spark._jvm.org.apache.hadoop.fs
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
        if k:
            used = paths.Path(f"{folder}/{k - 1}")
            used.getFileSystem(spark._jsc.hadoopConfiguration()).delete(used, True)
    return docs
