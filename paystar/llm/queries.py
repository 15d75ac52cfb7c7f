"""The text operators applied to a folder of Parquet tables.

Each function takes (spark, data_dir) and works on a whole table: ``documents``
(doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``pages`` (page_id, url,
html) and ``benchmark`` (item_id, text)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm.boilerplate import drop_boilerplate
from paystar.llm.cutting_stock import pack_exactly
from paystar.llm.decontamination import find_leaks
from paystar.llm.main_text import main_text
from paystar.llm.packing import pack
from paystar.llm.personal_data import BASE, find_personal_data, span_list
from paystar.llm.quality import judge
from paystar.llm.search import search
from paystar.llm.simhash import near_duplicates
from paystar.llm.toxicity import Grammar, fit, toxicity

TOXIC_SCORE = 0.3
LABELLED_ROWS = 20_000
TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, whose labels are kept for judging the scores."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_grammar(spark: SparkSession, data_dir: str, rows: int = LABELLED_ROWS) -> Grammar:
    """The grammar fitted to at most ``rows`` labelled documents, drawn by a hash of their ids."""
    labels = (_table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return fit(docs.join(F.broadcast(labels), "doc_id"), label="toxic")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score; 0.3 or more counts as toxic."""
    score = toxicity(F.col("text"), toxicity_grammar(spark, data_dir))
    return (_table(spark, data_dir, "documents")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word, symbol and repetition counts, and whether it is kept."""
    return judge(_table(spark, data_dir, "documents"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return (_table(spark, data_dir, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its near-duplicate group."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle=3, radius=2)


def locate_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the basic kinds."""
    found = find_personal_data(_table(spark, data_dir, "documents"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE],
                        F.sha2(span_list(of(*BASE)), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def drop_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that a hundredth of its source's pages carry."""
    return (drop_boilerplate(_table(spark, data_dir, "documents"), dropped="n_dropped")
            .select("doc_id", "source", "text", "n_dropped"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least 80 percent of a benchmark item in runs of five or more words."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of at most 2048 tokens."""
    return pack(_table(spark, data_dir, "documents"), tokenizer_file())


def pack_without_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, tokenized and packed into full sequences of 2048 tokens."""
    return pack_exactly(_table(spark, data_dir, "documents"), tokenizer_file())


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
