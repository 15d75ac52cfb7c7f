"""Boilerplate lines, found by how many pages of a site carry them.

For every site, the pages with a line are divided by all its pages.  Lines above
a share of the pages are dropped: menus, notices and slogans are frequent on
their own site only.  Copies of a page count once, on both sides of the ratio,
or a much copied article would pass for boilerplate.  Exact copies are told by
their text.  Edited ones agree in nearly all words besides their frequent lines,
as MinHash sketches show.  Pages made from one template do not: they share a
pattern, but differ in what they are about."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.llm.frames import broadcast_if_small, checkpointed

MAX_RATIO = 0.01
#: A ratio of a few pages says little: a line shared by four of them may be a quotation.
MIN_PAGES = 5
#: Copies have this share of their distinct words in common; pages with fewer words are told apart by their text alone.
COPY, COPY_WORDS = 0.7, 20
#: Of the minima, 10 groups of 3: pages with 0.7 of their words in common share a whole group in 98 of 100 cases.
_MINIMA, _GROUP = 30, 3
_FACTORS = np.random.default_rng(42).integers(0, 2 ** 63, _MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)


def sketch(text: str) -> np.ndarray | None:
    """Minima of the words' hashes: texts agree in about as many of them as of their words.  None for short texts."""
    words = set(text.encode("utf-8", "surrogatepass").lower().split())
    if len(words) < COPY_WORDS:
        return None
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return np.array([(hashes * f >> np.uint64(32)).min() for f in _FACTORS]).astype(np.uint32).view(np.int32)


def _sketches(text: Column) -> Column:
    @F.pandas_udf("array<int>")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([sketch(t) for t in texts], dtype=object)
    return compute(text)


def _line_hash(line: Column) -> Column:
    """Hash of a trimmed line; null for a blank one."""
    bare = F.trim(line)
    return F.when(bare != "", F.xxhash64(bare))


def _line_hashes(text: Column) -> Column:
    return F.array_compact(F.array_distinct(F.transform(F.split(text, "\n", -1), _line_hash)))


def _without(text: Column, lines: Column) -> Column:
    """The lines of ``text`` whose hashes are not in ``lines``."""
    return F.filter(F.split(text, "\n", -1), lambda x: ~F.coalesce(F.array_contains(lines, _line_hash(x)), F.lit(False)))


def _frequent(pages: DataFrame, totals: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """(host, lines): the lines on enough of the ``pages`` (host, page, lines)."""
    counted = pages.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(
        F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_pages)
    return (counted.join(totals, "host").filter(F.col("n") > max_ratio * F.col("pages"))
            .groupBy("host").agg(F.collect_list("line").alias("lines")))


def _first_versions(pages: DataFrame) -> DataFrame:
    """``pages`` without those that are copies of a page of lower hash on the same site."""
    groups = F.transform(F.sequence(F.lit(0), F.lit(_MINIMA // _GROUP - 1)),
                         lambda k: F.xxhash64(k, F.slice("sketch", k * _GROUP + 1, _GROUP)))
    keys = pages.filter("sketch is not null").select("host", "page", F.explode(groups).alias("key"))
    shared = checkpointed(keys.groupBy("host", "key").agg(F.min("page").alias("first"), F.max("page").alias("last"))
                          .filter("first != last").select("host", "key", "first"))
    pairs = (keys.join(broadcast_if_small(shared), ["host", "key"]).filter("page != first")
             .select("host", "page", "first").distinct())
    of_first = pages.select("host", F.col("page").alias("first"), F.col("sketch").alias("first_sketch"))
    equal = F.size(F.filter(F.zip_with("sketch", "first_sketch", lambda x, y: x == y), lambda same: same))
    copies = (pairs.join(pages.select("host", "page", "sketch"), ["host", "page"]).join(of_first, ["host", "first"])
              .filter(equal >= COPY * _MINIMA).select("host", "page").distinct())
    return pages.join(broadcast_if_small(checkpointed(copies)), ["host", "page"], "left_anti")


def boilerplate_lines(docs: DataFrame, text: str = "text", host: str = "source", max_ratio: float = MAX_RATIO,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """(host, lines): per site, the hashes of lines on more than ``max_ratio`` and ``min_pages`` or more of its pages.

    A site has at most lines-per-page / ``max_ratio`` of them."""
    texts = docs.filter(F.col(host).isNotNull() & F.col(text).isNotNull()).select(
        F.col(host).alias("host"), F.col(text).alias("text"))
    pages = texts.select("host", F.xxhash64("text").alias("page"), _line_hashes(F.col("text")).alias("lines")).distinct()
    totals = checkpointed(pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages")))
    found = checkpointed(_frequent(pages, totals, max_ratio, min_pages)).withColumnRenamed("lines", "frequent")
    none = F.array().cast("array<long>")
    marked = (texts.join(broadcast_if_small(found, F.size("frequent")), "host", "left")
              .withColumn("frequent", F.coalesce("frequent", none))
              .select("host", F.xxhash64("text").alias("page"), F.array_intersect(_line_hashes(F.col("text")), "frequent").alias("lines"),
                      _sketches(F.array_join(_without(F.col("text"), F.col("frequent")), "\n")).alias("sketch")))
    single = checkpointed(_first_versions(checkpointed(marked.distinct())).select("host", "page", "lines"))
    return _frequent(single, single.groupBy("host").agg(F.count(F.lit(1)).alias("pages")), max_ratio, min_pages)


def drop_boilerplate(docs: DataFrame, text: str = "text", host: str = "source", max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES, dropped: str | None = None) -> DataFrame:
    """``docs`` with the boilerplate lines of each site taken out of ``text``.

    All rows and columns stay, in their order; ``dropped`` names a column to add
    with the number of lines taken out.  Null texts stay null.  Rows without a
    site keep all lines, as do blank lines.  Repeated rows are changed alike; an
    empty table stays empty."""
    found = checkpointed(boilerplate_lines(docs, text, host, max_ratio, min_pages)).select(
        F.col("host").alias("_host"), F.col("lines").alias("_lines"))
    joined = docs.join(broadcast_if_small(found, F.size("_lines")), docs[host] == F.col("_host"), "left")
    all_lines = F.split(F.col(text), "\n", -1)
    kept = _without(F.col(text), F.col("_lines"))
    changed = F.when(F.col("_lines").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    columns = [changed.alias(text) if c == text else F.col(c) for c in docs.columns]
    if dropped:
        gone = F.when(F.col("_lines").isNull(), 0).otherwise(F.size(all_lines) - F.size(kept))
        columns.append(F.coalesce(gone, F.lit(0)).alias(dropped))
    return joined.select(columns)
