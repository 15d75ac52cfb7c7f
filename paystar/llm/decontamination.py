"""Benchmark leaks found by greedy string tiling.

A document and a benchmark item meet if they share a run of five words.  Then
the longest runs that both have are marked, one after another and never
overlapping, as Karp-Rabin hashes find them.  The share of the item's words
that end up marked is its coverage.  Runs may stand in any order, so passages
whose sentences were moved around are found as well.

The benchmark is read in blocks of bounded size.  Each block goes to all
executors and meets every document once."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_RUN = 5
MIN_COVERAGE = 0.8
BLOCK_CHARS = 8_000_000

#: Lao, Thai, Burmese, Khmer, Japanese and Chinese, which are written without blanks: each character is a word.
_SOLID = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
_WORD = re.compile(rf"[{_SOLID}]|[^\W{_SOLID}]+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def word_ids(text: str | None) -> np.ndarray:
    """The words of a text as 64-bit hashes."""
    found = words(text)
    return np.fromiter((xxhash.xxh64_intdigest(w.encode("utf-8", "surrogatepass")) for w in found), np.uint64, len(found))


def running_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all windows of ``length`` ids."""
    n = len(ids) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * _FACTOR + ids[k:k + n]
    return total


def greedy_tiles(item: np.ndarray, doc: np.ndarray, min_run: int = MIN_RUN) -> list[tuple[int, int, int]]:
    """Tiles (start in item, start in doc, length), the longest first, none overlapping."""
    places = defaultdict(list)
    for i, h in enumerate(running_hashes(item, min_run).tolist()):
        places[h].append(i)
    hashes = running_hashes(doc, min_run)
    seeds = [(i, int(j)) for j in np.flatnonzero(np.isin(hashes, np.array(list(places), np.uint64)))
             for i in places[int(hashes[j])]]
    a, b = item.tolist(), doc.tolist()
    used_a, used_b, tiles = bytearray(len(a)), bytearray(len(b)), []
    while seeds:
        best, runs, covered = 0, [], {}
        for i, j in seeds:
            if covered.get(i - j, -1) >= i:  # inside a run already measured on this diagonal
                continue
            n = 0
            while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and not (used_a[i + n] or used_b[j + n]):
                n += 1
            covered[i - j] = i + n - min_run
            if n >= min_run:
                runs.append((i, j, n))
                best = max(best, n)
        for i, j, n in sorted(runs):
            if n == best and not (any(used_a[i:i + n]) or any(used_b[j:j + n])):
                used_a[i:i + n] = used_b[j:j + n] = b"\1" * n
                tiles.append((i, j, n))
        if not runs:
            break
        seeds = [(i, j) for i, j in seeds if not (any(used_a[i:i + min_run]) or any(used_b[j:j + min_run]))]
    return tiles


class _Block:
    """Some benchmark items, and a sorted table of the runs they can be found by.

    An item shorter than ``MIN_RUN`` words is found by all of them in a row."""

    def __init__(self, items: list[tuple[object, str]]):
        self.keys, self.items, runs = [], [], defaultdict(list)
        for key, text in items:
            ids = word_ids(text)
            if len(ids):
                found = np.unique(running_hashes(ids, min(MIN_RUN, len(ids))))
                runs[min(MIN_RUN, len(ids))].append((found, np.full(len(found), len(self.items), np.int32)))
                self.keys.append(key)
                self.items.append(ids)
        self.runs = {}
        for length, found in runs.items():
            hashes, owners = map(np.concatenate, zip(*found))
            order = hashes.argsort(kind="stable")
            self.runs[length] = hashes[order], owners[order]

    def coverages(self, text: str | None) -> list[tuple[object, float]]:
        """Items that share a run with the text, and how much of each it covers."""
        ids, met = word_ids(text), set()
        for length, (seeds, owners) in self.runs.items():
            hashes = running_hashes(ids, length)
            at = np.searchsorted(seeds, hashes)
            for first in np.unique(at[seeds[at.clip(max=len(seeds) - 1)] == hashes]).tolist():
                met.update(owners[first:np.searchsorted(seeds, seeds[first], side="right")].tolist())
        sizes = {k: len(self.items[k]) for k in sorted(met)}
        return [(self.keys[k], sum(t[2] for t in greedy_tiles(self.items[k], ids, min(MIN_RUN, n))) / n) for k, n in sizes.items()]


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[object, str]]]:
    block, size = [], 0
    for key, text in benchmark.toLocalIterator():
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((key, text))
        size += len(text)
    yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", min_coverage: float = MIN_COVERAGE,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Pairs (document, item, coverage) where the document covers at least ``min_coverage`` of the item.

    Null texts count as empty.  Items of fewer than five words are found where all
    their words stand in a row.  Items without words can't be found.
    Repeated benchmark rows count once; each repeated document row gets its own
    pairs.  An empty table on either side gives an empty result.  Other columns
    are ignored."""
    items = benchmark.select(F.col(item_id), F.col(item_text)).filter(F.col(item_text).isNotNull()).distinct()
    kind = benchmark.schema[item_id].dataType.simpleString()
    rows = docs.select(F.col(id_col), F.col(text).alias("_text"))

    def matched(block: list[tuple[object, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(_Block(block))

        @F.pandas_udf(f"array<struct<item:{kind},coverage:double>>")
        def covered(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([[{"item": k, "coverage": c} for k, c in shared.value.coverages(t) if c >= min_coverage]
                                 for t in texts], dtype=object)
        return (rows.select(F.col(id_col), F.explode(covered("_text")).alias("_leak"))
                .select(F.col(id_col), F.col("_leak.item").alias(item_id), F.col("_leak.coverage").alias("coverage")))
    return reduce(DataFrame.unionByName, [matched(b) for b in _blocks(items, block_chars)])
