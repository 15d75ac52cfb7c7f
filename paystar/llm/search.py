"""Ranked lexical search with bit-sliced Bloom signatures.

Each document has a Bloom signature of its terms: one entry for having a term,
more for having it often.  The signatures of a block of documents are stored in
slices: for each bit, a bitmap of the documents that have it set.  A term's
bitmaps, combined, show every document that has the term, and a few that don't.
Weighted and summed over a query's terms they bound the scores from above.

The documents with the highest bounds are scored first.  The tenth of their
scores proves which other documents can't be among the ten best; all the rest
are scored exactly, from their texts."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType
from pyspark.sql.window import Window

from paystar.llm.frames import broadcast_if_small, checkpointed

TOP = 10
#: A signature tells apart how often a term occurs, up to the next of these numbers.
LEVELS = np.array([1, 2, 3, 4, 6, 8, 12, 16, 32, 64])
BITS_SET = 4
BLOCK_DOCS, BLOCK_CHARS = 4096, 16_000_000
QUERIES_AT_ONCE = 1000
_STEP = 512  # documents whose bounds are summed at once

#: Letters A-Z become lower case; ASCII characters other than letters and digits become blanks.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def _positions(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """The bits (columns) that stand for terms (rows) occurring LEVELS[level] times or more."""
    mixed = (hashes + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    step = mixed >> np.uint64(32) | np.uint64(1)
    return ((mixed[:, None] + step[:, None] * np.arange(BITS_SET, dtype=np.uint64)) & np.uint64(width - 1)).astype(np.int64)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def signatures(texts: list[str | None], watched: list[bytes]) -> tuple[list[tuple[np.ndarray, np.ndarray, int, bytes]], np.ndarray]:
    """Blocks (documents, term totals, width, slices) of documents of like size, and how many documents have each watched term."""
    number: dict[bytes, int] = {}
    docs, codes, times, totals = [], [], [], np.zeros(len(texts), np.int64)
    for d, text in enumerate(texts):
        counts = Counter(terms(text))
        totals[d] = counts.total()
        docs.append(np.full(len(counts), d))
        codes.append(np.array([number.setdefault(w, len(number)) for w in counts], np.int64))
        times.append(np.fromiter(counts.values(), np.int64, len(counts)))
    doc, code, time = map(np.concatenate, (docs, codes, times))
    having = np.append(np.bincount(code, minlength=len(number)), 0)
    entries = np.bincount(doc, np.searchsorted(LEVELS, time, side="right"), len(texts)).astype(np.int64)
    hashes, size_class = _hashes(list(number))[code], np.frexp(entries)[1]
    blocks = []
    for size in np.unique(size_class[entries > 0]):
        members = np.flatnonzero((size_class == size) & (entries > 0))
        place, width = np.full(len(texts), -1), 8 << int(size)
        place[members] = np.arange(len(members))
        bits = np.zeros((width, len(members)), bool)
        for level, least in enumerate(LEVELS):
            rows = np.flatnonzero((place[doc] >= 0) & (time >= least))
            bits[_positions(hashes[rows], level, width), place[doc[rows], None]] = True
        blocks.append((members, totals[members], width, np.packbits(bits, axis=1).tobytes()))
    return blocks, having[[number.get(w, -1) for w in watched]]


class Queries(NamedTuple):
    """Queries as numbered terms, with what their scores need to know of all documents."""

    keys: list  # of each query
    words: list[bytes]  # the distinct terms of all queries
    members: list[np.ndarray]  # of each query, its terms' numbers
    weights: np.ndarray | None = None
    n_docs: int = 0
    n_terms: int = 0

    def norms(self, totals: np.ndarray) -> np.ndarray:
        """8 times the length factor of documents by their number of terms."""
        return 8 * (10 + 90 * totals * self.n_docs // self.n_terms)

    def score(self, text: str | None, wanted: list[int]) -> list[int]:
        """The exact scores of a text for some of the queries."""
        found = terms(text)
        counts, norm = Counter(found), int(self.norms(np.array([len(found)]))[0])
        value = {}
        for k in {int(t) for q in wanted for t in self.members[q]}:
            times = counts[self.words[k]]
            value[k] = int(self.weights[k]) * (10 ** 9 * times // (1000 * times + norm)) if times else 0
        return [sum(value[int(t)] for t in self.members[q]) for q in wanted]

    def bounds(self, totals: np.ndarray, width: int, slices: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """Upper bounds of a block's scores: (first document, queries x documents), some documents at a time."""
        rows, norms = np.frombuffer(slices, np.uint8).reshape(width, -1), self.norms(totals)
        hashes = _hashes(self.words)
        flat, firsts = np.concatenate(self.members), np.cumsum([0, *map(len, self.members)])[:-1]
        for first in range(0, len(totals), _STEP):
            norm, part = norms[first:first + _STEP], slice(first // 8, (first + _STEP) // 8)
            total = np.zeros((len(self.words), len(norm)), np.int64)
            alive, before = np.arange(len(self.words)), np.zeros(len(norm), np.int64)
            for level in range(len(LEVELS)):
                maps = np.bitwise_and.reduce(rows[_positions(hashes[alive], level, width), part], axis=1)
                some = maps.any(1)
                alive, maps = alive[some], maps[some]
                if not len(alive):
                    break
                most = LEVELS[level + 1] - 1 if level + 1 < len(LEVELS) else 10 ** 9
                gain = 10 ** 9 * most // (1000 * most + norm)
                has = np.unpackbits(maps, axis=1, count=len(norm))
                total[alive] += has * (self.weights[alive, None] * (gain - before))
                before = gain
            yield first, np.add.reduceat(total[flat], firsts, axis=0)


def _index(docs: DataFrame, id_col: str, text: str, queries: Queries) -> DataFrame:
    """Blocks of signatures: ids, totals, width, slices; a block may carry counts of documents that have the queries' terms."""
    id_type = docs.schema[id_col].dataType
    watched = docs.sparkSession.sparkContext.broadcast(queries.words)

    def chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
        first = size = 0
        for k, t in enumerate(texts):
            if k > first and (size + len(t or "") > BLOCK_CHARS or k - first >= BLOCK_DOCS):
                yield first, k
                first, size = k, 0
            size += len(t or "")
        if texts:
            yield first, len(texts)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for start, end in chunks(texts):
                blocks, having = signatures(texts[start:end], watched.value)
                seen = np.flatnonzero(having)
                counts = [{"term": int(t), "docs": int(having[t])} for t in seen]
                for members, totals, width, slices in blocks:
                    yield pa.RecordBatch.from_pylist([{
                        "ids": ids.take(pa.array(members + start)).to_pylist(), "totals": totals.tolist(),
                        "width": width, "slices": slices, "having": counts}], schema)
                    counts = []
    having = pa.list_(pa.struct([("term", pa.int32()), ("docs", pa.int64())]))
    schema = pa.schema([("ids", to_arrow_type(ArrayType(id_type))), ("totals", pa.list_(pa.int64())), ("width", pa.int64()),
                        ("slices", pa.binary()), ("having", having)])
    return checkpointed(docs.select(id_col, text).mapInArrow(
        build, f"ids array<{id_type.simpleString()}>, totals array<long>, width long, slices binary, "
               "having array<struct<term:int,docs:long>>"))


def _strongest(found: pa.Table, top: int) -> pa.Table:
    """The ``top`` rows of each query by bound."""
    query = found["query"].to_numpy()
    order = np.lexsort((-found["bound"].to_numpy(), query))
    place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    return found.take(pa.array(order[place < top]))


def _candidates(index: DataFrame, queries: Queries, top: int, least: np.ndarray | None = None) -> DataFrame:
    """(query, id): documents whose bound is at least ``least``; without it, each task's ``top`` by bound."""
    id_type = index.schema["ids"].dataType.elementType.simpleString()
    shared = index.sparkSession.sparkContext.broadcast((queries, least))

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, floor = shared.value
        best = None
        for batch in batches:
            for row in range(len(batch)):
                ids, totals, width, slices = (batch.column(k)[row] for k in range(4))
                for first, bounds in asked.bounds(totals.values.to_numpy(), width.as_py(), slices.as_py()):
                    limit = floor if floor is not None else np.sort(bounds, axis=1)[:, -top:][:, 0]
                    query, doc = np.nonzero((bounds > 0) & (bounds >= limit[:, None]))
                    found = pa.table({"query": pa.array(query, pa.int32()), "id": ids.values.take(pa.array(first + doc)),
                                      "bound": pa.array(bounds[query, doc], pa.int64())})
                    if floor is not None:
                        yield from found.to_batches()
                    else:
                        best = _strongest(pa.concat_tables([best, found]) if best else found, top)
        if best:
            yield from best.combine_chunks().to_batches()
    return index.select("ids", "totals", "width", "slices").mapInArrow(bounded, f"query int, id {id_type}, bound long")


def _first(rows: DataFrame, by: list, top: int) -> DataFrame:
    """The ``top`` rows of each query, numbered by ``rank``."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*by))).filter(F.col("rank") <= top)


def _scored(docs: DataFrame, id_col: str, text: str, queries: Queries, candidates: DataFrame) -> DataFrame:
    """(query, id, score) of the candidates (query, id), from their texts."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    @F.pandas_udf("array<struct<query:int,score:long>>")
    def exact(texts: pd.Series, wanted: pd.Series) -> pd.Series:
        return pd.Series([[{"query": int(q), "score": s} for q, s in zip(w, shared.value.score(t, w))]
                          for t, w in zip(texts, wanted)], dtype=object)
    asked = checkpointed(candidates.groupBy("id").agg(F.collect_set("query").alias("wanted")))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text"))
    met = rows.join(broadcast_if_small(asked, F.size("wanted")), F.col("_id").eqNullSafe(F.col("id")))
    return met.select("id", F.explode(exact("_text", "wanted")).alias("s")).select("s.query", "id", "s.score").filter("score > 0")


def _search(docs: DataFrame, id_col: str, text: str, queries: Queries, top: int) -> DataFrame:
    index = _index(docs, id_col, text, queries)
    n_docs, n_terms = index.agg(F.sum(F.size("totals")), F.sum(F.aggregate("totals", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    having = np.zeros(len(queries.words), np.int64)
    for term, n in index.select(F.explode("having").alias("h")).groupBy("h.term").agg(F.sum("h.docs")).collect():
        having[term] = n
    n_docs = n_docs or 0
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in having.tolist()], np.int64)
    queries = queries._replace(weights=weights, n_docs=n_docs, n_terms=n_terms or 1)
    likely = _first(_candidates(index, queries, top), [F.desc("bound"), "id"], top)
    least = np.zeros(len(queries.keys), np.int64)
    last = _first(_scored(docs, id_col, text, queries, likely), [F.desc("score"), "id"], top).filter(F.col("rank") == top)
    for query, score in last.select("query", "score").collect():
        least[query] = score
    found = _scored(docs, id_col, text, queries, _candidates(index, queries, top, least))
    names = F.array(*map(F.lit, queries.keys))
    return _first(found, [F.desc("score"), "id"], top).select(
        F.get(names, F.col("query")).alias("key"), "rank", "id", "score")


def search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text: str = "text", query_id: str = "item_id",
           query_text: str = "text", top: int = TOP, at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """The ``top`` documents of each query by score: ``query_id``, rank, ``id_col`` and score.

    A term's weight falls with the number of documents that have it; its share of a
    score rises with its occurrences, less so in long documents.  Equal scores rank
    by ascending id.  Documents with score 0 are left out, so null and empty texts
    are.  Repeated documents rank one by one; repeated queries count once, and so do
    a query's repeated terms.  An empty table on either side gives an empty result.
    Other columns are ignored.  Queries are read ``at_once`` at a time; each time, the
    documents are indexed anew."""
    asked = queries.select(F.col(query_id), F.col(query_text)).distinct()

    def blocks() -> Iterator[Queries]:
        number: dict[bytes, int] = {}
        keys, members = [], []
        for key, words in ((k, set(terms(t))) for k, t in asked.toLocalIterator()):
            if words:
                keys.append(key)
                members.append(np.array([number.setdefault(w, len(number)) for w in sorted(words)]))
            if len(keys) == at_once:
                yield Queries(keys, list(number), members)
                number, keys, members = {}, [], []
        if keys:
            yield Queries(keys, list(number), members)
    found = [_search(docs, id_col, text, q, top) for q in blocks()]
    if not found:
        kinds = StructType().add("key", queries.schema[query_id].dataType).add("rank", IntegerType()).add(
            "id", docs.schema[id_col].dataType).add("score", LongType())
        found = [docs.sparkSession.createDataFrame([], kinds)]
    return reduce(DataFrame.unionByName, found).select(
        F.col("key").alias(query_id), "rank", F.col("id").alias(id_col), "score")
