"""Packing tokenized documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared piece lengths).  Pieces go in from the longest to the shortest, each
into the open sequence that has room under all three and the smallest weighted
norm of what remains.

Pieces of one length are interchangeable, and so are sequences with the same
remaining capacities.  So the plan is made once for the whole corpus from the
number of pieces of each length, at most one number per possible length.  Spark
numbers the pieces by length, and every piece looks up its place in the plan."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.llm.frames import checkpointed
from paystar.llm.tokens import word_encoder
from paystar.operators.keys import assign_keys

SEQUENCE_TOKENS = 2048
WEIGHTS = (1.0, 0.05, 0.05)


def token_pieces(text: Column, tokenizer_file: str, capacity: int, end_id: int = 0) -> Column:
    """Array of (piece, start, length, ids_crc32) of a text's ids and a closing ``end_id``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([end_id], "<u4").tobytes()

    piece = pa.struct({"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()})

    @F.arrow_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = word_encoder(definition)
        for texts in batches:
            out = []
            for ids in tokenizer.encode_all(texts):
                ids += end
                cuts = range(0, len(ids), 4 * capacity)
                parts = [ids[at:at + 4 * capacity] for at in cuts]
                out.append([{"piece": k, "start": k * capacity, "length": len(p) // 4, "ids_crc32": zlib.crc32(p)}
                            for k, p in enumerate(parts)])
            yield pa.array(out, pa.list_(piece))
    return cut(text)


def best_fit_plan(counts: dict[int, int], capacity: int, max_docs: int, max_attention: int,
                  weights: tuple[float, float, float] = WEIGHTS) -> np.ndarray:
    """Places for pieces numbered from 0 by rising length: rows (first piece, first sequence, offset).

    Piece p of a row's run goes to sequence ``first sequence + p - first piece``."""
    full = np.array([capacity, max_docs, max_attention], float)
    scale = np.sqrt(np.array(weights)) / full
    firsts = dict(zip(sorted(counts), np.cumsum([0, *(counts[n] for n in sorted(counts))])))
    rows, opened = [], 0
    start, size, left = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, 3))
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length * length], float)
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacities of an empty sequence")
        at, todo = int(firsts[length]), counts[length]
        while todo:
            fits = np.flatnonzero((left >= need).all(1))
            if not len(fits):
                more = -(-todo // int((full // need).min()))
                start, size, left = np.append(start, opened), np.append(size, more), np.vstack([left, full])
                opened += more
                continue
            best = fits[np.argmin((((left[fits] - need) * scale) ** 2).sum(1))]
            n = min(todo, int(size[best]))
            rows.append((at, int(start[best]), int(capacity - left[best, 0])))
            if n < size[best]:  # the rest of these sequences stays as it is
                start, size = np.append(start, start[best] + n), np.append(size, size[best] - n)
                left = np.vstack([left, left[best]])
                size[best] = n
            left[best] -= need
            at, todo = at + n, todo - n
    return np.array(sorted(rows), np.int64).reshape(-1, 3)


def pack(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text: str = "text",
         capacity: int = SEQUENCE_TOKENS, max_docs: int | None = None, max_attention: int | None = None) -> DataFrame:
    """One row per piece: piece, start, length, ids_crc32, sequence_id and offset in the sequence.

    Documents longer than ``capacity`` tokens are cut into pieces of that length
    and a rest.  By default the document and attention capacities leave room for
    any sequence that fits by tokens.  Null and empty texts are a closing token
    only.  Repeated rows are packed one by one; an empty table gives an empty
    result.  Other columns are ignored."""
    cut = docs.select(F.col(id_col).alias("id"), F.explode(token_pieces(F.col(text), tokenizer_file, capacity)).alias("p"))
    # Stored first: numbering samples its input before it reads it.
    pieces = assign_keys(checkpointed(cut.select("id", "p.*")), ["length", "id", "piece"], "number")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = best_fit_plan(counts, capacity, max_docs or capacity, max_attention or capacity ** 2)
    places = docs.sparkSession.sparkContext.broadcast(plan)

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(numbers: pd.Series) -> pd.DataFrame:
        first, sequence, offset = places.value.T
        row = np.searchsorted(first, numbers - 1, side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[row] + numbers - 1 - first[row], "offset": offset[row]})
    return pieces.withColumn("at", place("number")).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
