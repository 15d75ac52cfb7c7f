"""Packing: tokens equal the tokenizer's own, every constraint holds, nothing is lost."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from paystar.llm import queries
from paystar.llm.packing import best_fit_plan, pack


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_file())


@pytest.mark.parametrize("limits", [(100, 100, 10_000), (100, 3, 10_000), (100, 100, 3_000)])
def test_plan_keeps_all_capacities(limits):
    capacity, max_docs, max_attention = limits
    lengths = sorted(random.Random(1).choices(range(1, 55), k=2000))
    counts = {n: lengths.count(n) for n in set(lengths)}
    plan = best_fit_plan(counts, *limits)
    bins = defaultdict(list)
    for p, n in enumerate(lengths):
        first, sequence, offset = plan[np.searchsorted(plan[:, 0], p, side="right") - 1]
        bins[sequence + p - first].append((offset, n))
    for held in bins.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
        assert sum(n for _, n in held) <= capacity and len(held) <= max_docs and sum(n * n for _, n in held) <= max_attention
    least = max(sum(lengths) / capacity, len(lengths) / max_docs, sum(n * n for n in lengths) / max_attention)
    assert len(bins) <= 1.1 * least + 1


def test_packed_documents(spark, data_root, tokenizer):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = docs.select("doc_id", "text").collect() + [(-1, None), (-2, ""), (-2, "")]
    given = spark.createDataFrame(rows, "doc_id long, text string")
    got = pack(given, queries.tokenizer_file()).collect()
    ids = {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in rows}
    assert sum(r.length for r in got) == sum(len(ids[r[0]]) for r in rows)
    bins = defaultdict(list)
    for r in got:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert r.start == 2048 * r.piece and r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        bins[r.sequence_id].append((r.offset, r.length))
    for held in bins.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
        assert sum(n for _, n in held) <= 2048
    assert len(bins) <= sum(r.length for r in got) / 2048 * 1.03 + 1


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), queries.tokenizer_file()).collect() == []
