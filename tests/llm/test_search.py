"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from paystar.llm.search import Queries, search, signatures, terms

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_terms(text):
    return ["".join(c.lower() if c < "\x7f" else c for c in t) for t in re.findall(TERM, text or "")]


def expected(docs, queries, top=10):
    """(query, rank, id, score) by scoring all documents."""
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for key, text in set(queries):
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n_docs // max(n_terms, 1)
            scores.append((sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                               for t in set(plain_terms(text)) if c[t]), i))
        best = sorted(((s, i) for s, i in scores if s > 0), key=lambda x: (-x[0], x[1]))[:top]
        rows += [(key, rank, i, s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(rows)


def test_terms():
    text = "Don't STOP—naïve É_é 12\x7f3\x00x 😀 a.b c"
    assert [t.decode() for t in terms(text)] == plain_terms(text) and terms(None) == []


def test_bounds_are_never_below_the_scores():
    pick = random.Random(3)
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join(pick.choices(words, k=pick.choice([0, 1, 5, 80, 600]))) for _ in range(300)]
    asked = [np.array(sorted(pick.sample(range(60), 8))) for _ in range(5)]
    queries = Queries(list(range(5)), [w.encode() for w in words], asked, np.arange(1, 61), 240, 40_000)
    close, seen = 0, 0
    blocks, having = signatures(texts, queries.words)
    assert having.tolist() == [sum(w in t.split() for t in texts) for w in words]
    for members, totals, width, slices in blocks:
        for first, bounds in queries.bounds(totals, width, slices):
            for k, d in enumerate(members[first:first + bounds.shape[1]]):
                exact = np.array(queries.score(texts[d], list(range(5))))
                assert (bounds[:, k] >= exact).all()
                close, seen = close + (bounds[:, k] <= 1.1 * exact).sum(), seen + 5
    assert seen == 5 * sum(1 for t in texts if t) and close > 0.7 * seen


@pytest.mark.parametrize("at_once", [1000, 2])
def test_ranking_with_odd_rows(spark, at_once):
    pick = random.Random(8)
    words = ["alpha", "Beta", "gamma", "délta", "x1"]
    docs = [(k, " ".join(pick.choices(words, weights=[9, 5, 3, 2, 1], k=pick.randint(1, 9)))) for k in range(60)]
    docs += [(100, None), (101, ""), (102, "alpha " * 30_000), (3, "gamma gamma"), (3, "gamma gamma"), (103, "...")]
    queries = [("a", "alpha beta"), ("a", "alpha beta"), ("b", "GAMMA gamma délta"), ("c", "nowhere"), ("d", None), ("e", "x1")]
    got = search(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int"),
                 spark.createDataFrame(queries, "item_id string, text string"), at_once=at_once).collect()
    assert sorted(map(tuple, got)) == expected(docs, queries)


def test_null_ids_rank_too(spark):
    docs = spark.createDataFrame([(None, "alpha"), (2 ** 60 + 1, "alpha beta")], "doc_id long, text string")
    got = search(docs, spark.createDataFrame([(1, "alpha")], "item_id long, text string")).collect()
    assert [(r["rank"], r.doc_id) for r in got] == [(1, None), (2, 2 ** 60 + 1)]


def test_sample_documents(spark, data_root):
    tables = [spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("documents", "benchmark")]
    rows = [[(r[0], r.text) for r in t.collect()] for t in tables]
    assert sorted(map(tuple, search(*tables).collect())) == expected(*rows)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "alpha")], "doc_id long, text string"), "item_id string, text string"
    assert search(docs, spark.createDataFrame([], none)).collect() == []
    assert search(docs.limit(0), spark.createDataFrame([("a", "alpha")], none)).collect() == []
