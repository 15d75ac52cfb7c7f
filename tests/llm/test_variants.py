"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from paystar.llm.variants import near_words, spelling_variants


def near(a, b):
    """Whether the words differ by exactly one edit."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


def expected(texts, min_length=7, min_count=2, ratio=10):
    runs = (r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter("".join(c.lower() if c < "\x7f" else c for c in r) for r in runs)
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    others = {w: [v for v in words if near(w, v)] for w in words}
    form = {w: min(o, key=lambda v: (-words[v], v)) for w, o in others.items() if o}
    form = {w: f for w, f in form.items() if words[f] >= ratio * words[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(others[w]), words[form[w]] if w in form else None) for w, n in words.items()}


@pytest.mark.parametrize("block", [100_000, 7])  # 7: most halves are cut into blocks
def test_near_words_are_those_of_all_pairs(spark, block):
    pick = random.Random(6)
    words = {"".join(pick.choices("abé", k=pick.randint(1, 8))): pick.randint(1, 5) for _ in range(400)}
    got = {r.word: (r.n_near, r.near, r.near_n) for r in
           near_words(spark.createDataFrame(list(words.items()), "word string, n long"), block=block).collect()}
    others = {w: [v for v in words if near(w, v)] for w in words}
    best = {w: min(o, key=lambda v: (-words[v], v)) for w, o in others.items() if o}
    assert got == {w: (len(others[w]), v, words[v]) for w, v in best.items()}


def test_chains_of_forms_and_odd_rows(spark):
    # Made up: misspellings of misspellings, each ten times rarer.
    texts = ["Elefants " * 300 + "elefantz " * 30, "elefntz " * 3, None, "", "Écoliers écoliers ÉCOLIERS écoliers " * 2,
             "short words", "x" * 5000 + " " + "x" * 5000 + " " + ("x" * 4999 + " ") * 20]
    rows = [(t, 1) for t in texts] + [("repeated repeated", 2)] * 3
    got = spelling_variants(spark.createDataFrame(rows, "text string, n int")).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected([t for t, _ in rows])
    assert ("elefntz", "elefantz", "elefants", 3, 1, 30) in got


def test_sample_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(60)
    texts = [r.text for r in docs.collect()]
    got = spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {tuple(r) for r in got} == expected(texts)


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
