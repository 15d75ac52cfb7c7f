"""Adaptive quality rules: counts against a plain Python count, limits per group, odd rows."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paystar.llm.quality import judge

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


def counts(rows):
    return {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="ab \n\t\x0b#é😀 ", max_size=60), min_size=1, max_size=30))
def test_counts_equal_a_plain_count(spark, texts):
    rows = [(i, t, "en", "s", "extra") for i, t in enumerate(texts)]
    got = counts(judge(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == {i: counted(t) for i, t in enumerate(texts)}


def test_sample_counts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    got = counts(judge(docs).collect())
    assert got == {r.doc_id: counted(r.text) for r in docs.collect()}


def test_limits_follow_the_source(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    symbols = " ".join(f"w{i}#" for i in range(60))
    rows = [(i, plain, "en", "prose", None) for i in range(20)]
    rows += [(100 + i, symbols, "en", "tables", None) for i in range(20)]
    rows += [(200, symbols, "en", "prose", None), (201, plain[:30], "en", "prose", None),
             (202, None, None, None, None), (202, "", None, "prose", None)]
    got = judge(spark.createDataFrame(rows, SCHEMA), min_group=10).collect()
    assert len(got) == len(rows)
    kept = {r.doc_id for r in got if r.kept}
    assert kept == set(range(20)) | set(range(100, 120))


def test_small_group_borrows_the_limits_of_its_language(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    symbols = " ".join(f"w{i}#" for i in range(60))
    rows = [(i, plain, "en", "prose", None) for i in range(20)] + [(50, symbols, "en", "tiny", None)]
    got = {r.doc_id: r.kept for r in judge(spark.createDataFrame(rows, SCHEMA), min_group=10).collect()}
    assert not got[50] and got[0]


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_empty_input(spark, rows):
    got = judge(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.doc_id, r.kept) for r in got] == [(r[0], False) for r in rows]
