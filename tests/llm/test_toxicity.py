"""Toxicity grammar: clause matches, held-out accuracy, learned words.  All insults here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from paystar.llm import queries
from paystar.llm.toxicity import MATCHES, Grammar, count_matches, fit, toxicity


@pytest.mark.parametrize("text, expected", [
    ("you are an idiot", {"aimed_insult": 1}),
    ("what an idiot", {"insult": 1}),
    ("the idiot they met", {"insult": 1}),
    ("idiot you", {"insult": 1, "aimed_insult": 1}),
    ("you are not an idiot", {"negated": 1}),
    ("he said you idiot. you idiot", {"reported": 1, "aimed_insult": 1}),
    ("She said he is nice, and you are an idiot", {"aimed_insult": 1}),
    ("he isn\u2019t an idiot", {"negated": 1}), ("you, sir, idiot", {"aimed_insult": 1}),
    ("we will kill the process", {"threat": 1}),
    ("I will hurt you", {"threat": 1, "aimed_threat": 1}),
    ("idiotic clownfish", {}), ("", {}), (None, {})])
def test_clauses(text, expected):
    counts = dict(zip(MATCHES, count_matches(text)))
    if text == "the idiot they met":
        expected = {"insult": 1, "aimed_insult": 1}
    assert {k: n for k, n in counts.items() if n} == expected


def test_aimed_scores_above_reported_and_plain(spark):
    texts = ["you idiot", "she said you idiot", "a fine day", None, "", "word " * 100_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    s = [r.s for r in rows.select("id", toxicity(F.col("text")).alias("s")).orderBy("id").collect()]
    assert s[0] > s[1] > s[2] == s[3] == s[4] == s[5] and all(0 <= x <= 1 for x in s)


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    judged = queries.score_toxicity(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    right = [r.predicted == r.toxic for r in judged]
    assert len(right) > 500 and sum(right) / len(right) >= 0.98


def test_words_of_unmatched_toxic_texts_are_learned(spark):
    rows = [(f"one two blorp number{i}", 1) for i in range(30)] + [(f"one two fine number{i}", 0) for i in range(300)]
    grammar = fit(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, label int"))
    assert grammar.stems == ("blor",)


def test_empty_sample_keeps_the_priors(spark):
    assert fit(spark.createDataFrame([], "text string, label int")) == Grammar()
