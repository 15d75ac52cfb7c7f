"""Spelling variants: words one edit apart, found by composing finite-state machines.

The vocabulary is an acyclic acceptor with as few states as possible.  Composed
with a transducer that makes one edit, and with the vocabulary again, it accepts
the pairs of words that differ by exactly one inserted, deleted or replaced
letter.

A pair agrees before the edit and after it, so at least half of its letters
stand in a common beginning or a common ending.  The composition is enumerated
from each such half on, as a state of its own to start from: the words with the
same first half, and, read backwards, those with the same last half.  So the
vocabulary is spread over tasks.  Halves that too many words share are cut into
blocks, and every block of words meets every other."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.llm.frames import LOWER, UPPER, broadcast_if_small, checkpointed

MIN_LENGTH = 7
MIN_COUNT = 2
FORM_RATIO = 10
BLOCK = 100_000
_NEAR = "word string, n_near long, near string, near_n long"


class Acceptors:
    """Minimal acyclic acceptors of words of one length each; equal states are shared.

    State 0 accepts, state 1 never does; neither has a way on."""

    def __init__(self):
        self.edges: list[dict[str, int]] = [{}, {}]
        self.known: dict[tuple, int] = {(): 0}
        self.shared: dict[tuple[int, int], list[str]] = {(0, 0): [""]}

    def _state(self, edges: list[tuple[str, int]]) -> int:
        key = tuple(edges)
        if (state := self.known.get(key)) is None:
            state = self.known[key] = len(self.edges)
            self.edges.append(dict(edges))
        return state

    def add(self, words: list[str], skip: int) -> int:
        """The first state of an acceptor of the sorted ``words`` without their first ``skip`` letters.

        Without words, it is one that accepts nothing."""
        def build(low: int, high: int, depth: int) -> int:
            if high - low == 1:
                state = 0
                for letter in reversed(words[low][depth:]):
                    state = self._state([(letter, state)])
                return state
            edges = []
            while low < high:
                letter, end = words[low][depth], low + 1
                while end < high and words[end][depth] == letter:
                    end += 1
                edges.append((letter, build(low, end, depth + 1)))
                low = end
            return self._state(edges)
        return build(0, len(words), skip) if words else 1

    def endings(self, a: int, b: int) -> list[str]:
        """What both states accept."""
        if (found := self.shared.get((a, b))) is None:
            start, x, y = [], self.edges[a], self.edges[b]
            while len(common := [letter for letter in x if letter in y]) == 1:
                start += common
                x, y = self.edges[p := x[common[0]]], self.edges[q := y[common[0]]]
            if start and p == q == 0:
                found = ["".join(start)]
            else:
                found = ["".join(start) + letter + rest for letter in common for rest in self.endings(x[letter], y[letter])]
            self.shared[a, b] = found
        return found

    def replaced(self, a: int, b: int, before: str) -> Iterator[tuple[str, str]]:
        """Pairs of words of ``a`` and ``b`` that differ in one letter."""
        todo = [(a, b, before)]
        while todo:
            a, b, before = todo.pop()
            there = self.edges[b]
            for letter, to in self.edges[a].items():
                for other, end in there.items():
                    if letter != other:
                        for rest in self.endings(to, end):
                            yield before + letter + rest, before + other + rest
                    else:
                        todo.append((to, end, before + letter))

    def inserted(self, a: int, b: int, before: str) -> Iterator[tuple[str, str]]:
        """Pairs of words of ``a`` and ``b`` where the latter has one more letter.

        A letter doubled could have been inserted before or after; it counts as the last of its kind."""
        todo = [(a, b, before)]
        while todo:
            a, b, before = todo.pop()
            here = self.edges[a]
            for letter, end in self.edges[b].items():
                if a == end == 0:
                    yield before, before + letter
                for following, to in here.items():
                    if following == letter:
                        todo.append((to, end, before + letter))
                    elif following in self.edges[end]:
                        for rest in self.endings(to, self.edges[end][following]):
                            yield before + following + rest, before + letter + following + rest


def _compare(block: pa.Table) -> pa.Table:
    """Near words of a block's words: their number, and the most frequent one of each word."""
    groups = defaultdict(lambda: ([], [], []))
    counts: dict[str, int] = {}
    longest = 0
    for backwards, short, i, j, left, right, word, n in zip(*(c.to_pylist() for c in block.select(
            ["backwards", "short", "i", "j", "left", "right", "word", "n"]).columns)):
        text = word[::-1] if backwards else word
        own, same, longer = groups[backwards, short, i, j, text[:short // 2]]
        if len(word) > short:
            longer.append(text)
        else:
            if left:
                own.append(text)
            if right:
                same.append(text)
        counts[word], longest = n, max(longest, len(word))
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 3 * longest + 1000))
    machine, found = Acceptors(), {}

    def note(word: str, near: str, backwards: bool) -> None:
        if backwards:
            word, near = word[::-1], near[::-1]
        total, n, best = found.get(word, (0, 0, ""))
        if (-counts[near], near) < (-n, best):
            n, best = counts[near], near
        found[word] = total + 1, n, best
    for (backwards, short, _, _, start), (own, same, longer) in groups.items():
        half = short // 2
        if not own or not longer and len(same) < 2 and own == same:
            continue
        first = machine.add(sorted(own), half)
        second = first if own == same else machine.add(sorted(same), half)
        for a, b in machine.replaced(first, second, start):
            if not backwards or a[short - half:] != b[short - half:]:  # else found forwards
                note(a, b, backwards)
        for a, b in machine.inserted(first, machine.add(sorted(longer), half), start):
            if not backwards or a[short - half:] != b[short + 1 - half:]:
                note(a, b, backwards)
                note(b, a, backwards)
    total, n, best = zip(*found.values()) if found else ((), (), ())
    return pa.table({"word": pa.array(found, pa.string()), "n_near": pa.array(total, pa.int64()),
                     "near": pa.array(best, pa.string()), "near_n": pa.array(n, pa.int64())})


def near_words(words: DataFrame, min_length: int = 1, block: int = BLOCK) -> DataFrame:
    """(word, n_near, near, near_n): how many words are near each of ``words`` (word, n), and the most frequent of them.

    Words without a near one are left out."""
    size = F.char_length("word")
    # A pair is told by the length of its shorter word, which may be this one or the other.
    rows = (words.select("word", "n", F.explode(F.array(size, size - 1)).alias("short"))
            .filter(F.col("short") >= min_length)
            .withColumn("backwards", F.explode(F.array(F.lit(False), F.lit(True)))))
    text = F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word"))
    rows = rows.withColumn("half", F.xxhash64("short", "backwards", F.substr(text, F.lit(1), F.floor(F.col("short") / 2).cast("int"))))
    crowded = checkpointed(rows.groupBy("half").count().filter(F.col("count") > block)
                           .select("half", F.ceil(F.col("count") / block).cast("int").alias("cuts")))
    rows = rows.join(broadcast_if_small(crowded), "half", "left").withColumn("cuts", F.coalesce("cuts", F.lit(1)))
    part = F.pmod(F.xxhash64("word"), F.col("cuts")).cast("int")
    every = F.sequence(F.lit(0), F.col("cuts") - 1)
    meet = lambda i, j: F.struct(i.alias("i"), j.alias("j"), (i == part).alias("left"), (j == part).alias("right"))
    as_right, as_left = F.transform(every, lambda i: meet(i, part)), F.transform(every, lambda j: meet(part, j))
    tasks = F.when(size > F.col("short"), as_right).otherwise(F.array_distinct(F.concat(as_right, as_left)))
    buckets = 1 + 4 * words.count() // block
    spread = (rows.select("word", "n", "short", "backwards", "half", F.explode(tasks).alias("t"))
              .select("word", "n", "short", "backwards", "t.*", F.pmod(F.xxhash64("half", "t.i", "t.j"), F.lit(buckets)).alias("bucket")))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return (spread.groupBy("bucket").applyInArrow(_compare, _NEAR)
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n")))


def roots(links: DataFrame) -> DataFrame:
    """(word, root): where the links (word, form) lead from each word in the end.

    They must not lead in a circle."""
    onward = links.select(F.col("word").alias("root"), F.col("form").alias("next"))
    reached = links.select("word", F.col("form").alias("root"))
    while True:
        stepped = checkpointed(reached.join(onward, "root", "left").select("word", "root", "next"))
        reached = stepped.select("word", F.coalesce("next", "root").alias("root"))
        if stepped.filter("next is not null").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, text: str = "text", letters: str = r"A-Za-zÀ-ÿ", min_length: int = MIN_LENGTH,
                      min_count: int = MIN_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """One row per word: word, form, root, n, n_near, form_n.

    Words are runs of ``letters``, with A-Z lower-cased, of ``min_length`` letters
    and ``min_count`` occurrences (n) or more.  ``n_near`` counts the words one edit
    away.  The most frequent of those (of equals, the first in code-point order) is
    the word's ``form``, with form_n occurrences, if that is at least ``ratio`` times
    its own; else form is null.  ``root`` is where the forms lead in the end.

    Null and empty texts have no words; repeated rows count each; an empty table
    gives an empty result.  Other columns are ignored."""
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[{letters}]{{{min_length},}}+"), F.lit(0))
    counted = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    words = checkpointed(counted.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
                         .filter(F.col("n") >= min_count))
    is_form = F.col("near_n") >= ratio * F.col("n")
    found = checkpointed(words.join(near_words(words, min_length), "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n")))
    ends = roots(found.filter("form is not null").select("word", "form"))
    return found.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
