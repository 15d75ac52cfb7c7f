"""Packing without padding: every token is placed once, every sequence is full."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from paystar.llm import queries, tokens
from paystar.llm.cutting_stock import Plan, best_patterns, choose_patterns, fill_up, pack_exactly, powers
from paystar.llm.tokens import WordEncoder


def full(lengths, capacity):
    """All sequences have ``capacity`` tokens, or a power of two fewer."""
    return all(n == capacity or n & n - 1 == 0 for n in lengths)


def test_words_encode_as_whole_texts_do():
    with open(queries.tokenizer_file(), encoding="utf-8") as file:
        own = WordEncoder(file.read())
    plain = Tokenizer.from_file(queries.tokenizer_file())
    pick = random.Random(4)
    pieces = ["a", "É", "É", " ", "\n", "'s", "é", "́", "\x1c", "\x85", " ", "<|endoftext|>", "<|EndOfText|>", "12",
              "Σ", "!", ".", ",", "%%%", "-", "'", "<|", "_", "\t", "😀", "ß", "İ", "THE", "Ü", "Å", "ÿ"]
    for _ in range(5000):
        text = "".join(pick.choices(pieces, k=pick.randint(0, 20)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_texts_encode_together_as_they_do_alone(monkeypatch):
    with open(queries.tokenizer_file(), encoding="utf-8") as file:
        own = WordEncoder(file.read())
    plain = Tokenizer.from_file(queries.tokenizer_file())
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 64)
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 3)
    pick = random.Random(5)
    texts = [None if k % 9 == 4 else " ".join(pick.choices(["The", "the,", "Élan", "a-b", "x@y.z", "\n", "", "12", "don't"], k=k % 40))
             for k in range(300)]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in own.encode_all(pa.array(texts))]
    assert got == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert list(own.encode_all(pa.array([], pa.string()))) == [] and list(own.encode_all(pa.array([None, None], pa.string()))) == [b"", b""]


def test_a_word_of_many_texts_is_encoded_once(monkeypatch):
    with open(queries.tokenizer_file(), encoding="utf-8") as file:
        own = WordEncoder(file.read())
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 3)
    seen, encode = Counter(), own._stem
    monkeypatch.setattr(own, "_stem", lambda word: seen.update([word]) or encode(word))
    words = [a + b for a in "abcdefgh" for b in "rstuvw"]
    list(own.encode_all(pa.array([f"{w} {w.upper()}, {w}!" for w in words * 3])))
    assert {w: seen[w] for w in words} == dict.fromkeys(words, 1)


def test_texts_without_blanks_do_not_fill_the_memory(monkeypatch):
    with open(queries.tokenizer_file(), encoding="utf-8") as file:
        own = WordEncoder(file.read())
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 1000)
    monkeypatch.setattr(tokens, "_CACHED_SIZE", 10_000, raising=False)
    list(own.encode_all(pa.array([f"{k}-" * 100 for k in range(1000)])))
    # Two stores, each of which a last slice may take over its size.
    assert sum(len(text) + len(ids) for store in (own.recent, own.older) for text, ids in store.items()) < 40_000


def test_knapsack_finds_the_most_valuable_pattern():
    pick = random.Random(2)
    for _ in range(50):
        lengths = sorted(pick.sample(range(1, 20), 5))
        prices, supply = np.array([pick.random() for _ in lengths]), [pick.randint(1, 3) for _ in lengths]

        def best(k, room):
            if k == len(lengths):
                return 0.0 if room == 0 else float("-inf")
            return max(times * prices[k] + best(k + 1, room - times * lengths[k])
                       for times in range(min(supply[k], room // lengths[k]) + 1))
        found = best_patterns(lengths, prices, supply, 32)
        value = lambda p: sum(prices[lengths.index(n)] * k for n, k in p.items())
        assert all(sum(n * k for n, k in p.items()) == 32 and all(k <= supply[lengths.index(n)] for n, k in p.items()) for p in found)
        assert (value(found[0]) if found else float("-inf")) == pytest.approx(best(0, 32))


def left_over(demand, chosen):
    for pattern, times in chosen:
        assert sum(n * k for n, k in pattern.items()) == 64
        demand = demand - Counter({n: k * times for n, k in pattern.items()})
    return demand.total()


def test_program_packs_whole_what_filling_one_by_one_cuts():
    demand = Counter({38: 200, 9: 200, 17: 200, 24: 100, 13: 100, 27: 100})
    assert left_over(demand, fill_up(demand, 64)) == 300
    assert left_over(demand, choose_patterns(demand, 64)) == 0


@pytest.mark.parametrize("lengths", [[], [1], [64], [33] * 7, list(range(1, 65)), random.Random(3).choices(range(1, 65), k=3000)])
def test_plan_fills_every_sequence(lengths):
    demand = Counter(lengths)
    plan, rank, held = Plan(demand, 64), Counter(), defaultdict(list)
    for n in lengths:
        pieces = plan.places(n, rank[n])
        rank[n] += 1
        assert [p[0] for p in pieces] == [sum(p[1] for p in pieces[:k]) for k in range(len(pieces))]
        assert sum(p[1] for p in pieces) == n
        for _, size, sequence, offset in pieces:
            held[sequence].append((offset, size))
    for pieces in held.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
    assert full([sum(n for _, n in p) for p in held.values()], 64)
    assert len(held) <= sum(lengths) / 64 + 6


def test_packed_documents(spark, data_root):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    rows += [(-1, None), (-2, ""), (-2, ""), (None, "word " * 5000)]
    given = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, length int")
    got = pack_exactly(given, queries.tokenizer_file()).collect()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in rows}
    assert sum(r.length for r in got) == sum(len(ids[i]) for i, _ in rows)
    held, parts = defaultdict(list), defaultdict(list)
    for r in got:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert len(part) == r.length and r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        assert r.doc_tokens == len(ids[r.doc_id])
        held[r.sequence_id].append((r.offset, r.length))
        parts[r.doc_id].append((r.start, r.length))
    for pieces in [*held.values(), *(p for i, p in parts.items() if i != -2)]:
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
    assert full([sum(n for _, n in p) for p in held.values()], 2048)


def test_empty_table(spark):
    assert pack_exactly(spark.createDataFrame([], "doc_id long, text string"), queries.tokenizer_file()).collect() == []


def test_powers():
    assert all(sum(powers(n)) == n and powers(n) == sorted(set(powers(n)), reverse=True) for n in range(1, 300))
