"""SimHash groups against a brute-force comparison of all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from paystar.llm.simhash import components, near_duplicates, near_links, simhash


def groups(nodes, linked):
    """Smallest reachable node of each node, by repeated search."""
    found = {}
    for start in sorted(nodes):
        if start not in found:
            todo = [start]
            while todo:
                n = todo.pop()
                if n not in found:
                    found[n] = start
                    todo += [m for m in nodes if m not in found and linked(n, m)]
    return found


def plain_simhash(text):
    words = "".join(c.lower() if c < "\x7f" else c for c in text or "").encode().split()
    pieces = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64(p, seed=42).intdigest() for p in pieces]
    return sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprint_bits():
    for text in ["", None, "One", "a b", "Éa b c d", "x\x0by\tz w", "a b c a b c a b c", "word " * 60_000]:
        assert simhash(text) % 2 ** 64 == plain_simhash(text)


def test_links_connect_what_all_pairs_connect(spark):
    pick = random.Random(5)
    prints = {pick.getrandbits(64) for _ in range(60)} | {0, 2 ** 64 - 1}
    for p in list(prints):
        for _ in range(pick.randint(0, 6)):
            p ^= 1 << pick.randrange(64)
            prints.add(p)
    prints = list(prints)
    rows = [(p - 2 ** 64 if p >= 2 ** 63 else p, i) for i, p in enumerate(prints)]
    expected = groups(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    df = spark.createDataFrame(rows, "print long, node long")
    for block in (20_000, 3):  # 3: every tile is cut into blocks
        links = near_links(df, 2, block)
        got = {r.node: r.component for r in components(links).collect()}
        assert {n: got.get(n, n) for n in range(len(prints))} == expected


def test_long_chain(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    got = components(links).collect()
    assert len(got) == 299 and {r.component for r in got} == {0}


def test_sample_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = near_duplicates(docs).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    assert prints == {r.doc_id: plain_simhash(r.text) for r in docs.collect()}
    expected = groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in rows} == expected


def test_odd_rows(spark):
    rows = [(5, "a b c d", 1), (5, "a b c d", 1), (3, None, 1), (4, "", 1), (None, "a b c d", 1), (None, "solo text", 1)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, print int")).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in got if r.component_id) == [(-1, 5), (3, 3), (4, 3), (5, 5), (5, 5)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
