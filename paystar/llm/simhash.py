"""Near-duplicate groups by SimHash, compared tile by tile.

A text's fingerprint has a bit set where over half of its shingle hashes do.
Two fingerprints link if they differ in at most ``radius`` bits.

Fingerprints that differ in few bits have nearly the same number of set bits,
in the whole and in each quarter.  So a tile holds the fingerprints with equal
population counts of their four quarters, and only tiles whose counts differ by
at most the radius in sum are compared: exactly, with exclusive-or and bit
counts.  There are at most 17**4 tiles.  Full tiles are cut into blocks, so no
task ever holds more than a block of each side, and a task puts out the links
of a spanning forest, never all pairs of a group."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.llm.frames import broadcast_if_small, checkpointed

SEED = 42
BLOCK = 20_000
_QUARTERS = 4
_BASE = 17  # a quarter has 0 to 16 set bits


def simhash(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint, as a signed integer; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    pieces = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(p), SEED) for p in pieces], "<u8")
    ones = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
               for part in np.array_split(hashes, len(hashes) // 50_000 + 1))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """Fingerprint column: lower-cased A-Z, words between ASCII white space, XXH64 of each shingle."""
    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")
    return compute(text)


def _counts(value: Column) -> list[Column]:
    return [F.bit_count(F.shiftrightunsigned(value, 16 * k).bitwiseAND(F.lit(0xFFFF))) for k in range(_QUARTERS)]


def _tile(counts: list[Column]) -> Column:
    return sum((c * _BASE ** k for k, c in enumerate(counts)), F.lit(0)).cast("int")


def _reachable(counts: list[Column], radius: int) -> Column:
    """The tiles, from here upwards, whose population counts differ by at most ``radius`` in sum."""
    moves = [m for m in product(range(-radius, radius + 1), repeat=_QUARTERS)
             if sum(map(abs, m)) <= radius and m[::-1] >= (0,) * _QUARTERS]
    tiles = [F.when(F.forall(F.array(*[c + d for c, d in zip(counts, m)]), lambda x: x.between(0, _BASE - 1)),
                    _tile([c + d for c, d in zip(counts, m)])) for m in moves]
    return F.array_compact(F.array(*tiles))


def _forest(radius: int):
    """Compares the residents of a block with its visitors; returns links of a spanning forest."""
    def compare(block: pa.Table) -> pa.Table:
        home = block["home"].to_numpy()
        prints, nodes = block["print"].to_numpy().view(np.uint64), block["node"].to_numpy()
        own, own_nodes = prints[home], nodes[home]
        others, labels = prints[~home], nodes[~home].copy()
        links: list[tuple[int, int]] = []
        rows = max(1, 4_000_000 // max(1, len(others)))
        for first in range(0, len(own), rows):
            near = np.bitwise_count(own[first:first + rows, None] ^ others[None, :]) <= radius
            strangers = near.sum(1) > (near & (own_nodes[first:first + rows, None] == nodes[~home][None, :])).sum(1)
            for i in np.flatnonzero(strangers):
                met = np.unique(np.append(labels[near[i]], own_nodes[first + i]))
                if len(met) > 1:
                    links += [(int(x), int(met[0])) for x in met[1:]]
                    labels[np.isin(labels, met)] = met[0]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return compare


def near_links(prints: DataFrame, radius: int, block: int = BLOCK) -> DataFrame:
    """Links (a, b), a > b, that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has each fingerprint once (``print``), with an integer ``node``."""
    counts = _counts(F.col("print"))
    tiled = prints.withColumn("tile", _tile(counts))
    residents = tiled.groupBy("tile").agg(F.count(F.lit(1)).alias("n"), F.min("print").alias("print"))
    visitors = (residents.select("n", F.explode(_reachable(counts, radius)).alias("tile"))
                .groupBy("tile").agg(F.sum("n").alias("visits")))
    # At most 17**4 rows: how many blocks of residents and of visitors a tile is cut into.
    cuts = F.broadcast(checkpointed(residents.join(visitors, "tile").select(
        "tile", F.ceil(F.col("n") / block).cast("int").alias("n_home"),
        F.ceil(F.col("visits") / block).cast("int").alias("n_visit"))))
    part = lambda n: F.pmod(F.xxhash64("print"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    at_home = (tiled.join(cuts, "tile").withColumn("i", part(F.col("n_home"))).withColumn("j", every(F.col("n_visit")))
               .withColumn("home", F.lit(True)))
    visiting = (prints.withColumn("tile", F.explode(_reachable(counts, radius))).join(cuts, "tile")
                .withColumn("j", part(F.col("n_visit"))).withColumn("i", every(F.col("n_home")))
                .withColumn("home", F.lit(False)))
    columns = ["tile", "i", "j", "home", "print", "node"]
    return (at_home.select(columns).unionByName(visiting.select(columns))
            .groupBy("tile", "i", "j").applyInArrow(_forest(radius), "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node of the links (a, b).

    Alternates two steps until nothing changes: every node sends its larger
    neighbours, then its smaller ones, to the smallest neighbour.  Each round is
    stored, and takes a logarithmic number of rounds even for long chains."""
    def attach(edges: DataFrame) -> DataFrame:
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        return edges.join(lowest, "a").withColumn("low", F.least("a", "low"))

    def directed(edges: DataFrame) -> DataFrame:
        return edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges, before = checkpointed(directed(links)), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = directed(attach(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        near = attach(large)
        edges = checkpointed(directed(near.select(F.col("b").alias("a"), F.col("low").alias("b"))
                                      .unionByName(near.select("a", F.col("low").alias("b")))))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3,
                    radius: int = 2, block: int = BLOCK) -> DataFrame:
    """One row per document: its fingerprint and component_id, the smallest id of its group.

    Texts without words (null ones too) have fingerprint 0 and link like any
    other.  A repeated row appears as often as it is given.  Rows with a null id
    can join a group, but never name it: alone, their component_id is null.  An
    empty table gives an empty result.  Other columns are ignored."""
    prints = checkpointed(docs.select(F.col(id_col).cast("long").alias("id"),
                                      fingerprint(F.col(text), shingle).alias("print")))
    nodes = checkpointed(prints.groupBy("print").agg(F.min("id").alias("node")))
    named = nodes.filter("node is not null")
    groups = components(near_links(named, radius, block))
    moved = checkpointed(named.join(groups, "node").select(F.col("print").alias("_print"), "component"))
    first = nodes.select("print", "node")
    merged = first.join(broadcast_if_small(moved), F.col("print") == F.col("_print"), "left").select(
        "print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(merged, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
