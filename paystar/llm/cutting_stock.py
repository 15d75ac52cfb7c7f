"""Packing without padding, as a cutting-stock problem solved by column generation.

Documents are cut into full sequences and a rest.  The rests are packed whole,
in patterns: multisets of lengths that fill a sequence exactly.  A linear program
chooses how often each pattern is used.  It starts without patterns; a knapsack
over the lengths, valued at the program's current prices, finds those worth
adding.  Counts are rounded down, and what that leaves is filled up one sequence
at a time.

A rest that fits no pattern is cut into the powers of two that it is the sum of.
Those pieces fill sequences exactly too; the last few tokens make sequences
whose lengths are powers of two.  So no sequence is padded, and the linear
program minimises the number of cuts.

The program sees only how many rests have each length, at most one number per
possible length, whatever the size of the corpus.  Spark ranks the rests by
length, and a rest's rank leads to its place."""

from __future__ import annotations

import zlib
from collections import Counter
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
TOLERANCE = 0.0002
_CENT = 1e-9


def powers(length: int) -> list[int]:
    """The powers of two that sum to ``length``, the largest first."""
    return [1 << k for k in range(length.bit_length() - 1, -1, -1) if length >> k & 1]


def best_patterns(lengths: list[int], prices: np.ndarray, supply: list[int], capacity: int,
                  most: int = 50) -> list[Counter]:
    """Knapsack by dynamic programming: the most valuable choices of lengths that sum to ``capacity``.

    No length is used more often than ``supply`` allows."""
    best = np.full(capacity + 1, -np.inf)
    best[0] = 0
    items, taken, values = [], [], []
    for length, price, stock in zip(lengths, prices.tolist(), supply):
        left, lot = min(stock, capacity // length), 1
        while left:
            lot = min(lot, left)
            weight, value = lot * length, best[:capacity + 1 - lot * length] + lot * price
            better = value > best[weight:]
            np.copyto(best[weight:], value.copy(), where=better)
            items.append((length, lot, weight))
            taken.append(better)
            values.append(best[capacity] if better[-1] else -np.inf)
            left, lot = left - lot, 2 * lot
    found = []
    for last in np.argsort(values)[::-1][:most]:
        if values[last] > _CENT:
            pattern, rest = Counter(), capacity
            for k in range(last, -1, -1):
                length, lot, weight = items[k]
                if rest >= weight and taken[k][rest - weight]:
                    pattern[length] += lot
                    rest -= weight
            found.append(pattern)
    return found


def fill_one(left: Counter, capacity: int) -> Counter | None:
    """The longest remaining length with the longest others that fill its sequence, or None."""
    first = max(left)
    room = capacity - first
    reached, steps, mask = 1, [], (1 << room + 1) - 1  # bit k: some choice sums to k
    for length in sorted((n for n in left if n <= room), reverse=True):
        for _ in range(min(left[length] - (length == first), room // length)):
            if not reached >> room & 1:
                steps.append((length, reached))
                reached |= reached << length & mask
    if not reached >> room & 1:
        return None
    pattern = Counter([first])
    for length, before in reversed(steps):
        if not before >> room & 1:
            pattern[length] += 1
            room -= length
    return pattern


def fill_up(demand: Counter, capacity: int) -> list[tuple[Counter, int]]:
    """Patterns and their numbers, one after another, each used until a length runs out."""
    left, chosen = +demand, []
    while left:
        if (pattern := fill_one(left, capacity)) is None:
            del left[max(left)]
            continue
        times = min(left[n] // k for n, k in pattern.items())
        chosen.append((pattern, times))
        left = left - Counter({n: k * times for n, k in pattern.items()})
    return chosen


def solve(demand: dict[int, int], capacity: int, tolerance: float = TOLERANCE) -> list[tuple[Counter, float]]:
    """Patterns and how often the linear program uses them, by the revised simplex method.

    A row per length says that its rests are in patterns or cut; the prices are the
    cuts that one more rest of a length costs.  The first basis holds the patterns
    of ``fill_up``.  The program ends when less than ``tolerance`` of all cuts
    is left, or a knapsack's patterns spare less than that."""
    lengths = sorted(demand)
    row, supply = {n: i for i, n in enumerate(lengths)}, [demand[n] for n in lengths]
    cuts = np.array([len(powers(n)) - 1 for n in lengths], float)
    inverse, basis, left = np.eye(len(lengths)), lengths[:], Counter(demand)
    for pattern, times in fill_up(left, capacity):
        for n, k in pattern.items():
            left[n] -= k * times
        spent = next((row[n] for n in pattern if not left[n] and isinstance(basis[row[n]], int)), None)
        if spent is not None:  # none of the lengths used up before is in the pattern, so its column enters as it is
            basis[spent] = pattern
            inverse[spent] /= pattern[lengths[spent]]
            there = np.flatnonzero(inverse[spent])
            for n, k in pattern.items():
                if row[n] != spent:
                    inverse[row[n], there] -= k * inverse[spent, there]
    costs = np.where([isinstance(b, int) for b in basis], cuts, 0)
    # Unequal fractions keep the method from going in circles between equal choices.
    amount = np.maximum((inverse * np.array(supply, float)).sum(1), 0) + 1e-4 * np.random.default_rng(1).random(len(lengths))
    prices, before = (costs[:, None] * inverse).sum(0), np.inf
    least = tolerance * (cuts @ supply)
    while costs @ amount > least and before - costs @ amount > least:
        before = costs @ amount
        dear = [lengths[i] for i in np.argsort(cuts - prices)[:50] if prices[i] > cuts[i] + _CENT]
        for column in [*best_patterns(lengths, prices, supply, capacity), *dear]:
            cost, pattern = (cuts[row[column]], {column: 1}) if isinstance(column, int) else (0.0, column)
            rows, times = np.array([row[n] for n in pattern]), np.array(list(pattern.values()), float)
            value = prices[rows] @ times - cost
            if value <= 1e-6:
                continue
            change = (inverse[:, rows] * times).sum(1)
            falling = np.flatnonzero(change > 1e-7)
            out = falling[np.argmin(amount[falling] / change[falling])]
            step = amount[out] / change[out]
            amount = np.maximum(amount - step * change, 0)
            pivot = inverse[out] / change[out]
            amount[out], change[out] = step, 0
            here, there = np.flatnonzero(np.abs(change) > _CENT), np.flatnonzero(np.abs(pivot) > _CENT)
            inverse[np.ix_(here, there)] -= np.outer(change[here], pivot[there])
            inverse[out] = pivot
            prices = prices - value * pivot
            basis[out], costs[out] = column, cost
    return [(p, float(x)) for p, x in zip(basis, amount) if isinstance(p, Counter) and x > _CENT]


def choose_patterns(demand: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Whole numbers of patterns; what they leave of the demand is to be cut."""
    left, chosen = Counter(demand), []
    for pattern, times in sorted(solve(demand, capacity), key=lambda p: -p[1]) if demand else []:
        if whole := min([int(times + 0.01), *(left[n] // k for n, k in pattern.items())]):
            chosen.append((pattern, whole))
            left.subtract({n: k * whole for n, k in pattern.items()})
    return chosen + fill_up(left, capacity)


class Plan:
    """Where each rest goes, by its length and its rank among rests of that length (from 0)."""

    def __init__(self, demand: dict[int, int], capacity: int):
        self.capacity, self.next = capacity, 0  # next: the number of the first sequence not yet used
        runs = {n: [] for n in demand}  # of a length: (first rank, first sequence, offset, rests a sequence)
        placed = Counter()
        for pattern, times in choose_patterns(demand, capacity):
            offset = 0
            for n, k in pattern.items():
                runs[n].append((placed[n], self.next, offset, k))
                placed[n] += k * times
                offset += n * k
            self.next += times
        self.runs = {n: np.array(r, np.int64).reshape(-1, 4) for n, r in runs.items()}
        self.whole = {n: placed[n] for n in demand}
        # Pieces of cut rests lie one after another, the largest first; a length's first piece of each size:
        self.pieces, at = {}, 0
        cut = {n: demand[n] - placed[n] for n in demand if demand[n] > placed[n]}
        for size in powers(2 * capacity - 1):
            for n in sorted(cut):
                if n & size:
                    self.pieces[n, size] = at
                    at += size * cut[n]
        # The last incomplete sequence is itself cut into powers of two.
        tail = powers(at % capacity)
        self.full = at - at % capacity
        self.ends = self.full + np.cumsum([0, *tail])

    def places(self, length: int, rank: int) -> list[tuple[int, int, int, int]]:
        """Pieces (start, length, sequence, offset) of a rest."""
        if rank < self.whole[length]:
            runs = self.runs[length]
            first, sequence, offset, times = runs[np.searchsorted(runs[:, 0], rank, side="right") - 1].tolist()
            more, place = divmod(rank - first, times)
            return [(0, length, sequence + more, offset + place * length)]
        found, start = [], 0
        for size in powers(length):
            at = self.pieces[length, size] + size * (rank - self.whole[length])
            sequence, offset = divmod(at, self.capacity)
            if at >= self.full:
                k = int(np.searchsorted(self.ends, at, side="right")) - 1
                sequence, offset = self.full // self.capacity + k, at - int(self.ends[k])
            found.append((start, size, self.next + sequence, offset))
            start += size
        return found


def _rests(text: Column, tokenizer_file: str, capacity: int, end_id: int) -> Column:
    """A text's tokens in pieces of ``capacity`` and a rest, each with checksums of its whole and its powers of two."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def checksums(ids: bytes) -> list[int]:
        sizes = powers(len(ids) // 4)
        starts = np.cumsum([0, *sizes]).tolist()
        return [zlib.crc32(ids)] + [zlib.crc32(ids[4 * s:4 * (s + n)]) for s, n in zip(starts, sizes) if len(sizes) > 1]

    piece = pa.struct({"start": pa.int64(), "length": pa.int32(), "doc_tokens": pa.int64(), "crcs": pa.list_(pa.int64())})

    @F.arrow_udf("array<struct<start:long,length:int,doc_tokens:long,crcs:array<long>>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = word_encoder(definition)
        for texts in batches:
            out = []
            for ids in encoder.encode_all(texts):
                ids += end
                parts = [ids[at:at + 4 * capacity] for at in range(0, len(ids), 4 * capacity)]
                out.append([{"start": k * capacity, "length": len(p) // 4, "doc_tokens": len(ids) // 4, "crcs": checksums(p)}
                            for k, p in enumerate(parts)])
            yield pa.array(out, pa.list_(piece))
    return cut(text)


def pack_exactly(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text: str = "text",
                 capacity: int = SEQUENCE_TOKENS, end_id: int = 1) -> DataFrame:
    """One row per piece: start, length, ids_crc32, doc_tokens, sequence_id and offset in the sequence.

    ``capacity`` is a power of two.  A document's ids end with ``end_id``.  Every
    sequence has ``capacity`` tokens, but for a few at the end whose lengths are
    smaller powers of two.  Null and empty texts are a closing token only.
    Repeated rows are packed one by one; an empty table gives an empty result.
    Other columns are ignored."""
    if capacity & capacity - 1:
        raise ValueError(f"a sequence of {capacity} tokens is no power of two")
    cut = docs.select(F.col(id_col).alias("id"), F.explode(_rests(F.col(text), tokenizer_file, capacity, end_id)).alias("p"))
    # Stored first: numbering samples its input before it reads it.
    pieces = assign_keys(checkpointed(cut.select("id", "p.*")), ["length", "id", "start"], "number")
    demand = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    firsts = dict(zip(sorted(demand), np.cumsum([1, *(demand[n] for n in sorted(demand))]).tolist()))
    shared = docs.sparkSession.sparkContext.broadcast((Plan(demand, capacity), firsts))

    @F.pandas_udf("array<struct<start:long,length:long,sequence_id:long,offset:long>>")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.Series:
        plan, first = shared.value
        names = ("start", "length", "sequence_id", "offset")
        return pd.Series([[dict(zip(names, p)) for p in plan.places(n, k - first[n])]
                          for n, k in zip(lengths.tolist(), numbers.tolist())], dtype=object)
    placed = pieces.withColumn("at", place("length", "number")).select("*", F.posexplode("at").alias("k", "piece"))
    crc = F.get("crcs", F.when(F.size("at") > 1, F.col("k") + 1).otherwise(0))
    return placed.select(F.col("id").alias(id_col), (F.col("start") + F.col("piece.start")).alias("start"), "piece.length",
                         crc.alias("ids_crc32"), "doc_tokens", "piece.sequence_id", "piece.offset")
