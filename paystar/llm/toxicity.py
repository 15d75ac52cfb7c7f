"""Toxicity scores from a weighted finite-state grammar.

Words become symbols: insult, threat, target, negation, reporting verb, other.
Three small transducers rewrite the symbols of a clause one after another: the
first marks what a negation covers, the second what somebody is only said to
have said, the third what is aimed at somebody.  ``compose`` joins them into one
machine, so a clause is read once.  A text's score is a logistic function of how
often each kind of match occurs; the weights start from the priors below and
are fitted to labelled texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.llm.frames import checkpointed

#: Insults in English, French, German and Spanish that are not common words of another of these.
INSULTS = frozenset("""
idiot idiots moron morons stupid scum loser losers pathetic worthless disgusting trash clown clowns
imbecile dimwit dumbass asshole bastard bitch cretin degenerate filth freak garbage jerk lowlife
maggot parasite retard scumbag vermin subhuman braindead
abruti connard connasse crétin imbécile ordure salaud salope débile minable
arschloch abschaum dummkopf versager vollidiot schwachkopf widerlich wertlos drecksack
idiota imbécil estúpido estúpida escoria basura gilipollas cabrón asqueroso asquerosa inútil
""".split())
THREATS = frozenset("kill murder hurt destroy strangle stab shoot hang burn crush tuer töten umbringen matar".split())
TARGETS = frozenset("""you your yours yourself he him she her they them their these those people
tu toi vous ils elles du dich ihr euch sie usted ustedes ellos ellas""".split())
NEGATIONS = frozenset("not never no isn't aren't wasn't don't doesn't without pas jamais nicht kein keine nunca".split())
REPORTS = frozenset("""said says say called calls wrote writes claimed quoted reported alleged accused
dit écrit sagte schrieb nannte dijo escribió llamó""".split())

#: What the grammar counts, with the prior weight of each; the intercept comes first.
PRIORS = {"intercept": -4.0, "insult": 3.0, "aimed_insult": 5.0, "threat": 0.5, "aimed_threat": 4.0,
          "negated": 0.5, "reported": 1.0}
MATCHES = tuple(PRIORS)[1:]

#: A comma ends a clause only before a conjunction: it also stands inside lists and forms of address.
_CLAUSE_END = re.compile(r"[.!?;\n]+|,\s*(?:and|but|or|so|yet|und|aber|oder|et|mais|ou|y|pero|o)\b")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")

#: state -> symbol -> (next state, symbol put out); "*" stands for any other symbol.
Transducer = dict[str, dict[str, tuple[str, str]]]


def negation_scope(reach: int = 3) -> Transducer:
    """Insults and threats up to ``reach`` words after a negation become "negated"."""
    machine: Transducer = {"0": {"negation": (str(reach), "other"), "*": ("0", "")}}
    for left in range(1, reach + 1):
        after = str(left - 1)
        machine[str(left)] = {"negation": (str(reach), "other"), "insult": (after, "negated"),
                              "threat": (after, "negated"), "*": (after, "")}
    return machine


def reported_speech() -> Transducer:
    """Insults and threats after a reporting verb become "reported"."""
    return {"own": {"report": ("said", "other"), "*": ("own", "")},
            "said": {"insult": ("said", "reported"), "threat": ("said", "reported"), "*": ("said", "")}}


def aim(reach: int = 4) -> Transducer:
    """Insults and threats up to ``reach`` words after a target, or right before one, become aimed."""
    machine: Transducer = {"0": {"target": (str(reach), "other"), "insult": ("insult", "insult"),
                                 "threat": ("threat", "threat"), "*": ("0", "")}}
    for left in range(1, reach + 1):
        machine[str(left)] = {"target": (str(reach), "other"), "insult": (str(reach), "aimed_insult"),
                              "threat": (str(reach), "aimed_threat"), "*": (str(left - 1), "")}
    for kind in ("insult", "threat"):
        machine[kind] = machine["0"] | {"target": (str(reach), f"aimed_{kind}")}
    return machine


def compose(first: Transducer, second: Transducer, symbols: tuple[str, ...]) -> Transducer:
    """The machine that feeds what ``first`` puts out to ``second``.  Each starts in its first state."""
    start = (next(iter(first)), next(iter(second)))
    machine, todo = {}, [start]
    while todo:
        a, b = todo.pop()
        if f"{a}/{b}" in machine:
            continue
        moves = machine[f"{a}/{b}"] = {}
        for symbol in symbols:
            a2, out = first[a].get(symbol) or first[a]["*"]
            b2, final = second[b].get(out or symbol) or second[b]["*"]
            moves[symbol] = (f"{a2}/{b2}", final or out or symbol)
            todo.append((a2, b2))
    return machine


SYMBOLS = ("other", "insult", "threat", "target", "negation", "report")


@dataclass(frozen=True)
class Grammar:
    """Beginnings of words that count as insults besides ``INSULTS``, and the weight of each kind of match."""

    stems: tuple[str, ...] = ()
    weights: tuple[float, ...] = tuple(PRIORS.values())


@lru_cache(maxsize=4)
def _compiled(stems: tuple[str, ...]) -> tuple[Transducer, str, dict[str, str], re.Pattern]:
    machine = compose(compose(negation_scope(), reported_speech(), SYMBOLS), aim(), SYMBOLS)
    symbol = {w: s for s, words in (("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS),
                                    ("threat", THREATS), ("insult", INSULTS)) for w in words}
    known = [re.escape(w) for w in sorted(INSULTS | THREATS)] + [rf"{re.escape(s)}\w*" for s in stems]
    return machine, next(iter(machine)), symbol, re.compile(rf"\b(?:{'|'.join(known)})\b")


def count_matches(text: str | None, stems: tuple[str, ...] = ()) -> list[int]:
    """How often each of ``MATCHES`` occurs in the clauses of a text."""
    machine, start, symbol, hit = _compiled(stems)
    counts = dict.fromkeys(MATCHES, 0)
    text = (text or "").lower().replace("\u2019", "'")
    if hit.search(text):
        for clause in _CLAUSE_END.split(text):
            if hit.search(clause):
                state = start
                for word in _WORD.findall(clause):
                    kind = symbol.get(word) or ("insult" if word.startswith(stems) else "other")
                    state, out = machine[state][kind]
                    if out in counts:
                        counts[out] += 1
    return list(counts.values())


def toxicity(text: Column, grammar: Grammar = Grammar()) -> Column:
    """Score from 0 to 1 of a text column.  Null and empty texts get the lowest score."""
    weights = np.array(grammar.weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            counts = np.array([count_matches(t, grammar.stems) for t in texts], float).reshape(-1, len(MATCHES))
            yield pd.Series(1 / (1 + np.exp(-(weights[0] + np.log1p(counts) @ weights[1:]).clip(-30, 30))))
    return score(text)


def _new_stems(sample: DataFrame, least_rows: int = 3, least_share: float = 0.03, most: int = 333) -> tuple[str, ...]:
    """Beginnings of words (4 to 8 letters) typical of toxic texts in which the grammar finds nothing.

    A stem counts if it is in ``least_share`` of these texts, in ``least_rows`` at
    least, and eight times as often as in harmless texts.  Stems also catch
    inflected forms.  Only the ``most`` frequent are learned: rarer ones are often
    names that copies of one toxic text share, and would flag harmless texts."""
    silent = F.forall("counts", lambda n: n == 0)
    missed = sample.filter((F.col("label") == 1) & silent).count()
    if missed < least_rows:
        return ()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<!\p{L})\p{L}{4,8}"), F.lit(0)))
    stems = F.array_distinct(F.concat(words, F.flatten(F.transform(words, lambda w: F.array(*[F.left(w, F.lit(n)) for n in range(4, 8)])))))
    found = (sample.filter((F.col("label") == 0) | silent).select("label", F.explode(stems).alias("stem"))
             .groupBy("stem").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("harmless"))
             .filter((F.col("toxic") >= max(least_rows, least_share * missed))
                     & (F.col("harmless") * 8 <= F.col("toxic")))
             .orderBy(F.desc("toxic"), "stem").limit(most))
    stems = {r.stem for r in found.collect()}
    return tuple(sorted(s for s in stems if not any(s[:n] in stems for n in range(4, len(s)))))


def fit(labelled: DataFrame, text: str = "text", label: str = "label", ridge: float = 1.0) -> Grammar:
    """Fit the grammar to a bounded sample of labelled texts (label 1: toxic).

    The sample's match counts, a few integers a row, go to the driver; pass
    20,000 rows or so.  Weights are drawn to their priors, so kinds of matches
    that the sample lacks keep them, and an empty sample changes nothing.
    Rows without a label are left out."""
    rows = labelled.filter(F.col(label).isNotNull()).select(
        F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("int").alias("label"))

    def counted(stems: tuple[str, ...]) -> DataFrame:
        count = F.pandas_udf(lambda texts: texts.map(lambda t: count_matches(t, stems)), "array<int>")
        return rows.select("text", "label", count("text").alias("counts"))
    sample = checkpointed(counted(()))
    if stems := _new_stems(sample):
        rows = sample
        sample = counted(stems)
    seen = sample.groupBy("counts", "label").count().collect()
    priors = weights = np.array(list(PRIORS.values()))
    if seen:
        x = np.log1p(np.array([[0, *r["counts"]] for r in seen], float))
        x[:, 0] = 1
        y, n = np.array([r["label"] for r in seen], float), np.array([r["count"] for r in seen], float)
        for _ in range(50):  # Newton's method
            p = 1 / (1 + np.exp(-(x @ weights).clip(-30, 30)))
            slope = x.T @ (n * (y - p)) - ridge * (weights - priors)
            bend = (x.T * (n * p * (1 - p))) @ x + ridge * np.eye(len(priors))
            step = np.linalg.solve(bend, slope)
            weights = weights + step * min(1, 2 / max(1e-9, np.abs(step).max()))
    return Grammar(stems, tuple(map(float, weights)))
