"""The main text of web pages, chosen by a linear-chain conditional random field.

A page is read into its leaf blocks: runs of text between block-level tags.  Each
block is described by the tags around it, by cues in their class, id and role,
and by its text.  The model scores every block and every pair of neighbours, and
Viterbi decoding picks the best labelling of the whole page.  It is trained once
per process on the pages of ``labelled_pages``."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from paystar.llm.labelled_pages import labelled_pages

_ATTRIBUTES = r"(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+"
_CLOSED_SVG = rf"<svg(?=[\s/>]){_ATTRIBUTES}(?<=/)>"


def _element(tag: str, depth: int = 3) -> str:
    """Pattern of a whole element with its closing tag, and up to ``depth`` levels of the same element inside."""
    inner = rf"[^<]++|<(?!/?{tag}[\s/>])" + (f"|{_CLOSED_SVG}" if tag == "svg" else "")
    if depth:
        inner += f"|{_element(tag, depth - 1)}"
    return rf"<{tag}(?=[\s/>])(?:{_ATTRIBUTES}|[^>]*)>(?:{inner})*+</{tag}\s*>"


#: Unclosed scripts and other raw texts run to the end of the page.  Of other unclosed elements only the tag is skipped.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|{_CLOSED_SVG}|{'|'.join(map(_element, ('svg', 'select', 'object', 'noscript', 'template')))}"
    rf"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>{_ATTRIBUTES})>"
    r"|<[a-z/!?][^>]*(?:>|\Z)", re.S | re.I)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary
table tbody td tfoot th thead tr ul""".split())
_SELF_CLOSING = frozenset("p li dt dd tr td th".split())
_PLACES = frozenset("nav header footer aside article main section form ul ol table figure button dialog menu".split())

#: What words in class, id and role say about an element.
CUES = {name: re.compile(pattern, re.I) for name, pattern in {
    "comment": r"comment|repl(?:y|ies)|respond|discuss", "ad": r"\bads?\b|advert|sponsor|promo|banner",
    "menu": r"nav|menu|crumb|\btoc\b", "side": r"side|widget|\brail\b", "notice": r"cookie|consent|notice|alert|popup|modal",
    "foot": r"foot|copyright|legal", "head": r"header|masthead|topbar|logo",
    "extra": r"related|recommend|popular|share|social|newsletter|subscribe|login|search|\btags?\b",
    "content": r"content|article|post|entry|story|text"}.items()}


@dataclass
class Block:
    text: str
    features: frozenset[str]


def leaf_blocks(page: str | None) -> list[Block]:
    """The text blocks of a page, in order, with decoded references and single blanks."""
    page = page or ""
    blocks: list[Block] = []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    parts: list[str] = []
    linked = at = 0
    in_link = False

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            tag, around = stack[-1]
            blocks.append(Block(text, around | {f"tag:{tag}", *_text_features(text, linked)}))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        parts.append(page[at:token.start()])
        linked += in_link * (token.start() - at)
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "a":
            in_link = not token["end"]
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            close()
            if token["end"]:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), None)
                if depth:
                    del stack[depth:]
            elif tag != "hr":
                if stack[-1][0] == "p" or stack[-1][0] == tag and tag in _SELF_CLOSING:
                    stack.pop()
                stack.append((tag, stack[-1][1] | _element_features(tag, token["attributes"])))
    parts.append(page[at:])
    close()
    return blocks


@lru_cache(maxsize=10_000)
def _element_features(tag: str, attributes: str) -> frozenset[str]:
    marks = " ".join(a or b or c for a, b, c in _MARKS.findall(attributes)).replace("_", "-")
    found = {f"cue:{name}" for name, pattern in CUES.items() if pattern.search(marks)}
    return frozenset(found | ({f"in:{tag}"} & {f"in:{p}" for p in _PLACES}) | ({"gold"} if "data-main" in attributes else set()))


def _text_features(text: str, linked: int) -> list[str]:
    share = linked / len(text)
    return ["always", f"length:{min(5, len(text).bit_length() // 2)}", f"links:{(share > 0.2) + (share > 0.8)}",
            f"stop:{text[-1] in '.!?…'}", *["copyright"] * ("©" in text)]


@dataclass(frozen=True)
class ChainModel:
    """Weights of a two-label chain: label 1 gets the sum of a block's feature weights, pairs get ``moves``."""

    weights: dict[str, float]
    moves: tuple[tuple[float, float], tuple[float, float]]

    def decode(self, blocks: list[frozenset[str]]) -> list[int]:
        """The labelling with the highest score (Viterbi)."""
        (m00, m01), (m10, m11) = self.moves
        zero = one = 0.0
        back = []
        for k, features in enumerate(blocks):
            score = sum(self.weights.get(f, 0.0) for f in features)
            if k:
                from_zero, from_one = zero + m00 < one + m10, zero + m01 < one + m11
                back.append((from_zero, from_one))
                zero, one = max(zero + m00, one + m10), max(zero + m01, one + m11) + score
            else:
                one = score
        labels = [int(one > zero)] if blocks else []
        for choice in reversed(back):
            labels.append(int(choice[labels[-1]]))
        return labels[::-1]


def _gradient(x: np.ndarray, y: np.ndarray, held: np.ndarray, w: np.ndarray, moves: np.ndarray):
    """Log-likelihood of padded pages (page, block, feature) and its slopes, by the forward-backward algorithm."""
    pages, length, _ = x.shape
    scores = np.stack([np.zeros((pages, length)), x @ w], 2)
    ahead, behind = scores.copy(), np.zeros_like(scores)
    for t in range(1, length):
        step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
        ahead[:, t] = np.where(held[:, t, None], step, ahead[:, t - 1])
    for t in range(length - 2, -1, -1):
        step = np.logaddexp.reduce(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        behind[:, t] = np.where(held[:, t + 1, None], step, behind[:, t + 1])
    total = np.logaddexp.reduce(ahead[:, -1], 1)
    one = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]) * held
    pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores[:, 1:] + behind[:, 1:])[:, :, None, :]
                   - total[:, None, None, None]) * held[:, 1:, None, None]
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1][held[:, 1:]], y[:, 1:][held[:, 1:]]), 1)
    likelihood = (scores[:, :, 1] * y * held).sum() + (seen * moves).sum() - total.sum()
    return likelihood, np.tensordot(y * held - one, x, 2), seen - pairs.sum((0, 1))


def train(pages: list[tuple[list[frozenset[str]], list[int]]], steps: int = 150, ridge: float = 0.5) -> ChainModel:
    """Fit a chain to labelled pages by gradient ascent with adaptive steps."""
    pages = [p for p in pages if p[0]]
    names = sorted({f for blocks, _ in pages for features in blocks for f in features})
    index, length = {f: k for k, f in enumerate(names)}, max(len(b) for b, _ in pages)
    x, y = np.zeros((len(pages), length, len(names))), np.zeros((len(pages), length), int)
    held = np.zeros((len(pages), length), bool)
    for p, (blocks, labels) in enumerate(pages):
        y[p, :len(labels)], held[p, :len(labels)] = labels, True
        for t, features in enumerate(blocks):
            x[p, t, [index[f] for f in features]] = 1
    theta = np.zeros(len(names) + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        _, slope, slope_moves = _gradient(x, y, held, theta[:-4], theta[-4:].reshape(2, 2))
        g = np.append(slope, slope_moves) - ridge * theta
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        theta = theta + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    moves = theta[-4:].reshape(2, 2).tolist()
    return ChainModel(dict(zip(names, theta[:-4].tolist())), (tuple(moves[0]), tuple(moves[1])))


def labelled_blocks(page: str) -> tuple[list[frozenset[str]], list[int]]:
    """Features and labels of a page whose main elements carry ``data-main``."""
    blocks = leaf_blocks(page)
    return [b.features - {"gold"} for b in blocks], [int("gold" in b.features) for b in blocks]


@lru_cache(maxsize=1)
def default_model() -> ChainModel:
    return train([labelled_blocks(p) for p in labelled_pages()])


def extract(page: str | None, model: ChainModel) -> str:
    """The main blocks of a page, one per line; empty if there are none."""
    blocks = leaf_blocks(page)
    labels = model.decode([b.features for b in blocks])
    return "\n".join(b.text for b, main in zip(blocks, labels) if main)


def main_text(page: Column, model: ChainModel | None = None) -> Column:
    """Main-text column of an HTML column.  Null and empty pages give an empty text."""
    model = model or default_model()

    @F.pandas_udf("string")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([extract(p, model) for p in pages], dtype=object)
    return compute(page)
