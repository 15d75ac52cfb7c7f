"""Labelled web pages for training the main-text model.

Pages are drawn from a few common layouts: news articles, blogs with comments,
old table pages, bare pages.  All text is made up.  Elements of the main text
carry the attribute ``data-main``.  Main text and page furniture have words,
lengths and tags in common, so only a block's place and neighbours tell them
apart, as on real pages."""

from __future__ import annotations

from random import Random

_SYLLABLES = "an be ci do er fa gu hi in ko la me no or pa qui ra so ti un ve wa".split()

#: Opening and closing tags around the main text.
_WRAPPERS = (
    ("<article>", "</article>"), ("<article class='post'>", "</article>"),
    ("<main><article>", "</article></main>"), ("<main id='content'>", "</main>"),
    ("<div class='post-content'>", "</div>"), ("<div id='story-body'>", "</div>"),
    ("<section class='entry'>", "</section>"), ("<div class='container'><div class='article-text'>", "</div></div>"),
    ("<table><tr><td class='content'>", "</td></tr></table>"), ("<div>", "</div>"), ("", ""))

#: Page furniture; {t} is a short text, {l} a list of links, {p} a longer text.
_BEFORE = (
    "<nav><ul>{l}</ul></nav>", "<header><a href='/'>{t}</a><p>{t}</p></header>", "<div class='ad'>{p}</div>",
    "<div class='cookie-notice'><p>{p}</p><button>{t}</button></div>", "<div id='menu'><ul>{l}</ul></div>",
    "<form action='/search'><p>{t}</p><button>{t}</button></form>", "<ol class='breadcrumb'>{l}</ol>",
    "<div class='site-header'><h2>{t}</h2></div>", "<div role='alert' class='notice'>{p}</div>",
    "<div class='banner sponsored'><p>{p}</p></div>", "<div role='navigation'>{l}</div>")
_AFTER = (
    "<footer>&copy; {t} &middot; {p}</footer>", "<footer><p>{p}</p><ul>{l}</ul></footer>",
    "<aside><h3>{t}</h3><p>{p}</p></aside>", "<aside class='sidebar'><ul>{l}</ul><p>{p}</p></aside>",
    "<section class='comments'><h3>{t}</h3><article><p>{p}</p></article><article><p>{p}</p><p>{p}</p></article></section>",
    "<div id='comments'><div class='comment'><p>{p}</p></div><div class='comment'><p>{p}</p></div></div>",
    "<ul class='comment-list'><li>{p}</li><li>{p}</li></ul>", "<div class='sidebar'><h4>{t}</h4>{p}</div>",
    "<div class='related-posts'><h3>{t}</h3><ul>{l}</ul></div>", "<form class='newsletter'><p>{p}</p></form>",
    "<div class='advert'>{p}</div>", "<div id='footer'><p>{p}</p></div>", "<div class='share-buttons'>{l}</div>")
_INSIDE = ("<div class='ad'>{p}</div>", "<aside><p>{p}</p></aside>", "<div class='share'>{l}</div>",
           "<div class='related'><ul>{l}</ul></div>", "<nav class='toc'><ul>{l}</ul></nav>",
           "<div class='promo'><p>{p}</p></div>")


def _text(pick: Random, most: int) -> str:
    words = ["".join(pick.choices(_SYLLABLES, k=pick.randint(1, 4))) for _ in range(pick.randint(1, most))]
    return " ".join(words).capitalize() + pick.choice((".", ".", ".", "", "!", "?"))


def _fill(pick: Random, part: str) -> str:
    while "{" in part:
        part = part.replace("{t}", _text(pick, 4), 1).replace("{p}", _text(pick, pick.choice((6, 20, 60))), 1)
        part = part.replace("{l}", "".join(f"<li><a href='/x'>{_text(pick, 2)}</a></li>" for _ in range(pick.randint(2, 7))), 1)
    return part


def _main(pick: Random) -> str:
    blocks = [f"<h1 data-main>{_text(pick, 9)}</h1>"] * (pick.random() < 0.8)
    for _ in range(pick.randint(1, 10)):
        text = _text(pick, pick.choice((1, 3, 15, 60, 120)))
        tag = pick.choice(("p",) * 12 + ("h2", "h3", "blockquote", "pre", "div"))
        if pick.random() < 0.1:
            items = "".join(f"<li data-main>{_text(pick, 12)}</li>" for _ in range(pick.randint(2, 5)))
            blocks.append(f"<ul>{items}</ul>")
        elif pick.random() < 0.1:
            blocks.append(_fill(pick, pick.choice(_INSIDE)))
        elif pick.random() < 0.15:
            blocks.append(f"<p data-main><b>{text}<br>")
        else:
            link = f" <a href='/y'>{_text(pick, 4)}</a>" if pick.random() < 0.2 else ""
            blocks.append(f"<{tag} data-main>{text}{link}</{tag}>")
    return "".join(blocks)


def labelled_pages(count: int = 400, seed: int = 1) -> list[str]:
    """``count`` pages, the same for the same seed."""
    pick = Random(seed)
    pages = []
    for _ in range(count):
        start, end = pick.choice(_WRAPPERS)
        before = "".join(_fill(pick, p) for p in pick.sample(_BEFORE, pick.randint(0, 3)))
        after = "".join(_fill(pick, p) for p in pick.sample(_AFTER, pick.randint(0, 3)))
        pages.append(f"<html><head><title>{_text(pick, 5)}</title></head><body>{before}{start}{_main(pick)}{end}{after}</body></html>")
    return pages
