"""Benchmark leaks, boilerplate lines, main text and URL filters on small made-up rows."""

import itertools
import pickle
import random

import numpy as np

from paystar.llm import queries
from paystar.llm.boilerplate import drop_boilerplate
from paystar.llm.decontamination import BLOCK_CHARS, _Block, find_leaks, greedy_tiles
from paystar.llm.labelled_pages import labelled_pages
from paystar.llm.main_text import ChainModel, _gradient, default_model, extract, labelled_blocks, leaf_blocks
from paystar.llm.urls import Rule, judge_urls


def plain_tiles(a, b, least):
    """Greedy string tiling as first published: the longest unmarked matches, again and again."""
    used_a, used_b, total = set(), set(), 0
    while True:
        best, found = least, []
        for i, j in itertools.product(range(len(a)), range(len(b))):
            n = 0
            while (i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n]
                   and i + n not in used_a and j + n not in used_b):
                n += 1
            if n > best:
                best, found = n, [(i, j)]
            elif n == best:
                found.append((i, j))
        marked = 0
        for i, j in found:
            spots_a, spots_b = set(range(i, i + best)), set(range(j, j + best))
            if not (spots_a & used_a or spots_b & used_b):
                used_a |= spots_a
                used_b |= spots_b
                marked += best
        total += marked
        if not marked:
            return total


def test_tiles_cover_as_much_as_plain_tiling():
    pick = random.Random(2)
    for _ in range(150):
        a, b = ([pick.randint(1, 3) for _ in range(pick.randint(0, 25))] for _ in range(2))
        tiles = greedy_tiles(np.array(a, np.uint64), np.array(b, np.uint64), 3)
        spots = [i + k for i, _, n in tiles for k in range(n)]
        assert len(spots) == len(set(spots)) == plain_tiles(a, b, 3)
        assert all(a[i:i + n] == b[j:j + n] for i, j, n in tiles)


def test_leaks(spark):
    words = [f"w{i}" for i in range(40)]
    item = " ".join(words)
    moved = " ".join(words[20:] + ["and", "so"] + words[:20])
    docs = [(1, f"intro {item} end", 0), (2, moved.upper(), 0), (3, " ".join(words[:20]), 0), (4, None, 0), (5, "", 0),
            (1, f"intro {item} end", 0), (6, "w0 " * 50_000, 0)]
    items = [(7, item), (7, item), (8, "..."), (9, None), (10, " ".join(reversed(words)))]
    docs = spark.createDataFrame(docs, "doc_id long, text string, coverage int")
    items = spark.createDataFrame(items, "item_id long, text string")
    for block in (1_000_000, 10):  # 10: every item is a block of its own
        got = find_leaks(docs, items, block_chars=block).collect()
        assert sorted((r.doc_id, r.item_id, r.coverage) for r in got) == [(1, 7, 1.0), (1, 7, 1.0), (2, 7, 1.0)]
    assert find_leaks(docs, items.limit(0)).collect() == find_leaks(docs.limit(0), items).collect() == []


def test_short_items_and_scripts_without_blanks(spark):
    docs = [(1, "so: how far is MARS?"), (2, "mars is far"), (3, "\u4ed6\u8bf4\u6c34\u5728\u54ea\u91cc\u6cb8\u817e\u5f97\u6700\u5feb\u5417"),
            (4, "\u6c34\u5728\u8fd9\u91cc")]
    items = [("a", "how far is Mars"), ("b", "\u6c34\u5728\u54ea\u91cc\u6cb8\u817e\u5f97\u6700\u5feb")]
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                     spark.createDataFrame(items, "item_id string, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, "a", 1.0), (3, "b", 1.0)]


def test_a_full_block_stays_small():
    pick = random.Random(4)
    items = [(k, " ".join("%08x" % pick.getrandbits(32) for _ in range(1000))) for k in range(BLOCK_CHARS // 9000)]
    assert len(pickle.dumps(_Block(items))) < 50_000_000


def test_boilerplate(spark):
    rows = [(i, f"menu | home\n\nstory {i}", "a", "x") for i in range(20)]
    rows += [(100 + i, f"menu | home\nnews {i}", "b", "x") for i in range(2)]  # too few pages to tell
    rows += [(200 + i, "a much copied article\nits end", "a", "x") for i in range(20)]
    rows += [(300, None, "a", "x"), (301, "menu | home", None, "x"), (302, "", "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lines string")
    got = drop_boilerplate(docs, dropped="n_dropped").collect()
    assert got[0].asDict().keys() == {"doc_id", "text", "source", "lines", "n_dropped"}
    expected = {r[0]: r[1].removeprefix("menu | home\n") if r[0] < 20 else r[1] for r in rows}
    assert {r.doc_id: r.text for r in got} == expected
    assert sum(r.n_dropped for r in got) == 20
    assert drop_boilerplate(docs.limit(0)).collect() == []


def test_rare_boilerplate_goes_and_edited_copies_stay(spark):
    pick = random.Random(3)
    prose = lambda n: [f"w{pick.randrange(5000)}" for _ in range(n)]
    article, ending = prose(80), " ".join(prose(30))
    rows = [(i, " ".join(prose(40)) + "\nAll rights reserved." * (i < 8), "a") for i in range(400)]
    for i in range(400, 440):  # versions of one article, each with three words changed in its first line
        words = list(article)
        for k in pick.sample(range(80), 3):
            words[k] = f"new{i}"
        rows.append((i, " ".join(words) + "\n" + ending, "a"))
    got = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: t.removesuffix("\nAll rights reserved.") for i, t, _ in rows}


def test_pages_of_one_template_lose_their_footer(spark):
    # Made-up product pages: one sentence pattern, and a footer on all of them or on most.
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdefgh", k=6))
    footer = "\nFree returns within thirty days. All prices include tax."
    pages = [(i, f"The {word()} {word()} is made of {word()} and costs {i} crowns. It comes in {word()}, {word()} and {word()}, "
                 f"weighs {pick.randint(1, 900)} grams and fits every {word()}. Order it with the {word()} {word()}." + footer, "shop")
             for i in range(500)]
    prose = lambda n: " ".join(f"w{pick.randrange(5000)}" for _ in range(n))
    pages += [(1000 + i, prose(40) + footer * (i < 612), "news") for i in range(700)]
    article = prose(60)
    pages += [(2000 + i, f"{article} {i}" + footer * (i < 400), "news") for i in range(700)]
    got = drop_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in got} == {i: t.removesuffix(footer) for i, t, _ in pages}


def test_boilerplate_equals_counting_all_pages(spark):
    pick = random.Random(9)
    lines = [f"line {k}" for k in range(40)]
    rows = [(i, "\n".join(pick.choices(lines, weights=range(1, 41), k=pick.randint(0, 4))), pick.choice("aab")) for i in range(300)]
    got = drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_ratio=0.1).collect()
    pages = {host: {t for _, t, h in rows if h == host} for host in "ab"}
    often = {(h, x) for h in pages for x in lines
             if (n := sum(x in t.split("\n") for t in pages[h])) >= 5 and n > 0.1 * len(pages[h])}
    assert {r.doc_id: r.text for r in got} == {i: "\n".join(x for x in t.split("\n") if (h, x) not in often) for i, t, h in rows}


def test_viterbi_and_slopes_equal_brute_force():
    rng = np.random.default_rng(0)
    weights, moves = rng.normal(size=3), rng.normal(size=(2, 2))
    x, y = rng.integers(0, 2, (1, 5, 3)).astype(float), rng.integers(0, 2, (1, 5))
    held = np.array([[True, True, True, True, False]])

    def score(labels, w=weights):
        return (sum(x[0, t] @ w * k for t, k in enumerate(labels)) + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
    every = list(itertools.product((0, 1), repeat=4))
    model = ChainModel(dict(zip("abc", weights)), tuple(map(tuple, moves)))
    blocks = [frozenset(f for f, on in zip("abc", x[0, t]) if on) for t in range(4)]
    assert tuple(model.decode(blocks)) == max(every, key=score)
    value = lambda w: score(y[0, :4], w) - np.logaddexp.reduce([score(k, w) for k in every])
    likelihood, slope, _ = _gradient(x, y, held, weights, moves)
    assert np.isclose(likelihood, value(weights))
    assert np.allclose(slope, [(value(weights + d) - value(weights - d)) / 2e-5 for d in np.eye(3) * 1e-5], atol=1e-4)


def test_main_text_on_unseen_layouts():
    model = default_model()
    right = [a == b for page in labelled_pages(100, seed=77)
             for features, labels in [labelled_blocks(page)] for a, b in zip(model.decode(features), labels)]
    assert sum(right) / len(right) > 0.97


def test_page_reading():
    page = ("<title>no</title><script>if (a<b) '<p>'</script><p>Fish &amp; chips&#33;<p>a\n <b>b</b><br>c &am <!-- x --><div>d<span>e"
            "</div></div><hr>2 < 3<p title='a>b'>f")
    assert [b.text for b in leaf_blocks(page)] == ["Fish & chips!", "a b c &am", "de", "2 < 3", "f"]
    assert [extract(p, default_model()) for p in (None, "", "<p", "<!-- open")] == [""] * 4
    assert len(extract("<article>" + "<p>word word word.</p>" * 20_000, default_model()).split("\n")) == 20_000


def test_unclosed_elements_hide_no_text():
    read = lambda page: [b.text for b in leaf_blocks(page)]
    assert read('<p>One <svg class="icon"/> two.</p><p>Three.</p><svg><title>x</title></svg>') == ["One two.", "Three."]
    for tag in ("svg", "select", "object", "noscript", "template"):
        whole = f"<{tag} a='>'>no<{tag}>no</{tag}>no</{tag}>"
        assert read(f"<p>One <{tag} id=a> two.</p><p>Three.</p>{whole}<p>Four.") == ["One two.", "Three.", "Four."]
        assert read(f"<{tag}>" * 20_000 + "<p>One.") == ["One."]
    assert read("<p>One <svg>no<svg/>no</svg> two.") == ["One two."]


def test_sample_pages(spark, data_root):
    got = queries.extract_main_text(spark, f"{data_root}/sf0.001").collect()
    assert got and all(r.text and r.n_chars == len(r.text) for r in got)


def test_urls(spark):
    rules = (Rule("org", "/", "allow"), Rule("bad.org", "/x/", "block"))
    urls = ["http://A.org/p", "http://bad.org/x/1", "http://www.BAD.org/x", "http://notbad.org/x/", "https://s.com/a/?utm_source=q#t",
            "http://s.com/b?id=1", "http://s.com/b?id=2", "s.com/a", None, "", "http://s.com"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    listed = spark.createDataFrame([("http://www.s.com/a",), ("http://s.com/b?id=1&ref=z",), (None,), ("http://a.org/p",)] * 2, "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, listed, rules=rules).collect()}
    assert got == {
        0: ("a.org", "/p", "org/", "allow"), 1: ("bad.org", "/x/1", "bad.org/x/", "block"), 2: ("www.bad.org", "/x", "org/", "allow"),
        3: ("notbad.org", "/x/", "org/", "allow"), 4: ("s.com", "/a/", None, "block"), 5: ("s.com", "/b", None, "block"),
        6: ("s.com", "/b", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("", "", None, "allow"),
        10: ("s.com", "", None, "allow")}
    crowded = spark.range(3000).selectExpr("id as page_id", "concat('http://h.net/', id) as url")
    got = judge_urls(crowded, crowded.filter("page_id % 3 = 0"), max_blocks=1)  # a full filter: only the join decides
    assert got.filter("(verdict = 'block') != (page_id % 3 = 0)").count() == 0 and got.count() == 3000
    assert judge_urls(pages.limit(0), listed).collect() == [] and judge_urls(pages, listed.limit(0)).filter("listed").count() == 0
