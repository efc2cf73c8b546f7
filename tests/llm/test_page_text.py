"""Main text of made-up pages: articles come back whole from any surroundings."""

import html
import random

import pytest

from riskwell.llm.page_text import PageText, extract_text

random.seed(3)


def _words(n: int) -> str:
    return " ".join(random.choices(["alpha", "beta", "été", "a<b", "R&D", '"x"', "2 > 1", "naïve"], k=n))


def _article(blocks: list[str]) -> str:
    kinds = ["<p>{}</p>", "<p>{}", "<h2>{}</h2>", "<blockquote>{}</blockquote>", "<ul><li>{}</ul>", "<div>{}</div>", "<p><b>{}<br></b></p>"]
    spaced = lambda t: html.escape(t).replace(" ", random.choice([" ", "\n  ", "&#32;", "\t"]))
    return "".join(random.choice(kinds).format(spaced(b)) for b in blocks)


NOISE = [
    "<nav><ul><li><a href='/x'>Menu</a></ul></nav>", "<header><h1>Site name</h1></header>", "<div class='ad'>Buy this now</div>",
    "<aside>See also</aside>", "<form><label>Mail</label><input></form>", "<script>var t='</p><p>no';</script>", "<style>p{margin:0}</style>",
    "<div id='cookie-notice'>We use cookies</div>", "<section class='user-comments'><article class='comment'><p>" + "first! " * 50 + "</p></article></section>",
    "<!-- <p>nothing</p> -->", "<div class='sideBar'><p>Most read</p></div>", "<footer>&copy; nobody</footer>",
]
SHELLS = ["<article>{}</article>", "<main>{}</main>", "<div class='has-sidebar post-{n}'>{}</div>", "<main><article class='comments-open'>{}</article></main>"]


@pytest.mark.parametrize("shell", SHELLS)
def test_articles_come_back_from_any_surroundings(shell):
    for n in range(60):
        blocks = [_words(random.randint(1, 30)) for _ in range(random.randint(1, 8))]
        noise = random.sample(NOISE, 8)
        body = _article(blocks[:2]) + noise[0] + _article(blocks[2:])
        page = f"<!DOCTYPE html><html><head><title>T</title></head><body>{''.join(noise[1:5])}{shell.format(body, n=n)}{''.join(noise[5:])}"
        parsed = PageText(page + random.choice(["", "</body></html>"]))
        assert parsed.text(parsed.best_path()) == "\n".join(blocks)


@pytest.mark.parametrize(
    "page,text",
    [
        ("", ""), ("plain words", "plain words"), ("<p>a<p>b &amp c &am", "a\nb & c &am"), ("<script>x", ""), ("<b", ""),
        ("<article><header><h1>Title</h1><p>by me</p></header><p>x</p></article>", "Title\nx"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a b\nc"), ("<div>" * 3000 + "deep", "deep"), ("<p hidden>no</p><p>yes</p>", "yes"),
        ("</div></p><p>x</b>y</p>", "xy"),
    ],
)
def test_odd_pages(page, text):
    parsed = PageText(page)
    assert parsed.text(parsed.best_path()) == text


def test_a_host_decides_where_its_pages_keep_their_text(spark):
    page = lambda own, side: f"<div class='text'><p>{own}</p></div><div class='teasers'><p>{side}</p></div>"
    rows = [(i, f"http://News.org/{i}", page("long story " * 30, "more"), 1) for i in range(5)]
    rows += [
        (5, "https://news.org/5?q", page("short", "a very long list of other stories " * 20), 1),
        (6, "http://lone.org/", page("short", "a very long text"), 1),
        (7, "http://news.org/7", "<p>another layout</p>", 1), (8, "http://news.org/8", None, 1), (9, None, "<p>no host</p>", 1), (9, None, "<p>no host</p>", 1),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int").repartition(3)
    found = extract_text(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    texts = sorted((r.page_id, r.text) for r in found.collect())
    assert texts == [
        *[(i, ("long story " * 30).strip()) for i in range(5)], (5, "short"), (6, "a very long text"), (7, "another layout"), (8, ""),
        (9, "no host"), (9, "no host"),
    ]
    assert all(r.n_chars == len(r.text) for r in found.collect()) and extract_text(pages.limit(0)).count() == 0
