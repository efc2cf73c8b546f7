"""Extract the main text of web pages, where the pages of each host agree that it lies."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwell.llm.texts import portions, saved

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that part text into blocks.
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody tfoot thead tr ul".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Blocks that hold other blocks, and so may be where a page keeps its text.
_CONTAINERS = frozenset("article body div main section td".split())
_PARAGRAPH, _AROUND = frozenset(["p"]), _CONTAINERS | frozenset(["table", "ul", "ol", "button"])
_TEXT = frozenset(["article", "main"])
#: Elements whose text is never part of an article.
_LEFT_OUT = frozenset(
    "aside audio button canvas datalist dialog embed footer form head header iframe menu nav noembed noframes noscript object script"
    " search select style svg template textarea title video".split()
)
#: Words in the class, id or role of such elements.
_NOISE = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie"
    " cookies consent disqus footer header masthead menu modal nav navbar navigation newsletter notice notification outbrain popup"
    " promo promotion promoted recommended related respond search share sharing sidebar signup social sponsor sponsored subscribe"
    " subscription taboola toolbar widget".split()
)
_REMARKS = frozenset("comment comments disqus respond".split())
#: A class such as `has-sidebar` or `comments-open` tells of what is around or inside, not of the element.
_ABOUT = frozenset("has no with without hide show open closed enabled disabled".split())
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that end when another of their kind begins, unless one of the second group lies between.
_SIBLINGS = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")), "option": (("option",), ("select",)),
}


@lru_cache(10_000)
def _is_noise(tag: str, attrs: tuple[tuple[str, str | None], ...]) -> bool:
    attributes = dict(attrs)
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if re.search(r"display\s*:\s*none", attributes.get("style") or ""):
        return True
    if tag in ("html", "body", "main"):
        return False
    noise = _REMARKS if tag == "article" else _NOISE
    for name in " ".join(attributes.get(a) or "" for a in ("class", "id", "role")).split():
        words = {w.lower() for w in [*_WORDS.findall(name), *re.split("[-_]", name)]}
        if _ABOUT.isdisjoint(words) and not noise.isdisjoint(words):
            return True
    return False


#: What happens to an element's text; of the header that opens an article only the headings stay.
_KEPT, _DROPPED, _TITLE = range(3)


class PageText(HTMLParser):
    """The blocks of text of one page, each with the container that holds it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = []  # element, whether its text is left out, its container
        self.parents, self.tags, self.paths, self.weights = [-1], ["html"], ["html"], [0]
        self.blocks: list[tuple[int, str]] = []
        self._words: list[str] = []
        self._linked = 0
        self._link = False
        last = html.rfind("<")
        if last >= 0 and ">" not in html[last:] and re.match("[a-zA-Z/]", html[last + 1 :]):
            html = html[:last]  # the page was cut off within a tag
        self.feed(html)
        self.close()
        self._end_block()
        for i in range(len(self.parents) - 1, 0, -1):
            self.weights[self.parents[i]] += self.weights[i]

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers, which the parser would count here, are not needed."""
        return j

    def _place(self) -> tuple[str, int, int]:
        return self.open[-1] if self.open else ("", _KEPT, 0)

    def _end_block(self) -> None:
        text = " ".join("".join(self._words).split())
        if text:
            container = self._place()[2]
            self.blocks.append((container, text))
            self.weights[container] += max(0, len(text) - 2 * self._linked)
        self._words, self._linked = [], 0

    def _end_last(self, tags: Collection[str], within: Collection[str] = ()) -> None:
        """Close the innermost of the named elements, unless an element of `within` lies around everything after it."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self._end_block()
            if len(self.open) < 3:
                self._end_last(["head"], ["body"])
            self._end_last(_PARAGRAPH, _AROUND)
        if tag in ("br", "td", "th", "img"):
            self._words.append(" ")
        if tag in _VOID:
            return
        if tag == "a":
            self._link = True
        if tag in _SIBLINGS:
            self._end_last(*_SIBLINGS[tag])
        _, left_out, container = self._place()
        if left_out == _TITLE and tag in _HEADINGS:
            left_out = _KEPT
        elif left_out != _DROPPED and (tag in _LEFT_OUT or attrs and tag != "a" and _is_noise(tag, tuple(attrs))):
            opening = tag == "header" and self.tags[container] == "article" and not self.weights[container]
            left_out = _TITLE if opening else _DROPPED
        if tag in _CONTAINERS and not left_out:
            attributes = dict(attrs)
            kind = next((c for c in (attributes.get("class") or "").split() if not re.search(r"\d", c)), "")
            name = f"{tag}.{kind}" if kind else tag
            if attributes.get("role") == "main" or attributes.get("itemprop") == "articleBody":
                tag_kind = "main"
            else:
                tag_kind = tag
            self.parents.append(container)
            self.tags.append(tag_kind)
            self.paths.append("/".join([*self.paths[container].split("/")[-3:], name]))
            self.weights.append(0)
            container = len(self.parents) - 1
        self.open.append((tag, left_out, container))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link = False
        if tag in _BLOCKS:
            self._end_block()
            self._end_last([tag])
        else:
            self._end_last([tag], _BLOCKS)

    def handle_data(self, data: str) -> None:
        if not self._place()[1]:
            self._words.append(data)
            if self._link:
                self._linked += len(data)

    def best_path(self) -> str | None:
        """The path of the innermost container with three quarters of the text that articles hold, or else the page."""
        marked = [i for i, tag in enumerate(self.tags) if tag in _TEXT and self.weights[i]]
        choice = marked or [i for i, weight in enumerate(self.weights) if weight]
        if not choice:
            return None
        most = max(self.weights[i] for i in choice)
        return self.paths[max(i for i in choice if 4 * self.weights[i] >= 3 * most)]

    def text(self, path: str | None) -> str:
        """All blocks in containers of that path, or of the page's own best one if it has none such."""
        if path not in self.paths:
            path = self.best_path()
        inside = [False] * len(self.paths)
        for i, own in enumerate(self.paths):
            inside[i] = own == path or i > 0 and inside[self.parents[i]]
        return "\n".join(text for container, text in self.blocks if inside[container] or path is None)


def extract_text(pages: DataFrame, keep: Sequence[str] = ("page_id", "url"), url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: the columns in `keep`, then `text` and `n_chars` (its code points).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments are left out. White space within a block becomes one space,
    and blocks follow one another on lines of their own.

    Each page names the container that holds most of its text by a path of tags
    and classes. The path named by most pages of a host, two at least, then decides
    for all pages of that host that have it, so that a page with a short article isn't
    judged by its longest side text. Other pages, and those without a host, follow
    their own choice. A null or empty page has an empty text; repeated rows are
    kept; columns that aren't in `keep` are dropped.
    """
    host = F.lower(F.nullif(F.regexp_extract(url_col, r"://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.struct(*keep).alias("page"), host.alias("host"), F.col(html_col).alias("html"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "html"):
            paths = [PageText(html).best_path() for html in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array(paths, pa.string())], names=["host", "path"])

    votes = rows.where("host is not null and html <> ''").select("host", "html").mapInArrow(choose, "host string, path string")
    votes = votes.where("path is not null").groupBy("host", "path").agg(F.count("*").alias("votes")).where("votes > 1")
    chosen = votes.groupBy("host").agg(F.min(F.struct(-F.col("votes"), "path")).path.alias("path"))
    # Written first, so that Spark knows its size when it picks the join.
    found = rows.join(saved(chosen, "host-paths"), "host", "left").select("page", "html", "path")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "html"):
            texts = [PageText(h).text(p) if h else "" for h, p in zip(batch["html"].to_pylist(), batch["path"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["page"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=["page", "text", "n_chars"]
            )

    page = rows.schema["page"].dataType.simpleString()
    return found.mapInArrow(extract, f"page {page}, text string, n_chars long").select("page.*", "text", "n_chars")
