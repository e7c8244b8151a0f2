"""The main text of web pages, with the pages of a host agreeing on where it is.

One page alone can mislead: a long sidebar may outweigh a short article. So
every page scores its containers and votes, under a generalised path of tags
and classes such as ``body>div.post-#``, for where its text is. Spark counts
the votes of each host. Then each page is read again at the winning path, or
at its own best container if it lacks that path.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.llm.common import small_side, stored

#: Comments, declarations and tags. An unfinished one reaches to the end of the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)|</?\Z",
    re.S,
)
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BOILERPLATE = {"nav", "footer", "aside", "head", "menu", "dialog", "button"} | RAW
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "header", "form"} | BOILERPLATE - RAW
BLOCKS = CONTAINERS | {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "tr", "th", "pre",
    "blockquote", "figure", "figcaption", "address", "hr", "fieldset", "details", "summary", "caption",
}
#: Words in a class, id or role that mark what isn't the article.
ODD = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|"
    r"gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|related|"
    r"replies|respond|share|sharing|sidebar|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?![a-z])",
    re.I,
)
#: Odd words that never stand for a container around the article, even if it holds nearly all text.
NEVER = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisement|breadcrumbs?|comments?|cookies?|consent|footer|gdpr|menu|modal|nav|"
    r"navbar|navigation|newsletter|notices?|pagination|popup|related|replies|respond|subscribe)(?![a-z])",
    re.I,
)
#: A class or id that says what a container lacks or has beside it, such as ``no-sidebar``.
ASIDE = re.compile(r"(?:no|has|with|without|hide)[-_]", re.I)
#: A class or id of reader comments, but not one such as ``comments-open``.
COMMENTS = re.compile(
    r"(?:(?:reader|user|post|article)[-_])?(?:comments?|disqus|respond|replies|reply)"
    r"(?:[-_]?(?:area|author|block|body|box|container|content|form|item|list|section|text|thread|wrapper|\d+))*",
    re.I,
)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
SPACE = re.compile(r"\s+")
#: Characters that make a container beside the article a part of it.
LEAST_TEXT = 100


#: Whether a container can be outside the article.
INSIDE, DOUBTFUL, UNLIKELY, OUTSIDE = range(4)


def _step(name: str, attributes: str) -> tuple[str, int]:
    """A container's part of the path, and what its name, class, id and role say about it."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in NAMED.finditer(attributes)} if attributes else {}
    classes = sorted({re.sub(r"\d+", "#", c) for c in found.get("class", "").split()})
    step = ".".join([name, *classes])
    words = [w for v in found.values() for w in v.split() if not ASIDE.match(w)]
    if name in BOILERPLATE:
        return step, OUTSIDE
    if name in ("html", "body", "main"):
        return step, INSIDE
    if any(COMMENTS.fullmatch(w) for w in words):
        return step, OUTSIDE
    if name == "article" or not any(ODD.search(w) for w in words):
        return step, DOUBTFUL if name == "form" else INSIDE
    if name == "header":
        return step, OUTSIDE
    return step, UNLIKELY if any(NEVER.search(w) for w in words) else DOUBTFUL


def blocks(page: str) -> list[tuple[str, str, int, bool]]:
    """The page's text blocks outside boilerplate: path of the container, text, characters in links, whether a headline.

    Menus, footers, comments and the site's own header never count. A form, or
    a container whose class only sounds like boilerplate, does if the article
    must be in it: it holds half of the text with the headline or an article
    element, or nearly all text.
    """
    doubts: list[list] = []  # container around it, whether unlikely, text, whether it holds a headline or article
    found = list(_marked_blocks(page, doubts))
    if not doubts:
        return [b for b, _ in found]
    total = 0
    for (_, text, linked, headline), doubt in found:
        size = max(0, len(text) - 2 * linked)
        total += size
        if doubt is not None:
            doubts[doubt][2] += size
            doubts[doubt][3] |= headline
    for above, _, size, marked in reversed(doubts):
        if above is not None:
            doubts[above][2] += size
            doubts[above][3] |= marked
    kept: list[bool] = []
    for above, unlikely, size, marked in doubts:
        around_article = 2 * size >= total if marked else 10 * size >= 9 * total and not unlikely
        kept.append(around_article and (above is None or kept[above]))
    return [b for b, doubt in found if doubt is None or kept[doubt]]


def _marked_blocks(page: str, doubts: list[list]) -> Iterator[tuple[tuple[str, str, int, bool], int | None]]:
    """All blocks that may belong to the article, each with the innermost of the ``doubts`` around it."""
    open_: list[tuple[str, str, bool, int | None]] = []  # name, path, whether boilerplate, doubt
    text: list[str] = []
    linked = in_link = at = 0
    headline = False
    size = len(page)

    def closed() -> tuple[tuple[str, str, int, bool], int | None] | None:
        if not text:
            return None
        joined = SPACE.sub(" ", html.unescape("".join(text))).strip()
        text.clear()
        path, doubt = (open_[-1][1], open_[-1][3]) if open_ else ("", None)
        return ((path, joined, linked, headline), doubt) if joined else None

    while at < size:
        m = MARKUP.search(page, at)
        start = m.start() if m else size
        if start > at and not (open_ and open_[-1][2]):
            text.append(page[at:start])
            linked += in_link * (start - at)
        if not m:
            break
        at = m.end()
        name = (m[2] or m[5] or "").lower()
        if not name:
            continue
        closing = m[1] or m[4]
        if name in RAW and not closing:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else size
        elif name == "a":
            in_link = 0 if closing else 1
        elif name == "br":
            text.append(" ")
        elif name in BLOCKS:
            if found := closed():
                yield found
            linked = in_link = 0
            headline = name == "h1" and not closing
            if name not in CONTAINERS:
                continue
            if closing:
                places = [i for i, o in enumerate(open_) if o[0] == name]
                if places:
                    del open_[places[-1] :]
            else:
                step, place = _step(name, m[3] or m[6] or "")
                _, path, outside, doubt = open_[-1] if open_ else ("", "", False, None)
                if name == "header" and all(o[0] in ("html", "body", "form") for o in open_):
                    place = OUTSIDE
                if name in ("article", "main") and doubt is not None and place == INSIDE and not outside:
                    doubts[doubt][3] = True
                if place in (DOUBTFUL, UNLIKELY):
                    doubts.append([doubt, place == UNLIKELY, 0, False])
                    doubt = len(doubts) - 1
                open_.append((name, f"{path}>{step}" if path else step, outside or place == OUTSIDE, doubt))
    if found := closed():
        yield found


def scores(found: list[tuple[str, str, int, bool]]) -> dict[str, float]:
    """How much text each container holds, without that in links.

    Text counts fully for an article or main element around it, else for its
    own container and half for the one above.
    """
    out: dict[str, float] = defaultdict(float)
    for path, text, linked, _ in found:
        steps, gain = path.split(">"), max(0, len(text) - 2 * linked)
        whole = [i for i, s in enumerate(steps) if s.split(".")[0] in ("article", "main")]
        if whole:
            out[">".join(steps[: whole[-1] + 1])] += gain
        else:
            out[path] += gain
            if len(steps) > 2:
                out[">".join(steps[:-1])] += gain / 2
    return out


def _inside(path: str, outer: str) -> bool:
    return path == outer or path.startswith(f"{outer}>")


def _with_neighbours(found: list[tuple[str, str, int, bool]], path: str) -> list[str]:
    """The blocks at ``path`` and below, and what belongs to the same article beside it.

    An article or main element is whole. Else the headline, lead or further
    sections may lie in other containers under the one above, or higher up if
    only that holds the headline. Containers with many links or little text
    are left out.
    """
    steps = path.split(">")
    whole = any(s.split(".")[0] in ("article", "main") for s in steps) or steps[-1].split(".")[0] in ("html", "body")
    if whole or len(steps) == 1:
        return [t for q, t, _, _ in found if _inside(q, path)]
    above = steps[:-1]
    headlines = [q for q, _, _, headline in found if headline]
    while len(above) > 1 and headlines and not any(_inside(q, ">".join(above)) for q in headlines):
        above.pop()
    outer, depth = ">".join(above), len(above) + 1
    # Blocks directly in the outer container stand for themselves.
    part = lambda i, q: i if q == outer else ">".join(q.split(">")[:depth])
    size: dict[int | str, list[int]] = defaultdict(lambda: [0, 0])
    for i, (q, text, linked, headline) in enumerate(found):
        if _inside(q, outer) and not _inside(q, path):
            total = size[part(i, q)]
            total[0] += len(text) + headline * LEAST_TEXT
            total[1] += linked
    beside = {k for k, (n, linked) in size.items() if 4 * linked <= n and (n >= LEAST_TEXT or isinstance(k, int))}
    return [t for i, (q, t, _, _) in enumerate(found) if _inside(q, path) or _inside(q, outer) and part(i, q) in beside]


def main_text(found: list[tuple[str, str, int, bool]], path: str | None) -> str:
    """The article at ``path``, or at the page's own best container."""
    if path is None or not any(_inside(q, path) for q, _, _, _ in found):
        own = scores(found)
        path = max(own, key=own.get) if own else None
    return "\n\n".join(_with_neighbours(found, path)) if path is not None else ""


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages``.

    Blocks are joined by an empty line. The text is empty if the page is null
    or holds none. Pages without a URL don't vote and use their own best
    container.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select("page_id", "url", F.nullif(host, F.lit("")).alias("host"), "html")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], float] = defaultdict(float)
            for h, page in zip(batch.column(0), batch.column(1)):
                own = scores(blocks(page.as_py()))
                total = sum(own.values())
                for path, score in own.items():
                    if score:
                        votes[h.as_py(), path] += score / total
            yield pa.RecordBatch.from_arrays(
                [pa.array([h for h, _ in votes], pa.string()), pa.array([p for _, p in votes], pa.string()), pa.array(votes.values(), pa.float64())],
                ["host", "path", "votes"],
            )

    counted = (
        rows.where("host is not null and html is not null").select("host", "html")
        .mapInArrow(vote, "host string, path string, votes double")
        .groupBy("host", "path").agg(F.round(F.sum("votes"), 6).alias("votes"))
    )
    winners = counted.groupBy("host").agg(F.max(F.struct("votes", "path"))["path"].alias("path"))
    placed = rows.join(small_side(stored(winners, "host-paths")), "host", "left").select("page_id", "url", "path", "html")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                main_text(blocks(page.as_py() or ""), path.as_py())
                for path, page in zip(batch.column(2), batch.column(3))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    return placed.mapInArrow(read, "page_id long, url string, text string")
