"""Main text of web pages, found where the pages of a host agree it is.

1. Each page scores its containers by the running text in them and names the
   path of the best one: tags and classes from the root, numbers left out, so
   pages of one template name the same path.
2. Pages vote per host; the votes are counted by an aggregation.
3. Each page is read again at its host's path, or at its own best one where
   it doesn't have that path; with the heading, introduction and further text
   beside it, which often have containers of their own.

Menus, headers, footers, side bars, notices, adverts, forms and reader
comments inside the container are left out by their tags and classes, unless
the page's text itself is in such a container, as in a form around the page.
An article's own header stays if it has the main heading.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.near_groups import BROADCAST_BYTES
from adlens.session import bounded_broadcast, checkpoint_root, join_back
from adlens.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"                                                # comments
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"     # tags
    r"|<[/a-z!?][^>]*(?:>|\Z)", re.I | re.S)                            # declarations, tags cut off or ill-formed
# Drawings, choices and the like: without text up to their end tag, if they have one.
HIDDEN = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("annotation", "annotation-xml", "button", "object", "select", "svg", "template")}
CONTAINERS = frozenset("article aside blockquote body center dd details dialog div dl fieldset figure footer form "
                       "header html main menu nav ol section table tbody td th tr ul".split())
BREAKS = CONTAINERS | frozenset("address caption dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary thead tfoot".split())
# End tags that may be left out: what a tag ends, inside which container.
_CELLS = ("td", "th")
ENDS = {"td": (_CELLS, "table"), "th": (_CELLS, "table"), "tr": (("tr", *_CELLS), "table"),
        "tbody": (("tbody", "tr", *_CELLS), "table"), "dd": (("dd",), "dl")}
# Containers below so many others count as the last of these.
MOST_LEVELS = 100
LEFT_OUT_TAGS = frozenset("aside dialog fieldset footer form header menu nav".split())
# Whole names, alone or with a word for their place or kind: "site-footer" and
# "comment-list", but not "has-sidebar", "share-price" or "entry-header".
LEFT_OUT_NAMES = re.compile(
    r"(?<!\S)(?!(?:article|entry|page|post)[_-]header)"
    r"(?:(?:article|bottom|entry|global|left|main|page|post|primary|right|secondary|site|top)[_-])*"
    r"(?:ad|ads|advert|adverts|advertisement|sponsor|sponsored|promo|banner|cookie|cookies|consent|notice|popup|modal|"
    r"nav|navbar|navigation|menu|breadcrumb|breadcrumbs|sidebar|side|widget|footer|header|masthead|"
    r"comment|comments|disqus|replies|related|recommended|share|sharing|social|subscribe|newsletter|login|search|pagination|pager)"
    r"(?:[_-]?(?:area|articles|banner|bar|block|box|buttons?|container|form|icons|inner|items?|links?|list|menu|nav|notice|"
    r"panel|popup|posts|section|slot|thread|unit|widgets?|wrap|wrapper|\d++))*(?!\S)", re.I)
# These are never the main text, however long they are.
APART_TAGS = LEFT_OUT_TAGS - {"fieldset", "form"}
APART_NAMES = re.compile(r"comment|disqus|replies|related|recommended|cookie|consent|footer", re.I)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


# Shorter blocks are labels, dates and the like.
SENTENCE = 80


def text_blocks(html: str) -> list[tuple[str, str, int, bool]]:
    """``(path, text, characters in links, running)`` for each block of text,
    in page order, without what is left out.  ``running`` tells sentences and
    the page's heading from labels and links."""
    out: list[tuple[str, str, int, bool]] = []
    stack: list[tuple[str, str, int]] = [("", "", 0)]  # tag, path, number of the innermost suspect
    opened: Counter[str] = Counter()  # tags on the stack
    suspects: list[tuple[int, bool | None]] = [(0, False)]  # containers that may be left out: the suspect around it, never main text (None: stays)
    headers: set[int] = set()  # those that are an article's own header
    titled: set[int] = set()  # those around a main heading inside an article
    within: list[int] = []  # each block's suspect
    text: list[str] = []
    linked, in_link, heading, at, hidden = 0, False, False, 0, dict.fromkeys(HIDDEN, True)

    def end_block():
        nonlocal linked
        if text:
            words = " ".join(unescape("".join(text)).split())
            if words:
                out.append((stack[-1][1], words, linked, heading or len(words) >= max(SENTENCE, 2 * linked)))
                within.append(stack[-1][2])
            text.clear()
        linked = 0

    def end_containers(tags: tuple[str, ...], inside: str = ""):
        """Close the innermost container of ``tags``, or all of them up to ``inside``."""
        if not any(opened[t] for t in tags):
            return
        cut = len(stack)
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] == inside:
                break
            if stack[i][0] in tags:
                cut = i
                if not inside:
                    break
        opened.subtract(level[0] for level in stack[cut:])
        del stack[cut:]

    for found in TOKEN.finditer(html):
        if found.start() < at:
            continue  # in something hidden
        if found.start() > at:
            text.append(html[at: found.start()])
            linked += (found.start() - at) * in_link
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "a":
            in_link = not found[2]
        elif tag == "br":
            text.append(" ")
        elif tag in HIDDEN and hidden[tag] and not found[2] and not found[4].endswith("/"):
            end = HIDDEN[tag].search(html, at)
            at = end.end() if end else at
            hidden[tag] = bool(end)
        if tag not in BREAKS:
            continue
        end_block()
        heading = tag == "h1" and not found[2]
        if heading and opened["article"]:
            titled.add(stack[-1][2])
        if tag not in CONTAINERS:
            continue
        if found[2]:
            end_containers((tag,))
        else:
            if tag in ENDS:
                end_containers(*ENDS[tag])
            names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in NAMES.finditer(found[4])} if found[4] else {}
            suspect = stack[-1][2]
            listed = [] if tag in ("html", "body") else [m[0] for n in names.values() for m in LEFT_OUT_NAMES.finditer(n)]
            if listed or tag in LEFT_OUT_TAGS:
                suspects.append((suspect, tag in APART_TAGS or any(map(APART_NAMES.search, listed))))
                suspect = len(suspects) - 1
                if tag == "header" and not listed and opened["article"]:
                    headers.add(suspect)
            path = stack[-1][1]
            if len(stack) <= MOST_LEVELS:
                classes = ".".join(sorted(re.sub(r"\d+", "", names.get("class", "")).split()))
                path = f"{path}>{tag}{'.' + classes if classes else ''}"
            stack.append((tag, path, suspect))
            opened[tag] += 1
    if at < len(html):
        text.append(html[at:])
    end_block()
    for k in titled & headers:
        suspects[k] = suspects[k][0], None

    size = [0] * len(suspects)
    for block, k in zip(out, within):
        size[k] += len(block[1]) * block[3]
    for k in range(len(suspects) - 1, 0, -1):
        around, apart = suspects[k]
        size[around] += 0 if apart else size[k]
    left_out = [False]
    for (around, apart), n in zip(suspects[1:], size[1:]):
        left_out.append(left_out[around] or apart is not None and (apart or 2 * n <= size[0]))
    return [block for block, k in zip(out, within) if not left_out[k]]


def best_path(blocks: list[tuple[str, str, int, bool]]) -> str:
    """The path of the container with most running text.

    Text counts in full for its own container and half as much for each level
    above; text in links counts against it.
    """
    scores: dict[str, float] = {}
    for path, text, linked, _ in blocks:
        worth = len(text) - 2.0 * linked
        while path and abs(worth) >= 1:
            scores[path] = scores.get(path, 0) + worth
            path, worth = path.rpartition(">")[0], worth / 2
    return max(scores, key=lambda p: (scores[p], p), default="")


def whole_path(blocks: list[tuple[str, str, int, bool]], path: str) -> str:
    """``path`` or the container around it that has the rest of its text.

    That is the article it is in.  Outside of articles it is the widest one, up
    to ``main``, that adds mostly running text; links count five times against
    it, as lists of other pages have running text too.
    """
    steps = path.split(">")
    beside = [0] * (len(steps) + 1)  # by the number of steps in common
    for other, text, linked, running in blocks:
        common = 0
        for a, b in zip(steps, other.split(">")):
            if a != b:
                break
            common += 1
        beside[common] += (len(text) if running else -len(text)) - 5 * linked
    widest, added = len(steps), 0
    for n in range(len(steps), 0, -1):
        added += beside[n] if n < len(steps) else 0
        if added > 0:
            widest, added = n, 0
        tag = steps[n - 1].partition(".")[0]
        if tag == "article":
            widest = n
        if tag in ("article", "main"):
            break
    return ">".join(steps[:widest])


def main_text(blocks: list[tuple[str, str, int, bool]], path: str | None) -> str:
    """The blocks inside ``path`` and those that belong to them, separated by
    an empty line."""
    if not path or not any(_inside(b[0], path) for b in blocks):
        path = best_path(blocks)
    path = whole_path(blocks, path)
    return "\n\n".join(b[1] for b in blocks if _inside(b[0], path))


def _inside(path: str, container: str) -> bool:
    return path == container or path.startswith(container + ">")


def host_paths(pages: DataFrame) -> DataFrame:
    """``(host, path)``: the path that most pages of the host name."""
    def vote(batches):
        for batch in batches:
            paths = [best_path(text_blocks(h)) if h else "" for h in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(paths, pa.string())], ["host", "path"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string").where("path != ''")
    return votes.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("host").agg(F.max_by("path", F.struct("n", "path")).alias("path"))


def page_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``
    (``page_id``, ``url``, ``html``; others are ignored).

    ``text`` is empty for a NULL or empty page.  Pages without a host in their
    url vote together.
    """
    checkpoint_root(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    agreed, small = bounded_broadcast(host_paths(pages).checkpoint(), BROADCAST_BYTES)
    placed = pages.join(agreed, "host", "left") if small else join_back(pages, agreed, "host", how="left")

    def read(batches):
        for batch in batches:
            texts = [main_text(text_blocks(h), p) if h else "" for h, p in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                   pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return placed.select(F.col("page_id").cast("long"), "url", "html", "path").mapInArrow(
        read, "page_id long, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return page_texts(read_table(spark, base_dir, "pages"))
