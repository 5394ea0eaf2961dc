"""Main text of web pages by wrappers inferred per host.

Pages of one host come from few templates. A page's token stream -- tags and texts -- is
nested by its elements, and the streams of a host are aligned one after another into a
union-free regular expression: where they disagree, elements that only some pages have
become optional groups, elements that follow each other under the same name become
repeated groups, and texts that change become slots. Texts that stay the same belong to
the template. The wrapper of a host then says which slots hold the article and which hold
menus, adverts and the like, and the article's slots are read from every page.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Collection, Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankset.llm.storage import read, stored
from crankset.llm.url_filters import host_and_path

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
# Elements that stand within a line of text; all others begin a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
INLINE |= set("math semantics mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle merror mpadded mphantom msub msup msubsup munder mover munderover mmultiscripts".split())
VOID = set("area base br col embed hr img input link meta param source track".split())
# Blocks that end where the next block of the same kind begins.
OPEN_ENDED = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ARTICLE = {"article", "main"}
# What a form or an element with a telling name holds if it is laid around a whole page.
CONTENT = set("div p table td h1 h2 h3 h4 h5 h6".split())
APART = set("head nav aside footer form menu dialog button select".split())
# Names that say whether a page has such a part, like no-sidebar or comments-open, do not name the part.
APART_NAMES = re.compile(
    r"(?:^|[\s_]|(?<!\bno)(?<!\bhas)(?<!\bwith)(?<!\bwithout)(?<!\belementor)-)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|menu|nav\w*|breadcrumbs?|sidebar|widget|"
    r"comments?|replies|disqus|footer|share|social|related|recommended|subscribe|newsletter|login|search|skip)(?:$|[\s_]|-(?!(?:open|closed|enabled|disabled)\b))",
    re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


def blocks(page: str | None) -> Iterator[tuple[tuple[str, ...], str]]:
    """Path of open elements and decoded text of every block of a page, in page order.

    White space inside a block becomes one space. Unclosed and stray tags are tolerated.
    An element's name in the path carries its class, id and role.
    """
    path: list[tuple[str, str]] = []
    texts: list[str] = []
    where: tuple[str, ...] = ()

    def ended() -> Iterator[tuple[tuple[str, ...], str]]:
        text = " ".join(html.unescape("".join(texts)).split())
        texts.clear()
        if text:
            yield where, text

    for token in TOKEN.finditer(page or ""):
        if (text := token["text"]) is not None:
            if not texts:
                where = tuple(name for _, name in path)
            texts.append(text)
            continue
        tag = (token["tag"] or "").lower()
        if not tag or tag in INLINE:
            continue
        yield from ended()
        if tag in VOID:
            continue
        if token["close"]:
            at = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == tag), None)
            if at is not None:
                del path[at:]
            continue
        while path and path[-1][0] in OPEN_ENDED.get(tag, ()) or path and path[-1][0] == "p":
            path.pop()
        named = " ".join(sorted({n for found in NAMES.findall(token["attributes"]) for part in found for n in part.split() if not any(c.isdigit() for c in n)}))
        path.append((tag, f"{tag}.{named}" if named else tag))
    yield from ended()


# ---------------------------------------------------------------- wrappers
#
# A wrapper is a nested list [name, optional, repeated, fixed, pages, children, changes].
# ``fixed`` has the hashes of the element's own texts that are the same on all pages which
# have texts there, ``pages`` the hashes of two such pages that differ, or of the only one.
# ``changes`` tells whether the element has had other texts, too.


def text_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text)


def skeleton(page: str | None) -> list:
    """One page as a wrapper of its own: its blocks by path, with runs of like elements folded."""
    root = ["", False, False, [], [], [], False]
    found = list(blocks(page))
    of_page = text_hash("\n".join(text for _, text in found))
    for path, text in found:
        node = root
        for name in path:
            last = node[5][-1] if node[5] else None
            if last is None or last[0] != name:
                node[5].append(last := [name, False, False, [], [], [], False])
            node = last
        node[2], node[4] = node[2] or bool(node[4]), [of_page]
        node[3].append(text_hash(text))
    return root


def _fixed(one: list, other: list, siblings: bool) -> list[int]:
    """Texts that stay the same in two aligned elements, of different pages or of the same ones."""
    if siblings and one[4] != other[4]:
        # Seen on different pages: only what two pages confirm is known to stay.
        return sorted({text for node in (one, other) if len(node[4]) > 1 for text in node[3]})
    if siblings or not one[4] or not other[4]:
        return sorted({*one[3], *other[3]})
    return sorted({*one[3]} & {*other[3]})


def aligned(one: list, other: list, siblings: bool = False) -> list:
    """The wrapper of everything that either wrapper describes.

    Children are matched by name, in order. What only one side has becomes optional; a
    name that comes again right after itself becomes one repeated group, whose members are
    aligned as ``siblings``: their texts stand beside each other and need not be the same.
    """
    children: list[list] = []
    left, right = one[5], other[5]
    i = j = 0
    while i < len(left) or j < len(right):
        if i < len(left) and j < len(right) and left[i][0] == right[j][0]:
            found = aligned(left[i], right[j], siblings)
            i, j = i + 1, j + 1
        else:
            ahead = next((k for k in range(j, len(right)) if i < len(left) and right[k][0] == left[i][0]), None)
            from_left = i < len(left) and (ahead is None or j >= len(right))
            found = [*(left[i] if from_left else right[j])]
            found[1] = True
            i, j = i + from_left, j + (not from_left)
        if children and children[-1][0] == found[0]:
            children[-1] = aligned(children[-1], found, siblings=True)
            children[-1][2] = True
        else:
            children.append(found)
    fixed = _fixed(one, other, siblings)
    changes = one[6] or other[6] or len(fixed) < len({*one[3], *other[3]})
    return [one[0], one[1] or other[1], one[2] or other[2], fixed, sorted({*one[4], *other[4]})[:2], children, changes]


def expression(wrapper: list) -> str:
    """A wrapper as a union-free regular expression; ``#`` is a text."""
    name, optional, repeated, _, pages, children, _ = wrapper
    inner = ("#" if pages else "") + "".join(map(expression, children))
    body = f"<{name}>{inner}</{name.partition('.')[0]}>" if name else inner
    return f"({body}){'*' if optional and repeated else '?' if optional else '+'}" if optional or repeated else body


def template_texts(wrapper: list) -> dict[tuple[str, ...], set[int]]:
    """Hashes of the texts that stay the same on a host's pages, by path.

    A text that only one page shows, or copies of one page, is not known to stay.
    """
    found: dict[tuple[str, ...], set[int]] = {}

    def visit(node: list, path: tuple[str, ...]) -> None:
        path = (*path, node[0]) if node[0] else path
        if len(node[4]) > 1 and node[3]:
            found.setdefault(path, set()).update(node[3])
        for child in node[5]:
            visit(child, path)

    visit(wrapper, ())
    return found


def notices(wrapper: list) -> set[tuple[str, ...]]:
    """Paths inside an article or main element that hold the same texts on all of a host's pages.

    Only elements with a class, id or role of their own, or inside such an element, can be
    notices of the template; plain paragraphs and headings are the author's.
    """
    same: dict[tuple[str, ...], bool] = {}

    def visit(node: list, path: tuple[str, ...], inside: bool, named: bool) -> None:
        tag, _, names = node[0].partition(".")
        path, named = (*path, node[0]) if node[0] else path, named or (inside and bool(names))
        if node[4]:
            same[path] = same.get(path, True) and named and len(node[4]) > 1 and not node[6]
        for child in node[5]:
            visit(child, path, inside or tag in ARTICLE, named)

    visit(wrapper, (), False, False)
    return {path for path, stays in same.items() if stays}


def _holds(node: list, tags: set[str]) -> bool:
    """Whether one of ``tags`` stands in an element, other than as a comment, advert or the like."""
    for child in node[5]:
        tag, _, names = child[0].partition(".")
        if tag in tags and not APART_NAMES.search(names) or _holds(child, tags):
            return True
    return False


def article_slots(wrapper: list) -> tuple[set[tuple[str, ...]], bool]:
    """Paths of the slots that hold the article, and whether the pages mark it as such.

    With an article or main element these are the slots inside it, else all; without those
    inside menus, adverts, comments and other parts that stand apart, by element or name.
    Forms and names such as ``has-sidebar`` are also laid around whole pages: an element
    that is apart by these alone is not if it holds the article, or if nothing is left
    without it and it holds content.
    """

    def visit(node: list, path: tuple[str, ...], inside: bool, kept: set[str]) -> Iterator[tuple[tuple[str, ...], bool]]:
        tag, _, names = node[0].partition(".")
        if tag in APART - {"form"} or (tag == "header" and not inside):
            return
        if (tag == "form" or tag not in {"html", "body"} | ARTICLE and APART_NAMES.search(names)) and not _holds(node, kept):
            return
        inside = inside or tag in ARTICLE
        path = (*path, node[0]) if node[0] else path
        if node[4]:
            yield path, inside
        for child in node[5]:
            yield from visit(child, path, inside, kept)

    slots = list(visit(wrapper, (), False, ARTICLE)) or list(visit(wrapper, (), False, CONTENT))
    marked = {path for path, inside in slots if inside}
    return marked or {path for path, _ in slots}, bool(marked)


def article_texts(
    page: str | None, slots: tuple[set[tuple[str, ...]], bool], template: dict[tuple[str, ...], set[int]], unchanging: Collection[tuple[str, ...]] = ()
) -> list[str]:
    """The article's texts on one page of a host with these slots, template texts and notices.

    A marked article is taken with texts that other pages repeat, but without the slots
    that are ``unchanging`` on all pages, unless they make up half of it or more: then they
    are what the article says. Elsewhere only texts that change from page to page are
    taken. A page without any of the slots is read by its own wrapper.
    """
    found = list(blocks(page))
    if slots[1] and unchanging:
        article = [(path, text) for path, text in found if path in slots[0]]
        own = [text for path, text in article if path not in unchanging]
        if 2 * sum(map(len, own)) > sum(len(text) for _, text in article):
            return own

    def taken(paths: set[tuple[str, ...]], marked: bool) -> list[str]:
        return [text for path, text in found if path in paths and (marked or path not in template or text_hash(text) not in template[path])]

    return taken(*slots) or (taken(*article_slots(skeleton(page))) if found else [])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One row per ``host``: its ``wrapper`` (JSON) and the ``expression`` it stands for.

    ``pages`` has ``host`` and ``html``; every page is aligned. Tasks first align the pages
    they read, then groups of tasks, then all of a host, so the pages of a large host are
    never in one place and what is shuffled are small partial wrappers.
    """

    def merged(found: dict[str, list], host: str, wrapper: list) -> None:
        found[host] = aligned(found[host], wrapper) if host in found else wrapper

    def within_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[str, list] = {}
            for host, page in zip(batch["host"], batch["html"], strict=True):
                merged(found, host, skeleton(page))
            yield pd.DataFrame({"host": list(found), "wrapper": [json.dumps(w) for w in found.values()]})

    def of_group(rows: pd.DataFrame) -> pd.DataFrame:
        found: dict[str, list] = {}
        for host, wrapper in zip(rows["host"], sorted(rows["wrapper"].unique()), strict=False):
            merged(found, host, json.loads(wrapper))
        return pd.DataFrame({"host": list(found), "wrapper": [json.dumps(w) for w in found.values()]})

    schema = "host string, wrapper string"
    partial = pages.select("host", "html").mapInPandas(within_task, schema)
    partial = partial.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(64)).alias("part")).applyInPandas(of_group, schema)
    return partial.groupBy("host").applyInPandas(of_group, schema)


def with_main_text(pages: DataFrame, html_col: str = "html", url_col: str = "url", name: str = "main_text") -> DataFrame:
    """``pages`` with the column ``name``: the article of each page, its blocks joined by spaces.

    A null or empty page has an empty text. A null url or one without a host counts as one
    more host. A page that has nothing but texts of its host's template has an empty text.
    """
    host = host_and_path(F.col(url_col))[0]
    wrappers = stored(infer_wrappers(pages.select(host.alias("host"), F.col(html_col).alias("html"))), "wrappers")

    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known: dict[str, tuple] = {}
        for htmls, found in batches:
            texts = []
            for page, wrapper in zip(htmls, found, strict=True):
                if wrapper not in known:
                    known[wrapper] = article_slots(whole := json.loads(wrapper)), template_texts(whole), notices(whole)
                texts.append(" ".join(article_texts(page, *known[wrapper])))
            yield pd.Series(texts, dtype=object)

    known = wrappers.select(F.col("host").alias("host_of_wrapper"), F.col("wrapper").alias("wrapper_of_host"))
    joined = pages.join(known, host == known["host_of_wrapper"])
    return joined.withColumn(name, extract(F.col(html_col), "wrapper_of_host")).drop("host_of_wrapper", "wrapper_of_host")


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    found = with_main_text(pages)
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("bigint").alias("n_chars"))
