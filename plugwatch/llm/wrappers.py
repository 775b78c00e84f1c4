"""Main text of web pages through wrappers inferred for each host.

A wrapper is a union-free regular expression over a host's pages: elements in
order, each plain, optional (``?``) or repeated (``+``), with text slots
(``#``).  Pages are aligned one after another with the wrapper so far; an
element that one side lacks becomes optional, neighbours of one kind become a
repeated group, and differing texts become a slot.  Tasks build wrappers of
their own pages, which are then aligned with each other, so a host with a
third of all pages is spread over all tasks.

The wrapper tells which texts are the same on all of the host's pages.  A page
that marks its article is read there; of any other, what is not template stays.
Pages may be nested to any depth; only wrappers stop at a fixed one.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugwatch.llm.store import BROADCAST_ROWS, stored, table
from plugwatch.llm.url_filter import url_parts

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|textarea|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)"
    r"|<[a-zA-Z/!?][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+|\d+")

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp "
             "small span strong sub sup time tt u var wbr link meta source".split())
ARTICLE = {"article", "main"}
# Elements, and words in their class, id or role, that never hold an article's text.
APART = set("head nav footer aside form menu button select dialog".split())
APART_NAMES = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo "
                  "related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Words that only complete such a name (``share-buttons``).  Inside an article a
# name must consist of these and the ones above, so ``social-studies`` stays.
COMPLETING = set("area bar block bottom box button buttons container content form icons inner item left links "
                 "list main panel right section site top wrap wrapper".split())
# Elements nested deeper belong to their ancestor at this depth in a wrapper.
DEEPEST = 60
# A start tag ends an open element of these kinds.
ENDS = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "body": {"head"}}
PARTIAL_WRAPPERS = 64
# Pages that must agree on a text before it counts as part of the template.
LEAST_PAGES = 3


def blocks(html: str) -> list[tuple[tuple[str, ...], str]]:
    """(path of open elements, text) of each block of a page, without what is set apart.

    An element is written ``name`` or ``name.class``.  Inline markup joins the
    text around it; ``<br>`` counts as white space.
    """
    found: list[tuple[tuple[str, ...], str]] = []
    names: list[str] = []
    path: list[str] = []
    apart: list[bool] = []
    parts: list[str] = []
    articles: list[int] = []  # depths of the open articles

    def close(depth: int) -> None:
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        parts.clear()
        if text and not (apart and apart[-1]):
            outline = path[:DEEPEST]
            if len(path) > DEEPEST and len(articles) and articles[-1] >= DEEPEST:
                outline[-1] = path[articles[-1]]
            found.append((tuple(outline), text))
        del names[depth:], path[depth:], apart[depth:]
        while articles and articles[-1] >= depth:
            articles.pop()

    at = 0
    for tag in _MARKUP.finditer(html):
        if tag.start() > at:
            parts.append(html[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "br":
            parts.append(" ")
        if not name or name in INLINE or name in ("br", "hr"):
            continue
        if tag["end"]:
            if name in names:
                close(len(names) - 1 - names[::-1].index(name))
            continue
        close(len(names))
        ended = ENDS.get(name, set()) | {"p"}
        while names and names[-1] in ended:
            close(len(names) - 1)
        own = [a or b or c for a, b, c in _NAMES.findall(tag["attributes"])] if tag["attributes"] else []
        labels = [set(_WORD.findall(label)) for text in own for label in text.lower().split()]
        named = any(words & APART_NAMES and (not articles or words <= APART_NAMES | COMPLETING) for words in labels)
        apart.append(bool(apart and apart[-1]) or name in APART or (name == "header" and not articles)
                     or (name not in ("html", "body", "article", "main") and named))
        if name in ARTICLE:
            articles.append(len(names))
        names.append(name)
        path.append(name + ("." + own[0].split()[0] if own and own[0].split() else ""))
    if at < len(html):
        parts.append(html[at:])
    close(0)
    return found


# A wrapper node is [element, pages, repeated, chars, text, children]: the pages
# that have it, whether it repeats, the text directly in it (null once texts
# differ) and the nodes inside.

def page_wrapper(found: list[tuple[tuple[str, ...], str]]) -> list:
    root = ["", 1, False, 0, "", []]
    for path, text in found:
        node = root
        for k, element in enumerate(path):
            last = node[5][-1] if node[5] else None
            if last is None or last[0] != element:
                node[5].append(last := [element, 1, False, 0, "", []])
            elif k == len(path) - 1:
                last[2] = True
            node = last
        node[4] = text if not node[3] else None
        node[3] += len(text)
    return root


def align(left: list, right: list) -> list:
    """One wrapper for the pages of both (which have the same outer element)."""
    a, b = left[5], right[5]
    # Longest common subsequence of the elements inside.
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if a[i][0] == b[j][0] else max(best[i + 1][j], best[i][j + 1])
    inside: list = []
    i = j = 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i][0] == b[j][0]:
            node, i, j = align(a[i], b[j]), i + 1, j + 1
        elif j == len(b) or (i < len(a) and best[i + 1][j] >= best[i][j + 1]):
            node, i = a[i], i + 1
        else:
            node, j = b[j], j + 1
        if inside and inside[-1][0] == node[0]:  # neighbours of one kind are one repeated group
            pages = max(inside[-1][1], node[1])
            node = align(inside[-1], node)
            node[1], node[2] = pages, True
            inside[-1] = node
        else:
            inside.append(node)
    text = left[4] if left[4] == right[4] else None
    return [left[0], left[1] + right[1], left[2] or right[2], left[3] + right[3], text, inside]


def expression(node: list, pages: int | None = None) -> str:
    """The wrapper as a regular expression over elements and text slots."""
    slot = "" if not node[3] else "#" if node[4] is None else json.dumps(node[4], ensure_ascii=False)
    inside = slot + "".join(expression(child, node[1]) for child in node[5])
    mark = ("+" if node[2] else "") + ("?" if pages and node[1] < pages else "")
    body = f"<{node[0]}>{inside}</>" if node[0] else inside
    return f"({body}){mark}" if mark else body


def reading_rule(wrapper: list) -> dict:
    """The texts outside articles that are the same on all of a host's pages that have them."""
    template = []

    def weigh(node: list) -> int:
        own = node[3]
        if node[4] is not None and node[1] >= LEAST_PAGES and own and node[0].split(".")[0] not in ARTICLE:
            template.append(node[4])
            own = 0
        return own + sum(weigh(c) for c in node[5] if c[0].split(".")[0] not in ARTICLE)

    weigh(wrapper)
    return {"template": template}


def main_text(html: str | None, rule: dict) -> str:
    """The article of one page: its ``article`` or ``main`` element, else all that is not the host's template."""
    found = blocks(html or "")
    named = [text for path, text in found if any(e.split(".")[0] in ARTICLE for e in path)]
    template = set(rule["template"])
    return " ".join(named or [text for _, text in found if text not in template])


def _page_wrappers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen: set[int] = set()
    for batch in batches:
        hosts: dict[str, list] = {}
        for host, html in zip(batch["host"], batch["html"]):
            if hash((host, html)) in seen:  # copies say nothing about what is template
                continue
            seen.add(hash((host, html)))
            page = page_wrapper(blocks(html or ""))
            hosts[host] = align(hosts[host], page) if host in hosts else page
        yield pd.DataFrame({"host": list(hosts), "wrapper": [json.dumps(w) for w in hosts.values()]})


def _aligned(part: pd.DataFrame) -> pd.DataFrame:
    wrapper, last = None, None
    for text in sorted(part["wrapper"]):
        found = json.loads(text)
        if text != last or found[1] > 1:  # copies of one page, seen by several tasks, count once
            wrapper = align(wrapper, found) if wrapper else found
        last = text
    return pd.DataFrame({"host": part["host"].iloc[:1], "wrapper": [json.dumps(wrapper)]})


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) inferred from all pages (``host``, ``html``); the wrapper is JSON for ``expression``."""
    schema = "host string, wrapper string"
    parts = pages.select("host", "html").mapInPandas(_page_wrappers, schema)
    partial = parts.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(PARTIAL_WRAPPERS)))
    return (partial.groupBy("host", "part").applyInPandas(_aligned, schema)
            .groupBy("host").applyInPandas(_aligned, schema))


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """Main text of every page: ``id_col``, ``url_col``, ``text``, ``n_chars``.

    The article without menus, headers, footers, sidebars, notices, adverts,
    forms and reader comments; references decoded, white space inside a block
    made one space, blocks joined by one space.  Null or empty pages, and
    pages without such text, give an empty text.  Pages without a host share
    one wrapper.
    """
    host, _ = url_parts(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"),
                        F.col(html_col).alias("html"))
    wrappers = stored(host_wrappers(rows), "host-wrappers")
    if wrappers.count() <= BROADCAST_ROWS // 100:  # wrappers are a few kilobytes each
        wrappers = F.broadcast(wrappers)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rules: dict[str, dict] = {}
        for batch in batches:
            texts = []
            for name, wrapper, html in zip(batch["host"], batch["wrapper"], batch["html"]):
                if name not in rules:
                    if len(rules) > 10_000:
                        rules.clear()
                    rules[name] = reading_rule(json.loads(wrapper))
                texts.append(main_text(html, rules[name]))
            yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": texts})

    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.join(wrappers, "host").mapInPandas(read, f"id {id_type}, url string, text string")
            .select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text",
                    F.length("text").cast("long").alias("n_chars")))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all web pages."""
    return page_texts(table(spark, tables_dir, "pages"))
