"""Main text of web pages, by what the pages of a host share.

A container of a page is a slot of its host's template. A text that every page
with this slot repeats there belongs to the template; the article is among the
texts that vary. All pages of a host are counted.
"""

from __future__ import annotations

import difflib
import hashlib
import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.storage import stored

# Different pages that must repeat a text before it counts as part of the template.
REPEATS = 3

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|$)|<(script|style|template|noscript|textarea|title|select|svg|iframe)\b.*?(?:</\1\s*>|$)"""
    r"""|<(/?)([a-zA-Z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>|[^<]+|<""",
    re.S | re.I,
)
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Elements that stand beside the article, by tag and by words in their class, id or role.
_ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "button", "dialog", "menu"}
_ASIDE_WORDS = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|menu|nav\w*|sidebar|comments?|replies|"
    r"share|social|related|newsletter|subscribe|breadcrumbs?|popup|modal|header|footer|login|search)(?:$|[^a-z])", re.I)
# Elements that can hold the article, and all that end a block of text.
_CONTAINERS = {"article", "main", "section", "div", "td", "table", "body", "nav", "header", "footer", "aside", "form", "ul", "ol",
               "dialog", "menu", "button"}
_BLOCKS = _CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "tr", "th", "pre", "blockquote", "dl", "dt", "dd", "hr",
                         "figure", "figcaption", "html", "head", "tbody", "thead", "address", "caption", "fieldset", "legend", "details", "summary"}


def blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """The page's texts in order, each with the path of container elements around it."""
    out: list[tuple[tuple[str, ...], str]] = []
    path: list[str] = []
    text: list[str] = []

    def close() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            out.append((tuple(path), joined))
        text.clear()

    for token in _TOKEN.finditer(page):
        tag = (token[3] or "").lower()
        if tag in _BLOCKS:
            close()
        elif tag == "br":
            text.append(" ")
        elif not tag and not token[1] and not token[0].startswith(("<!", "<?", "</")):
            text.append(token[0])
        if tag in _CONTAINERS and not token[4].endswith("/"):
            if not token[2]:
                names = " ".join(m.strip("\"'") for m in _NAME.findall(token[4]))
                path.append(f"{tag} {names}".strip().lower())
            else:
                at = next((i for i in range(len(path) - 1, -1, -1) if path[i].split(" ")[0] == tag), None)
                if at is not None:
                    del path[at:]
    close()
    return out


def _in_article(path: tuple[str, ...]) -> bool:
    return any(element.split(" ")[0] in ("article", "main") for element in path)


def _wraps(found: list[tuple[tuple[str, ...], str]]) -> set[tuple[str, ...]]:
    """Containers around most of a page's text (of its articles, if it marks any), not inside an article."""
    texts = [(path, len(text)) for path, text in found if _in_article(path)] or [(path, len(text)) for path, text in found]
    held: dict[tuple[str, ...], int] = {}
    for path, size in texts:
        for depth in range(1, len(path) + 1):
            held[path[:depth]] = held.get(path[:depth], 0) + size
    return {path for path, size in held.items() if 2 * size > sum(size for _, size in texts) and not _in_article(path[:-1])}


def _beside(path: tuple[str, ...], wraps: set[tuple[str, ...]]) -> bool:
    """Whether a text stands in a menu, notice, advert or other part beside the article.

    Names of the page's body, of articles and of what wraps most of the text
    describe the whole page, such as "has-sidebar".
    """
    for i, element in enumerate(path):
        tag, _, names = element.partition(" ")
        if tag in _ASIDE_TAGS and not (tag == "header" and _in_article(path[:i])):
            return True
        if tag not in ("body", "main", "article") and _ASIDE_WORDS.search(names) and path[: i + 1] not in wraps:
            return True
    return False


def _fold(items: list) -> list:
    """Turn runs of equal neighbours into one repeated group."""
    out: list = []
    for item in items:
        if not out or out[-1][:2] != item[:2]:
            out.append(item)
        else:
            out[-1] = (*item[:2], None, "+")
    return out


def infer_wrapper(pages: list[str]) -> list[tuple]:
    """Align pages into one expression: a list of (path, "text", constant text or null, mark).

    The mark is "" for an item that every page has once, "+" for a repeated and
    "?" for an optional one.
    """
    wrapper: list[tuple] | None = None
    for page in pages:
        items = _fold([(path, "text", text, "") for path, text in blocks(page)])
        if wrapper is None:
            wrapper = items
            continue
        merged: list[tuple] = []
        match = difflib.SequenceMatcher(None, [w[:2] for w in wrapper], [i[:2] for i in items], autojunk=False)
        for _, a, b, c, d in match.get_opcodes():
            if b - a == d - c and [w[:2] for w in wrapper[a:b]] == [i[:2] for i in items[c:d]]:
                for old, new in zip(wrapper[a:b], items[c:d], strict=True):
                    mark = "+" if "+" in (old[3], new[3]) else old[3]
                    merged.append((*old[:2], old[2] if old[2] == new[2] else None, mark))
            else:
                merged += [(*i[:3], i[3] or "?") for i in wrapper[a:b] + items[c:d]]
        wrapper = _fold(merged)
    return wrapper or []


def _code(*parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def main_text(page: str, template: set[int]) -> str:
    """The page's article: the texts that are neither beside it nor in the host's template.

    If most of them stand in article or main elements, the others are left out.
    """
    found = blocks(page)
    wraps = _wraps(found)
    found = [(path, text) for path, text in found if not _beside(path, wraps)]
    found = [(path, text) for path, text in found if _code(*path, text) not in template] or found
    inner = [(path, text) for path, text in found if _in_article(path)]
    if 2 * sum(len(text) for _, text in inner) > sum(len(text) for _, text in found):
        found = inner
    return "\n".join(text for _, text in found)


def _templates(named: DataFrame) -> DataFrame:
    """Per host, the codes of the texts that all pages with the same container repeat in it."""

    def slots(batches):
        for batch in batches:
            out = []
            for host, page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                whole = _code(page)
                found = set(blocks(page))
                out += [(host, _code(*path), _code(*path, text), whole) for path, text in found]
                out += [(host, _code(*path), None, whole) for path in {path for path, _ in found}]
            if out:
                types = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], ["host", "slot", "text", "page"])

    found = named.select("host", "html").mapInArrow(slots, "host string, slot long, text long, page long")
    # A slot's own row, without a text, counts its pages. Copies of a page are no evidence.
    counts = stored(found.groupBy("host", "slot", "text").agg(
        F.count("*").alias("n"), F.approx_count_distinct("page", 0.02).alias("different")).where(f"different >= {REPEATS}"), "page-slots")
    pages = counts.where("text is null").select("host", "slot", "n")
    return counts.where("text is not null").join(pages, ["host", "slot", "n"], "left_semi").groupBy("host").agg(F.collect_list("text").alias("template"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Extract the main text of each page (columns page_id, url, html).

    Returns one row per input row: page_id, url, text (blocks joined by line
    breaks, each with single spaces; empty if there is none) and n_chars. A null
    page counts as empty. Pages without a host share one template.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    named = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))

    def extract(batches):
        for batch in batches:
            texts = [main_text(page, set(template or ())) for page, template in
                     zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.record_batch({"page_id": batch.column(0), "url": batch.column(1), "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array(map(len, texts), pa.int64())})

    return named.join(stored(_templates(named), "templates"), "host", "left").select("page_id", "url", "html", "template") \
        .mapInArrow(extract, "page_id long, url string, text string, n_chars long")
