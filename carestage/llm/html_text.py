"""Extract the main text of web pages with a wrapper learned for each host.

Pages of one host are mostly filled-in copies of a template.  Some of them are
aligned one after the other: parts that only some pages have become optional,
neighbours that repeat become one repeated part, and texts that differ become
slots.  The result is an expression without alternatives that all of them
match.  The part of it that holds all text but the template's own is then cut
out of every page of the host.  A page that has other text beside it keeps that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import reduce
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestage.session import keep
from carestage.sources.tables import read_table

#: Pages of a host from which its wrapper is learned, at most.
SAMPLE = 12
#: Deeper elements are put on this level, so that odd pages can't exhaust the stack.
DEPTH = 100

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: An opening tag ends these elements, up to the next one that holds them.
_ENDS = {t: {"p"} for t in "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()}
_ENDS |= {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}, "body": {"head"}}
_HOLDS = frozenset("article aside body div dl footer form header html main nav ol section table td th ul".split())
#: Elements, and words of class, id and role, that mark what is not main text.
_ASIDE_TAGS = frozenset("aside button dialog footer form head header iframe menu nav noscript object script select style svg template textarea title".split())
_ASIDE_WORDS = frozenset("ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies dialog disqus footer header menu nav navbar navigation newsletter notice notices popup promo promoted promotion related search share sharing sidebar social sponsor sponsored subscribe toolbar".split())


@dataclass
class Part:
    """An element or text of a page, or what several pages have in its place."""

    name: str  # tag and classes; "#" is text
    text: str | None = None  # None: a slot
    parts: list[Part] = field(default_factory=list)
    aside: bool = False
    optional: bool = False
    repeated: bool = False
    size: int = 0  # characters of main text that is not the template's

    def expression(self) -> str:
        body = (self.text if self.text is not None else "#") if self.name == "#" else f"<{self.name}>{''.join(p.expression() for p in self.parts)}</>"
        mark = {(False, False): "", (True, False): "?", (False, True): "+", (True, True): "*"}[self.optional, self.repeated]
        return f"({body}){mark}" if mark else body


class _Reader(HTMLParser):
    """Builds the tree of a page; missing end tags are supplied."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Part("page")]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        ended = _ENDS.get(tag, ())
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at].name.split(".")[0]
            if name in ended:
                del self.open[at:]
            elif name in _HOLDS and name not in ended:
                break
        labels = [w for k, v in attrs if k in ("class", "id", "role") and v for w in v.lower().split()]
        words = {w for label in labels for w in label.replace("_", "-").split("-")}
        part = Part(".".join([tag, *labels]), aside=tag in _ASIDE_TAGS or (tag not in ("html", "body", "article", "main") and bool(words & _ASIDE_WORDS)))
        self.open[-1].parts.append(part)
        if tag not in _VOID and len(self.open) < DEPTH:
            self.open.append(part)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].name.split(".")[0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(Part("#", data))


def read_page(html: str) -> Part:
    reader = _Reader()
    reader.feed(html)
    reader.close()
    return reader.open[0]


def _own_texts(part: Part) -> Iterator[str]:
    """The texts of a part that are not marked as something else, with single spaces."""
    if part.name == "#":
        if text := " ".join(part.text.split()):
            yield text
    elif not part.aside:
        for p in part.parts:
            yield from _own_texts(p)


def template_texts(pages: list[Part]) -> set[str]:
    """Texts that all pages have, such as the site's name; none if the pages have all the same texts."""
    texts = [set(_own_texts(page)) for page in pages]
    common = set.intersection(*texts)
    return common if any(t != common for t in texts) else set()


def _measure(part: Part, template: set[str]) -> int:
    if part.name == "#":
        text = " ".join(part.text.split())
        part.size = 0 if text in template else len(text)
    else:
        part.size = 0 if part.aside else sum(_measure(p, template) for p in part.parts)
    return part.size


def _merge(a: Part, b: Part) -> Part:
    """What two parts of the same name have in common."""
    return Part(a.name, a.text if a.text == b.text else None, _align(a.parts, b.parts), a.aside, a.optional or b.optional, a.repeated or b.repeated, a.size + b.size)


def _fold(parts: list[Part]) -> list[Part]:
    """Turn neighbours that repeat, alone or two by two, into repeated parts."""
    for n in (1, 2):
        out: list[Part] = []
        for part in parts:
            out.append(part)
            if len(out) >= 2 * n and all(a.name == b.name != "#" for a, b in zip(out[-2 * n : -n], out[-n:], strict=True)):
                again = [_merge(a, b) for a, b in zip(out[-2 * n : -n], out[-n:], strict=True)]
                for p in again:
                    p.repeated = True
                out[-2 * n :] = again
        parts = out
    return parts


def _align(a: list[Part], b: list[Part]) -> list[Part]:
    """One list of parts that both lists match; what only one has is optional."""
    a, b = _fold(a), _fold(b)
    out: list[Part] = []
    for kind, i, j, k, m in SequenceMatcher(None, [p.name for p in a], [p.name for p in b], autojunk=False).get_opcodes():
        if kind == "equal":
            out += [_merge(x, y) for x, y in zip(a[i:j], b[k:m], strict=True)]
        else:
            for p in a[i:j] + b[k:m]:
                p.optional = True
                out.append(p)
    return _fold(out)


def _learn(pages: list[str]) -> tuple[Part, set[str]]:
    read = [read_page(html) for html in pages]
    template = template_texts(read)
    for page in read:
        _measure(page, template)
    return reduce(_merge, read), template


def learn_wrapper(pages: list[str]) -> Part:
    """Align pages one by one into an expression that all of them match."""
    return _learn(pages)[0]


def main_part(wrapper: Part) -> list[str]:
    """Names on the way to the smallest part that holds all text but the template's own."""
    path = []
    while True:
        inner = [p for p in wrapper.parts if p.size == wrapper.size > 0 and not p.repeated and p.name.split(".")[0] in _HOLDS]
        if not inner:
            return path
        wrapper = inner[0]
        path.append(wrapper.name)


def _texts(part: Part) -> Iterator[str]:
    if part.name == "#":
        yield part.text
    elif not part.aside:
        inline = part.name.split(".")[0] in _INLINE
        yield "" if inline else " "
        for p in part.parts:
            yield from _texts(p)
        yield "" if inline else " "


def main_text(html: str, path: list[str], template: set[str]) -> str:
    """The text of a page's main part.

    The way to it ends where the page lacks the next part, or has text beside
    it that is not the template's: pages that the wrapper was not learned from
    may have another layout.
    """
    parts = [read_page(html)]
    for name in path:
        inner = [p for part in parts for p in part.parts if p.name == name]
        beside = (t for part in parts for p in part.parts if p.name != name for t in _own_texts(p))
        if not inner or any(t not in template for t in beside):
            break
        parts = inner
    return " ".join("".join(t for part in parts for t in _texts(part)).split())


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """A wrapper for each host of ``pages`` (url, html): host, path to the main part, template's texts, expression.

    It is learned from at most SAMPLE pages of the host, those with the
    smallest hashes.  :func:`main_text` checks it on every page.
    """
    own = pages.select(_host(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"), F.xxhash64("url", "html").alias("order"))
    sample = own.withColumn("n", F.row_number().over(Window.partitionBy("host").orderBy("order"))).where(F.col("n") <= SAMPLE)

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper, template = _learn(rows.sort_values("order")["html"].tolist())
        return pd.DataFrame({"host": rows["host"].iloc[:1], "path": [main_part(wrapper)], "template": [sorted(template)], "expression": [wrapper.expression()]})

    return sample.groupBy("host").applyInPandas(learn, "host string, path array<string>, template array<string>, expression string")


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments are left out, character references are decoded, and all white
    space becomes single spaces.  Pages without a host share a wrapper.  NULL
    and empty pages, and pages without main text, have an empty text.
    """
    wrappers = keep(learn_wrappers(pages), "wrappers").select("host", "path", "template")

    @F.arrow_udf("string")
    def extract(html: pa.Array, path: pa.Array, template: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py(), p.as_py(), set(t.as_py())) for h, p, t in zip(html, path, template, strict=True)], pa.string())

    own = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), _host(F.col("url")).alias("host"))
    found = own.join(wrappers, "host").select("page_id", "url", extract("html", "path", "template").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, sf_dir, "pages"))
