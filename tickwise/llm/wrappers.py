"""Main text of web pages, through a wrapper inferred for each host.

A wrapper is a union-free regular expression over a host's pages, kept as a
tree: elements in order, each of them plain, optional or repeated, with slots
for text. It begins as the first page's own structure. Every further page is
aligned with it, and where the two differ, the element becomes optional or,
if there is one of its kind beside it, repeated. Elements are told apart by the
classes and ids that many pages of the host share, so that a wrapper does not
grow with the number of its pages. Since two wrappers align like two
pages, each task folds its pages into one wrapper per host and only those
meet. The wrapper then tells which slots hold the article. Pages of a host that
keep their article in another way have their own wrapper. Where no element is
named as the article, text that is the same on every page belongs to the template.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import lru_cache, reduce
from html import unescape
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickwise.llm.storage import stored

#: Of elements below this depth, only those count that hold an article or other
#: parts of the page, each kind once. This bounds the depth of wrappers.
DEPTH = 40
#: Hosts whose wrappers a task holds at a time.
HOSTS = 5_000
#: Classes and ids on a smaller share of a host's pages do not tell elements apart.
SHARED = 0.02
#: Words that a task counts before it hands them on.
COUNTED = 1_000_000
#: Groups in which the wrappers of a host meet first.
GROUPS = 32
#: Text is compared between the pages of a host that has at least so many.
COMPARED = 3
#: Without an article element, the main part is the smallest one with this share of the text.
MAIN_SHARE = 0.6

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?:\s(?:[^>\"']|\"[^\"]*\"|'[^']*')*)?/>"
    r"|<(script|style|title|template|noscript|iframe|textarea|select|svg)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|</?[a-z!?/][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements within a line of text.
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base col embed hr img input link meta param source track".split())
#: Elements that end an open paragraph, list item and so on of their own kind.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_MAIN = re.compile(r"(article|main)\b|[^/]*\.(article|main|post|entry)-?(body|content|text)?$")
#: Parts that are no article text, by element and by words of class, id and role;
#: "has-sidebar" and the like describe what surrounds a sidebar.
_OTHER = re.compile(
    r"(head|nav|footer|aside|form|button|menu|dialog)\b"
    r"|[^/]*(?<!\.has)(?<!\.no)(?<!\.with)(?<!\.without)[.-](ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|newsletter|subscri\w+"
    r"|nav\w*|menu|breadcrumbs?|sidebar|aside|widget|footer|masthead|share|sharing|social|related|comments?|replies|respond|pagination|pager|login|search)\b"
)
#: Headers of pages. Within an article element, a header belongs to the article.
_HEADER = re.compile(r"header\b|[^/]*\.((site|page|top|main|global)-?)?header\b")
#: Template of pages without an article element.
_PLAIN = -1


@lru_cache(100_000)
def _other(name: str) -> bool:
    """Whether a part is no article text. The whole page never is."""
    return name.split(".")[0] not in ("html", "body") and bool(_OTHER.match(name))


@lru_cache(100_000)
def _around(name: str) -> bool:
    """Whether a part outside of article elements is no article text."""
    return _other(name) or name.split(".")[0] not in ("html", "body") and bool(_HEADER.match(name))


@lru_cache(100_000)
def _kind(name: str) -> str:
    """What a part says of the text within; empty if nothing."""
    kind = "article" if _MAIN.match(name) else "div"
    kind += ".widget" if _other(name) else ".header" if _around(name) else ""
    return "" if kind == "div" else kind


@dataclass
class Part:
    """An element of a wrapper, with the characters of its own text, the text's
    checksum (None if it differs between pages) and the number of pages."""

    name: str
    chars: int = 0
    optional: bool = False
    repeated: bool = False
    text: int | None = 0
    pages: int = 1
    parts: list[Part] = field(default_factory=list)

    def plain(self) -> list:
        return [self.name, self.chars, self.optional, self.repeated, self.text, self.pages, [p.plain() for p in self.parts]]

    @staticmethod
    def of(plain: list) -> Part:
        return Part(*plain[:-1], [Part.of(p) for p in plain[-1]])


def align(a: Part, b: Part) -> Part:
    """The wrapper that matches what either of two matches."""
    text = a.text if a.text == b.text else None
    out = Part(a.name, a.chars + b.chars, a.optional or b.optional, a.repeated or b.repeated, text, a.pages + b.pages)
    names = [p.name for p in a.parts], [p.name for p in b.parts]
    for kind, i, j, k, m in SequenceMatcher(None, *names, autojunk=False).get_opcodes():
        if kind == "equal":
            out.parts += [align(x, y) for x, y in zip(a.parts[i:j], b.parts[k:m])]
            continue
        for part in a.parts[i:j] + b.parts[k:m]:
            part.optional = True
            out.parts.append(part)
    return _folded(out)


def _folded(part: Part) -> Part:
    """``part`` with all elements of one kind in it turned into a repeated one."""
    kept: dict[str, Part] = {}
    for p in part.parts:
        if p.name in kept:
            optional, pages = kept[p.name].optional and p.optional, max(kept[p.name].pages, p.pages)
            p = align(kept[p.name], p)
            p.optional, p.repeated, p.pages = optional, True, pages
        kept[p.name] = p
    part.parts = list(kept.values())
    return part


def _words(html: str) -> set[str]:
    """Words of the classes, ids and roles in ``html``."""
    found = [next(filter(None, m), "") for m in _NAMED.findall(html)] if "=" in html else []
    return {re.sub(r"\d+", "0", w.lower()).replace("/", "-") for text in found for w in text.split()}


def _name(tag: str, rest: str, shared: frozenset[str]) -> str:
    """An element's name, with its ``shared`` words. What the others say of it,
    article or none, is kept by a word that stands for them."""
    words = _words(rest)
    tag = tag.replace("/", "-")
    name = ".".join([tag, *sorted(words & shared)])
    if words <= shared:
        return name
    whole = ".".join([tag, *sorted(words)])
    if _other(whole) and not _other(name):
        name += ".widget"
    elif _around(whole) and not _around(name):
        name += ".header"
    if bool(_MAIN.match(whole)) != bool(_MAIN.match(name)):
        name += ".article" if _MAIN.match(whole) else ".part"
    return name


def blocks(html: str, shared: frozenset[str]) -> Iterator[tuple[tuple[str, ...], str]]:
    """Path and text of each block of a page, in order. Character references
    are decoded, white space is one space; a block without text is left out.
    Elements are named by their ``shared`` classes and ids."""
    paths: list[tuple[str, ...]] = [()]
    tags: list[str] = []
    text: list[str] = []

    def block() -> Iterator[tuple[tuple[str, ...], str]]:
        found = " ".join(unescape("".join(text)).split())
        text.clear()
        if found:
            yield paths[-1], found

    for token in _TOKEN.finditer(html):
        if token["text"]:
            text.append(token["text"])
            continue
        tag = (token["tag"] or "").lower()
        if tag == "br":
            text.append(" ")
        if not tag or tag in _INLINE or tag == "br":
            continue
        yield from block()
        if token["close"]:
            if tag in tags:
                at = len(tags) - 1 - tags[::-1].index(tag)
                del tags[at:], paths[at + 1 :]
        elif tag not in _VOID:
            if tags and tags[-1] in _CLOSES.get(tag, ()) or tags and tags[-1] == "p":
                tags.pop(), paths.pop()
            tags.append(tag)
            path, name = paths[-1], _name(tag, token["rest"], shared)
            if len(tags) > DEPTH:
                name = _kind(name)
            paths.append(path if len(tags) > DEPTH and (not name or name in path[DEPTH:]) else (*path, name))
    yield from block()


def template(page: list[tuple[tuple[str, ...], str]]) -> int:
    """How a page keeps its article: the number of parts around the article
    element whose names say that they hold none. A page with more text outside
    such parts than in articles within them has only teasers there."""
    articles, plain = Counter(), 0
    for path, text in page:
        at = next((k for k, name in enumerate(path) if _MAIN.match(name)), None)
        if at is not None:
            articles[sum(map(_other, path[: at + 1]))] += len(text)
        elif not any(map(_around, path)):
            plain += len(text)
    least = min(articles, default=_PLAIN)
    return least if least == 0 or articles[least] > plain else _PLAIN


def structure(page: list[tuple[tuple[str, ...], str]]) -> Part:
    """The wrapper of a single page, from its blocks."""
    root = Part("")
    trail = [root]
    for path, text in page:
        same = 0
        while same < min(len(path), len(trail) - 1) and trail[same + 1].name == path[same]:
            same += 1
        if same == len(path) == len(trail) - 1:  # a second block of the same kind
            trail[-1].repeated = True
        del trail[same + 1 :]
        for name in path[same:]:
            trail[-1].parts.append(Part(name))
            trail.append(trail[-1].parts[-1])
        trail[-1].chars += len(text)
        trail[-1].text = crc32(text.encode("utf-8", "replace"), trail[-1].text)
    todo = [root]
    for part in todo:
        todo += part.parts
    for part in reversed(todo):
        _folded(part)
    return root


def slots(wrapper: Part, kept: int) -> dict[str, list[str]]:
    """Paths of the slots that hold the ``main`` text of pages whose ``template``
    is ``kept``: those of article elements, or else of the smallest part with
    most of the text, without menus, adverts, comments and the like inside.
    ``fixed`` are those left out because every page has the same text there."""

    def find(part: Part, path: str, around: int) -> list[tuple[Part, str]]:
        around += _other(part.name)
        if _MAIN.match(part.name):
            return [(part, path)] if around == kept else []
        return [x for p in part.parts for x in find(p, f"{path}/{p.name}", around)]

    def within(part: Part, path: str, left_out: Callable[[str], bool]) -> list[tuple[Part, str]]:
        found = [(part, path)]
        for part, path in found:
            found += [(p, f"{path}/{p.name}") for p in part.parts if not left_out(p.name)]
        return found

    articles = find(wrapper, "", 0)
    if articles:
        return {"main": sorted({path for a in articles for _, path in within(*a, _other)}), "fixed": []}

    page = within(wrapper, "", _around)
    # Pages that are all alike have no text of their own to tell from the template's.
    compared = wrapper.pages >= COMPARED and any(part.text is None for part, _ in page)
    fixed = {path for part, path in page if compared and part.chars and part.text is not None and part.pages == wrapper.pages}

    def mass(part: Part, path: str) -> int:
        return sum(p.chars for p, at in within(part, path, _around) if at not in fixed)

    part, path, whole = wrapper, "", mass(wrapper, "")
    while True:
        inner = [(p, f"{path}/{p.name}") for p in part.parts if not _around(p.name) and not p.repeated and p.parts]
        inner = [x for x in inner if mass(*x) >= MAIN_SHARE * whole]
        if not inner:
            return {"main": sorted({at for _, at in within(part, path, _around)} - fixed), "fixed": sorted(fixed)}
        part, path = inner[0]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """On how many pages of a host each word is; the empty one is on all."""
    found: Counter[tuple[str, str]] = Counter()

    def out() -> pa.RecordBatch:
        columns = [pa.array([k[i] for k in found], pa.string()) for i in (0, 1)] + [pa.array(found.values(), pa.int64())]
        found.clear()
        return pa.RecordBatch.from_arrays(columns, ["host", "word", "n"])

    for batch in batches:
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
            found.update((host, word) for word in _words(html.as_py()) | {""})
            if len(found) >= COUNTED:
                yield out()
    yield out()


def _fold_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[tuple[str, int], Part] = {}

    def out() -> pa.RecordBatch:
        hosts, templates = [k[0] for k in found], [k[1] for k in found]
        wrappers = [json.dumps(p.plain()) for p in found.values()]
        found.clear()
        columns = [pa.array(hosts, pa.string()), pa.array(templates, pa.int32()), pa.array(wrappers, pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["host", "template", "wrapper"])

    for batch in batches:
        for host, html, shared in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            page = list(blocks(html.as_py(), frozenset(shared.as_py())))
            key, own = (host, template(page)), structure(page)
            found[key] = align(found[key], own) if key in found else own
            if len(found) >= HOSTS:
                yield out()
    yield out()


def _merged(wrappers: pd.DataFrame) -> Part:
    return reduce(align, (Part.of(json.loads(text)) for text in sorted(wrappers["wrapper"])))


def _merge(wrappers: pd.DataFrame) -> pd.DataFrame:
    return wrappers[["host", "template"]][:1].assign(wrapper=json.dumps(_merged(wrappers).plain()))


def _choose(wrappers: pd.DataFrame) -> pd.DataFrame:
    kept = wrappers[["host", "template"]][:1]
    return kept.assign(**{k: [v] for k, v in slots(_merged(wrappers), int(kept["template"].iloc[0])).items()})


def _article(page: list[tuple[tuple[str, ...], str]], main: dict[int, dict[str, list[str]]]) -> str:
    """The main text of a page, by the slots of its host's templates."""
    blocks = [("".join(f"/{name}" for name in path), path, text) for path, text in page]

    def held(paths: list[str]) -> list[str]:
        within = set(paths)
        return [text for at, _, text in blocks if at in within]

    kept = template(page)
    found = held(main[kept]["main"])
    if kept == _PLAIN:
        # Where the host's slots miss most of a page, it is built differently.
        fixed = set(main[kept]["fixed"])
        plain = sum(len(text) for at, path, text in blocks if at not in fixed and not any(map(_around, path)))
        if sum(map(len, found)) < MAIN_SHARE * plain:
            found = held(slots(structure(page), kept)["main"])
    return "\n".join(found)


def main_text(pages: DataFrame) -> DataFrame:
    """``pages(url, html)`` with the column ``text``: the article's blocks in
    page order, joined by line feeds; empty if there is none.

    A null html is empty; pages without a host in their url share a wrapper.
    Pages are read whole, however long or deeply nested they are.
    ``html`` is left out, other columns pass through; an existing ``text`` is
    replaced."""
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//([^/?#\s]*)", 1), F.lit("")))
    html = F.coalesce("html", F.lit(""))
    by_host = pages.select(host.alias("host"), html.alias("html"))
    words = by_host.mapInArrow(_count_words, "host string, word string, n long").groupBy("host", "word").agg(F.sum("n").alias("n"))
    words = stored(words, "words")
    n_pages = words.where("word = ''").select("host", F.col("n").alias("pages"))
    often = words.join(n_pages, "host").where(F.col("n") >= SHARED * F.col("pages"))
    shared = stored(often.groupBy("host").agg(F.collect_list("word").alias("shared")), "shared")

    folded = by_host.join(shared, "host").select("host", "html", "shared").mapInArrow(
        _fold_pages, "host string, template int, wrapper string"
    )
    folded = folded.withColumn("part", F.spark_partition_id() % GROUPS).groupBy("host", "template", "part")
    merged = folded.applyInPandas(_merge, "host string, template int, wrapper string")
    chosen = merged.groupBy("host", "template").applyInPandas(_choose, "host string, template int, main array<string>, fixed array<string>")
    by_template = F.map_from_entries(F.collect_list(F.struct("template", F.struct("main", "fixed"))))
    main = stored(chosen.groupBy("host").agg(by_template.alias("main")).join(shared, "host"), "wrappers")

    kept = [f for f in pages.schema if f.name not in ("html", "text")]
    rows = pages.select(F.struct(*[F.col(f"`{f.name}`") for f in kept]).alias("row"), html.alias("html"), host.alias("host"))
    rows = rows.join(main, "host").select("row", "html", "main", "shared")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, *given = batch.columns
            texts = []
            for html, main, shared in zip(*given):
                texts.append(_article(list(blocks(html.as_py(), frozenset(shared.as_py()))), dict(main.as_py())))
            yield pa.RecordBatch.from_arrays([*row.flatten(), pa.array(texts, pa.string())], [*[f.name for f in kept], "text"])

    return rows.mapInArrow(extract, StructType([*kept, StructField("text", StringType())]))
