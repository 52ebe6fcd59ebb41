"""Main text of web pages by wrappers inferred from the pages of each host.

Pages of one host come from a template.  Their token streams are aligned one
after the other into a wrapper, a regular expression without alternatives:
what repeats becomes a repeated group, what only some pages have becomes
optional, and positions whose text differs between pages become text slots.
The slots that lie in the article, and outside menus, forms, adverts and the
like, are the main text.  Each page is matched against the wrapper of its
host, and its text is what it has in these slots.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from difflib import SequenceMatcher
from functools import lru_cache
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelforge.llm.tables import store

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run along with the text around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold main text.
OUTSIDE = frozenset(
    "aside button canvas dialog fieldset footer head iframe input menu nav noscript object option select svg template".split()
)
#: Words of class, id and role whose parts never hold main text, even if they hold articles.
APART_WORDS = frozenset("comment comments disqus recommended related replies sponsored teaser".split())
#: Words that make a name tell how a part looks or what comes with it, as in ``has-comments``.
STATE_WORDS = frozenset("closed disabled enabled has no off on open with without".split())
#: Words of class, id and role that mark parts around the main text, but also containers of the main text and such parts.
OUTSIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog disqus footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice notification overlay pager pagination popup promo promotion recommended related replies search share sharing "
    "sidebar signup social sponsor sponsored subscribe subscription teaser toolbar widget".split()
)

#: A quote opens a value only directly after an equals sign; elsewhere in a tag it is a character like others.
_ATTRIBUTES = r"(?>=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*+)?|[^>=])*+"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<(?P<raw>script|style|textarea|title)\b{_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|$)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>|<[!?/][^>]*>|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


@dataclass
class _Open:
    tag: str
    path: str
    outside: bool
    #: How many elements around and including this one look like parts around the main text.
    doubts: int
    #: 2 in an article element, 1 in other main content.
    article: int


#: Characters of a block that is running text, not a title or a link.
RUNNING_TEXT = 100


def _doubts_of_main_text(found: list[tuple[str, int]]) -> int:
    """How many doubtful elements lie around the main text, from (text, doubts) of each block.

    A form or a class like ``content-sidebar-wrap`` may hold the whole page.
    The main text begins at the fewest doubts that leave running text, or a
    quarter of all text.
    """
    total, upto = sum(len(said) for said, _ in found), 0
    for level in sorted({doubts for _, doubts in found}):
        here = [len(said) for said, doubts in found if doubts == level]
        upto += sum(here)
        if max(here) >= RUNNING_TEXT or 4 * upto >= total:
            return level
    return 0


def blocks(page: str) -> list[tuple[str, str]]:
    """(path, text) of every block of a page in order.

    The path names the elements around the block.  It starts with ``-`` where
    the block is not main text: in an element or class for other things, or
    outside the article of a page that has one.
    """
    top = _Open("", "page", False, 0, 0)
    stack, found, text = [top], [], []

    def flush() -> None:
        at = next((o for o in reversed(stack) if o.tag not in INLINE), top)
        doubts = min((d for piece, d in text if not piece.isspace()), default=0)
        said = " ".join(html.unescape("".join(piece for piece, d in text if d <= doubts or piece.isspace())).split())
        text.clear()
        if said:
            found.append((said, doubts, at))

    for token in TOKEN.finditer(page):
        if token["text"]:
            if not (stack[-1].outside and stack[-1].tag in INLINE):
                text.append((token["text"], stack[-1].doubts))
        elif token["tag"]:
            tag = token["tag"].lower()
            if tag in ("br", "wbr", "img"):
                if tag == "br":
                    text.append((" ", 0))
                continue
            if tag not in INLINE:
                flush()
            if token["end"]:
                at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
                if at:
                    del stack[at:]
            elif tag not in VOID:
                if tag not in INLINE:
                    _close_implied(stack, tag)
                stack.append(_opened(stack[-1], tag, token["attributes"]))
    flush()
    article = max((at.article for *_, at in found if not at.outside), default=0)
    most = _doubts_of_main_text([(said, doubts) for said, doubts, at in found if not at.outside and at.article == article])
    return [
        ("-" + at.path if at.outside or doubts > most or article and not at.article else at.path, said)
        for said, doubts, at in found
    ]


def _close_implied(stack: list[_Open], tag: str) -> None:
    """End the paragraph, list item or cell that a new block element ends."""
    ended = {"li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th", "p"), "td": ("td", "th", "p"), "th": ("td", "th", "p")}
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag in ended.get(tag, ("p",)):
            del stack[i:]
            return
        if stack[i].tag not in INLINE and stack[i].tag != "p":
            return


def _words(name: str) -> set[str]:
    return set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())) - {""}


def _opened(parent: _Open, tag: str, attributes: str) -> _Open:
    names = " ".join(filter(None, (x for m in NAMES.findall(attributes) for x in m))) if "=" in attributes else ""
    words = _words(names)
    is_main = tag == "main" or "main" in words and tag in ("div", "section")
    article = max(parent.article, 2 if tag == "article" else int(is_main))
    outside, doubts = parent.outside or tag in OUTSIDE or not article and tag == "header", parent.doubts
    if tag not in ("html", "body", "article", "main"):
        if words & APART_WORDS:
            outside = outside or any(w & APART_WORDS and not w & STATE_WORDS for w in map(_words, names.split()))
        doubts += tag == "form" or bool(words & OUTSIDE_WORDS) or not article and "header" in words
    if tag in INLINE:
        return _Open(tag, parent.path, outside, doubts, article)
    label = ".".join([re.sub(r"[^a-z0-9-]", "-", tag), *sorted(words)])
    return _Open(tag, f"{parent.path}>{label}", outside, doubts, article)


@dataclass(frozen=True)
class Part:
    """A piece of a wrapper: one path, or a group of parts."""

    path: str = ""
    group: tuple[Part, ...] = ()
    optional: bool = False
    repeated: bool = False

    @property
    def key(self) -> tuple | str:
        return tuple(p.key for p in self.group) if self.group else self.path

    def __str__(self) -> str:
        inner = f"({' '.join(map(str, self.group))})" if self.group else self.path
        return inner + {(False, False): "", (True, False): "?", (False, True): "+", (True, True): "*"}[self.optional, self.repeated]


LONGEST_GROUP = 6


def fold(parts: list[Part]) -> list[Part]:
    """Replace runs of equal neighbours, or of equal groups of neighbours, by one repeated part."""
    for size in range(1, LONGEST_GROUP + 1):
        out, i = [], 0
        while i < len(parts):
            keys, end = [p.key for p in parts[i : i + size]], i + size
            once = parts[i:end]
            while len(once) == size and [p.key for p in parts[end : end + size]] == keys:
                once = [merge(a, b) for a, b in zip(once, parts[end : end + size], strict=True)]
                end += size
            if end == i + size or len(once) < size:
                out.append(parts[i])
                i += 1
                continue
            out.append(replace(once[0], repeated=True) if size == 1 else Part(group=tuple(once), repeated=True))
            i = end
        parts = out
    return parts


def merge(a: Part, b: Part) -> Part:
    """One part for two with the same key."""
    group = tuple(merge(x, y) for x, y in zip(a.group, b.group, strict=True))
    return Part(a.path, group, a.optional or b.optional, a.repeated or b.repeated)


def align(wrapper: list[Part], stream: list[Part]) -> list[Part]:
    """The wrapper of all that either side covers: parts of one side only become optional."""
    a, b = [p.key for p in wrapper], [p.key for p in stream]
    if a == b:
        return [merge(x, y) for x, y in zip(wrapper, stream, strict=True)]
    out = []
    for kind, i, j, k, m in SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [merge(x, y) for x, y in zip(wrapper[i:j], stream[k:m], strict=True)]
        else:
            out += [replace(p, optional=True) for p in (*wrapper[i:j], *stream[k:m])]
    return fold(out)


def parse_wrapper(text: str) -> list[Part]:
    """Read a wrapper back from its written form."""
    stack: list[list[Part]] = [[]]
    for token in re.findall(r"\(|\)[?+*]?|[^\s()]+", text):
        if token == "(":
            stack.append([])
            continue
        mark = token[-1] if token[-1] in "?+*" else ""
        flags = {"optional": mark in ("?", "*") and mark != "", "repeated": mark in ("+", "*") and mark != ""}
        if token[0] == ")":
            group = tuple(stack.pop())
            stack[-1].append(Part(group=group, **flags))
        else:
            stack[-1].append(Part(token.removesuffix(mark) if mark else token, **flags))
    return stack[0]


#: Hosts' streams are first aligned in this many groups each, so that no task has all streams of a large host.
STREAM_GROUPS = 16


def infer_wrappers(outlines: DataFrame) -> DataFrame:
    """``host, wrapper``: the aligned streams of each host, from all of its pages."""

    def together(frame: pd.DataFrame) -> pd.DataFrame:
        streams = sorted(frame["stream"], key=lambda s: (len(s), s))
        wrapper = parse_wrapper(streams[0])
        for stream in streams[1:]:
            wrapper = align(wrapper, parse_wrapper(stream))
        return pd.DataFrame({"host": frame["host"].iloc[:1], "stream": [" ".join(map(str, wrapper))]})

    streams = outlines.select("host", "stream").distinct()
    salt = F.pmod(F.xxhash64("stream"), F.lit(STREAM_GROUPS)).alias("salt")
    partly = streams.groupBy("host", salt).applyInPandas(together, "host string, stream string")
    return partly.groupBy("host").applyInPandas(together, "host string, stream string").withColumnRenamed("stream", "wrapper")


class Matcher:
    """Finds the position in a wrapper of each block of a page.

    Positions are the paths of the wrapper, counted from 0 in written order.
    Sets of positions are the bits of an integer.
    """

    def __init__(self, wrapper: str) -> None:
        self.paths: list[str] = []
        self.follow: list[int] = []
        self.first, self.last, self.empty = self._sequence(parse_wrapper(wrapper))
        self.at: dict[str, list[int]] = {}
        for position, path in enumerate(self.paths):
            self.at.setdefault(path, []).append(position)

    def _sequence(self, parts: Iterable[Part]) -> tuple[int, int, bool]:
        """First and last positions of what ``parts`` cover, and whether they may cover nothing."""
        first, last, empty = 0, 0, True
        for part in parts:
            if part.group:
                starts, ends, skipped = self._sequence(part.group)
            else:
                starts = ends = 1 << len(self.paths)
                skipped = False
                self.paths.append(part.path)
                self.follow.append(0)
            if part.repeated:
                self._link(ends, starts)
            self._link(last, starts)
            skipped = skipped or part.optional
            first |= starts if empty else 0
            last = ends | (last if skipped else 0)
            empty = empty and skipped
        return first, last, empty

    def _link(self, before: int, after: int) -> None:
        while before:
            self.follow[(before & -before).bit_length() - 1] |= after
            before &= before - 1

    def __call__(self, paths: Sequence[str]) -> list[int]:
        """The first of all ways to match, in order of positions."""
        ahead, after = [], self.last
        for i in range(len(paths) - 1, -1, -1):
            here = 0
            for position in self.at.get(paths[i], ()):
                if (self.follow[position] if ahead else 1 << position) & after:
                    here |= 1 << position
            ahead.append(here)
            after = here
        found, allowed = [], self.first
        for here in reversed(ahead):
            if not here & allowed:
                raise ValueError("the wrapper does not cover this page")
            position = (here & allowed & -(here & allowed)).bit_length() - 1
            found.append(position)
            allowed = self.follow[position]
        return found


@lru_cache(maxsize=1024)
def matcher(wrapper: str) -> Matcher:
    return Matcher(wrapper)


@lru_cache(maxsize=4096)
def positions(wrapper: str, paths: str) -> list[int]:
    """The positions in ``wrapper`` of a page's blocks, whose ``paths`` are joined by spaces."""
    return matcher(wrapper)(paths.split())


def text_slots(wrappers: DataFrame, outlines: DataFrame) -> DataFrame:
    """``host, wrapper, slots``: the positions of each wrapper that hold main text.

    A position outside the article never does.  Where a host's pages have no
    article element, what all pages have with the same text belongs to the
    template, unless nothing differs between them.  What only some pages have
    with the same text, such as a common heading, is main text if it stands in
    the same element as text that differs.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for wrapper, paths, sums in zip(*(batch.column(c).to_pylist() for c in ("wrapper", "paths", "sums")), strict=True):
                texts: dict[int, int] = {}
                for position, h in zip(positions(wrapper, paths), sums, strict=True):
                    texts[position] = crc32(h.to_bytes(4, "big"), texts.get(position, 0))
                named = matcher(wrapper).paths
                rows.append([{"position": p, "path": named[p], "text": h} for p, h in texts.items() if named[p][0] != "-"])
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(rows, text_at)], ["host", "texts"])

    text_at = pa.list_(pa.struct([("position", pa.int32()), ("path", pa.string()), ("text", pa.int64())]))
    located = outlines.join(wrappers, "host").select("host", "wrapper", "paths", "sums")
    located = located.mapInArrow(locate, "host string, texts array<struct<position: int, path: string, text: long>>")
    texts = located.select("host", F.inline("texts")).groupBy("host", "position", "path")
    seen = texts.agg(F.count(F.lit(1)).alias("having"), (F.min("text") != F.max("text")).alias("varies"))
    seen = seen.join(outlines.groupBy("host").agg(F.count(F.lit(1)).alias("pages")), "host")
    text = F.col("varies") | (F.col("having") == 1) | F.col("path").rlike("[>.](article|main)\\b")
    some, around = F.col("having") < F.col("pages"), F.regexp_replace("path", ">[^>]*$", "")
    seen = seen.select("host", "position", text.alias("text"), some.alias("some"), around.alias("around"))
    by_host = seen.groupBy("host").agg(
        F.collect_list("position").alias("all"),
        F.collect_list(F.when(F.col("text"), F.col("position"))).alias("texts"),
        F.collect_set(F.when(F.col("text"), F.col("around"))).alias("elements"),
        F.collect_list(F.when(~F.col("text") & F.col("some"), F.struct("position", "around"))).alias("common"),
    )
    beside = F.filter("common", lambda x: F.array_contains("elements", x["around"]))
    slots = F.when(F.size("texts") > 0, F.concat("texts", F.transform(beside, lambda x: x["position"]))).otherwise(F.col("all"))
    return wrappers.join(by_host, "host", "left").select("host", "wrapper", F.coalesce(slots, F.array().cast("array<int>")).alias("slots"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page: the blocks of its main text, joined by blank lines.

    Character references are decoded and white space inside a block becomes
    one space.  Null and empty pages, and pages without main text, give an
    empty text.  Pages without a host in their url share one wrapper.
    Repeated rows are extracted row by row; other columns are ignored; an
    empty table gives an empty result.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    named = pages.select("page_id", "url", "html", host.alias("host"))

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            streams, paths, sums = [], [], []
            for page in batch.column("html"):
                found = blocks(page.as_py() or "")
                streams.append(" ".join(map(str, fold([Part(path) for path, _ in found]))))
                paths.append(" ".join(path for path, _ in found))
                sums.append([crc32(said.encode("utf-8", "replace")) for _, said in found])
            columns = [batch.column("host"), pa.array(streams, pa.string()), pa.array(paths, pa.string()), pa.array(sums, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["host", "stream", "paths", "sums"])

    schema = "host string, stream string, paths string, sums array<long>"
    outlines = store(named.select("host", "html").mapInArrow(outline, schema), "outlines")
    wrappers = store(text_slots(store(infer_wrappers(outlines), "aligned"), outlines), "wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, wrapper, slots in zip(*(batch.column(c) for c in ("html", "wrapper", "slots")), strict=True):
                main, found = set(slots.as_py()), blocks(page.as_py() or "")
                at = positions(wrapper.as_py(), " ".join(path for path, _ in found))
                texts.append("\n\n".join(said for position, (_, said) in zip(at, found, strict=True) if position in main))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    ready = named.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper", "slots")
    return ready.mapInArrow(extract, f"page_id {kind}, url string, text string")
