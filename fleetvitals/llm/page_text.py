"""Main text of web pages by wrappers: the regular expressions behind a host's pages.

Pages of one host are filled-in copies of few templates. Each page is read as a stream of text slots, every
slot named by the elements around it. Streams of a host are aligned step by step, as in union-free
regular-expression inference: equal slots stay, slots that only some pages have become optional, and slots that
follow themselves become a repeated group. The result is the host's wrapper.

The wrapper tells what a page's main text is: the text slots in the host's article element. Hosts without one
fill the slots of their articles anew on every page, while text that all pages share belongs to the site. The main text is
then what stands inside the innermost element around all slots that vary, without the constant ones. Menus, adverts and
the like never count.
"""

from __future__ import annotations

import html
import os
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Container, Iterable, Iterator
from difflib import SequenceMatcher
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.text import checkpointed, map_texts, record_batch, sent_if_small
from fleetvitals.llm.url_reputation import url_parts

#: Elements that begin a block of text. Others are part of the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that end when another of the same name begins beside them.
SELF_ENDING = frozenset("dd dt li option p td th tr".split())
#: Elements whose text is never the page's main text.
NOISE_TAGS = frozenset("aside dialog fieldset footer form head menu nav option".split())
#: Words in a class, id or role that mark such text.
NOISE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies footer form login menu "
    "modal nav navbar navigation newsletter notice notification popup promo related reply replies search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
CONTENT_TAGS = ("article", "main")
#: Elements that may hold an article's blocks.
CONTAINERS = frozenset("html body div section table tbody tr td center".split())
#: Elements that a noise word in a class or id marks. Others need a class that is such a word.
MARKED_BY_WORDS = frozenset("div dl ol table ul".split())
#: Outer elements that name a slot. Text that lies deeper belongs to the last of these.
NAMED_DEPTH = 40
#: Wrappers are merged in rounds, over so many groups of a host's shapes at a time.
ROUNDS = (1024, 32, 1)

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|button|select)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_DIGITS = re.compile(r"[0-9]+")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Slot(NamedTuple):
    """A text slot of a wrapper, with the characters it holds over all pages and a digest of its text, 0 if that varies."""

    path: str
    optional: bool
    repeated: bool
    chars: int
    text: int


def digest(text: str) -> int:
    """A number that stands for a text."""
    return zlib.crc32(text.encode("utf-8", "replace")) + 1


def _element(tag: str, attributes: str) -> str:
    """An element's name in paths; one that holds no main text starts with ``-``.

    The name holds the element's classes, with numbers left open, but no ids, which may be a page's own.
    """
    found = [(kind.lower(), name) for kind, *values in _NAMES.findall(attributes) for value in values for name in value.split()]
    noise = tag in NOISE_TAGS
    if not noise and tag not in ("html", "body", *CONTENT_TAGS):
        whole = {name.lower() for kind, name in found if kind != "id" or tag == "section"}
        words = {word.lower() for kind, name in found for word in _WORD.findall(name) if tag in MARKED_BY_WORDS or (tag, kind) == ("section", "class")}
        noise = not NOISE_WORDS.isdisjoint(whole | words)
    return f"{'-' if noise else ''}{tag}{''.join('.' + _DIGITS.sub('#', name) for kind, name in found if kind != 'id')}".replace("/", "|")


def text_slots(page: str) -> Iterator[tuple[str, str]]:
    """The path and text of each block of a page, in order. White space is single, references are decoded."""
    opened: list[tuple[str, str]] = [("", "")]
    count: Counter = Counter()
    pieces: list[str] = []

    def block() -> Iterator[tuple[str, str]]:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            yield opened[-1][1], text

    def close(tag: str) -> None:
        while True:
            ended = opened.pop()[0]
            count[ended] -= 1
            if ended == tag:
                return

    for token in _TOKEN.finditer(page):
        if token["text"]:
            pieces.append(token["text"])
            continue
        tag = (token["tag"] or "").lower()
        if tag == "br":
            pieces.append(" ")
        if tag not in BLOCKS:
            continue
        yield from block()
        if token["end"]:
            if count[tag]:
                close(tag)
        elif tag != "hr":
            if opened[-1][0] == "p":
                close("p")
            elif tag in SELF_ENDING and tag in (name for name, _ in opened[-2:]):
                close(tag)
            path, name = opened[-1][1], _element(tag, token["attributes"])
            if path.count("/") < NAMED_DEPTH:
                path = f"{path}/{name}" if path else name
            elif name.startswith("-") and "/-" not in f"/{path}":
                path = f"{path}/-"
            opened.append((tag, path))
            count[tag] += 1
    yield from block()


def page_groups(page: str) -> Iterator[tuple[Slot, list[str]]]:
    """A page's slots with their texts; blocks that follow each other on one path are a repeated slot."""
    for path, blocks in groupby(text_slots(page), key=itemgetter(0)):
        texts = [text for _, text in blocks]
        yield Slot(path, False, len(texts) > 1, sum(map(len, texts)), digest("\n".join(texts))), texts


def _folded(slots: Iterable[Slot]) -> list[Slot]:
    """Slots with neighbours of one path as one repeated slot."""
    folded: list[Slot] = []
    for slot in slots:
        if folded and folded[-1].path == slot.path:
            last = folded.pop()
            slot = Slot(slot.path, last.optional and slot.optional, True, last.chars + slot.chars, last.text if last.text == slot.text else 0)
        folded.append(slot)
    return folded


def aligned(wrapper: list[Slot], other: list[Slot]) -> list[Slot]:
    """The wrapper that fits the pages of both: slots without a partner are optional."""
    merged: list[Slot] = []
    steps = SequenceMatcher(None, [slot.path for slot in wrapper], [slot.path for slot in other], autojunk=False).get_opcodes()
    for step, a, b, c, d in steps:
        if step == "equal":
            merged += [
                Slot(x.path, x.optional or y.optional, x.repeated or y.repeated, x.chars + y.chars, x.text if x.text == y.text else 0)
                for x, y in zip(wrapper[a:b], other[c:d], strict=True)
            ]
        else:
            merged += [slot._replace(optional=True) for slot in (*wrapper[a:b], *other[c:d])]
    return _folded(merged)


def expression(wrapper: Iterable[Slot]) -> str:
    """A wrapper as a regular expression over slots."""
    return " ".join(slot.path + {(0, 0): "", (0, 1): "+", (1, 0): "?", (1, 1): "*"}[slot.optional, slot.repeated] for slot in wrapper)


def _tag(path: str) -> str:
    return path.rpartition("/")[2].partition(".")[0]


def _is_noise(path: str) -> bool:
    return "/-" in f"/{path}"


def content_region(wrapper: Iterable[Slot]) -> tuple[str, list[int]]:
    """The path of the element whose text is the main text, and the texts in it that belong to the site."""
    slots = [slot for slot in wrapper if not _is_noise(slot.path)]
    chars: dict[str, int] = defaultdict(int)
    for slot in slots:
        names = slot.path.split("/")
        for depth in range(1, len(names) + 1):
            if _tag(names[depth - 1]) in CONTENT_TAGS:
                chars["/".join(names[:depth])] += slot.chars
    if chars:
        return max(chars, key=lambda path: (chars[path], -len(path))), []
    # A single page, or copies of one, can't tell what varies.
    varying = [slot.path.split("/") for slot in slots if not slot.text] or [slot.path.split("/") for slot in slots]
    region = os.path.commonprefix(varying)
    while region and _tag(region[-1]) not in CONTAINERS:
        region.pop()
    fixed = [slot.text for slot in slots if slot.text] if any(not slot.text for slot in slots) else []
    return "/".join(region), fixed


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    """One wrapper for all of a group's."""
    wrapper: list[Slot] | None = None
    for slots in rows.sort_values("shape")["slots"]:
        other = [Slot(**slot) for slot in slots]
        wrapper = other if wrapper is None else aligned(wrapper, other)
    wrapper = wrapper or []
    return pd.DataFrame({"host": rows["host"][:1], "shape": [expression(wrapper)], "slots": [[slot._asdict() for slot in wrapper]]})


_SLOTS = "slots array<struct<path: string, optional: boolean, repeated: boolean, chars: bigint, text: bigint>>"


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, shape, slots): each host's wrapper over all its ``pages`` (host, html), as a regular expression and slot
    by slot. Pages of equal shape are counted together before they are aligned."""

    def shapes(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, str], list[Slot]] = {}
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                slots = [slot for slot, _ in page_groups(page or "")]
                key = (host, expression(slots))
                found[key] = aligned(found[key], slots) if key in found else slots
            yield record_batch(schema, [*(zip(*found, strict=True) if found else [[], []]), [[s._asdict() for s in w] for w in found.values()]])

    partial = map_texts(pages, shapes, f"host {{id}}, shape string, {_SLOTS}", "host", "html")
    columns = f"host string, shape string, {_SLOTS}"
    for parts in ROUNDS:
        partial = partial.groupBy("host", F.pmod(F.hash("shape"), F.lit(parts)).alias("part")).applyInPandas(_merge, columns)
    return partial


def main_text(page: str, region: str, fixed: Container[int]) -> str:
    """The blocks of a page in its host's content region but for the site's ``fixed`` texts, or those in the page's own
    region if it has no such one."""
    groups = list(page_groups(page))
    if not any(f"{slot.path}/".startswith(f"{region}/") for slot, _ in groups):
        region, fixed = content_region(slot for slot, _ in groups)
    inside = f"{region}/" if region else ""
    kept = (texts for slot, texts in groups if f"{slot.path}/".startswith(inside) and not _is_noise(slot.path) and slot.text not in fixed)
    return "\n\n".join(text for texts in kept for text in texts)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``id_col``, ``url_col``, ``text`` and ``n_chars``, its code points.

    Blocks are joined by an empty line. A missing html, or one without main text, gives an empty text.
    Pages without a host in their URL share one wrapper.
    """
    host = url_parts(F.col(url_col))[0]
    pages = pages.select(F.struct(F.col(id_col).alias("id"), F.col(url_col).alias("url")).alias("page"), host.alias("host"), F.col(html_col).alias("html"))

    def regions(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrappers = ([Slot(**slot) for slot in slots] for slots in batch.column(1).to_pylist())
            found = [content_region(wrapper) for wrapper in wrappers]
            yield record_batch(schema, [batch.column(0), *(zip(*found, strict=True) if found else [[], []])])

    found = checkpointed(map_texts(host_wrappers(pages), regions, "host {id}, region string, fixed array<bigint>", "host", "slots"))

    def read(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content = batch.column(1).to_pylist()
            texts = [main_text(row["html"] or "", row["region"], row["fixed"]) for row in content]
            yield record_batch(schema, [batch.column(0), texts, [len(text) for text in texts]])

    pages = pages.join(sent_if_small(found, 50_000), "host").select("page", F.struct("html", "region", "fixed").alias("content"))
    texts = map_texts(pages, read, "page {id}, text string, n_chars bigint", "page", "content")
    return texts.select(F.col("page.id").alias(id_col), F.col("page.url").alias(url_col), "text", "n_chars")
