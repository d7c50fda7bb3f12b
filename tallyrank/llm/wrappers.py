"""Main text of web pages, by inferring the wrapper that the pages of a host share.

A page is a stream of text blocks, each named by the elements around it. Aligning the
streams of a host one after another gives a union-free regular expression: blocks that
every page has, optional ones where streams disagree, and repeated groups. Its slots are
the places where pages of the host put text. A slot is main text because its text changes
from page to page. The elements around it are evidence: an article is believed until many
pages repeat its text, and menus or adverts are no main text although theirs may change.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.layout import scratch_path, write_table

_HIDDEN = "script|style|noscript|template|textarea|select|option|button|svg|iframe|object|title|head(?=[^e])"
_PARTS = re.compile(rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*|[^>]*)>|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements inside a line of text; they do not end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
#: Elements that hold blocks. Others, such as p, li or h1, end with the next block.
CONTAINERS = frozenset("body article main section div nav header footer aside form ul ol dl table blockquote figure details dialog fieldset".split())
ARTICLES = ("article", "main")
#: Elements without main text; a header inside the article holds its title.
OUTSIDE = frozenset("nav footer aside form dialog fieldset".split())
#: Class names, ids and roles of parts that are not main text.
_EXTRA_WORDS = (
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|alert|popup|modal|menu|nav\w*|breadcrumbs?|sidebar|footer|"
    r"comments?|replies|respond|discussion|share|sharing|social|related|newsletter|subscribe|complementary|contentinfo)")
_EXTRA = re.compile(_EXTRA_WORDS + r"(?:$|[\s_-])", re.I)
#: Inside an article such a word must end the name: a cookie-notice is none of its text, a notice-board is.
_EXTRA_INSIDE = re.compile(_EXTRA_WORDS + r"(?:$|\s)", re.I)


def page_blocks(page: str) -> list[tuple[str, str]]:
    """Text blocks of a page in order: (elements around the block, text).

    ``!`` marks an element whose class says it is no main text, ``^`` an article at its first block.
    """
    out, stack, held, at, block = [], ["body"], [], 0, ""

    def end() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            out.append((f"{'/'.join(stack)}>{block}", text))
            stack[:] = [element.rstrip("^") for element in stack]
        held.clear()

    for m in _PARTS.finditer(page):
        held.append(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name or name in INLINE:
            continue
        end()
        if name not in CONTAINERS:
            block = "" if m[2] else name
        elif m[2]:
            inner = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].rstrip("!^") == name), None)
            if inner:
                del stack[inner:]
            block = ""
        elif name != "body":
            known = _EXTRA_INSIDE if any(e.rstrip("!^") in ARTICLES for e in stack) else _EXTRA
            extra = any(known.search("".join(x)) for x in _NAMES.findall(m[4]))
            stack.append(name + "!" * extra + "^" * (name in ARTICLES))
            block = ""
    held.append(page[at:])
    end()
    return out


def fold(names: list[str], longest: int = 4) -> list[tuple[str, int]]:
    """Repeated groups as one: (names of the group, blocks it covers)."""
    out, i = [], 0
    while i < len(names):
        for size in range(1, longest + 1):
            group, end = names[i : i + size], i + size
            while names[end : end + size] == group:
                end += size
            if end > i + size:
                break
        else:
            group, end = names[i : i + 1], i + 1
        out.append((" ".join(group), end - i))
        i = end
    return out


def is_main(name: str) -> bool | None:
    """Whether a slot is main text by the elements around it; None if they do not tell."""
    stack = name.split(">")[0].replace("^", "").split("/")
    inside = next((i for i, e in enumerate(stack) if e.rstrip("!") in ARTICLES), None)
    if any(e.rstrip("!") in OUTSIDE or e.endswith("!") for e in stack[inside + 1 if inside is not None else 0 :]):
        return False
    if inside is not None:
        return not any(e.rstrip("!") in OUTSIDE or e.endswith("!") for e in stack[:inside])
    return False if "header" in stack else None


def infer(streams: pd.DataFrame) -> pd.DataFrame:
    """The wrapper of one host: for each distinct stream, the slot of each name in its groups, what the elements say of it, and the number of the article it stands in.

    A group in the wrapper is (slot of its first name, group). Each stream is aligned with the wrapper
    so far; groups on one side only become optional slots of it.
    """
    wrapper: list[tuple[int, str]] = []
    new, out = 0, []
    for host, stream in sorted(zip(streams.host, streams.stream), key=lambda x: (-len(x[1]), x[1])):
        groups = stream.split("\n") if stream else []
        merged, slots = [], []
        for kind, a, b, c, d in SequenceMatcher(None, [g for _, g in wrapper], groups, autojunk=False).get_opcodes():
            merged += wrapper[a:b]
            if kind == "equal":
                slots += [i for i, _ in wrapper[a:b]]
            else:
                for group in groups[c:d]:
                    merged.append((new, group))
                    slots.append(new)
                    new += len(group.split(" "))
        wrapper = merged
        names = [(slot + k, name) for slot, group in zip(slots, groups) for k, name in enumerate(group.split(" "))]
        articles = accumulate(int("^" in name) for _, name in names)
        out.append((host, stream, [slot for slot, _ in names], [is_main(name) for _, name in names], list(articles)))
    return pd.DataFrame(out, columns=["host", "stream", "slots", "main", "articles"])


def _parsed(pages: DataFrame) -> DataFrame:
    """(page_id, url, host, stream, texts, places): the folded stream of each page, its texts, and the place of each text among the names of the stream."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                streams, texts, places = [], [], []
                for page in part.column(3).to_pylist():
                    blocks = page_blocks(page or "")
                    groups, first, own = fold([n for n, _ in blocks]), 0, []
                    for group, n in groups:
                        size = len(group.split(" "))
                        own += [first + k % size for k in range(n)]
                        first += size
                    streams.append("\n".join(g for g, _ in groups))
                    texts.append([t for _, t in blocks])
                    places.append(own)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array(streams, pa.string()), pa.array(texts, pa.list_(pa.string())), pa.array(places, pa.list_(pa.int32()))],
                    ["page_id", "url", "host", "stream", "texts", "places"])

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1)), F.lit(""))
    return pages.select("page_id", "url", host.alias("host"), "html").mapInArrow(run, "page_id long, url string, host string, stream string, texts array<string>, places array<int>")


def main_text(pages: DataFrame, changing: float = 0.5, trust: int = 10) -> DataFrame:
    """Main text of each (page_id, url, html): page_id, url, ``text`` and ``n_chars``.

    Blocks stand in page order, one a line, with white space folded. A slot counts as main text if
    its most frequent text fills at most the share ``changing`` of its texts on the host, or if only
    one page has it. A text counts once a page, and pages that differ only in menus, adverts and the
    like count once. Text inside an article is fixed only if nothing in that article changes; ``trust``
    texts of its own are added to those of the slot, so that a few copied articles are kept as well. A null or empty page has an empty text.
    Pages without a host share one wrapper.
    """
    spark = pages.sparkSession
    parsed = _parsed(pages)
    hashes = F.transform("texts", lambda t: F.xxhash64(t)).alias("hashes")
    seen = write_table(parsed.select("host", "stream", "places", hashes), scratch_path(spark, "page-slots"))
    streams = seen.select("host", "stream").distinct()
    wrappers = write_table(streams.groupBy("host").applyInPandas(infer, "host string, stream string, slots array<int>, main array<boolean>, articles array<int>"), scratch_path(spark, "wrappers"))
    slot = lambda place, text: F.struct(F.get("slots", place).alias("slot"), F.get("main", place).alias("main"), text.alias("text"))
    own = F.array_distinct(F.filter(F.zip_with("places", "hashes", slot), lambda s: F.coalesce(s.main, F.lit(True))))
    texts = seen.join(wrappers, ["host", "stream"]).select("host", own.alias("own")).distinct().select("host", F.explode("own").alias("s")).select("host", "s.*")
    same = texts.groupBy("host", "slot", "main", "text").agg(F.count("*").alias("n")).groupBy("host", "slot", "main").agg(F.max("n").alias("most"), F.sum("n").alias("n"))
    believed = F.when(F.col("main"), trust).otherwise(0)
    fixed = same.where((F.col("n") > 1) & (F.col("most") > changing * (F.col("n") + believed))).groupBy("host").agg(F.collect_set("slot").alias("fixed"))
    named = F.arrays_zip("slots", "main", "articles")
    changes = lambda s: ~F.coalesce(F.array_contains(F.col("fixed"), s.slots), F.lit(False))
    # Text that every page repeats stays where the article around it changes.
    alive = F.transform(F.filter(named, lambda s: s.main & changes(s)), lambda s: s.articles)
    keep = F.transform(named, lambda s: F.coalesce(s.main, F.lit(True)) & (changes(s) | (F.coalesce(s.main, F.lit(False)) & F.array_contains("alive", s.articles))))
    known = wrappers.join(fixed, "host", "left").withColumn("alive", F.array_distinct(alive)).select("host", "stream", keep.alias("keep"))
    kept = F.filter(F.zip_with("texts", "places", lambda t, place: F.when(F.get("keep", place), t)), F.isnotnull)
    out = parsed.join(known, ["host", "stream"], "left").select("page_id", "url", F.concat_ws("\n", kept).alias("text"))
    return out.withColumn("n_chars", F.char_length("text").cast("long"))
