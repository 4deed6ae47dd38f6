"""Main text of web pages, by wrappers inferred for each host.

Pages of a host come from the same templates. A page is a row of slots for text,
each in its groups; neighbouring equal groups are one repeated slot. The slots of
all pages of a host are counted together and then told apart: template text is the
same on nearly all pages, menus are links, and the article stands in the group that
says so or holds most of the text. ``infer`` shows the wrapper of a few pages as a
union-free regular expression, with the groups that only some have or that repeat.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from reviewlens.llm.arrowtext import with_columns
from reviewlens.llm.urlfilter import host_of
from reviewlens.operators.components import pinned

#: The share of a host's text that the group around its articles holds at least, and of its pages that have a template's text.
NEARLY_ALL = 0.9

SLOTS = pa.schema([("host", pa.string()), ("copy", pa.int64()), ("declared", pa.bool_()), ("path", pa.list_(pa.string())), ("nth", pa.int32()),
                   ("mark", pa.int64()), ("size", pa.int64()), ("said", pa.int64())])

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|select|textarea|button|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
                   r"""|<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[!?/][^>]*>|<[a-zA-Z][^>]*>""", re.DOTALL | re.IGNORECASE)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
GROUPS = frozenset("html body div section article main nav header footer aside form ul ol dl table figure dialog details menu blockquote".split())
UNWANTED_TAGS = frozenset("nav footer aside form dialog menu head".split())
UNWANTED = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|sidebar|widget|footer|header|masthead|comments?|replies|"
                      r"disqus|cookies?|consent|gdpr|notices?|alert|popup|modal|newsletter|subscribe|signup|login|share|social|related|recommended|toolbar|pagination|pager|hidden)(?=$|[\s_-])|(?:^|\s)side(?=$|\s)", re.IGNORECASE)
MARKS = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)


def blocks(page: str) -> list[tuple[tuple[str, ...], str, bool]]:
    """Text blocks of a page in order: the groups around each, its text, and whether all of it is links."""
    out, path, parts, links, at, inside = [], [], [], [], 0, False

    def text(piece: str) -> None:
        if piece:
            parts.append(piece)
            links.append(inside or not piece.strip())

    def end() -> None:
        said = " ".join(html.unescape("".join(parts)).split())
        if said:
            out.append((tuple(path), said, all(links)))
        parts.clear()
        links.clear()

    for found in TOKEN.finditer(page):
        text(page[at:found.start()])
        at, name = found.end(), (found[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            inside = name == "a" and not found[2] or inside and name != "a"
            continue
        end()
        if name not in GROUPS:
            continue
        if found[2]:
            names = [step.split(" ", 1)[0] for step in path]
            if name in names:
                del path[len(names) - 1 - names[::-1].index(name):]
        else:
            marks = " ".join(filter(None, (m[2] or m[3] or m[4] or (m[1] if m[1].lower() == "hidden" else None) for m in MARKS.finditer(found[4]) if m[1].lower() != "aria-hidden")))
            path.append(f"{name} {' '.join(marks.split())}".strip())
            inside = False
    text(page[at:])
    end()
    return out


def _folded(steps: list) -> list:
    """Neighbouring equal groups as one repeated group: ``[key, texts, optional, repeated]``."""
    out: list = []
    for key, texts, optional, repeated in steps:
        if out and out[-1][0] == key:
            out[-1][1] |= texts
            out[-1][3] = True
        else:
            out.append([key, set(texts), optional, repeated])
    return out


def infer(pages: list[str]) -> list[list]:
    """The wrapper of a host, from some of its pages: groups in order, each with texts seen, optional and repeated."""
    wrapper: list | None = None
    for page in pages:
        steps = _folded([(path, {text}, False, False) for path, text, _ in blocks(page)])
        if wrapper is None:
            wrapper = steps
            continue
        merged = []
        for kind, a, b, c, d in SequenceMatcher(None, [s[0] for s in wrapper], [s[0] for s in steps], autojunk=False).get_opcodes():
            if kind == "equal":
                merged += [[x[0], x[1] | y[1], x[2] or y[2], x[3] or y[3]] for x, y in zip(wrapper[a:b], steps[c:d], strict=True)]
            else:
                merged += [[s[0], s[1], True, s[3]] for s in [*wrapper[a:b], *steps[c:d]]]
        wrapper = _folded(merged)
    return wrapper or []


def _wanted(path: tuple[str, ...]) -> bool:
    """Whether no group around a text says that it isn't the article. Names of groups around the article itself tell nothing."""
    article = max((k for k, step in enumerate(path) if step.split(" ")[0] in ("article", "main")), default=-1)
    for k, step in enumerate(path):
        name, _, marks = step.partition(" ")
        if name in UNWANTED_TAGS or name == "header" and k > article or k > article and name not in ("html", "body") and UNWANTED.search(marks):
            return False
    return True


def _declared(path: tuple[str, ...]) -> bool:
    return any(step.split(" ")[0] in ("article", "main") for step in path)


def _mark(text: str) -> int:
    """A 64-bit fingerprint of a text."""
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def slots_of(page: str) -> list[dict]:
    """The slots of a page that may hold its article: neighbouring texts in equal groups share one.

    Each has its ``path``, its number among the slots of that path, a ``mark`` of its text
    unless it repeats, and how long all its text is and that besides links (``said``).
    """
    out: list[dict] = []
    times: Counter = Counter()
    for path, text, links in blocks(page):
        if not _wanted(path):
            continue
        if out and out[-1]["path"] == path:
            out[-1]["mark"] = None
        else:
            out.append({"declared": _declared(path), "path": path, "nth": times[path], "mark": _mark(text), "size": 0, "said": 0})
            times[path] += 1
        out[-1]["size"] += len(text)
        out[-1]["said"] += 0 if links else len(text)
    return out


def main_text(page: str, wrapper: dict | None) -> str:
    """The article of a page; a page unlike its host's wrapper is judged by its own groups.

    An article or main element, or else the smallest group around nearly all text of the
    host, holds the article with all below it, but for what every page of the host says there.
    """
    found = [b for b in blocks(page) if _wanted(b[0])]
    group, template = tuple((wrapper or {}).get("group") or ()), set((wrapper or {}).get("template") or ())
    own_text = lambda text: not template or _mark(text) not in template
    declared = [b for b in found if _declared(b[0])]
    if declared:
        return " ".join(text for _, text, _ in declared if own_text(text))
    own = [b for b in found if b[0][:len(group)] == group]
    return " ".join(text for _, text, links in own or found if not links and own_text(text))


def host_wrappers(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``host`` and its ``wrapper`` as JSON, from all pages of each host; equal pages count once.

    The wrapper has the ``group`` that holds nearly all text of the host and the least
    besides (the outermost, if an inner one lacks text on few pages only), and marks of
    the ``template`` texts: those that stand in the same slot of nearly every page.
    Only article and main elements count on hosts that have any.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                rows = [{"host": host, "copy": copy, **slot} for host, copy, source in zip(*(part[c].to_pylist() for c in ("host", "copy", "page")), strict=True)
                        for slot in slots_of(source)]
                yield pa.RecordBatch.from_pylist(rows, SLOTS)

    source = pages.where(F.col(page).isNotNull()).select(host_of(F.col(url)).alias("host"), F.xxhash64(page).alias("copy"), F.col(page).alias("page"))
    slots = pinned(source.mapInArrow(run, "host string, copy long, declared boolean, path array<string>, nth int, mark long, size long, said long").distinct(), "wrappers")
    hosts = (slots.groupBy("host", "declared", "copy").agg(F.sum("size").alias("size")).groupBy("host", "declared").agg(F.count("*").alias("pages"), F.sum("size").alias("size"))
             .groupBy("host").agg(F.max(F.struct("declared", "pages", "size")).alias("of")).select("host", "of.*"))
    texts = slots.groupBy("host", "declared", "path", "nth", "mark").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    texts = texts.join(hosts.withColumnRenamed("size", "whole"), ["host", "declared"])
    same = texts.where(F.col("mark").isNotNull() & (F.col("pages") > 2) & (F.col("n") >= NEARLY_ALL * F.col("pages")))
    # Pages that share most of their text are copies of one article, not a template.
    template = (same.groupBy("host").agg(F.sort_array(F.collect_set("mark")).alias("template"), F.sum("size").alias("shared"), F.first("whole").alias("whole"))
                .where(4 * F.col("shared") <= F.col("whole")).select("host", "template"))
    kept = F.col("mark").isNull() | F.col("template").isNull() | ~F.array_contains("template", F.col("mark"))
    own = slots.where("said > 0").join(hosts.select("host", "declared", "pages"), ["host", "declared"]).join(template, "host", "left").where(kept)
    around = F.transform(F.sequence(F.lit(0), F.size("path")), lambda k: F.slice("path", F.lit(1), k))
    within = (own.groupBy("host", "path").agg(F.sum("said").alias("said"))
              .select("host", F.explode(around).alias("group"), "said").groupBy("host", "group").agg(F.sum("said").alias("said")))
    whole = within.where(F.size("group") == 0).select("host", F.col("said").alias("all"))
    inner = (within.join(whole, "host").where(F.col("said") >= NEARLY_ALL * F.col("all"))
             .groupBy("host").agg(F.max(F.struct(F.size("group").alias("depth"), "group")).alias("inner")).select("host", "inner.*"))
    # How many of the groups around the inner one hold a text, too. Text beside the next group on many pages ends the way out.
    shared = F.size(F.filter(F.sequence(F.lit(0), "depth"), lambda k: F.slice("path", F.lit(1), k) == F.slice("group", F.lit(1), k))) - 1
    beside = (own.join(inner, "host").select("host", "copy", "pages", "depth", shared.alias("level")).where("level < depth").distinct()
              .groupBy("host", "level", "pages").agg(F.count("*").alias("n")).where(F.col("n") > (1 - NEARLY_ALL) * F.col("pages"))
              .groupBy("host").agg((F.max("level") + 1).alias("ends")))
    group = inner.join(beside, "host", "left").select("host", F.slice("group", F.lit(1), F.coalesce("ends", F.lit(0))).alias("group"))
    return hosts.select("host").join(group, "host", "left").join(template, "host", "left").select("host", F.to_json(F.struct("group", "template")).alias("wrapper"))


def extract(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` with the main ``text`` of each, and ``n_chars``; columns of these names are replaced.

    Null and empty pages have the empty text. Pages without a URL share the
    wrapper of the empty host.
    """
    wrappers = pinned(host_wrappers(pages, url, page), "wrappers")
    joined = pages.join(wrappers.withColumnRenamed("host", "_host").withColumnRenamed("wrapper", "_wrapper"), host_of(F.col(url)) == F.col("_host"), "left")
    known: dict[str | None, dict | None] = {None: None}

    def compute(batch: pa.RecordBatch) -> dict:
        texts = []
        for source, wrapper in zip(batch[page].to_pylist(), batch["_wrapper"].to_pylist(), strict=True):
            if wrapper not in known:
                if len(known) > 1000:
                    known.clear()
                known[wrapper] = json.loads(wrapper) if wrapper else None
            texts.append(main_text(source or "", known[wrapper]))
        return {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())}

    return with_columns(joined, page, StructType([StructField("text", StringType()), StructField("n_chars", LongType())]), compute).drop("_host", "_wrapper")
