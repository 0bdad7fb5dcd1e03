"""Extract the main text of web pages with wrappers learned per host.

A page is read as a token stream of containers and text blocks. Its shape is a
regular expression without alternatives: consecutive equal parts become one
repeated part. Shapes of the same host are aligned one after another; parts
missing on either side become optional, parts that occur once or more become
repeated, and text blocks become slots. The resulting wrapper says which
containers a host uses and which of them hold text that changes from page to
page. Text that all pages of a host have in the same containers belongs to the
layout. Every page is then read from the other text in its slots, and its own
containers say which of it is the article.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import written

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:\"[^\"]*+\"|'[^']*+'|[^'\">]|['\"])*?)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)"
    r"|(?P<text>[^<]++|<)", re.I | re.S)
ATTRIBUTE = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that structure a page; their nesting makes its shape.
CONTAINERS = set("article main section div nav header footer aside form menu dialog head body ul ol dl table figure details button".split())
#: Elements whose content is not text of the page, up to their end or that of a container around them.
HIDDEN = set("template noscript svg object select".split())
#: Elements without content.
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; all other elements end a text block.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Containers and words in their class, id or role that mark text outside the article.
ASIDE = set("nav header footer aside form menu dialog head button".split())
ASIDE_WORDS = set("""nav navigation navbar menu header footer sidebar aside ad ads advert advertisement adverts banner promo sponsor sponsored cookie cookies consent notice
    notices alert popup modal comment comments disqus replies reply share sharing social related recommended breadcrumb breadcrumbs newsletter subscribe search login signup widget
    complementary contentinfo dialog""".split())
#: Words that mark a paragraph or a part of a line as no text of the article.
NOTE_WORDS = set("ad ads advert advertisement adverts sponsor sponsored promo cookie cookies notice notices comment comments".split())
#: Words that mark readers' comments, unless other words say that an article only has some.
COMMENT_WORDS, OWNER_WORDS = set("comment comments disqus reply replies".split()), set("has with no post entry".split())
ARTICLE = set("article main".split())


def _words(attributes: str) -> set[str]:
    """Words of an element's class, id and role."""
    return {w for m in ATTRIBUTE.finditer(attributes) for w in re.findall(r"[a-z]+", next(filter(None, m.groups()), "").lower())}


def blocks_of(html: str) -> list[tuple[str, str]]:
    """Text blocks in page order, each with the path of its containers; references are decoded, white space is one space."""
    stack: list[str] = []
    names: list[str] = []
    found: list[tuple[str, str]] = []
    parts: list[str] = []
    # the element whose content is left out, and how many of its name are open
    hidden, depth = "", 0

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        if text:
            found.append(("/".join(stack), text))
        parts.clear()

    for token in TOKEN.finditer(html):
        if (text := token["text"]) is not None:
            if not hidden:
                parts.append(unescape(text))
            continue
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if hidden:
            depth += (tag == hidden) * (-1 if token["close"] else 1)
            around = tag in names if token["close"] else hidden not in HIDDEN and hidden not in INLINE and tag not in INLINE and tag not in HIDDEN
            if depth and not around:
                continue
            hidden = ""
            if not depth:
                continue
        ends_itself = token["attributes"].endswith("/") and tag == "svg" or tag in EMPTY
        if not token["close"] and not ends_itself and tag not in CONTAINERS and (tag in HIDDEN or not NOTE_WORDS.isdisjoint(_words(token["attributes"]))):
            if tag not in INLINE and tag not in HIDDEN:
                end_block()
            hidden, depth = tag, 1
            continue
        if tag in INLINE or tag in HIDDEN:
            continue
        end_block()
        if tag not in CONTAINERS:
            continue
        if not token["close"]:
            stack.append(".".join([tag, *sorted(_words(token["attributes"]))]))
            names.append(tag)
        elif tag in names:
            at = len(names) - 1 - names[::-1].index(tag)
            del stack[at:], names[at:]
    end_block()
    return found


# A shape is a list of parts [label, count, children]; count is "1", "+" (repeated), "?" (optional) or "*" (both).

def _count(a: str, b: str) -> str:
    many, optional = any(c in "+*" for c in (a, b)), any(c in "?*" for c in (a, b))
    return "*" if many and optional else "+" if many else "?" if optional else "1"


def merge(a: list, b: list) -> list:
    """Align two shapes; what only one of them has becomes optional."""
    result, at = [], 0
    for label, count, children in a:
        match = next((k for k in range(at, len(b)) if b[k][0] == label), None)
        if match is None:
            result.append([label, _count(count, "?"), children])
            continue
        result += [[x, _count(n, "?"), c] for x, n, c in b[at:match]]
        result.append([label, _count(count, b[match][1]), merge(children, b[match][2])])
        at = match + 1
    return squeeze(result + [[x, _count(n, "?"), c] for x, n, c in b[at:]])


def squeeze(parts: list) -> list:
    """Neighbouring parts of one label become one repeated part."""
    result: list = []
    for label, count, children in parts:
        if result and result[-1][0] == label:
            last = result[-1]
            last[1:] = ["*" if _count(last[1], count) in "?*" else "+", merge(last[2], children)]
        else:
            result.append([label, count, children])
    return result


def shape_of(paths: list[str]) -> list:
    """The shape of a page from the paths of its text blocks."""
    root: list = []
    for path in paths:
        level = root
        for label in filter(None, path.split("/")):
            if not level or level[-1][0] != label:
                level.append([label, "1", []])
            level = level[-1][2]
        if not level or level[-1][0] != "#":
            level.append(["#", "1", []])
        else:
            level[-1][1] = "+"
    return root


def slots(shape: list, above: tuple = ()) -> Iterator[str]:
    """Container paths of a wrapper's text slots."""
    for label, _, children in shape:
        if label == "#":
            yield "/".join(above)
        yield from slots(children, (*above, label))


def _set_apart(label: str) -> bool:
    """Whether a container's class, id or role sets it apart from the article. Forms can hold a whole page, so they count here."""
    tag, *words = label.split(".")
    return tag == "form" or tag != "body" and not ASIDE_WORDS.isdisjoint(words)


def _is_comment(label: str) -> bool:
    words = set(label.split(".")[1:])
    return not COMMENT_WORDS.isdisjoint(words) and OWNER_WORDS.isdisjoint(words)


def article_paths(sizes: dict[str, int]) -> set[str]:
    """Container paths of a page's article, from the length of text in each path.

    The article is what article or main elements hold, else all text that is
    not set apart. Layouts also name their parts on the containers around the
    article ("has-sidebar"). A container with an article or main element and
    most of the page's text is therefore never set apart, and neither are the
    outermost ones if nothing would be left.
    """
    tags = {path: [label.split(".")[0] for label in path.split("/")] for path in sizes}
    free = {path: path.split("/") for path in sizes if (ASIDE - {"form"}).isdisjoint(tags[path])}
    # a thread of comments may be marked up as articles and be longer than the article
    free = {path: labels for path, labels in free.items() if not any(map(_is_comment, labels))} or free
    held: dict[tuple, int] = {}
    holders = set()
    for path, labels in free.items():
        for k in range(1, len(labels) + 1):
            above = tuple(labels[:k])
            held[above] = held.get(above, 0) + sizes[path]
            if not ARTICLE.isdisjoint(tags[path][k - 1:]):
                holders.add(above)
    around = {above for above in holders if 2 * held[above] > sum(sizes[p] for p in free)}
    apart = {path: [k for k, label in enumerate(labels) if _set_apart(label) and tuple(labels[:k + 1]) not in around] for path, labels in free.items()}
    outer = min((max(places, default=-1) for places in apart.values()), default=-1)
    kept = {path for path, places in apart.items() if max(places, default=-1) <= outer}
    return {path for path in kept if not ARTICLE.isdisjoint(tags[path])} or kept


def article_text(blocks: list[dict]) -> str:
    """The article of one page from its text blocks."""
    sizes: dict[str, int] = {}
    for b in blocks:
        sizes[b["path"]] = sizes.get(b["path"], 0) + len(b["text"])
    paths = article_paths(sizes)
    return " ".join(b["text"] for b in blocks if b["path"] in paths)


def _merged(rows: pd.DataFrame) -> pd.DataFrame:
    """One wrapper from the shapes of a group."""
    wrapper = None
    for shape in sorted(rows["shape"]):
        wrapper = json.loads(shape) if wrapper is None else merge(wrapper, json.loads(shape))
    return pd.DataFrame({"host": rows["host"].iloc[:1], "shape": [json.dumps(wrapper)]})


def _parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    block = [pa.field("path", pa.string()), pa.field("text", pa.string())]
    for pages in batches:
        shapes, flat, ends = [], [], [0]
        for page in pages:
            found = blocks_of(page.as_py())
            shapes.append(json.dumps(shape_of([p for p, _ in found])))
            flat += found
            ends.append(len(flat))
        paths, texts = zip(*flat) if flat else ((), ())
        blocks = pa.StructArray.from_arrays([pa.array(paths, pa.string()), pa.array(texts, pa.string())], fields=block)
        yield pa.StructArray.from_arrays([pa.array(shapes, pa.string()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), blocks)], ["shape", "blocks"])


def wrappers(parsed: DataFrame, partial: int = 64) -> DataFrame:
    """The wrapper of each host, its slots and its fixed texts: host, wrapper, slots, fixed.

    Only distinct shapes are aligned, first in `partial` groups per host, then
    the groups' wrappers with each other, so a huge host is spread over tasks.
    """
    shapes = parsed.select("host", "shape").distinct()
    part = F.pmod(F.hash("shape"), F.lit(partial)).alias("part")
    some = shapes.select("host", "shape", part).groupBy("host", "part").applyInPandas(_merged, "host string, shape string")
    whole = some.groupBy("host").applyInPandas(_merged, "host string, shape string")

    @F.arrow_udf("array<string>")
    def paths(shape: pa.Array) -> pa.Array:
        return pa.array([sorted(set(slots(json.loads(s.as_py())))) for s in shape], pa.list_(pa.string()))

    return whole.join(fixed_texts(parsed), "host", "left").select("host", F.col("shape").alias("wrapper"), paths("shape").alias("slots"), "fixed")


def fixed_texts(parsed: DataFrame, least: int = 4) -> DataFrame:
    """Text that belongs to a host's layout: host, fixed (hashes of path and text).

    It stands in the same containers on all pages of the host, or is the only
    text that these containers ever hold; on `least` pages at least. Copies of
    a page count once, so a page does not become layout by being served under
    several addresses.
    """
    blocks = parsed.select("host", F.xxhash64("blocks").alias("page"), F.explode("blocks").alias("b"))
    seen = blocks.select("host", "page", F.xxhash64("b.path").alias("path"), F.xxhash64("b.path", "b.text").alias("block")).distinct()
    count = F.count(F.lit(1))
    pages = parsed.filter(F.size("blocks") > 0).select("host", F.xxhash64("blocks").alias("page")).distinct().groupBy("host").agg(count.alias("n_pages"))
    texts = seen.groupBy("host", "path", "block").agg(count.alias("n"))
    variety = texts.groupBy("host", "path").agg(count.alias("n_texts"))
    common = texts.filter(F.col("n") >= least).join(variety, ["host", "path"]).join(pages, "host")
    return common.filter("n = n_pages OR n_texts = 1").groupBy("host").agg(F.collect_set("block").alias("fixed"))


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page.

    One row per input row: page_id, url, text, n_chars. Blocks are joined by one
    space. Null, empty and textless pages have an empty text. Pages without a
    host in their url share one wrapper. Other columns are ignored.
    """
    parse = F.arrow_udf(_parse, "struct<shape: string, blocks: array<struct<path: string, text: string>>>")
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    parsed = written(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"),
                                  parse(F.coalesce(F.col(html_col), F.lit(""))).alias("p")).select("page_id", "url", "host", "p.*"), "parsed_pages")
    chosen = written(wrappers(parsed), "wrappers")

    @F.arrow_udf("string")
    def read(blocks: pa.Array) -> pa.Array:
        return pa.array([article_text(b.as_py() or []) for b in blocks], pa.string())

    changing = F.expr("filter(blocks, b -> array_contains(slots, b.path) AND NOT array_contains(coalesce(fixed, array()), xxhash64(b.path, b.text)))")
    left = parsed.join(chosen.select("host", "slots", "fixed"), "host", "left").withColumn("changing", changing)
    texts = left.select("page_id", "url", read(F.when(F.size("changing") > 0, F.col("changing")).otherwise(F.col("blocks"))).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
