"""Extract the main text of web pages with wrappers learnt per host.

Pages of one host come from one template.  Each page becomes a stream of regions (the path of
containers around neighbouring blocks of text).  The streams of a host are aligned one after
another into a wrapper: the sequence of regions that matches every page, where a region that some
pages lack is optional and one that recurs next to itself is a repeated group.  Each region records
how much text it holds and whether that text varies between pages.  Text that most pages repeat
belongs to the template; what varies is a slot.  Every page is matched against its host's wrapper,
and the article is the text in the slots of the article, in page order.

Tasks align the pages they hold and send one partial wrapper per host, so a host with a third of
all pages costs no more to combine than any other.
"""

from __future__ import annotations

import html
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.common import written

# Every part matches in one way only, so a tag without an end costs no more than any other; such a
# tag ends at the next one.  A quote opens a value only after an equals sign.
# What a head may hold has no text or is skipped as a whole, so the head itself needs no end tag.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|math)\b(?:[^<>\"'/]++|/(?!>)|\"[^\"]*+\"|'[^']*+')*+/>"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg|math|select)\b"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)"
    r"(?P<attrs>(?:[^<>\"'=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+|[\"'])*+)(?:>|(?=<)|\Z)",
    re.IGNORECASE | re.DOTALL)

# Elements that hold regions of a page, and those that end a block of text.
CONTAINERS = frozenset(
    "body div section article main nav header footer aside form table ul ol dl menu dialog "
    "figure details".split())
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre address figcaption hr summary "
    "center fieldset legend".split())
MAIN = ("article", "main")
# Elements and class, id or role words that mark what is not part of an article.
ASIDE = frozenset("nav footer aside form menu dialog button".split())
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer"
    r"|masthead|menu|modal|nav\w*|newsletter|notices?|popup|promo\w*|related|repl(?:y|ies)"
    r"|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE)
LABEL = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


LONG_NUMBER = re.compile("[0-9]{3,}")


@dataclass(slots=True)
class Container:
    """An open container, whether it is set apart from the article, and its text outside links."""

    name: str
    token: str
    apart: bool
    size: int = 0


def _region(name: str, attrs: str) -> tuple[str, bool]:
    """A container's token, and whether its name or labels set it apart from the article."""
    if not attrs.strip():
        return name, name in ASIDE
    labels = {k.lower(): a or b or c for k, a, b, c in LABEL.findall(attrs)}
    if labels.get("role", "").lower() == "main":
        return "main", False
    words = " ".join(labels.values())
    first = (labels.get("class", "").split() or [labels.get("id", "")])[0]
    # Long numbers are those of single pages, not of the template.
    token = f"{name}.{LONG_NUMBER.sub('', first)}" if first else name
    return token, name in ASIDE or bool(ASIDE_WORDS.search(words))


def _is_main(token: str) -> bool:
    return token.split(".")[0] in MAIN


def _keep_wrappers(blocks: list[tuple[tuple[Container, ...], str, int]]) -> None:
    """Clears the mark of containers that hold most of the page's text or its article element.

    Layout wrappers and the body itself often carry words such as ``sidebar`` or ``widget``.
    """
    total = 0
    mains: dict[int, tuple[Container, ...]] = {}
    for path, text, links in blocks:
        size = max(0, len(text) - links)
        total += size
        for k, container in enumerate(path):
            container.size += size
            if _is_main(container.token):
                mains.setdefault(id(container), path[:k + 1])
    for path, _, _ in blocks:
        for container in path:
            if 2 * container.size > total:
                container.apart = False
    if mains and all(any(c.apart for c in path) for path in mains.values()):
        for container in max(mains.values(), key=lambda path: path[-1].size):
            container.apart = False


def read_blocks(page: str) -> list[tuple[tuple[str, ...], bool, str, int]]:
    """(path, set apart, text, characters in links) of each block of text, in page order."""
    stack: list[Container] = []
    blocks: list[tuple[tuple[Container, ...], str, int]] = []
    text: list[str] = []
    at = in_link = links = 0

    def end_block() -> None:
        joined = " ".join("".join(text).split())
        text.clear()
        if joined:
            blocks.append((tuple(stack), joined, links))

    for m in TOKEN.finditer(page):
        if m.start() > at:
            piece = html.unescape(page[at:m.start()])
            text.append(piece)
            links += len(piece) if in_link else 0
        at = m.end()
        name = (m["name"] or "").lower()
        if name == "a":
            in_link = not m["close"]
        elif name == "br":
            text.append("\n")
        elif name in BLOCKS:
            end_block()
            links = 0
            if name in CONTAINERS:
                if not m["close"]:
                    token, apart = _region(name, m["attrs"])
                    stack.append(Container(name, f"{token}.-" if apart else token, apart))
                elif any(x.name == name for x in stack):
                    while stack.pop().name != name:
                        pass
    text.append(html.unescape(page[at:]))
    end_block()
    _keep_wrappers(blocks)
    return [(tuple(c.token for c in path), any(c.apart for c in path), joined, n)
            for path, joined, n in blocks]


@dataclass(slots=True)
class Region:
    """Neighbouring blocks of a page with one path; ``apart`` counts the characters set apart."""

    path: str
    texts: list[str]
    chars: int
    links: int
    apart: int


def read_regions(page: str) -> list[Region]:
    """The page's regions in order."""
    out: list[Region] = []
    for tokens, apart, text, links in read_blocks(page):
        path = "/".join(tokens)
        if not out or out[-1].path != path:
            out.append(Region(path, [], 0, 0, 0))
        last = out[-1]
        last.texts.append(text)
        last.chars += len(text)
        last.links += links
        last.apart += len(text) * apart
    return out


def _digest(texts: list[str]) -> int:
    return int.from_bytes(blake2b("\n".join(texts).encode("utf-8", "replace"), digest_size=8)
                          .digest(), signed=True)


def nodes(regions: list[Region]) -> list[dict]:
    """A page as a wrapper that matches it alone.

    The smallest and largest digest of a region's text, and of the pages that have the region, are
    equal until different texts or pages are added.
    """
    texts = [_digest(x.texts) for x in regions]
    page = _digest([str(x) for x in texts])
    return [{"path": x.path, "pages": 1, "chars": x.chars, "links": x.links, "apart": x.apart,
             "min_text": t, "max_text": t, "min_page": page, "max_page": page}
            for x, t in zip(regions, texts, strict=True)]


def _merged(a: dict, b: dict) -> dict:
    return {k: v if k == "path" else min(v, b[k]) if k[:4] == "min_" else max(v, b[k])
            if k[:4] == "max_" else v + b[k] for k, v in a.items()}


def _matches(a: list[str], b: list[str]) -> list[tuple[str, int, int, int, int]]:
    """Spans of both lists in order, each with whether they are ``equal`` or have no partner.

    The k-th occurrence of a path may only match the k-th one in the other list.  The most of these
    pairs that stand in the same order in both lists are kept, which takes n log n steps.
    """
    if a == b:
        return [("equal", 0, len(a), 0, len(b))]
    seen: dict[str, int] = {}
    place = {}
    for i, path in enumerate(a):
        seen[path] = seen.get(path, 0) + 1
        place[path, seen[path]] = i
    seen.clear()
    # Longest rising run of places: ``ends`` has the least end of a run of each length.
    ends: list[int] = []
    runs: list[tuple[int, int, int]] = []
    last: list[int] = []
    for j, path in enumerate(b):
        seen[path] = seen.get(path, 0) + 1
        i = place.get((path, seen[path]))
        if i is None:
            continue
        length = bisect_left(ends, i)
        ends[length:length + 1] = [i]
        last[length:length + 1] = [len(runs)]
        runs.append((i, j, last[length - 1] if length else -1))
    pairs, at = [], last[-1] if last else -1
    while at >= 0:
        i, j, at = runs[at]
        pairs.append((i, j))
    spans, done, other = [], 0, 0
    for i, j in [*reversed(pairs), (len(a), len(b))]:
        if i > done or j > other:
            spans.append(("different", done, i, other, j))
        if i < len(a):
            spans.append(("equal", i, i + 1, j, j + 1))
        done, other = i + 1, j + 1
    return spans


def align(wrapper: list[dict], other: list[dict]) -> list[dict]:
    """The wrapper that matches all pages of both.

    Regions both have become one; regions that only one of them has stay as optional ones, which
    fewer pages have; a region that comes to stand next to its like joins it as a repeated group.
    """
    if not wrapper or not other:
        return wrapper or other
    out: list[dict] = []

    def add(node: dict) -> None:
        if out and out[-1]["path"] == node["path"]:
            out[-1] = _merged(out[-1], node)
        else:
            out.append(node)

    for kind, a, b, c, d in _matches([x["path"] for x in wrapper], [x["path"] for x in other]):
        if kind == "equal":
            for old, new in zip(wrapper[a:b], other[c:d], strict=True):
                add(_merged(old, new))
        else:
            for node in (*wrapper[a:b], *other[c:d]):
                add(node)
    return out


def _up_to_main(path: str) -> str | None:
    """The path up to its outermost article or main element."""
    parts = path.split("/")
    return next(("/".join(parts[:k + 1]) for k, p in enumerate(parts) if _is_main(p)), None)


def _is_inside(path: str, root: str) -> bool:
    return not root or f"{path}/".startswith(f"{root}/")


def text_slots(wrapper: list[dict]) -> list[tuple[str, str]]:
    """Each region's path and whether it is ``article``, ``template`` or ``other`` text.

    A region is of the template if most pages have it with the same text though the pages differ.
    Regions whose text is mostly set apart are not of the article.  The article spans the semantic elements if there are any,
    else the closest container around all regions that are not mostly links.  The region with the
    most text outside links is always part of it.
    """
    pages = max((x["pages"] for x in wrapper), default=0)
    size = [x["chars"] - 2 * x["links"] for x in wrapper]
    open_ = [k for k, x in enumerate(wrapper) if 2 * x["apart"] <= x["chars"]]
    largest = max(open_, key=lambda k: (size[k], wrapper[k]["path"]), default=None)

    def varies(k: int) -> bool:
        x = wrapper[k]
        if x["min_page"] == x["max_page"]:
            # One page cannot tell; a header at its top is then taken for the site's.
            return "header" not in [p.split(".")[0] for p in x["path"].split("/")[:2]]
        return x["min_text"] != x["max_text"] or 2 * x["pages"] <= pages

    slots = [k for k in open_ if k == largest or varies(k)]
    prose = [wrapper[k]["path"] for k in slots if k == largest or size[k] > 0]
    roots = {root for path in prose if (root := _up_to_main(path))}
    if not roots and prose:
        shared = os.path.commonprefix([path.split("/") for path in prose])
        roots = {"/".join(shared)} if len(shared) > 1 else set(prose)
    kept = {k for k in slots if any(_is_inside(wrapper[k]["path"], root) for root in roots)}
    return [(x["path"], "article" if k in kept else "other" if k == largest or varies(k)
             else "template") for k, x in enumerate(wrapper)]


def main_text(page: str, slots: list[tuple[str, str]], between: str = "\n") -> str:
    """The blocks in the article's slots of the host's wrapper, in page order.

    A page that has none of these slots is read by itself, without the template's text.
    """
    regions = read_regions(page)
    kinds: list[str] = []
    by_path = dict(sorted(slots, key=lambda x: x[1] == "article"))
    for kind, a, b, c, d in _matches([path for path, _ in slots], [x.path for x in regions]):
        # Regions without a partner are folded into a repeated group of the wrapper.
        kinds += ([x for _, x in slots[a:b]] if kind == "equal"
                  else [by_path.get(x.path, "other") for x in regions[c:d]])
    if "article" not in kinds:
        regions = [x for x, kind in zip(regions, kinds, strict=True) if kind != "template"]
        kinds = [kind for _, kind in text_slots(nodes(regions))]
    return between.join(text for x, kind in zip(regions, kinds, strict=True) if kind == "article"
                        for text in x.texts)


NUMBERS = "pages chars links apart min_text max_text min_page max_page".split()
WRAPPER = f"array<struct<path:string,{','.join(f'{n}:bigint' for n in NUMBERS)}>>"
WRAPPER_TYPE = pa.list_(pa.struct([("path", pa.string()), *[(n, pa.int64()) for n in NUMBERS]]))
SLOTS = "array<struct<path:string,kind:string>>"
SLOTS_TYPE = pa.list_(pa.struct([("path", pa.string()), ("kind", pa.string())]))


def with_host(pages: DataFrame) -> DataFrame:
    """page_id, url, html and the lower-case host, empty where the url has none."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w*:?//([^/?#]*)", 1))
    return pages.select("page_id", "url", "html", host.alias("host"))


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """host and the regions of its wrapper, each with the kind of its text."""
    def partial(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[dict]] = {}
        for batch in it:
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found[host] = align(found.get(host, []), nodes(read_regions(page.as_py() or "")))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.string()), pa.array(found.values(), WRAPPER_TYPE)],
            ["host", "wrapper"])

    def combined(table: pa.Table) -> pa.Table:
        wrapper: list[dict] = []
        for part in sorted(table.column("wrapper").to_pylist(), key=str):
            wrapper = align(wrapper, part)
        slots = [{"path": path, "kind": kind} for path, kind in text_slots(wrapper)]
        return pa.table({"host": table.column("host").slice(0, 1),
                         "slots": pa.array([slots], SLOTS_TYPE)})

    return (with_host(pages).select("host", "html")
            .mapInArrow(partial, f"host string, wrapper {WRAPPER}")
            .groupBy("host").applyInArrow(combined, f"host string, slots {SLOTS}"))


def extract_text(pages: DataFrame, between: str = "\n") -> DataFrame:
    """page_id, url and the article's text of every page.

    Blocks are joined by ``between``; white space inside a block is one space.  A null or empty
    page gives an empty text; pages without a host share one wrapper; repeated rows give repeated
    results.  Columns other than page_id, url and html are ignored.
    """
    hosted = with_host(pages)
    id_type = hosted.schema["page_id"].dataType.simpleString()
    url_type = hosted.schema["url"].dataType.simpleString()

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            known: dict[str, list[tuple[str, str]]] = {}
            texts = []
            for page, host, slots in zip(batch.column(2), batch.column(3).to_pylist(),
                                         batch.column(4), strict=True):
                if host not in known:
                    known[host] = [(x["path"], x["kind"]) for x in slots.as_py() or ()]
                texts.append(main_text(page.as_py() or "", known[host], between))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                ["page_id", "url", "text"])

    # Written wrappers have a known size: small ones are sent to the pages, not pages to them.
    return (hosted.join(written(learn_wrappers(pages), "wrappers"), "host", "left")
            .select("page_id", "url", "html", "host", "slots")
            .mapInArrow(batches, f"page_id {id_type}, url {url_type}, text string"))
