"""Main text of web pages, by the template that pages of one host share.

A host's pages are filled from a template (Arasu and Garcia-Molina, 2003).  Its tokens are the
framing elements, told apart by their path, and the blocks of text that most pages share.  Text
that differs from page to page fills the template's slots.  The slot with most of it is the main
one; the article around it is the main text, without parts that hold mostly shared text or
links.  Names such as *comments* decide only about parts that differ like the text itself.

Counts per host are summed in Spark, so a host may hold any share of all pages.  A page that
lacks its host's main slot, or is the only one of its host, is judged by its own tags.
"""

from __future__ import annotations

import html
import re
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaflow.llm.texts import slices

# Comments, elements whose content isn't text, and single tags.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S | re.I)
MARK = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
BLOCKS = set("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table td th tr ul".split())
OUTER = set("html body main article".split())  # never judged by name
ASIDE = set("nav footer aside form button head dialog menu".split())
FRAMES = OUTER | ASIDE | {"div", "section", "header"}
ASIDE_WORDS = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|newsletter|subscribe|menu|nav\w*|breadcrumbs?|sidebar|widget|footer|comments?|replies|disqus|share|social|related(?:[_-](?:posts?|articles?|stories|links?|content))?(?=$|\s))(?:$|[\s_-])", re.I)
DEPTH = 64   # elements nested deeper belong to the one around them
RARE = 0.1   # elements on a smaller share of a host's pages are no part of its template


def step(path: str, name: str, tag: str) -> str:
    """Path of an element: its name and first mark, with an exclamation mark if it is named as an aside."""
    if name in OUTER:
        own = name
    elif name in ASIDE or name == "header" and not article(path):
        own = name + "!"
    else:
        marks = " ".join(a or b or c for a, b, c in MARK.findall(tag)) if "=" in tag else ""
        first = re.search(r"[\w-]+", marks)
        own = f"{name}.{re.sub(r'[0-9]+', '0', first[0]) if first else ''}{'!' * bool(ASIDE_WORDS.search(marks))}"
    return f"{path}>{own}"


def around(path: str) -> list[str]:
    """The path and those of all elements around it, innermost first."""
    out = [path]
    while path:
        path = path.rpartition(">")[0]
        out.append(path)
    return out


def article(path: str) -> str:
    """Path of the outermost article or main element around a path, or an empty one."""
    return next((p for p in reversed(around(path)) if p.endswith((">article", ">main"))), "")


def blocks(source: str) -> tuple[list[tuple[str, str, int]], dict[str, list[int]]]:
    """A page's blocks of text as (path, text, characters outside links), and the characters in each element, all and outside links.

    Tags other than framing ones may be left open or wrongly nested.
    """
    found: list[tuple[str, str, int]] = []
    sizes: dict[str, list[int]] = {"": [0, 0]}
    stack, text = [("", "")], []
    at = linked = 0
    link = False

    def close_block():
        nonlocal linked
        if text:
            joined = " ".join("".join(text).split())
            if joined:
                path, prose = stack[-1][1], max(0, len(joined) - linked)
                found.append((path, joined, prose))
                sizes[path][0] += len(joined)
                sizes[path][1] += prose
            text.clear()
        linked = 0

    for match in TAG.finditer(source):
        if match.start() > at:
            text.append(source[at:match.start()])
            linked += link * (match.start() - at)
        at = match.end()
        if not match[3]:
            if match[1] and match[1].lower() == "title":
                close_block()
            continue
        name = match[3].lower()
        if name in BLOCKS or name in FRAMES:
            close_block()
        elif name == "br":
            text.append(" ")
        elif name == "a":
            link = not match[2]
        if name not in FRAMES or match[4].endswith("/"):
            continue
        if not match[2]:
            if name == "body":
                del stack[1 + (len(stack) > 1 and stack[1][0] == "html"):]
            path = stack[-1][1]
            if len(stack) <= DEPTH:
                path = step(path, name, match[4])
                sizes.setdefault(path, [0, 0])
            stack.append((name, path))
        elif name not in ("html", "body"):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    link = False
                    break
    text.append(source[at:])
    close_block()
    for path in reversed(list(sizes)):  # an element comes after those around it
        if path:
            for k in (0, 1):
                sizes[path.rpartition(">")[0]][k] += sizes[path][k]
    return found, sizes


def judged(sizes: dict[str, list[int]], shared: dict[str, int]) -> tuple[str, list[str]]:
    """The main slot's path, and the paths of elements that are no part of the main text.

    ``shared`` has the characters outside links that most pages share, by the element right around them.
    """
    own, fixed = {p: prose for p, (_, prose) in sizes.items()}, dict.fromkeys(sizes, 0)
    for path, (_, prose) in sizes.items():
        if path:
            outer = next((p for p in around(path)[1:] if p in sizes), "")
            own[outer] -= prose
    differing = dict(own)
    for path, size in shared.items():
        inner = [p for p in around(path) if p in sizes]
        if inner:
            differing[inner[0]] -= size
        for p in inner:
            fixed[p] += size

    def weight(path: str) -> tuple[float, str]:
        # Comments can outgrow the article, and a footer a very short one, so slots named as asides need far more text.
        named = [part for part in path.split(">") if part.endswith("!")]
        return (max(differing[path], 0) + own[path] / 100) * (1 if not named else 0.1 if all("." in part for part in named) else 0.001), path

    main = max(sizes, key=weight)
    kept = set(around(main))
    return main, sorted(p for p, (size, prose) in sizes.items() if p not in kept and p.rpartition(">")[2] not in OUTER and (
        p.endswith("!") or 2 * prose < size or 0 < prose < 2 * fixed[p]))


def templates(pages: DataFrame) -> DataFrame:
    """(host, main, known, aside): main slot, template elements, and those of them to leave out, for hosts of several pages."""

    def count(batches):
        for batch in slices(batches, "html"):
            sums: dict[tuple, list[int]] = {}

            def add(key, *values):
                total = sums.setdefault(key, [0, 0, 0])
                for k, value in enumerate(values):
                    total[k] += value

            for host, source in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                found, sizes = blocks((source or b"").decode("utf-8", "replace"))
                for path, (size, prose) in sizes.items():
                    add((host, path, b""), 1, size, prose)
                for path, text, prose in set(found):
                    add((host, path, blake2b(text.encode("utf-8", "replace"), digest_size=8).digest()), 1, len(text), prose)
            yield pa.record_batch([*(pa.array([key[i] for key in sums], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.binary()))),
                                   *(pa.array([total[i] for total in sums.values()], pa.int64()) for i in range(3))],
                                  names=["host", "path", "block", "pages", "size", "prose"])

    def judge(batches):
        for batch in batches:
            rows = []
            for host, tokens in zip(batch.column("host").to_pylist(), batch.column("tokens").to_pylist()):
                sizes = {t["path"]: [t["size"], t["prose"]] for t in tokens if not t["block"]}
                shared: dict[str, int] = {}
                for t in tokens:
                    if t["block"]:
                        shared[t["path"]] = shared.get(t["path"], 0) + t["prose"]
                rows.append((host, *judged(sizes, shared), sorted(sizes)))
            yield pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.string())))],
                                  names=["host", "main", "aside", "known"])

    tokens = pages.mapInArrow(count, "host string, path string, block binary, pages long, size long, prose long").groupBy("host", "path", "block").agg(
        *[F.sum(c).alias(c) for c in ("pages", "size", "prose")]).where("pages > 1")
    known = tokens.where("path = '' AND block = X''").select("host", F.col("pages").alias("of"))
    # Two pages can be copies, so text counts as shared from three pages on.
    framing = tokens.join(known, "host").where(F.when(F.col("block") == F.lit(b""), F.col("pages") >= RARE * F.col("of")).otherwise((F.col("of") > 2) & (2 * F.col("pages") > F.col("of"))))
    return framing.groupBy("host").agg(F.collect_list(F.struct("path", "block", "size", "prose")).alias("tokens")).mapInArrow(
        judge, "host string, main string, aside array<string>, known array<string>")


def main_text(source: str, main: str | None = None, aside: list[str] = (), known: list[str] = ()) -> str:
    """The main text's blocks, one a line, decoded and with single spaces."""
    found, sizes = blocks(source)
    if main not in sizes:
        main, aside = judged(sizes, {})
        known = sizes
    region, out, kept = article(main), set(aside), {"": True}

    def keeps(path: str) -> bool:
        if path not in kept:
            outer, _, own = path.rpartition(">")
            # Of an element that the host hardly knows, only the tag itself can tell.
            kept[path] = keeps(outer) and path not in out and (path in known or "." in own or not own.endswith("!"))
        return kept[path]

    lines = (" ".join(html.unescape(text).split()) for path, text, _ in found if f"{path}>".startswith(f"{region}>" if region else "") and keeps(path))
    return "\n".join(line for line in lines if line)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and text of each page; a null page has an empty text.

    Pages without a host in their url share no template; their own tags decide alone.
    """
    own = pages.select("page_id", "url", F.lower(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1)).alias("host"),
                       F.col("html").cast("binary").alias("html"))
    found = templates(own.where("host != ''").select("host", "html"))

    def read(batches):
        for batch in slices(batches, "html"):
            columns = [batch.column(c).to_pylist() for c in ("html", "main", "aside", "known")]
            texts = [main_text((s or b"").decode("utf-8", "replace"), main, aside or (), known or ()) for s, main, aside, known in zip(*columns)]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return own.join(found, "host", "left").select("page_id", "url", "html", "main", "aside", "known").mapInArrow(read, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each row of the table ``pages`` and its length in code points."""
    return extract(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
