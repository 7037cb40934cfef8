"""The main text of web pages, without boilerplate.

Elements that are never article text (menus, footers, scripts, adverts and the
like) go by their tags, classes and roles.  Suffix arrays over the words of a
host's pages then find long runs that recur on distinct pages.  On pages that mark
no article, the words they cover are the host's boilerplate, and the unique runs
between them are kept.  A marked article may share passages with others, so it
only loses whole blocks that stand in half of the host's articles and around them
as well, such as notices without a class of their own.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.llm.hashing import mixed

#: Words that must recur in a row, and the pages they must recur on, to be boilerplate.
RUN = 8
MIN_PAGES = 3
#: Bytes of HTML whose pages share a suffix array.  Larger hosts get several, whose finds are put together.
GROUP_BYTES = 8 << 20
#: Where a text stands: on a page without a marked article, around the main text, in a marked article.
PLAIN, AROUND, ARTICLE = range(3)

#: A quote only opens a value right after an equals sign.  A tag that is never closed takes the rest of the page.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S | re.I)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)

#: Elements that hold no article text.
_OUTSIDE = frozenset("head nav header footer aside form noscript template svg iframe object button select "
                     "menu dialog canvas audio video map".split())
#: Words in class, id or role that mark such an element.
_WORDS = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|"
          r"nav\w*|menu|breadcrumbs?|header|footer|sidebar|share|social|related|newsletter|subscribe|"
          r"comments?|replies|disqus|search|toolbar|contentinfo|complementary|navigation|alert)")
_MARKED = re.compile(rf"(?:^|[\s_-]){_WORDS}(?:$|[\s_-])", re.I)
#: Inside an article only whole names count: its sections are named after what they are about.
_MARKED_WHOLE = re.compile(rf"(?:^|\s){_WORDS}(?:$|\s)", re.I)
_BLOCKS = frozenset("address article blockquote body center dd details div dl dt fieldset figcaption figure "
                    "h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead "
                    "tr ul".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())


def _attributes(text: str) -> dict[str, str]:
    """Values by lower-case name; the first of several counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), "".join(values))
    return found


def _left_out(name: str, attributes: dict[str, str], around: bool, inside: bool) -> bool:
    """Whether an element holds no article text; `around` the article its names don't count."""
    if (name in _OUTSIDE or "hidden" in attributes or attributes.get("aria-hidden", "").strip().lower() == "true"
            or _NOT_SHOWN.search(attributes.get("style", ""))):
        return True
    marks, names = (_MARKED_WHOLE, ("class", "role")) if inside else (_MARKED, ("class", "id", "role"))
    return not around and any(marks.search(attributes[n]) for n in names if n in attributes)


def _tags(html: str) -> Iterator[tuple[re.Match, str, bool]]:
    """Tokens of a page with the tag's name, if any, and whether it opens an article or main element."""
    for m in _TOKEN.finditer(html):
        name = (m[3] or "").lower()
        yield m, name, bool(name) and not m[2] and (
            name in ("article", "main") or (name not in _EMPTY and "main" in m[4].lower()
                                            and _attributes(m[4]).get("role", "").strip().lower() == "main"))


def _around_article(tags: list[tuple[re.Match, str, bool]]) -> set[int]:
    """Where the elements start that contain the page's main elements, or else its first article.

    Later articles may be comments or teasers.
    """
    around: set[int] = set()
    sought = {m.start() for m, name, main in tags if main and name != "article"}
    sought = sought or set([m.start() for m, _, main in tags if main][:1])
    if not sought:
        return around
    path: list[tuple[str, int]] = []
    open_tags: Counter[str] = Counter()
    for m, name, main in tags:
        if not name or name in _EMPTY:
            continue
        if m.start() in sought:
            for _, start in reversed(path):
                if start in around:
                    break
                around.add(start)
        if not m[2]:
            if not m[4].endswith("/"):
                path.append((name, m.start()))
                open_tags[name] += 1
        elif open_tags[name]:
            while True:
                last, _ = path.pop()
                open_tags[last] -= 1
                if last == name:
                    break
    return around


def page_blocks(html: str | None, around: list[str] | None = None) -> tuple[list[str], bool]:
    """Text blocks of a page in order, and whether they come from a marked article.

    The blocks that are left out are added to `around`.
    """
    every: list[str] = []
    marked: list[str] = []
    rest: list[str] = []
    text: list[str] = []
    skipped: list[str] = []
    left_out: list[str] = [] if around is None else around
    outside = ""   # the element being left out, and how many of its name are open
    depth = inside = at = 0
    html = html or ""

    def close() -> None:
        if block := " ".join(unescape("".join(text)).split()):
            every.append(block)
            (marked if inside else rest).append(block)
        text.clear()

    def skip() -> None:
        if block := " ".join(unescape("".join(skipped)).split()):
            left_out.append(block)
        skipped.clear()

    tags = list(_tags(html))
    wrappers = _around_article(tags)
    role = ""      # the element with the role main, and how many of its name are open
    nested = 0
    for m, name, main in tags:
        (skipped if outside else text).append(html[at:m.start()])
        at = m.end()
        if not name:
            continue
        closing, attributes = bool(m[2]), m[4]
        if outside:
            if name == outside:
                depth += -1 if closing else 1
            if not depth or (outside == "head" and name == "body"):
                outside = ""
            if not outside or name in _BLOCKS:
                skip()
            continue
        if not closing and name not in _EMPTY and not main and name not in ("html", "body"):
            if _left_out(name, _attributes(attributes) if attributes else {}, m.start() in wrappers, bool(inside)):
                close()
                if not attributes.endswith("/"):
                    outside, depth = name, 1
                continue
        if name == "br":
            text.append(" ")
        elif name in _BLOCKS or main or name == role:
            close()
            if name in ("article", "main"):
                inside = max(0, inside + (-1 if closing else 1))
            elif name == role:
                nested += -1 if closing else 1
                if not nested:
                    role, inside = "", max(0, inside - 1)
            elif main and not role:
                role, nested, inside = name, 1, inside + 1
    (skipped if outside else text).append(html[at:])
    close()
    skip()
    if not marked:
        return every, False
    left_out += rest
    return marked, True


class Runs:
    """Runs of words of some texts, found with a suffix array.

    The suffixes of all texts are ranked by their first 1, 2, 4, ... words up to
    `run`; suffixes of one rank start with the same run.  Texts have single spaces
    between their words.
    """

    def __init__(self, texts: list[str], run: int = RUN):
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        coded = split.flatten().dictionary_encode()
        sizes = pc.list_value_length(split).to_numpy().astype(np.int64)
        ends = np.cumsum(sizes + 1) - 1
        words = np.zeros(len(coded) + len(texts), np.int64)
        words[ends] = len(coded.dictionary) + np.arange(len(texts))  # ends differ, so no run crosses them
        words[np.delete(np.arange(len(words)), ends)] = coded.indices.to_numpy()
        text = np.repeat(np.arange(len(texts)), sizes + 1)
        rank, known = words, 1
        while known < run:
            step = min(known, run - known)
            following = np.append(rank[step:], np.zeros(min(step, len(rank)), np.int64))[:len(rank)]
            rank = np.unique(rank * (len(words) + 1) + following, return_inverse=True)[1]
            known += step
        self.run, self.sizes, self.ends = run, sizes, ends
        #: Where each run starts, the text it is in, and which of the distinct runs it is.
        self.starts = np.flatnonzero(np.arange(len(words)) + run <= ends[text])
        self.text = text[self.starts]
        _, first, self.which = np.unique(rank[self.starts], return_index=True, return_inverse=True)
        #: Hash of each distinct run, the same for all sets of texts.
        self.hashes = np.zeros(len(first), np.uint64)
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
        for i in range(run if len(first) else 0):
            self.hashes = mixed(self.hashes + hashes[words[self.starts[first] + i]])

    def tiles(self) -> np.ndarray:
        """Which starts are needed to cover each text: every `run` words, and the last."""
        end = self.ends[self.text]
        at = self.starts - (end - self.sizes[self.text])
        return (at % self.run == 0) | (self.starts + self.run == end)

    def covered(self, common: np.ndarray) -> list[np.ndarray]:
        """For each text which of its words lie in runs that are `common`."""
        starts = self.starts[common[self.which]] if len(self.starts) else self.starts
        change = np.zeros(int(self.sizes.sum()) + len(self.sizes) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + self.run, -1)
        inside = np.cumsum(change) > 0
        return [inside[e - n:e] for e, n in zip(self.ends, self.sizes)]


def _packed(blocks: list[str], around: list[str]) -> bytes:
    """Blocks of a page, which hold no line breaks, compressed: all pages are shuffled once."""
    return zlib.compress("\n\n".join(["\n".join(blocks), "\n".join(around)]).encode())


def _unpacked(texts: bytes) -> tuple[list[str], list[str]]:
    blocks, _, around = zlib.decompress(texts).decode().partition("\n\n")
    return blocks.split("\n") if blocks else [], around.split("\n") if around else []


def _found_runs(table: pa.Table) -> pa.Table:
    """Distinct runs of a host's pages by the place they stand in, each with as many pages as it takes to count.

    Pages count as one if their text is the same, or their articles' longest block:
    versions of an article differ in details.
    """
    texts: list[str] = []
    places: list[int] = []
    pages: list[int] = []
    for packed, marked in zip(table["texts"].to_pylist(), table["marked"].to_pylist(), strict=True):
        blocks, around = _unpacked(packed)
        own = blocks if marked else [" ".join(blocks)] if blocks else []
        texts += own + around
        places += [ARTICLE if marked else PLAIN] * len(own) + [AROUND] * len(around)
        pages += [xxhash.xxh64_intdigest(max(own, key=len, default=""))] * (len(own) + len(around))
    runs = Runs(texts)
    place = np.array(places, np.int8)[runs.text]
    asked = (place != ARTICLE) | runs.tiles()
    place, which, page = place[asked], runs.which[asked], np.array(pages, np.uint64)[runs.text[asked]]
    order = np.lexsort((page, place, which))
    place, which, page = place[order], which[order], page[order]
    new_run = np.append(True, (which[1:] != which[:-1]) | (place[1:] != place[:-1]))[:len(which)]
    distinct = new_run | np.append(True, page[1:] != page[:-1])[:len(which)]
    place, which, page, new_run = place[distinct], which[distinct], page[distinct], new_run[distinct]
    at = np.arange(len(which))
    on_host = table["pages"][0].as_py() or table.num_rows
    least = np.where(place == ARTICLE, max(MIN_PAGES, -(-on_host // 2)), MIN_PAGES)
    few = at - np.maximum.accumulate(np.where(new_run, at, 0)) < least
    return pa.table({"part": pa.array(np.full(few.sum(), table["part"][0].as_py(), np.int64)),
                     "run": _on_host(runs, table)[which[few]].view(np.int64),
                     "place": place[few], "page": page[few].view(np.int64), "least": least[few]})


def _on_host(runs: Runs, table: pa.Table) -> np.ndarray:
    """Hashes of the distinct runs that differ between hosts."""
    return mixed(runs.hashes + np.array(table["host"][0].as_py(), np.int64).view(np.uint64))


def _without_runs(table: pa.Table, common: pa.Table) -> list[str]:
    """Texts of a host's pages without its boilerplate, the runs in `common`."""
    pages, marked = [_unpacked(t)[0] for t in table["texts"].to_pylist()], table["marked"].to_pylist()
    if not common.num_rows:
        return ["\n\n".join(blocks) for blocks in pages]
    texts = [t for blocks, m in zip(pages, marked) for t in (blocks if m else [" ".join(blocks)] if blocks else [])]
    runs = Runs(texts)
    hashes, place, known = _on_host(runs, table), common["place"].to_numpy(), common["run"].to_numpy().view(np.uint64)
    plain, article = (iter(runs.covered(np.isin(hashes, known[place == p]))) for p in (PLAIN, ARTICLE))
    found = []
    for blocks, m in zip(pages, marked):
        left = []
        if m:
            left = [block for block, gone, _ in zip(blocks, article, plain) if not gone.all()]
        elif blocks:
            next(article)
            keep = iter(~next(plain))
            left = [" ".join([w for w in block.split(" ") if next(keep)]) for block in blocks]
        found.append("\n\n".join(filter(None, left)))
    return found


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
              group_bytes: int = GROUP_BYTES) -> DataFrame:
    """(key, url, text): blocks of each page's main text, joined by empty lines.

    Null and empty pages have the empty text.  Pages without a URL share a host.
    Exact copies of a page count as one page.  Other columns are ignored.
    """
    pages = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"))
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.withColumn("host", F.xxhash64(host))
    kind = pages.schema["key"].dataType.simpleString()

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, marked = [], []
            for page in batch.column("html"):
                left_out: list[str] = []
                found, in_article = page_blocks(page.as_py(), left_out)
                texts.append(_packed(found, [b for b in left_out if b.count(" ") >= RUN - 1]))
                marked.append(in_article)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("url"), batch.column("host"), pa.array(texts, pa.binary()),
                 pa.array(marked, pa.bool_())],
                names=["key", "url", "host", "texts", "marked"])

    def cleaned(table: pa.Table, common: pa.Table) -> pa.Table:
        return pa.table({"key": table["key"], "url": table["url"],
                         "text": pa.array(_without_runs(table, common), pa.string())})

    # Only hosts too large for one suffix array are listed, so the list is short.
    large = (pages.groupBy("host").agg(F.ceil(F.sum(F.octet_length("html")) / group_bytes).alias("parts"),
                                         F.count("*").alias("pages"))
             .where("parts > 1"))
    part = F.pmod(F.xxhash64("key", "url", "texts"), F.coalesce("parts", F.lit(1)))
    grouped = (pages.mapInArrow(parsed, f"key {kind}, url string, host long, texts binary, marked boolean")
               .join(F.broadcast(large), "host", "left")
               .select("key", "url", "host", "texts", "marked", "pages", F.xxhash64("host", part).alias("part")))
    nth = F.dense_rank().over(Window.partitionBy("run", "place").orderBy("page"))

    def pages_with(place: int) -> Column:
        return F.max(F.when(F.col("place") == place, F.col("nth"))).over(Window.partitionBy("run"))

    common = (grouped.groupBy("part")
              .applyInArrow(_found_runs, "part long, run long, place byte, page long, least long")
              .repartition("run").withColumn("nth", nth)
              .select("part", "run", "place", "least", pages_with(PLAIN).alias("plain"),
                      pages_with(AROUND).alias("around"), pages_with(ARTICLE).alias("article"))
              .where(((F.col("place") == PLAIN) & (F.col("plain") >= F.col("least")))
                     | ((F.col("place") == ARTICLE) & (F.col("article") >= F.col("least"))
                        & (F.col("around") >= MIN_PAGES)))
              .select("part", "run", "place").distinct())
    return (grouped.groupBy("part").cogroup(common.groupBy("part"))
            .applyInArrow(cleaned, f"key {kind}, url string, text string")
            .withColumnsRenamed({"key": key, "url": url}))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet"))
    return main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
