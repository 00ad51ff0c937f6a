"""Main text of web pages: the contiguous run of words and tags with the greatest score.

Words add to the score and tags take from it. How much depends on where they stand: the
weights are log-odds counted on labelled pages, which are those whose authors marked the main
text with one ``<article>`` or ``<main>`` element. A linear scan finds the best region of a
page; the marks themselves carry no weight, so pages without them are cut the same way.

Menus, forms, notices and the like are left out of that region. But a form or an element with such
a name may also wrap the whole page, so each is first scanned on its own: one whose text far
outweighs the text around it counts as an ordinary element.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre section summary table"
    " tbody td tfoot th thead title tr ul".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be missing: the next block ends them.
LOOSE = frozenset("dd dt li option p td th tr".split())
#: Elements whose text is not shown on the page.
HIDDEN = frozenset("iframe template title".split())
#: Elements that seldom hold main text.
ASIDE = frozenset("aside button dialog fieldset footer form head header menu nav noscript object select svg".split())
#: Words in a class, id or role that mark notices, adverts, menus and reader comments.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer menu nav navbar navigation newsletter notice notices pagination popup"
    " promo promoted related replies share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Elements whose content is no text.
RAW = "script|style|textarea|xmp"
MARKS = frozenset(["article", "main"])

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>]).*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^\"'>])*+)>|<[a-z/!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
#: Letters and punctuation of scripts that put no spaces between words: Thai to Burmese, Khmer, kana, Chinese.
UNSPACED = re.compile(
    "[\u0e00-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u2e80-\u2fdf\u3001-\u312f\u31a0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
    "\uf900-\ufaff\uff01-\uff0f\uff1a-\uff1f\uff61-\uff9f\U00020000-\U0003ffff]+"
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: The weight of a word and of a tag before any page is seen.
PRIOR = {"word": 1.0, "tag": -0.5}
#: Text in an element of ``ASIDE`` or ``ASIDE_NAMES`` is main text if it scores so many times what the text around it does.
OUTWEIGHS = 4
#: How many pages teach the weights, at most.
SAMPLE = 2000


def word_count(text: str) -> int:
    """How many words white space leaves in the HTML ``text``; in scripts without spaces, two letters count as one."""
    text = html.unescape(text)
    letters = 0 if text.isascii() else sum(map(len, UNSPACED.findall(text)))
    return len((UNSPACED.sub(" ", text) if letters else text).split()) + (letters + 1) // 2


def _aside(name: str, attributes: str, marked: bool) -> bool:
    if name in ASIDE and not (marked and name == "header"):  # the main text's own header has its headline
        return True
    if not attributes or name in ("html", "body") or name in MARKS:
        return False
    found = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower()
    return bool(found) and not ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", found))


def pieces(page: str) -> tuple[list[tuple[str, str, str, int, bool]], list[int]]:
    """The shown part of the page in order as ``(kind, where, text, aside, marked)``, and how its asides are nested.

    ``kind`` is ``tag`` or ``word``; ``where`` names the tag, or the innermost block and whether it
    stands in a link. ``aside`` is the number of the innermost element around it that seldom holds
    main text, 0 if there is none; the list has the number of the next such element around each.
    ``marked`` tells that it lies in an element that its author marked as the main text.
    """
    # Of each open element: its name, the innermost block, whether it lies in a link, its aside (-1 if hidden), and marked.
    stack: list[tuple[str, str, bool, int, bool]] = [("", "", False, 0, False)]
    opened: Counter[str] = Counter()
    items: list[tuple[str, str, str, int, bool]] = []
    outer = [0]
    last = 0

    def text(until: int) -> None:
        _, block, link, aside, marked = stack[-1]
        if until > last and aside >= 0:
            items.append(("word", f"{block} a" if link else block, page[last:until], aside, marked))

    def close() -> None:
        opened[stack.pop()[0]] -= 1

    for found in TOKEN.finditer(page):
        text(found.start())
        last = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        if found[2]:
            if opened[name]:
                while stack[-1][0] != name:
                    close()
                close()
        else:
            if name in BLOCKS:
                while stack[-1][0] and (stack[-1][0] not in BLOCKS or stack[-1][0] == "p" or stack[-1][0] == name in LOOSE):
                    close()
            if name not in VOID and not found[4].endswith("/"):
                _, block, link, aside, marked = stack[-1]
                block = name if name in BLOCKS and name not in MARKS else block
                if name in HIDDEN:
                    aside = -1
                elif aside >= 0 and _aside(name, found[4], marked):
                    outer.append(aside)
                    aside = len(outer) - 1
                stack.append((name, block, link or name == "a", aside, marked or name in MARKS))
                opened[name] += 1
        if stack[-1][3] >= 0:
            items.append(("tag", name, "", stack[-1][3], stack[-1][4]))
    text(len(page))
    return items, outer


def _around(aside: int, outer: list[int]) -> set[int]:
    """``aside`` and all that it lies in."""
    found = {0}
    while aside:
        found.add(aside)
        aside = outer[aside]
    return found


def _best(scores: Iterable[float]) -> tuple[float, int, int]:
    """The greatest sum of consecutive scores, and where it starts and ends."""
    best, region, score, start = 0.0, (0, 0), 0.0, 0
    for i, each in enumerate(scores):
        if score <= 0:
            score, start = 0.0, i
        score += each
        if score > best:
            best, region = score, (start, i + 1)
    return best, *region


def _wrappers(scored: Iterable[tuple[int, float]], outer: list[int]) -> set[int]:
    """The asides around the main text, from the aside and score of each piece; always with 0, the page itself."""
    own: list[list[float]] = [[] for _ in outer]
    for aside, score in scored:
        own[aside].append(score)
    # Of each aside: the score of the best text in it, and the aside which that text stands in.
    inner = [(0.0, 0)] * len(outer)
    for k in range(len(outer) - 1, -1, -1):
        score = _best(own[k])[0]
        inner[k] = inner[k] if inner[k][0] > OUTWEIGHS * score else (score, k)
        if k and inner[k][0] >= inner[outer[k]][0]:
            inner[outer[k]] = inner[k]
    return _around(inner[0][1], outer)


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text of the best region of ``page``: its blocks in order, one to a line.

    White space inside a block becomes one space. What lies in menus, forms, notices and the like
    is left out, unless hardly any text lies outside. An empty or null page, or one without a word, gives an empty text.
    """
    pieced, outer = pieces(page or "")
    items = [
        (kind, where, text, aside, weights.get(f"{kind} {where}", PRIOR[kind]) * (word_count(text) if kind == "word" else 1))
        for kind, where, text, aside, _ in pieced
    ]
    if len(outer) > 1:
        kept = _wrappers(((item[3], item[4]) for item in items), outer)
        items = [item for item in items if item[3] in kept]
    _, start, end = _best(item[4] for item in items)
    blocks, block = [], []
    for kind, where, text, _, _ in items[start:end]:
        if kind == "word":
            block.append(text)
        elif where == "br":
            block.append(" ")
        elif where in BLOCKS:
            blocks.append("".join(block))
            block = []
    blocks.append("".join(block))
    lines = (" ".join(html.unescape(b).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def learn_weights(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", sample: int = SAMPLE) -> dict:
    """Weights by place, counted on at most ``sample`` pages that mark their own main text.

    A word's weight is the log-odds of its place holding main text; a tag's is how much more
    often it stands outside than inside, and never above zero. Places seen fewer than five times, and all of
    them if no page is marked, keep the weights in ``PRIOR``.
    """
    marked = pages.where(F.col(html_col).rlike("(?i)<(article|main)[ >]")).select(F.col(id_col).alias("id"))
    chosen = marked.orderBy(F.xxhash64("id"), "id").limit(sample)
    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html")).join(F.broadcast(chosen), "id", "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[int]] = {}
        for batch in batches:
            for page in batch.column("html").to_pylist():
                items, outer = pieces(page or "")
                # A form around the marked text is no aside; readers' comments can be marked too, but lie deeper.
                depth = [0]
                for k in outer[1:]:
                    depth.append(depth[k] + 1)
                kept = _around(min({item[3] for item in items if item[4]}, key=lambda k: (depth[k], k), default=0), outer)
                for kind, where, text, aside, inside in items:
                    if aside in kept:
                        n = word_count(text) if kind == "word" else 1
                        seen.setdefault(f"{kind} {where}", [0, 0])[inside] += n
        yield pa.RecordBatch.from_pylist(
            [{"place": k, "outside": v[0], "inside": v[1]} for k, v in seen.items()],
            pa.schema([("place", pa.string()), ("outside", pa.int64()), ("inside", pa.int64())]),
        )

    counts = rows.mapInArrow(count, "place string, outside long, inside long").groupBy("place")
    weights = {}
    for place, outside, inside in counts.agg(F.sum("outside"), F.sum("inside")).collect():
        if outside + inside >= 5 and place.split(" ")[1] not in MARKS:
            odds = math.log((inside + 1) / (outside + 1))
            weights[place] = max(-4.0, min(1.0, odds)) if place.startswith("word") else max(-4.0, min(-0.1, odds - 1))
    return weights


def main_text_column(page: Column, weights: dict[str, float]) -> Column:
    """The main text of the HTML in ``page``, never null."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), weights) for p in pages], pa.string())

    return extracted(page)


def extract(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", sample: int = SAMPLE) -> DataFrame:
    """``pages`` with only the id, the url and the main ``text`` of every row (empty if it has none)."""
    weights = learn_weights(pages, id_col, html_col, sample)
    return pages.select(id_col, "url", main_text_column(F.col(html_col), weights).alias("text"))
