"""Main text of web pages by a tree-structured graphical model.

The page's block elements form a tree, and each has a hidden state: main text
or not.  What an element looks like (its tag, the words of its class, id and
role, how much it holds and how much of that is links) depends on its state, and
its state on its parent's.  Both tables are counted from labelled pages.
Sum-product messages up and down the tree then give each element's probability
given the whole page, and the text of the likely ones is kept.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sunledger.llm.labelled_pages import labelled_pages

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
ENDED_BY_SIBLING = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
RAW = "script|style|textarea|title"
HIDDEN = frozenset("noscript template iframe object svg math canvas select button head".split())
FLOW = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)

# A quote counts as one only after "=", as in browsers.
QUOTED = r"(?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+"
_MARKUP = rf"<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>])[^>]*(?:(?<=/)>|>.*?(?:</\1\s*>|\Z))|<(/?)([a-zA-Z][^\s/>]*)(%s)>|<[!?/][^>]*>|([^<]+|<)"
MARKUP = re.compile(_MARKUP % QUOTED, re.S | re.I)
MARKUP_WITHOUT_QUOTES = re.compile(_MARKUP % "[^>]*", re.S | re.I)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

@dataclass
class Block:
    """A block element: its parent's number, what it looks like, and its own text.

    A look that depends on the tag, such as the length of the text, comes with the tag.
    """

    parent: int
    tag: str
    looks: list[tuple[str, str]]
    label: str | None = None
    size: int = 0
    links: int = 0
    runs: list[tuple[int, str]] = field(default_factory=list)


def _tokens(page: str) -> list[tuple[str, ...]]:
    """The page's markup and texts in one pass, whose time grows with the page's length only.

    A tag that the page breaks off in is left out.  Where a quote swallows the end
    of a tag and of the page, quotes don't count from there on.
    """
    whole = page.rfind(">") + 1
    broken = re.compile(r"<[a-zA-Z/!?]").search(page, whole)
    page = page[: broken.start()] if broken else page
    tokens = []
    for token in MARKUP.finditer(page):
        if token[5] == "<" and re.match(r"/?[a-zA-Z]", page[token.end() : token.end() + 2]):
            return tokens + MARKUP_WITHOUT_QUOTES.findall(page, token.start())
        tokens.append(token.groups(""))
    return tokens


def _hidden_parts(tokens: list[tuple[str, ...]]) -> dict[int, tuple[int, bool]]:
    """For each start of a hidden element, where it or else its parent ends, and whether it has an end tag."""
    parts, open_ones, counts = {}, [], Counter()
    for i, (_, end, tag, attributes, _) in enumerate(tokens):
        tag = tag.lower()
        if not tag or tag in VOID:
            continue
        if not end:
            if not attributes.endswith("/"):
                open_ones.append((tag, i))
                counts[tag] += 1
        elif counts[tag]:
            last = None
            while last != tag:
                last, start = open_ones.pop()
                counts[last] -= 1
                if last in HIDDEN:
                    parts[start] = i, last == tag
    return parts | {start: (len(tokens), False) for tag, start in open_ones if tag in HIDDEN}


def read_blocks(page: str) -> list[Block]:
    """The page's block elements in page order, the page itself first; unclosed and stray tags are mended.

    A hidden element without an end tag ends with its parent or where the next
    block starts.  An unclosed head hides nothing, as its own elements do that.
    """
    blocks, open_ones, links, place = [Block(-1, "page", [("", "tag page")])], [0], 0, 0
    tokens, open_tags = _tokens(page), Counter()
    parts, hidden_to, closed = _hidden_parts(tokens), 0, True
    for i, (raw, end, tag, attributes, text) in enumerate(tokens):
        if i < hidden_to and closed:
            continue
        tag = tag.lower()
        if i < hidden_to:
            if end or tag not in FLOW:
                continue
            hidden_to = 0
        here = blocks[open_ones[-1]]
        if text:
            here.runs.append((place, text))
            size = len(text.strip())
            here.size += size
            here.links += size if links else 0
        elif raw or not tag:
            continue
        elif tag in HIDDEN and not end:
            stop, closed = parts.get(i, (i, True))
            hidden_to = stop + 1 if closed else stop if tag != "head" else 0
        elif tag in INLINE:
            links = max(0, links + (-1 if end else 1)) if tag == "a" else links
        elif tag in VOID:
            here.runs.append((place, " "))
        elif end:
            place += 1
            if open_tags[tag]:
                links, last = 0, None
                while last != tag:
                    last = blocks[open_ones.pop()].tag
                    open_tags[last] -= 1
        else:
            place += 1
            links = 0
            while len(open_ones) > 1 and blocks[open_ones[-1]].tag in ("p", *ENDED_BY_SIBLING.get(tag, ())):
                open_tags[blocks[open_ones.pop()].tag] -= 1
            found = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes)} if attributes else {}
            names = " ".join(found.get(k, "") for k in ("class", "id", "role"))
            looks = [("", f"tag {tag}"), *{("", f"name {w}") for w in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())}]
            looks += [(tag, f"in {blocks[open_ones[-1]].tag}"), (tag, f"named {len(looks) > 1}")]
            blocks.append(Block(open_ones[-1], tag, looks, found.get("data-main", blocks[open_ones[-1]].label)))
            open_ones.append(len(blocks) - 1)
            open_tags[tag] += 1
    for block in blocks:
        length = min(2, int(math.log10(block.size))) if block.size else -1
        block.looks.append((block.tag, f"own text {length}"))
    for block in reversed(blocks[1:]):
        blocks[block.parent].size += block.size
        blocks[block.parent].links += block.links
    for block in blocks:
        share = 2 * block.links // block.size if block.size else -1
        block.looks.append((block.tag, f"links {share}"))
    return blocks


@dataclass
class Model:
    """Log probabilities: of a look in states 0 and 1, and, by the parent's tag, of a state after the parent's."""

    looks: dict[tuple[str, str], tuple[float, float]]
    after: dict[str, tuple[tuple[float, float], tuple[float, float]]]


@lru_cache(maxsize=1)
def train() -> Model:
    """Count looks and parent-child states on the labelled pages, with one added to each count."""
    looks, states, pairs = (Counter(), Counter()), Counter(), Counter()
    for page in labelled_pages():
        blocks = read_blocks(page)
        for block in blocks[1:]:
            state = int(block.label or 0)
            states[state] += 1
            above = blocks[block.parent]
            for tag in ("", above.tag):  # all tags together stand for those that no labelled page has
                pairs[tag, int(above.label or 0), state] += 1
            looks[state].update(block.looks)
    among = lambda look, s: looks[s]["", f"tag {look[0]}"] if look[0] else states[s]
    chance = lambda look, s: math.log((looks[s][look] + 1) / (among(look, s) + 2))
    share = lambda tag, p, s: (pairs[tag, p, s] + 1) / (pairs[tag, p, 0] + pairs[tag, p, 1] + 2)
    # A tag's own counts, steadied by ten pairs of the overall kind.
    steady = lambda tag, p, s: math.log((pairs[tag, p, s] + 10 * share("", p, s)) / (pairs[tag, p, 0] + pairs[tag, p, 1] + 10))
    after = {tag: tuple(tuple(steady(tag, p, s) for s in (0, 1)) for p in (0, 1)) for tag in {tag for tag, _, _ in pairs}}
    return Model({look: (chance(look, 0), chance(look, 1)) for look in {*looks[0], *looks[1]}}, after)


def _add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    high, low = (a, b) if a > b else (b, a)
    return high + math.log1p(math.exp(low - high))


def log_odds(blocks: list[Block], model: Model) -> list[float]:
    """Log odds that each block is main text, given the whole page."""
    unseen = (0.0, 0.0)
    afters = [model.after.get(blocks[block.parent].tag, model.after[""]) for block in blocks]
    belief = [[sum(model.looks.get(look, unseen)[s] for look in block.looks) for s in (0, 1)] for block in blocks]
    belief[0] = [0.0, -20.0]  # the page as a whole is not an article
    up = [(0.0, 0.0)] * len(blocks)
    for i in range(len(blocks) - 1, 0, -1):
        own, after = belief[i], afters[i]
        up[i] = tuple(_add(after[p][0] + own[0], after[p][1] + own[1]) for p in (0, 1))
        above = belief[blocks[i].parent]
        above[0] += up[i][0]
        above[1] += up[i][1]
    for i in range(1, len(blocks)):
        above, after = belief[blocks[i].parent], afters[i]
        rest = above[0] - up[i][0], above[1] - up[i][1]
        belief[i] = [belief[i][s] + _add(rest[0] + after[0][s], rest[1] + after[1][s]) for s in (0, 1)]
    return [b[1] - b[0] for b in belief]


def extract(page: str | None) -> str:
    """Main text: blocks in page order, joined by one space, with single spaces inside."""
    if not page:
        return ""
    blocks = read_blocks(page)
    runs: dict[int, list[str]] = {}
    for block, odds in zip(blocks, log_odds(blocks, train())):
        if odds > 0:
            for place, text in block.runs:
                runs.setdefault(place, []).append(text)
    return " ".join(" ".join(html.unescape("".join(runs[place])) for place in sorted(runs)).split())


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` and ``n_chars`` to each row of ``pages``, which has ``html``.

    Null and empty pages, and those without main text, get an empty text.
    Columns that already have one of the two names are replaced.
    """
    own = [c for c in pages.columns if c not in ("text", "n_chars")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(page.as_py()) for page in batch["html"]]
            columns = [*(batch[c] for c in own), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*own, "text", "n_chars"])

    frame = pages.select(*own)
    return frame.mapInArrow(read, frame.selectExpr("*", "'' as text", "0L as n_chars").schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", "n_chars")
