"""Main text of web pages by a tree-structured graphical model.

The blocks of a page form a tree, and each is either content or not.  A block's
own features speak for one or the other, and so does the state of its parent.
Sum-product message passing, up the tree and down again, gives every block's
probability of being content given the whole page.  All potentials are
learned from labelled pages by counting.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidewatch.llm.common import read_table, sample_rows

INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strike strong sub sup time tt u var wbr ins del label".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style template noscript head title svg select datalist option button textarea iframe object".split())
#: These hide what follows only if their end tag comes; an option ends with its list or where a block opens.
CLOSED = frozenset("button textarea iframe object svg".split())
#: Tags that can stand in a head; any other tag, or text, ends a head that is still open.
HEAD_TAGS = frozenset("head base basefont bgsound link meta title noscript noframes style script template".split())
#: An opening tag ends what is open of the tags given here.
ENDS = {**dict.fromkeys("p div ul ol dl table h1 h2 h3 h4 h5 h6 article section aside nav header footer form blockquote pre main figure hr".split(), ("p",)),
        "li": ("p", "li"), "dt": ("p", "dt", "dd"), "dd": ("p", "dt", "dd"), "tr": ("p", "td", "th", "tr"), "td": ("p", "td", "th"), "th": ("p", "td", "th")}
SCOPES = frozenset("table ul ol dl article section aside nav header footer main div form blockquote body html".split())
#: Blocks that hold text rather than other blocks follow their parent more closely than others do.
TEXT_TAGS = frozenset("p li h1 h2 h3 h4 h5 h6 td th tr dt dd blockquote pre".split())
#: Least probability of either state below either state.
CHANGE = 0.01
#: Pages to learn from, besides the examples below; their own article, nav and similar tags label them.
SAMPLE_PAGES = 500
CONTENT_TAGS, OTHER_TAGS = frozenset(("article", "main")), frozenset("nav header footer aside form".split())

#: Labelled example pages, made up: blocks with data-main are content, but for what says no inside them; all others are not.
EXAMPLES = (
    '<body><div class="header top"><div class="logo">Site</div><ul class="menu"><li><a>Home</a><li><a>News</a></ul></div><div class="content main" data-main><h1>A title</h1><p>A long first paragraph of the story, with commas, and more.</p><p>Another one follows it, and it ends here.</p></div><div class="sidebar"><h3>Related</h3><ul><li><a>One</a><li><a>Two</a></ul></div><div class="footer copyright">All rights reserved</div></body>',
    '<body><div id="cookie" class="cookie notice banner"><p>We use cookies to improve this site, and you can accept them.</p></div><div class="post entry" data-main><h2>Title</h2><p>Text of the post, which is long enough to read, as posts are.</p><blockquote>A quote</blockquote><ul><li>First point of the list<li>Second point</ul></div><div id="comments" class="comments"><h3>Comments</h3><div class="comment"><p>I liked this story a lot, thank you for it.</p></div><div class="comment reply"><p>So did I, and I read it again.</p></div></div></body>',
    '<body><div class="wrapper page"><div class="nav breadcrumb"><a>Home</a> <a>Here</a></div><div class="story article" data-main><p>The text of an article, with several clauses, and then some.</p><table><tr><td>Name<td>Value</table><pre>code</pre></div><div class="ad advert promo sponsored"><p>Buy this now, it is cheap, and it is good.</p></div><div class="newsletter subscribe signup"><p>Get our letter every week, in your mail.</p></div><div class="share social"><a>Share</a></div></div></body>',
    '<body><header><h1>Site name</h1><nav><ul><li><a>Start</a></ul></nav></header><main data-main><h1>Title</h1><p>Body text of some length, which goes on, and on.</p></main><aside class="widget popular"><p>Most read this week, by our readers.</p></aside><section class="comments discussion"><p>First comment, of a reader, on the text.</p></section><form class="search"><p>Search this site</p></form><footer><p>Contact us, or write a letter.</p></footer></body>',
    '<body><article data-main><header><h1>Title</h1></header><p>The story begins, slowly, on a long day.</p><aside data-main="no"><p>Related stories, from last week.</p></aside><form data-main="no"><p>Your address, to sign up</p></form><p>It goes on, and it ends.</p><div class="ad banner" data-main="no"><p>Buy this, today only.</p></div><nav data-main="no"><ul><li><a>Next page</a></ul></nav><section class="comments" data-main="no"><p>A reader wrote this, below the story.</p></section><footer data-main="no"><p>Filed under news</p></footer></article></body>',
)


_END_TAG = re.compile("</(%s)" % "|".join(sorted(CLOSED)))


@dataclass
class Block:
    """A block element; ``parts`` are its texts and blocks in page order."""

    tag: str
    names: str = ""
    parent: Block | None = None
    main: int | None = None
    parts: list = field(default_factory=list)
    linked: int = 0


#: Values of data-main in labelled pages: without a value it marks content.
_LABELS = {None: 1, "": 1, "no": 0}


class _TreeBuilder(HTMLParser):
    """Builds the tree of blocks; inline elements only leave their text, hidden ones nothing."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Block("html")
        self.hidden: list[str] = []
        self.links = 0
        self.ends: Counter[str] = Counter()

    def read(self, html: str) -> None:
        """Takes in a whole page."""
        self.ends.update(_END_TAG.findall(html.lower()))
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("body", "html"):
            self.hidden = []
            return
        if self.hidden[-1:] == ["head"] and tag not in HEAD_TAGS:
            self.hidden = []
        if tag in VOID:
            if tag in ("br", "hr"):
                self.at.parts.append(" ")
            return
        if tag not in INLINE | HIDDEN:
            while self.hidden[-1:] == ["option"]:
                self.hidden.pop()
        if tag in CLOSED and not self.ends[tag]:
            return
        if self.hidden or tag in HIDDEN:
            if tag in HIDDEN | {"noframes"} and not (tag == "head" and self.hidden):
                self.hidden.append(tag)
            return
        if tag in INLINE:
            self.links += tag == "a"
            return
        ends = ENDS.get(tag, ())
        block = self.at
        while block.parent and (block.tag in ends or block.tag not in SCOPES):
            if block.tag in ends:
                self.at = block.parent
            block = block.parent
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        self.at.parts.append(new := Block(tag, names, self.at, _LABELS.get(dict(attrs).get("data-main", "none"))))
        self.at, self.links = new, 0

    def handle_endtag(self, tag: str) -> None:
        self.ends[tag] -= 1
        if tag in HIDDEN or tag in self.hidden:
            if tag in self.hidden:
                del self.hidden[self.hidden.index(tag):]
            return
        if tag == "a":
            self.links = max(0, self.links - 1)
        block = self.at
        while tag not in INLINE and block.parent:
            if block.tag == tag:
                self.at = block.parent
                return
            block = block.parent

    def handle_data(self, data: str) -> None:
        if self.hidden[-1:] == ["head"] and data.strip(" \t\n\f\r"):
            self.hidden = []
        if not self.hidden:
            self.at.parts.append(data)
            self.at.linked += len(data) * (self.links > 0)


def tree(html: str | None) -> list[Block]:
    """All blocks of a page, parents before their children."""
    builder = _TreeBuilder()
    builder.read(html or "")
    found, at = [builder.root], 0
    while at < len(found):
        found += [p for p in found[at].parts if isinstance(p, Block)]
        at += 1
    return found


def features(block: Block) -> list[str]:
    """What a block shows of itself: tag, words of its class and id, length of its text and share of links in it."""
    own = sum(len(p.strip()) for p in block.parts if isinstance(p, str))
    found = [*([f"tag {block.tag}"] if block.parent else []), *{f"name {n}" for n in re.findall(r"[a-z]{2,}", re.sub(r"([a-z])([A-Z])", r"\1 \2", block.names).lower())}]
    if own:
        found += [f"length {min(own.bit_length(), 10) // 2}", f"links {4 * block.linked // max(own, block.linked)}"]
    return found


class ContentModel:
    """Counts of labelled blocks, and the potentials that follow from them."""

    def __init__(self) -> None:
        self.seen: Counter = Counter()
        self.states = [1.0, 1.0]
        self.pairs = {leaf: [[20.0, 0.5 if leaf else 5.0], [0.5, 20.0]] for leaf in (False, True)}

    def learn(self, blocks: Iterable[Block], states: dict[int, int], weight: float = 1.0) -> None:
        """Counts ``blocks`` whose state (1 content, 0 not) is in ``states`` by their identity."""
        for block in blocks:
            if (state := states.get(id(block))) is None:
                continue
            self.states[state] += weight
            for f in features(block):
                self.seen[f, state] += weight
            if block.parent is not None and id(block.parent) in states:
                self.pairs[block.tag in TEXT_TAGS][states[id(block.parent)]][state] += weight

    def own(self, block: Block) -> tuple[float, float]:
        """Potentials of (not content, content) from the block's features; unseen ones say nothing."""
        odds = 0.0
        for f in features(block):
            a, b = self.seen[f, 0], self.seen[f, 1]
            if a + b:
                odds += math.log((b + 0.5) / (self.states[1] + 1)) - math.log((a + 0.5) / (self.states[0] + 1))
        odds = max(-30.0, min(30.0, odds))
        return 1 / (1 + math.exp(odds)), 1 / (1 + math.exp(-odds))

    def marginals(self, blocks: list[Block]) -> dict[int, float]:
        """Probability of content per block, by messages up to the root and down again."""
        moves = {leaf: [[(1 - 2 * CHANGE) * n / sum(row) + CHANGE for n in row] for row in pairs] for leaf, pairs in self.pairs.items()}
        belief = {id(b): list(self.own(b)) for b in blocks}
        sent: dict[int, tuple[float, float]] = {}
        for b in reversed(blocks[1:]):
            mine, above, move = belief[id(b)], belief[id(b.parent)], moves[b.tag in TEXT_TAGS]
            up = [row[0] * mine[0] + row[1] * mine[1] for row in move]
            sent[id(b)] = up[0] / sum(up), up[1] / sum(up)
            above[0], above[1] = above[0] * sent[id(b)][0], above[1] * sent[id(b)][1]
            total = sum(above) or 1.0
            above[0], above[1] = max(above[0] / total, 1e-200), max(above[1] / total, 1e-200)
        found = {}
        for b in blocks:
            mine = belief[id(b)]
            if b.parent is not None:
                move = moves[b.tag in TEXT_TAGS]
                rest = [belief[id(b.parent)][s] / sent[id(b)][s] for s in (0, 1)]
                down = [rest[0] * move[0][s] + rest[1] * move[1][s] for s in (0, 1)]
                mine[0], mine[1] = mine[0] * down[0], mine[1] * down[1]
            total = sum(mine) or 1.0
            mine[0], mine[1] = max(mine[0] / total, 1e-200), max(mine[1] / total, 1e-200)
            found[id(b)] = mine[1]
        return found


def _spread(blocks: list[Block], own: dict[int, int]) -> dict[int, int]:
    """States of all blocks: their own if given, else that of the nearest labelled block above."""
    states: dict[int, int] = {}
    for b in blocks:
        states[id(b)] = own[id(b)] if id(b) in own else states.get(id(b.parent), 0) if b.parent else 0
    return states


def fit(pages: Iterable[str]) -> ContentModel:
    """A model of the labelled examples and of ``pages``, which label themselves where they use article, nav and the like."""
    model = ContentModel()
    for html in EXAMPLES:
        blocks = tree(html)
        model.learn(blocks, _spread(blocks, {id(b): b.main for b in blocks if b.main is not None}), weight=50.0)
    for html in pages:
        blocks = tree(html)
        own = {id(b): int(b.tag in CONTENT_TAGS) for b in blocks if b.tag in CONTENT_TAGS | OTHER_TAGS}
        if 1 in own.values():
            model.learn(blocks, _spread(blocks, own))
    return model


def main_text(html: str | None, model: ContentModel) -> str:
    """Text of the blocks that are more likely content than not, in page order, with single spaces."""
    blocks = tree(html)
    content = model.marginals(blocks)
    found: list[str] = []
    stack = [iter([blocks[0]])]
    owners: list[Block] = []
    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            found.append(" ")
            if owners:
                owners.pop()
        elif isinstance(part, Block):
            found.append(" ")
            owners.append(part)
            stack.append(iter(part.parts))
        elif content[id(owners[-1])] > 0.5:
            found.append(part)
    return " ".join("".join(found).split())


def extract(pages: DataFrame, model: ContentModel) -> DataFrame:
    """(page_id, url, text) per row of ``pages``; a null or empty page has an empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py(), shared.value) for h in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], texts], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, sf_dir, "pages")
    sample = sample_rows(pages.select("page_id", "html"), "page_id", SAMPLE_PAGES)
    model = fit(r["html"] for r in sample.where("html is not null").select("html").toLocalIterator())
    return extract(pages, model).selectExpr("page_id", "url", "text", "cast(length(text) as bigint) as n_chars")
