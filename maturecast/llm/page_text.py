"""The main text of web pages, by a conditional random field over their blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from maturecast.llm.words import slices

_UNSEEN = frozenset("script style noscript template head title svg iframe object textarea select button".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_ENDS_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_MAIN = frozenset(("article", "main", "role=main"))
_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements and roles that never hold main text.
_ASIDE = frozenset("nav footer aside form role=navigation role=banner role=complementary role=contentinfo role=search role=dialog role=alert".split())
#: Words of classes and ids of what is not main text, even inside an article ...
_ASIDE_WORDS = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu nav navbar
navigation newsletter notice notices pager pagination popup promo promoted promotion related replies reply share sharing sidebar social sponsor sponsored subscribe""".split())
#: ... and words that say no more than where or how it is shown. A name with any other word, such as related-work, tells nothing.
_PLAIN_WORDS = frozenset("""area article articles bar bottom box block button buttons card container content count field form group id inner item items left link links
list page panel post posts reader right row section site slot stories text thread title top unit user widget wrap wrapper""".split())

#: Pages made up for training and labelled by hand: a plus sign marks each block of main text.
EXAMPLES = [
    '<body><header><a href="/">River News</a><p>Daily since 1980</p></header><nav><ul><li><a href="/a">World</a></li><li><a href="/b">Sport</a></li></ul></nav>'
    '<div class="cookie-notice"><p>We use cookies to improve this site.</p></div><article><h1>+Floods recede</h1><p>+The river fell by two metres overnight, and roads opened again.</p>'
    '<div class="ad"><p>Buy boots today, half price.</p></div><p>+Engineers will inspect the bridge on Monday, said the mayor.</p></article>'
    '<section class="comments"><h2>Comments</h2><p>Good to hear that, I live nearby.</p><p>When will the bridge open?</p></section>'
    '<aside class="sidebar"><h3>Most read</h3><ul><li><a href="/c">Rain in May</a></li></ul></aside><footer>&copy; River News</footer></body>',
    '<body><div id="menu"><a href="/">Home</a><a href="/shop">Shop</a></div><main><h1>+How to bake bread</h1><p>+Mix flour, water, salt and yeast, then let the dough rest.</p>'
    '<h2>+Baking</h2><ul><li>+Heat the oven to 230 degrees.</li><li>+Bake for forty minutes.</li></ul><p>+Let it cool before you cut it.</p>'
    '<form class="newsletter"><p>Get new recipes by mail.</p><label>Your address</label></form></main><div class="related"><a href="/x">Rye bread</a><a href="/y">Rolls</a></div>'
    '<div class="footer"><p>Imprint</p><p>Contact</p></div></body>',
    '<body><div class="banner">Summer sale ends soon</div><header><p>My notes</p></header><article class="promo-study"><header><h1>+Three days on the coast</h1></header>'
    '<p>+I walked along the coast for three days, and saw nobody but gulls.</p><blockquote>+The sea is never still.</blockquote>'
    '<p>+On the last evening the wind turned north.</p><div class="share"><a href="/t">Share this</a></div><footer>Filed under walks</footer></article>'
    '<div class="comment"><p>What a lovely walk, thank you for writing it down.</p></div><footer><p>All rights reserved.</p></footer></body>',
    '<body><nav><a href="/">Journal</a></nav><div class="ad">New shoes for every trail.</div><article><h1>+Prices of flats</h1><p>+Prices rose again.</p>'
    '<section class="related-work"><h2>+Related work</h2><p>+Earlier studies looked at single towns only.</p></section>'
    '<table><tr><td>+2019</td><td>+1,200</td></tr><tr><td>+2020</td><td>+1,300</td></tr></table><p>+Short.</p></article><footer>Journal, volume 3<p>Imprint</p></footer></body>',
]


class Block(NamedTuple):
    """Text between two tags that break lines; names of all elements around it, with their roles, classes and ids."""

    text: str
    around: tuple[frozenset[str], ...]
    linked: int


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, frozenset[str]]] = []
        self._text: list[str] = []
        self._linked = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append(Block(text, tuple(names for _, names in self._open), self._linked))
        self._text, self._linked = [], 0

    def _leave_head(self) -> None:
        """Pages may leave out the end of their head; anything to be seen ends it."""
        for depth, (tag, _) in enumerate(self._open):
            if tag == "head":
                del self._open[depth:]
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _HEAD:
            self._leave_head()
        if tag in _INLINE:
            if tag == "br":
                self._text.append(" ")
            elif tag == "a":
                self._open.append((tag, frozenset()))
            return
        self._end_block()
        if tag in _VOID:
            return
        while self._open and (self._open[-1][0] in _ENDS_ITSELF.get(tag, ()) or self._open[-1][0] == "a"):
            self._open.pop()
        named = dict(attrs)
        names = {tag, *(named.get("class") or "").lower().split()}
        names |= {named["id"].lower()} if named.get("id") else set()
        names |= {f"role={named['role'].lower()}"} if named.get("role") else set()
        self._open.append((tag, frozenset(names)))

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE and tag != "a":
            return
        if tag != "a":
            self._end_block()
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth][0] == tag:
                del self._open[depth:]
                return
            if tag == "a":
                return

    def handle_data(self, data: str) -> None:
        if self._open and self._open[-1][0] == "head" and data.strip():
            self._leave_head()
        if not any(tag in _UNSEEN for tag, _ in self._open):
            self._text.append(data)
            if self._open and self._open[-1][0] == "a":
                self._linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_block()


def page_blocks(html: str | None) -> list[Block]:
    """The leaf blocks of a page in order; scripts, styles and controls have none."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    return parser.blocks


def _is_aside(block: Block) -> bool:
    """Whether an element around the block is named as something other than main text."""
    inside = False
    for names in block.around:
        if names & _MAIN:  # an article's own class says what it is about
            inside = True
        elif names & _ASIDE or ("header" in names and not inside):
            return True
        else:
            for name in names:
                words = {word for word in re.split(r"[-_.\d]+", name) if word}
                if words & _ASIDE_WORDS and words <= _ASIDE_WORDS | _PLAIN_WORDS:
                    return True
    return False


def _features(blocks: list[Block], hide_main: bool = False) -> list[list[str]]:
    rows = []
    for place, block in enumerate(blocks):
        names = {name for names in block.around for name in names} - {"html", "body"}
        aside = _is_aside(block)
        if hide_main:
            names -= _MAIN
        own = next((min(n) for n in reversed(block.around) if n), "")
        words = block.text.count(" ") + 1
        rows.append([
            "any", f"own={own}", f"words={min(words.bit_length(), 7)}", f"links={4 * min(block.linked, len(block.text)) // len(block.text)}",
            f"ends={block.text[-1] if block.text[-1] in '.!?:' else 'other'}", f"place={min(place, 3)}",
            *["aside"] * aside, *["main"] * bool(names & _MAIN and not aside), *["free"] * (not aside),
        ])
    return rows


class BlockField:
    """A linear-chain conditional random field with two labels: 0 for other text, 1 for main text."""

    def __init__(self, pages: list[tuple[list[list[str]], list[int]]], steps: int = 150, rate: float = 0.3, decay: float = 0.01):
        seen = Counter(f for rows, _ in pages for row in rows for f in row)
        self._index = {f: i for i, f in enumerate(sorted(seen))}
        self._weights, self._moves = np.zeros((len(self._index), 2)), np.zeros((2, 2))
        longest = max((len(labels) for _, labels in pages), default=0)
        active = [(p, t, self._index[f]) for p, (rows, _) in enumerate(pages) for t, row in enumerate(rows) for f in row]
        page, place, feature = np.array(active, dtype=np.int64).reshape(-1, 3).T
        there, truth = np.zeros((longest, len(pages)), bool), np.zeros((longest, len(pages)), np.int64)
        for p, (_, labels) in enumerate(pages):
            there[: len(labels), p], truth[: len(labels), p] = True, labels
        squares = [np.full(self._weights.shape, 1e-8), np.full((2, 2), 1e-8)]
        cell = place * len(pages) + page
        wanted = np.eye(2)[truth] * there[..., None]
        moved = np.einsum("tpi,tpj->ij", wanted[:-1], wanted[1:])
        for _ in range(steps if pages else 0):
            scores = np.stack([np.bincount(cell, w[feature], there.size) for w in self._weights.T], axis=1).reshape(*there.shape, 2)
            near, pairs = self._marginals(scores, there)
            miss = (wanted - near).reshape(-1, 2)
            slopes = np.stack([np.bincount(feature, m[cell], len(self._index)) for m in miss.T], axis=1)
            for weights, slope, square in ((self._weights, slopes, squares[0]), (self._moves, moved - pairs, squares[1])):
                slope = slope / len(pages) - decay * weights
                square += slope**2
                weights += rate * slope / np.sqrt(square)

    def _marginals(self, scores: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each label at each place of each page, and how often each pair of neighbouring labels is expected."""
        factors, moves = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(self._moves - self._moves.max())
        ahead, behind = factors.copy(), np.ones_like(factors)
        for t in range(1, len(there)):
            ahead[t] *= ahead[t - 1] @ moves
            ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
        for t in range(len(there) - 2, -1, -1):
            reach = (factors[t + 1] * behind[t + 1]) @ moves.T
            behind[t] = np.where(there[t + 1, :, None], reach / reach.sum(axis=1, keepdims=True), 1)
        near = ahead * behind
        after = factors[1:] * behind[1:]
        total = np.einsum("tpi,ij,tpj->tp", ahead[:-1], moves, after, optimize=True)
        pairs = np.einsum("tpi,tpj->ij", ahead[:-1] * (there[1:] / total)[..., None], after) * moves
        return near / near.sum(axis=2, keepdims=True) * there[..., None], pairs

    def decode(self, rows: list[list[str]]) -> list[int]:
        """The likeliest labels of a page's blocks, by Viterbi's method."""
        index, weights, (stay, turn) = self._index, self._weights, self._moves.tolist()
        best, came = (0.0, 0.0), []
        for row in rows:
            zero, one = weights[[index[f] for f in row if f in index]].sum(axis=0).tolist()
            to_zero, to_one = (best[0] + stay[0], best[1] + turn[0]), (best[0] + stay[1], best[1] + turn[1])
            came.append((int(to_zero[1] > to_zero[0]), int(to_one[1] > to_one[0])))
            best = (max(to_zero) + zero, max(to_one) + one)
        labels, label = [], int(best[1] > best[0])
        for back in reversed(came):
            labels.append(label)
            label = back[label]
        return labels[::-1]


def learn_pages(pages: Iterable[str] = EXAMPLES) -> BlockField:
    """Train on whole pages in which a plus sign marks each block of main text.

    Each page is seen twice, once without the names of its article, so the model
    also knows articles by what is around them and in them.
    """
    seen = []
    for html in pages:
        marked = page_blocks(html)
        labels = [int(block.text.startswith("+")) for block in marked]
        blocks = [block._replace(text=block.text.removeprefix("+")) for block in marked]
        seen += [(_features(blocks), labels), (_features(blocks, hide_main=True), labels)]
    return BlockField(seen)


def _extract(model: BlockField):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = []
            for html in part.column("html").to_pylist():
                blocks = page_blocks(html)
                texts.append(" ".join(b.text for b, label in zip(blocks, model.decode(_features(blocks)), strict=True) if label))
            names = [c for c in part.schema.names if c != "html"]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(texts, pa.string())], [*names, "text"])

    return run


def extract_main_text(pages: DataFrame, examples: Iterable[str] = EXAMPLES) -> DataFrame:
    """Replace ``html`` in ``pages`` by ``text``, the page's main text.

    A page is cut into leaf blocks. A conditional random field, trained on the
    labelled ``examples``, labels them from the elements around each block and from its
    text, and the blocks labelled as main text are joined by a space. Null, empty and blank pages have an empty text. An existing
    column ``text`` is replaced.
    """
    pages = pages.drop("text")
    kept = [c for c in pages.columns if c != "html"]
    schema = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in kept)
    return pages.select(*kept, "html").mapInArrow(_extract(learn_pages(examples)), f"{schema}, text string")


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of each page and its length."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
