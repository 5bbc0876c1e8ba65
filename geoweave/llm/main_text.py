"""Main text of web pages.

A page is cut into flat text blocks. Each block is described by the word counts and link densities
of itself and its neighbours, by its form (heading, sentence) and by the kind of element around it; a
decision tree trained on a few labelled pages tells article blocks from menus, notices, adverts, footers and reader comments.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose text is never shown or belongs to a control.
HIDDEN = frozenset("head title script style noscript template svg math button select textarea option iframe object audio video canvas".split())
#: Elements inside a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ASIDE = frozenset("nav aside footer form dialog menu".split())
ARTICLE = frozenset("article main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: What a sentence ends with, before closing quotes and brackets.
SENTENCE_ENDS = tuple(".!?:;…。！？।؟")
#: Elements that hold the article itself, whatever their names say about what is beside it.
AROUND_ALL = frozenset("html body main article".split())
#: Words that tell what an element is for, as a whole class, id or role or together with ``PLACE_WORDS`` only.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer form menu modal nav navbar navigation newsletter notice notices popup promo promoted "
    "related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: ``site-footer`` and ``comments-list`` name an element's purpose, ``no-sidebar`` and ``with-nav`` the layout around it.
PLACE_WORDS = frozenset(
    "area author bar block body bottom box button buttons container count entry global inner item items link links list main message meta outer overlay "
    "post posts primary replies reply secondary section signup site slot text thread title top unit user wrap wrapper".split()
)
#: Label of each block of the sample pages: ``+`` belongs to the main text, ``-`` does not.
SAMPLE_PAGES = (
    "<nav><a>-Home</a> <a>News</a></nav><div class=ad>-Buy one of these fine new lamps today</div><article><h1>+Storm hits the coast</h1>"
    "<p>+A storm reached the coast on Monday and closed the harbour for the day.</p><p>+Yes.</p></article><footer>-All rights reserved by us</footer>",
    "<header><a>-Start</a></header><div><h1>+Growing beans at home</h1><p>+Beans need sun, water and a pole that is about two metres high to climb on.</p>"
    "<p>+Sow them in May when the soil is warm, three to a pole, and keep them damp until they come up.</p></div><div>-<a>Older posts</a> <a>Newer posts</a></div>",
    "<div><a>-One</a> <a>Two</a> <a>Three</a></div><div>+The council met on Tuesday to talk about the new bridge, which will cost more than planned and open later.</div>"
    "<div>+Work begins in spring, said the mayor, and will take the better part of two years to finish.</div><div>-Terms and privacy</div>",
    "<main><p>+Short note.</p><p>+It was late.</p><aside>-More stories from this author that you may like to read</aside><p>+They went home.</p></main>"
    "<section class=comments><p>-I do not agree with this at all, the writer has clearly never been to the place in question.</p><p>-Me neither.</p></section>",
    "<div class='cookie notice'>-We use cookies to give you the best experience on this site and for statistics.</div><ul><li><a>-Shop</a></li><li><a>-Cart</a></li></ul>"
    "<p>+The museum shows forty paintings that were found in an attic last year, most of them by one hand.</p>"
    "<h2>+Opening hours</h2><p>+It is open every day except Monday, from ten in the morning until six in the evening.</p><p>-<a>Back to top</a></p>",
    "<article><h1>+Bread</h1><p>+Mix.</p><p>+Wait an hour.</p><p>+See <a>our oven guide</a></p><form>-Enter your address to get our weekly letter by mail</form><p>+Bake.</p></article>"
    "<div class=sidebar><p>-The ten best cakes that you can bake in less than an hour with what is in the house</p></div>",
    # Main text up to the end of the page, inside an article and without one.
    "<nav><a>-Home</a></nav><article><h1><a>+The last ferry</a></h1><p>+It left at nine and nobody was on board but the crew and a dog.</p><p><a>+Read the full report</a></p><p>+It sank</p></article>",
    "<article><p>+She read the letter twice, put it back into the drawer and went out to feed the hens.</p><p>+Fin</p></article>",
    "<main><h2>+Sources</h2><ul><li><a>+Town archive</a></li><li><a>+Letters of the harbour master to his brother</a></li></ul></main>",
    "<div><a>-Start</a> <a>Archive</a></div><h1><a>+A walk in the hills</a></h1><p>+We set out before dawn and reached the hut when the sun was already high above the lake.</p><p>+Then we slept.</p>",
    "<div><a>-Start</a> <a>Archive</a></div><h2>+Snow</h2><p>+Snow fell on the upper villages all night long and the road over the pass stays closed until further notice</p>",
    "<h1>+Pancakes</h1><p>+You need only three things, and most people have them in the house on any given day.</p><ul><li>+flour</li><li>+eggs</li><li>+milk</li></ul>",
    "<h1>+Night train</h1><p>+The train stood still for an hour.</p><p>+Nobody said a word until the lights came back and the conductor walked through with a torch.</p>",
    "<p>+It rained for most of the week, and the tents never dried.</p><p>+On the last day we packed everything wet and drove home without stopping once.</p>",
    "<h1>+The harbour</h1><p>+The harbour was dug by hand some three hundred years ago, and it took the town two generations to pay for it.</p><h2>+How it was built</h2>"
    "<p>+Men with spades stood in the mud at low tide, and when the water came back they went home to sleep until the next one.</p><h2>+What is left of it</h2><p>+One wall.</p>",
    "<h1><a>+Owls</a></h1><p>+Owls hunt at night, and their feathers are so soft that a mouse hears nothing until it is too late.</p>"
    "<p>+by day they sit close to the trunk of an old tree where hardly anyone who walks past will ever notice them</p>",
    # Pages of a single block.
    "<p>+The library is closed this week because the roof has to be mended after the storm.</p>",
    "<p>+We have moved.</p>",
    "<article>+Gone fishing</article>",
    "+notes from the meeting of the garden club about the new greenhouse and who will water it in summer",
    "<div><a>-Log in</a></div>",
    # What follows the main text outside a footer.
    "<p>+The bridge opens on Friday, a year later than planned, and the ferry will stop running in the same week.</p><h3><a>-Ferry prices rise again</a></h3><h3><a>-New mayor elected</a></h3><div>-Imprint</div>",
    "<p>+The old mill has found a buyer who wants to grind flour there again from next autumn on.</p><ul><li><a>-Ten tips for a better garden this summer</a></li><li><a>-Why the swimming pool had to close its doors</a></li></ul>",
    "<p>+The choir sings in the town hall on Sunday, and everyone who likes old songs is welcome to join in.</p><div>-About this site</div>",
    "<p>+The shop shuts at noon today.</p><div>-Privacy settings</div>",
    "<p>+The lake froze over in the night, and by noon half the town was on it.</p><div>-Contact and imprint</div>",
    "<p>+The well is dry.</p><p><a>-All news</a></p><div>-Our terms of use</div>",
    # A linked line in the middle of the text, then its last sentence.
    "<p>+The plans are on show in the town hall until the end of the month.</p><h2><a>+The plans</a></h2><p>+Anyone may comment on them.</p>",
    "<h1><a>+Frost</a></h1><p>+Cover the roses tonight.</p>",
    # Unfinished last lines.
    "<p>+The boat came in late and the men on the pier had long gone home to their families.</p><p>+so the crew tied it up themselves and slept on board until the sun came up over the bay</p>",
    "<p>+The road is closed.</p><p>+drivers have to take the long way round through the valley until the bridge has been checked</p>",
)


def names_aside(name: str) -> bool:
    """Whether a class, id or role says that its element is not part of the main text."""
    parts = set(re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower()))
    return bool(parts & ASIDE_WORDS) and parts <= ASIDE_WORDS | PLACE_WORDS


@dataclass
class Block:
    text: str
    words: int
    linked: int
    region: int  # 1 inside an article, -1 inside what surrounds one, else 0
    heading: bool

    @property
    def density(self) -> float:
        return self.linked / self.words

    @property
    def sentence(self) -> bool:
        return self.text.rstrip("\"'”’»)]").endswith(SENTENCE_ENDS)


@dataclass
class _Open:
    tag: str
    region: int
    hidden: bool


class BlockParser(HTMLParser):
    """Cuts a page into blocks; elements that are never closed end with the one around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.parts: list[tuple[str, bool]] = []
        self.open: list[_Open] = [_Open("", 0, False)]
        self.count: Counter[str] = Counter()
        self.link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.link = True
        if tag in INLINE:
            if tag == "br":
                self.parts.append((" ", False))
            return
        self._end_block()
        if tag in VOID:
            return
        around = self.open[-1]
        aside = tag not in AROUND_ALL and any(names_aside(name) for k, v in attrs if k in ("class", "id", "role") and v for name in v.split())
        region = around.region
        if tag in ASIDE or aside or tag == "header" and region != 1:
            region = -1
        elif tag in ARTICLE and region != -1:
            region = 1
        self.open.append(_Open(tag, region, around.hidden or tag in HIDDEN))
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = False
        if tag in INLINE:
            return
        self._end_block()
        while self.count[tag]:
            last = self.open.pop().tag
            self.count[last] -= 1
            if last == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self.parts.append((data, self.link))

    def _end_block(self) -> None:
        text = " ".join("".join(p for p, _ in self.parts).split())
        if text:
            linked = sum(len(p.split()) for p, link in self.parts if link)
            words = text.count(" ") + 1
            self.blocks.append(Block(text, words, min(linked, words), self.open[-1].region, self.open[-1].tag in HEADINGS))
        self.parts.clear()
        self.link = False

    def close(self) -> None:
        if re.fullmatch("</?[a-zA-Z][^>]*", self.rawdata):  # a tag that the page's end cuts off
            self.rawdata = ""
        super().close()
        self._end_block()


def cut(html: str) -> list[Block]:
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks


def features(blocks: list[Block]) -> np.ndarray:
    """A row for each block: region and form, then words and link density of it, the one before and the one after."""
    own = np.array([(b.words, b.density) for b in blocks], dtype=float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    return np.hstack([
        np.array([(b.region, b.heading, b.sentence) for b in blocks], dtype=float).reshape(-1, 3), own,
        np.vstack([edge, own[:-1]])[: len(own)], np.vstack([own[1:], edge])[: len(own)],
    ])


@dataclass
class Tree:
    """A decision tree: a leaf has a label, any other node a column, a threshold and two branches."""

    label: bool
    column: int = -1
    threshold: float = 0.0
    branches: tuple[Tree, Tree] | None = field(default=None)

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.branches is None:
            return np.full(len(x), self.label)
        low = x[:, self.column] <= self.threshold
        out = np.empty(len(x), dtype=bool)
        out[low], out[~low] = self.branches[0].predict(x[low]), self.branches[1].predict(x[~low])
        return out


def grow(x: np.ndarray, y: np.ndarray, depth: int = 5) -> Tree:
    """Splits where the Gini impurity falls most; between equal splits, at the first column."""
    leaf = Tree(bool(y.mean() >= 0.5))
    if not depth or y.all() or not y.any():
        return leaf
    best = None
    for column in range(x.shape[1]):
        values = np.unique(x[:, column])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = x[:, column] <= threshold
            impurity = sum(side.sum() * y[side].mean() * (1 - y[side].mean()) for side in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, column, threshold, low
    if best is None:
        return leaf
    _, column, threshold, low = best
    return Tree(leaf.label, column, threshold, (grow(x[low], y[low], depth - 1), grow(x[~low], y[~low], depth - 1)))


def train(pages: tuple[str, ...] = SAMPLE_PAGES) -> Tree:
    """A tree for pages whose blocks begin with ``+`` (main text) or ``-``.

    Its first splits are by region, so that what holds for pages without an article element leaves
    nothing out of one.
    """
    labelled = [cut(page) for page in pages]
    x = np.vstack([features(blocks) for blocks in labelled])
    y = np.array([b.text.startswith("+") for blocks in labelled for b in blocks])
    around, unknown, inside = (grow(x[x[:, 0] == region], y[x[:, 0] == region]) for region in (-1, 0, 1))
    return Tree(True, 0, -0.5, (around, Tree(True, 0, 0.5, (unknown, inside))))


def main_text(html: str, tree: Tree) -> str:
    """The page's main text: its blocks in page order, joined by spaces."""
    blocks = cut(html)
    chosen = tree.predict(features(blocks)) if blocks else ()
    return " ".join(b.text for b, main in zip(blocks, chosen, strict=True) if main)


def extract(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``keep`` columns of every row with its main ``text`` and ``n_chars``.

    The whole page is read; a NULL page has an empty text.
    """
    rows = pages.select(*keep, F.col(html_col).cast("binary").alias("_html"))
    schema = rows.drop("_html").withColumns({"text": F.lit(""), "n_chars": F.lit(0).cast("long")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = train()
        for batch in batches:
            texts = [main_text((h.as_py() or b"").decode("utf-8", "replace"), tree) for h in batch.column("_html")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=schema.names,
            )

    return rows.mapInArrow(run, schema)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(spark.read.parquet(f"{base_dir}/pages.parquet"))
