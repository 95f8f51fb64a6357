"""Main text of web pages by composite text density.

Every element gets a density: characters per tag, lowered for link text. The element whose
children's densities add up to the most holds the article; the subtree is widened towards the
body while the parent stays denser than the body as a whole. An ``article`` or ``main`` around it is
taken whole. What stands beside it belongs to the article too if it is a heading that the article
lacks, an ``article`` next to an ``article``, or plain text of a similar length.

Forms and elements named like menus, adverts and notices are left out, but only once the whole page
is known: layouts also use such names, and forms, for what surrounds the article. Missing and empty
pages have an empty text; repeated pages are read like any other, and no pages give no rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.tables import read_table

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never part of the article.
SKIPPED = frozenset("head title script style noscript template nav footer aside button select "
                    "textarea iframe object svg canvas audio video menu dialog".split())
# Elements that run inside a line of text; all others start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd "
                   "label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# An opening tag of the first kind ends an open element of the second kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("ul ol dl table article main body section div td th".split())
LANDMARKS = frozenset(("article", "main"))
# Names (class, id, role) that mark notices, adverts, menus and reader comments.
NOISE = re.compile(
    r"(?:^|[\s])(?!has-|with-|no-)(?:[\w]+[-_])*"
    r"(?:ads?|advert(?:s|isement|ising)?|banner|breadcrumbs?|comments?|complementary|contentinfo|"
    r"cookies?|consent|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|"
    r"popup|promo|related|replies|share|sharing|sidebar|social|sponsor(?:ed)?|subscribe|"
    r"toolbar|widget)(?:[-_](?:box|list|area|section|bar|wrap|wrapper|block|container|\d+))*"
    r"(?=$|\s)", re.I)
# Names of texts that can be longer than the article without being it.
LONG_NOISE = re.compile(r"comment|disqus|replies|cookie|consent|advert|sponsor"
                        r"|(?:^|[-_])(?:ads?|promo)(?:$|[-_])")
# Elements of one name that together hold a larger share of the page's text are no noise.
NOISE_SHARE, LONG_NOISE_SHARE = 1 / 3, 0.9
# Text beside the densest subtree belongs to the article from this share of its length.
BESIDE_SHARE = 1 / 4


class Tree(HTMLParser):
    """The elements of a page in page order, and its text in blocks."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.skip = ["html"], [-1], [False]
        self.chars, self.links, self.tags, self.link_tags = [0], [0], [1], [0]
        self.open, self.inline = [0], []
        self.opened = Counter(["html"])  # open elements by tag
        self.seen = set()
        self.block = 0
        self.text: list[tuple[int, int, str]] = []
        # What makes an element look like noise: its names without their numbers, or "form".
        self.noise: dict[int, set[str]] = {}

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
        if tag in INLINE:
            if tag == "a":
                self.inline.append(tag)
            here = self.open[-1]
            self.tags[here] += 1
            self.link_tags[here] += tag == "a"
            return
        self.block += 1
        if tag in VOID or tag in ("html", "body") and tag in self.seen:
            return
        self.seen.add(tag)
        self.inline.clear()
        if self.tag[self.open[-1]] == "p":
            self.close_from(-1)
        ends = ENDS.get(tag, ())
        if any(self.opened[name] for name in ends):
            for depth in range(len(self.open) - 1, 0, -1):
                name = self.tag[self.open[depth]]
                if name in ends:
                    self.close_from(depth)
                    break
                if name in CONTAINERS:
                    break
        if self.tag[self.open[-1]] == "head" and tag not in SKIPPED:
            self.close_from(-1)  # the body starts although the head was never closed
        up = self.open[-1]
        landmark = any(self.opened[name] for name in LANDMARKS)
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        noise = (NOISE.findall(names.lower()) if names and tag not in ("html", "body", "main")
                 else [])
        skip = (self.skip[up] or tag in SKIPPED or tag == "header" and not landmark
                or any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs))
        if not skip and (noise or tag == "form"):
            self.noise[len(self.tag)] = ({name.strip().rstrip("-_0123456789") for name in noise}
                                         | ({"form"} if tag == "form" else set()))
        self.open.append(len(self.tag))
        self.opened[tag] += 1
        self.tag.append(tag)
        self.parent.append(up)
        self.skip.append(skip)
        for counts, first in ((self.chars, 0), (self.links, 0), (self.tags, 1),
                              (self.link_tags, 0)):
            counts.append(first)

    def close_from(self, depth: int) -> None:
        for i in self.open[depth:]:
            self.opened[self.tag[i]] -= 1
        del self.open[depth:]

    def handle_endtag(self, tag):
        if tag in INLINE:
            if tag == "a" and self.inline:
                self.inline.pop()
            return
        self.block += 1
        if not self.opened[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tag[self.open[depth]] == tag:
                self.close_from(depth)
                self.inline.clear()
                return

    def handle_data(self, data):
        here = self.open[-1]
        if not self.skip[here]:
            self.text.append((here, self.block, data))
            size = len(data.strip())
            self.chars[here] += size
            if self.inline:
                self.links[here] += size


def skip_noise(tree: Tree) -> None:
    """Skip forms and elements with a noise name, unless they surround the page's content.

    They do if the elements of that name hold much of the page's text, or if the page's ``main``,
    ``article`` or ``h1`` is inside and there is none with less noise around it. Link text does
    not count, except in forms.
    """
    if not tree.noise:
        return
    n, parent = len(tree.tag), tree.parent
    own = [c - links for c, links in zip(tree.chars, tree.links)]
    chars, plain, end = tree.chars.copy(), own.copy(), list(range(1, n + 1))
    for i in range(n - 1, 0, -1):
        up = parent[i]
        chars[up] += chars[i]
        plain[up] += plain[i]
        end[up] = max(end[up], end[i])
    held, until = Counter(), {}
    for i, names in tree.noise.items():
        for name in names:
            if i >= until.get(name, 0):  # not inside another element of that name
                held[name] += (chars if name == "form" else plain)[i]
                until[name] = end[i]
    layout = {name for name, size in held.items()
              if size > (chars if name == "form" else plain)[0]
              * (LONG_NOISE_SHARE if LONG_NOISE.search(name) else NOISE_SHARE)}
    noise = {i for i, names in tree.noise.items() if not names <= layout}
    for tag in ("main", "article", "h1"):
        marks = [i for i in range(n) if tree.tag[i] == tag and chars[i]]
        if not marks or not noise:
            continue
        around = [0] * n
        for i in range(1, n):
            around[i] = around[parent[i]] + (i in noise)
        if tag == "article":  # not a reader's comment, nor a teaser beside the content
            free = sum(size for size, depth in zip(own, around) if not depth)
            marks = [i for i in marks if not around[i] or i not in noise and plain[i] > free]
        least = min((around[i] for i in marks), default=0)
        cleared = {0, -1}
        for i in marks:
            if around[i] == least:
                while i not in cleared:
                    noise.discard(i)
                    cleared.add(i)
                    i = parent[i]
    for i in range(1, n):
        tree.skip[i] = tree.skip[i] or i in noise or tree.skip[parent[i]]


def densities(tree: Tree) -> list[float]:
    """The composite density of every element; 0 for skipped ones."""
    chars, links, tags, link_tags = tree.chars, tree.links, tree.tags, tree.link_tags
    for i in range(len(chars) - 1, 0, -1):
        if not tree.skip[i]:
            up = tree.parent[i]
            for counts in (chars, links, tags, link_tags):
                counts[up] += counts[i]
    share = links[0] / max(1, chars[0])
    out = []
    for i, c in enumerate(chars):
        if tree.skip[i] or not c:
            out.append(0.0)
            continue
        base = math.log(c / max(1, c - links[i]) * links[i] + share * c + math.e)
        ratio = c / max(1, links[i]) * tags[i] / max(1, link_tags[i])
        out.append(c / tags[i] * math.log(max(ratio, 1.0)) / max(math.log(base), 1.0))
    return out


def article_parts(tree: Tree) -> set[int]:
    """The elements that hold the article: the densest subtree, and what belongs to it beside it."""
    density, parent, n = densities(tree), tree.parent, len(tree.tag)
    sums, heading = [0.0] * n, [tag == "h1" for tag in tree.tag]
    for i in range(n - 1, 0, -1):
        if not tree.skip[i]:
            sums[parent[i]] += density[i]
            heading[parent[i]] = heading[parent[i]] or heading[i]
    best = max(range(n), key=lambda i: (sums[i] or density[i], -i))
    body = next((i for i, tag in enumerate(tree.tag) if tag == "body"), 0)
    while parent[best] > body and density[parent[best]] >= density[body]:
        best = parent[best]
    path = [best]
    while parent[path[-1]] >= 0:
        path.append(parent[path[-1]])
    whole = max((k for k, i in enumerate(path) if tree.tag[i] in LANDMARKS), default=0)
    best, path = path[whole], path[whole:]
    plain = [c - links for c, links in zip(tree.chars, tree.links)]
    parts, below = {best}, dict(zip(path[1:], path))
    for i in range(1, n):
        on_path = below.get(parent[i])
        if on_path is None or i == on_path or not density[i] or 2 * plain[i] < tree.chars[i]:
            continue
        if (heading[i] and not heading[best] or tree.tag[i] == tree.tag[on_path] == "article"
                or plain[i] >= BESIDE_SHARE * plain[best]):
            parts.add(i)
    return parts


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by one line break.

    White space inside a block becomes one space. Empty for a missing or empty page, and for
    one without text outside menus, notices and the like.
    """
    if not html:
        return ""
    tree = Tree()
    tree.feed(html)
    if re.match(r"<[!/?a-zA-Z]", tree.rawdata):
        tree.rawdata = ""  # a comment or tag that the end of the page cuts off
    tree.close()
    skip_noise(tree)
    parts = article_parts(tree)
    kept = [False] * len(tree.tag)
    for i, up in enumerate(tree.parent):
        kept[i] = not tree.skip[i] and (i in parts or up >= 0 and kept[up])
    blocks: dict[int, list[str]] = {}
    for node, block, text in tree.text:
        if kept[node]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(pieces).split()) for pieces in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep``, ``text`` and ``n_chars`` (code points) for every row of ``pages``, in one scan."""
    rows = pages.select(*keep, pages[html].alias("_html"))
    schema = rows.select(*keep).schema.add("text", "string").add("n_chars", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column("_html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(k) for k in keep]
                + [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[*keep, "text", "n_chars"])

    return rows.mapInArrow(run, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    return extract_text(read_table(spark, tables_dir, "pages"), keep=("page_id", "url"))
