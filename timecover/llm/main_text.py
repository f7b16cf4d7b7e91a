"""The main text of web pages, by tag path ratios.

Every piece of text has a path of tags from the page's root.  Article text
repeats one path with long, punctuated pieces; menus and notices repeat theirs
with short, bare ones.  Text length and punctuation are summed per path, the
ratios are smoothed over the page's order, multiplied, and paths above a
threshold are content.  Article elements are scored by the sum over their text,
and all that reach the threshold are kept.  Elements that by their tag never
hold article text are left out before, and so are those named like another part
of the page, unless they surround the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from timecover.sources.tables import table_path

INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp
    small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("""aside button datalist dialog footer head iframe menu nav noscript object option script select
    style svg template textarea title""".split())
# Words in a class, id or role that name something other than the article.
OTHER_PARTS = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|breadcrumbs?|consent|cookies?|footer|login|masthead|menu|modal|
    nav|navbar|navigation|newsletter|pagination|popup|respond|sidebar|signup|sponsor\w*|subscribe|toolbar)(?:$|[\s_-])""",
                         re.I | re.X)
# Text of readers, which may be longer than the article and have article elements of its own.
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies)(?:$|[\s_-])", re.I)
# Words that name other parts of a page as well as parts of an article: the text's score decides.
UNSURE = re.compile(r"(?:^|[\s_-])(?:banner|notices?|promo\w*|related|share|sharing|social|widget)(?:$|[\s_-])", re.I)
# Names that tell what stands beside an element or is missing there.
BESIDE = re.compile(r"(?<![^\s_-])(?:has|have|no|with|without)[_-][^\s]+", re.I)
MARKS = re.compile(r"[.,;:!?…、。，！？]")
# Elements that hold input fields, or on some sites the whole page.
FIELDS = frozenset(("fieldset", "form"))
TAG_START = re.compile(r"<[a-zA-Z/!?]")
# Share of the best path's score that makes a path content.
THRESHOLD = 0.1
SMOOTHING = np.array([1, 2, 4, 2, 1]) / 10


@dataclass(eq=False)
class Named:
    """An element whose name speaks against it, and the next such element around it."""

    around: Named | None
    kind: re.Pattern
    in_comments: bool
    marks: int = 0
    surrounds: bool = False  # an article element or most of the page's text
    left_out: bool = False  # with all that is in it
    unsure: bool = False  # text in it has to earn its place


@dataclass
class Block:
    """A piece of text with its path of block tags, the article element it lies in (0: none) and its doubtful element.

    A path is the number of its last step in ``Blocks.paths``.
    """

    path: int
    article: int
    named: Named | None
    text: str
    marks: int


def kind_of(tag: str, attrs: list) -> re.Pattern | None:
    """What the element's tag or names speak for, if not for the article."""
    if tag in ("html", "body", "main"):
        return None
    names = BESIDE.sub("", " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")))
    if COMMENTS.search(names):
        return COMMENTS
    if tag in FIELDS:
        return OTHER_PARTS
    return next((k for k in (OTHER_PARTS, UNSURE) if tag != "article" and k.search(names)), None)


class Blocks(HTMLParser):
    """Text blocks of a page in order, without those in elements that never hold article text."""

    def __init__(self, page: str) -> None:
        super().__init__(convert_charrefs=True)
        # Tag, path, hidden, number of the article element around, innermost doubtful element.
        self.open: list[tuple[str, int, bool, int, Named | None]] = []
        self.n_open: Counter[str] = Counter()
        self.paths: dict[tuple[int, str], int] = {}  # number of each path, by the path before its last tag and that tag
        self.found: list[Block] = []
        self.text: list[str] = []
        self.named: list[Named] = []
        self.within = [0]  # for each article element, the main element around it
        self.mains: set[int] = set()
        cut = TAG_START.search(page, page.rfind(">") + 1)
        self.feed(page[:cut.start()] if cut else page)
        self.close()
        self.end_block()

    def around(self) -> tuple[int, bool, int, Named | None]:
        return self.open[-1][1:] if self.open else (0, False, 0, None)

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            path, _, article, named = self.around()
            self.found.append(Block(path, article, named, text, len(MARKS.findall(text))))

    def leave(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all that is open in it; an end without a start is ignored."""
        last = None
        while self.n_open[tag] and last != tag:
            last = self.open.pop()[0]
            self.n_open[last] -= 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.end_block()
            self.leave("p")
            if tag in ("li", "option", "tr", "td", "th", "dt", "dd") and self.open and self.open[-1][0] == tag:
                self.leave(tag)
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        path, hidden, article, named = self.around()
        if tag not in INLINE:
            path = self.paths.setdefault((path, tag), len(self.paths) + 1)
        hidden = hidden or tag in HIDDEN or (tag == "header" and not article) or any(n == "hidden" for n, _ in attrs)
        if kind := kind_of(tag, attrs):
            named = Named(named, kind, kind is COMMENTS or bool(named and named.in_comments))
            self.named.append(named)
        if tag == "main" and not article or tag == "article" and (not article or article in self.mains):
            if named:
                named.surrounds = True
            self.within.append(article)
            article = len(self.within) - 1
            if tag == "main":
                self.mains.add(article)
        self.open.append((tag, path, hidden, article, named))
        self.n_open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.around()[1]:
            self.text.append(data)


def without_other_parts(parsed: Blocks) -> list[Block]:
    """Blocks outside the elements named like other parts.

    Such an element stays if an article element or most of the page's
    punctuated text lies in it, except for comments.
    """
    for block in parsed.found:
        if block.named:
            block.named.marks += block.marks
    for one in reversed(parsed.named):  # inner elements come after those around them
        if one.around:
            one.around.marks += one.marks
            one.around.surrounds |= one.surrounds
    most = sum(b.marks for b in parsed.found if not (b.named and b.named.in_comments)) / 2
    for one in parsed.named:
        one.surrounds |= one.marks > most
        one.left_out = one.in_comments or one.kind is OTHER_PARTS and not one.surrounds
        one.unsure = one.kind is UNSURE and not one.surrounds
        if one.around:
            one.left_out |= one.around.left_out
            one.unsure |= one.around.unsure
    return [b for b in parsed.found if not (b.named and b.named.left_out)]


def block_scores(blocks: list[Block]) -> np.ndarray:
    """For each block, its path's smoothed text length per piece times smoothed punctuation per piece.

    Equal paths in different article or doubtful elements count as different.
    """
    keys = [(b.path, b.article, id(b.named)) for b in blocks]
    paths = {key: k for k, key in enumerate(dict.fromkeys(keys))}
    at = np.array([paths[key] for key in keys])
    pieces = np.bincount(at)
    length = (np.bincount(at, [len(b.text) for b in blocks]) / pieces)[at]
    marks = (np.bincount(at, [1 + b.marks for b in blocks]) / pieces)[at]
    smooth = lambda values: np.convolve(np.pad(values, 2, mode="edge"), SMOOTHING, mode="valid")
    return (np.bincount(at, smooth(length) * smooth(marks)) / pieces)[at]


def main_text(page: str | None) -> str:
    """The article text of one page, blocks joined by an empty line; empty if there is none."""
    parsed = Blocks(page or "")
    blocks = without_other_parts(parsed)
    if not blocks:
        return ""
    scores = block_scores(blocks)
    good = scores >= THRESHOLD * scores.max()
    article = np.array([b.article for b in blocks])
    sums = np.bincount(article, scores, len(parsed.within))
    if sums[1:].max(initial=0) >= sums[0]:
        # All of a chosen element belongs to the article, its headings too, and so does what a main element has beside it.
        chosen = {k for k in range(1, len(sums)) if sums[k] >= THRESHOLD * sums.max()}
        chosen |= {parsed.within[k] for k in chosen} - {0}
        unsure = np.array([b.named is not None and b.named.unsure for b in blocks])
        good = np.isin(article, list(chosen)) & (good | ~unsure)
    return "\n\n".join(b.text for b, keep in zip(blocks, good) if keep)


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every row; null html has empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(page) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(found, pa.string()), pa.array(list(map(len, found)), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, StructType([
        pages.schema["page_id"], pages.schema["url"], StructField("text", StringType()),
        StructField("n_chars", LongType())]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extracted(spark.read.parquet(table_path(data_dir, "pages")))
