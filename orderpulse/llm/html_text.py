"""Main text of web pages by two passes of block rules.

A page is cut into blocks of text. The first pass labels each block by what
holds it (menus, adverts, forms and the like are never article text), by how
much of it is links, by its length and by its share of stop words. Blocks too
short to tell stay open; in the second pass they take the label of their
nearest neighbours that were decided by their own text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.tables import few_at_a_time, read_table

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<rest>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*?)(?:>|\Z)",
    re.S,
)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""\shidden(?=[\s=/>]|\Z)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
# Elements whose content is never shown as text of the page.
SKIPPED = frozenset("script style noscript template textarea title svg math iframe object select".split())
# Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Those that can hold other blocks.
HOLDERS = BLOCKS - frozenset("p h1 h2 h3 h4 h5 h6 hr".split())
BOILERPLATE = frozenset("nav aside footer form menu dialog".split())
# Words in a class, id or role that tell of page furniture.
FURNITURE = frozenset(
    "ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice notification popup promo promotion related replies "
    "reply search share sharing sidebar skip social sponsor sponsored subscribe toolbar widget".split()
)
# Those of them that articles beside the page's own one may have.
ASIDES = frozenset("comment comments related replies reply".split())
# Names such as no-sidebar tell of the layout of what is around.
LAYOUT = re.compile(r"(?<![\w-])(?:no|has|with|without)[-_][\w-]+")
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a about an and are as at be been but by can for from had has have he her his i if in is it its more not of on or our she so that "
    "the their there they this to was we were what when which who will with you "
    "als am auch auf aus bei das dem den der des die durch ein eine einem einen einer es für hat ich im ist mit nach nicht noch nur oder "
    "sich sie sind so über um und von vor war wie wird zu zum zur "
    "au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour qu que qui sa se "
    "ses son sont sur un une vous "
    "al con como del el ella era es esta este ha las lo los más me muy no o para pero por se si sin su sus también una y ya".split()
)
SHORT, LONG = 70, 200
LINKED, STOPS = 0.33, 0.3
# No paragraph of a page in another language has so many.
FOREIGN = 0.1
GOOD, OPEN, BAD = 1, 0, -1


class _Page:
    """Blocks of one page: text, characters in links, container and its kind."""

    def __init__(self) -> None:
        self.blocks: list[tuple[str, int, tuple[int, ...], int]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = 0
        # Elements around the open link, and whether the open block is furniture by itself.
        self.link_depth, self.marked = 0, False
        # Open elements: tag, the furniture it lies in, and the article it lies in (0: none).
        self.stack: list[tuple[str, tuple[int, ...], int]] = [("", (), 0)]
        self.articles = self.furniture = 0
        # Furniture that may turn out to wrap the page, forms among it, and what holds the first of each telling element.
        self.wrappers: set[int] = set()
        self.forms: set[int] = set()
        self.around: dict[str, tuple[int, ...]] = {}

    def text(self, raw: str) -> None:
        self.parts.append(raw)
        if self.in_link:
            self.linked += len(raw.strip())

    def close_block(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            _, furniture, article = self.stack[-1]
            if self.marked:
                self.furniture += 1
                furniture = (*furniture, self.furniture)
            self.blocks.append((text, self.linked, furniture, article))
        self.parts, self.linked, self.marked = [], 0, False

    def open(self, tag: str, rest: str) -> None:
        _, furniture, article = self.stack[-1]
        names = _names(rest)
        named = bool(names & FURNITURE)
        if tag == "main" or tag == "article" and not names & ASIDES:
            self.around.setdefault(tag, furniture)
        if tag in ("html", "body"):
            found = sure = False
        else:
            sure = tag in BOILERPLATE - {"form"} or bool(HIDDEN.search(rest)) or (tag == "header" and not article)
            # An article within another is a comment or a teaser if it is named so.
            found = sure or tag == "form" or (named and tag != "main" and (tag != "article" or article > 0))
        if found:
            self.furniture += 1
            furniture = (*furniture, self.furniture)
            if not sure:
                self.wrappers.add(self.furniture)
                if tag == "form" and not named and not article:
                    self.forms.add(self.furniture)
        if tag in ("article", "main") or "main" in names:
            # An article inside a furnished page part, such as a teaser, stays furniture.
            self.articles += 1
            article = self.articles
        self.stack.append((tag, furniture, article))

    def plain_wrappers(self) -> set[int]:
        """Furniture that holds the page's article, and so is a plain container.

        That is what lies around the main element, the first article or the
        first heading and has more text than the rest of the page, or a form
        with all the text there is.
        """
        around = self.wrappers & set().union(*self.around.values())
        maybe = around | self.forms
        if not maybe:
            return maybe
        outside, inside = 0, dict.fromkeys(maybe, 0)
        for text, linked, furniture, article in self.blocks:
            if maybe.issuperset(furniture) and _first_pass(text, linked, OPEN, article) == GOOD:
                outside += 0 if furniture else len(text)
                for element in furniture:
                    inside[element] += len(text)
        return {e for e, size in inside.items() if size > outside and (e in around or not outside)}

    def end(self, tag: str) -> None:
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth][0] == tag:
                del self.stack[depth:]
                if depth < self.link_depth:
                    self.in_link = 0
                return


def _names(rest: str) -> set[str]:
    """Words in the class, id and role of an element."""
    given = " ".join("".join(m) for m in NAMES.findall(rest)).lower()
    return set(re.split(r"[^a-z]+", LAYOUT.sub(" ", given)))


def page_blocks(page: str) -> list[tuple[str, int, int, int]]:
    """(text, characters in links, BAD if held by page furniture, article) per block."""
    state, at = _Page(), 0
    while found := MARKUP.search(page, at):
        state.text(page[at : found.start()])
        at, tag = found.end(), (found["tag"] or "").lower()
        if found["end"]:
            if tag == "a":
                state.in_link = 0
            elif tag in BLOCKS:
                state.close_block()
                state.end(tag)
        elif tag in ("svg", "math") and found["rest"].endswith("/"):
            continue
        elif tag in SKIPPED:
            closing = re.compile(rf"</{tag}\s*>|\Z", re.I).search(page, at)
            at = closing.end()
        elif tag == "a":
            state.in_link, state.link_depth = int("href" in found["rest"].lower()), len(state.stack)
        elif tag == "br":
            state.text(" ")
        elif tag in BLOCKS:
            # A link may hold whole blocks, but one with text before the block was left open by mistake.
            if state.linked:
                state.in_link = 0
            state.close_block()
            if tag == "h1":
                state.around.setdefault(tag, state.stack[-1][1])
            if tag in HOLDERS:
                state.open(tag, found["rest"])
            else:
                state.marked = bool(HIDDEN.search(found["rest"]) or _names(found["rest"]) & FURNITURE)
    state.text(page[at:])
    state.close_block()
    plain = state.plain_wrappers()
    return [(text, linked, OPEN if plain.issuperset(held) else BAD, article) for text, linked, held, article in state.blocks]


def _stop_share(text: str) -> float:
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)


def _first_pass(text: str, linked: int, label: int, article: int, known: bool = True) -> int:
    if label == BAD or linked > LINKED * len(text):
        return BAD
    if len(text) < SHORT:
        return OPEN
    if article:
        return GOOD
    if not known:
        return BAD if "©" in text else GOOD
    stops = _stop_share(text)
    if "©" in text or stops < STOPS / 2:
        return BAD
    return GOOD if stops >= STOPS or len(text) >= LONG else OPEN


def _decided(blocks: list[tuple[str, int, int, int]], labels: list[int], step: int) -> list[int | None]:
    """For each block the label of the nearest decided one before it (step 1) or after it (-1).

    Neighbours count if they lie in the same article, or both in none. Adverts and the like tell nothing.
    """
    last: dict[int, int] = {}
    found: list[int | None] = []
    for (_, _, held, article), label in list(zip(blocks, labels))[::step]:
        found.append(last.get(article))
        if label != OPEN and held != BAD:
            last[article] = label
    return found[::step]


def main_text(page: str | None) -> str:
    """The article text of a page; empty if it has none."""
    blocks = page_blocks(page or "")
    # In a language without known stop words, length and links alone decide.
    prose = [text for text, linked, label, _ in blocks if label != BAD and len(text) >= SHORT and linked <= LINKED * len(text)]
    known = not prose or max(map(_stop_share, prose)) >= FOREIGN
    labels = [_first_pass(*b, known) for b in blocks]
    before, after = _decided(blocks, labels, 1), _decided(blocks, labels, -1)
    any_good, kept = GOOD in labels, []
    for i, (text, _, _, article) in enumerate(blocks):
        label = labels[i]
        if label == OPEN:
            near = [before[i], after[i]]
            label = GOOD if (article and BAD not in near) or GOOD in near and (article or BAD not in near) else BAD
            if article and not any_good:
                label = GOOD
        if label == GOOD:
            kept.append(text)
    return " ".join(kept)


def extract_text(pages: DataFrame, *, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in place of its HTML.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space in page order. Null, empty and
    text-free pages give an empty text. Other columns and repeated rows stay; a
    column that is already named like the result is replaced.
    """
    rest = [c for c in pages.columns if c not in (html_col, text_col)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_a_time(batches):
            texts = pa.array([main_text(page) for page in batch.column(len(rest)).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*rest, text_col])

    schema = pages.select(*rest, F.lit("").alias(text_col)).schema
    return pages.select(*rest, html_col).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page and its length."""
    pages = read_table(spark, folder, "pages", "page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
