"""Main text of web pages by a linear-chain conditional random field.

A page is a sequence of blocks: stretches of text between block-level tags. Each block has
features from the tags and names around it and from its text; neighbouring blocks influence
each other. The model is trained on labelled pages, and the best labelling of a page's blocks
is found by the Viterbi algorithm.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm.tables import read_table

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME = re.compile(r"[a-z]+")
#: Words after which a compound name still names what it holds: a comment-list holds comments, but a has-sidebar no sidebar.
_HOLDERS = {"area", "bar", "block", "box", "container", "form", "inner", "item", "items", "links", "list", "posts", "section", "slot", "thread", "unit", "wrap", "wrapper"}
_RAW = {"noscript", "script", "style", "template", "textarea", "title"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "em", "font", "i", "kbd", "label", "mark", "q", "s", "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr"}

#: Tags and names (of classes, ids and roles) around text that isn't the article's.
OTHER_TAGS = ("aside", "button", "dialog", "footer", "form", "header", "menu", "nav", "select")
OTHER_NAMES = (
    "ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "comment", "comments", "complementary", "consent", "contentinfo",
    "cookie", "disclaimer", "discussion", "disqus", "footer", "header", "login", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup",
    "promo", "promotion", "related", "replies", "reply", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
)
MAIN_NAMES = ("article", "body", "content", "entry", "main", "post", "story", "text")


def element_names(attributes: str) -> set[str]:
    """What classes, id and role call an element, as far as it is known."""
    found = set()
    for value in _NAMED.findall(attributes):
        for name in "".join(value).lower().split():
            parts = _NAME.findall(name)
            while len(parts) > 1 and parts[-1] in _HOLDERS:
                parts.pop()
            if parts and not {"has", "no", "with"} & set(parts[:-1]):
                found.add(parts[-1])
    return found & _NAME_FEATURES


class Block:
    """Text between two block-level tags, the share of it in links, and what stands around it."""

    __slots__ = ("around", "linked", "text")

    def __init__(self, text: str, linked: float, around: frozenset[str]) -> None:
        self.text, self.linked, self.around = text, linked, around


def page_blocks(page: str) -> list[Block]:
    """Non-empty blocks of ``page`` in order, character references decoded, white space as single spaces.

    Text of scripts, styles, titles and the like is left out. Missing and surplus end tags
    are tolerated: an end tag closes all that was opened since its start tag.
    """
    blocks: list[Block] = []
    open_tags: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    parts: list[str] = []
    opened: Counter[str] = Counter()
    linked = at = links = 0
    last = page.rfind(">") + 1

    def finish() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append(Block(text, min(1.0, linked / len(text)), open_tags[-1][1]))
            parts.clear()
            linked = 0

    while match := _TOKEN.search(page, at, last):
        if match.start() > at:
            parts.append(page[at : match.start()])
            linked += (match.start() - at) * (links > 0)
        at = match.end()
        if match[2] is None:
            if match[0].startswith("<!--") and not match[0].endswith("-->"):
                at = len(page)
            continue
        tag = match[2].lower()
        if tag not in _INLINE:
            finish()
        if match[1]:
            while opened[tag]:
                closed = open_tags.pop()[0]
                opened[closed] -= 1
                links -= closed == "a"
                if closed == tag:
                    break
        elif tag in _RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in _VOID and not match[3].endswith("/"):
            if tag in ("p", "li") and open_tags[-1][0] == tag:
                open_tags.pop()
                opened[tag] -= 1
            around = open_tags[-1][1]
            names = element_names(match[3]) if "=" in match[3] and tag not in ("html", "body") else ()
            if tag not in _INLINE or names:
                around = around | {f"<{tag}>", *names}
            open_tags.append((tag, around))
            opened[tag] += 1
            links += tag == "a"
    if at < len(page):
        parts.append(page[at:].partition("<!--")[0])
    finish()
    return blocks


_TAG_FEATURES = {f"<{t}>" for t in (*OTHER_TAGS, "article", "h1", "h2", "h3", "li", "main", "p", "table")}
_NAME_FEATURES = {*OTHER_NAMES, *MAIN_NAMES}


def features(block: Block) -> list[str]:
    found = [x for x in block.around if x in _TAG_FEATURES]
    names = block.around & _NAME_FEATURES
    if names & set(OTHER_NAMES) or block.around & {f"<{t}>" for t in OTHER_TAGS}:
        found.append("other")
    if names & set(MAIN_NAMES) or block.around & {"<article>", "<main>"}:
        found.append("main")
    return [*found, "any", f"length {min(len(block.text).bit_length(), 9)}", f"links {round(2 * block.linked)}", "stop" if block.text[-1] in ".!?" else "no stop"]


class Field:
    """A chain of two labels, 0 and 1 (main text), with weights of features and of changes."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = defaultdict(float)  # in favour of label 1
        self.steps = [[0.0, 0.0], [0.0, 0.0]]

    def scores(self, page: list[list[str]]) -> list[float]:
        return [sum(self.weights.get(f, 0.0) for f in block) for block in page]

    def best(self, page: list[list[str]]) -> list[int]:
        """The most probable labels (Viterbi)."""
        total, back = [0.0, 0.0], []
        for i, score in enumerate(self.scores(page)):
            into = [max((0, 1), key=lambda a, b=b: total[a] + self.steps[a][b]) for b in (0, 1)] if i else [0, 1]
            total = [(total[into[b]] + (self.steps[into[b]][b] if i else 0)) + b * score for b in (0, 1)]
            back.append(into)
        labels = [int(total[1] > total[0])] if page else []
        for into in reversed(back[1:]):
            labels.append(into[labels[-1]])
        return labels[::-1]

    def learn(self, page: list[list[str]], labels: list[int], rate: float) -> None:
        """One step up the likelihood of ``labels``: observed minus expected counts."""
        add = lambda a, b: max(a, b) + log(1 + exp(-abs(a - b)))
        scores, n = self.scores(page), len(page)
        ahead, behind = [[0.0, scores[0]]], [[0.0, 0.0]]
        for score in scores[1:]:
            ahead.append([add(ahead[-1][0] + self.steps[0][b], ahead[-1][1] + self.steps[1][b]) + b * score for b in (0, 1)])
        for score in reversed(scores[1:]):
            behind.append([add(self.steps[a][0] + behind[-1][0], self.steps[a][1] + score + behind[-1][1]) for a in (0, 1)])
        behind.reverse()
        whole = add(*ahead[-1])
        steps = [row[:] for row in self.steps]
        for i in range(n):
            off = labels[i] - exp(ahead[i][1] + behind[i][1] - whole)
            for f in page[i]:
                self.weights[f] += rate * off
            if i:
                for a in (0, 1):
                    for b in (0, 1):
                        expected = exp(ahead[i - 1][a] + steps[a][b] + b * scores[i] + behind[i][b] - whole)
                        self.steps[a][b] += rate * ((labels[i - 1], labels[i]) == (a, b)) - rate * expected


def labelled_layouts() -> list[tuple[str, set[str]]]:
    """Pages made up for training, each with the texts that are its main text.

    They put short and long paragraphs into articles, and every kind of other text before,
    after and inside them.
    """
    short, long = "A short one.", "This is a sentence of the article, and it goes on for a while. " * 4
    pages = []
    for i, name in enumerate((*OTHER_NAMES, *(f"<{t}>" for t in OTHER_TAGS))):
        tag = name.strip("<>") if name[0] == "<" else "div"
        attribute = "" if name[0] == "<" else f' class="{name}"'
        other = f"<{tag}{attribute}><p>{'Other text that is no part of it. ' * (1 + i % 4)}</p><a href='/x'>More</a></{tag}>"
        wrap = (("<article>", "</article>"), ("<main>", "</main>"), (f'<div class="{MAIN_NAMES[i % len(MAIN_NAMES)]}">', "</div>"), ("<div>", "</div>"))[i % 4]
        inside = other if (i % 3 == 0 or name[0] == "<") and i % 4 != 3 else ""
        main = [f"Heading {i}", f"{long}{i}", f"{short} {i}", f"{long}{i} again."]
        body = f"<h1>{main[0]}</h1><p>{main[1]}<p>{main[2]}</p>{inside}<p>{main[3]}</p>"
        pages.append((f"<body><nav><ul><li><a href='/'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>{other}{wrap[0]}{body}{wrap[1]}{other}<footer>&copy; Some site. All of it.</footer></body>", set(main)))
    return pages


def train(pages: Iterable[tuple[str, set[str]]], rounds: int = 30) -> Field:
    """A field fitted on ``pages`` and the texts of their main blocks."""
    field, examples = Field(), []
    for page, main in pages:
        blocks = page_blocks(page)
        examples.append(([features(b) for b in blocks], [int(b.text in main) for b in blocks]))
    for i in range(rounds):
        for page, labels in examples:
            field.learn(page, labels, 0.3 / (1 + i / 10))
    return field


def main_text(page: str, field: Field) -> str:
    blocks = page_blocks(page)
    return " ".join(b.text for b, label in zip(blocks, field.best([features(b) for b in blocks])) if label)


def extract_main_text(pages: DataFrame, field: Field) -> DataFrame:
    """page_id, url and text (the main text; empty if there is none) of every row of ``pages``.

    A null html counts as empty.
    """
    shared = pages.sparkSession.sparkContext.broadcast((dict(field.weights), field.steps))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = Field()
        field.weights, field.steps = shared.value
        for batch in batches:
            texts = [main_text((page or b"").decode("utf-8", "replace"), field) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", F.col("html").cast("binary").alias("html"))
    return rows.mapInArrow(extract, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = extract_main_text(read_table(spark, folder, "pages"), train(labelled_layouts()))
    return found.select("*", F.length("text").cast("long").alias("n_chars"))
