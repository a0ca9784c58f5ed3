"""The main text of web pages, by a linear-chain conditional random field over blocks.

A page is cut into its leaf blocks: stretches of text between block elements.
Features of a block are the tags and class names around it, those of the two
nearest elements once more, and the shape of its text. The field weighs them together with whether the neighbours are main
text, and the Viterbi path decides for all blocks of a page at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricstar.llm.common import column, read_table, text_groups
from lyricstar.llm.page_layouts import labelled_pages

MARKUP = re.compile(
    r"<!--(?:.*?-->|.*)"
    r"|<(script|style|title|noscript|template|svg|iframe|textarea|select)\b(?:[^>]*/>|[^>]*>.*?(?:</\1\s*>|\Z))"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<[!?/a-zA-Z][^>]*>",
    re.S | re.I,
)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An element of these ends an open one of the same kind.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@dataclass(frozen=True)
class Block:
    text: str
    around: frozenset[str]
    near: frozenset[str]
    linked: float


def blocks(page: str) -> list[Block]:
    """Leaf blocks in page order: decoded, with single spaces; never empty."""
    found: list[Block] = []
    open_tags: list[tuple[str, frozenset[str], frozenset[str]]] = []  # tag, names of it and all around it, its own
    parts: list[str] = []
    linked = in_link = 0
    around: frozenset[str] = frozenset()
    near: frozenset[str] = frozenset()

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                found.append(Block(text, around, near, min(1.0, linked / len(text))))
            parts.clear()
        linked = 0

    at = 0
    for m in MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in INLINE:
            if tag == "a":
                in_link = int(not m[2])
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        in_link = 0
        if m[2]:
            depth = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == tag), None)
            if depth is not None:
                del open_tags[depth:]
        elif tag not in EMPTY and not m[4].endswith("/"):
            if tag in SIBLINGS and open_tags and open_tags[-1][0] == tag:
                open_tags.pop()
            names = {f"<{tag}>"}
            for value in NAMES.findall(m[4]):
                names.update(re.findall(r"[a-z]+", "".join(value).lower()))
            open_tags.append((tag, (open_tags[-1][1] if open_tags else frozenset()) | names, frozenset(names)))
        around = open_tags[-1][1] if open_tags else frozenset()
        near = frozenset().union(*(own for _, _, own in open_tags[-2:]))
    parts.append(page[at:])
    close()
    return found


def features(block: Block) -> list[str]:
    text = block.text
    words = text.count(" ") + 1
    return [
        "always", *block.around, *(f"in {n}" for n in block.near), f"words {min(words, 64).bit_length()}", f"linked {round(block.linked * 3)}",
        f"ends {text[-1] in '.!?:;\"”»…'}", f"commas {min(text.count(','), 3)}",
        f"mark {text[0] in '©®' or 'opyright' in text[:40]}",
    ]


@dataclass(frozen=True)
class Field:
    """Weights of features for main text, and of each step between other (0) and main text (1)."""

    weights: dict[str, float]
    steps: tuple[tuple[float, float], tuple[float, float]]

    def main_blocks(self, page: str) -> list[str]:
        """The texts of the blocks on the best path."""
        found = blocks(page)
        if not found:
            return []
        other = main = 0.0
        back = []
        (oo, om), (mo, mm) = self.steps
        for block in found:
            weight = sum(self.weights.get(f, 0.0) for f in features(block))
            back.append((main + mo > other + oo, main + mm >= other + om))
            other, main = max(main + mo, other + oo), max(main + mm, other + om) + weight
        state, chosen = main >= other, []
        for block, origin in zip(reversed(found), reversed(back), strict=True):
            if state:
                chosen.append(block.text)
            state = origin[state]
        return chosen[::-1]


def fit(pages: list[tuple[str, set[str]]], rounds: int = 300) -> Field:
    """Maximise the likelihood of the labels (page, texts of its main blocks) by gradient steps."""
    cut = [([b for b in blocks(page)], main) for page, main in pages]
    cut = [c for c in cut if c[0]]
    rows = [(p, t, features(b)) for p, (found, _) in enumerate(cut) for t, b in enumerate(found)]
    names = sorted({f for row in rows for f in row[2]})
    place = {f: k for k, f in enumerate(names)}
    longest = max(t for _, t, _ in rows) + 1
    cell = np.array([p * longest + t for p, t, f in rows for _ in f])
    which = np.array([place[f] for row in rows for f in row[2]])
    size = np.array([len(found) for found, _ in cut])
    real = np.arange(longest) < size[:, None]
    truth = np.zeros(real.shape, int)
    for p, (found, main) in enumerate(cut):
        truth[p, : len(found)] = [b.text in main for b in found]
    both = real[:, 1:]
    seen = np.array([[(both & (truth[:, :-1] == a) & (truth[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    w, steps = np.zeros(len(names)), np.zeros((2, 2))
    speed_w, speed_s = np.zeros(len(names)), np.zeros((2, 2))
    for _ in range(rounds):
        score = np.zeros((len(cut), longest, 2))
        score[:, :, 1] = np.bincount(cell, w[which], len(cut) * longest).reshape(real.shape)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.logaddexp(ahead[:, t - 1, :1] + steps[0], ahead[:, t - 1, 1:] + steps[1]) + score[:, t]
        for t in range(longest - 2, -1, -1):
            after = behind[:, t + 1] + score[:, t + 1]
            behind[:, t] = np.where(
                real[:, t + 1, None], np.logaddexp(after[:, :1] + steps[:, 0], after[:, 1:] + steps[:, 1]), 0
            )
        total = np.logaddexp(*(ahead[:, 0] + behind[:, 0]).T)
        likely = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]) * real
        pair = np.exp(
            ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None, :] - total[:, None, None, None]
        ) * both[:, :, None, None]
        up_w = np.bincount(which, (truth * real - likely).ravel()[cell], len(names)) - 0.05 * w
        up_s = seen - pair.sum(axis=(0, 1)) - 0.05 * steps
        speed_w, speed_s = speed_w + up_w**2, speed_s + up_s**2
        w += 0.3 * up_w / np.sqrt(speed_w + 1e-9)
        steps += 0.3 * up_s / np.sqrt(speed_s + 1e-9)
    return Field(dict(zip(names, w.tolist(), strict=True)), tuple(map(tuple, steps.tolist())))


def main_text(pages: DataFrame, field: Field, html_col: str = "html") -> DataFrame:
    """``pages`` (id, url, html) as (id, url, text): main blocks joined by line breaks; empty if there are none."""
    shared = pages.sparkSession.sparkContext.broadcast(field)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            found = ["\n".join(shared.value.main_blocks(t.decode())) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())], ["id", "url", "text"])

    return pages.select(
        column("page_id").cast("long").alias("id"), column("url").cast("string").alias("url"),
        column(html_col).cast("string").alias("html"),
    ).mapInArrow(extract, "id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of the ``pages`` table; a null page is empty."""
    return main_text(read_table(spark, folder, "pages"), fit(labelled_pages())).select(
        F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars")
    )
