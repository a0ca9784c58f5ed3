"""Group the spelling variants of a vocabulary: words that one inserted, deleted or replaced character sets apart.

Two such words agree in their first half or in their last. The words of each
half are dealt into blocks, and pairs of blocks are compared as matrices of
characters: where the common prefix and the common suffix together reach the
longer length less one, a single edit lies between them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyricstar.llm.common import column, store, text_groups

#: Latin letters; other characters end a word.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
WORD_CHARACTERS = 5
OCCURRENCES = 3
#: A form is so many times as frequent as its variant.
FORM_RATIO = 2
#: Words that are dealt to one cell, characters in one block, and those that a comparison of two blocks holds at once.
CELL_WORDS = 256
BLOCK_CHARACTERS = 1 << 13
TILE_CHARACTERS = 1 << 22
#: Characters of a text whose words are counted at a time.
PIECE = 1 << 20


def _count_words(text: str) -> Counter:
    counts, at = Counter(), 0
    while at < len(text):
        end = at + PIECE  # then on to the end of the word there
        rest = LETTERS.match(text, end)
        end = rest.end() if rest else end
        counts.update(LETTERS.findall(text, at, end))
        at = end
    return counts


def document_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The words of each whole text, A-Z in lower case: (``id_col``, word, n), n being its occurrences there.

    Null and empty texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            found = [_count_words(text.lower().decode()) for text in texts]
            rows = np.repeat(np.arange(len(found)), [len(c) for c in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array([w for c in found for w in c], pa.string()),
                 pa.array([n for c in found for n in c.values()], pa.int64())],
                ["id", "word", "n"],
            )

    rows = docs.select(column(id_col).cast("long").alias("id"), column(text_col).cast("string").alias("text"))
    return rows.mapInArrow(count, "id long, word string, n long").withColumnRenamed("id", id_col)


def _matrices(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of ``words`` with one row each, aligned left and right, and zeros beside them."""
    left = np.array(words, f"U{width}").view(np.uint32).reshape(-1, width)
    lengths = np.array([len(w) for w in words])
    at = np.arange(width) - (width - lengths)[:, None]
    return left, np.where(at >= 0, np.take_along_axis(left, np.maximum(at, 0), axis=1), 0)


def near_words(xs: list[str], ys: list[str], width: int, half: str) -> np.ndarray:
    """Which of ``xs`` are one edit from which of ``ys``, if the longer of the two has ``width`` characters.

    ``half`` says which half the two have in common, 'first' or 'last'; words
    with both in common count for the first only.
    """
    (x_left, x_right), (y_left, y_right) = _matrices(xs, width), _matrices(ys, width)
    x_long, y_long = (np.array([len(w) == width for w in words]) for words in (xs, ys))
    near = np.zeros((len(xs), len(ys)), bool)
    step = max(1, TILE_CHARACTERS // (len(ys) * width))
    for k in range(0, len(xs), step):
        rows = slice(k, k + step)
        differs = x_left[rows, None] != y_left
        prefix = np.where(differs.any(axis=2), differs.argmax(axis=2), width)
        differs = (x_right[rows, None] != y_right)[:, :, ::-1]
        suffix = np.where(differs.any(axis=2), differs.argmax(axis=2), width)
        near[rows] = (prefix < width) & (prefix + suffix >= width - 1)
        near[rows] &= (prefix >= width // 2) == (half == "first")
    return near & (x_long[:, None] | y_long)


def _near_in_blocks(pairs: DataFrame) -> DataFrame:
    """What each word of block x finds in block y: (word, n_near, below, form), the most frequent near word being form."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, half, x, y in zip(*(batch.column(k) for k in range(4)), strict=True):
                (xs, _), (ys, n) = ((b.values.field("word").to_pylist(), b.values.field("n").to_numpy()) for b in (x, y))
                order = sorted(range(len(ys)), key=lambda k: (-n[k], ys[k]))
                ys, n = [ys[k] for k in order], n[order]
                near = near_words(xs, ys, width.as_py(), half.as_py())
                found = np.flatnonzero(near.any(axis=1))
                best = near[found].argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([xs[k] for k in found], pa.string()), pa.array(near[found].sum(axis=1)),
                     pa.array(-n[best]), pa.array([ys[k] for k in best], pa.string())],
                    ["word", "n_near", "below", "form"],
                )

    return pairs.select("width", "half", "x", "y").mapInArrow(
        compare, "word string, n_near long, below long, form string"
    )


def _near(vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) of those words in ``vocabulary`` (word, n) that have near words."""
    length = F.length("word")
    keyed = vocabulary.select(
        "word", "n", F.explode(F.array(length, length + 1)).alias("width")
    ).select("*", F.explode(F.array(F.lit("first"), F.lit("last"))).alias("half"))
    common = F.when(F.col("half") == "first", F.expr("left(word, width div 2)")).otherwise(
        F.expr("right(word, (width + 1) div 2)")
    )
    keyed = keyed.withColumn("part", F.xxhash64(common))
    # Parts with few words share a block; one with many has several.
    sizes = keyed.groupBy("width", "half").agg(F.ceil(F.count("*") / CELL_WORDS).alias("cells"))
    dealt = store(keyed.join(sizes, ["width", "half"]).select(
        "width", "half", F.pmod("part", "cells").alias("cell"), "word", "n"
    ))
    cell = ["width", "half", "cell"]
    blocks = dealt.groupBy(*cell).agg(F.ceil(F.sum("width") / BLOCK_CHARACTERS).alias("blocks"))
    blocks = store(
        dealt.join(blocks, cell).withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")))
        .groupBy(*cell, "block").agg(F.collect_list(F.struct("word", "n")).alias("words"))
    )
    pairs = blocks.select(*cell, F.col("words").alias("x")).join(blocks.select(*cell, F.col("words").alias("y")), cell)
    best = F.min(F.struct("below", "form"))
    return _near_in_blocks(pairs).groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.below")).alias("form_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word of ``forms`` (word, form) leads to: (word, root)."""
    steps = store(forms.select("word", F.col("form").alias("root")))
    while True:  # each round doubles the steps taken; forms at least double in frequency, so few rounds are needed
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = store(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if after.where("next is not null").isEmpty():
            return after.select("word", "root")
        steps = after.select("word", "root")


def spelling_variants(words: DataFrame, characters: int = WORD_CHARACTERS, occurrences: int = OCCURRENCES) -> DataFrame:
    """The vocabulary of ``words`` (word, n) with each word's more frequent spelling.

    One row per distinct word of at least ``characters`` characters whose
    ``n`` add up to at least ``occurrences``: ``word``; ``form``, its most
    frequent near word if that is at least FORM_RATIO times as frequent as
    the word (equal ones: the smallest in code point order), else null;
    ``root``, the last word that forms lead to, the word itself if it has no
    form; ``n``; ``n_near``, how many words are near; ``form_n``, the form's n.
    Two words are near if they differ by one inserted, deleted or replaced
    character.

    Null words are left out. An empty table gives an empty table.
    """
    vocabulary = store(
        words.where(F.length("word") >= characters).groupBy("word").agg(F.sum("n").alias("n"))
        .where(F.col("n") >= occurrences)
    )
    near = vocabulary.join(_near(vocabulary), "word", "left")
    has_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    formed = store(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("form")).alias("form"), F.when(has_form, F.col("form_n")).alias("form_n"),
    ))
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
