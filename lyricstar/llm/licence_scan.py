"""Scan texts for licence notices.

A logistic regression on sparse word n-grams tells licence families apart and
knows a class for everything else. Its probabilities are calibrated on
notices that it was not fitted on, and a comparison with the notices' texts
has to confirm a prediction. Texts are read, split and scored by built-in
functions; only the model, a small table of weights, is made beforehand.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricstar.llm.common import column, read_table, store
from lyricstar.llm.licence_texts import NOTICES, OTHER, PLAIN

#: Paragraphs with one of these are listed even if their family is unknown.
MARKS = r"licen[cs]e|copyright|permission|reserved|warrant|redistribut|public domain"
#: Line breaks that end a paragraph. Others wrap a line: it ends within a sentence, and either has the length of
#: a full line or the next one goes on in lower case.
BREAK = r"\n(?!(?<=[\p{L}\p{N},;)\"-]\n)(?:(?<=(?:^|\n)[^\n]{50,120}\n)(?=[^\n])|(?=\p{Ll})))"
#: The sign before a year that stands for the word copyright.
SIGN = r"(?i)(?:\(c\)|©)\s*(?=(?:19|20)[0-9][0-9])"
WORD = r"[\p{L}0-9]++(?:\.[0-9]++)*"
UNKNOWN = "unknown"
#: The part of the shorter text's words that a paragraph and a notice must share.
CONFIRM = 0.6
VARIANTS = 12


def _grams(text: str) -> set[str]:
    """Distinct words and pairs of words; numbers are all the same."""
    words = ["0" if w[0].isdigit() else w for w in re.findall(r"[^\W_]+(?:\.[0-9]+)*", re.sub(SIGN, "copyright ", text).lower())]
    return {*words, *map(" ".join, zip(words, words[1:], strict=False))}


def _variants(texts: list[str], seed: int) -> Iterator[str]:
    """Each text as it is, and with words left out or other words around it."""
    rng = random.Random(seed)
    filler = [w for t in OTHER for w in t.split()]
    for text in texts:
        yield text
        for _ in range(VARIANTS):
            kept = [w for w in text.split() if rng.random() > 0.15]
            yield " ".join([*rng.sample(filler, rng.randint(0, 4)), *kept, *rng.sample(filler, rng.randint(0, 4))])


def fit() -> tuple[list[tuple[str, list[float]]], list[str]]:
    """Weights of each n-gram for each class, and the classes; "" holds the constants."""
    classes = [*NOTICES, UNKNOWN]
    # Pieces of everyday text teach that a few common words are no notice.
    words = [t.split() for t in PLAIN]
    pieces = [" ".join(w[k : k + n]) for w in words for n in (1, 2, 4) for k in range(0, len(w), n)]
    texts = [*NOTICES.values(), [*OTHER, *PLAIN]]

    def examples(seed: int) -> tuple[list[set[str]], np.ndarray]:
        rows = [(_grams(t), k) for k, part in enumerate(texts) for t in _variants(part, seed)]
        rows += [(_grams(t), len(NOTICES)) for t in pieces]
        return [r[0] for r in rows], np.array([r[1] for r in rows])

    grams, y = examples(1)
    names = ["", *sorted(set().union(*grams))]
    place = {g: k for k, g in enumerate(names)}

    def matrix(rows: list[set[str]]) -> np.ndarray:
        x = np.zeros((len(rows), len(names)))
        x[:, 0] = 1
        for k, row in enumerate(rows):
            x[k, [place[g] for g in row if g in place]] = 1
        return x

    def softmax(z: np.ndarray) -> np.ndarray:
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    x, w, goal = matrix(grams), np.zeros((len(names), len(classes))), np.eye(len(classes))[y]
    for _ in range(400):
        w += 0.5 * (x.T @ (goal - softmax(x @ w)) / len(x) * 4 - 1e-3 * w)
    other, truth = examples(2)
    z = matrix(other) @ w
    loss = {t: -np.log(softmax(z * t)[np.arange(len(z)), truth] + 1e-12).mean() for t in np.linspace(0.25, 4, 16)}
    w *= min(loss, key=loss.get)
    return [(n, row.tolist()) for n, row in zip(names, w, strict=True)], classes


def _words(text: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(F.lower(F.regexp_replace(text, SIGN, "copyright ")), F.lit(WORD), F.lit(0)), lambda w: F.when(w.rlike("^[0-9]"), "0").otherwise(w)
    )


def classify(paragraphs: DataFrame) -> DataFrame:
    """The family of each distinct ``paragraph``: (paragraph, family, probability, similarity)."""
    spark = paragraphs.sparkSession
    weights, classes = fit()
    table = F.broadcast(spark.createDataFrame(weights, "gram string, w array<double>"))  # the n-grams of the notices
    words = paragraphs.select("paragraph").distinct().withColumn("words", _words(F.col("paragraph")))
    pairs = F.when(F.size("words") > 1, F.transform(
        F.arrays_zip(F.slice("words", F.lit(1), F.size("words") - 1).alias("a"), F.slice("words", F.lit(2), F.size("words")).alias("b")),
        lambda p: F.concat_ws(" ", p["a"], p["b"]),
    )).otherwise(F.array().cast("array<string>"))
    sums = [F.sum(F.get("w", F.lit(k))).alias(f"s{k}") for k in range(len(classes))]
    scored = (
        words.select("paragraph", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), "words", pairs))).alias("gram"))
        .join(table, "gram").groupBy("paragraph").agg(*sums)
    )
    scores = F.array(*(F.struct(F.col(f"s{k}").alias("score"), F.lit(c).alias("family")) for k, c in enumerate(classes)))
    best = scored.select("paragraph", F.array_max(scores).alias("best"), scores.alias("scores")).select(
        "paragraph", "best.family",
        (1 / F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.exp(s["score"] - F.col("best.score")))).alias("probability"),
    )
    notices = F.broadcast(
        spark.createDataFrame([(f, t) for f, part in NOTICES.items() for t in part], "family string, notice string")
        .select("family", F.array_distinct(_words(F.col("notice"))).alias("notice"))
    )
    own = F.array_distinct(_words(F.col("paragraph")))
    shared = F.size(F.array_intersect(own, F.col("notice"))) / F.least(F.size(own), F.size("notice"))
    return best.join(notices, "family", "left").groupBy("paragraph", "family", "probability").agg(
        F.coalesce(F.max(shared), F.lit(0.0)).alias("similarity")
    ).withColumn("family", F.when(F.col("similarity") >= CONFIRM, F.col("family")).otherwise(UNKNOWN))


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Paragraphs that are licence notices or speak of licences, and the family of each.

    A paragraph is a line, or several if a text is wrapped. All are classified.

    Columns: ``id_col``, ``paragraph_no`` from 0, ``family``, ``probability``,
    ``similarity`` to the family's nearest notice, ``paragraph``. The family is
    "unknown" for a paragraph that is no known notice, or is too unlike one.
    Null and empty texts have no rows; repeated rows give repeated results.
    """
    text = column(text_col).cast("string")
    found = docs.select(column(id_col).alias("id"), F.posexplode(F.split(text, BREAK)).alias("paragraph_no", "paragraph"))
    families = store(classify(found).where((F.col("family") != UNKNOWN) | F.col("paragraph").rlike(f"(?i){MARKS}")))
    return found.join(families, "paragraph").select(
        F.col("id").alias(id_col), "paragraph_no", "family", "probability", "similarity", "paragraph"
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the whole ``documents`` table."""
    return licence_notices(read_table(spark, folder, "documents"))
