"""Text quality by compression: which labelled texts does a document resemble?

Two zstandard dictionaries are built, one from texts labelled good and one from
bad ones. A text that compresses better with the bad dictionary looks bad. The
difference of the sizes, relative to their sum and weighed with how far the
text compresses at all, becomes a probability by a logistic curve fitted on
labelled texts that are in neither dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricstar.llm.common import column, read_table, text_groups

#: Labelled texts of each class that are fetched for the model at most.
SAMPLE_TEXTS = 2_000
DICTIONARY_BYTES = 112 << 10
#: Bytes of a text that can enter a dictionary.
DICTIONARY_SHARE = 4_000
LEVEL = 3
FOLDS = 5
ACCEPT = 0.3


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability of a good label for each text."""
        if not self.good:
            return np.full(len(texts), self.weights[0])
        logit = features(texts, self.good, self.bad) @ np.array(self.weights)
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=data, write_checksum=False, write_content_size=False, write_dict_id=False
    )


def features(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """The normalised difference of the compressed sizes, how far the text shrinks, and their products."""
    g, b = _compressor(good), _compressor(bad)
    sizes = np.array([(len(g.compress(t)), len(b.compress(t)), len(t)) for t in texts], float).reshape(-1, 3)
    difference = (sizes[:, 1] - sizes[:, 0]) / (sizes[:, 0] + sizes[:, 1])
    length = np.log(sizes[:, 2] + 20)
    by_good, by_bad = np.log(sizes[:, 0] + 20) - length, np.log(sizes[:, 1] + 20) - length
    return np.stack(
        [np.ones(len(texts)), difference, by_good, by_bad, length,
         by_good * by_bad, by_good**2, by_bad**2, difference * length],
        axis=1,
    )


def _dictionary(texts: list[bytes]) -> bytes:
    """A zstandard dictionary; for too few texts to train one, the texts themselves."""
    texts = [t[:DICTIONARY_SHARE] for t in texts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[:DICTIONARY_BYTES]


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights by Newton's method on scaled columns, shrunk a little so that separable classes stay finite."""
    scale = np.concatenate([[1.0], x[:, 1:].std(axis=0) + 1e-9])
    centre = np.concatenate([[0.0], x[:, 1:].mean(axis=0)])
    z = (x - centre) / scale
    w, shrink = np.zeros(x.shape[1]), np.full(x.shape[1], 1e-2)

    def loss(w: np.ndarray) -> float:
        return float(np.logaddexp(0, z @ w).sum() - y @ (z @ w) + (shrink * w * w).sum() / 2)

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) + np.diag(shrink), z.T @ (y - p) - shrink * w)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w += step
        if np.abs(step).max() < 1e-6:
            break
    w /= scale
    w[0] -= (w[1:] * centre[1:]).sum()
    return w


def fit(texts: list[bytes], labels: list[int]) -> QualityModel:
    """Fit on labelled texts: every other one of each class for the dictionaries, the rest for the curve.

    With fewer than two texts of a class, all scores are the share of good labels (0.5 without any).
    """
    by = {k: [t for t, y in zip(texts, labels, strict=True) if y == k] for k in (0, 1)}
    if min(map(len, by.values())) < 2:
        return QualityModel(b"", b"", ((len(by[1]) + 0.5) / (len(texts) + 1),))
    good, bad = _dictionary(by[1][::2]), _dictionary(by[0][::2])
    rest = by[1][1::2] + by[0][1::2]
    y = np.array([1.0] * len(by[1][1::2]) + [0.0] * len(by[0][1::2]))
    return QualityModel(good, bad, tuple(_logistic(features(rest, good, bad), y).tolist()))


def held_out(id_col: str) -> F.Column:
    """Whether labels of this id are kept from the model, by a checksum of the id."""
    return F.coalesce(F.crc32(column(id_col).cast("string")) % FOLDS == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[list[bytes], list[int]]:
    """Up to SAMPLE_TEXTS texts of each class, evenly by a hash of the id, none of them held out."""
    known = labels.where("quality in (0, 1) and doc_id is not null").where(~held_out("doc_id"))
    order = F.xxhash64("doc_id")
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("quality") == value).select("doc_id", "quality").distinct()
        part = part.orderBy(order, "doc_id").limit(SAMPLE_TEXTS)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most twice SAMPLE_TEXTS rows
        .where("text is not null").distinct().orderBy(order, "doc_id", "text").limit(2 * SAMPLE_TEXTS).collect()
    )
    return [r.text.encode() for r in rows], [r.quality for r in rows]


def quality_scores(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: (``id_col``, ``held_out``, ``score``, ``predicted``). A null text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.score(texts))], ["id", "score"])

    scored = docs.select(
        column(id_col).cast("long").alias("id"), column(text_col).cast("string").alias("text")
    ).mapInArrow(score, "id long, score double")
    return scored.select(
        F.col("id").alias(id_col), held_out("id").alias("held_out"), "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"),
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learnt from ``labels``."""
    docs = read_table(spark, folder, "documents")
    return quality_scores(docs, fit(*labelled_sample(docs, read_table(spark, folder, "labels"))))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the rows that the classifier rejects; each row is judged by its own text.

    A null text is judged as an empty one. Rows are filtered where they are read, without a join.
    """
    shared = spark.sparkContext.broadcast(fit(*labelled_sample(docs, read_table(spark, folder, "labels"))))

    def accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            yield batch.filter(pa.array(shared.value.score(texts) >= ACCEPT))

    order = [*(c for c in docs.columns if c != "text"), "text"]
    rows = docs.select(*(column(c).alias(f"c{k}") for k, c in enumerate(order)))  # names without dots
    kept = rows.mapInArrow(accepted, rows.schema)
    return kept.select(*(F.col(f"c{order.index(c)}").alias(c) for c in docs.columns))
