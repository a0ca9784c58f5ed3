"""Passages that several documents share, by a sparse suffix array.

Only suffixes that start at minimisers are kept: in every run of WINDOW
positions, the one whose next few words have the smallest hash. The choice
depends on the words alone, so copies of a passage are cut at the same places.
The suffixes are sorted over the cluster; neighbours with the same first words
are seeds, which are then extended to the left and right to whole passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricstar.llm.common import column, read_table, store, text_groups
from lyricstar.llm.word_hashes import NOT_SPACE, hash_runs, hash_words

#: Words that a repeated passage has at least.
PASSAGE_WORDS = 50
#: Words that are hashed to choose a position, and positions of which one is chosen.
GRAM_WORDS = 5
WINDOW = 22
#: A passage has a chosen position among its first WINDOW, so that at least so many of its words follow.
SEED_WORDS = PASSAGE_WORDS - WINDOW + 1


def _minimisers(grams: np.ndarray) -> np.ndarray:
    """Positions with the smallest hash in some run of WINDOW positions; the leftmost of equal ones."""
    if len(grams) < WINDOW:
        return np.zeros(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(grams, WINDOW)
    return np.unique(np.concatenate([
        part.argmin(axis=1) + np.arange(k * 65536, k * 65536 + len(part))
        for k, part in enumerate(np.split(runs, range(65536, len(runs), 65536)))
    ]))


def suffixes(docs: DataFrame) -> DataFrame:
    """Chosen suffixes of ``docs`` (id, text): (seed, id, at), seed being a hash of the first SEED_WORDS words."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            words, _, _, bounds = hash_words(texts, NOT_SPACE)
            grams, seeds = hash_runs(words, GRAM_WORDS), hash_runs(words, SEED_WORDS)
            at, doc = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for k in np.flatnonzero(np.diff(bounds) >= PASSAGE_WORDS).tolist():
                begin, end = int(bounds[k]), int(bounds[k + 1])
                chosen = _minimisers(grams[begin : end - GRAM_WORDS + 1])
                chosen = chosen[chosen <= end - begin - SEED_WORDS]
                at.append(chosen + begin)
                doc.append(np.full(len(chosen), k))
            where, which = np.concatenate(at), np.concatenate(doc)
            yield pa.RecordBatch.from_arrays(
                [pa.array(seeds[where].view(np.int64)), batch.column(0).take(pa.array(which)),
                 pa.array(where - bounds[which])],
                ["seed", "id", "at"],
            )

    return docs.select("id", "text").mapInArrow(choose, "seed long, id long, at long")


def shared_seeds(found: DataFrame) -> DataFrame:
    """Sort suffixes and compare neighbours: those (id, at) whose seed occurs in several documents.

    Equal suffixes are sorted by document, so that any number of them spreads
    over many tasks. What a task can't decide alone are the runs of equal
    suffixes at its ends, if they hold one document only; the ends of all
    tasks, two rows each, decide these.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("seed", pa.int64()), ("id", pa.int64()), ("at", pa.int64())]))
        if not table.num_rows:
            return
        seed, doc, at = (table.column(k).to_numpy() for k in range(3))
        begins = np.flatnonzero(np.concatenate([[True], seed[1:] != seed[:-1]]))
        ends = np.append(begins[1:], len(seed))
        several = doc[begins] != doc[ends - 1]
        edge = np.zeros(len(begins), bool)
        edge[[0, -1]] = True
        shared = np.repeat(several, ends - begins)
        unsure = np.repeat(edge & ~several, ends - begins)
        for state, keep in (("shared", shared), ("unsure", unsure)):
            k = np.flatnonzero(keep)
            yield pa.RecordBatch.from_arrays(
                [pa.array([state] * len(k), pa.string()), pa.array(seed[k]), pa.array(doc[k]), pa.array(at[k])],
                ["state", "seed", "id", "at"],
            )
        k = np.concatenate([begins[edge], ends[edge] - 1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(["edge"] * len(k), pa.string()), pa.array(seed[k]), pa.array(doc[k]), pa.array(at[k])],
            ["state", "seed", "id", "at"],
        )

    partitions = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = store(
        found.repartitionByRange(partitions, "seed", "id", "at").sortWithinPartitions("seed", "id", "at")
        .mapInArrow(compare, "state string, seed long, id long, at long")
    )
    spread = (
        compared.where("state = 'edge'").groupBy("seed").agg(F.min("id").alias("a"), F.max("id").alias("b"))
        .where("a < b").select("seed")
    )
    return compared.where("state = 'shared'").select("id", "at").unionByName(
        compared.where("state = 'unsure'").join(spread, "seed").select("id", "at")
    )


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of PASSAGE_WORDS words or more that also stand in another document.

    One row per passage: ``id_col``; ``first_word`` and ``end_word``, its place
    in words (end exclusive); ``n_words``; ``other_id``, the smallest id of
    another document with the passage's first PASSAGE_WORDS words. Overlapping
    passages are one. Words are runs of characters other than ASCII white
    space, compared without regard to the case of A-Z.

    Null and short texts have no passages. Rows with a null id take no part;
    rows that share an id are one document.
    """
    docs = docs.select(column(id_col).cast("long").alias("id"), column(text_col).cast("string").alias("text")).where(
        "id is not null"
    )
    seeds = store(shared_seeds(suffixes(docs)).groupBy("id").agg(F.collect_set("at").alias("seeds")))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every run of PASSAGE_WORDS words that holds a seed where a passage would have it."""
        for batch, texts in text_groups(batches):
            words, _, _, bounds = hash_words(texts, NOT_SPACE)
            runs = hash_runs(words, PASSAGE_WORDS)
            for k, at in enumerate(batch.column(1).to_pylist()):
                n = int(bounds[k + 1] - bounds[k]) - PASSAGE_WORDS + 1
                if n <= 0:
                    continue
                change = np.zeros(n + WINDOW + 1, np.int64)
                at = np.array([a for a in at if a - WINDOW + 1 < n], np.int64)
                np.add.at(change, np.maximum(at - WINDOW + 1, 0), 1)
                np.add.at(change, np.minimum(at + 1, n), -1)
                first = np.flatnonzero(np.cumsum(change)[:n] > 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs[first + bounds[k]].view(np.int64)),
                     pa.array(np.full(len(first), batch.column(0)[k].as_py(), np.int64)), pa.array(first)],
                    ["run", "id", "at"],
                )

    runs = store(
        docs.join(seeds, "id").select("id", "seeds", "text").mapInArrow(extend, "run long, id long, at long")
    )
    shared = runs.groupBy("run").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    covered = runs.join(shared, "run").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("at", F.when(F.col("low") < F.col("id"), F.col("low")).otherwise(F.col("high")).alias("other")))).alias("runs")
    )

    def merge(a, r):
        last = F.element_at(a, -1)
        grown = F.struct(last["first"].alias("first"), (r["at"] + PASSAGE_WORDS).alias("end"), last["other"].alias("other"))
        new = F.struct(r["at"].alias("first"), (r["at"] + PASSAGE_WORDS).alias("end"), r["other"].alias("other"))
        return F.when((F.size(a) > 0) & (r["at"] <= F.get(a, F.size(a) - 1)["end"]), F.concat(F.slice(a, 1, F.greatest(F.size(a) - 1, F.lit(0))), F.array(grown))).otherwise(F.concat(a, F.array(new)))

    none = F.array().cast("array<struct<first: long, end: long, other: long>>")
    return covered.select("id", F.explode(F.aggregate("runs", none, merge)).alias("p")).select(
        F.col("id").alias(id_col), F.col("p.first").alias("first_word"), F.col("p.end").alias("end_word"),
        (F.col("p.end") - F.col("p.first")).alias("n_words"), F.col("p.other").alias("other_id"),
    )


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents of the whole ``documents`` table share."""
    return repeated_passages(read_table(spark, folder, "documents"))
