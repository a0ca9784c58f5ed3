"""Benchmark passages in training documents, found through a positional inverted index.

The corpus is indexed in segments of some megabytes of text. A segment keeps
the postings (word positions) of every term that the benchmark uses. A window
of the benchmark is looked up by its rarest terms: the shortest posting lists,
shifted by the term's offset, give the places where the window can start, and
the other terms' words are compared there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricstar.llm.common import column, read_table, text_groups
from lyricstar.llm.word_hashes import ALPHANUMERIC, hash_words

WINDOW_WORDS = 13
#: A document is contaminated if at least one word in so many is hit.
HIT_SHARE = 20
#: Words of a window that may differ in a near match.
NEAR_MISSING = 2
#: Benchmark words that a task holds at once (about 200 MB); a larger benchmark is searched in several parts.
PART_WORDS = 2_000_000


@dataclass(frozen=True)
class Windows:
    """Benchmark windows: a row of term numbers each, -1 behind the end of a short item."""

    vocabulary: np.ndarray
    terms: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    names: list[str]


def benchmark_windows(ids: list, texts: list[str | None], window: int = WINDOW_WORDS) -> Windows:
    """All windows of the items; an item shorter than ``window`` is one window."""
    hashes, _, _, bounds = hash_words([(t or "").encode() for t in texts], ALPHANUMERIC)
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    counts = np.diff(bounds)
    per_item = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
    items = np.repeat(np.arange(len(ids)), per_item)
    first = np.arange(len(items)) - np.repeat(np.cumsum(per_item) - per_item, per_item) + bounds[:-1][items]
    lengths = np.minimum(counts[items], window)
    at = np.arange(window)
    terms = np.where(at < lengths[:, None], np.append(numbers, np.full(window, -1))[first[:, None] + at], -1)
    return Windows(vocabulary, terms.astype(np.int32), lengths.astype(np.int32), items, [str(i) for i in ids])


@dataclass(frozen=True)
class Segment:
    """Indexed texts: postings by term, and each word's term (-1: not a term) for comparing."""

    postings: np.ndarray
    begins: np.ndarray
    words: np.ndarray
    bounds: np.ndarray


def index_segment(texts: list[bytes], vocabulary: np.ndarray) -> Segment:
    hashes, _, _, bounds = hash_words(texts, ALPHANUMERIC)
    place = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
    words = np.where(vocabulary[place] == hashes, place, -1) if len(vocabulary) else np.full(len(hashes), -1)
    held = np.flatnonzero(words >= 0)
    order = held[np.argsort(words[held], kind="stable")]
    begins = np.concatenate([[0], np.cumsum(np.bincount(words[held], minlength=len(vocabulary)))])
    return Segment(order, begins, words.astype(np.int32), bounds)


def search(segment: Segment, windows: Windows, missing: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of windows: (window numbers, positions of their first word).

    With ``missing`` = 0 these are exact phrases. Otherwise a window also
    matches nearby text in which up to so many of its words, but no more than a
    quarter, differ while the others stand at their places.
    """
    allowed = np.minimum(missing, windows.lengths // 4)
    sizes = np.diff(segment.begins)
    count = np.where(windows.terms >= 0, sizes[windows.terms] if len(sizes) else 0, np.iinfo(np.int64).max)
    found = []
    # Of missing + 1 terms at least one is in its place in every match, so the rarest so many are looked up.
    rarest = np.argsort(count, axis=1, kind="stable")[:, : missing + 1]
    rows = np.arange(len(count))
    alive = (count == 0).sum(axis=1) <= missing
    for k in range(rarest.shape[1]):
        use = rows[alive & (rarest[:, k] < windows.lengths)]
        offset = rarest[use, k]
        term = windows.terms[use, offset]
        n = sizes[term] if len(use) else np.zeros(0, np.int64)
        for part in np.array_split(np.arange(len(use)), max(1, int(n.sum()) // 500_000)):
            m = n[part]
            window = np.repeat(use[part], m)
            posting = np.arange(len(window)) - np.repeat(np.cumsum(m) - m, m) + np.repeat(segment.begins[term[part]], m)
            start = segment.postings[posting] - np.repeat(offset[part], m)
            end = start + windows.lengths[window]
            ok = (start >= 0) & (end <= len(segment.words))
            window, start, end = window[ok], start[ok], end[ok]
            doc = np.searchsorted(segment.bounds, start, side="right")
            ok = end <= segment.bounds[np.minimum(doc, len(segment.bounds) - 1)]
            window, start = window[ok], start[ok]
            differ = np.zeros(len(window), np.int32)
            for at in range(windows.terms.shape[1]):
                wanted = windows.terms[window, at]
                there = segment.words[np.minimum(start + at, len(segment.words) - 1)]
                differ += (wanted >= 0) & (wanted != there)
                if not missing:
                    keep = differ == 0
                    window, start, differ = window[keep], start[keep], differ[keep]
            keep = differ <= allowed[window]
            found.append(np.stack([window[keep], start[keep]]))
    pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
    return pairs[0], pairs[1]


def _by_text(segment: Segment, windows: Windows, missing: int) -> tuple[list[list], list[list]]:
    """For each text of the segment, its words inside matches as merged [start, end) ranges, and the items found."""
    window, start = search(segment, windows, missing)
    change = np.zeros(len(segment.words) + 1, np.int32)
    np.add.at(change, start, 1)
    np.add.at(change, start + windows.lengths[window], -1)
    hit = np.concatenate([[False], np.cumsum(change)[:-1] > 0])
    hit = np.append(hit, False)
    cut = segment.bounds  # a range ends where its document ends
    edge = np.flatnonzero(hit[1:] != hit[:-1])
    spans: list[list] = [[] for _ in cut[1:]]
    items: list[set] = [set() for _ in cut[1:]]
    for begin, end in zip(edge[0::2].tolist(), edge[1::2].tolist(), strict=True):
        doc = int(np.searchsorted(cut, begin, side="right")) - 1
        while begin < end:
            stop = min(end, int(cut[doc + 1]))
            if stop > begin:
                spans[doc].append({"start": begin - int(cut[doc]), "end": stop - int(cut[doc])})
            begin, doc = max(begin, stop), doc + 1
    where = np.searchsorted(cut, start, side="right") - 1
    for doc, item in set(zip(where.tolist(), windows.items[window].tolist(), strict=True)):
        items[doc].add(windows.names[item])
    return spans, [sorted(i) for i in items]


def benchmark_matches(docs: DataFrame, windows: Windows, missing: tuple[int, ...] = (0,)) -> DataFrame:
    """Search ``docs`` (id, print, text) once for each number of ``missing`` words.

    Columns: id, print, n_words, and for the k-th search ``spans<k>``, merged
    [first word, end) ranges, and ``items<k>``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(windows)
    kinds = {"spans": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), "items": pa.list_(pa.string())}
    names = [f"{name}{k}" for k in range(len(missing)) for name in kinds]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for batch, texts in text_groups(batches):
            segment = index_segment(texts, windows.vocabulary)
            found = [
                pa.array(part, kind)
                for m in missing for part, kind in zip(_by_text(segment, windows, m), kinds.values(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(segment.bounds), pa.int64()), *found],
                ["id", "print", "n_words", *names],
            )

    types = {"s": "array<struct<start: long, end: long>>", "i": "array<string>"}
    return docs.select("id", "print", "text").mapInArrow(
        find, ", ".join(["id long, print long, n_words long", *(f"{name} {types[name[0]]}" for name in names)])
    )


def _benchmark_parts(items: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list, list]]:
    """The items in parts of at most PART_WORDS words, or of one longer item."""
    ids, texts, words = [], [], 0
    rows = items.select(column(id_col).alias("id"), column(text_col).alias("text")).where("id is not null").distinct()
    for row in rows.orderBy("id", "text").toLocalIterator():
        size = len(row.text or "") // 2
        if ids and words + size > PART_WORDS:
            yield ids, texts
            ids, texts, words = [], [], 0
        ids.append(row.id)
        texts.append(row.text)
        words += size
    yield ids, texts


def _covered(spans: str) -> Column:
    """The number of words inside any of the ranges."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("end")),
        lambda a, s: F.struct(
            (a["total"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["end"]))).alias("total"),
            F.greatest(a["end"], s["end"]).alias("end"),
        ),
        lambda a: a["total"],
    )


def contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", missing: int = 0, near: int | None = None,
) -> DataFrame:
    """How much of each document stands in the benchmark: one row per document.

    Words are runs of ASCII letters and digits and of all other non-ASCII
    characters, lower-cased in A-Z. Columns: ``id_col``, ``n_words``,
    ``n_hit`` (words inside any occurrence of a 13-word window of an item),
    ``n_items``, ``items`` (their ids as text, sorted), ``contaminated``
    (some word is hit, and at least one in twenty), ``spans``. Up to ``missing``
    words of a window may differ. With ``near``, all but ``n_words`` are given a
    second time as ``near_...``, where up to so many words may differ.

    A null text has no words. Items with a null id are left out, and an item
    id that occurs with several texts stands for all of them. A document that
    is empty or a benchmark without words gives zeros.
    """
    text = column(text_col).cast("string")
    docs = docs.select(column(id_col).cast("long").alias("id"), F.xxhash64(text).alias("print"), text.alias("text"))
    searches = {"": missing} if near is None else {"": missing, "near_": near}
    parts = [
        benchmark_matches(docs, benchmark_windows(ids, texts), tuple(searches.values()))
        for ids, texts in _benchmark_parts(items, item_id_col, item_text_col)
    ]
    found = parts[0]
    if len(parts) > 1:  # the same documents, searched for other items each time; repeated rows stay repeated
        for part in parts[1:]:
            found = found.unionByName(part)
        found = found.groupBy("id", "print", "n_words").agg(
            *(F.flatten(F.collect_set(f"{c}{k}")).alias(f"{c}{k}") for k in range(len(searches)) for c in ("spans", "items")),
            (F.count("*") / len(parts)).cast("int").alias("rows"),
        ).withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    results = []
    for k, prefix in enumerate(searches):
        hit, items_found = _covered(f"spans{k}"), F.array_sort(F.array_distinct(f"items{k}"))
        results += [
            hit.alias(prefix + "n_hit"), F.size(items_found).cast("long").alias(prefix + "n_items"), items_found.alias(prefix + "items"),
            ((hit > 0) & (HIT_SHARE * hit >= F.col("n_words"))).alias(prefix + "contaminated"), F.col(f"spans{k}").alias(prefix + "spans"),
        ]
    return found.select(F.col("id").alias(id_col), "n_words", *results)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of the whole ``documents`` table: exact, with a digest of the items found, and with changed words."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), near=NEAR_MISSING)
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
        "near_n_hit", "near_n_items", "near_items", "near_contaminated",
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the contaminated ones; rows with a null id stay."""
    found = contamination(docs, read_table(spark, folder, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id").distinct(), "doc_id", "left_anti")
