"""Drop lines that several documents share, keeping the first document's.

Each line becomes a row with a hash of its normalised text. Distinct documents
are counted per hash; where they reach the threshold, the line stays only in
the document with the smallest id. Texts are then put together again from the
positions of their other lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricstar.llm.common import column, read_table, store, text_groups

#: Characters that a line needs, and documents that share it, for it to be dropped.
LINE_CHARACTERS = 10
DOCUMENTS = 2
#: What is stripped from both ends of a line.
SPACE = b" \t\n\x0b\x0c\r"
#: A line with more than this share of all shared lines is joined by broadcast; there are fewer than 1,000 such lines.
HOT_SHARE = 1e-3


def _line_keys(docs: DataFrame, characters: int) -> DataFrame:
    """(id, print, at, key) of ``docs`` (id, print, text): the lines that are long enough, by position."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            rows, places, keys = [], [], []
            for row, text in enumerate(texts):
                for at, line in enumerate(text.lower().split(b"\n")):
                    line = line.strip(SPACE)
                    if len(line) >= characters and len(line.decode()) >= characters:
                        rows.append(row)
                        places.append(at)
                        keys.append(blake2b(line, digest_size=16).digest())
            own = batch.select(["id", "print"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(places, pa.int32()), pa.array(keys, pa.binary())], ["id", "print", "at", "key"]
            )

    return docs.mapInArrow(split, "id long, print long, at int, key binary")


def _without_lines(docs: DataFrame) -> DataFrame:
    """(id, n_lines, n_dropped, text) of ``docs`` (id, gone, text), ``gone`` being positions of lines to drop."""

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_groups(batches):
            before, after, kept = [], [], []
            for text, gone in zip(texts, batch.column("gone").to_pylist(), strict=True):
                lines = text.split(b"\n")
                before.append(len(lines))
                if gone:
                    gone = set(gone)
                    lines = [line for at, line in enumerate(lines) if at not in gone]
                after.append(before[-1] - len(lines))
                kept.append(b"\n".join(lines))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(before, pa.int64()), pa.array(after, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_lines", "n_dropped", "text"],
            )

    return docs.select("id", "gone", "text").mapInArrow(rebuild, "id long, n_lines long, n_dropped long, text string")


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    documents: int = DOCUMENTS, characters: int = LINE_CHARACTERS,
) -> DataFrame:
    """``docs`` without the lines that at least ``documents`` documents share: one row per document.

    Columns: ``id_col``; ``n_lines``, the lines of the whole text;
    ``n_dropped``, those dropped; ``text_col``, the others joined by line
    feeds. Lines are equal if they are so without ASCII white space at both
    ends and regardless of the case of A-Z; those with fewer than
    ``characters`` characters always stay. The document with the smallest id
    keeps a shared line, each time it has it.

    A null or empty text is one empty line. Rows that share an id are one
    document. A row with a null id keeps all lines and counts for no other.
    An empty table gives an empty table.
    """
    docs = docs.select(column(id_col).cast("long").alias("id"), column(text_col).cast("string").alias("text"))
    docs = docs.select("id", F.xxhash64("text").alias("print"), "text")
    lines = store(_line_keys(docs.where("id is not null"), characters))
    shared = store(
        lines.groupBy("key").agg(
            F.count_distinct("id").alias("documents"), F.count("id").alias("n"), F.min("id").alias("first")
        ).where(F.col("documents") >= documents)
    )
    hot = F.col("n") > HOT_SHARE * (shared.agg(F.sum("n")).first()[0] or 0)
    often, seldom = shared.where(hot).select("key", "first"), shared.where(~hot).select("key", "first")
    repeats = lines.join(F.broadcast(often), "key").unionByName(
        lines.join(F.broadcast(often), "key", "left_anti").join(seldom, "key")
    ).where("id > first")
    gone = repeats.groupBy("id", "print").agg(F.collect_set("at").alias("gone"))
    kept = _without_lines(docs.join(gone, ["id", "print"], "left"))
    return kept.select(F.col("id").alias(id_col), "n_lines", "n_dropped", F.col("text").alias(text_col))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each text of ``documents``, and a checksum of what stays."""
    return drop_shared_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
