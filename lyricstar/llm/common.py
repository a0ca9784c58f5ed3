"""Shared helpers: tables in the shared folder, and texts read in bounded groups inside tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricstar.session import checkpoint_base

#: Bytes of text that a task works on at once; one longer text makes a group of its own.
GROUP_BYTES = 4 << 20
#: Rows of a few numbers that are broadcast, 100 MB at most in memory.
BROADCAST_ROWS = 2_000_000


def column(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage: executors lost later don't cause the rows to be
    computed again, and each reader sees the same rows.
    """
    spark = df.sparkSession
    path = f"{checkpoint_base(spark)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_few(rows: DataFrame) -> DataFrame:
    """Stored ``rows`` of a few numbers each, marked for a broadcast join if there are at most BROADCAST_ROWS.

    Texts that are joined to them then stay where they are; more rows are joined by a shuffle.
    """
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches of (..., text) into groups of about GROUP_BYTES, the texts as UTF-8 (null: empty).

    Only one group's texts are copied out of a batch at a time.
    """
    for batch in batches:
        column = batch.column(batch.num_columns - 1).cast(pa.binary())
        begin = size = 0
        for end, length in enumerate([*pc.fill_null(pc.binary_length(column), 0).to_pylist(), None]):
            if length is None or (size and size + length > GROUP_BYTES):
                if end > begin:
                    yield batch.slice(begin, end - begin), [t or b"" for t in column.slice(begin, end - begin).to_pylist()]
                begin, size = end, 0
            size += length or 0
