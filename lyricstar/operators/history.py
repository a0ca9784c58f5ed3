"""Append-only history tables: staging new row versions and reading them back.

A history table holds typed row versions with audit columns and is partitioned
by ``batch_id``.  Versions are only ever appended; a value going A, B, A stays
recorded as A then B, because the return to A equals a version already held.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lyricstar.session import ensure_checkpoint_dir


def audit_columns(rows: DataFrame, insert_dt: Column, insert_by: str = "System") -> DataFrame:
    """Stamp rows with the load time and loading user."""
    return rows.withColumns({"insert_dt": insert_dt, "insert_by": F.lit(insert_by)})


def append_unseen(batch_rows: DataFrame, history: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of a batch equal to no history row on all of ``cols``.

    This is an anti join, not a set difference: identical new rows within the
    batch are all kept, and a null business value never matches (rows reaching
    this point have none).  Only the key columns of the history are read, so the
    scan is pruned to them.
    """
    return batch_rows.join(history.select(*cols), on=list(cols), how="left_anti")


def _descending_key(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return -col


def latest_version(
    history: DataFrame,
    keys: Sequence[str],
    newest: Sequence[Column | str],
    tie: Sequence[Column | str] = (),
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per key: the newest version, ties broken by the smallest ``tie``.

    ``newest`` columns are numeric (batch ids, epoch micros); larger is newer.
    Implemented as a single ``min(struct(...))`` aggregation rather than a
    ``row_number`` window: the aggregate combines map-side, so a key holding a
    large share of the rows does not land whole in one task.
    """
    payload = list(payload) if payload is not None else [c for c in history.columns if c not in keys]
    order_fields = [_descending_key(c).alias(f"_o{i}") for i, c in enumerate(newest)]
    tie_fields = [
        (F.col(c) if isinstance(c, str) else c).alias(f"_t{i}") for i, c in enumerate(tie)
    ]
    # Order fields, then ties, then payload: min() over the struct picks the newest
    # row, the smallest tie, and makes the choice among full duplicates deterministic.
    best = F.min(F.struct(*order_fields, *tie_fields, *[F.col(c).alias(c) for c in payload]))
    picked = history.groupBy(*keys).agg(best.alias("_best"))
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def validity_intervals(
    history: DataFrame,
    keys: Sequence[str],
    start_col: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    is_current: str = "is_current",
    num_partitions: int | None = None,
) -> DataFrame:
    """Derive SCD type 2 ranges from version start times.

    ``valid_to`` is the smallest start time of the same key that is greater than
    the row's own; rows of one key with equal start times share both values.

    The successor is found without gathering a key in one task: the distinct
    (key, start) pairs are range-partitioned on (key, start), so a key holding
    a large share of the rows spans several partitions; ``lead`` runs within
    each partition, and a partition's last pair takes its successor from the
    next non-empty partition's first pair, read from a table of one row per
    partition.  The ranged pairs are checkpointed so both uses see the same
    partitioning.
    """
    spark = history.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    starts = history.select(*keys, start_col).where(F.col(start_col).isNotNull()).distinct()
    ranged = (
        starts.repartitionByRange(max(1, n), *keys, start_col)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("_pid", *keys).orderBy(start_col)
    with_next = ranged.withColumn("_next", F.lead(start_col).over(within))
    pair = F.struct(*[F.col(k) for k in keys], F.col(start_col).alias("_t"))
    edges = ranged.groupBy("_pid").agg(F.min(pair).alias("_first"), F.max(pair).alias("_last"))
    # One row per non-empty partition: ordering them in one task is bounded.
    edges = edges.withColumn("_following", F.lead("_first").over(Window.orderBy("_pid")))
    joined = with_next.join(F.broadcast(edges.select("_pid", "_last", "_following")), "_pid")
    same_key = reduce(lambda a, b: a & b, [F.col(f"_following.{k}") == F.col(k) for k in keys])
    carried = F.when(
        F.col("_next").isNull() & (pair == F.col("_last")) & F.col("_following").isNotNull() & same_key,
        F.col("_following._t"),
    )
    bounds = joined.select(*keys, start_col, F.coalesce("_next", carried).alias(valid_to))
    out = history.join(bounds, on=[*keys, start_col], how="inner")
    return (
        out.withColumn(valid_from, F.col(start_col))
        .withColumn(is_current, F.col(valid_to).isNull())
    )
