"""Change feeds between two states of a keyed table, and applying them downstream."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyricstar.operators.merge import upsert


def _differs(values: Sequence[str]) -> F.Column:
    if not values:
        return F.lit(False)
    return reduce(
        lambda a, b: a | b,
        [~F.col(f"_o.{c}").eqNullSafe(F.col(f"_n.{c}")) for c in values],
    )


def table_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Net row changes from ``old`` to ``new`` keyed by ``keys``.

    A key only in ``new`` is an 'INSERT', a key only in ``old`` a 'DELETE', and a
    key whose other columns differ (nulls compare equal) yields the old image as
    'DELETE' and the new image as 'INSERT', both flagged ``_is_update``.  Unchanged
    keys yield nothing.  One full outer join on the keys.
    """
    cols = old.columns
    values = [c for c in cols if c not in keys]
    in_old = F.col("_o._present").isNotNull()
    in_new = F.col("_n._present").isNotNull()
    joined = old.withColumn("_present", F.lit(True)).alias("_o").join(
        new.withColumn("_present", F.lit(True)).alias("_n"), on=list(keys), how="full_outer"
    )
    changed = in_old & in_new & _differs(values)
    flagged = joined.where((in_old & ~in_new) | (~in_old & in_new) | changed).withColumn(
        "_is_update", changed
    )
    old_image = flagged.where(in_old).select(
        *[F.col(k) for k in keys],
        *[F.col(f"_o.{c}").alias(c) for c in values],
        F.lit("DELETE").alias("_action"),
        F.col("_is_update"),
    )
    new_image = flagged.where(in_new).select(
        *[F.col(k) for k in keys],
        *[F.col(f"_n.{c}").alias(c) for c in values],
        F.lit("INSERT").alias("_action"),
        F.col("_is_update"),
    )
    return old_image.unionByName(new_image).select(*cols, "_action", "_is_update")


def count_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row of (inserted, updated, deleted) key counts from ``old`` to ``new``."""
    values = [c for c in old.columns if c not in keys]
    joined = old.withColumn("_present", F.lit(True)).alias("_o").join(
        new.withColumn("_present", F.lit(True)).alias("_n"), on=list(keys), how="full_outer"
    )
    in_old = F.col("_o._present").isNotNull()
    in_new = F.col("_n._present").isNotNull()
    return joined.agg(
        F.count_if(~in_old & in_new).alias("inserted"),
        F.count_if(in_old & in_new & _differs(values)).alias("updated"),
        F.count_if(in_old & ~in_new).alias("deleted"),
    )


def upsert_flagged(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``upsert`` with what became of each row in ``_change``: 'I' inserted, 'U' updated, null as it was.

    Keys aren't null and each table holds one row per key.
    """
    values = [c for c in target.columns if c not in keys]
    joined = target.withColumn("_present", F.lit(True)).alias("_o").join(
        source.withColumn("_present", F.lit(True)).alias("_n"), on=list(keys), how="full_outer"
    )
    in_old, in_new = F.col("_o._present").isNotNull(), F.col("_n._present").isNotNull()
    return joined.select(
        *keys,
        *[F.when(in_new, F.col(f"_n.{c}")).otherwise(F.col(f"_o.{c}")).alias(c) for c in values],
        F.when(in_new & ~in_old, F.lit("I")).when(in_new & _differs(values), F.lit("U")).alias("_change"),
    ).select(*target.columns, "_change")


def apply_changes(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply a change feed to a downstream keyed table.

    Only after-images ('INSERT' rows) are upserted; 'DELETE' images of updates are
    ignored, and pure deletes are not propagated (warehouse entities never
    vanish).  Applying the same changes twice gives the same rows.
    """
    after = changes.where(F.col("_action") == F.lit("INSERT")).select(*target.columns)
    return upsert(target, after, keys)
