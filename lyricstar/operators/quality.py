"""Integrity checks that return violations instead of enforcing constraints.

Parquet tables accept nulls in columns declared NOT NULL and have no key
constraints, so the declared rules become operators whose output is empty for
a correct table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyricstar.functions.text import MAX_TEXT_LENGTH


def check_columns(
    rows: DataFrame,
    text_cols: Sequence[str],
    not_null: Sequence[str] | None = None,
    max_length: int = MAX_TEXT_LENGTH,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per (row, failing column): the column name and reason.

    The reason is 'null' for a null in a NOT NULL column, or 'too_long' for more
    than ``max_length`` code points.  ``carry`` columns are copied to the output
    to identify the row.  Repeated input rows give repeated output rows.
    """
    not_null = list(text_cols if not_null is None else not_null)
    checks = []
    for c in text_cols:
        reason = F.when(F.col(c).isNull() & F.lit(c in not_null), F.lit("null")).when(
            F.length(c) > F.lit(max_length), F.lit("too_long")
        )
        checks.append(F.struct(F.lit(c).alias("column"), reason.alias("reason")))
    exploded = rows.select(*carry, F.explode(F.array(*checks)).alias("_c"))
    return exploded.where(F.col("_c.reason").isNotNull()).select(
        *carry, F.col("_c.column").alias("column"), F.col("_c.reason").alias("reason")
    )


def check_primary_key(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row count ``n``.

    A plain aggregation: partial counts combine map-side before the shuffle, so
    a hot key value costs one row per map task.
    """
    return table.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_foreign_key(
    child: DataFrame, parent: DataFrame, child_keys: Sequence[str], parent_keys: Sequence[str]
) -> DataFrame:
    """Child rows whose non-null foreign key matches no parent row (orphans)."""
    cond = reduce(
        lambda a, b: a & b,
        [child[c] == parent[p] for c, p in zip(child_keys, parent_keys)],
    )
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in child_keys])
    return child.where(present).join(parent, cond, "left_anti")
