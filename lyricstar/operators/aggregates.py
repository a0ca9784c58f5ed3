"""Aggregations used when normalizing names and building the fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def canonicalize_names(
    rows: DataFrame, code: Column, name_col: str, code_out: str, name_out: str
) -> DataFrame:
    """Fold spellings into one code; the smallest spelling (code point order) is the name.

    Also returns ``spellings``, the number of distinct spellings folded.  Spark
    compares strings by UTF-8 bytes, which orders them by code point.
    """
    return (
        rows.select(code.alias(code_out), F.col(name_col).alias("_name"))
        .groupBy(code_out)
        .agg(F.min("_name").alias(name_out), F.count_distinct("_name").alias("spellings"))
    )
