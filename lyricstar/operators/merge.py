"""Type 1 merge (upsert) of a keyed source into a keyed target."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lyricstar.operators.quality import check_primary_key


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], strict: bool = False) -> DataFrame:
    """Overwrite matched target rows with the source, insert the rest, keep untouched rows.

    Written as ``target anti-join source-keys`` union ``source``: both sides are
    shuffled once on the keys and no row is deleted except by replacement.  The
    source must hold one row per key; applying the same source twice gives the
    same rows.  With ``strict``, a repeated source key fails the job instead of
    giving repeated rows.
    """
    cols = target.columns
    if strict:
        rows = F.count("*").over(Window.partitionBy(*keys))
        message = F.concat(F.lit("repeated source key "), F.to_json(F.struct(*keys)))
        source = source.withColumn("_key_rows", rows).where(
            F.when(F.col("_key_rows") == 1, True).otherwise(F.raise_error(message))
        )
    kept = target.join(source.select(*keys), on=list(keys), how="left_anti")
    return kept.unionByName(source.select(*cols))


def upsert_sources(
    target: DataFrame, sources: Mapping[str, DataFrame], keys: Sequence[str]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Upsert named sources one after another; a source that repeats a key is refused as a whole.

    Returns the table and, for each refused source, its repeated keys with their
    number of rows ``n``. So no row is overwritten by whichever duplicate comes last.
    """
    refused = {}
    for name, source in sources.items():
        repeated = check_primary_key(source, keys)
        if repeated.isEmpty():
            target = upsert(target, source, keys)
        else:
            refused[name] = repeated
    return target, refused
