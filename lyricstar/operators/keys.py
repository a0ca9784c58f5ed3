"""Surrogate key assignment without a global single-partition window.

New natural keys get unique ids above every id given so far.  Codes are dealt
to a fixed number of buckets by their hash and numbered within each bucket; the
buckets' offsets (one row per bucket, so a bounded broadcast) make the ids dense:
``start_after + 1 .. start_after + n``.  The bucket is a column, not the Spark
partition that a row happens to be in, since Spark may merge partitions
differently each time that it reads the codes.  So every id is a deterministic
function of the set of codes, and a recomputed stage (an executor lost mid-job)
reproduces the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def assign_surrogate_keys(
    codes: DataFrame,
    code_col: str,
    id_col: str,
    start_after: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Give each distinct ``code_col`` value a unique id above ``start_after``.

    ``codes`` must hold distinct codes.  Returns ``(code_col, id_col)``.
    """
    spark: SparkSession = codes.sparkSession
    n = max(1, num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = codes.select(code_col, F.pmod(F.hash(code_col), F.lit(n)).alias("_bucket"))
    position = F.row_number().over(Window.partitionBy("_bucket").orderBy(code_col))
    sizes = dealt.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return dealt.withColumn("_pos", position).join(F.broadcast(offsets.select("_bucket", "_before")), "_bucket").select(
        code_col,
        (F.lit(start_after).cast("bigint") + F.col("_before") + F.col("_pos")).alias(id_col),
    )
