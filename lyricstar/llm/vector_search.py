"""Exact search for the vectors with the highest inner products, over a pivot-distance index.

One more component gives all vectors the same length, so that a higher inner
product is a smaller distance. Vectors are keyed by their nearest pivot and
their distance from it, in rings. By the triangle inequality, a ring at
distances a to b from a pivot holds nothing nearer to a query than its own
distance from the pivot less b, or a less that distance. Each query first
visits its nearest rings, and then those others that can still hold a better
vector than the k-th it has found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricstar.llm.common import column, read_table, store

#: Vectors that are fetched to choose pivots from, the pivots, and the rings around each.
PIVOT_SAMPLE = 2_048
PIVOTS = 32
RINGS = 16
#: Vectors or queries in one block; two blocks are multiplied at a time.
BLOCK_ROWS = 256
#: Largest integer that a float holds with all smaller ones.
EXACT = 2**53


def choose_pivots(sample: np.ndarray) -> np.ndarray:
    """Vectors far from each other: each next one is the farthest from those chosen."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    chosen, far = [0], np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < PIVOTS and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _key(vectors: DataFrame, pivots: np.ndarray, longest: float) -> DataFrame:
    """(id, vector, pivot, distances): the nearest pivot, and the distance from every pivot."""
    shared = vectors.sparkSession.sparkContext.broadcast((pivots, longest))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, longest = shared.value
        for batch in batches:
            x = _matrix(batch.column(1), pivots.shape[1] - 1).astype(float)
            rest = np.sqrt(np.maximum(longest - (x * x).sum(axis=1), 0))
            full = np.column_stack([x, rest])
            square = (full**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * full @ pivots.T
            distances = np.sqrt(np.maximum(square, 0))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(distances.argmin(axis=1).astype(np.int32)),
                 pa.array(list(distances), pa.list_(pa.float64()))],
                ["id", "vector", "pivot", "distances"],
            )

    return vectors.mapInArrow(key, "id long, vector array<long>, pivot int, distances array<double>")


def _blocks(rows: DataFrame, by: list[str]) -> DataFrame:
    """Pack (id, vector) into blocks of about BLOCK_ROWS with the same values of ``by``."""
    sizes = rows.groupBy(*by).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    return (
        rows.join(F.broadcast(sizes), by)  # one row for each of at most PIVOTS * RINGS cells
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
        .groupBy(*by, "part").agg(F.collect_list(F.struct("id", "vector")).alias("rows"))
    )


def _best(pairs: DataFrame, k: int, width: int) -> DataFrame:
    """The k best of each query in each pair of blocks (queries, rows), over all pairs."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                (q_ids, q), (v_ids, v) = (
                    (part.field("id").to_numpy(), _matrix(part.field("vector"), width))
                    for part in (batch.column(c)[n].values for c in range(2))
                )
                top = max(int(np.abs(q).max()), 1) * max(int(np.abs(v).max()), 1) * width
                scores = (q.astype(float) @ v.T.astype(float)).astype(np.int64) if top < EXACT else q @ v.T
                order = np.argsort(v_ids, kind="stable")  # ties go to the smaller id
                v_ids, scores = v_ids[order], scores[:, order]
                best = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
                ids, value = v_ids[best], np.take_along_axis(scores, best, axis=1)
                own = np.repeat(q_ids, best.shape[1])
                other = ids.ravel() != own
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[other]), pa.array(ids.ravel()[other]), pa.array(value.ravel()[other])],
                    ["query_id", "id", "score"],
                )

    found = pairs.select("queries", "rows").mapInArrow(multiply, "query_id long, id long, score long")
    ranked = found.groupBy("query_id").agg(
        F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("below"), "id"))), 1, k).alias("best")
    )
    return ranked


def highest_inner_products(
    vectors: DataFrame, queries: F.Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the highest scores for each row of ``vectors`` where ``queries`` holds.

    Components x become floor(1024 * x); the score is the integer inner
    product. Columns: ``query_id``, ``rank`` from 1, ``id_col``, ``score``;
    equal scores are ranked by the smaller id. A query is not its own result,
    and has fewer than ``k`` if there are fewer rows. Rows without an id, null
    vectors, those with null or non-finite components and those whose length
    isn't the most common one take no part. Of rows that repeat id and vector
    one counts.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        column(id_col).cast("long").alias("id"), column(vector_col).cast("array<double>").alias("x"), queries.alias("is_query")
    ).where("id is not null and x is not null and size(x) > 0").where(
        F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    common = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = common.n if common else 1
    rows = rows.where(F.size("x") == width).select(
        "id", F.transform("x", lambda x: F.floor(x * 1024)).alias("vector"), "is_query"
    ).dropDuplicates(["id", "vector"])
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    longest = rows.agg(F.max(length)).first()[0] or 0.0
    sample = rows.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(PIVOT_SAMPLE).select("vector").collect()
    x = np.array([r.vector for r in sample], float).reshape(-1, width)
    pivots = choose_pivots(np.column_stack([x, np.sqrt(np.maximum(longest - (x * x).sum(axis=1), 0))]))

    keyed = _key(rows.select("id", "vector"), pivots, longest)
    reach = 2 * np.sqrt(longest) + 1e-9  # no two points are farther apart
    ring = F.least(F.floor(F.element_at("distances", F.col("pivot") + 1) / (reach / RINGS / 2)), F.lit(2 * RINGS)).cast("int")
    index = store(keyed.withColumn("ring", ring))
    cells = index.groupBy("pivot", "ring").agg(
        F.count("*").alias("n"), F.min(F.element_at("distances", F.col("pivot") + 1)).alias("near"),
        F.max(F.element_at("distances", F.col("pivot") + 1)).alias("far"),
    )
    blocks = store(_blocks(index.select("id", "vector", "pivot", "ring"), ["pivot", "ring"]))
    asked = store(index.join(rows.where("is_query").select("id").distinct(), "id", "left_semi"))

    def cells_of(queries: DataFrame) -> DataFrame:
        """Every query with every cell, and the least distance that a vector there can have."""
        from_pivot = F.element_at("distances", F.col("c.pivot") + 1)
        return queries.withColumnRenamed("pivot", "home").join(
            F.broadcast(cells.alias("c"))  # at most PIVOTS * 2 * RINGS rows
        ).withColumn("least", F.greatest(from_pivot - F.col("c.far"), F.col("c.near") - from_pivot, F.lit(0.0)))

    def visit(wanted: DataFrame, parts: DataFrame) -> DataFrame:
        queries = _blocks(wanted, ["pivot", "ring"]).select("pivot", "ring", F.col("rows").alias("queries"))
        return _best(queries.join(parts, ["pivot", "ring"]), k, width)

    nearest = cells_of(asked.drop("ring")).where(F.col("c.n") > k).groupBy("id").agg(
        F.min(F.struct("least", F.col("c.pivot") != F.col("home"), "c.pivot", "c.ring", "vector")).alias("c")
    ).select("id", "c.vector", "c.pivot", "c.ring")
    first = visit(nearest, blocks.where("part = 0"))
    limit = first.where(F.size("best") == k).select(
        F.col("query_id").alias("id"), F.sqrt(2 * (F.lit(longest) + F.element_at("best", k)["below"])).alias("limit")
    )
    # The limit is widened by what rounding can take from a distance.
    open_cells = cells_of(asked.drop("ring").join(store(limit), "id", "left")).where(
        F.col("limit").isNull() | (F.col("least") <= F.col("limit") * (1 + 1e-6) + 1e-3 * (1 + reach / 1000))
    )
    best = visit(open_cells.select("id", "vector", "c.pivot", "c.ring"), blocks)
    return best.select("query_id", F.posexplode("best").alias("at", "b")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("b.id").alias(id_col), (-F.col("b.below")).alias("score")
    )


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth row of ``embeddings``, the ten rows with the highest inner products among all others."""
    return highest_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
