"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyricstar.llm.common import store


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each id in ``links`` (a, b) reaches: (id, component).

    Large-star and small-star steps take turns until nothing changes. Every
    step keeps the components and at most the number of links; long chains
    take a logarithmic number of steps. Ids without links don't appear. Links
    from an id to itself are ignored.
    """
    def both_ways(edges: DataFrame) -> DataFrame:
        return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def point(neighbours: DataFrame) -> DataFrame:
        """Join each id's neighbours to the smallest id among them and itself."""
        smallest = neighbours.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        return neighbours.join(smallest, "a")

    edges = store(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while True:
        # Larger neighbours of each id move to the smallest neighbour ...
        large = point(both_ways(edges)).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # ... then each id and its smaller neighbours do the same.
        down = point(large.where("a != b").distinct())
        small = down.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            down.select("a", F.col("m").alias("b"))
        )
        after = store(small.where("a != b").distinct())
        # Stars, and nothing else, have no id that is both a member and a centre, nor a member of two.
        chained = after.join(after.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
        twice = after.groupBy("a").count().where("count > 1").select("a")
        if chained.select("a").unionByName(twice).isEmpty():
            break
        edges = after
    return after.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        after.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
