"""Connected components of a link table, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.session import stage_table


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``: the least node of its component.

    Each pass hangs the larger neighbours of every node, then the smaller
    ones, under the least of them, until nothing moves; a component of n nodes
    needs about log n passes. Minima are aggregated before the shuffle, so a
    node with very many links is no burden.
    """
    edges = stage_table(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                        .filter("node != root").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.filter("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.filter("node != root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("e"))
        edges = stage_table(small.select("e.*").filter("node != root").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.union(edges.select("root", "root").distinct())
