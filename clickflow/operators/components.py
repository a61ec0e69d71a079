"""Connected components of an undirected graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.sources.workspace import work_root

#: A vertex with very many neighbours is spread over so many join keys.
SALTS = 8


def _least_neighbour(pairs: DataFrame) -> DataFrame:
    """Give each pair (a, b) the least id among a and all of a's neighbours."""
    least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    least = least.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = pairs.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)).cast("int"))
    return salted.join(least, ["a", "salt"])


def connected_components(pairs: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component``, the least id that can be reached, for
    every id in a pair of the first two columns of ``pairs`` (of any type that has
    an order; a pair with a null, or of an id with itself, says nothing).

    Alternates two steps until nothing changes: link every vertex's greater
    neighbours to its least one, then link its smaller neighbours and itself
    to that least one. The number of rounds grows with the logarithm of the
    longest path. Each round is cut off by a checkpoint in the shared folder.
    """
    work_root(pairs.sparkSession)
    a, b = pairs.columns[:2]
    edges = pairs.select(a, b).dropna().select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = edges.where("a > b").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least_neighbour(both).where("b > a and b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        small = _least_neighbour(large)
        small = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a > b")
        edges = small.distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        roots.select(F.col("b").alias("id"), F.col("b").alias("component"))
    )
