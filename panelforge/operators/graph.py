"""Connected components of a graph given by its edges."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.session import materialize

EDGES_PER_TASK = 50_000
_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def _shuffled_for(spark: SparkSession, edges: int) -> Iterator[int]:
    """Shuffle into as many partitions as so many edges need; their number is unrelated to that of the texts or areas linked."""
    before = spark.conf.get(_PARTITIONS)
    parts = max(spark.sparkContext.defaultParallelism, edges // EDGES_PER_TASK)
    spark.conf.set(_PARTITIONS, str(parts))
    try:
        yield parts
    finally:
        spark.conf.set(_PARTITIONS, before)


def _state(edges: DataFrame) -> tuple[int, int]:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first())


def _least(edges: DataFrame) -> DataFrame:
    """The smallest of the smaller neighbours of each node that has any."""
    return edges.groupBy(F.col("node").alias("n")).agg(F.min("low").alias("m"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """The smallest node that each node can reach.

    Returns ``node`` and ``component`` for every node with an edge, the
    smallest of each component included.  Edges count in both directions;
    loops, repeats and edges with a NULL end add nothing.

    Two steps alternate until nothing changes.  The first ties all larger
    neighbours of a node to the smallest of its neighbourhood, the second ties
    all smaller neighbours to the smallest one.  Long chains halve, so the
    number of rounds grows with the logarithm of the longest path.  The
    smallest neighbour is found by partial aggregation; the edges of a node
    with very many meet it in a join, which adaptive execution splits.
    """
    now = materialize(
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("low"))
        .where("node != low").distinct())
    before, state = None, _state(now)
    with _shuffled_for(edges.sparkSession, state[0]) as parts:
        now = now.coalesce(parts)
        while state != before:
            large = (now.join(_least(now), F.col("low") == F.col("n"), "left")
                     .select("node", F.coalesce("m", "low").alias("low")).distinct())
            least = _least(large)
            small = (large.join(least, F.col("node") == F.col("n")).where("low != m")
                     .select(F.col("low").alias("node"), F.col("m").alias("low")))
            now = materialize(small.union(least).distinct())
            before, state = state, _state(now)
    roots = now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return now.select("node", F.col("low").alias("component")).union(roots)
