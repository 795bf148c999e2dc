"""Polygons, contiguity, spatial weights and spatial autocorrelation tests.

Neighbours are found with a grid equi-join on vertices instead of pairwise
polygon tests: every vertex is keyed by the grid cell it lies in, each
vertex of the probe side is also keyed by the (at most four) cells its
tolerance box overlaps, and the join on cell keys yields only nearby pairs.
Work grows with the number of vertices, never with the square of the number
of areas.  Graph algorithms (connected components, permutation tests) are
iterated joins and aggregates over edge tables.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from panelforge.functions.distributions import normal_upper
from panelforge.operators import graph
from panelforge.session import materialize


def boundary_vertices(boundaries: DataFrame, id_col: str = "msoa21cd", geom: str = "geometry") -> DataFrame:
    """One row per point of every ring of every polygon (closing point included)."""
    parts = boundaries.select(id_col, F.posexplode(geom).alias("part", "_poly"))
    rings = parts.select(id_col, "part", F.posexplode("_poly").alias("ring", "_ring"))
    pts = rings.select(id_col, "part", "ring", F.posexplode("_ring").alias("seq", "_pt"))
    return pts.select(
        id_col,
        F.col("part").cast("int"),
        F.col("ring").cast("int"),
        F.col("seq").cast("int"),
        F.col("_pt")[0].cast("double").alias("x"),
        F.col("_pt")[1].cast("double").alias("y"),
    )


def queen_neighbours(
    vertices: DataFrame,
    id_col: str = "msoa21cd",
    tol: float = 1e-6,
    cell: float = 1e-3,
) -> DataFrame:
    """Ordered pairs of distinct areas with vertices within ``tol`` in both coordinates.

    ``cell`` is the grid size used as join key; it must be at least
    ``tol`` so a tolerance box overlaps at most two cells per axis.
    """
    if cell < tol:
        raise ValueError("cell must be at least tol")
    pts = vertices.select(F.col(id_col).alias("_id"), "x", "y").distinct()
    build = pts.select(
        F.col("_id").alias("dst"),
        F.col("x").alias("bx"),
        F.col("y").alias("by"),
        F.floor(F.col("x") / cell).alias("cx"),
        F.floor(F.col("y") / cell).alias("cy"),
    )
    probe = pts.select(
        F.col("_id").alias("src"),
        "x",
        "y",
        F.explode(F.sequence(F.floor((F.col("x") - tol) / cell), F.floor((F.col("x") + tol) / cell))).alias("cx"),
    ).select(
        "src",
        "x",
        "y",
        "cx",
        F.explode(F.sequence(F.floor((F.col("y") - tol) / cell), F.floor((F.col("y") + tol) / cell))).alias("cy"),
    )
    near = probe.join(build, ["cx", "cy"]).where(
        (F.col("src") != F.col("dst"))
        & (F.abs(F.col("x") - F.col("bx")) <= tol)
        & (F.abs(F.col("y") - F.col("by")) <= tol)
    )
    return near.select("src", "dst").distinct()


def row_standardised(edges: DataFrame) -> DataFrame:
    """w = 1 / degree(src) for each directed edge; each source's weights sum to 1."""
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    return edges.join(deg, "src").select("src", "dst", (F.lit(1.0) / F.col("_deg")).alias("w"))


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "msoa21cd") -> DataFrame:
    """Label each node with the smallest node id reachable from it, and the component size.

    Isolated nodes keep themselves.
    """
    found = graph.connected_components(edges).withColumnRenamed("node", "_node")
    labels = nodes.select(node).distinct().join(found, F.col(node) == F.col("_node"), "left").select(
        node, F.coalesce("component", node).alias("component"))
    sizes = labels.groupBy(F.col("component").alias("_component")).agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, F.col("component") == F.col("_component")).select(node, "component", "size")


def spatial_lag(values: DataFrame, edges: DataFrame, area: str = "msoa_code", by: str = "year") -> DataFrame:
    """Mean of each area's neighbours' values in the same period.

    ``values`` has one row per (area, period) with ``value``.  Areas keep a
    row when none of their neighbours has a value (lag NULL, 0 used).
    """
    e = edges.select(F.col("src").alias(area), F.col("dst").alias("_dst"))
    nbv = values.select(F.col(area).alias("_nb"), F.col(by).alias("_by"), F.col("value").alias("_nv"))
    j = values.join(e, area, "left").join(
        nbv, (F.col("_dst") == F.col("_nb")) & (F.col(by) == F.col("_by")), "left"
    )
    return j.groupBy(area, by, "value").agg(
        F.count("_nv").alias("neighbours_used"), F.avg("_nv").alias("lag")
    ).select(area, by, "value", "neighbours_used", "lag")


def _year_graph(values: DataFrame, edges: DataFrame, area: str, by: str) -> tuple[DataFrame, DataFrame]:
    """Per period: the areas with a value (z = value - period mean) and their weighted edges."""
    stats = values.groupBy(by).agg(F.avg("value").alias("_mean"))
    v = values.join(stats, by).select(by, area, (F.col("value") - F.col("_mean")).alias("z"))
    src = v.select(F.col(by), F.col(area).alias("src"))
    dst = v.select(F.col(by).alias("_b2"), F.col(area).alias("_d2"))
    ed = edges.select("src", "dst").join(src, "src")
    ed = ed.join(dst, (F.col("dst") == F.col("_d2")) & (F.col(by) == F.col("_b2")))
    ed = ed.select(by, "src", "dst")
    deg = ed.groupBy(by, "src").agg(F.count(F.lit(1)).alias("_deg"))
    w = ed.join(deg, [by, "src"]).select(by, "src", "dst", (F.lit(1.0) / F.col("_deg")).alias("w"))
    return v, w


def morans_i(values: DataFrame, edges: DataFrame, area: str = "msoa_code", by: str = "year") -> DataFrame:
    """Moran's I per period with its randomisation variance (Cliff and Ord).

    ``values``: one row per (area, period) with ``value``.  Within a period
    the graph keeps edges whose ends both have a value, with weights
    1/degree.  n counts areas with a neighbour; the mean, sum of squares and
    kurtosis use all areas.  The test is one-sided (greater).
    """
    v, w = _year_graph(values, edges, area, by)
    zi = v.select(by, F.col(area).alias("src"), F.col("z").alias("zi"))
    zj = v.select(F.col(by).alias("_b"), F.col(area).alias("_d"), F.col("z").alias("zj"))
    wz = w.join(zi, [by, "src"]).join(zj, (F.col("dst") == F.col("_d")) & (F.col(by) == F.col("_b")))
    cross = wz.groupBy(by).agg(F.sum(F.col("w") * F.col("zi") * F.col("zj")).alias("cross"))
    wt = w.select(by, F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("w").alias("wt"))
    sym = w.join(wt, [by, "src", "dst"], "full_outer").select(
        by, "src", "dst", F.coalesce("w", F.lit(0.0)).alias("w"), F.coalesce("wt", F.lit(0.0)).alias("wt")
    )
    s1 = sym.groupBy(by).agg((F.sum((F.col("w") + F.col("wt")) ** 2) / 2).alias("S1"), F.sum("w").alias("S0"))
    rows_ = w.groupBy(by, F.col("src").alias("a")).agg(F.sum("w").alias("r"))
    cols_ = w.groupBy(by, F.col("dst").alias("a")).agg(F.sum("w").alias("c"))
    s2 = (
        rows_.join(cols_, [by, "a"], "full_outer")
        .groupBy(by)
        .agg(F.sum((F.coalesce("r", F.lit(0.0)) + F.coalesce("c", F.lit(0.0))) ** 2).alias("S2"))
    )
    nn = w.groupBy(by).agg(F.count_distinct("src").alias("n"))
    mom = v.groupBy(by).agg(
        F.count(F.lit(1)).alias("areas"),
        F.sum(F.col("z") ** 2).alias("m2"),
        F.sum(F.col("z") ** 4).alias("m4"),
    )
    j = mom.join(nn, by, "left").join(s1, by, "left").join(s2, by, "left").join(cross, by, "left")
    n, S0, S1, S2 = F.col("n").cast("double"), F.col("S0"), F.col("S1"), F.col("S2")
    div = F.try_divide
    I = div(div(n, S0) * F.col("cross"), F.col("m2"))
    E = div(F.lit(-1.0), n - 1)
    b2 = div(F.col("areas") * F.col("m4"), F.col("m2") ** 2)
    var = div(
        n * ((n * n - 3 * n + 3) * S1 - n * S2 + 3 * S0 * S0)
        - b2 * ((n * n - n) * S1 - 2 * n * S2 + 6 * S0 * S0),
        (n - 1) * (n - 2) * (n - 3) * S0 * S0,
    ) - E * E
    out = j.select(
        by,
        F.col("areas").cast("long").alias("areas"),
        F.when(F.col("m2") > 0, I).alias("moran_i"),
        F.when(n > 1, E).alias("expectation"),
        F.when(n > 3, var).alias("variance"),
    )
    z = F.try_divide(F.col("moran_i") - F.col("expectation"), F.sqrt("variance"))
    return out.withColumn("z_score", F.when(F.col("variance") > 0, z))


@F.pandas_udf(DoubleType())
def _normal_upper(z: pd.Series) -> pd.Series:
    return z.map(normal_upper).astype("float64")


def with_p_values(df: DataFrame) -> DataFrame:
    """Add the upper-tail normal p-value of ``z_score``, computed on the executors."""
    return df.withColumn("p_value", _normal_upper(F.col("z_score")))


def morans_i_permutation(
    values: DataFrame,
    edges: DataFrame,
    area: str = "msoa_code",
    by: str = "year",
    permutations: int = 999,
    seed: int = 20240401,
    rows_per_task: int = 500_000,
) -> DataFrame:
    """Permutation p-value of Moran's I per period.

    Values are shuffled among the period's areas ``permutations`` times.
    Each permutation is a random ranking within (period, permutation); the
    permuted values meet the weighted edges through two equi-joins, and one
    aggregate per (period, permutation) gives each permuted statistic.
    Nothing is collected per area or per permutation, and a task ranks about
    ``rows_per_task`` permuted values.  A period without
    neighbours, or whose values are all equal, has no statistic and no p-value.
    """
    v, w = _year_graph(values, edges, area, by)
    stats = v.groupBy(by).agg(F.sum(F.col("z") ** 2).alias("m2"))
    nn = w.groupBy(by).agg(F.count_distinct("src").alias("n"), F.sum("w").alias("S0"))
    # Permutation 0 is the observed arrangement.  In every other one, the
    # area in position r of the (period, permutation) group by code receives
    # the value of the area in position r of a random order.  Both orders are
    # windows over (period, permutation), so the work spreads over
    # periods x permutations rather than one task per period.  The number of
    # tasks follows the number of rows: these compress so well that Spark,
    # which goes by the shuffled bytes, would put them all into one task.
    tasks = 1 + values.count() * permutations // rows_per_task
    perms = v.select(by, area, "z", F.explode(F.sequence(F.lit(1), F.lit(permutations))).alias("p")).repartition(tasks, by, "p")
    group = Window.partitionBy(by, "p")
    ranked = perms.select(
        by, "p", area, "z",
        F.row_number().over(group.orderBy(area)).alias("_seat"),
        F.row_number().over(group.orderBy(F.rand(seed), area)).alias("_draw"),
    )
    seats = ranked.select(by, "p", area, "_seat")
    draws = ranked.select(by, "p", F.col("_draw").alias("_seat"), F.col("z").alias("zp"))
    shuffled = seats.join(draws, [by, "p", "_seat"]).select(by, "p", area, "zp")
    observed_values = v.select(by, F.lit(0).alias("p"), area, F.col("z").alias("zp"))
    placed = materialize(observed_values.unionByName(shuffled))
    zi = placed.select(by, "p", F.col(area).alias("src"), F.col("zp").alias("zi"))
    zj = placed.select(by, "p", F.col(area).alias("dst"), F.col("zp").alias("zj"))
    cross = (
        w.join(zi, [by, "src"]).join(zj, [by, "p", "dst"])
        .groupBy(by, "p")
        .agg(F.sum(F.col("w") * F.col("zi") * F.col("zj")).alias("cross"))
    )
    stat = cross.join(stats, by).join(nn, by).select(
        by, "p", F.try_divide(F.try_divide(F.col("n"), F.col("S0")) * F.col("cross"), F.col("m2")).alias("I")
    )
    observed = stat.where(F.col("p") == 0).select(by, F.col("I").alias("moran_i"))
    sims = stat.where(F.col("p") > 0)
    ge = sims.join(observed, by).groupBy(by).agg(
        F.count_if(F.col("I") >= F.col("moran_i") - 1e-12).alias("_ge")
    )
    p_value = (F.coalesce("_ge", F.lit(0)) + 1) / F.lit(permutations + 1.0)
    return values.select(by).distinct().join(observed, by, "left").join(ge, by, "left").select(
        by,
        "moran_i",
        F.lit(permutations).cast("int").alias("permutations"),
        F.when(F.col("moran_i").isNotNull(), p_value).alias("p_value"),
    )
