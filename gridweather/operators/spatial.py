"""Spatial operators on exact grid points: neighbour graphs and connected areas.

Two points of a group are neighbours when their latitudes differ by at most
``dlat`` and their longitudes by at most ``dlon``. Points are bucketed into
cells of exactly ``dlat`` x ``dlon``, which keeps the edge set linear in the
number of points instead of emitting all pairs:

* points sharing a cell are all neighbours, so each is linked to the cell's
  smallest point (a star, not a clique);
* two cells side by side (or one above the other) are connected exactly
  when their facing extremes are within range (``min - max <= d``, and
  floating subtraction is monotone, so the extreme pair decides);
* two diagonal cells are compared only through their staircase points (a
  point dominated towards the other cell can never be the only witness), a
  window over each cell.

Components are found by minimum-label propagation with pointer jumping;
every round's labels are checkpointed into the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridweather.session import ensure_checkpoint_dir


def _cells(points: DataFrame, group: list[str], dlat: float, dlon: float) -> DataFrame:
    return points.select(
        *group,
        "latitude",
        "longitude",
        F.floor(F.col("latitude") / F.lit(dlat)).cast("long").alias("cy"),
        F.floor(F.col("longitude") / F.lit(dlon)).cast("long").alias("cx"),
    )


def _node(lat: str = "latitude", lon: str = "longitude") -> Column:
    return F.struct(F.col(lat).alias("latitude"), F.col(lon).alias("longitude"))


def _staircase(cells: DataFrame, group: list[str], lat_desc: bool, lon_desc: bool) -> DataFrame:
    """Points of each cell not dominated in the given direction (largest/smallest lat, then lon)."""
    lat_o = F.col("latitude").desc() if lat_desc else F.col("latitude").asc()
    lon_o = F.col("longitude").desc() if lon_desc else F.col("longitude").asc()
    w = Window.partitionBy(*group, "cy", "cx").orderBy(lat_o, lon_o).rowsBetween(Window.unboundedPreceding, -1)
    best = F.max("longitude").over(w) if lon_desc else F.min("longitude").over(w)
    beats = F.col("longitude") > F.col("_best") if lon_desc else F.col("longitude") < F.col("_best")
    return cells.withColumn("_best", best).where(F.col("_best").isNull() | beats).drop("_best")


def neighbour_edges(points: DataFrame, group: list[str], dlat: float, dlon: float) -> DataFrame:
    """Undirected edges (node, nbr) whose connected components are the neighbour areas."""
    cells = _cells(points, group, dlat, dlon)
    reps = cells.groupBy(*group, "cy", "cx").agg(
        F.min(_node()).alias("rep"),
        F.min("latitude").alias("lat_lo"),
        F.max("latitude").alias("lat_hi"),
        F.min("longitude").alias("lon_lo"),
        F.max("longitude").alias("lon_hi"),
    )
    star = cells.join(reps.select(*group, "cy", "cx", "rep"), [*group, "cy", "cx"]).select(
        *group, _node().alias("node"), F.col("rep").alias("nbr")
    )
    a = reps.select(*group, *[F.col(c).alias(f"a_{c}") for c in ("cy", "cx", "rep", "lat_hi", "lon_hi", "lon_lo")])
    b = reps.select(*group, *[F.col(c).alias(f"b_{c}") for c in ("cy", "cx", "rep", "lat_lo", "lon_lo")])

    def adjacent(dy: int, dx: int) -> DataFrame:
        return a.withColumn("b_cy", F.col("a_cy") + dy).withColumn("b_cx", F.col("a_cx") + dx).join(
            b, [*group, "b_cy", "b_cx"]
        )

    right = adjacent(0, 1).where(F.col("b_lon_lo") - F.col("a_lon_hi") <= F.lit(dlon))
    up = adjacent(1, 0).where(F.col("b_lat_lo") - F.col("a_lat_hi") <= F.lit(dlat))
    side = right.unionByName(up).select(*group, F.col("a_rep").alias("node"), F.col("b_rep").alias("nbr"))

    def diagonal(dx: int) -> DataFrame:
        pairs = adjacent(1, dx).select(*group, "a_cy", "a_cx", "b_cy", "b_cx", "a_rep", "b_rep")
        # A lies below B: A's witnesses are its highest points leaning towards B, B's its lowest leaning to A.
        sa = _staircase(cells, group, lat_desc=True, lon_desc=dx > 0).select(
            *group, F.col("cy").alias("a_cy"), F.col("cx").alias("a_cx"), F.col("latitude").alias("p_lat"),
            F.col("longitude").alias("p_lon"),
        )
        sb = _staircase(cells, group, lat_desc=False, lon_desc=dx < 0).select(
            *group, F.col("cy").alias("b_cy"), F.col("cx").alias("b_cx"), F.col("latitude").alias("q_lat"),
            F.col("longitude").alias("q_lon"),
        )
        cand = pairs.join(sa, [*group, "a_cy", "a_cx"]).join(sb, [*group, "b_cy", "b_cx"])
        close = (F.abs(F.col("q_lat") - F.col("p_lat")) <= F.lit(dlat)) & (
            F.abs(F.col("q_lon") - F.col("p_lon")) <= F.lit(dlon)
        )
        return cand.where(close).select(*group, F.col("a_rep").alias("node"), F.col("b_rep").alias("nbr")).distinct()

    edges = star.unionByName(side).unionByName(diagonal(1)).unionByName(diagonal(-1))
    edges = edges.where(F.col("node") != F.col("nbr"))
    return edges.unionByName(edges.select(*group, F.col("nbr").alias("node"), F.col("node").alias("nbr"))).distinct()


def connected_areas(points: DataFrame, group: list[str], dlat: float, dlon: float) -> DataFrame:
    """Label every point with the smallest (latitude, longitude) of its connected area.

    Each round every node takes the smallest label among itself and its
    neighbours, then jumps to its label's label. Labels only ever name nodes
    of the same area and never grow, so the loop stops at the area minimum;
    the driver reads one count per round.
    """
    ensure_checkpoint_dir(points.sparkSession)
    edges = neighbour_edges(points, group, dlat, dlon).checkpoint()
    labels = points.select(*group, _node().alias("node"), _node().alias("label")).distinct().checkpoint()
    while True:
        offered = edges.join(labels.withColumnRenamed("node", "nbr"), [*group, "nbr"]).select(*group, "node", "label")
        spread = labels.unionByName(offered).groupBy(*group, "node").agg(F.min("label").alias("label"))
        hop = spread.select(*group, F.col("node").alias("label"), F.col("label").alias("hop"))
        best = (
            spread.join(hop, [*group, "label"], "left")
            .select(*group, "node", F.least("label", F.coalesce("hop", "label")).alias("label"))
            .checkpoint()
        )
        changed = best.join(labels.withColumnRenamed("label", "old"), [*group, "node"]).where(F.col("label") != F.col("old"))
        labels = best
        if changed.limit(1).count() == 0:
            break
    return labels.select(*group, F.col("node.latitude").alias("latitude"), F.col("node.longitude").alias("longitude"), "label")
