"""Ordinary kriging of point values onto a regular grid.

The work is bounded by geometry, not by how many stations there are: where they are
crowded, those of a date are first summed up in blocks of ``BLOCK_DEG``. Elsewhere
each station is a block of its own.

* The empirical semivariogram pools every same-date pair closer than
  ``max_lag_deg`` in both latitude and longitude. What all pairs of two blocks add
  to it follows from the blocks' sums, so only blocks are paired, by an equi-join of
  neighbouring cells. Pairs are binned by distance and only the per-bin sums reach
  the driver.
* An exponential model (nugget, partial sill, range) is fitted to those few bins by
  weighted least squares: one pooled model on the driver, or one model per date on
  the executors (``ordinary_kriging_by_date``), joined to that date's nodes.
* Every grid node gathers the ``NEAREST`` blocks within ``radius_deg`` into an array,
  and a scalar pandas UDF solves the systems of many nodes per Arrow batch. Nodes that
  find none look twice as far, in blocks twice as wide, until each has a value.

Distances are equirectangular kilometres. With ``gamma(0) = 0`` kriging is
exact: a station on a node gives its value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweather.session import ensure_checkpoint_dir

KM_PER_DEG = 111.195

#: A cell as wide as the search radius with more stations than this is crowded on that date.
CROWDED = 1000
#: In crowded cells, stations within about 2 km are taken together.
BLOCK_DEG = 0.02
#: Blocks that a node's value is made from; those farther away are hidden behind them.
NEAREST = 64
#: The mean distance between two places in a square with sides of 1, for pairs in one block.
WITHIN_BLOCK = 0.5214

_OFFSETS = [(y, x) for y in (-1, 0, 1) for x in (-1, 0, 1)]


@dataclass(frozen=True)
class Variogram:
    """Exponential semivariogram ``nugget + sill * (1 - exp(-h / range_km))`` for h > 0, 0 at h = 0.

    ``range_km = inf`` with ``sill = 0`` is the linear fallback ``nugget * h``.
    """

    nugget: float
    sill: float
    range_km: float

    def __call__(self, h: np.ndarray) -> np.ndarray:
        h = np.asarray(h, dtype=float)
        if math.isinf(self.range_km):
            g = self.nugget * h
        else:
            g = self.nugget + self.sill * (1.0 - np.exp(-h / self.range_km))
        return np.where(h > 0, g, 0.0)


def _km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    mid = F.radians((lat1 + lat2) / 2)
    dy = (lat1 - lat2) * F.lit(KM_PER_DEG)
    dx = (lon1 - lon2) * F.lit(KM_PER_DEG) * F.cos(mid)
    return F.sqrt(dy * dy + dx * dx)


def _cell(c: str, size: float) -> Column:
    return F.floor(F.col(c) / F.lit(size)).cast("long")


def _neighbour_cells(df: DataFrame, lat: str, lon: str, size: float) -> DataFrame:
    """Each row once per cell of its 3 x 3 neighbourhood (columns ``_cy``, ``_cx``)."""
    offsets = F.array(*[F.struct(F.lit(y).alias("y"), F.lit(x).alias("x")) for y, x in _OFFSETS])
    return df.withColumn("_o", F.explode(offsets)).select(
        *df.columns,
        (_cell(lat, size) + F.col("_o.y")).alias("_cy"),
        (_cell(lon, size) + F.col("_o.x")).alias("_cx"),
    )


def _blocks(obs: DataFrame, cell_deg: float, size: float = BLOCK_DEG) -> DataFrame:
    """Mean place and value ``v`` of stations, their number and their sums: of each one, or in crowded cells of each block."""
    cell = lambda: [_cell("latitude", cell_deg).alias("_cy"), _cell("longitude", cell_deg).alias("_cx")]
    crowded = obs.select("date", *cell()).groupBy("date", "_cy", "_cx").count().where(F.col("count") > CROWDED).withColumnRenamed("count", "_crowd")
    own = lambda c: F.when(F.col("_crowd").isNull(), F.col(c)).otherwise(_cell(c, size))
    return obs.select("*", *cell()).join(crowded, ["date", "_cy", "_cx"], "left").groupBy("date", "_cy", "_cx", "_crowd", own("latitude").alias("_by"), own("longitude").alias("_bx")).agg(
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.avg("v").alias("v"),
        F.count(F.lit(1)).alias("n"),
        F.sum("v").alias("total"),
        F.sum(F.col("v") * F.col("v")).alias("squares"),
    ).drop("_cy", "_cx", "_crowd", "_by", "_bx")


def empirical_semivariogram(obs: DataFrame, max_lag_deg: float, bin_km: float, by: Sequence[str] = ()) -> DataFrame:
    """Per distance bin (and ``by``, e.g. ``["date"]``): pair count, mean distance and mean semivariance.

    ``obs`` has ``date, latitude, longitude, v`` with one row per date and
    point. Without ``by`` the bins pool all dates. Pairs count with the distance of their blocks.
    """
    blocks = _blocks(obs, max_lag_deg)
    side = lambda k: [F.col(c).alias(f"{c}{k}") for c in ("latitude", "longitude", "n", "total", "squares")]
    a = blocks.select("date", *side(1), _cell("latitude", max_lag_deg).alias("_cy"), _cell("longitude", max_lag_deg).alias("_cx"))
    b = _neighbour_cells(blocks.select("date", *side(2)), "latitude2", "longitude2", max_lag_deg)
    lat1, lon1, lat2, lon2 = (F.col(c) for c in ("latitude1", "longitude1", "latitude2", "longitude2"))
    pairs = a.join(b, ["date", "_cy", "_cx"]).where(
        ((lat1 < lat2) | ((lat1 == lat2) & (lon1 < lon2)))
        & (F.abs(lat1 - lat2) <= F.lit(max_lag_deg))
        & (F.abs(lon1 - lon2) <= F.lit(max_lag_deg))
    )
    # the sum of (v1 - v2)^2 / 2 over all pairs of two blocks, and over those within one
    across = (F.col("n2") * F.col("squares1") + F.col("n1") * F.col("squares2") - 2 * F.col("total1") * F.col("total2")) / 2
    within = (F.col("n") * F.col("squares") - F.col("total") * F.col("total")) / 2
    between = pairs.select("date", _km(lat1, lon1, lat2, lon2).alias("d"), (F.col("n1") * F.col("n2")).alias("m"), across.alias("g"))
    inside = blocks.where("n > 1").select(
        "date", F.lit(WITHIN_BLOCK * BLOCK_DEG * KM_PER_DEG).alias("d"), (F.col("n") * (F.col("n") - 1) / 2).cast("long").alias("m"), within.alias("g")
    )
    return (
        between.unionByName(inside).groupBy(*by, F.floor(F.col("d") / F.lit(bin_km)).cast("int").alias("bin"))
        .agg(F.sum("m").alias("n_pairs"), (F.sum(F.col("d") * F.col("m")) / F.sum("m")).alias("lag_km"), (F.sum("g") / F.sum("m")).alias("semivariance"))
    )


def fit_exponential(bins: pd.DataFrame) -> Variogram:
    """Weighted least squares fit of an exponential model to binned semivariances.

    For each candidate range the model is linear in (nugget, sill); both are
    kept non-negative. Too few bins, or no spatial structure, fall back to a
    linear model, which keeps the kriging system valid.
    """
    b = bins[(bins["n_pairs"] > 0) & bins["semivariance"].notna()].sort_values("lag_km")
    if len(b) < 2:
        return Variogram(1.0, 0.0, math.inf)
    h = b["lag_km"].to_numpy(float)
    g = b["semivariance"].to_numpy(float)
    w = np.sqrt(b["n_pairs"].to_numpy(float))
    best = None
    for r in np.geomspace(max(h.min(), 1e-6) / 3, h.max() * 3, 80):
        f = 1.0 - np.exp(-h / r)
        for design in (np.column_stack([np.ones_like(f), f]), f[:, None]):
            coef, *_ = np.linalg.lstsq(design * w[:, None], g * w, rcond=None)
            if np.any(coef < 0):
                continue
            nugget, sill = (coef[0], coef[1]) if design.shape[1] == 2 else (0.0, coef[0])
            sse = float(np.sum((w * (design @ coef - g)) ** 2))
            if best is None or sse < best[0]:
                best = (sse, float(nugget), float(sill), float(r))
    if best is None or best[2] <= 0:
        return Variogram(1.0, 0.0, math.inf)
    return Variogram(best[1], best[2], best[3])


def grid_shape(box: tuple[float, float, float, float], step_deg: float) -> tuple[int, int]:
    """Number of grid rows and columns over ``box`` (west, south, east, north)."""
    west, south, east, north = box
    return int(math.floor((north - south) / step_deg + 1e-9)) + 1, int(math.floor((east - west) / step_deg + 1e-9)) + 1


def grid_nodes(spark, box: tuple[float, float, float, float], step_deg: float) -> DataFrame:
    """The regular grid over ``box`` (west, south, east, north), ``grid_lat`` and ``grid_lon``."""
    west, south, east, north = box
    n_lat, n_lon = grid_shape(box, step_deg)
    return spark.range(n_lat * n_lon).select(
        (F.lit(south) + F.floor(F.col("id") / n_lon) * F.lit(step_deg)).alias("grid_lat"),
        (F.lit(west) + (F.col("id") % n_lon) * F.lit(step_deg)).alias("grid_lon"),
    )


def solve_node(lat0: float, lon0: float, lats: np.ndarray, lons: np.ndarray, vals: np.ndarray, model: Variogram):
    """Ordinary kriging estimate and variance at one node from its neighbourhood's stations."""
    y = (np.asarray(lats, float) - lat0) * KM_PER_DEG
    x = (np.asarray(lons, float) - lon0) * KM_PER_DEG * math.cos(math.radians(lat0))
    v = np.asarray(vals, float)
    d0 = np.hypot(x, y)
    on_node = np.flatnonzero(d0 == 0)
    if on_node.size:
        return float(v[on_node[0]]), 0.0
    n = len(v)
    a = np.ones((n + 1, n + 1))
    a[:n, :n] = model(np.hypot(x[:, None] - x[None, :], y[:, None] - y[None, :]))
    a[n, n] = 0.0
    rhs = np.append(model(d0), 1.0)
    sol, *_ = np.linalg.lstsq(a, rhs, rcond=None)
    weights, mu = sol[:n], sol[n]
    return float(weights @ v), float(weights @ rhs[:n] + mu)


VARIOGRAM_SCHEMA = "date date, nugget double, sill double, range_km double"


def fit_by_date(bins: DataFrame) -> DataFrame:
    """One exponential model per date, each fitted on an executor from that date's few bins."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        m = fit_exponential(pdf)
        return pd.DataFrame([(pdf["date"].iloc[0], m.nugget, m.sill, m.range_km)], columns=["date", "nugget", "sill", "range_km"])

    return bins.groupBy("date").applyInPandas(fit, VARIOGRAM_SCHEMA)


def _points(obs: DataFrame, value: str) -> DataFrame:
    return obs.where(F.col(value).isNotNull()).groupBy("date", "latitude", "longitude").agg(F.avg(value).alias("v"))


def neighbourhoods(pts: DataFrame, box: tuple[float, float, float, float], step_deg: float, radius_deg: float) -> DataFrame:
    """(date, grid_lat, grid_lon, _st): for each date of ``pts`` and each grid node, the nearest blocks of stations.

    Those lie within ``radius_deg``, or for nodes without any there, within the
    first doubling of it that has some.
    """
    ensure_checkpoint_dir(pts.sparkSession)
    pts = pts.checkpoint()
    nodes = grid_nodes(pts.sparkSession, box, step_deg)
    dates = pts.select("date").distinct().agg(F.collect_list("date").alias("dates"))
    missing = nodes.join(F.broadcast(dates)).select("grid_lat", "grid_lon", F.explode("dates").alias("date"))  # as many rows as the result has
    key, found, wider = ["date", "grid_lat", "grid_lon"], None, 1
    while True:
        near = _within(pts, missing if found else nodes, radius_deg * wider, BLOCK_DEG * wider).checkpoint()
        found = found.unionByName(near) if found else near
        missing = missing.join(near, key, "left_anti").checkpoint()
        if missing.isEmpty():
            return found
        wider *= 2


def _within(pts: DataFrame, nodes: DataFrame, radius_deg: float, block_deg: float) -> DataFrame:
    """The nearest blocks within ``radius_deg`` of ``nodes``, which are for one ``date`` each if they have that column."""
    probes = _neighbour_cells(nodes, "grid_lat", "grid_lon", radius_deg)
    cell = ["_cy", "_cx", *(["date"] if "date" in nodes.columns else [])]
    st = _blocks(pts, radius_deg, block_deg).select("date", "latitude", "longitude", "v", "n", _cell("latitude", radius_deg).alias("_cy"), _cell("longitude", radius_deg).alias("_cx"))
    near = st.join(probes, cell).where(
        (F.abs(F.col("latitude") - F.col("grid_lat")) <= F.lit(radius_deg))
        & (F.abs(F.col("longitude") - F.col("grid_lon")) <= F.lit(radius_deg))
    )
    away = _km(F.col("latitude"), F.col("longitude"), F.col("grid_lat"), F.col("grid_lon"))
    station = F.struct(away.alias("away"), "latitude", "longitude", "v", "n")
    return near.groupBy("date", "grid_lat", "grid_lon").agg(F.slice(F.sort_array(F.collect_list(station)), 1, NEAREST).alias("_st"))


def _solve(
    hoods: DataFrame, value: str, nugget: Column, sill: Column, range_km: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Solve every node's system; the model comes in columns, NULL meaning the linear fallback."""

    @F.pandas_udf("estimate double, variance double")
    def krige(
        lat0: pd.Series,
        lon0: pd.Series,
        lats: pd.Series,
        lons: pd.Series,
        vals: pd.Series,
        c0: pd.Series,
        c: pd.Series,
        r: pd.Series,
    ) -> pd.DataFrame:
        out = []
        for a, b, la, lo, v, n, s_, rk in zip(lat0, lon0, lats, lons, vals, c0, c, r):
            model = Variogram(1.0, 0.0, math.inf) if pd.isna(n) else Variogram(float(n), float(s_), float(rk))
            out.append(solve_node(a, b, la, lo, v, model))
        return pd.DataFrame(out, columns=["estimate", "variance"])

    solved = hoods.select(
        "*",
        F.aggregate("_st", F.lit(0).cast("long"), lambda n, s: n + s["n"]).alias("n_stations"),
        krige(
            "grid_lat",
            "grid_lon",
            F.transform("_st", lambda s: s["latitude"]),
            F.transform("_st", lambda s: s["longitude"]),
            F.transform("_st", lambda s: s["v"]),
            nugget,
            sill,
            range_km,
        ).alias("_k"),
    )
    return solved.select(
        "date",
        F.col("grid_lat").alias("latitude"),
        F.col("grid_lon").alias("longitude"),
        F.col("_k.estimate").alias(value),
        "n_stations",
        F.col("_k.variance").alias("kriging_variance"),
        *keep,
    )


def ordinary_kriging(
    obs: DataFrame,
    value: str,
    box: tuple[float, float, float, float],
    step_deg: float = 0.25,
    radius_deg: float = 0.5,
    bin_km: float = 5.0,
) -> tuple[DataFrame, Variogram]:
    """Kriged ``value`` per date on the grid over ``box``, and the one variogram fitted to all dates.

    ``obs`` has ``date, latitude, longitude`` and ``value``; repeated points of
    a date are averaged first. Each node uses the nearest stations within
    ``radius_deg`` in latitude and longitude, or farther away if there are none.
    Rows are ``date, latitude, longitude, value, n_stations, kriging_variance``.
    """
    pts = _points(obs, value)
    model = fit_exponential(empirical_semivariogram(pts, radius_deg, bin_km).toPandas())
    grid = _solve(
        neighbourhoods(pts, box, step_deg, radius_deg),
        value,
        F.lit(model.nugget),
        F.lit(model.sill),
        F.lit(model.range_km),
    )
    return grid, model


def ordinary_kriging_by_date(
    obs: DataFrame,
    value: str,
    box: tuple[float, float, float, float],
    step_deg: float = 0.25,
    radius_deg: float = 0.5,
    bin_km: float = 5.0,
) -> DataFrame:
    """As :func:`ordinary_kriging`, with a variogram fitted to each date's own station pairs.

    Daily fields differ in spatial structure from day to day; each date's
    model is fitted on an executor and joined to that date's nodes. A date
    without pairs in range uses the linear model. Rows add the date's
    ``nugget``, ``sill`` and ``range_km``.
    """
    pts = _points(obs, value)
    models = fit_by_date(empirical_semivariogram(pts, radius_deg, bin_km, by=["date"]))
    hoods = neighbourhoods(pts, box, step_deg, radius_deg).join(models, "date", "left")
    model_cols = ["nugget", "sill", "range_km"]
    return _solve(hoods, value, *[F.col(c) for c in model_cols], keep=model_cols)
