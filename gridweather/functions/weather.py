"""Weather formulas and small date/geometry helpers as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridweather.catalog import REGION_BOX


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vapour_pressure(temp_c: str | Column, rel_humid: str | Column) -> Column:
    """Actual vapour pressure in hPa from temperature (degC) and relative humidity (%).

    Saturation pressure es = 0.6108 * exp(17.27 * T / (T + 237.3)) in kPa, then
    es * (RH / 100) * 10. Humidity is not clamped. The operation order is kept
    so results agree to the last bit with a NumPy evaluation; at the pole
    T = -237.3 the division yields NULL instead of raising.
    """
    t = _c(temp_c)
    rh = _c(rel_humid)
    es = F.lit(0.6108) * F.exp(F.try_divide(F.lit(17.27) * t, t + F.lit(237.3)))
    return es * (rh / F.lit(100.0)) * F.lit(10)


def round_half_even(c: str | Column, digits: int = 1) -> Column:
    """Scale, round to the nearest even integer on ties, unscale.

    ``rint(x * 10) / 10`` gives 0.2 for 0.25 (where ``round`` gives 0.3) and
    0.8 for 0.8500000000000001 (where ``bround`` gives 0.9), which is what a
    NumPy/pandas ``round(1)`` returns.
    """
    scale = float(10**digits)
    return F.rint(_c(c) * F.lit(scale)) / F.lit(scale)


def utc_date(ts: str | Column) -> Column:
    """Calendar day of a zone-less UTC timestamp; a midnight belongs to the day it starts."""
    return F.to_date(_c(ts))


def in_region(
    lat: str | Column = "latitude", lon: str | Column = "longitude", box: tuple[float, float, float, float] = REGION_BOX
) -> Column:
    """Point inside the box (west, south, east, north); edges count as inside."""
    west, south, east, north = box
    return _c(lon).between(F.lit(west), F.lit(east)) & _c(lat).between(F.lit(south), F.lit(north))


def output_path(label: Column, run_date: Column) -> Column:
    """Logical object name of one published output: weather_history/daily-automated/<label>-<D>.csv."""
    return F.format_string("weather_history/daily-automated/%s-%s.csv", label, F.date_format(run_date, "yyyy-MM-dd"))
