"""Reference evapotranspiration by the Penman-Monteith equation for a short, well-watered grass."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Of the psychrometric equation, in kPa per degree.
PSYCHROMETRIC = 0.0674
#: Wind at 10 m to wind at 2 m.
WIND_AT_2M = 0.748


def saturation_pressure(t: Column) -> Column:
    """kPa at ``t`` degrees."""
    return F.lit(0.6108) * F.exp(F.try_divide(F.lit(17.27) * t, t + F.lit(237.3)))


def clear_sky_radiation(latitude: Column, date: Column) -> Column:
    """Radiation above the atmosphere on a date, in MJ/m2."""
    p, y = F.radians(latitude), F.lit(2 * 3.141592653589793) * F.dayofyear(date) / 365
    d = F.lit(0.409) * F.sin(y - 1.39)
    sunset = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), -F.tan(p) * F.tan(d))))
    return F.lit(37.586) * (1 + F.lit(0.033) * F.cos(y)) * (sunset * F.sin(p) * F.sin(d) + F.cos(p) * F.cos(d) * F.sin(sunset))


def reference_evapotranspiration(
    low: Column, high: Column, radiation: Column, wind: Column, vapour_press: Column, latitude: Column, date: Column
) -> Column:
    """Millimetres a day; NULL where the equation has no finite value.

    Temperatures are in degrees Celsius, ``radiation`` in MJ/m2, ``wind`` in m/s at
    10 m and ``vapour_press`` in hPa.
    """
    mean, u, a = (low + high) / 2, F.lit(WIND_AT_2M) * wind, vapour_press / 10
    slope = F.try_divide(F.lit(4098) * saturation_pressure(mean), F.pow(mean + 237.3, F.lit(2)))
    clearness = F.least(F.try_divide(radiation, F.lit(0.75) * clear_sky_radiation(latitude, date)), F.lit(1.0))
    lost = F.lit(4.903e-9) * (F.pow(low + 273.16, F.lit(4)) + F.pow(high + 273.16, F.lit(4))) / 2
    net = F.lit(0.77) * radiation - lost * (0.34 - F.lit(0.14) * F.sqrt(a)) * (F.lit(1.35) * clearness - 0.35)
    dryness = (saturation_pressure(low) + saturation_pressure(high)) / 2 - a
    by_wind = F.try_divide(F.lit(PSYCHROMETRIC * 900), mean + 273) * u * dryness
    et0 = F.try_divide(F.lit(0.408) * slope * net + by_wind, slope + PSYCHROMETRIC * (1 + F.lit(0.34) * u))
    return F.when(F.abs(et0) < float("inf"), et0)
