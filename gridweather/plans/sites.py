"""Weather for a user's own sites, which needn't lie on the grid."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridweather.functions.values import all_present
from gridweather.functions.weather import in_region
from gridweather.operators.current import current_rows
from gridweather.operators.nearest import nearest_points
from gridweather.plans.outputs import DAILY_PARAMS


def site_weather(sites: DataFrame, daily: DataFrame) -> DataFrame:
    """The daily weather of each site, from the nearest point that reports all measures at that time.

    ``sites`` has site_id, site_latitude and site_longitude; ``daily`` holds landed
    daily rows. Each site has a row for each time at which any point in the region
    reports, however far that is; distance_km tells.
    """
    reports = current_rows(daily).where(in_region() & all_present(DAILY_PARAMS)).select("timestamp", "latitude", "longitude", *DAILY_PARAMS)
    near = nearest_points(sites, reports, ["timestamp"])
    found = near.join(reports, ["timestamp", "latitude", "longitude"])
    columns = ["site_id", "timestamp", "latitude", "longitude", "distance_km", *DAILY_PARAMS]
    return sites.join(found, ["site_latitude", "site_longitude"]).select(*columns)
