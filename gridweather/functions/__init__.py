"""Column expressions shared by every job: missing values, weather formulas, tokens."""

from gridweather.functions.values import all_present, any_missing, missing, nan_to_null, present
from gridweather.functions.weather import (
    in_region,
    output_path,
    round_half_even,
    utc_date,
    vapour_pressure,
)

__all__ = [
    "all_present",
    "any_missing",
    "missing",
    "nan_to_null",
    "present",
    "in_region",
    "output_path",
    "round_half_even",
    "utc_date",
    "vapour_pressure",
]
