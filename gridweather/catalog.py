"""Product catalog, region box and table layout.

The five gridded products, their parameter lists and output labels are fixed
by the weather service; the values below must match it exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class Product:
    """One gridded product of the weather service."""

    name: str
    model: str
    params: tuple[str, ...]
    label: str | None
    table: str
    time_step_minutes: int

    @property
    def steps_per_day(self) -> int:
        return 24 * 60 // self.time_step_minutes


# Product name -> remote model, parameters in service order, output label,
# landed observation table and native time step in minutes.
PRODUCTS: dict[str, Product] = {
    "daily": Product(
        "daily",
        "kriging_suomi_daily",
        (
            "DailyMeanTemperature",
            "MinimumTemperature24h",
            "MaximumTemperature24h",
            "Precipitation24h",
            "MaximumWind",
            "DailyGlobalRadiation",
            "VolumetricSoilWaterLayer1",
        ),
        "daily",
        "obs_daily",
        1440,
    ),
    "kasvukausi": Product(
        "kasvukausi", "kriging_suomi_kasvukausi", ("EffectiveTemperatureSum",), "tempsum", "obs_tempsum", 1440
    ),
    "synop": Product(
        "synop", "kriging_suomi_synop", ("Temperature", "WindSpeedMS", "Humidity"), "3h", "obs_synop", 180
    ),
    "hourly": Product(
        "hourly",
        "kriging_suomi_hourly",
        ("Precipitation1h", "Humidity", "WindSpeedMS", "Temperature"),
        None,
        "obs_hourly",
        60,
    ),
    "snow": Product("snow", "kriging_suomi_snow", ("WaterEquivalentOfSnow",), "snow", "obs_snow", 1440),
}

# Output labels in publishing order.
OUTPUT_LABELS = ("daily", "3h", "tempsum", "snow")

OBS_TABLES = tuple(p.table for p in PRODUCTS.values())

# Region box for Finland as west, south, east, north (longitude first).
REGION_BOX = (19.0, 59.8, 32.0, 70.1)

# Key of a sample: one time step at one exact grid point.
SAMPLE_KEY = ("timestamp", "latitude", "longitude")
# Key of a point-day.
DAY_KEY = ("date", "latitude", "longitude")


def product(name: str) -> Product:
    """Look a product up by its exact name; any other name is an error."""
    try:
        return PRODUCTS[name]
    except KeyError:
        raise ValueError(f"unknown product {name!r}; expected one of {sorted(PRODUCTS)}") from None


def product_for_table(table: str) -> Product:
    for p in PRODUCTS.values():
        if p.table == table:
            return p
    raise ValueError(f"unknown observation table {table!r}")


def obs_schema(p: Product) -> T.StructType:
    """Declared schema of a landed observation table."""
    return T.StructType(
        [
            T.StructField("obs_id", T.LongType()),
            T.StructField("timestamp", T.TimestampNTZType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            *[T.StructField(c, T.DoubleType()) for c in p.params],
            T.StructField("run_date", T.DateType()),
            T.StructField("landed_at", T.TimestampNTZType()),
        ]
    )


RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("slice_start", T.TimestampNTZType()),
        T.StructField("slice_end", T.TimestampNTZType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("params", T.ArrayType(T.StringType())),
        T.StructField("label", T.StringType()),
        T.StructField("time_step_minutes", T.IntegerType()),
    ]
)


def catalog_frame(spark: SparkSession) -> DataFrame:
    """The built-in catalog as a small DataFrame (five rows, never grows)."""
    rows = [(p.name, p.model, list(p.params), p.label, p.time_step_minutes) for p in PRODUCTS.values()]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def products_from_catalog(catalog: DataFrame) -> dict[str, Product]:
    """Build product specs from a landed product_catalog table.

    The catalog holds one row per product and does not grow, so collecting it
    to the driver is bounded.
    """
    out: dict[str, Product] = {}
    for row in catalog.select("product", "model", "params", "label", "time_step_minutes").collect():
        known = PRODUCTS.get(row["product"])
        table = known.table if known else f"obs_{row['product']}"
        out[row["product"]] = Product(
            row["product"], row["model"], tuple(row["params"]), row["label"], table, int(row["time_step_minutes"])
        )
    return out
