"""Column names, types and defaults of the survey tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The market table's columns in table order, with their Spark SQL types.
MARKET_COLUMNS: list[tuple[str, str]] = [
    ("ItinID", "bigint"),
    ("MktID", "bigint"),
    ("MktCoupons", "bigint"),
    ("Year", "bigint"),
    ("Quarter", "bigint"),
    ("OriginAirportID", "bigint"),
    ("Origin", "string"),
    ("OriginState", "string"),
    ("DestAirportID", "bigint"),
    ("Dest", "string"),
    ("DestState", "string"),
    ("AirportGroup", "string"),
    ("TkCarrierChange", "double"),
    ("TkCarrier", "string"),
    ("OpCarrierChange", "double"),
    ("RPCarrier", "string"),
    ("OpCarrier", "string"),
    ("BulkFare", "double"),
    ("Passengers", "double"),
    ("MktFare", "double"),
    ("MktDistance", "double"),
    ("MktMilesFlown", "double"),
    ("NonStopMiles", "double"),
    ("ItinGeoType", "bigint"),
    ("MktGeoType", "bigint"),
]
MARKET_NAMES: list[str] = [name for name, _ in MARKET_COLUMNS]

_SPARK_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}

MARKET_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in MARKET_COLUMNS]
)

# Landing table: market columns, the delivery that supplied the row and its fetch time.
LANDING_SCHEMA = T.StructType(
    MARKET_SCHEMA.fields
    + [
        T.StructField("drop_id", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ]
)

# The graph build's default scope: survey year 2019 and these five carriers.
DEFAULT_YEAR = 2019
DEFAULT_CARRIERS: tuple[str, ...] = ("UA", "WN", "AA", "DL", "AS")

# Survey periods the loader requests by default: 2010-2019, quarters 1-4.
SURVEY_YEARS: tuple[int, ...] = tuple(range(2010, 2020))
SURVEY_QUARTERS: tuple[int, ...] = (1, 2, 3, 4)

# Archive names follow the survey's download naming.
ARCHIVE_NAME_FORMAT = "Origin_and_Destination_Survey_DB1BMarket_%d_%d.zip"

# Partition columns of the landing table.
PERIOD_COLUMNS: list[str] = ["Year", "Quarter"]
