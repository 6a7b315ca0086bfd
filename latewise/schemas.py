"""Declared schemas of the stored tables.

Every column is nullable; the tables have no keys. Text limits are the
declared column widths; a load that breaks one is refused.
"""

from pyspark.sql import types as T

# The 16 columns of an order line as exported, in stored order.
SHIPMENT_LINE_FIELDS = [
    ("order_id", T.LongType()),
    ("order_date_dateorders", T.TimestampNTZType()),
    ("shipping_date_dateorders", T.TimestampNTZType()),
    ("order_region", T.StringType()),
    ("order_country", T.StringType()),
    ("order_city", T.StringType()),
    ("market", T.StringType()),
    ("shipping_mode", T.StringType()),
    ("late_delivery_risk", T.IntegerType()),
    ("days_for_shipping_real", T.IntegerType()),
    ("days_for_shipment_scheduled", T.IntegerType()),
    ("order_item_quantity", T.IntegerType()),
    ("sales", T.DecimalType(10, 2)),
    ("category_name", T.StringType()),
    ("customer_segment", T.StringType()),
    ("department_name", T.StringType()),
]
SHIPMENT_LINE_COLUMNS = [name for name, _ in SHIPMENT_LINE_FIELDS]

# The typed shipments table: the 16 columns plus the two lateness columns,
# placed after the day counts.
SHIPMENTS_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in SHIPMENT_LINE_FIELDS[:11]]
    + [T.StructField("is_late", T.IntegerType()), T.StructField("delay_days", T.IntegerType())]
    + [T.StructField(n, t) for n, t in SHIPMENT_LINE_FIELDS[11:]]
)
SHIPMENTS_COLUMNS = SHIPMENTS_SCHEMA.fieldNames()

# Declared text widths of the shipments table.
SHIPMENT_TEXT_LIMITS = {
    "order_region": 100,
    "order_country": 100,
    "order_city": 100,
    "market": 50,
    "shipping_mode": 50,
    "category_name": 100,
    "customer_segment": 50,
    "department_name": 100,
}

WEATHER_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("order_city", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("precipitation_mm", T.DecimalType(6, 2)),
        T.StructField("temp_mean_c", T.DecimalType(5, 2)),
        T.StructField("weather_code", T.IntegerType()),
        T.StructField("weather_condition", T.StringType()),
    ]
)
CITY_WEATHER_COLUMNS = ["order_city", "date", "precipitation_mm", "temp_mean_c", "weather_code"]

WEATHER_LOG_SCHEMA = T.StructType(
    [
        T.StructField("pulled_at_utc", T.TimestampType()),
        T.StructField("city", T.StringType()),
        T.StructField("temp_c", T.DecimalType(5, 2)),
        T.StructField("condition", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("wind_speed_ms", T.DecimalType(5, 2)),
        T.StructField("humidity_pct", T.IntegerType()),
    ]
)
WEATHER_LOG_COLUMNS = WEATHER_LOG_SCHEMA.fieldNames()

GEOCODE_SNAPSHOT_COLUMNS = [
    "order_city",
    "shipment_count",
    "matched_name",
    "country",
    "latitude",
    "longitude",
]

# Fields read from the three service payloads. Numbers are read as wide
# decimals so that rounding to the stored scale is exact, and weather codes
# as decimals so that "3.0" is accepted.
_NUM = "decimal(38,10)"
CURRENT_WEATHER_PAYLOAD = (
    f"main struct<temp:{_NUM},humidity:{_NUM}>, "
    "weather array<struct<main:string,description:string>>, "
    f"wind struct<speed:{_NUM}>"
)
GEOCODE_PAYLOAD = (
    "results array<struct<name:string,country:string,latitude:double,longitude:double>>"
)
DAILY_HISTORY_PAYLOAD = (
    "daily struct<time:array<string>,"
    f"precipitation_sum:array<{_NUM}>,"
    f"temperature_2m_mean:array<{_NUM}>,"
    f"weathercode:array<{_NUM}>>"
)
