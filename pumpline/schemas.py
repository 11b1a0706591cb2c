"""Declared schemas of the input tables and of the stored stage tables."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MEASUREMENTS = _schema(
    ("signal_id", LongType()),
    ("ts", TimestampNTZType()),
    ("value", DoubleType()),
    ("loaded_on", DateType()),
    ("network_id", StringType()),
)

SIGNALS = _schema(("signal_id", LongType()), ("tag", StringType()), ("network_id", StringType()))

TAG_CATALOG = _schema(
    ("tag", StringType()),
    ("signal", StringType()),
    ("kind", StringType()),
    ("source_area", StringType()),
    ("destination_area", StringType()),
    ("interpolation", StringType()),
    ("network_id", StringType()),
)

AREAS = _schema(("area", StringType()), ("balance_signal", StringType()), ("network_id", StringType()))

STATIONS = _schema(
    ("station", StringType()),
    ("area", StringType()),
    ("station_order", IntegerType()),
    ("pressure_signal", StringType()),
    ("flow_signals", ArrayType(StringType())),
    ("network_id", StringType()),
)

POINTS = _schema(
    ("point", StringType()),
    ("area", StringType()),
    ("pressure_signal", StringType()),
    ("flow_signal", StringType()),
    ("min_flow", DoubleType()),
    ("network_id", StringType()),
)

EXCLUSIONS = _schema(
    ("kind", StringType()),
    ("start_ts", TimestampNTZType()),
    ("end_ts", TimestampNTZType()),
    ("network_id", StringType()),
    ("note", StringType()),
)

# A long series: one value per network, signal and timestamp.
SERIES = _schema(
    ("network_id", StringType()),
    ("signal", StringType()),
    ("ts", TimestampNTZType()),
    ("value", DoubleType()),
)

INPUTS = {
    "measurements": MEASUREMENTS,
    "signals": SIGNALS,
    "tag_catalog": TAG_CATALOG,
    "areas": AREAS,
    "stations": STATIONS,
    "points": POINTS,
    "exclusions": EXCLUSIONS,
}
