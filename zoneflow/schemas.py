"""Schemas, metric names and default parameters shared by every job.

Simulation time is seconds on one clock; when an instant is needed it is read as
seconds after 1970-01-01 00:00:00 UTC.  Positions are WGS84 degrees.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven per-observation metrics, in the order results list them.
METRICS = ("speed", "co2", "co", "hc", "nox", "pmx", "noise")

# Display labels of the metrics in summaries, in the same order as METRICS.
METRIC_LABELS = {
    "speed": "Avg speed",
    "co2": "CO2",
    "co": "CO",
    "hc": "HC",
    "nox": "NOx",
    "pmx": "PMx",
    "noise": "Noise",
}

# The twelve observation fields, in message order.
OBSERVATION_FIELDS = (
    "timestamp", "vehicle_id", "longitude", "latitude", "speed", "lane",
    "co2", "co", "hc", "nox", "pmx", "noise",
)
OBSERVATION_TEXT_FIELDS = ("vehicle_id", "lane")
OBSERVATION_NUMERIC_FIELDS = tuple(f for f in OBSERVATION_FIELDS if f not in OBSERVATION_TEXT_FIELDS)

OBSERVATION_SCHEMA = T.StructType([
    T.StructField(f, T.StringType() if f in OBSERVATION_TEXT_FIELDS else T.DoubleType(), True)
    for f in OBSERVATION_FIELDS
])

# Attribute names of the vehicle entries of each trace, as stored.
POSITION_ATTRIBUTES = ("id", "x", "y", "speed", "lane")
EMISSION_ATTRIBUTES = ("id", "co2", "co", "hc", "nox", "pmx", "noise")

# Fixed leading columns of a landmark window result.
RESULT_KEY_COLUMNS = ("window_start", "window_end", "location", "vehicle_count")
RESULT_COLUMNS = RESULT_KEY_COLUMNS + tuple(f"avg_{m}" for m in METRICS)

EARTH_RADIUS_M = 6371000.0
DEFAULT_RADIUS_M = 200.0
DEFAULT_WINDOW_S = 60
DEFAULT_LATENESS_S = 10
DEFAULT_RSD = 0.05

# Processor tags and bound formats of the two result styles.
TEXT_STYLE_PROCESSOR = "spark"
EPOCH_STYLE_PROCESSOR = "flink"
BOUND_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _steps_schema(attributes) -> T.StructType:
    entry = T.StructType([T.StructField(a, T.StringType()) for a in attributes])
    return T.StructType([T.StructField("step_id", T.LongType()), T.StructField("run_id", T.LongType()),
                         T.StructField("time", T.DoubleType()), T.StructField("vehicles", T.ArrayType(entry))])


# Tables that are read with a declared schema, whatever their files say.
TABLE_SCHEMAS = {"position_steps": _steps_schema(POSITION_ATTRIBUTES), "emission_steps": _steps_schema(EMISSION_ATTRIBUTES)}
