"""Alerts on landmark results that are far above what is usual at their landmark.

The alert job reads the result topic while the landmark stream writes it.  It keeps one small state
per landmark: the number, mean and spread of each metric's averages so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from zoneflow.functions.timefns import bound_millis
from zoneflow.operators import decode
from zoneflow.schemas import METRICS
from zoneflow.session import run_dir, use_utc
from zoneflow.sources.messages import publish_messages, stream_messages
from zoneflow.sources.tables import read_table
from zoneflow.streaming.landmark_stream import CLOSED_TABLE_WINDOWS_SQL, FEED, start_landmark_stream
from zoneflow.streaming.runner import run_available, run_every

WATCHED = tuple(m for m in METRICS if m != "speed")
MIN_WINDOWS = 10
DEVIATIONS = 3.0
_BOUNDS = ("window_start", "window_end")
_ALERT = "location string, metric string, window_start timestamp, window_end timestamp, value double, usual double, alert_limit double"
_MESSAGE = _ALERT.replace("timestamp", "long")


def unusual_results(results: DataFrame, metrics=WATCHED, min_windows: int = MIN_WINDOWS, deviations: float = DEVIATIONS) -> DataFrame:
    """One row per closed window and metric whose average is far above the landmark's earlier ones.

    ``results`` is a stream of one processor's windows, each once and none after a later one's batch.  A
    window's average is compared with those of all earlier windows of its landmark, if at least
    ``min_windows`` have one: it is unusual above their mean plus ``deviations`` sample standard
    deviations.  Null averages are left out.  Unusual windows count in what is usual later.
    """
    if min_windows < 2:
        raise ValueError(f"a spread needs at least 2 windows, not {min_windows!r}")

    def watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Number, mean and sum of squared differences from the mean, of each metric in turn.
        usual = list(state.get) if state.exists else [0.0] * (3 * len(metrics))
        windows = pd.concat(frames).sort_values("window_start")
        alerts = []
        for place, metric in enumerate(metrics):
            n, mean, squares = usual[3 * place:3 * place + 3]
            for start, end, value in windows[[*_BOUNDS, f"avg_{metric}"]].dropna().itertuples(index=False):
                if n >= min_windows:
                    limit = mean + deviations * math.sqrt(squares / (n - 1))
                    if value > limit:
                        alerts.append((key[0], metric, start, end, value, mean, limit))
                n += 1
                change = value - mean
                mean += change / n
                squares += change * (value - mean)
            usual[3 * place:3 * place + 3] = n, mean, squares
        state.update(tuple(usual))
        if alerts:
            yield pd.DataFrame(alerts, columns=["location", "metric", *_BOUNDS, "value", "usual", "alert_limit"])

    kept = ", ".join(f"n_{m} double, mean_{m} double, squares_{m} double" for m in metrics)
    return results.select("location", *_BOUNDS, *[f"avg_{m}" for m in metrics]).groupBy("location").applyInPandasWithState(
        watch, _ALERT, kept, "append", GroupStateTimeout.NoTimeout)


def start_pollution_alerts(messages: DataFrame, sink: str, checkpoint: str, min_windows: int = MIN_WINDOWS,
                           deviations: float = DEVIATIONS, sink_format: str = "text", sink_topic: str | None = None,
                           every_s: float | None = None):
    """Publish a JSON message for each unusual average among one processor's result messages.

    Window bounds are epoch milliseconds.  The sink and ``every_s`` are as for the landmark stream.
    """
    results = decode.decode_results(messages, keep=()).where("location IS NOT NULL AND window_start IS NOT NULL")
    alerts = unusual_results(results, WATCHED, min_windows, deviations)
    alerts = alerts.withColumns({c: bound_millis(F.col(c)) for c in _BOUNDS})
    writer = publish_messages(decode.encode_json(alerts, alerts.columns), sink, sink_topic, sink_format)
    return run_available(writer, checkpoint) if every_s is None else run_every(writer, checkpoint, every_s)


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts published in a text folder."""
    alerts = spark.read.text(sink).select(F.from_json("value", _MESSAGE).alias("a")).select("a.*")
    return alerts.withColumns({c: F.timestamp_millis(c) for c in _BOUNDS})


def pollution_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts on the exact landmark stream over the observation feed, raised while that stream runs."""
    use_utc(spark)
    base = run_dir(spark, "pollution-alerts")
    running = []
    try:
        running.append(start_landmark_stream(
            stream_messages(spark, folder, FEED), read_table(spark, folder, "landmarks"), f"{base}/results",
            f"{base}/checkpoints/results", "epoch", every_s=1))
        running[0].processAllAvailable()
        running.append(start_pollution_alerts(
            stream_messages(spark, base, "results", "text"), f"{base}/alerts", f"{base}/checkpoints/alerts", every_s=1))
        running[1].processAllAvailable()
    finally:
        for query in running:
            query.stop()
    return read_alerts(spark, f"{base}/alerts")


# Reference SQL (DuckDB) for the alerts of a feed that arrives in one batch.
POLLUTION_ALERTS_SQL = f"""
WITH r AS ({CLOSED_TABLE_WINDOWS_SQL}),
v AS ({" UNION ALL ".join(f"SELECT location, '{m}' AS metric, window_start, window_end, avg_{m} AS value FROM r" for m in WATCHED)}),
u AS (
  SELECT *, count(*) OVER w AS n, avg(value) OVER w AS usual, stddev_samp(value) OVER w AS spread FROM v WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY location, metric ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT location, metric, window_start, window_end, value, usual, usual + {DEVIATIONS} * spread AS alert_limit
FROM u WHERE n >= {MIN_WINDOWS} AND value > usual + {DEVIATIONS} * spread
"""
