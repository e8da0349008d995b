"""Visits, moves between landmarks, trips, lane totals and corrected windows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, duck
from zoneflow.operators import visits
from zoneflow.plans import corrections, movement
from zoneflow.schemas import METRICS

JOBS = [
    (movement.landmark_visits, movement.LANDMARK_VISITS_SQL, ["vehicle_id", "location", "visit_start"]),
    (movement.landmark_flows, movement.LANDMARK_FLOWS_SQL, ["from_location", "to_location"]),
    (movement.vehicle_trips, movement.VEHICLE_TRIPS_SQL, ["run_id", "vehicle_id"]),
    (movement.lane_emissions, movement.LANE_EMISSIONS_SQL, ["run_id", "lane"]),
    (corrections.correct_late_windows, corrections.CORRECTED_WINDOWS_SQL, ["window_start", "location"]),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql, keys", JOBS)
def test_job_equals_sql(spark, request, which, job, sql, keys):
    folder = request.getfixturevalue(which)
    expected = duck(folder, sql)
    assert len(expected)
    assert_same(job(spark, folder).toPandas(), expected, keys)


def test_visit_gaps(spark):
    """A gap of exactly 60 s goes on; a microsecond more starts a new visit, in any order of arrival."""
    times = [0, 60_000_000, 60_000_000, 120_000_001, 180_000_001, 500_000_000]
    rows = [("a", "x", t, 1.0) for t in times] + [("A", "x", 30_000_000, None), (None, "x", 5, 1.0)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "vehicle_id string, location string, us long, speed double").withColumn(
        "event_time", F.timestamp_micros("us"))
    found = visits.landmark_visits(table, metrics=("speed",)).select(
        "vehicle_id", F.unix_micros("visit_start"), F.unix_micros("visit_end"), "observations", "avg_speed")
    assert sorted(map(tuple, found.collect())) == [
        ("A", 30_000_000, 30_000_000, 1, None), ("a", 0, 60_000_000, 3, 1.0), ("a", 120_000_001, 180_000_001, 2, 1.0),
        ("a", 500_000_000, 500_000_000, 1, 1.0)]
    with pytest.raises(ValueError):
        visits.landmark_visits(table, gap_s=0)


def test_moves_read_visits_once(spark):
    """Moves need one pass over the visits, so a task never holds them twice; joint starts are moves each."""
    read = spark.sparkContext.accumulator(0)
    rows = [("a", "x", 0, 10), ("a", "y", 10, 15), ("a", "y", 20, 30), ("a", "z", 20, 20), ("a", "x", 40, 50), ("b", "x", 0, 5), ("b", "x", 7, 9)]

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    table = spark.createDataFrame(rows, "vehicle_id string, location string, start long, end long")
    stays = table.mapInPandas(counted, table.schema).select(
        "vehicle_id", "location", F.timestamp_seconds("start").alias("visit_start"), F.timestamp_seconds("end").alias("visit_end"))
    found = sorted(map(tuple, visits.landmark_moves(stays).collect()))
    assert found == [("x", "y", 1, 1, 10.0), ("x", "z", 1, 1, 10.0), ("y", "x", 1, 1, 10.0), ("y", "z", 1, 1, 5.0), ("z", "x", 1, 1, 20.0)]
    assert read.value == len(rows)


def metres(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    return 2 * 6371000 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))


def test_trip_length_equals_a_loop(spark):
    """Spans of any length give the length of the whole path, with missing positions passed over."""
    rng = random.Random(2)
    rows = [(run, "v", float(t), *((rng.uniform(40, 41), rng.uniform(-74, -73)) if rng.random() < 0.7 else (None, 1.0)))
            for run in range(3) for t in range(0, 100, run + 1)] + [(9, "still", 5.0, None, None)]
    table = spark.createDataFrame(rows, "run_id long, vehicle_id string, timestamp double, latitude double, longitude double")
    expected = {}
    for run in (0, 1, 2, 9):
        path = [r[3:] for r in rows if r[0] == run and r[3] is not None]
        expected[run] = sum(metres(a, b) for a, b in zip(path, path[1:]))
    for span in (1, 7, 600):
        found = visits.vehicle_trips(table, metrics=(), span_s=span).collect()
        assert {r.run_id: r.distance_m for r in found} == pytest.approx(expected)


def test_corrections_equal_full_statistics(spark, sf001):
    """Corrected windows are those of the whole feed, and never have fewer vehicles than were published."""
    from zoneflow.plans.analytics import feed_landmark_analytics
    found = corrections.correct_late_windows(spark, sf001).toPandas()
    full = feed_landmark_analytics(spark, sf001).toPandas().merge(found[["window_start", "location"]])
    assert_same(found[full.columns], full, ["window_start", "location"])
    assert (found["vehicle_count"] >= found["published_count"].fillna(0)).all()
    assert {f"avg_{m}" for m in METRICS} < set(found.columns)
