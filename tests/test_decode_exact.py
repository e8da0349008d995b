"""Messages are decoded once, exactly, and no value can stop a job."""

from pyspark.sql import functions as F

from zoneflow.functions.timefns import event_time
from zoneflow.operators.decode import decode_observations, decode_results
from zoneflow.operators.zones import match_landmarks

# Made-up messages, most of them malformed on purpose.
OBSERVATIONS = [
    ('{"timestamp": 1, "vehicle_id": "a", "lane": 7}', ("a", None, 1.0)), ('{"timestamp": "2", "vehicle_id": true}', (None, None, 2.0)),
    ('{"timestamp": 1} trailing', None), ('{"timestamp": 1}{"timestamp": 2}', None), ('{"timestamp": 1},{"timestamp": 2}', None),
    ("null", None), ("", None), ("[]", None), ('{"timestamp": 1', None), (None, None), ("{}", (None, None, None))]


def test_observations(spark, capsys):
    frame = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(OBSERVATIONS)], "msg_id long, value string")
    found = decode_observations(frame)
    assert {r.msg_id: (r.vehicle_id, r.lane, r.timestamp) for r in found.collect()} == {
        i: want for i, (_, want) in enumerate(OBSERVATIONS) if want}
    found.explain()
    assert capsys.readouterr().out.count("from_json") == 1


def test_results(spark):
    rows = [(1, '{"vehicle_count": "3", "avg_speed": "1.5", "window_start": 99999999999999999999, "location": 5}'),
            (2, '{"vehicle_count": 3, "avg_speed": 1.5, "window_start": 60000, "window_end": 9223372036854775807, "location": "x"}')]
    found = {r.msg_id: r for r in decode_results(spark.createDataFrame(rows, "msg_id long, value string")).collect()}
    assert (found[1].vehicle_count, found[1].avg_speed, found[1].window_start, found[1].location) == (None,) * 4
    assert (found[2].vehicle_count, found[2].avg_speed, found[2].window_end, found[2].location) == (3, 1.5, None, "x")


def test_times_out_of_range_are_null(spark):
    frame = spark.createDataFrame([(1e300,), (-1e300,), (float("nan"),), (1.5,)], "t double")
    found = [r.s for r in frame.select(F.unix_millis(event_time(F.col("t"))).alias("s")).collect()]
    assert found == [None, None, None, 1500]


def test_latitudes_beyond_a_pole(spark):
    landmarks = spark.createDataFrame([(1, "a", 40.0, -74.0)], "landmark_id long, location string, latitude double, longitude double")
    points = [(1, 40.0, -74.0), (2, 140.0005, 106.0), (3, 999.0, -74.0), (4, float("nan"), 0.0), (5, None, 0.0), (6, 400.0, -74.0)]
    found = match_landmarks(spark.createDataFrame(points, "seq long, latitude double, longitude double"), landmarks)
    assert sorted(r.seq for r in found.collect()) == [1, 2, 6]
