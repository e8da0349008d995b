"""Edge cases of windows, weighting, de-duplication, trace gaps, decoding and latest results.

All rows here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from zoneflow.operators import decode, ingest, results, windows
from zoneflow.plans.analytics import zone_statistics
from tests.helpers import default_landmarks

UTC = dt.timezone.utc
TS = (40.7580, -73.9855)


def _obs(spark, rows):
    return spark.createDataFrame(
        [(t, v, TS[0], TS[1], s, 1.0, 1.0, 1.0, 1.0, 1.0, n) for t, v, s, n in rows],
        "timestamp double, vehicle_id string, latitude double, longitude double, speed double, "
        "co2 double, co double, hc double, nox double, pmx double, noise double")


def _starts(df):
    return sorted(int(r.window_start.replace(tzinfo=UTC).timestamp()) for r in df.collect())


def test_window_edges(spark):
    df = spark.createDataFrame([(59.9996,), (60.0,)], "t double").withColumn("et", F.timestamp_seconds("t"))
    got = windows.with_window(df, "et", 60).select(*windows.window_bounds(60))
    assert _starts(got) == [0, 60]


def test_uneven_slide_and_gaps(spark):
    df = spark.createDataFrame([(10.0,)], "t double").withColumn("et", F.timestamp_seconds("t"))
    assert _starts(windows.with_window(df, "et", 60, 45).select(*windows.window_bounds(60, 45))) == [-45, 0]
    gap = spark.createDataFrame([(10.0,), (40.0,)], "t double").withColumn("et", F.timestamp_seconds("t"))
    framed = windows.with_window(gap, "et", 30, 60).select(*windows.window_bounds(30, 60))
    rows = framed.collect()
    assert len(rows) == 1 and (rows[0].window_end - rows[0].window_start).total_seconds() == 30


@pytest.mark.parametrize("size,slide", [(0, None), (60, 0), (1.5, None), (60, -1)])
def test_bad_window_parameters(size, slide):
    with pytest.raises(ValueError):
        windows.check_window(size, slide)


def test_means_weight_observations_not_vehicles(spark):
    obs = _obs(spark, [(1.0, "a", 2.0, None), (2.0, "a", 4.0, None), (3.0, "b", 12.0, 50.0), (4.0, None, 6.0, None)])
    row = zone_statistics(obs, default_landmarks(spark)).first()
    assert row.vehicle_count == 2 and row.avg_speed == 6.0 and row.avg_noise == 50.0


def test_null_vehicle_keeps_group_with_zero_count(spark):
    obs = _obs(spark, [(1.0, None, 2.0, 1.0)])
    row = zone_statistics(obs, default_landmarks(spark)).first()
    assert row.vehicle_count == 0 and row.avg_speed == 2.0


def test_repeated_id_last_wins_at_first_position(spark):
    steps = spark.createDataFrame(
        [(1, 7, 1.0, [("a", "1", "0", "0", "l"), ("b", "2", "0", "0", "l"), ("a", "3", "0", "0", "l"),
                      (None, "9", "0", "0", "l")]),
         (2, 7, 2.0, None), (3, 7, 3.0, [])],
        "step_id long, run_id long, time double, vehicles array<struct<id:string,x:string,y:string,speed:string,lane:string>>")
    got = {(r.id, r.pos, r.x) for r in ingest.dedupe_step_entries(steps, ("id", "x", "y", "speed", "lane")).collect()}
    assert got == {("a", 0, "3"), ("b", 1, "2")}


def test_missing_step_reported_and_not_joined(spark):
    vt = "array<struct<id:string,x:string,y:string,speed:string,lane:string>>"
    et = "array<struct<id:string,co2:string,co:string,hc:string,nox:string,pmx:string,noise:string>>"
    pos = spark.createDataFrame([(i, 1, float(i), [("v", " 1.5 ", "n/a", "1,5", "e1")]) for i in range(3)],
                                f"step_id long, run_id long, time double, vehicles {vt}")
    em = spark.createDataFrame([(10 + i, 1, float(i), [("v", "1", "", "2", "3", "4", "5")]) for i in (0, 2)],
                               f"step_id long, run_id long, time double, vehicles {et}")
    obs = ingest.to_observations(ingest.join_trace_entries(pos, em)).collect()
    assert sorted(r.timestamp for r in obs) == [0.0, 2.0]
    assert obs[0].longitude == 1.5 and obs[0].latitude is None and obs[0].speed is None and obs[0].co is None
    gaps = ingest.timestep_mismatches(pos, em).collect()
    assert [(r.time, r.missing_from) for r in gaps] == [(1.0, "emission")]


def test_bad_json_messages(spark):
    # Made-up feed values: a truncated value, one without co2, one with a quoted number.
    values = ['{bad', '{"timestamp": 1, "latitude": 1, "longitude": 2, "speed": 1}',
              '{"timestamp": 1, "latitude": 1, "longitude": 2, "speed": "2.5", "co2": 3, "extra": [1]}',
              'null', '', '[1, 2]']
    msgs = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_id long, value string")
    rows = {r.msg_id: r for r in decode.decode_observations(msgs).collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1].co2 is None and rows[2].speed == 2.5 and rows[2].co2 == 3.0
    reasons = {r.msg_id: r.reason for r in decode.classify_observations(msgs).collect()}
    assert reasons == {0: "not_object", 1: None, 2: None, 3: "not_object", 4: "not_object", 5: "not_object"}
    with pytest.raises(Exception, match="malformed"):
        decode.decode_observations_strict(msgs).collect()


def test_strict_decode_on_clean_feed_equals_permissive(spark):
    value = json.dumps({"timestamp": 1.5, "vehicle_id": "v", "longitude": 2.0, "latitude": 1.0, "speed": "3",
                        "lane": "l", "co2": 1, "co": 1, "hc": 1, "nox": 1, "pmx": 1, "noise": 1})
    msgs = spark.createDataFrame([(1, value), (2, value)], "msg_id long, value string")
    strict = decode.decode_observations_strict(msgs)
    assert strict.exceptAll(decode.decode_observations(msgs)).count() == 0 and strict.count() == 2


def test_metric_lists():
    assert windows.parse_metrics(" Noise,speed,noise") == ("noise", "speed")
    for bad in ("fuel", "", "speed,,co2"):
        with pytest.raises(ValueError):
            windows.parse_metrics(bad)


def test_latest_by_window_and_by_arrival(spark):
    # Made-up results: the window ending at 120 arrives before the one ending at 60.
    rows = [(1, "spark", dt.datetime(1970, 1, 1, 0, 1, tzinfo=UTC), dt.datetime(1970, 1, 1, 0, 2, tzinfo=UTC), "A", 5),
            (2, "spark", dt.datetime(1970, 1, 1, 0, 0, tzinfo=UTC), dt.datetime(1970, 1, 1, 0, 1, tzinfo=UTC), "A", 3)]
    df = spark.createDataFrame(rows, "msg_id long, processor string, window_start timestamp, window_end timestamp, "
                                     "location string, vehicle_count long")
    for m in ("speed", "co2", "co", "hc", "nox", "pmx", "noise"):
        df = df.withColumn(f"avg_{m}", F.lit(None).cast("double"))
    assert results.latest_results(df, by="window").first().vehicle_count == 5
    assert results.latest_results(df, by="arrival").first().vehicle_count == 3


def test_two_decimal_summary(spark):
    df = spark.createDataFrame([("spark", "Copper Gate", 3, 7.5, 2410.0625, 0.125, 0.135)],
                               "processor string, location string, vehicle_count long, avg_speed double, "
                               "avg_co2 double, avg_co double, avg_hc double")
    for m in ("nox", "pmx", "noise"):
        df = df.withColumn(f"avg_{m}", F.lit(None).cast("double"))
    line = results.with_summary(df).first().summary
    assert line == "SPARK Copper Gate vehicles=3 | Avg speed: 7.50 | CO2: 2410.06 | CO: 0.12 | HC: 0.14"


def test_record_limit_equals_top_n(spark, sf001):
    from zoneflow.plans.ingest import trace_observations
    cands = trace_observations(spark, sf001, keep=("run_id", "step_id", "pos"))
    total = cands.count()
    for n in (0, 1, 777, total + 5):
        small = cands.orderBy("step_id", "pos").limit(n)
        large = ingest.first_observations(cands, n)
        assert small.count() == large.count() == min(n, total)
        assert small.exceptAll(large).count() == 0
    with pytest.raises(ValueError):
        ingest.first_observations(cands, -1)


def test_lateness_parameter(spark):
    df = spark.createDataFrame([(1.0,)], "t double").withColumn("et", F.timestamp_seconds("t"))
    assert windows.with_lateness(df, "et", 10).columns == ["t", "et"]
    with pytest.raises(ValueError):
        windows.with_lateness(df, "et", -1)


def test_latest_by_another_arrival_order(spark):
    # Made-up results: arrival order given by an offset column instead of the message id.
    rows = [(1, 20, "spark", dt.datetime(1970, 1, 1, 0, 1, tzinfo=UTC), "A", 5),
            (2, 10, "spark", dt.datetime(1970, 1, 1, 0, 2, tzinfo=UTC), "A", 3)]
    df = spark.createDataFrame(rows, "msg_id long, msg_offset long, processor string, window_end timestamp, "
                                     "location string, vehicle_count long").withColumn("window_start", F.col("window_end"))
    for m in ("speed", "co2", "co", "hc", "nox", "pmx", "noise"):
        df = df.withColumn(f"avg_{m}", F.lit(None).cast("double"))
    assert results.latest_results(df, by="arrival", arrival_col="msg_offset").first().vehicle_count == 5
    assert results.latest_results(df, by="arrival").first().vehicle_count == 3
