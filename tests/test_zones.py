"""Distance, radius filters and the landmark distance join: reference SQL, a brute-force
check of the grid join on awkward points, and the edge cases of the radius test."""

import itertools
import math

import pytest

from tests.helpers import assert_same, duck
from zoneflow.operators import zones as Z
from zoneflow.plans import zones


@pytest.mark.parametrize("job,sql,key", [
    (zones.distance_to_landmark, zones.DISTANCE_TO_LANDMARK_SQL, ["seq"]),
    (zones.within_radius, zones.WITHIN_RADIUS_SQL, ["seq"]),
    (zones.match_landmarks, zones.LANDMARK_MATCHES_SQL, ["seq", "landmark_id"]),
    (zones.match_landmarks_overlapping, zones.OVERLAPPING_LANDMARK_MATCHES_SQL, ["seq", "landmark_id"]),
    (zones.union_zones, zones.LANDMARK_MATCHES_SQL, ["seq", "landmark_id"]),
    (zones.event_time, zones.EVENT_TIME_SQL, ["seq"]),
    (zones.window_assignment, zones.SLIDING_WINDOW_ASSIGNMENT_SQL, ["seq", "window_start"]),
])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql, key):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder).toPandas(), duck(folder, sql), key)


def test_unknown_landmark_is_an_error(spark, sf0001):
    with pytest.raises(ValueError):
        zones.distance_to_landmark(spark, sf0001, landmark_id=-1)


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2) - math.radians(lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(a))


def test_grid_join_equals_brute_force_on_awkward_points(spark):
    # Landmarks near the antimeridian, a pole, the equator and close neighbours.
    marks = [(1, "dateline", 10.0, 179.9995), (2, "pole", 89.9995, 20.0), (3, "origin", 0.0, 0.0),
             (4, "a", 46.2, 6.15), (5, "b", 46.2018, 6.15)]
    pts = [(10.0, -179.9995), (10.0, 180.0005), (10.0, 179.999), (89.9999, -160.0), (90.0, 0.0),
           (0.0, 0.0), (0.0009, 0.0), (46.2009, 6.15), (46.201, 6.1501), (None, 6.15), (46.2, None),
           (100.0, 0.0), (80.0, 180.0), (float("nan"), 6.15), (46.2, 6.15 + 0.0026), (-0.001, -0.001)]
    lm = spark.createDataFrame(marks, "landmark_id long, location string, latitude double, longitude double")
    obs = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "seq long, latitude double, longitude double")
    for r in (0.0, 50.0, 120.0, 200.0, 400.0, 5000.0):
        got = {(row.seq, row.landmark_id) for row in Z.match_landmarks(obs, lm, r).collect()}
        want = set()
        for (i, (a, b)), (lid, _, la, lo) in itertools.product(enumerate(pts), marks):
            if a is None or b is None:
                continue
            d = _haversine(a, b, la, lo)
            if d <= r:
                want.add((i, lid))
        assert got == want, (r, got ^ want)


def test_radius_edges(spark):
    lm = spark.createDataFrame([(1, "TS", 40.7580, -73.9855), (2, "BP", 40.7536, -73.9832)],
                               "landmark_id long, location string, latitude double, longitude double")
    obs = spark.createDataFrame([(1, 40.75979, -73.9855), (2, 40.75980, -73.9855), (3, 40.7580, -73.9855),
                                 (4, 40.7558, -73.98435)], "seq long, latitude double, longitude double")
    at200 = {(r.seq, r.location) for r in Z.match_landmarks(obs, lm, 200).collect()}
    assert (1, "TS") in at200 and (2, "TS") not in at200
    assert {(r.seq, r.location) for r in Z.match_landmarks(obs, lm, 0).collect()} == {(3, "TS")}
    at300 = {(r.seq, r.location) for r in Z.match_landmarks(obs, lm, 300).collect() if r.seq == 4}
    assert at300 == {(4, "TS"), (4, "BP")}
    for bad in (-1, float("nan"), float("inf")):
        with pytest.raises(ValueError):
            Z.match_landmarks(obs, lm, bad)


def test_union_zones_equals_distance_join(spark, sf0001):
    from zoneflow.sources.tables import read_table
    obs = read_table(spark, sf0001, "observations").select("seq", "latitude", "longitude")
    lm = read_table(spark, sf0001, "landmarks")
    cols = ["seq", "landmark_id", "location", "distance_m"]
    a = Z.union_zones(obs, lm, 400).select(*cols)
    b = Z.match_landmarks(obs, lm, 400).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_distance_laws(spark):
    df = spark.createDataFrame([(46.2, 6.15, 46.21, 6.16), (46.2, 6.15, 46.2, 6.15)], "a double, b double, c double, d double")
    from zoneflow.functions.geo import haversine_m
    rows = df.select(haversine_m("a", "b", "c", "d").alias("x"), haversine_m("c", "d", "a", "b").alias("y")).collect()
    assert abs(rows[0].x - rows[0].y) < 1e-9 and rows[0].x > 0 and rows[1].x == 0


def test_shuffled_distance_join_equals_broadcast(spark, odd):
    from zoneflow.sources.tables import read_table
    obs = read_table(spark, odd, "observations").select("seq", "latitude", "longitude")
    lm = read_table(spark, odd, "landmarks")
    shuffled = Z.match_landmarks(obs, lm, 400, max_broadcast_cells=0)
    plan = shuffled._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" not in plan
    broadcast = Z.match_landmarks(obs, lm, 400)
    assert shuffled.exceptAll(broadcast).count() == 0 and broadcast.exceptAll(shuffled).count() == 0
