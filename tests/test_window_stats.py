"""Landmark window statistics against reference SQL, on clean and odd tables."""

import pytest

from tests.helpers import assert_same, duck
from zoneflow.plans import analytics

KEY = ["window_start", "window_end", "location"]

CASES = [
    (analytics.landmark_analytics, analytics.LANDMARK_WINDOW_STATS_SQL),
    (analytics.sliding_landmark_analytics, analytics.SLIDING_WINDOW_STATS_SQL),
    (analytics.gapped_landmark_analytics, analytics.GAPPED_WINDOW_STATS_SQL),
    (analytics.hourly_landmark_analytics, analytics.HOURLY_WINDOW_STATS_SQL),
    (analytics.zone_metric_averages, analytics.ZONE_METRIC_AVERAGES_SQL),
    (analytics.zone_vehicle_counts_exact, analytics.ZONE_VEHICLE_COUNTS_SQL),
    (analytics.select_metrics, analytics.NOISE_SPEED_WINDOW_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder).toPandas(), duck(folder, sql), KEY)


@pytest.mark.parametrize("job,sql", [
    (analytics.format_results_text, analytics.TEXT_STYLE_RESULTS_SQL),
    (analytics.format_results_epoch, analytics.EPOCH_STYLE_RESULTS_SQL),
])
def test_result_styles(spark, sf001, job, sql):
    assert_same(job(spark, sf001).toPandas(), duck(sf001, sql), ["window_start", "location"])


@pytest.mark.parametrize("job", [analytics.landmark_analytics_approx, analytics.zone_vehicle_counts_approx])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approximate_counts_within_bounds(spark, request, which, job):
    folder = request.getfixturevalue(which)
    exact = duck(folder, analytics.ZONE_VEHICLE_COUNTS_SQL)
    approx = job(spark, folder).toPandas()[KEY + ["vehicle_count"]]
    both = exact.merge(approx, on=KEY, suffixes=("_exact", "_approx"))
    assert len(both) == len(exact) == len(approx)
    err = (both.vehicle_count_approx - both.vehicle_count_exact).abs()
    allowed = (0.15 * both.vehicle_count_exact).clip(lower=1)
    assert (err <= allowed).all()
    rel = err[both.vehicle_count_exact > 0] / both.vehicle_count_exact[both.vehicle_count_exact > 0]
    assert rel.mean() <= 0.05
