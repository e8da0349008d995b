"""Result feed jobs against reference SQL, on clean and odd tables."""

import pytest

from tests.helpers import assert_same, duck
from zoneflow.plans import serving

CASES = [
    (serving.decode_result_messages, serving.DECODED_RESULTS_SQL, ["msg_id"]),
    (serving.merge_result_feeds, serving.MERGED_RESULT_FEEDS_SQL, ["msg_id"]),
    (serving.latest_results, serving.LATEST_WINDOW_RESULTS_SQL, ["processor", "location"]),
    (serving.latest_results_by_arrival, serving.LAST_ARRIVED_RESULTS_SQL, ["processor", "location"]),
    (serving.result_summaries, serving.RESULT_SUMMARIES_SQL, ["processor", "location"]),
    (serving.processor_agreement, serving.PROCESSOR_AGREEMENT_SQL, ["window_start", "window_end", "location"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql, key):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder).toPandas(), duck(folder, sql), key)


def test_landmark_popups_group_processors(spark, sf001):
    from zoneflow.operators import results
    from zoneflow.sources.tables import read_table
    latest = serving.latest_results_by_arrival(spark, sf001)
    report = results.landmark_report(latest, read_table(spark, sf001, "landmarks"))
    popups = serving.landmark_popups(spark, sf001).collect()
    assert sum(len(p.results) for p in popups) == report.count()
    assert len({p.location for p in popups}) == len(popups)
    assert all([e.processor for e in p.results] == sorted(e.processor for e in p.results) for p in popups)
