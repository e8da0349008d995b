"""Trace ingest jobs against reference SQL, on clean and odd tables."""

import pytest

from tests.helpers import assert_same, duck
from zoneflow.plans import ingest

CASES = [
    (ingest.read_position_trace, ingest.POSITION_ENTRIES_SQL, ["step_id", "pos"]),
    (ingest.read_emission_trace, ingest.EMISSION_ENTRIES_SQL, ["step_id", "pos"]),
    (ingest.dedupe_timestep_vehicles, ingest.DEDUPED_POSITIONS_SQL, ["step_id", "id"]),
    (ingest.join_traces, ingest.PAIRED_ENTRIES_SQL, ["run_id", "time", "vehicle_id"]),
    (ingest.timestep_mismatches, ingest.STEP_MISMATCHES_SQL, ["run_id", "time"]),
    (ingest.trace_vehicles_per_step, ingest.STEP_VEHICLE_COUNTS_SQL, ["run_id", "time"]),
    (ingest.first_observations, ingest.FIRST_OBSERVATIONS_SQL, ["run_id", "timestamp", "vehicle_id"]),
    (ingest.ingest_traces, ingest.TRACE_OBSERVATIONS_SQL, ["run_id", "timestamp", "vehicle_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql, key):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder).toPandas(), duck(folder, sql), key, rtol=0, atol=0)
