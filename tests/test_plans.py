"""Physical plan checks: one scan per table, no Python evaluation, pushed filters, a
broadcast of the small landmark side and a pruned read schema."""

from zoneflow.plans import analytics, ingest


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_statistics_plan(spark, sf001):
    plan = _plan(analytics.landmark_analytics(spark, sf001))
    assert plan.count("observations.parquet") == 1
    assert "BroadcastHashJoin" in plan and "PythonUDF" not in plan and "EvalPython" not in plan
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude)]" in plan
    assert "lane" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_step_dedupe_needs_no_shuffle(spark, sf001):
    plan = _plan(ingest.dedupe_timestep_vehicles(spark, sf001))
    assert "Exchange" not in plan


def test_streaming_landmark_plan(spark, sf0001):
    from zoneflow.session import run_dir
    from zoneflow.sources.messages import stream_messages
    from zoneflow.sources.tables import read_table
    from zoneflow.streaming.landmark_stream import start_landmark_stream
    base = run_dir(spark, "plan-check")
    q = start_landmark_stream(stream_messages(spark, sf0001, "vehicle_messages"), read_table(spark, sf0001, "landmarks"),
                              f"{base}/out", f"{base}/ck", "epoch")
    execution = q._jsq.streamingQuery().lastExecution()
    physical = execution.executedPlan().toString()
    optimized = execution.optimizedPlan().toString()
    assert "BroadcastHashJoin" in physical and physical.count("StateStoreSave") == 2
    assert "EvalPython" not in physical and "PythonUDF" not in physical
    lines = optimized.split("\n")
    at = next(i for i, line in enumerate(lines) if "EventTimeWatermark" in line)
    child = lines[at + 1]
    assert "Filter" not in child and "Join" not in child and "Project" not in child
