"""The command-line jobs, run in-process on the test session."""

import pytest

from zoneflow.__main__ import run
from zoneflow.plans import analytics
from zoneflow.session import run_dir


def test_ingest_with_limit(spark, sf0001):
    out = run_dir(spark, "cli-ingest")
    run(spark, ["ingest", "--tables", sf0001, "--out", out, "--limit", "25"])
    assert spark.read.parquet(f"{out}/observations").count() == 25
    assert spark.read.text(f"{out}/messages").count() == 25


def test_windows_and_stream(spark, sf0001):
    out = run_dir(spark, "cli")
    run(spark, ["windows", "--tables", sf0001, "--out", f"{out}/w", "--attributes", "speed,noise"])
    written = spark.read.parquet(f"{out}/w")
    assert written.columns[-2:] == ["avg_speed", "avg_noise"]
    expected = analytics.landmark_analytics(spark, sf0001, attributes="speed,noise")
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
    run(spark, ["stream", "--tables", sf0001, "--out", f"{out}/s", "--checkpoint", f"{out}/ck", "--style", "table"])
    assert spark.read.parquet(f"{out}/s").count() > 0


def test_bad_arguments_fail(spark, sf0001):
    with pytest.raises(SystemExit):
        run(spark, ["windows", "--tables", sf0001])


def test_stream_text_style_with_approximate_counts(spark, sf0001):
    out = run_dir(spark, "cli-approx")
    run(spark, ["stream", "--tables", sf0001, "--out", f"{out}/s", "--checkpoint", f"{out}/ck",
                "--style", "text", "--approx", "--attributes", "speed"])
    values = [r.value for r in spark.read.text(f"{out}/s").collect()]
    assert values and all('"processor":"spark"' in v and "avg_co2" not in v for v in values)


def test_ingest_then_stream_its_messages(spark, sf0001):
    out = run_dir(spark, "cli-loop")
    run(spark, ["ingest", "--tables", sf0001, "--out", f"{out}/ing"])
    run(spark, ["stream", "--tables", sf0001, "--source", f"{out}/ing", "--topic", "messages", "--format", "text",
                "--out", f"{out}/s", "--checkpoint", f"{out}/ck", "--style", "table"])
    assert spark.read.parquet(f"{out}/s").count() > 0
