"""Trace XML files through pairing to published messages, with broken steps reported."""

import json

import pytest

from zoneflow.__main__ import run
from zoneflow.plans import ingest
from zoneflow.session import run_dir

# Made-up traces.  Step 3 of the positions has a broken entry, and the file is cut off in step 5.
POSITIONS = """<?xml version="1.0"?>
<fcd-export>
  <timestep time="0.00"><vehicle id="a" x="-73.9" y="40.7" speed="1.5" lane="l &amp; r"/></timestep>
  <timestep time="1.00"/>
  <timestep time="2.00"><vehicle id="a" x="-73.8" y="40.7" speed="2" lane="l"/><vehicle id="b" x="1" y="2" speed="3" lane="m"/></timestep>
  <timestep time="3.00"><vehicle id="a" x="1" y=2 speed="3" lane="m"/></timestep>
  <timestep time="5.00"><vehicle id="a" x="1" y="""
EMISSIONS = """<emission-export>
  <timestep time="0.00"><vehicle id="a" CO2="1" CO="2" HC="3" NOx="4" PMx="5" noise="6"/></timestep>
  <timestep time="2.00"><vehicle id="b" CO2="7" CO="2" HC="3" NOx="4" PMx="5" noise="6"/></timestep>
  <timestep time="4.00"/>
</emission-export>
"""


@pytest.fixture
def traces(tmp_path):
    (tmp_path / "fcd.xml").write_text(POSITIONS)
    (tmp_path / "emission.xml").write_text(EMISSIONS)
    return str(tmp_path / "fcd.xml"), str(tmp_path / "emission.xml")


def test_files_to_messages(spark, traces):
    out = run_dir(spark, "trace-files")
    run(spark, ["ingest", "--positions", traces[0], "--emissions", traces[1], "--out", out])
    messages = sorted((json.loads(r.value) for r in spark.read.text(f"{out}/messages").collect()), key=lambda m: m["timestamp"])
    assert [(m["timestamp"], m["vehicle_id"], m["lane"], m["speed"], m["co2"]) for m in messages] == [
        (0.0, "a", "l & r", 1.5, 1.0), (2.0, "b", "m", 3.0, 7.0)]


def test_malformed_and_empty_steps(spark, traces):
    out = run_dir(spark, "trace-files")
    ingest.land_trace_files(spark, *traces, out)
    malformed = spark.read.parquet(f"{out}/malformed_steps.parquet").collect()
    assert sorted((r.trace, r.malformed[:20]) for r in malformed) == [
        ("position", '<timestep time="3.00'), ("position", '<timestep time="5.00')]
    missing = {(r.time, r.missing_from) for r in ingest.timestep_mismatches(spark, out).collect()}
    assert missing == {(1.0, "emission"), (4.0, "position")}


def test_needs_tables_or_both_files(spark, traces):
    with pytest.raises(SystemExit):
        run(spark, ["ingest", "--positions", traces[0], "--out", "unused"])
