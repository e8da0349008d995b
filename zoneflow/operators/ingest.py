"""Ingest: pair the position and emission traces into typed vehicle observations.

Every step row holds its whole vehicle list, so de-duplication within a step is done in
place with array functions (no shuffle); the two traces then join on (run_id, time, id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.numbers import decimal_or_null
from zoneflow.operators.prefix import exclusive_prefix
from zoneflow.schemas import EMISSION_ATTRIBUTES, POSITION_ATTRIBUTES


def dedupe_step_entries(steps: DataFrame, attributes: tuple[str, ...],
                        keep=("step_id", "run_id", "time")) -> DataFrame:
    """One row per (step, id): pos is the id's first index, attributes its last entry's.

    Entries with a null id are dropped; ids compare exactly; text is unchanged.  A step
    without a repeated id just pairs each entry with its index (generated code, no
    lambdas).  A step with repeats sorts its entries by (id, index) inside the row and
    reduces each run of equal ids to its first index and last entry.
    """
    n = F.size("vehicles")
    ids = F.array_compact(F.col("vehicles.id"))
    no_repeats = F.size(F.array_distinct(ids)) == F.size(ids)
    indexed = F.arrays_zip(F.sequence(F.lit(0), n - 1).alias("pos"), F.col("vehicles").alias("v"))
    keyed = F.filter(
        F.transform("vehicles", lambda v, i: F.struct(v["id"].alias("id"), i.alias("pos"), v.alias("v"))),
        lambda e: e["id"].isNotNull())
    staged = steps.where(n > 0).select(*keep, "vehicles", no_repeats.alias("_plain"))
    staged = staged.withColumn("_e", F.when(~F.col("_plain"), F.array_sort(keyed)))
    e = F.col("_e")
    lasts = F.filter(e, lambda x, i: (i == F.size(e) - 1) | (F.element_at(e, i + 2)["id"] != x["id"]))
    firsts = F.filter(e, lambda x, i: (i == 0) | (F.element_at(e, i)["id"] != x["id"]))
    reduced = F.arrays_zip(F.transform(firsts, lambda x: x["pos"]).alias("pos"),
                           F.transform(lasts, lambda x: x["v"]).alias("v"))
    entries = staged.select(*keep, F.explode(F.when(F.col("_plain"), indexed).otherwise(reduced)).alias("p"))
    others = [a for a in attributes if a != "id"]
    return entries.where(F.col("p.v.id").isNotNull()).select(
        *keep, F.col("p.v.id").alias("id"), F.col("p.pos").cast("int").alias("pos"),
        *[F.col(f"p.v.{a}").alias(a) for a in others])


def join_trace_entries(position_steps: DataFrame, emission_steps: DataFrame) -> DataFrame:
    """Inner join of the de-duplicated entries on (run_id, time, id), raw text kept.

    Columns: run_id, time, vehicle_id, pos, step_id (of the position step), x, y, speed,
    lane, co2, co, hc, nox, pmx, noise.
    """
    pos = dedupe_step_entries(position_steps, POSITION_ATTRIBUTES)
    em = dedupe_step_entries(emission_steps, EMISSION_ATTRIBUTES).drop("step_id", "pos")
    joined = pos.join(em, ["run_id", "time", "id"], "inner")
    return joined.select(
        "run_id", "time", F.col("id").alias("vehicle_id"), "pos", "step_id",
        *[a for a in POSITION_ATTRIBUTES if a != "id"],
        *[a for a in EMISSION_ATTRIBUTES if a != "id"])


def to_observations(joined: DataFrame, keep=("run_id",)) -> DataFrame:
    """Typed observations: numbers read from trimmed decimal text (else null), lane and id copied."""
    def num(c):
        return decimal_or_null(F.col(c), trim=True)

    return joined.select(
        *keep,
        F.col("time").alias("timestamp"), "vehicle_id",
        num("x").alias("longitude"), num("y").alias("latitude"), num("speed").alias("speed"),
        "lane",
        *[num(m).alias(m) for m in ("co2", "co", "hc", "nox", "pmx", "noise")])


def timestep_mismatches(position_steps: DataFrame, emission_steps: DataFrame) -> DataFrame:
    """(run_id, time, missing_from) for steps present in one trace only.

    A step is present whatever its list holds.  One shuffle: both step lists are unioned
    with a side flag and grouped on (run_id, time).
    """
    sides = (position_steps.select("run_id", "time", F.lit(1).alias("p"), F.lit(0).alias("e"))
             .unionByName(emission_steps.select("run_id", "time", F.lit(0).alias("p"), F.lit(1).alias("e"))))
    per_step = sides.groupBy("run_id", "time").agg(F.max("p").alias("p"), F.max("e").alias("e"))
    return per_step.where(F.col("p") != F.col("e")).select(
        "run_id", "time",
        F.when(F.col("p") == 1, F.lit("emission")).otherwise(F.lit("position")).alias("missing_from"))


def leading_steps(position_steps: DataFrame, emission_steps: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """The steps of both traces that hold the first ``n`` paired entries in order of ``step_id``.

    Only the ids of all steps are compared, to count each step's pairs; everything else is read for
    the steps that are needed.
    """
    position = position_steps.select("step_id", "run_id", "time", _distinct_ids().alias("_p"))
    emission = emission_steps.select("run_id", "time", _distinct_ids().alias("_e"))
    pairs = position.join(emission, ["run_id", "time"]).groupBy("step_id").agg(
        F.sum(F.size(F.array_intersect("_p", "_e"))).alias("_n")).where("_n > 0")
    counted = exclusive_prefix(pairs, "step_id", "_n", "_before", how="sum")
    needed = counted.where(F.coalesce("_before", F.lit(0)) < n).select("step_id")
    position = position_steps.join(needed, "step_id", "left_semi")
    return position, emission_steps.join(position.select("run_id", "time"), ["run_id", "time"], "left_semi")


def first_observations(candidates: DataFrame, n: int, order=("step_id", "pos")) -> DataFrame:
    """The first ``n`` rows in file order (position step, then first index in the step), sorted.

    No task gathers n rows: rows are counted per step, an exclusive prefix sum over the step
    key says how many rows come before each step, and a step is kept when that is under n,
    with as many of its rows (by index) as still fit.  ``order`` is (unique integer step key,
    index).
    """
    if isinstance(n, bool) or not isinstance(n, int) or n < 0:
        raise ValueError(f"record limit must be a whole number >= 0, not {n!r}")
    step, within = order[0], list(order[1:])
    per_step = candidates.groupBy(step).agg(F.count("*").alias("_n"))
    per_step = exclusive_prefix(per_step, step, "_n", "_before", how="sum")
    per_step = per_step.withColumn("_before", F.coalesce("_before", F.lit(0)))
    kept = per_step.where(F.col("_before") < n).select(step, (F.lit(n) - F.col("_before")).alias("_allowed"))
    ranked = candidates.join(kept, step).withColumn(
        "_r", F.row_number().over(Window.partitionBy(step).orderBy(*within)))
    return ranked.where(F.col("_r") <= F.col("_allowed")).select(*candidates.columns).orderBy(*order)


def _distinct_ids() -> Column:
    return F.array_distinct(F.array_compact(F.col("vehicles.id")))


def _step_ids(steps: DataFrame, prefix: str) -> DataFrame:
    ids = _distinct_ids()
    return steps.select(
        "run_id", "time",
        F.coalesce(F.size("vehicles"), F.lit(0)).cast("long").alias(f"{prefix}_entries"),
        F.coalesce(ids, F.array().cast("array<string>")).alias(f"_{prefix}_ids"))


def vehicles_per_step(position_steps: DataFrame, emission_steps: DataFrame) -> DataFrame:
    """Per (run_id, time) in either trace: entries, distinct ids and ids in both steps.

    An absent step has null entries and ids; ``joined`` is then 0.
    """
    pos = _step_ids(position_steps, "position")
    em = _step_ids(emission_steps, "emission")
    both = pos.join(em, ["run_id", "time"], "full_outer")
    pid, eid = F.col("_position_ids"), F.col("_emission_ids")
    return both.select(
        "run_id", "time", "position_entries", "emission_entries",
        F.when(pid.isNotNull(), F.size(pid)).cast("long").alias("position_ids"),
        F.when(eid.isNotNull(), F.size(eid)).cast("long").alias("emission_ids"),
        F.coalesce(F.size(F.array_intersect(pid, eid)), F.lit(0)).cast("long").alias("joined"))
