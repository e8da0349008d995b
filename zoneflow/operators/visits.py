"""What each vehicle did over time: its visits to landmarks and the length of its path.

Both need a vehicle's rows in order of time.  They are summed up over short spans of time first, in
partial aggregates and small groups, so a vehicle with very many rows never fills one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.geo import haversine_m
from zoneflow.operators.windows import mean_columns, mean_parts
from zoneflow.schemas import METRICS

DEFAULT_GAP_S = 60
PATH_SPAN_S = 600


def landmark_visits(matched: DataFrame, gap_s: int = DEFAULT_GAP_S, metrics=METRICS) -> DataFrame:
    """Visits of each vehicle to each landmark, with their row count and the mean of each metric.

    ``matched`` holds vehicle_id, location, event_time and the metrics, as the landmark join gives
    them.  A row belongs to the same visit as the one before if it comes at most ``gap_s`` seconds
    later.  Rows without a vehicle or time are ignored; repeated rows count each time.
    """
    if isinstance(gap_s, bool) or not isinstance(gap_s, int) or gap_s < 1:
        raise ValueError(f"the gap must be a whole number of seconds, at least 1, not {gap_s!r}")
    gap_us = gap_s * 1_000_000
    at = F.unix_micros("event_time")
    keys = ["vehicle_id", "location"]
    rows = matched.where(F.col("vehicle_id").isNotNull() & F.col("event_time").isNotNull())
    # Rows of one span of gap_s seconds are never further apart than the gap.
    spans = rows.groupBy(*keys, F.floor(at / gap_us).alias("_span")).agg(
        F.min(at).alias("_first"), F.max(at).alias("_last"), F.count(F.lit(1)).alias("_rows"), *mean_parts(metrics))
    in_order = Window.partitionBy(*keys).orderBy("_span")
    starts = F.coalesce(F.col("_first") - F.lag("_last").over(in_order) > gap_us, F.lit(True))
    numbered = spans.withColumn("_starts", starts.cast("int")).withColumn("_visit", F.sum("_starts").over(in_order))
    visits = numbered.groupBy(*keys, "_visit").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_rows").alias("observations"),
        *mean_columns(metrics))
    return visits.select(
        *keys, F.timestamp_micros("_first").alias("visit_start"), F.timestamp_micros("_last").alias("visit_end"),
        "observations", *[f"avg_{m}" for m in metrics])


def landmark_moves(visits: DataFrame) -> DataFrame:
    """(from_location, to_location, moves, vehicles, avg_travel_s) of vehicles that go from one landmark to another.

    ``visits`` is the result of :func:`landmark_visits`.  Each visit is followed by the vehicle's
    earliest one that starts after its end.  Where several start at that moment, each is a move.
    """
    moments = F.array(F.struct(F.unix_micros("visit_end").alias("_at"), F.lit(False).alias("_starts")),
                      F.struct(F.unix_micros("visit_start").alias("_at"), F.lit(True).alias("_starts")))
    events = visits.where("vehicle_id IS NOT NULL").select("vehicle_id", "location", F.explode(moments).alias("_m")).select(
        "vehicle_id", "location", "_m.*")
    # From last to first, with ends before starts of the same moment: the rows before an end are the
    # starts after it.  Both windows share one sort, and the visits are worked out only once.
    in_order = Window.partitionBy("vehicle_id").orderBy(F.desc("_at"), "_starts")
    together = in_order.rangeBetween(Window.currentRow, Window.currentRow)
    later = in_order.rowsBetween(Window.unboundedPreceding, -1)
    arrivals = F.when(F.col("_starts"), F.struct(F.col("_at").alias("at"), F.col("_places").alias("places")))
    leaving = (events.withColumn("_places", F.collect_list(F.struct("location")).over(together))
               .withColumn("_next", F.last(arrivals, ignorenulls=True).over(later)).where("NOT _starts AND _next IS NOT NULL"))
    moves = leaving.select("vehicle_id", "location", "_at", F.col("_next.at").alias("_next"), F.explode("_next.places").alias("_to")).select(
        "vehicle_id", "location", "_at", "_next", F.col("_to.location").alias("to_location")).where("location <> to_location")
    return moves.groupBy(F.col("location").alias("from_location"), "to_location").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("vehicle_id").alias("vehicles"),
        (F.avg(F.col("_next") - F.col("_at")) / 1_000_000).alias("avg_travel_s"))


def _step(before: str, after: str) -> Column:
    return haversine_m(F.col(f"{before}.latitude"), F.col(f"{before}.longitude"), F.col(f"{after}.latitude"), F.col(f"{after}.longitude"))


def vehicle_trips(observations: DataFrame, keys=("run_id", "vehicle_id"), metrics=METRICS, span_s: int = PATH_SPAN_S) -> DataFrame:
    """One row per vehicle: first and last timestamp, row count, metres travelled and mean metrics.

    The distance joins each position to the vehicle's next one in order of timestamp, passing over
    rows without a position.  It is added up within spans of ``span_s`` seconds, and the spans are
    then joined end to start.
    """
    keys = list(keys)
    known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    rows = observations.select(
        *keys, "timestamp", *metrics, F.floor(F.col("timestamp") / span_s).alias("_span"),
        F.when(known, F.struct("timestamp", "latitude", "longitude")).alias("_at"))
    before = Window.partitionBy(*keys, "_span").orderBy("timestamp", "_at").rowsBetween(Window.unboundedPreceding, -1)
    stepped = rows.withColumn("_from", F.last("_at", ignorenulls=True).over(before))
    spans = stepped.groupBy(*keys, "_span").agg(
        F.min("timestamp").alias("_start"), F.max("timestamp").alias("_end"), F.count(F.lit(1)).alias("_rows"),
        F.min("_at").alias("_entry"), F.max("_at").alias("_exit"), F.sum(_step("_from", "_at")).alias("_inside"), *mean_parts(metrics))
    earlier = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    linked = spans.withColumn("_from", F.last("_exit", ignorenulls=True).over(earlier))
    length = F.coalesce("_inside", F.lit(0.0)) + F.coalesce(_step("_from", "_entry"), F.lit(0.0))
    return linked.groupBy(*keys).agg(
        F.min("_start").alias("start_time"), F.max("_end").alias("end_time"), F.sum("_rows").alias("observations"),
        F.sum(length).alias("distance_m"), *mean_columns(metrics))
