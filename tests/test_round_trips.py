"""Encoding then decoding returns the input, for observations and results."""

from pyspark.sql import functions as F

from zoneflow.operators import decode
from zoneflow.plans import analytics
from zoneflow.sources.tables import read_table


def test_result_messages_round_trip(spark, sf001):
    encoded = analytics.encode_result_messages(spark, sf001)
    back = decode.decode_results(encoded.withColumn("msg_id", F.monotonically_increasing_id()), keep=())
    rows = analytics.landmark_analytics(spark, sf001).withColumn("processor", F.lit("flink"))
    rows = rows.select(*back.columns)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_null_averages_are_omitted(spark):
    df = spark.createDataFrame([("flink", 0, 60000, "A", 2, None, 3.5)],
                               "processor string, window_start long, window_end long, location string, "
                               "vehicle_count long, avg_speed double, avg_co2 double")
    value = decode.encode_json(df, df.columns).first().value
    assert "avg_speed" not in value and '"avg_co2":3.5' in value


def test_backfill_publishes_text_style(spark, sf001):
    published = analytics.backfill_result_feed(spark, sf001)
    out = published.toPandas()
    assert out.value.str.contains('"processor":"spark"').all()
    assert out.window_start.str.match(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$").all()
    back = decode.decode_results(published.withColumn("msg_id", F.monotonically_increasing_id()), keep=())
    rows = analytics.landmark_analytics(spark, sf001).withColumn("processor", F.lit("spark")).select(*back.columns)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
