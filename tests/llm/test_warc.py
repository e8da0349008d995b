"""Archives return what was written, from ordinary readers and by single record."""

import hashlib
import io
from base64 import b32encode

import zstandard
from pyspark.sql import functions as F

from zoneflow.llm import warc
from zoneflow.session import run_dir

ROWS = [(5, "http://a/ b", "<p>same</p>"), (3, None, "<p>same</p>"), (9, "u", None), (8, "u", ""), (1, "u", "é" * 3_000_000),
        (2, "u", "only\r\n\r\nonce"), (None, "u", "<p>same</p>"), (7, "u", "x"), (7, "u", "x")]


def written(spark, **options):
    folder = run_dir(spark, "test-archive")
    frame = spark.createDataFrame(ROWS, "page_id long, url string, html string").repartition(2)
    return warc.write_archive(frame, folder, **options), folder


def test_records_read_back(spark):
    index, folder = written(spark)
    found = warc.read_archive(index, folder).collect()
    expected = []
    for page, _, html in ROWS:
        data = (html or "").encode()
        first = min(p for p, _, h in ROWS if p is not None and (h or "") == (html or ""))
        again = page != first
        expected.append((page, len(data), b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response",
                         first if again else None))
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found), key=str) == sorted(
        expected, key=str)
    assert {r.page_id: bytes(r.payload) for r in found if r.record_type == "response"}[1] == ROWS[4][2].encode()


def test_single_record_and_small_payloads(spark):
    index, folder = written(spark, min_revisit_bytes=100)
    one = warc.read_archive(index.filter("page_id = 5"), folder).collect()
    assert [(r.page_id, r.record_type, bytes(r.payload)) for r in one] == [(5, "response", b"<p>same</p>")]


def test_bundles_are_ordinary_zstandard_with_a_frame_table(spark):
    index, folder = written(spark)
    for row in index.groupBy("bundle").agg(F.max("frame").alias("last")).collect():
        files, path = warc.open_storage(f"{folder}/bundles")
        data = files.open_input_file(f"{path}/{row.bundle}").read()
        table = warc.frame_table(data)
        whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
        assert len(table) == row.last + 1 and sum(size for _, size in table) == len(whole)
        assert len(list(warc.parse_records(whole))) == index.filter(F.col("bundle") == row.bundle).count()


def test_no_pages(spark):
    folder = run_dir(spark, "test-archive")
    index = warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archive(index, folder).collect() == []


def test_large_ids_stay_exact(spark):
    big = 2**60 + 1
    pages = spark.createDataFrame([(big, "u", "a"), (big + 2, "u", "a"), (None, "u", "b")], "page_id long, url string, html string")
    folder = run_dir(spark, "test-archive")
    found = warc.read_archive(warc.write_archive(pages.coalesce(1), folder), folder).collect()
    assert {(r.page_id, r.refers_to) for r in found} == {(big, None), (big + 2, big), (None, None)}
