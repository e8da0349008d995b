"""The distributed prefix scans against a plain running scan, at several bucket widths."""

import random

import pytest

from zoneflow.operators.prefix import exclusive_prefix, exclusive_prefix_with_total


@pytest.mark.parametrize("how", ["max", "sum"])
def test_prefix_equals_running_scan(spark, how):
    rnd = random.Random(7)
    keys = sorted(rnd.sample(range(0, 5000), 300))
    rows = [(k, None if rnd.random() < 0.1 else rnd.randint(-50, 500)) for k in keys]
    df = spark.createDataFrame(rows, "k long, v long")
    for width in (1, 2, 7, 64, 1 << 16):
        got = {r.k: r.out for r in exclusive_prefix(df, "k", "v", "out", how, width).collect()}
        acc = None
        for k, v in rows:
            want = acc if how == "max" else (acc or 0)
            assert got[k] == want, (how, width, k)
            if v is not None:
                acc = v if acc is None else (max(acc, v) if how == "max" else acc + v)
        _, total = exclusive_prefix_with_total(df, "k", "v", "out", width, how)
        values = [v for _, v in rows if v is not None]
        assert total.first().total == (max(values) if how == "max" else sum(values))


def test_record_limit_across_step_boundaries(spark):
    from zoneflow.operators.ingest import first_observations
    # Made-up candidates: steps of uneven size, out of order.
    sizes = {3: 4, 1: 2, 8: 1, 5: 6, 2: 3}
    rows = [(s, p) for s, n in sizes.items() for p in range(n)]
    df = spark.createDataFrame(rows, "step_id long, pos int")
    ordered = sorted(rows)
    for n in (0, 1, 2, 5, 9, 15, 16, 40):
        got = [(r.step_id, r.pos) for r in first_observations(df.repartition(4), n).collect()]
        assert got == ordered[:n], n
