"""The two-level streak scan equals a sorted single pass in Python, for
random series with a hot key, NULL key members, repeated rows and chunk
boundaries everywhere."""

import datetime as dt
import random

from pyspark.sql import functions as F

from cuenca.operators.streaks import streak_variation


def brute_force(rows):
    out, by_series = {}, {}
    for r in rows:
        by_series.setdefault((r[0], r[1]), []).append(r)
    for series, items in by_series.items():
        items.sort(key=lambda r: (r[2], r[3]))
        streak, prev_price, last = 0, None, None
        for r in items:
            if last is None:
                streak = 1
            elif r[3] != last:
                streak, prev_price = streak + 1, last
            last = r[3]
            var = None if prev_price in (None, 0) else (r[3] - prev_price) / prev_price
            out.setdefault((series, r[2], r[3]), []).append((streak, prev_price, var))
    return out


def test_chunked_scan_matches_single_pass(spark):
    rng = random.Random(7)
    rows = []
    start = dt.datetime(2020, 1, 1)
    for _ in range(3000):
        key = 7 if rng.random() < 0.4 else rng.choice([1, 2, 3, None])
        tariff = rng.choice([2, 3, None])
        t = start + dt.timedelta(hours=rng.randrange(0, 24 * 60))
        price = float(rng.choice([10, 10, 11, 12, 0]))
        rows.append((key, tariff, t, price))
    rows += rows[:50]  # exact repeats
    df = spark.createDataFrame(rows, "k long, tariff long, t timestamp_ntz, p double")
    got = streak_variation(df, ["t", "p"], "p", by=["k", "tariff"]).collect()
    expected = brute_force(rows)
    seen = {}
    for r in got:
        seen.setdefault(((r.k, r.tariff), r.t, r.p), []).append((r.racha_id, r.precio_anterior, r.variacion))
    assert seen.keys() == expected.keys()
    for key, values in expected.items():
        assert sorted(seen[key], key=str) == sorted(values, key=str), key


def test_plan_has_no_single_partition_window_over_rows(spark):
    df = spark.createDataFrame([(1, dt.datetime(2020, 1, 1), 1.0)], "k long, t timestamp_ntz, p double")
    plan = streak_variation(df, ["t"], "p", by=["k"])._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "PythonUDF" not in plan


def test_rows_are_shuffled_once(spark):
    rows = [(k, dt.datetime(2020, 1, d), float(d // 3)) for k in range(5) for d in range(1, 20)]
    df = streak_variation(spark.createDataFrame(rows, "k long, t timestamp_ntz, p double").repartition(3), ["t", "p"], "p", by=["k"])
    assert df.columns == ["k", "t", "p", "racha_id", "precio_anterior", "variacion"] and len(df.collect()) == len(rows)
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final


def test_rows_without_time_stay(spark):
    df = spark.createDataFrame([(None, 1.0), (dt.datetime(2020, 1, 1), 2.0)], "t timestamp_ntz, p double")
    assert sorted((r.p, r.racha_id) for r in streak_variation(df, ["t"], "p").collect()) == [(1.0, 1), (2.0, 2)]
