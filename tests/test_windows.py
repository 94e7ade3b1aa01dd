import datetime as dt
import random

import pyarrow as pa
from pyspark.sql import functions as F

from txnscope.operators import windows
from txnscope.operators.windows import DEFAULT_SPECS, trailing_features
from txnscope.schema import WINDOW_FEATURES

DAY = dt.timedelta(days=1)


def brute_force(rows):
    """Direct definition: same customer, time in [t - span, t], both ends closed."""
    out = {}
    for tid, cust, ts, amt, dev, ip in rows:
        if cust is None:
            out[tid] = (0, 0, 0.0, 0, 0)
            continue
        def within(span):
            return [r for r in rows if r[1] == cust and ts - span <= r[2] <= ts]
        w24, w7, w30 = within(DAY), within(7 * DAY), within(30 * DAY)
        amounts = [r[3] for r in w7 if r[3] is not None]
        out[tid] = (
            len(w24), len(w7), (sum(amounts) / len(amounts)) if amounts else 0.0,
            len({r[4] for r in w30 if r[4] is not None}), len({r[5] for r in w30 if r[5] is not None}),
        )
    return out


def make_rows():
    """Payments made up for the test: ties, exact span boundaries, null customers and random rows."""
    base = dt.datetime(2025, 1, 1, 12, 0)
    rows = [
        # Ties on the same second, and rows exactly 24 hours, 7 days and 30 days apart.
        ("t1", "c1", base, 10.0, "d1", "i1"),
        ("t2", "c1", base, 20.0, "d2", "i1"),
        ("t3", "c1", base + DAY, None, "d1", None),
        ("t4", "c1", base + 7 * DAY, 5.0, None, "i2"),
        ("t5", "c1", base + 30 * DAY, 1.0, "d3", "i3"),
        ("t6", "c1", base + 30 * DAY + dt.timedelta(microseconds=1), 2.0, "d1", "i1"),
        ("t7", None, base, 3.0, "d1", "i1"),
        ("t8", None, base, 4.0, "d9", "i9"),
        ("t9", "c2", base + 2 * DAY, 7.5, "d1", "i1"),
    ]
    rng = random.Random(7)
    for i in range(300):
        cust = rng.choice(["c3", "c3", "c3", "c4", None])
        ts = base + dt.timedelta(seconds=rng.randrange(0, 90 * 86400, 3600))
        rows.append((f"r{i}", cust, ts, rng.choice([None, 1.25, 2.5, 10.0]), rng.choice([None, "d1", "d2", "d3"]), rng.choice(["i1", "i2", None])))
    return rows


def test_trailing_windows_match_definition(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "transaction_id string, customer_id string, timestamp timestamp, amount_usd double, device_id string, ip_address string")
    want = brute_force(rows)
    for method in ("events", "frame"):
        got = trailing_features(df, DEFAULT_SPECS, method=method, bucket_us=3 * 86_400_000_000).select("transaction_id", *WINDOW_FEATURES)
        got = {r[0]: tuple(r[1:]) for r in got.collect()}
        assert set(got) == set(want)
        for k in want:
            a, b = got[k], want[k]
            assert a[0:2] == b[0:2] and a[3:] == b[3:], (method, k, a, b)
            assert abs(a[2] - b[2]) < 1e-9, (method, k, a, b)


def test_window_laws(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "transaction_id string, customer_id string, timestamp timestamp, amount_usd double, device_id string, ip_address string")
    out = trailing_features(df.repartition(5))
    assert out.where(F.col("txn_count_24h") > F.col("txn_count_7d")).count() == 0
    assert out.where(F.col("customer_id").isNotNull() & (F.col("txn_count_24h") < 1)).count() == 0
    assert out.count() == len(rows)


def test_amounts_beyond_the_decimal_range_count(spark):
    """1e30 and 10 within a week, then small amounts alone after the large one has left."""
    day = 86_400
    rows = [("c", 0, 1e30), ("c", day, 10.0), ("c", 8 * day, 4.0), ("c", 9 * day, 6.0)]
    df = spark.createDataFrame(rows, "customer_id string, s long, amount_usd double").selectExpr(
        "customer_id", "timestamp_seconds(s) as timestamp", "amount_usd", "'d' as device_id", "'i' as ip_address")
    for method in ("events", "frame"):
        found = [r.avg_amount_7d for r in trailing_features(df, method=method).orderBy("timestamp").collect()]
        assert found == [1e30, 5e29, 7.0, 5.0], method


def test_rows_are_shuffled_once(spark, capsys):
    df = spark.createDataFrame(make_rows(), "transaction_id string, customer_id string, timestamp timestamp, amount_usd double, device_id string, ip_address string")
    trailing_features(df).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_batches_are_cut_between_groups(monkeypatch):
    monkeypatch.setattr(windows, "CHUNK_ROWS", 3)
    rows = pa.table({"k": ["a"] * 5 + ["b"] * 4 + ["c", None, None], "b": [1, 1, 1, 1, 1, 1, 1, 2, 2, 2, 3, 3], "n": range(12)})
    for size in (1, 2, 4, 12):
        parts = list(windows.whole_groups(iter(rows.to_batches(size)), "k", "b"))
        assert pa.concat_tables(parts).equals(rows.combine_chunks())
        groups = [{(r["k"], r["b"]) for r in p.to_pylist() if r["k"]} for p in parts]
        assert sum(map(len, groups)) == len(set().union(*groups)) == 4
