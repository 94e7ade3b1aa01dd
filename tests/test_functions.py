import datetime as dt

from pyspark.sql import functions as F

from txnscope.functions import parse_bool, parse_iso_timestamp, parse_plain_decimal, strip_ws
from txnscope.operators.cleaning import normalize_text_fields

UTC = dt.timezone.utc


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_timestamps(spark):
    # Landed timestamp texts, valid and deliberately corrupted, made up for the test.
    cases = {
        "2025-01-01 10:00:00": dt.datetime(2025, 1, 1, 10, 0),
        " 2025-01-01T10:00:00.123456Z ": dt.datetime(2025, 1, 1, 10, 0, 0, 123456),
        "2025-01-01t10:00:00z": dt.datetime(2025, 1, 1, 10, 0),
        "2025-01-01T10:00:00+05:30": dt.datetime(2025, 1, 1, 4, 30),
        "2024-12-31T21:46:10-04:00": dt.datetime(2025, 1, 1, 1, 46, 10),
        "2025-01-01 10:00:00.5": dt.datetime(2025, 1, 1, 10, 0, 0, 500000),
        "2025-03-04": dt.datetime(2025, 3, 4),
        "2024-02-29": dt.datetime(2024, 2, 29),
        "2025-01-01T10:00:00+99:00": None,
        "2025-01-01T10:00:00-24:00": None,
        "2025-02-30": None,
        "2025-13-45 99:00:00": None,
        "2025-01-01 24:00:00": None,
        "2025-01-01 10:00:60": None,
        "31/02/2025 10:00": None,
        "12:30:00": None,
        "NaT": None,
        "": None,
        None: None,
    }
    got = one_column(spark, list(cases), parse_iso_timestamp)
    for (text, want), value in zip(cases.items(), got):
        assert value == want, text


def test_plain_decimals(spark):
    # Amount texts, including deliberately malformed ones, made up for the test.
    cases = {"12.50": 12.5, " 12.50 ": 12.5, "-3": -3.0, "1e3": 1000.0, "1,234.56": None, "NaN": None,
             "inf": None, "1.2.3": None, "-": None, "n/a": None, "": None, "1e999": None, "0x10": None, "1d": None}
    got = one_column(spark, list(cases), parse_plain_decimal)
    assert dict(zip(cases, got)) == cases


def test_bools_and_strip(spark):
    assert one_column(spark, ["True", "FALSE", " true\t", "yes", None], parse_bool) == [True, False, True, None, None]
    # No-break space and tabs count as white space.
    assert one_column(spark, ["\t a b  ", "x"], strip_ws) == ["a b", "x"]


def test_normalize_is_idempotent(spark):
    df = spark.createDataFrame([(" Unknown ", "\tWEB ", "f1"), ("N/A", "weeb", "f2"), (None, "", "F3")], "a string, b string, batch_file string")
    once = normalize_text_fields(df)
    assert once.collect() == normalize_text_fields(once).collect()
    assert [tuple(r) for r in once.collect()] == [(None, "web", "f1"), (None, "weeb", "f2"), (None, None, "F3")]
