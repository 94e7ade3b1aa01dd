"""Summaries of a small column against values worked out by hand or by plain Python."""

import statistics

import pytest

from txnscope.operators import profiling


@pytest.fixture(scope="module")
def payments(spark):
    # x: 1 1 2 4 10 and a null; y: one value; z: nulls only
    rows = [(1.0, 7, None, 0), (1.0, None, None, 0), (2.0, None, None, 0), (4.0, None, None, 0), (10.0, None, None, 1), (None, None, None, 1)]
    return spark.createDataFrame(rows, "x double, y int, z double, is_fraud int")


def test_numeric_summary(payments):
    found = {r["column_name"]: tuple(r)[1:] for r in profiling.numeric_summary(payments, ["x", "y", "z"]).collect()}
    assert found["x"] == pytest.approx((5, 3.6, statistics.stdev([1, 1, 2, 4, 10]), 1, 1, 2, 4, 10))
    assert found["y"] == (1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0)
    assert found["z"] == (0, None, None, None, None, None, None, None)


def test_quartiles_between_two_values(payments):
    box = {r["is_fraud"]: r for r in profiling.box_stats(payments, ["x"]).collect()}
    assert (box[0]["n"], box[0]["q1"], box[0]["median"], box[0]["q3"]) == (4, 1.0, 1.5, 2.5)
    assert (box[0]["whisker_low"], box[0]["whisker_high"], box[0]["outliers"]) == (1.0, 4.0, 0)
    assert (box[1]["n"], box[1]["median"]) == (1, 10.0)


def test_histogram_counts_every_value(payments):
    bins = sorted(profiling.histograms(payments, ["x", "z"]).collect(), key=lambda r: r["bin"])
    # Freedman-Diaconis: width 2 * 3 * 5 ** (-1 / 3) = 3.51; Sturges: 9 / (log2(5) + 1) = 2.71, so 4 bins of 2.25
    assert [(r["column_name"], r["lower"], r["upper"], r["count"]) for r in bins] == [
        ("x", 1.0, 3.25, 3), ("x", 3.25, 5.5, 1), ("x", 5.5, 7.75, 0), ("x", 7.75, 10.0, 1),
    ]


def test_density_of_two_values(spark):
    found = profiling.kernel_density(spark.createDataFrame([(0.0,), (1.0,)], "x double"), "x", 3).orderBy("point").collect()
    width = statistics.stdev([0, 1]) * 2**-0.2
    kernel = statistics.NormalDist(0, width).pdf
    assert [r["density"] for r in found] == pytest.approx([(kernel(x) + kernel(x - 1)) / 2 for x in (0, 0.5, 1)])
