"""Profiling aggregates over a prepared table.

Wide summaries run as one aggregate per table (not one job per column), and
multi-column group-bys run as one scan over an unpivoted (column, value) form
with map-side combining. Small per-column statistics that steer a second pass
(histogram edges, box fences) are joined back by broadcast: their size is one
row per column and label.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txnscope.operators.ranking import prefix_sums
from txnscope.schema import LABEL

QUARTILES = (0.25, 0.5, 0.75)


def _long_form(df: DataFrame, cols: list[str], extra: list[str] = ()) -> DataFrame:
    """One row per (input row, column): ``column_name``, double ``value`` and ``extra`` columns."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
    )
    return df.select(*extra, pairs.alias("_p")).select(*extra, "_p.column_name", "_p.value")


def missing_report(df: DataFrame) -> DataFrame:
    """Per column: null count and its percentage of the rows (one aggregate)."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"m__{i}") for i, c in enumerate(df.columns)])
    rows = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m__{i}").alias("missing_count")) for i, c in enumerate(df.columns)])
    )
    out = agg.select("_rows", rows.alias("r")).select("_rows", "r.*")
    return out.select(
        "column_name",
        F.col("missing_count").cast("long"),
        F.when(F.col("_rows") > 0, F.col("missing_count") * 100.0 / F.col("_rows")).alias("missing_percent"),
    )


def most_missing(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` columns with most nulls (ties by name), ranked 1..k."""
    rep = missing_report(df).orderBy(F.desc("missing_count"), "column_name").limit(k).collect()
    return df.sparkSession.createDataFrame(
        [(r["column_name"], r["missing_count"], i + 1) for i, r in enumerate(rep)],
        "column_name string, missing_count bigint, rank int",
    )


def total_missing(df: DataFrame) -> DataFrame:
    """Cells, null cells and whether none is missing."""
    nulls = sum((F.col(c).isNull().cast("long") for c in df.columns), F.lit(0).cast("long"))
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), F.sum(nulls).alias("_missing"))
    return agg.select(
        (F.col("_rows") * len(df.columns)).cast("long").alias("cells"),
        F.coalesce(F.col("_missing"), F.lit(0)).cast("long").alias("missing_cells"),
        (F.coalesce(F.col("_missing"), F.lit(0)) == 0).alias("ready"),
    )


def counted_values(df: DataFrame, cols: list[str], by: list[str] = ()) -> DataFrame:
    """Each non-null value of the columns once, per ``by``, with its place in the sorted column.

    Adds ``copies`` (rows with the value), ``seen`` (rows up to and including it) and ``n`` (all rows).
    Running sums over value ranges give the places, so no task holds a whole column.
    """
    group = ["column_name", *by]
    lf = _long_form(df, cols, by).where(F.col("value").isNotNull())
    counts = lf.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("copies"))
    placed = prefix_sums(counts, [F.col(c).asc() for c in [*group, "value"]], {"_run": F.col("copies")})
    # One row per column and group.
    sizes = placed.groupBy(*group).agg(F.sum("copies").alias("n"), F.min(F.col("_run") - F.col("copies")).alias("_start"))
    return placed.join(F.broadcast(sizes), group).withColumn("seen", F.col("_run") - F.col("_start")).drop("_run", "_start")


def quantile(q: float) -> Column:
    """Aggregate over ``counted_values``: the exact quantile, interpolated between neighbours."""
    place = (F.col("n") - 1) * F.lit(q)

    def value_at(i: Column) -> Column:
        return F.max(F.when((F.col("seen") - F.col("copies") <= i) & (i < F.col("seen")), F.col("value")))

    below, above = value_at(F.floor(place)), value_at(F.ceil(place))
    part = F.max(place - F.floor(place))
    return F.when(part == 0, below).otherwise((1 - part) * below + part * above)


def numeric_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per column."""
    return summarize_values(counted_values(df, cols), cols)


def summarize_values(values: DataFrame, cols: list[str]) -> DataFrame:
    """The numeric summary of ``counted_values``."""
    means = values.groupBy("column_name").agg((F.sum(F.col("value") * F.col("copies")) / F.sum("copies")).alias("mean"))
    squares = F.sum(F.col("copies") * F.pow(F.col("value") - F.col("mean"), 2))
    agg = values.join(F.broadcast(means), "column_name").groupBy("column_name").agg(
        F.max("n").alias("n"),
        F.max("mean").alias("mean"),
        F.when(F.max("n") > 1, F.sqrt(squares / (F.max("n") - 1))).alias("std"),
        F.min("value").alias("min"),
        *[quantile(q).alias(f"q{q * 100:.0f}") for q in QUARTILES],
        F.max("value").alias("max"),
    )
    names = values.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(F.broadcast(agg), "column_name", "left")
    return out.select("column_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "mean", "std", "min", "q25", "q50", "q75", "max")


def approx_quartiles(df: DataFrame, cols: list[str], accuracy: int = 1000) -> DataFrame:
    """Quartiles within a rank error of ``1/accuracy`` of n, from mergeable sketches."""
    lf = _long_form(df, cols).where(F.col("value").isNotNull())
    agg = lf.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(F.broadcast(agg), "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
    )


def approx_distinct_by(df: DataFrame, key: str, cols: dict[str, str], lg_k: int = 14) -> DataFrame:
    """Exact row count and HLL-sketch distinct estimates per key (sketches merge across partitions)."""
    aggs = [F.count(F.lit(1)).cast("long").alias("transactions")]
    for out, c in cols.items():
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).cast("long").alias(out))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def label_rate(label: str = LABEL) -> list[Column]:
    return [F.count(label).cast("long").alias("labelled"), F.avg(label).alias("fraud_rate")]


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Count and share of each label value among labelled rows."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    # One row per label value: a bounded table, so a global window is cheap.
    counts = counts.withColumn("_total", F.sum("count").over(Window.partitionBy()))
    return counts.select(
        F.col(label).cast("int").alias(label),
        F.col("count").cast("long"),
        (F.col("count") / F.col("_total")).alias("share"),
    )


def label_summary(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Total rows, fraud count and fraud rate (0 without fraud, null without labels)."""
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.coalesce(F.sum(label), F.lit(0)).cast("long").alias("fraud_count"),
        F.avg(label).cast("double").alias("fraud_rate"),
    )


def rate_by(df: DataFrame, col: str, label: str = LABEL) -> DataFrame:
    """Labelled count and fraud rate per value of ``col`` (null values excluded)."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(*label_rate(label))


def rate_by_dimensions(df: DataFrame, dims: dict[str, Column], label: str = LABEL) -> DataFrame:
    """Fraud rate by several dimensions in one scan: rows unpivot to (dimension, value)."""
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("dimension"), v.cast("string").alias("value")) for k, v in dims.items()]))
    lf = df.select(F.col(label), pairs.alias("_p")).select(label, "_p.dimension", "_p.value")
    return lf.where(F.col("value").isNotNull()).groupBy("dimension", "value").agg(*label_rate(label))


def format_summary(summary: DataFrame) -> DataFrame:
    """Three text lines from a label summary; the rate has four decimals (half to even)."""
    rate = F.when(F.col("fraud_rate").isNull(), F.lit("n/a")).otherwise(
        F.format_string("%.4f", F.bround(F.col("fraud_rate"), 4))
    )
    lines = F.array(
        F.struct(F.lit(1).alias("line"), F.concat(F.lit("Total transactions: "), F.col("total").cast("string")).alias("text")),
        F.struct(F.lit(2).alias("line"), F.concat(F.lit("Fraud count: "), F.col("fraud_count").cast("string")).alias("text")),
        F.struct(F.lit(3).alias("line"), F.concat(F.lit("Fraud rate: "), rate).alias("text")),
    )
    return summary.select(F.explode(lines).alias("l")).select("l.line", "l.text")


def _bin_count(n: int, a: float, b: float, q1: float | None, q3: float | None) -> int:
    if n == 0 or b <= a:
        return 1
    sturges = (b - a) / (math.log2(n) + 1)
    iqr = (q3 - q1) if q1 is not None and q3 is not None else 0.0
    width = min(sturges, 2 * iqr * n ** (-1 / 3)) if iqr > 0 else sturges
    return max(1, math.ceil((b - a) / width))


def histograms(df: DataFrame, cols: list[str]) -> DataFrame:
    """Equal-width histograms with the bin width chosen by the Sturges and Freedman-Diaconis rules.

    The input is read once, into counted values. Their summary decides the number of
    bins, then they are added up per bin; empty bins are filled from a generated list.
    """
    spark = df.sparkSession
    values = counted_values(df, cols)
    stats = summarize_values(values, cols).collect()
    edges = []
    for r in stats:
        if not r["n"]:
            continue
        k = _bin_count(r["n"], r["min"], r["max"], r["q25"], r["q75"])
        edges.append((r["column_name"], k, float(r["min"]), float(r["max"])))
    if not edges:
        return spark.createDataFrame([], "column_name string, bin int, lower double, upper double, count bigint")
    spec = spark.createDataFrame(edges, "column_name string, k int, a double, b double")
    width = (F.col("b") - F.col("a")) / F.col("k")

    def lower(bin_: Column) -> Column:
        return F.col("a") + bin_ * width

    lf = values.join(F.broadcast(spec), "column_name")
    raw_bin = F.when(width > 0, F.floor((F.col("value") - F.col("a")) / width)).otherwise(F.lit(0))
    b0 = F.least(F.greatest(raw_bin, F.lit(0)), F.col("k") - 1)
    # Keep the count consistent with the reported edges despite rounding.
    b1 = F.when((b0 > 0) & (F.col("value") < lower(b0)), b0 - 1).otherwise(b0)
    b2 = F.when((b1 < F.col("k") - 1) & (F.col("value") >= lower(b1 + 1)), b1 + 1).otherwise(b1)
    counts = lf.select("column_name", b2.cast("int").alias("bin"), "copies").groupBy("column_name", "bin").agg(F.sum("copies").alias("count"))
    bins = spec.select("column_name", "k", "a", "b", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin"))
    out = bins.join(counts, ["column_name", "bin"], "left")
    return out.select(
        "column_name",
        F.col("bin").cast("int"),
        lower(F.col("bin")).alias("lower"),
        F.when(F.col("bin") == F.col("k") - 1, F.col("b")).otherwise(lower(F.col("bin") + 1)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def kernel_density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian KDE on an evenly spaced min-to-max grid, bandwidth ``s * n^(-1/5)``.

    The four scalars (n, min, max, std) come from one aggregate; each value then
    adds its kernel to every grid point and the sums are combined map-side per
    point, so only ``points`` rows per partition are shuffled.
    """
    vals = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    st = vals.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("a"), F.max("x").alias("b"), F.stddev_samp("x").alias("s")).first()
    n, a, b, s = st["n"], st["a"], st["b"], st["s"]
    schema = "point int, x double, density double"
    if not n:
        return df.sparkSession.createDataFrame([], schema)
    h = s * n ** -0.2 if s is not None else None
    step = (b - a) / (points - 1) if points > 1 else 0.0
    gx = F.lit(a) + F.col("point") * F.lit(step)
    per_point = vals.select(F.col("x"), F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    if h and h > 0:
        kern = F.exp(-F.pow((gx - F.col("x")) / F.lit(h), 2) / 2)
    else:
        kern = F.lit(None).cast("double")
    agg = per_point.groupBy("point").agg(F.sum(kern).alias("ks"))
    norm = n * h * math.sqrt(2 * math.pi) if h and h > 0 else None
    return agg.select(
        F.col("point").cast("int"),
        gx.alias("x"),
        (F.col("ks") / F.lit(norm)).alias("density") if norm else F.lit(None).cast("double").alias("density"),
    )


def box_stats(df: DataFrame, cols: list[str], label: str = LABEL) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per column and label value."""
    values = counted_values(df.where(F.col(label).isNotNull()), cols, [label])
    q = values.groupBy("column_name", label).agg(
        F.max("n").alias("n"), *[quantile(x).alias(name) for x, name in zip(QUARTILES, ("q1", "median", "q3"), strict=True)]
    )
    fences = q.select(
        "column_name", label,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    # One row per column and label: a bounded table.
    tagged = values.drop("n").join(F.broadcast(fences), ["column_name", label])
    inside = (F.col("value") >= F.col("_lo")) & (F.col("value") <= F.col("_hi"))
    w = tagged.groupBy("column_name", label).agg(
        F.min(F.when(inside, F.col("value"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("value"))).alias("whisker_high"),
        F.sum(F.when(inside, 0).otherwise(F.col("copies"))).alias("outliers"),
    )
    out = q.join(w, ["column_name", label])
    return out.select(
        "column_name",
        F.col(label).cast("int").alias(label),
        F.col("n").cast("long"),
        "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("outliers").cast("long"),
    )
