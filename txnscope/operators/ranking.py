"""Exact global positions and prefix sums without a single-partition window.

An ``ORDER BY`` window with no ``PARTITION BY`` sends every row to one task.
Here the rows are range-partitioned on the order key (Spark samples the
boundaries), running sums are taken within each range and checkpointed (so
every later use sees the same ranges), and each range adds
the totals of the ranges before it, taken from a summary with one row per
range (its size is bounded by the number of ranges, so it is broadcast). The
boundaries only affect balance; the result is exact.

The order key must be total (unique) for positions to be deterministic: add a
tiebreak column such as the transaction id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txnscope.sources.sinks import checkpointed


def _ranges(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(conf))


def prefix_sums(
    df: DataFrame,
    order: list[Column],
    sums: dict[str, Column],
    ranges: int | None = None,
) -> DataFrame:
    """Add inclusive running sums ``sums`` (name -> expression) in ``order`` over the whole frame."""
    n = _ranges(df, ranges)
    names = list(sums)
    parted = df.withColumns({f"_w_{k}": v for k, v in sums.items()}).repartitionByRange(n, *order)
    parted = parted.withColumn("_range", F.spark_partition_id())
    w = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = parted.withColumns({f"_run_{k}": F.sum(f"_w_{k}").over(w) for k in names})
    # The range boundaries are sampled when the shuffle runs; the totals and the
    # running sums must see the same ranges, so both read one reliable checkpoint.
    local = checkpointed(local)
    totals = local.groupBy("_range").agg(*[F.sum(f"_w_{k}").alias(f"_tot_{k}") for k in names])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: a bounded table, safe to order in one task and broadcast.
    offsets = totals.select("_range", *[F.coalesce(F.sum(f"_tot_{k}").over(before), F.lit(0)).alias(f"_off_{k}") for k in names])
    out = local.join(F.broadcast(offsets), "_range")
    return out.select(
        *df.columns, *[(F.col(f"_run_{k}") + F.col(f"_off_{k}")).alias(k) for k in names]
    )


def global_position(df: DataFrame, order: list[Column], name: str = "position", ranges: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order`` (order must be total)."""
    return prefix_sums(df, order, {name: F.lit(1).cast("long")}, ranges)
