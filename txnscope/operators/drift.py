"""How far the values of columns have moved between two tables, exactly: no bins, no samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txnscope.operators.ranking import prefix_sums
from txnscope.sources.sinks import checkpointed


def column_drift(baseline: DataFrame, arriving: DataFrame, numeric: list[str], others: list[str]) -> DataFrame:
    """One row per column: ``column_name``, ``distance`` and the shares of missing values on both sides.

    Numeric columns: the largest difference between the shares of values up to any x. Other columns: half the summed
    differences of each value's share. Null and NaN are missing and do not enter the distance, which is null if a
    side has no values. Values are counted before they are sorted, so frequent ones cost one row.
    """

    def counts(df: DataFrame, side: str) -> DataFrame:
        finite = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double") + 0.0)
        cells = [F.struct(F.lit(c).alias("column_name"), finite(c).alias("x"), F.lit(None).cast("string").alias("value")) for c in numeric]
        cells += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("x"), F.col(c).cast("string").alias("value")) for c in others]
        return df.select(F.explode(F.array(*cells)).alias("cell")).groupBy("cell").agg(F.count("*").alias("n")).select("cell.*", F.lit(side).alias("side"), "n")

    side_count = lambda side: F.sum(F.when(F.col("side") == side, F.col("n")).otherwise(0))
    both = counts(baseline, "baseline").union(counts(arriving, "arriving")).groupBy("column_name", "x", "value")
    both = checkpointed(both.agg(side_count("baseline").alias("a"), side_count("arriving").alias("b")))
    present = F.col("x").isNotNull() | F.col("value").isNotNull()
    known = lambda c: F.sum(F.when(present, F.col(c)).otherwise(0))
    totals = both.groupBy("column_name").agg(F.sum("a").alias("all_a"), F.sum("b").alias("all_b"), known("a").alias("known_a"), known("b").alias("known_b"))
    # One row per column.
    totals = F.broadcast(checkpointed(totals))
    earlier = Window.orderBy("column_name").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    starts = F.broadcast(totals.where(F.col("column_name").isin(*numeric)).select("column_name", "known_a", "known_b", before("known_a").alias("start_a"), before("known_b").alias("start_b")))

    summed = prefix_sums(both.where("x IS NOT NULL"), [F.col("column_name").asc(), F.col("x").asc()], {"up_to_a": F.col("a"), "up_to_b": F.col("b")})
    share = lambda side: (F.col(f"up_to_{side}") - F.col(f"start_{side}")) / F.nullif(F.col(f"known_{side}"), F.lit(0))
    steps = summed.join(starts, "column_name").groupBy("column_name").agg(F.max(F.abs(share("a") - share("b"))).alias("distance"))
    part = lambda side: F.col(side) / F.nullif(F.col(f"known_{side}"), F.lit(0))
    parts = both.where("value IS NOT NULL").join(totals, "column_name").groupBy("column_name").agg((F.sum(F.abs(part("a") - part("b"))) / 2).alias("distance"))
    missing = lambda side: (1 - F.col(f"known_{side}") / F.nullif(F.col(f"all_{side}"), F.lit(0)))
    return totals.join(steps.union(parts), "column_name", "left").select(
        "column_name", "distance", missing("a").alias("baseline_missing"), missing("b").alias("arriving_missing")
    )
