"""Upkeep of trailing-window features when payments arrive late.

A payment that enters the history changes only later payments of the same customer, up to the longest window away. The
windows of these are computed anew from the payments around them; all others keep their features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.operators.windows import DEFAULT_SPECS, MICROS_PER_DAY, TrailingSpec, trailing_features
from txnscope.schema import CUSTOMER_ID, LANDING_COLUMNS, TIMESTAMP, TRANSACTION_ID

#: Means that differ by a smaller share are taken as equal.
SAME_MEAN = 1e-9


def restate_windows(history: DataFrame, merged: DataFrame, features: DataFrame, specs: tuple[TrailingSpec, ...] = DEFAULT_SPECS) -> DataFrame:
    """The payments of ``history`` that are still in ``merged`` and whose windows changed, with new and old values.

    ``history`` and ``merged`` are prepared payments before and after an upsert, with their landing columns.
    ``features`` holds the windows over ``history`` by transaction id. New values keep the features' names, old ones
    get the prefix ``old_``. Payments without a customer never change.
    """
    day = F.floor(F.unix_micros(TIMESTAMP) / MICROS_PER_DAY)
    landed = [TRANSACTION_ID, *LANDING_COLUMNS]
    came = merged.join(history.select(*landed), landed, "left_anti")
    went = history.join(merged.select(*landed), landed, "left_anti")
    changed = came.select(CUSTOMER_ID, day.alias("_day")).union(went.select(CUSTOMER_ID, day.alias("_day"))).dropna().distinct()

    reach = max(s.span_us for s in specs) // MICROS_PER_DAY + 1
    near = changed.select(CUSTOMER_ID, F.explode(F.transform(F.sequence(F.lit(-reach), F.lit(reach)), lambda k: F.struct((F.col("_day") + k).alias("_day"), (k >= 0).alias("later")))).alias("d"))
    near = near.groupBy(CUSTOMER_ID, F.col("d._day").alias("_day")).agg(F.max("d.later").alias("_later"))
    values = sorted({s.column for s in specs if s.column})
    around = merged.select(*landed, CUSTOMER_ID, TIMESTAMP, *values, day.alias("_day")).join(near, [CUSTOMER_ID, "_day"])
    new = trailing_features(around, specs).where("_later").join(history.select(*landed), landed, "left_semi")

    old = features.select(TRANSACTION_ID, *[F.col(s.name).alias(f"old_{s.name}") for s in specs])
    differs = F.lit(False)
    for s in specs:
        now, before = F.col(s.name), F.col(f"old_{s.name}")
        differs |= F.abs(now - before) > SAME_MEAN * F.greatest(F.abs(now), F.abs(before)) if s.kind == "mean" else now != before
    return new.join(old, TRANSACTION_ID).where(differs).select(
        TRANSACTION_ID, CUSTOMER_ID, TIMESTAMP, *[s.name for s in specs], *[f"old_{s.name}" for s in specs]
    )
