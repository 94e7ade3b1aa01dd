"""Derived features: UTC time parts, amount ratios, 0/1 flags and trailing windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.functions.text import utc_date
from txnscope.operators.windows import DEFAULT_SPECS, MICROS_PER_DAY, MICROS_PER_HOUR, trailing_features
from txnscope.schema import CUSTOMER_ID, TIMESTAMP


def txn_hour(ts: Column | str) -> Column:
    """UTC hour 0-23, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def time_parts(df: DataFrame, ts: str = TIMESTAMP, with_day: bool = True) -> DataFrame:
    """UTC hour, weekday (Monday 0), day of month, month and a weekend flag."""
    d = utc_date(ts)
    parts = {
        "txn_hour": txn_hour(ts),
        "txn_day_of_week": F.weekday(d).cast("int"),
    }
    if with_day:
        parts["txn_day"] = F.dayofmonth(d).cast("int")
    parts["txn_month"] = F.month(d).cast("int")
    parts["is_weekend"] = F.weekday(d).isin(5, 6).cast("int")
    return df.withColumns(parts)


def amount_ratios(df: DataFrame, fee: str = "fee", amount: str = "amount_usd") -> DataFrame:
    """``fee_pct = fee / (amount + 1e-6)`` and ``log_amount = ln(1 + amount)``; null when undefined."""
    a, f = F.col(amount), F.col(fee)
    denom = a + F.lit(0.000001)
    return df.withColumns(
        {
            "fee_pct": F.when(denom != 0, f / denom),
            "log_amount": F.when(a + 1 > 0, F.log1p(a)),
        }
    )


def flag_features(df: DataFrame) -> DataFrame:
    """``new_device_flag`` and ``location_mismatch_flag`` as 1/0, null when unknown."""
    return df.withColumns(
        {
            "new_device_flag": F.col("new_device").cast("int"),
            "location_mismatch_flag": F.col("location_mismatch").cast("int"),
        }
    )


def derive_features(
    prepared: DataFrame, method: str = "events", key: str = CUSTOMER_ID, ts: str = TIMESTAMP
) -> DataFrame:
    """All derived features of a prepared table: time parts, ratios, flags and windows."""
    # The windows move every row, so columns that a row gives by itself are added after them.
    out = flag_features(amount_ratios(time_parts(trailing_features(prepared, DEFAULT_SPECS, key=key, ts=ts, method=method), ts)))
    windows = [s.name for s in DEFAULT_SPECS]
    return out.select(*[c for c in out.columns if c not in windows], *windows)
