"""Per-key trailing time windows: counts, means and exact distinct counts.

Every window covers the rows of the same key with time in ``[t - span, t]``:
both ends closed, so tied rows and rows exactly on the boundary count, and the
span is a fixed duration. A null key matches nobody and gets 0.

Two exact methods:

``events`` (default) deals the rows by key and block of time, in one shuffle. A
row also goes, with only the columns that windows read, to the later blocks whose
windows reach back to it, so each block has all it needs and a busy key is spread over its
blocks. Within a block sorted by time, a count is a difference of positions and a
sum a difference of running sums. A value is counted from each sighting until the next one, or until it leaves the
window, so distinct counts are differences of positions too. Amount sums are exact decimals, so results do not
depend on partitioning. Amounts too large for the decimal type are summed
apart, as doubles, and enter only the windows that hold one.

``frame`` is the direct form with ``RANGE`` frames over ``unix_micros``,
partitioned by key only; it is the reference the events method is tested
against and is adequate when no key is large.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from txnscope.schema import CUSTOMER_ID, TIMESTAMP

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
SUM_TYPE = "decimal(38,10)"
#: Groups are computed together until they have so many rows.
CHUNK_ROWS = 100_000


@dataclass(frozen=True)
class TrailingSpec:
    """One window feature: ``kind`` is 'count', 'mean' or 'distinct'."""

    name: str
    kind: str
    span_us: int
    column: str | None = None


DEFAULT_SPECS = (
    TrailingSpec("txn_count_24h", "count", MICROS_PER_DAY),
    TrailingSpec("txn_count_7d", "count", 7 * MICROS_PER_DAY),
    TrailingSpec("avg_amount_7d", "mean", 7 * MICROS_PER_DAY, "amount_usd"),
    TrailingSpec("distinct_devices_30d", "distinct", 30 * MICROS_PER_DAY, "device_id"),
    TrailingSpec("distinct_ips_30d", "distinct", 30 * MICROS_PER_DAY, "ip_address"),
)


def _amount_parts(column: str) -> tuple[Column, Column, Column]:
    """The amount as an exact decimal, or else as a double, and whether it is the latter."""
    exact = F.col(column).try_cast(SUM_TYPE)
    is_wide = exact.isNull() & F.col(column).isNotNull()
    return exact, F.when(is_wide, F.col(column).cast("double")), is_wide


def _output(spec: TrailingSpec, value: Column) -> Column:
    """Final type of a feature, with null turned into 0."""
    if spec.kind == "mean":
        return F.coalesce(value.cast("double"), F.lit(0.0)).alias(spec.name)
    return F.coalesce(value.cast("long"), F.lit(0)).alias(spec.name)


def trailing_features(
    df: DataFrame,
    specs: tuple[TrailingSpec, ...] = DEFAULT_SPECS,
    key: str = CUSTOMER_ID,
    ts: str = TIMESTAMP,
    method: str = "events",
    bucket_us: int | None = None,
) -> DataFrame:
    """Add one column per spec to every row of ``df`` (nulls become 0).

    ``bucket_us`` is the length of the time blocks of the events method, by default the longest span.
    """
    if method == "frame":
        return _frame_method(df, specs, key, ts)
    if method == "events":
        return _events_method(df, specs, key, ts, bucket_us)
    raise ValueError(f"unknown method {method!r}")


def _frame_method(df: DataFrame, specs, key: str, ts: str) -> DataFrame:
    t = F.unix_micros(F.col(ts))
    base = df.withColumn("_t", t)

    def frame(span: int):
        return Window.partitionBy(key).orderBy("_t").rangeBetween(-span, 0)

    exprs = []
    for s in specs:
        w = frame(s.span_us)
        if s.kind == "count":
            v = F.count(F.lit(1)).over(w)
        elif s.kind == "mean":
            exact, wide, _ = _amount_parts(s.column)
            total = F.coalesce(F.sum(exact).over(w).cast("double"), F.lit(0.0)) + F.coalesce(F.sum(wide).over(w), F.lit(0.0))
            v = F.when(F.count(s.column).over(w) > 0, total / F.count(s.column).over(w))
        elif s.kind == "distinct":
            v = F.size(F.collect_set(s.column).over(w))
        else:
            raise ValueError(s.kind)
        exprs.append(_output(s, F.when(F.col(key).isNotNull() & F.col("_t").isNotNull(), v)))
    return base.select(*df.columns, *exprs)


def _events_method(df: DataFrame, specs, key: str, ts: str, bucket_us: int | None) -> DataFrame:
    cols, span = df.columns, max(s.span_us for s in specs)
    block_us = bucket_us or span
    ok = F.col(key).isNotNull() & F.col("_t").isNotNull()
    base = df.withColumn("_t", F.unix_micros(F.col(ts)))
    # Rows without a key or time have no windows; their times, or else the rows themselves, spread them.
    alone = F.pmod(F.xxhash64("_t", *[c for c, kind in df.dtypes if kind in ("string", "bigint")]), F.lit(1 << 20))
    sent = base.select("*", F.when(ok, time_block(F.col("_t"), block_us)).otherwise(alone).alias("_own"))
    sent = sent.select("*", F.explode(F.when(ok, F.sequence("_own", time_block(F.col("_t") + span, block_us))).otherwise(F.array("_own"))).alias("_b"))
    read = {key, *[s.column for s in specs if s.kind == "distinct"]}
    amounts = {s.column: _amount_parts(s.column) for s in specs if s.kind == "mean"}
    home = F.col("_b") == F.col("_own")
    sent = sent.select(
        *[F.col(c) if c in read else F.when(home, F.col(c)).alias(c) for c in cols], "_t", "_b", home.alias("_home"),
        *[F.coalesce(exact, F.lit(0).cast(SUM_TYPE)).alias(f"_exact_{c}") for c, (exact, _, _) in amounts.items()],
        *[wide.alias(f"_wide_{c}") for c, (_, wide, _) in amounts.items()],
        *[F.col(c).isNotNull().alias(f"_given_{c}") for c in amounts],
    )
    found = []
    for i, s in enumerate(specs):
        found += [f"_s{i} {SUM_TYPE}", f"_w{i} double", f"_n{i} bigint"] if s.kind == "mean" else [f"_n{i} bigint"]
    schema = StructType([*df.schema.fields, *StructType.fromDDL(", ".join(["_t bigint", *found])).fields])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, key, "_b"):
            out = rows.select([*cols, "_t"])
            for name, values in _block_windows(rows, specs, key, block_us).items():
                out = out.append_column(name, values)
            yield from out.filter(rows["_home"]).to_batches(10_000)

    dealt = sent.repartition(key, "_b").sortWithinPartitions(key, "_b", "_t")
    values = dealt.mapInArrow(windows, schema)
    feats = []
    for i, s in enumerate(specs):
        value = F.col(f"_n{i}")
        if s.kind == "mean":
            value = F.when(value > 0, (F.col(f"_s{i}").cast("double") + F.col(f"_w{i}")) / value)
        feats.append(_output(s, F.when(ok, value)))
    return values.select(*cols, *feats)


def time_block(t: Column, block_us: int) -> Column:
    """The number of the block of time that holds ``t``, in microseconds."""
    return ((t - F.pmod(t, F.lit(block_us))) / block_us).cast("long")


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """The rows of sorted batches again, in tables that hold all rows of each group; a null key is no group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < CHUNK_ROWS:
            continue
        first = np.flatnonzero(group_starts(batch, *keys))[-1]
        if first or len(held) > 1 and group_starts(pa.Table.from_batches([held[-2][-1:], batch[:1]]), *keys)[1]:
            yield pa.Table.from_batches([*held[:-1], batch[:first]]).combine_chunks()
            held = [batch[first:]]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def group_starts(rows: pa.Table | pa.RecordBatch, *keys: str) -> np.ndarray:
    """Whether each row differs from the one before it in one of the keys; the first row always does."""
    starts = np.ones(rows.num_rows, dtype=bool)
    starts[1:] = False
    for c in keys:
        values = rows[c]
        starts[1:] |= pc.fill_null(pc.not_equal(values[1:], values[:-1]), True).to_numpy(zero_copy_only=False)
    return starts


def _numbers(values: pa.ChunkedArray, empty: float = 0) -> np.ndarray:
    return pc.fill_null(values, empty).to_numpy()


def line_positions(rows: pa.Table, key: str, block_us: int, span: int) -> np.ndarray:
    """Times of whole blocks, laid one after another on a single line, too far apart for a window to reach the block before."""
    line = np.cumsum(group_starts(rows, key, "_b")) * (block_us + 2 * span + 2)
    return line + np.where(rows[key].is_valid().to_numpy(), _numbers(rows["_t"]) - _numbers(rows["_b"]) * block_us, 0)


def _block_windows(rows: pa.Table, specs, key: str, block_us: int) -> dict[str, pa.Array]:
    """Counts and sums of every window, for whole blocks sorted by time."""
    at = line_positions(rows, key, block_us, max(s.span_us for s in specs))
    end = np.searchsorted(at, at, "right")
    out = {}
    for i, s in enumerate(specs):
        start = np.searchsorted(at, at - s.span_us)
        within = lambda values: (total := np.concatenate(([0], np.cumsum(values))))[end] - total[start]
        if s.kind == "count":
            out[f"_n{i}"] = pa.array(end - start)
        elif s.kind == "mean":
            out[f"_s{i}"] = _decimal_sums(rows[f"_exact_{s.column}"], within)
            wide = rows[f"_wide_{s.column}"]
            # Doubles that came and went leave rounding behind, so they count only while one is in the window.
            out[f"_w{i}"] = pa.array(np.where(within(wide.is_valid().to_numpy()) > 0, within(_numbers(wide, 0.0)), 0.0))
            out[f"_n{i}"] = pa.array(within(rows[f"_given_{s.column}"].to_numpy()))
        elif s.kind == "distinct":
            sighted, left = _sightings(at, rows[s.column], s.span_us)
            out[f"_n{i}"] = pa.array(np.searchsorted(sighted, at, "right") - np.searchsorted(left, at, "right"))
        else:
            raise ValueError(s.kind)
    return out


def _sightings(at: np.ndarray, values: pa.ChunkedArray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """When each value is seen, and when that sighting ends: at the value's next one, or out of the window. Both sorted."""
    seen = np.flatnonzero(values.is_valid().to_numpy())
    code = pc.dictionary_encode(values.combine_chunks()).indices.to_numpy(zero_copy_only=False)[seen]
    order = np.argsort(code, kind="stable")
    code, sighted = code[order], at[seen][order]
    left = sighted + span + 1
    same = np.flatnonzero(code[1:] == code[:-1])
    left[same] = np.minimum(left[same], sighted[same + 1])
    return at[seen], np.sort(left)


def _decimal_sums(values: pa.ChunkedArray, within) -> pa.Array:
    """Exact sums of decimals, from sums of their four 32-bit parts."""
    values = values.combine_chunks()
    parts = np.frombuffer(values.buffers()[1], "<u4").reshape(-1, 4)[values.offset : values.offset + len(values)]
    out, carry = np.empty((len(values), 4), "<u4"), 0
    for k in range(4):
        total = within(parts[:, k].astype("i8") if k < 3 else parts[:, k].astype("<i4").astype("i8")) + carry
        out[:, k], carry = total & 0xFFFFFFFF, total >> 32
    return pa.Array.from_buffers(values.type, len(values), [None, pa.py_buffer(out.tobytes())])
