"""Category codes and dummies, and feature standardization, fitted on training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txnscope.functions.text import sanitize_name
from txnscope.operators.ranking import global_position
from txnscope.sources.sinks import checkpointed

NULL_CLASS = "nan"


def _distinct_values(df: DataFrame, cols: list[str], null_as: str | None) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]))
    vals = df.select(pairs.alias("p")).select("p.column_name", "p.value")
    if null_as is None:
        vals = vals.where(F.col("value").isNotNull())
    return vals.distinct()


def label_codes(df: DataFrame, cols: list[str]) -> DataFrame:
    """0-based codes of each column's distinct values in code-point order, null sorted as 'nan'."""
    vals = _distinct_values(df, cols, NULL_CLASS)
    # Ranked per column over its distinct values only (a category's cardinality).
    w = Window.partitionBy("column_name").orderBy(F.coalesce(F.col("value"), F.lit(NULL_CLASS)), F.col("value").asc_nulls_first())
    return vals.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def category_vocabulary(train: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct non-null training levels per column, sorted; position 0 is the dropped level."""
    vals = _distinct_values(train, cols, None)
    w = Window.partitionBy("column_name").orderBy("value")
    pos = (F.row_number().over(w) - 1).cast("int")
    return vals.select("column_name", "value", pos.alias("position"), (pos == 0).alias("dropped"))


def vocabulary_dict(vocab: DataFrame) -> dict[str, list[str]]:
    """The kept (non-dropped) levels per column, which become one dummy column each.

    Raises ``ValueError`` if two of them would share a dummy's name.
    """
    rows = vocab.where(~F.col("dropped")).orderBy("column_name", "position").collect()
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(r["column_name"], []).append(r["value"])
    seen: dict[str, str] = {}
    for c, levels in out.items():
        for v in levels:
            if (other := seen.setdefault(dummy_name(c, v), f"{c}={v}")) != f"{c}={v}":
                raise ValueError(f"{other} and {c}={v} share the dummy name {dummy_name(c, v)}")
    return out


def dummy_name(col: str, value: str) -> str:
    return sanitize_name(f"{col}_{value}")


def one_hot(df: DataFrame, vocab: dict[str, list[str]], drop_source: bool = True) -> DataFrame:
    """0/1 dummy per kept level; null and unseen levels are all zeros. One projection."""
    dummies = {}
    for col, levels in vocab.items():
        for v in levels:
            dummies[dummy_name(col, v)] = F.col(col).eqNullSafe(F.lit(v)).cast("int")
    out = df.withColumns(dummies)
    return out.drop(*vocab.keys()) if drop_source else out


def fit_scaler(train: DataFrame, cols: list[str]) -> DataFrame:
    """Mean and population std per column over non-null training values; scale is 1 when std is 0."""
    agg = train.agg(*[F.avg(c).alias(f"m__{i}") for i, c in enumerate(cols)], *[F.stddev_pop(c).alias(f"s__{i}") for i, c in enumerate(cols)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"m__{i}").cast("double").alias("mean"), F.col(f"s__{i}").cast("double").alias("std"))
        for i, c in enumerate(cols)
    ]))
    out = agg.select(rows.alias("r")).select("r.*")
    return out.withColumn("scale", F.when((F.col("std") == 0) | F.col("std").isNull(), F.lit(1.0)).otherwise(F.col("std")))


def active_levels(df: DataFrame, vocab: DataFrame, cols: list[str], key: str) -> DataFrame:
    """Sparse dummies of every level in ``vocab``: the ``key``, the ``width`` of all dummies, and the numbers of the ``active`` ones.

    Levels are numbered from 0 in order of column and value. They are joined to the rows, so their number has no
    limit. Nulls and unknown levels have no active dummy.
    """
    numbered = checkpointed(global_position(vocab.select("column_name", "value"), [F.col("column_name").asc(), F.col("value").asc()], "number"))
    width, out = numbered.count(), df.select(key, *cols)
    for k, c in enumerate(cols):
        levels = numbered.where(F.col("column_name") == c).select(F.col("value").alias(c), (F.col("number") - 1).cast("int").alias(f"_{k}"))
        out = out.join(levels, c, "left")
    return out.select(key, F.lit(width).alias("width"), F.array_sort(F.array_compact(F.array(*[f"_{k}" for k in range(len(cols))]))).alias("active"))
