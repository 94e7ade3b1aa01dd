"""Cleaning: normalize text, correct known typos, parse types, reject and deduplicate.

Preparation of a landed batch runs, per row and without shuffles:
strip + lower-case every text field, turn sentinels into null, apply the
whole-value corrections, then parse the timestamp, decimals and flags.
A row is rejected for the first failing check: ``bad_timestamp``,
``missing_id``, then ``duplicate`` (not the first landed row of its id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from txnscope.functions.text import normalize_text, nullify_sentinels, strip_ws
from txnscope.schema import BATCH_FILE, LANDING_ORDER, TIMESTAMP, TRANSACTION_ID
from txnscope.sources.tables import typed_transactions

BAD_TIMESTAMP = "bad_timestamp"
MISSING_ID = "missing_id"
DUPLICATE = "duplicate"
REASONS = (BAD_TIMESTAMP, MISSING_ID, DUPLICATE)

#: Up to so many corrections are written into the plan as literals; longer lists are joined.
LITERAL_CORRECTIONS = 1_000


def text_columns(df: DataFrame, exclude: tuple[str, ...] = (BATCH_FILE,)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]


def normalize_text_fields(df: DataFrame, exclude: tuple[str, ...] = (BATCH_FILE,)) -> DataFrame:
    """Strip and lower-case every text column (except ``exclude``) and null the sentinels.

    Idempotent; null stays null. One projection, no shuffle.
    """
    cols = set(text_columns(df, exclude))
    # Normalize in one projection and null sentinels in the next, so each
    # column's white-space regex runs once per row rather than once per use.
    # The lambda keeps the generated code small: spelled out for every column, it
    # would be one method too long for the JVM to compile, and several times slower.
    normal = lambda c: F.get(F.transform(F.array(c), normalize_text), F.lit(0))
    staged = df.select(*[normal(c).alias(c) if c in cols else F.col(c) for c in df.columns])
    return staged.select(*[nullify_sentinels(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def corrections_map(corrections: DataFrame) -> dict[str, dict[str, str] | DataFrame]:
    """The whole-value corrections of each column: ``{wrong: right}``, or a table of ``wrong`` and ``right`` if there are many."""
    known = corrections.select("column_name", "wrong_value", "right_value").dropDuplicates(["column_name", "wrong_value"])
    rows = known.limit(LITERAL_CORRECTIONS + 1).collect()
    if len(rows) > LITERAL_CORRECTIONS:
        table = lambda c: known.where(F.col("column_name") == c).select(F.col("wrong_value").alias("wrong"), F.col("right_value").alias("right"))
        return {r["column_name"]: table(r["column_name"]) for r in known.select("column_name").distinct().collect()}
    out: dict[str, dict[str, str] | DataFrame] = {}
    for r in rows:
        out.setdefault(r["column_name"], {})[r["wrong_value"]] = r["right_value"]
    return out


def correct_value(c: Column, fixes: dict[str, str]) -> Column:
    """Replace whole values found in ``fixes`` by their right value."""
    if not fixes:
        return c
    m = F.create_map(*[F.lit(x) for kv in sorted(fixes.items()) for x in kv])
    return F.coalesce(F.element_at(m, c), c)


def apply_corrections(df: DataFrame, fixes: dict[str, dict[str, str] | DataFrame]) -> DataFrame:
    """Correct whole values of the columns that ``df`` has; see ``corrections_map``."""
    columns, found = df.columns, {c: m for c, m in fixes.items() if c in df.columns}
    df = df.withColumns({c: correct_value(F.col(c), m) for c, m in found.items() if isinstance(m, dict)})
    for c, table in found.items():
        if isinstance(table, DataFrame):
            joined = df.join(table, F.col(c) == F.col("wrong"), "left").withColumn(c, F.coalesce("right", c))
            df = joined.select(*columns)
    return df


def fix_category_values(df: DataFrame, fixes: dict[str, dict[str, str] | DataFrame]) -> DataFrame:
    """Profile-time category fixes: channel and tier lower-cased and corrected,
    country upper-cased; sentinels are kept as text."""
    profiled = df.select(
        BATCH_FILE,
        "line_no",
        normalize_text("channel").alias("channel"),
        normalize_text("kyc_tier").alias("kyc_tier"),
        F.upper(strip_ws("home_country")).alias("home_country"),
    )
    return apply_corrections(profiled, {c: m for c, m in fixes.items() if c in ("channel", "kyc_tier")})


def normalize_and_type(raw: DataFrame, fixes: dict[str, dict[str, str]]) -> DataFrame:
    """Every landed row, normalized, corrected and typed (no row dropped)."""
    return typed_transactions(apply_corrections(normalize_text_fields(raw), fixes))


def tag_rejections(raw: DataFrame, fixes: dict[str, dict[str, str]]) -> DataFrame:
    """Normalized, typed rows with ``reject_reason`` for bad time or missing id (null when valid)."""
    typed = normalize_and_type(raw, fixes)
    reason = F.when(F.col(TIMESTAMP).isNull(), F.lit(BAD_TIMESTAMP)).when(
        F.col(TRANSACTION_ID).isNull(), F.lit(MISSING_ID)
    )
    return typed.withColumn("reject_reason", reason)


def clean_transactions(raw: DataFrame, fixes: dict[str, dict[str, str]]) -> DataFrame:
    """Normalized, typed rows with a transaction id and a valid time; repeats kept.

    A plain filter on the parsed time would be pushed below the parsing
    projection and parse every row twice; selecting the valid rows through a
    one-element array (``explode(filter(array(row)))``) leaves no filter to push.
    """
    typed = normalize_and_type(raw, fixes)
    cols = typed.columns
    kept = F.filter(
        F.array(F.struct(*[F.col(c) for c in cols])),
        lambda r: r[TIMESTAMP].isNotNull() & r[TRANSACTION_ID].isNotNull(),
    )
    return typed.select(F.explode(kept).alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def landing_order() -> Column:
    return F.struct(*[F.col(c) for c in LANDING_ORDER])


def copies_key() -> Column:
    """What copies of a payment share: its id. A row without one stands alone, so such rows do not meet in one task."""
    return F.coalesce(F.col(TRANSACTION_ID), F.concat_ws(":", F.col(BATCH_FILE), F.col("line_no").cast("string")))


def dedupe_first(clean: DataFrame, key: str = TRANSACTION_ID, with_copies: bool = False) -> DataFrame:
    """Keep the first landed row of each key (by received_at, batch_file, line_no).

    One shuffle on the key and a ranking window. (A grouped ``min_by`` over the
    whole row would combine copies map-side, but it plans as a sort-based
    aggregate without code generation and was four times slower; ids repeat
    rarely, so the map-side saving is small.)
    """
    w = Window.partitionBy(key).orderBy(*LANDING_ORDER)
    ranked = clean.withColumn("_rn", F.row_number().over(w))
    if with_copies:
        ranked = ranked.withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy(key)))
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def prepare(raw: DataFrame, fixes: dict[str, dict[str, str]]) -> DataFrame:
    """Validated, normalized, deduplicated: one row per transaction id."""
    return prepare_typed(normalize_and_type(raw, fixes))


def prepare_typed(typed: DataFrame) -> DataFrame:
    """One row per transaction id from normalized, typed rows.

    Validity is the first ordering key of the ranking window instead of a
    filter before it: a filter on the parsed time would be pushed below the
    parsing projection and parse every row twice. The filter above the window
    stays there.
    """
    valid = F.col(TIMESTAMP).isNotNull() & F.col(TRANSACTION_ID).isNotNull()
    w = Window.partitionBy(copies_key()).orderBy(valid.desc(), *LANDING_ORDER)
    ranked = typed.withColumn("_ok", valid).withColumn("_rn", F.row_number().over(w))
    return ranked.where((F.col("_rn") == 1) & F.col("_ok")).drop("_rn", "_ok")


def dedupe_report(typed: DataFrame) -> DataFrame:
    """Per transaction id: where its first valid row landed and how many valid copies it had.

    ``typed`` holds normalized, typed rows (invalid ones included); validity
    ranks first and is counted in the window, so no filter precedes it.
    """
    valid = F.col(TIMESTAMP).isNotNull() & F.col(TRANSACTION_ID).isNotNull()
    per_id = Window.partitionBy(copies_key())
    w = per_id.orderBy(F.col("_ok").desc(), *LANDING_ORDER)
    ranked = typed.select(TRANSACTION_ID, *LANDING_ORDER, valid.alias("_ok")).select(
        "*", F.row_number().over(w).alias("_rn"), F.sum(F.col("_ok").cast("long")).over(per_id).alias("copies")
    )
    return ranked.where((F.col("_rn") == 1) & F.col("_ok")).select(
        TRANSACTION_ID, BATCH_FILE, "line_no", "received_at", F.col("copies").cast("long")
    )


def tag_all_rejections(raw: DataFrame, fixes: dict[str, dict[str, str]]) -> DataFrame:
    """Every landed row with its first failing check, or null when it is kept.

    ``duplicate`` marks rows after the first landed row of their id; exact
    copies of a kept line are duplicates too, so exactly one row per id is kept.
    """
    tagged = tag_rejections(raw, fixes)
    # Ranked among the valid rows of the id only.
    w = Window.partitionBy(copies_key(), F.col("reject_reason").isNull()).orderBy(*LANDING_ORDER)
    rank = F.when(F.col("reject_reason").isNull(), F.row_number().over(w))
    return tagged.withColumn(
        "reject_reason", F.when(rank > 1, F.lit(DUPLICATE)).otherwise(F.col("reject_reason"))
    )


def ingestion_audit(raw: DataFrame, fixes: dict[str, dict[str, str]]) -> DataFrame:
    """One row accounting for every landed row: in, lost per reason, out.

    Duplicates are counted as valid rows minus distinct valid ids, which plans as
    an aggregate (no ranking of every row).
    """
    tagged = tag_rejections(raw, fixes)
    valid = F.col("reject_reason").isNull()
    agg = tagged.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("reject_reason") == BAD_TIMESTAMP).alias("bad_timestamp"),
        F.count_if(F.col("reject_reason") == MISSING_ID).alias("missing_id"),
        F.count_if(valid).alias("_valid"),
        F.count_distinct(F.when(valid, F.col(TRANSACTION_ID))).alias("rows_out"),
    )
    return agg.select(
        F.col("rows_in").cast("long"),
        F.lit(len(raw.columns)).cast("long").alias("columns_in"),
        F.col("bad_timestamp").cast("long"),
        F.col("missing_id").cast("long"),
        (F.col("_valid") - F.col("rows_out")).cast("long").alias("duplicate"),
        F.col("rows_out").cast("long"),
    )


def rejected_rows(raw: DataFrame, fixes: dict[str, dict[str, str]]) -> DataFrame:
    """Quarantine: every landed row preparation rejects, with landed id and time text."""
    # The landed text rides in a struct, which text normalization leaves alone.
    keep = raw.select(F.struct(F.col(TRANSACTION_ID).alias("id"), F.col(TIMESTAMP).alias("ts")).alias("_landed"), *raw.columns)
    tagged = tag_all_rejections(keep, fixes)
    return tagged.where(F.col("reject_reason").isNotNull()).select(
        BATCH_FILE,
        "line_no",
        "received_at",
        F.col("_landed.id").alias(TRANSACTION_ID),
        F.col("_landed.ts").alias(TIMESTAMP),
        F.col("reject_reason").alias("reason"),
    )


def duplicate_count(raw: DataFrame, fixes: dict[str, dict[str, str]]) -> DataFrame:
    """Rows with a valid time, distinct ids among them (all nulls one id) and the surplus."""
    typed = normalize_and_type(raw, fixes).where(F.col(TIMESTAMP).isNotNull())
    agg = typed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(TRANSACTION_ID)).alias("_ids"),
        F.max(F.col(TRANSACTION_ID).isNull().cast("int")).alias("_has_null"),
    )
    distinct = F.col("_ids") + F.coalesce(F.col("_has_null"), F.lit(0))
    return agg.select(
        F.col("rows").cast("long"),
        distinct.cast("long").alias("distinct_ids"),
        (F.col("rows") - distinct).cast("long").alias("duplicate_rows"),
    )
