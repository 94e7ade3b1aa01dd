"""Feature jobs: time parts, ratios, trailing windows, the feature table, encodings and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.operators import encoding, splitting
from txnscope.operators import features as feat
from txnscope.operators.feature_table import apply_feature_spec, fit_feature_spec
from txnscope.operators.ranking import global_position
from txnscope.operators.windows import trailing_features
from txnscope.plans.inputs import fingerprint, prepared
from txnscope.schema import CATEGORY_COLUMNS, CUSTOMER_ID, DEVICE_ID, DERIVED_NUMERIC_FEATURES, IP_ADDRESS, LABEL, NUMERIC_INPUTS, TIMESTAMP, TIME_FEATURES, TRANSACTION_ID, WINDOW_FEATURES
from txnscope.sources.sinks import checkpointed, new_output_path, reuse_or_write, write_stage


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC hour, weekday (Monday 0), day, month and weekend flag per payment."""
    return feat.time_parts(prepared(spark, data_dir)).select(TRANSACTION_ID, *TIME_FEATURES)


def amount_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee share of the amount and log amount per payment."""
    return feat.amount_ratios(prepared(spark, data_dir)).select(TRANSACTION_ID, "fee_pct", "log_amount")


def customer_trailing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer trailing counts, mean amount and distinct devices and addresses."""
    columns = [TRANSACTION_ID, CUSTOMER_ID, TIMESTAMP]
    df = trailing_features(prepared(spark, data_dir).select(*columns, "amount_usd", DEVICE_ID, IP_ADDRESS))
    return df.select(*columns, *WINDOW_FEATURES)


def customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments ordered by customer (nulls last), time and id, with their position; written for export."""
    df = prepared(spark, data_dir).select(TRANSACTION_ID, CUSTOMER_ID, TIMESTAMP)
    order = [F.col(CUSTOMER_ID).asc_nulls_last(), F.col(TIMESTAMP).asc(), F.col(TRANSACTION_ID).asc()]
    ranked = global_position(df, order, "position")
    # The export is sorted by range partitioning; each task writes its own range.
    return write_stage(ranked.orderBy("position"), new_output_path(spark, "timeline"))


def derived(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.derive_features(prepared(spark, data_dir))


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared payment with time, amount, flag and trailing-window features; written as a stage table."""
    return write_stage(derived(spark, data_dir), new_output_path(spark, "features"))


def labelled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled derived rows with the chronological ``split`` column, written once as a stage table.

    The split needs a count and a ranking pass, and its consumers fit several
    encoders, so the derived rows are materialized instead of recomputed.
    """
    def build() -> DataFrame:
        df = write_stage(derived(spark, data_dir).where(F.col(LABEL).isNotNull()), new_output_path(spark, "labelled"))
        return splitting.chronological_split(df)

    return reuse_or_write(spark, "split", fingerprint(spark, data_dir), build)


def labelled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids, times, labels and categories of the labelled payments: all that splits and encoders read."""
    return checkpointed(prepared(spark, data_dir).where(F.col(LABEL).isNotNull()).select(TRANSACTION_ID, TIMESTAMP, LABEL, *CATEGORY_COLUMNS))


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """``labelled_payments`` with the same ``split`` as ``labelled_split``, which has the features too."""
    return splitting.chronological_split(labelled_payments(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 70% train, next 15% validation, rest test, by time then id."""
    return split_payments(spark, data_dir).select(TRANSACTION_ID, "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded label-stratified 70/15/15 split with exact sizes."""
    return splitting.stratified_split(labelled_payments(spark, data_dir).select(TRANSACTION_ID, LABEL)).select(TRANSACTION_ID, "split")


def train_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_payments(spark, data_dir).where(F.col("split") == splitting.TRAIN)


def comparison_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded 30% sample of training ids used to compare candidate models."""
    return splitting.exact_sample(train_payments(spark, data_dir).select(TRANSACTION_ID))


def fraud_rate_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, fraud rows and fraud rate per time split."""
    df = split_payments(spark, data_dir)
    return df.groupBy("split").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col(LABEL) == 1).cast("long").alias("fraud_rows"),
        (F.count_if(F.col(LABEL) == 1) / F.count(F.lit(1))).alias("fraud_rate"),
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced and positive-ten weights per class of the training rows."""
    counts = train_payments(spark, data_dir).groupBy(LABEL).agg(F.count(F.lit(1)).alias("count")).collect()
    n = sum(r["count"] for r in counts)
    rows = [(int(r[LABEL]), int(r["count"]), n / (2 * r["count"]), 10.0 if r[LABEL] == 1 else 1.0) for r in counts]
    return spark.createDataFrame(rows, f"{LABEL} int, count bigint, balanced_weight double, positive_weight double")


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of the category values in sorted order; null is its own class."""
    return encoding.label_codes(prepared(spark, data_dir), list(CATEGORY_COLUMNS))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummy vocabulary fitted on training rows, marking the dropped first level."""
    return encoding.category_vocabulary(train_payments(spark, data_dir), list(CATEGORY_COLUMNS))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled payment with column_value dummies (first level dropped, training vocabulary)."""
    df = split_payments(spark, data_dir)
    vocab = encoding.vocabulary_dict(encoding.category_vocabulary(df.where(F.col("split") == "train"), list(CATEGORY_COLUMNS)))
    out = encoding.one_hot(df, vocab, drop_source=True)
    dummies = [encoding.dummy_name(c, v) for c, levels in vocab.items() for v in levels]
    return out.select(TRANSACTION_ID, "split", *dummies)


def one_hot_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse dummies of every payment, with all category levels of the training rows."""
    return encoding.active_levels(prepared(spark, data_dir), category_vocabulary(spark, data_dir), list(CATEGORY_COLUMNS), TRANSACTION_ID)


SCALED_COLUMNS = list(NUMERIC_INPUTS) + list(DERIVED_NUMERIC_FEATURES)


def fit_standard_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population std and scale per numeric feature over the training rows.

    Written once for these inputs; logistic regression reads it and keeps the values in its saved model.
    """
    def build() -> DataFrame:
        return encoding.fit_scaler(labelled_split(spark, data_dir).where(F.col("split") == splitting.TRAIN), SCALED_COLUMNS)

    return reuse_or_write(spark, "standard_scaler", fingerprint(spark, data_dir), build)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready table: id, label, split and numeric features with dummies, constants pruned, no nulls.

    The encoder (vocabulary, fills, pruning) is fitted on the training split only.
    """
    df = labelled_split(spark, data_dir)
    spec = fit_feature_spec(df.where(F.col("split") == "train"))
    return write_stage(apply_feature_spec(df, spec), new_output_path(spark, "feature_table"))
