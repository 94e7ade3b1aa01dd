"""Profiling jobs over the prepared payments: missing values, summaries, fraud rates,
distributions, exports and the text summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.operators import profiling as prof
from txnscope.operators.features import derive_features as add_features
from txnscope.operators.features import time_parts
from txnscope.operators.schema_checks import constant_columns as constant_report
from txnscope.operators.windows import DEFAULT_SPECS, trailing_features
from txnscope.plans.inputs import prepared
from txnscope.schema import CUSTOMER_ID, LABEL, NUMERIC_INPUTS
from txnscope.sources.sinks import new_output_path, write_report, write_text

SUMMARY_COLUMNS = list(NUMERIC_INPUTS) + [LABEL]
HISTOGRAM_COLUMNS = ["amount_usd", "fee", "device_trust_score", "ip_risk_score"]
BOX_COLUMNS = HISTOGRAM_COLUMNS + ["chargeback_history_count", "account_age_days"]
QUARTILE_COLUMNS = [
    "amount_usd", "fee", "exchange_rate_src_to_dest", "ip_risk_score",
    "device_trust_score", "account_age_days", "risk_score_internal",
]


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percentage per prepared column."""
    return prof.missing_report(prepared(spark, data_dir))


def most_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten prepared columns with the most nulls, ranked."""
    return prof.most_missing(prepared(spark, data_dir), 10)


def total_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null cells left in the derived feature table; zero means ready for modelling."""
    return prof.total_missing(add_features(prepared(spark, data_dir)))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max per numeric prepared column."""
    return prof.numeric_summary(prepared(spark, data_dir), SUMMARY_COLUMNS)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each label value among labelled payments."""
    return prof.class_balance(prepared(spark, data_dir))


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total payments, fraud count and fraud rate."""
    return prof.label_summary(prepared(spark, data_dir))


def rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate by channel, KYC tier and (upper-cased) home country, in one scan."""
    df = prepared(spark, data_dir)
    dims = {"channel": F.col("channel"), "kyc_tier": F.col("kyc_tier"), "home_country": F.upper("home_country")}
    return prof.rate_by_dimensions(df, dims)


def rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate by UTC hour of day."""
    return prof.rate_by(time_parts(prepared(spark, data_dir)), "txn_hour")


def rate_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate by weekday, Monday 0."""
    return prof.rate_by(time_parts(prepared(spark, data_dir)), "txn_day_of_week")


def fraud_summary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-line text report of the label summary, also written as a text file."""
    lines = prof.format_summary(prof.label_summary(prepared(spark, data_dir)))
    write_text(lines.orderBy("line"), "text", new_output_path(spark, "summary"))
    return lines


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of amount, fee, device trust and address risk."""
    return prof.histograms(prepared(spark, data_dir), HISTOGRAM_COLUMNS)


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of the amount on a 200-point grid."""
    return prof.kernel_density(prepared(spark, data_dir), "amount_usd", 200)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics by fraud label."""
    return prof.box_stats(prepared(spark, data_dir), BOX_COLUMNS)


def channel_rates(df: DataFrame) -> DataFrame:
    return prof.rate_by(df, "channel").select(
        "channel", F.col("labelled").alias("count"), F.col("fraud_rate").alias("mean")
    )


def channel_rate_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-channel labelled count and fraud rate, written as one CSV file (channel,count,mean)."""
    report = channel_rates(prepared(spark, data_dir))
    write_report(report.orderBy("channel"), new_output_path(spark, "channel_rates"))
    return report


def with_count_24h(df: DataFrame) -> DataFrame:
    spec = tuple(s for s in DEFAULT_SPECS if s.name == "txn_count_24h")
    return trailing_features(df, spec)


def channel_velocity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per channel with the mean trailing 24-hour activity of its customers."""
    df = with_count_24h(prepared(spark, data_dir))
    return df.where(F.col("channel").isNotNull()).groupBy("channel").agg(
        F.count(F.lit(1)).cast("long").alias("transactions"),
        *prof.label_rate(),
        F.avg("txn_count_24h").alias("avg_txn_count_24h"),
    )


def rate_by_trailing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate by the customer's payment count in the trailing 24 hours."""
    df = with_count_24h(prepared(spark, data_dir))
    return df.groupBy("txn_count_24h").agg(F.count(F.lit(1)).cast("long").alias("transactions"), *prof.label_rate())


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles per numeric column within 0.1% rank error, from quantile sketches."""
    return prof.approx_quartiles(prepared(spark, data_dir), QUARTILE_COLUMNS, 1000)


def approx_distinct_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: payments and HLL estimates of distinct devices and addresses."""
    return prof.approx_distinct_by(prepared(spark, data_dir), CUSTOMER_ID, {"devices": "device_id", "ips": "ip_address"})


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared columns with at most one distinct non-null value."""
    return constant_report(prepared(spark, data_dir))


def fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole profile: class balance, rates by category, hour and weekday, distributions,
    box statistics, the channel export and the text summary.

    The prepared table is written once and every section reads it back. The
    sections are written under one output folder; the result is one long table
    of (section, name, key, value) rows.
    """
    root = new_output_path(spark, "profile")
    prepared(spark, data_dir).write.parquet(f"{root}/prepared")
    df = spark.read.parquet(f"{root}/prepared")
    parts = time_parts(df)

    def long(section: str, frame: DataFrame, key: str, values: list[str]) -> DataFrame:
        rows = F.explode(F.array(*[F.struct(F.lit(v).alias("name"), F.col(v).cast("double").alias("value")) for v in values]))
        return frame.select(F.lit(section).alias("section"), F.col(key).cast("string").alias("key"), rows.alias("r")).select(
            "section", "r.name", "key", "r.value"
        )

    balance = prof.class_balance(df)
    categories = prof.rate_by_dimensions(df, {"channel": F.col("channel"), "kyc_tier": F.col("kyc_tier"), "home_country": F.upper("home_country")})
    hours = prof.rate_by(parts, "txn_hour")
    weekdays = prof.rate_by(parts, "txn_day_of_week")
    hist = prof.histograms(df, HISTOGRAM_COLUMNS).withColumn("key", F.concat_ws(":", "column_name", F.col("bin").cast("string")))
    density = prof.kernel_density(df, "amount_usd", 200)
    boxes = prof.box_stats(df, BOX_COLUMNS).withColumn("key", F.concat_ws(":", "column_name", F.col(LABEL).cast("string")))
    summary = prof.label_summary(df).withColumn("key", F.lit("all"))
    channel = channel_rates(df)
    write_report(channel.orderBy("channel"), f"{root}/channel_rates")
    write_text(prof.format_summary(prof.label_summary(df)).orderBy("line"), "text", f"{root}/summary")
    out = (
        long("class_balance", balance, LABEL, ["count", "share"])
        .unionByName(long("rate_by_category", categories.withColumn("key", F.concat_ws(":", "dimension", "value")), "key", ["labelled", "fraud_rate"]))
        .unionByName(long("rate_by_hour", hours, "txn_hour", ["labelled", "fraud_rate"]))
        .unionByName(long("rate_by_weekday", weekdays, "txn_day_of_week", ["labelled", "fraud_rate"]))
        .unionByName(long("histogram", hist, "key", ["lower", "upper", "count"]))
        .unionByName(long("amount_density", density, "point", ["x", "density"]))
        .unionByName(long("box_stats", boxes, "key", ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"]))
        .unionByName(long("label_summary", summary, "key", ["total", "fraud_count", "fraud_rate"]))
    )
    return out
