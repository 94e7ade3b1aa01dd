"""Column roles and constants of the payment data model."""

from __future__ import annotations

# Identifiers of a payment; never used as model features.
TRANSACTION_ID = "transaction_id"
CUSTOMER_ID = "customer_id"
DEVICE_ID = "device_id"
IP_ADDRESS = "ip_address"
TIMESTAMP = "timestamp"
LABEL = "is_fraud"

# Landing columns added when a CSV line is ingested.
BATCH_FILE = "batch_file"
LINE_NO = "line_no"
RECEIVED_AT = "received_at"
LANDING_COLUMNS = (BATCH_FILE, LINE_NO, RECEIVED_AT)
# The order in which lines landed: arrival time, then file, then line.
LANDING_ORDER = (RECEIVED_AT, BATCH_FILE, LINE_NO)

IDENTIFIERS = (TRANSACTION_ID, CUSTOMER_ID, DEVICE_ID, IP_ADDRESS)
# Metadata carried next to a score (identifiers plus event time).
METADATA_COLUMNS = (TRANSACTION_ID, CUSTOMER_ID, DEVICE_ID, IP_ADDRESS, TIMESTAMP)

CATEGORY_COLUMNS = ("home_country", "source_currency", "dest_currency", "channel", "kyc_tier")
FLAG_COLUMNS = ("new_device", "location_mismatch")
# Text columns that hold decimal numbers as landed.
TEXT_NUMERIC_COLUMNS = ("amount_usd", "fee")

# The eleven numeric model inputs.
NUMERIC_INPUTS = (
    "amount_usd",
    "fee",
    "exchange_rate_src_to_dest",
    "ip_risk_score",
    "account_age_days",
    "device_trust_score",
    "chargeback_history_count",
    "risk_score_internal",
    "txn_velocity_1h",
    "txn_velocity_24h",
    "corridor_risk",
)
COUNT_INPUTS = ("account_age_days", "chargeback_history_count", "txn_velocity_1h", "txn_velocity_24h")

# Whole values that mean "missing" once text is trimmed and lower-cased.
SENTINELS = ("", "unknown", "na", "n/a")

# Tokens a standard CSV reader treats as null, matched exactly (case-sensitive, untrimmed).
CSV_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Typed columns of a prepared transaction, in landed order.
PREPARED_COLUMNS = (
    "transaction_id", "customer_id", "timestamp", "home_country", "source_currency",
    "dest_currency", "channel", "kyc_tier", "amount_usd", "fee", "exchange_rate_src_to_dest",
    "device_id", "new_device", "ip_address", "location_mismatch", "ip_risk_score",
    "device_trust_score", "account_age_days", "chargeback_history_count", "risk_score_internal",
    "txn_velocity_1h", "txn_velocity_24h", "corridor_risk", "is_fraud",
    "batch_file", "line_no", "received_at",
)

# Derived time, amount and flag features.
TIME_FEATURES = ("txn_hour", "txn_day_of_week", "txn_day", "txn_month", "is_weekend")
AMOUNT_FEATURES = ("fee_pct", "log_amount")
FLAG_FEATURES = ("new_device_flag", "location_mismatch_flag")
WINDOW_FEATURES = ("txn_count_24h", "txn_count_7d", "avg_amount_7d", "distinct_devices_30d", "distinct_ips_30d")
DERIVED_NUMERIC_FEATURES = ("fee_pct", "log_amount") + WINDOW_FEATURES

# Seed used for every random choice (samples, splits, models).
SEED = 42
