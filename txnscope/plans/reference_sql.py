"""Reference SQL (DuckDB dialect) stating what the preparation, profiling and
metric jobs return, over the landed tables registered as views by name.

The tests run each statement and compare it with the Spark job. The text
functions mirror the Spark expressions: Unicode white space is
``[\\s\\x0B\\x{85}\\p{Z}]`` in RE2, which is the White_Space set Java's
``(?U)\\s`` matches.
"""

from __future__ import annotations

from txnscope.functions.parse import DECIMAL_PATTERN, ISO_TIMESTAMP_PATTERN
from txnscope.schema import BATCH_FILE

_WS = r"[\s\x0B\x{85}\p{Z}]"

# payments_raw columns landed as text, in table order.
_TEXT = [
    "transaction_id", "customer_id", "timestamp", "home_country", "source_currency", "dest_currency",
    "channel", "kyc_tier", "amount_usd", "fee", "device_id", "new_device", "ip_address", "location_mismatch",
]
_TYPED = [
    "exchange_rate_src_to_dest", "ip_risk_score", "device_trust_score", "account_age_days",
    "chargeback_history_count", "risk_score_internal", "txn_velocity_1h", "txn_velocity_24h", "corridor_risk",
]
_ORDER = [
    "transaction_id", "customer_id", "timestamp", "home_country", "source_currency", "dest_currency", "channel",
    "kyc_tier", "amount_usd", "fee", "exchange_rate_src_to_dest", "device_id", "new_device", "ip_address",
    "location_mismatch", "ip_risk_score", "device_trust_score", "account_age_days", "chargeback_history_count",
    "risk_score_internal", "txn_velocity_1h", "txn_velocity_24h", "corridor_risk", "is_fraud", "batch_file",
    "line_no", "received_at",
]


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _norm(c: str) -> str:
    v = f"lower({_strip(c)})"
    return f"CASE WHEN {v} IN ('', 'unknown', 'na', 'n/a') THEN NULL ELSE {v} END"


def _ts(c: str) -> str:
    u = f"upper({_strip(c)})"
    p = ISO_TIMESTAMP_PATTERN

    def part(start: int, length: int) -> str:
        return f"CAST(coalesce(nullif(substr({u}, {start}, {length}), ''), '0') AS BIGINT)"

    frac = f"regexp_extract({u}, '^.{{19}}(\\.[0-9]{{1,6}})', 1)"
    sec = f"CAST(coalesce(nullif(substr({u}, 18, 2), ''), '0') || {frac} AS DOUBLE)"
    local = f"TRY(make_timestamp({part(1, 4)}, {part(6, 2)}, {part(9, 2)}, {part(12, 2)}, {part(15, 2)}, {sec}))"
    zone = "([+-])([0-9]{2}):([0-9]{2})$"
    sign = f"CASE WHEN regexp_extract({u}, '{zone}', 1) = '-' THEN -1 ELSE 1 END"
    off = (
        f"CASE WHEN length({u}) > 10 AND regexp_extract({u}, '{zone}', 1) <> '' THEN {sign} * "
        f"(CAST(regexp_extract({u}, '{zone}', 2) AS BIGINT) * 60 + CAST(regexp_extract({u}, '{zone}', 3) AS BIGINT)) ELSE 0 END"
    )
    return f"CASE WHEN regexp_full_match({u}, '{p}') THEN {local} - to_minutes(CAST({off} AS BIGINT)) END"


def _dec(c: str) -> str:
    s = _strip(c)
    return f"CASE WHEN regexp_full_match({s}, '{DECIMAL_PATTERN}') AND isfinite(TRY_CAST({s} AS DOUBLE)) THEN TRY_CAST({s} AS DOUBLE) END"


def _bool(c: str) -> str:
    v = f"lower({_strip(c)})"
    return f"CASE WHEN {v} = 'true' THEN TRUE WHEN {v} = 'false' THEN FALSE END"


def _fix(c: str) -> str:
    return (
        f"coalesce((SELECT min(v.right_value) FROM value_corrections v WHERE v.column_name = '{c}' "
        f"AND v.wrong_value = {c}), {c})"
    )


def _typed_select(table: str = "payments_raw") -> str:
    cols = []
    for c in _ORDER:
        if c == "is_fraud" and table != "payments_raw":
            continue
        if c == "timestamp":
            cols.append(f"{_ts(c)} AS \"timestamp\"")
        elif c in ("amount_usd", "fee"):
            cols.append(f"{_dec(c)} AS {c}")
        elif c in ("new_device", "location_mismatch"):
            cols.append(f"{_bool(c)} AS {c}")
        elif c in ("channel", "kyc_tier"):
            cols.append(f"{_fix(c)} AS {c}")
        else:
            cols.append(f"\"{c}\"" if c == "timestamp" else c)
    return ", ".join(cols)


def _norm_select(table: str) -> str:
    cols = [f"{_norm(c)} AS \"{c}\"" if c in _TEXT and c != BATCH_FILE else f"\"{c}\"" for c in _ORDER if c != "is_fraud" or table == "payments_raw"]
    return f"SELECT {', '.join(cols)} FROM {table}"


def typed_sql(table: str) -> str:
    """Every landed row of ``table`` normalized and typed (nothing dropped)."""
    return f"SELECT {_typed_select(table)} FROM ({_norm_select(table)})"


def prepared_sql(table: str) -> str:
    """One row per transaction id of ``table``: its first landed valid row."""
    return (
        f"SELECT * FROM ({typed_sql(table)}) WHERE \"timestamp\" IS NOT NULL AND transaction_id IS NOT NULL "
        "QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, batch_file, line_no) = 1"
    )


TYPED_RAW_SQL = typed_sql("payments_raw")

# Rows with a transaction id and a valid time; repeats kept.
CLEAN_SQL = f"SELECT * FROM ({TYPED_RAW_SQL}) WHERE \"timestamp\" IS NOT NULL AND transaction_id IS NOT NULL"

# One row per transaction id: its first landed valid row.
PREPARED_SQL = (
    f"SELECT * FROM ({CLEAN_SQL}) "
    "QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, batch_file, line_no) = 1"
)

LABEL_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS total, coalesce(sum(is_fraud), 0)::BIGINT AS fraud_count, avg(is_fraud)::DOUBLE AS fraud_rate
FROM ({PREPARED_SQL})
"""

CLASS_BALANCE_SQL = f"""
SELECT is_fraud::INT AS is_fraud, count(*)::BIGINT AS count, count(*) / sum(count(*)) OVER () AS share
FROM ({PREPARED_SQL}) WHERE is_fraud IS NOT NULL GROUP BY is_fraud
"""

RATE_BY_CATEGORY_SQL = f"""
WITH p AS ({PREPARED_SQL})
SELECT 'channel' AS dimension, channel AS value, count(is_fraud)::BIGINT AS labelled, avg(is_fraud)::DOUBLE AS fraud_rate FROM p WHERE channel IS NOT NULL GROUP BY channel
UNION ALL
SELECT 'kyc_tier', kyc_tier, count(is_fraud)::BIGINT, avg(is_fraud)::DOUBLE FROM p WHERE kyc_tier IS NOT NULL GROUP BY kyc_tier
UNION ALL
SELECT 'home_country', upper(home_country), count(is_fraud)::BIGINT, avg(is_fraud)::DOUBLE FROM p WHERE home_country IS NOT NULL GROUP BY upper(home_country)
"""

RATE_BY_HOUR_SQL = f"""
SELECT hour("timestamp")::INT AS txn_hour, count(is_fraud)::BIGINT AS labelled, avg(is_fraud)::DOUBLE AS fraud_rate
FROM ({PREPARED_SQL}) GROUP BY 1
"""

RATE_BY_WEEKDAY_SQL = f"""
SELECT (isodow("timestamp") - 1)::INT AS txn_day_of_week, count(is_fraud)::BIGINT AS labelled, avg(is_fraud)::DOUBLE AS fraud_rate
FROM ({PREPARED_SQL}) GROUP BY 1
"""

INGESTION_AUDIT_SQL = f"""
WITH t AS ({TYPED_RAW_SQL}),
c AS (SELECT
  count(*) AS rows_in,
  count(*) FILTER (WHERE "timestamp" IS NULL) AS bad_timestamp,
  count(*) FILTER (WHERE "timestamp" IS NOT NULL AND transaction_id IS NULL) AS missing_id,
  count(DISTINCT transaction_id) FILTER (WHERE "timestamp" IS NOT NULL) AS rows_out,
  count(*) FILTER (WHERE "timestamp" IS NOT NULL AND transaction_id IS NOT NULL) AS valid
FROM t)
SELECT rows_in::BIGINT AS rows_in, 27::BIGINT AS columns_in, bad_timestamp::BIGINT AS bad_timestamp, missing_id::BIGINT AS missing_id,
       (valid - rows_out)::BIGINT AS duplicate, rows_out::BIGINT AS rows_out FROM c
"""

DUPLICATE_COUNT_SQL = f"""
WITH t AS (SELECT * FROM ({TYPED_RAW_SQL}) WHERE "timestamp" IS NOT NULL)
SELECT count(*)::BIGINT AS rows,
       (count(DISTINCT transaction_id) + max(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_ids,
       (count(*) - count(DISTINCT transaction_id) - max(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS duplicate_rows
FROM t
"""

DEDUPE_SQL = f"""
SELECT transaction_id, arg_min(batch_file, (received_at, batch_file, line_no)) AS batch_file,
       arg_min(line_no, (received_at, batch_file, line_no))::BIGINT AS line_no,
       min(received_at) AS received_at, count(*)::BIGINT AS copies
FROM ({CLEAN_SQL}) GROUP BY transaction_id
"""

_SCORED = f"SELECT is_fraud, risk_score_internal AS s FROM ({PREPARED_SQL}) WHERE is_fraud IS NOT NULL AND risk_score_internal IS NOT NULL"

RANKING_SQL = f"""
WITH g AS (SELECT s, count(*) FILTER (WHERE is_fraud = 1) AS p, count(*) FILTER (WHERE is_fraud <> 1) AS n FROM ({_SCORED}) GROUP BY s),
a AS (SELECT p, n, sum(p) OVER (ORDER BY s DESC) AS tp, sum(n) OVER (ORDER BY s DESC) AS fp FROM g),
t AS (SELECT sum(p) AS P, sum(n) AS N, sum(n * (tp - p / 2.0)) AS roc, sum(p * tp / (tp + fp)) AS ap FROM a)
SELECT P::BIGINT AS positives, N::BIGINT AS negatives,
       CASE WHEN P > 0 AND N > 0 THEN roc / (P::DOUBLE * N) END AS roc_auc,
       CASE WHEN P > 0 THEN ap / P END AS average_precision
FROM t
"""

ROC_AUC_SQL = f"SELECT positives, negatives, roc_auc FROM ({RANKING_SQL})"
AVERAGE_PRECISION_SQL = f"SELECT positives, average_precision FROM ({RANKING_SQL})"

THRESHOLD_METRICS_SQL = f"""
WITH c AS (SELECT
  count(*) FILTER (WHERE s >= 0.5 AND is_fraud = 1) AS tp, count(*) FILTER (WHERE s >= 0.5 AND is_fraud <> 1) AS fp,
  count(*) FILTER (WHERE s < 0.5 AND is_fraud = 1) AS fn, count(*) FILTER (WHERE s < 0.5 AND is_fraud <> 1) AS tn
FROM ({_SCORED}))
SELECT 0.5::DOUBLE AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp)::DOUBLE ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn)::DOUBLE ELSE 0.0 END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn)::DOUBLE ELSE 0.0 END AS f1
FROM c
"""

# Trailing windows: RANGE frames over epoch microseconds; amounts summed as exact decimals.
TRAILING_WINDOWS_SQL = f"""
WITH p AS (SELECT *, epoch_us("timestamp") AS t FROM ({PREPARED_SQL})),
w AS (
  SELECT transaction_id, customer_id, "timestamp",
    count(*) OVER (PARTITION BY customer_id ORDER BY t RANGE BETWEEN 86400000000 PRECEDING AND CURRENT ROW) AS c24,
    count(*) OVER (PARTITION BY customer_id ORDER BY t RANGE BETWEEN 604800000000 PRECEDING AND CURRENT ROW) AS c7,
    sum(amount_usd::DECIMAL(38,10)) OVER (PARTITION BY customer_id ORDER BY t RANGE BETWEEN 604800000000 PRECEDING AND CURRENT ROW) AS s7,
    count(amount_usd) OVER (PARTITION BY customer_id ORDER BY t RANGE BETWEEN 604800000000 PRECEDING AND CURRENT ROW) AS n7,
    count(DISTINCT device_id) OVER (PARTITION BY customer_id ORDER BY t RANGE BETWEEN 2592000000000 PRECEDING AND CURRENT ROW) AS d30,
    count(DISTINCT ip_address) OVER (PARTITION BY customer_id ORDER BY t RANGE BETWEEN 2592000000000 PRECEDING AND CURRENT ROW) AS i30
  FROM p
)
SELECT transaction_id, customer_id, "timestamp",
  (CASE WHEN customer_id IS NULL THEN 0 ELSE c24 END)::BIGINT AS txn_count_24h,
  (CASE WHEN customer_id IS NULL THEN 0 ELSE c7 END)::BIGINT AS txn_count_7d,
  (CASE WHEN customer_id IS NULL OR n7 = 0 THEN 0.0 ELSE s7::DOUBLE / n7 END)::DOUBLE AS avg_amount_7d,
  (CASE WHEN customer_id IS NULL THEN 0 ELSE d30 END)::BIGINT AS distinct_devices_30d,
  (CASE WHEN customer_id IS NULL THEN 0 ELSE i30 END)::BIGINT AS distinct_ips_30d
FROM w
"""

CHANNEL_VELOCITY_SQL = f"""
WITH p AS ({PREPARED_SQL}), w AS ({TRAILING_WINDOWS_SQL})
SELECT p.channel, count(*)::BIGINT AS transactions, count(p.is_fraud)::BIGINT AS labelled, avg(p.is_fraud)::DOUBLE AS fraud_rate,
       avg(w.txn_count_24h)::DOUBLE AS avg_txn_count_24h
FROM p JOIN w USING (transaction_id) WHERE p.channel IS NOT NULL GROUP BY p.channel
"""


NORMALIZE_TEXT_SQL = _norm_select("payments_raw")

FIX_CATEGORY_SQL = f"""
WITH n AS (SELECT batch_file, line_no, lower({_strip('channel')}) AS channel, lower({_strip('kyc_tier')}) AS kyc_tier,
                  upper({_strip('home_country')}) AS home_country FROM payments_raw)
SELECT batch_file, line_no, {_fix('channel')} AS channel, {_fix('kyc_tier')} AS kyc_tier, home_country FROM n
"""

PARSE_TIMESTAMPS_SQL = f"""
SELECT timestamp_text, {_ts('timestamp_text')} AS parsed
FROM (SELECT DISTINCT "timestamp" AS timestamp_text FROM payments_raw WHERE "timestamp" IS NOT NULL)
"""

_NUMERIC = ["amount_usd", "fee", "exchange_rate_src_to_dest", "ip_risk_score", "account_age_days", "device_trust_score",
            "chargeback_history_count", "risk_score_internal", "txn_velocity_1h", "txn_velocity_24h", "corridor_risk"]


def _num(c: str) -> str:
    if c in ("amount_usd", "fee"):
        return f"{_dec(c)} AS {c}"
    return f"CASE WHEN isfinite({c}::DOUBLE) THEN {c}::DOUBLE END AS {c}"


COERCE_NUMERIC_SQL = f"SELECT batch_file, line_no, {', '.join(_num(c) for c in _NUMERIC)} FROM payments_raw"

READ_DICTIONARY_SQL = f"SELECT {_strip('column_name')} AS column_name, position::INT AS position, data_type FROM column_dictionary"

SANITIZE_NAMES_SQL = "SELECT column_name, regexp_replace(column_name, '[^A-Za-z0-9_]+', '_', 'g') AS safe_name FROM column_dictionary"

TIME_PARTS_SQL = f"""
SELECT transaction_id, hour("timestamp")::INT AS txn_hour, (isodow("timestamp") - 1)::INT AS txn_day_of_week,
       day("timestamp")::INT AS txn_day, month("timestamp")::INT AS txn_month,
       CASE WHEN isodow("timestamp") IN (6, 7) THEN 1 ELSE 0 END AS is_weekend
FROM ({PREPARED_SQL})
"""

AMOUNT_RATIOS_SQL = f"""
SELECT transaction_id,
       CASE WHEN amount_usd + 0.000001 <> 0 THEN fee / (amount_usd + 0.000001) END AS fee_pct,
       CASE WHEN 1 + amount_usd > 0 THEN ln(1 + amount_usd) END AS log_amount
FROM ({PREPARED_SQL})
"""

MISSING_REPORT_SQL = "WITH p AS (" + PREPARED_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL)::BIGINT AS missing_count, "
    f"100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) AS missing_percent FROM p"
    for c in _ORDER
)

_SUMMARY = _NUMERIC + ["is_fraud"]
NUMERIC_SUMMARY_SQL = "WITH p AS (" + PREPARED_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std, "
    f"min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM p"
    for c in _SUMMARY
)

_BOX = ["amount_usd", "fee", "device_trust_score", "ip_risk_score", "chargeback_history_count", "account_age_days"]
BOX_STATS_SQL = "WITH p AS (" + PREPARED_SQL + "),\nl AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, is_fraud, {c}::DOUBLE AS v FROM p WHERE is_fraud IS NOT NULL AND {c} IS NOT NULL" for c in _BOX
) + """),
q AS (SELECT column_name, is_fraud, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM l GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.column_name, f.is_fraud::INT AS is_fraud, f.n::BIGINT AS n, f.q1, f.median, f.q3,
       min(l.v) FILTER (WHERE l.v >= f.lo AND l.v <= f.hi) AS whisker_low,
       max(l.v) FILTER (WHERE l.v >= f.lo AND l.v <= f.hi) AS whisker_high,
       count(*) FILTER (WHERE l.v < f.lo OR l.v > f.hi)::BIGINT AS outliers
FROM f JOIN l USING (column_name, is_fraud) GROUP BY f.column_name, f.is_fraud, f.n, f.q1, f.median, f.q3
"""

_CATS = ["home_country", "source_currency", "dest_currency", "channel", "kyc_tier"]
LABEL_CODES_SQL = "WITH p AS (" + PREPARED_SQL + "),\nv AS (" + "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM p" for c in _CATS
) + """)
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY coalesce(value, 'nan') COLLATE "C", value NULLS FIRST) - 1)::INT AS code
FROM v
"""

RATE_BY_TRAILING_COUNT_SQL = f"""
WITH p AS ({PREPARED_SQL}), w AS ({TRAILING_WINDOWS_SQL})
SELECT w.txn_count_24h, count(*)::BIGINT AS transactions, count(p.is_fraud)::BIGINT AS labelled, avg(p.is_fraud)::DOUBLE AS fraud_rate
FROM p JOIN w USING (transaction_id) GROUP BY w.txn_count_24h
"""

CHANNEL_RATE_EXPORT_SQL = f"""
SELECT channel, count(is_fraud)::BIGINT AS count, avg(is_fraud)::DOUBLE AS mean FROM ({PREPARED_SQL}) WHERE channel IS NOT NULL GROUP BY channel
"""

CUSTOMER_TIMELINE_SQL = f"""
SELECT transaction_id, customer_id, "timestamp",
       row_number() OVER (ORDER BY customer_id COLLATE "C" NULLS LAST, "timestamp", transaction_id COLLATE "C")::BIGINT AS position
FROM ({PREPARED_SQL})
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH l AS (SELECT transaction_id, "timestamp" FROM ({PREPARED_SQL}) WHERE is_fraud IS NOT NULL),
r AS (SELECT transaction_id, row_number() OVER (ORDER BY "timestamp", transaction_id COLLATE "C") - 1 AS i, count(*) OVER () AS n FROM l)
SELECT transaction_id, CASE WHEN i < floor(0.70 * n::DOUBLE) THEN 'train' WHEN i < floor(0.85 * n::DOUBLE) THEN 'validation' ELSE 'test' END AS split
FROM r
"""

FRAUD_RATE_BY_SPLIT_SQL = f"""
WITH s AS ({CHRONOLOGICAL_SPLIT_SQL}), p AS ({PREPARED_SQL})
SELECT split, count(*)::BIGINT AS rows, count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS fraud_rows,
       count(*) FILTER (WHERE is_fraud = 1) / count(*)::DOUBLE AS fraud_rate
FROM s JOIN p USING (transaction_id) GROUP BY split
"""

_TRAIN = f"SELECT p.* FROM ({PREPARED_SQL}) p JOIN ({CHRONOLOGICAL_SPLIT_SQL}) s USING (transaction_id) WHERE s.split = 'train'"

CLASS_WEIGHTS_SQL = f"""
WITH t AS ({_TRAIN}), c AS (SELECT is_fraud, count(*) AS count FROM t GROUP BY is_fraud)
SELECT is_fraud::INT AS is_fraud, count::BIGINT AS count, (sum(count) OVER ()) / (2.0 * count) AS balanced_weight,
       CASE WHEN is_fraud = 1 THEN 10.0 ELSE 1.0 END::DOUBLE AS positive_weight FROM c
"""

CATEGORY_VOCABULARY_SQL = "WITH t AS (" + _TRAIN + "),\nv AS (" + "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM t WHERE {c} IS NOT NULL" for c in _CATS
) + """)
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") - 1)::INT AS position,
       row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "C") = 1 AS dropped
FROM v
"""

REJECTED_ROWS_SQL = f"""
WITH t AS (SELECT r.transaction_id AS landed_id, r."timestamp" AS landed_ts, n.* FROM payments_raw r
           POSITIONAL JOIN ({TYPED_RAW_SQL}) n),
k AS (SELECT *, CASE WHEN "timestamp" IS NULL THEN 'bad_timestamp' WHEN transaction_id IS NULL THEN 'missing_id' END AS reason0 FROM t),
r AS (SELECT *, CASE WHEN reason0 IS NULL THEN row_number() OVER (PARTITION BY transaction_id, reason0 IS NULL ORDER BY received_at, batch_file, line_no) END AS rk FROM k)
SELECT batch_file, line_no, received_at, landed_id AS transaction_id, landed_ts AS "timestamp",
       coalesce(reason0, CASE WHEN rk > 1 THEN 'duplicate' END) AS reason
FROM r WHERE reason0 IS NOT NULL OR rk > 1
"""

_INBOX = prepared_sql("payments_inbox")

FLAG_BY_THRESHOLD_SQL = f"""
SELECT transaction_id, customer_id, device_id, ip_address, "timestamp", risk_score_internal AS fraud_probability,
       CASE WHEN risk_score_internal IS NULL THEN NULL WHEN risk_score_internal >= 0.5 THEN 1 ELSE 0 END AS fraud_prediction
FROM ({_INBOX})
"""

SCORING_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE fraud_prediction = 1)::BIGINT AS predicted_fraud,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE fraud_prediction = 1) / count(*)::DOUBLE END AS predicted_rate
FROM ({FLAG_BY_THRESHOLD_SQL})
"""

PREDICTION_DISTRIBUTION_SQL = f"SELECT fraud_prediction, count(*)::BIGINT AS count FROM ({FLAG_BY_THRESHOLD_SQL}) GROUP BY fraud_prediction"

MERGE_ARRIVALS_SQL = f"""
SELECT * FROM (SELECT * FROM ({PREPARED_SQL}) UNION ALL BY NAME SELECT *, NULL::INTEGER AS is_fraud FROM ({_INBOX}))
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, batch_file, line_no) = 1
"""
