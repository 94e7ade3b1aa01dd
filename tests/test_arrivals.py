"""Arriving files on small made-up payments: order of arrival, repeats, restarts and CSV uploads."""

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F

from txnscope.schema import PREPARED_COLUMNS
from txnscope.streaming.uploads import ingest_uploads

NUMBERS = {"ip_risk_score", "device_trust_score", "risk_score_internal", "corridor_risk", "exchange_rate_src_to_dest"}
COUNTS = {"account_age_days", "chargeback_history_count", "txn_velocity_1h", "txn_velocity_24h"}
COLUMNS = [c for c in PREPARED_COLUMNS if c not in ("is_fraud", "batch_file", "line_no", "received_at")]


def kind(name):
    return "float" if name in NUMBERS | {"amount_usd", "fee"} else "int" if name in COUNTS else "string"


@pytest.fixture
def dictionary(spark):
    rows = [(f" {name}\t", kind(name), k) for k, name in enumerate([*COLUMNS, "is_fraud"])]
    return spark.createDataFrame(rows, "column_name string, data_type string, position int")


def upload(path, rows, columns=COLUMNS, **options):
    """Write made-up payments as a CSV file."""
    with open(path, "w", newline="", encoding=options.pop("encoding", "utf-8")) as file:
        writer = csv.DictWriter(file, columns, restval="", extrasaction="ignore", **options)
        writer.writeheader()
        writer.writerows({"timestamp": "2025-07-01 10:00:00", "customer_id": "c1"} | row for row in rows)


def test_uploads_are_gated_and_read_whole(spark, dictionary, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    odd = 'fp: "a", b\nc,,"'
    upload(folder / "a [1] b.csv", [{"transaction_id": "T1", "device_id": odd, "amount_usd": "12.50", "ip_risk_score": "NaN", "txn_velocity_1h": "3"},
                                    {"transaction_id": "NULL"}, {"transaction_id": "t1 "}])
    upload(folder / "reordered+50%.csv", [{"transaction_id": "t2", "corridor_risk": "0.1", "note": "x"}], ["note", *reversed(COLUMNS)],
           encoding="utf-8-sig", lineterminator="\r\n")
    upload(folder / "short.csv", [{"transaction_id": "t3"}], [c for c in COLUMNS if c not in ("fee", "channel")])
    (folder / "blank.csv").write_text("\n")
    (folder / "empty.csv").touch()  # holds nothing to take or refuse
    run = lambda: ingest_uploads(spark, str(folder), dictionary, {}, str(tmp_path / "out"), str(tmp_path / "checkpoint"), files_per_trigger=1)

    accepted, refused = run()
    found = {r.transaction_id: r for r in accepted.collect()}
    assert set(found) == {"t1", "t2"} and accepted.count() == 2
    assert found["t1"].device_id == odd and found["t1"].amount_usd == 12.5 and found["t1"].ip_risk_score is None
    assert found["t1"].txn_velocity_1h == 3 and found["t1"].line_no == 1 and found["t2"].corridor_risk == 0.1
    lacking = {r.file.rpartition("/")[2]: r.missing for r in refused.collect()}
    assert lacking["short.csv"] == ["channel", "fee"] and lacking["blank.csv"] == sorted(COLUMNS) and len(lacking) == 2
    rejected = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert {(r.line_no, r.reason) for r in rejected.collect()} == {(2, "missing_id"), (3, "duplicate")}

    upload(folder / "later.csv", [{"transaction_id": "t2"}, {"transaction_id": "t4"}])
    assert sorted(r.transaction_id for r in run()[0].collect()) == ["t1", "t2", "t4"]


def landed(spark, rows):
    """Made-up payments (id, file, line, minute of landing) with all landed columns."""
    start = dt.datetime(2025, 7, 1, 12, tzinfo=dt.timezone.utc)
    base = spark.createDataFrame([(i, f, n, start + dt.timedelta(minutes=m)) for i, f, n, m in rows],
                                 "transaction_id string, batch_file string, line_no long, received_at timestamp")
    types = {"float": "double", "int": "bigint", "string": "string"}
    fixed = {"timestamp": "2025-07-01 10:00:00", "customer_id": "c1", "device_id": "d1"}
    text = {"amount_usd", "fee"}
    rest = [F.lit(fixed.get(c)).cast("string" if c in text else types[kind(c)]).alias(c) for c in COLUMNS if c != "transaction_id"]
    return base.select("*", *rest)
