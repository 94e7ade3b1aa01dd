"""Physical-plan shape of the row-level jobs: JVM-only expressions and no single-task stages."""

import os

from txnscope.operators.windows import trailing_features
from txnscope.plans.inputs import prepared


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_preparation_and_windows_stay_distributed(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    prep = prepared(spark, data_dir)
    for df in (prep, trailing_features(prep)):
        plan = physical_plan(df)
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
        assert "SinglePartition" not in plan


def test_profiling_scan_prunes_unused_columns(spark, data_root):
    from txnscope.plans.profiling import rate_by_category

    plan = physical_plan(rate_by_category(spark, os.path.join(data_root, "sf0.001")))
    read = [line for line in plan.splitlines() if "payments_raw" in line and "ReadSchema" in line]
    assert read, plan
    assert all("device_id" not in line and "ip_address" not in line for line in read)
