"""Physical plans: no shuffle or Python in staging, partial limits and pruning elsewhere."""

import pytest

from carestage.plans import drugs, staging


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [staging.stage_prescriptions, staging.stage_disease_codes, staging.stage_hospitals])
def test_staging_is_one_narrow_stage(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_staging_view_prunes_columns_at_the_scan(spark, sf001):
    staging.stage_prescriptions(spark, sf001)
    df = spark.table("stg_medicare_data").select("drug_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan" in line or "Scan parquet" in line][0]
    assert "brnd_name" in scan and "tot_clms" not in scan


def test_top_k_limits_each_task_before_the_shuffle(spark, sf001):
    plan = _plan(drugs.state_top_drugs(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_global_top_n_is_taken_per_task(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(drugs.top_drugs_by_cost(spark, sf001))


def test_latest_per_key_aggregates_before_the_shuffle(spark, sf001):
    plan = _plan(drugs.current_drug_rows(spark, sf001))
    assert "partial_max" in plan
