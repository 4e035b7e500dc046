"""The hospital mart: laws of its sums, and reading it without a shuffle."""

import math

import pytest
from pyspark.sql import functions as F

from carestage.plans import mart


@pytest.fixture(scope="module")
def facts(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("mart"))
    mart.build_hospital_mart(spark, sf001, folder, buckets=8)
    mart.open_hospital_mart(spark, folder, buckets=8)  # as another application would
    return spark.table(mart.SERVICES)


def test_a_provider_is_read_without_a_shuffle(spark, facts):
    hospitals = spark.table(mart.HOSPITALS).withColumnRenamed("norm_provider_id", "provider_id")
    joined = facts.join(hospitals.hint("merge"), "provider_id").groupBy("provider_id").count()
    for df in (joined, mart.payment_changes(facts)):
        assert df.count() > 0
        df.collect()
        assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()


def test_expected_payments_add_up_to_actual_ones(facts):
    years = mart.price_index(facts).groupBy("service_year").agg(F.sum("actual_payments"), F.sum("expected_payments")).collect()
    assert years and all(math.isclose(actual, expected) for _, actual, expected in years)


def test_drivers_explain_the_whole_change(facts):
    for r in mart.payment_changes(facts).collect():
        drivers = r.volume_effect + r.price_effect + r.started + r.ended
        assert math.isclose(drivers, r.payments_now - r.payments_before, abs_tol=0.05)


def test_small_facts(spark):
    """A hospital alone with its services has index 1; nothing is divided by zero."""
    rows = [("inpatient", "a", 2011, "x", 10, 10, 100.0), ("inpatient", "b", 2011, "y", 1, 1, 30.0), ("inpatient", "c", 2011, "y", 1, 1, 10.0), ("inpatient", "d", 2011, "z", 5, 5, 0.0)]
    rows += [("inpatient", "a", 2012, "x", 20, 20, 300.0), ("outpatient", "a", 2012, "x", 1, 1, 7.0), ("inpatient", "b", 2013, "y", 1, 1, 30.0)]
    rows += [("inpatient", None, 2011, "x", 1, 1, 1.0), ("inpatient", "a", 2011, None, 1, 1, 1.0), ("inpatient", "a", 2011, "w", 1, 0, 1.0), ("inpatient", "a", 2011, "v", 1, None, None)]
    df = spark.createDataFrame(rows, "setting string, provider_id string, service_year long, service string, volume long, paid_volume long, payments double")
    index = {(r.provider_id, r.service_year): r.price_index for r in mart.price_index(df).collect()}
    assert index == {("a", 2011): 1.0, ("b", 2011): 1.5, ("c", 2011): 0.5, ("d", 2011): None, ("a", 2012): 1.0, ("b", 2013): 1.0}
    (only,) = mart.payment_changes(df).collect()
    assert tuple(only) == ("a", 2012, 100.0, 307.0, 100.0, 100.0, 7.0, 0.0)
