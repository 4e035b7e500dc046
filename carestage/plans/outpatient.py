"""Analytics over the replicated yearly outpatient charge tables.

The three yearly tables have no primary key, so exact repeated rows occur;
most summaries count such rows once (``distinct`` over all columns, which is
one shuffle and combines map-side).
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestage import functions as cf
from carestage.operators.ranking import group_median
from carestage.plans.hospitals import hospital_directory_current
from carestage.schemas import OUTPATIENT_COLUMNS, OUTPATIENT_YEARS
from carestage.session import ensure_checkpoint_dir, run_folder
from carestage.sources.tables import read_table

COMBINED_COLUMNS = ("service_year",) + tuple(name for name, _ in OUTPATIENT_COLUMNS)


def combine_slices(slices: dict[object, DataFrame], label_col: str, label_type: str = "bigint") -> DataFrame:
    """Stack slices of one table, matching columns by name and labelling each row.

    Columns missing from a slice become NULL; repeated rows are kept.
    """
    parts = [df.withColumn(label_col, F.lit(label).cast(label_type)) for label, df in slices.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def outpatient_years(spark: SparkSession, data_dir: str) -> DataFrame:
    slices = {y: read_table(spark, data_dir, f"outpatient_charges_{y}") for y in OUTPATIENT_YEARS}
    combined = combine_slices(slices, "service_year")
    typed = [F.col(n).cast(t).alias(n) for n, t in OUTPATIENT_COLUMNS]
    return combined.select(F.col("service_year"), *typed)


def weighted_mean(weight: str, value: str) -> Column:
    """sum(weight * value) / sum(weight) over rows where both are present."""
    both = F.col(weight).isNotNull() & F.col(value).isNotNull()
    num = F.sum(F.when(both, F.col(weight) * F.col(value)))
    den = F.sum(F.when(both, F.col(weight)))
    return F.when(den != 0, num / den)


# ---------------------------------------------------------------- jobs


def combine_outpatient_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three yearly tables stacked and labelled with their service year."""
    return outpatient_years(spark, data_dir)


def _distinct_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return outpatient_years(spark, data_dir).distinct()


def outpatient_apc_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service class and year: providers, services, weighted charges and payments."""
    d = _distinct_years(spark, data_dir)
    return d.groupBy("apc", "service_year").agg(
        F.count_distinct("provider_id").cast("bigint").alias("providers"),
        F.sum("outpatient_services").cast("bigint").alias("services"),
        weighted_mean("outpatient_services", "average_estimated_submitted_charges").alias("avg_charges"),
        weighted_mean("outpatient_services", "average_total_payments").alias("avg_payment"),
    )


def _ratio_change(new: str, old: str) -> Column:
    return F.when(F.col(old).isNotNull() & F.col(new).isNotNull() & (F.col(old) != 0), F.col(new) / F.col(old) - 1)


def outpatient_payment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and class: payment in each year and the year-over-year change."""
    d = _distinct_years(spark, data_dir)
    per_year = d.groupBy("provider_id", "apc", "service_year").agg(
        weighted_mean("outpatient_services", "average_total_payments").alias("payment")
    )
    wide = per_year.groupBy("provider_id", "apc").agg(
        *[F.max(F.when(F.col("service_year") == y, F.col("payment"))).alias(f"payment_{y}") for y in OUTPATIENT_YEARS]
    )
    return wide.select(
        "provider_id",
        "apc",
        "payment_2011",
        "payment_2012",
        "payment_2013",
        _ratio_change("payment_2012", "payment_2011").alias("change_2012"),
        _ratio_change("payment_2013", "payment_2012").alias("change_2013"),
    )


def outpatient_charge_ratio_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and year: services, classes and charges relative to payments."""
    d = _distinct_years(spark, data_dir)
    s, c, p = F.col("outpatient_services"), F.col("average_estimated_submitted_charges"), F.col("average_total_payments")
    ok = s.isNotNull() & c.isNotNull() & p.isNotNull()
    g = d.groupBy("provider_id", "service_year").agg(
        F.sum(s).cast("bigint").alias("services"),
        F.count_distinct("apc").cast("bigint").alias("apcs"),
        F.sum(F.when(ok, s * c)).alias("__charged"),
        F.sum(F.when(ok, s * p)).alias("__paid"),
    )
    return g.select(
        "provider_id",
        "service_year",
        "services",
        "apcs",
        F.when(F.col("__paid") != 0, F.col("__charged") / F.col("__paid")).alias("charge_to_payment"),
    )


def outpatient_price_outliers(spark: SparkSession, data_dir: str, factor: float = 2.0) -> DataFrame:
    """Rows paid at least ``factor`` times the median payment of their class and year."""
    ensure_checkpoint_dir(spark)
    d = _distinct_years(spark, data_dir).where(F.col("average_total_payments").isNotNull()).checkpoint(eager=True)
    med = group_median(d, ["apc", "service_year"], "average_total_payments", out_col="median_payment", materialize=False)
    j = d.join(med, ["apc", "service_year"])
    return j.where(F.col("average_total_payments") >= factor * F.col("median_payment")).select(
        "service_year",
        "apc",
        "provider_id",
        "average_total_payments",
        "median_payment",
        F.when(F.col("median_payment") != 0, F.col("average_total_payments") / F.col("median_payment")).alias("ratio"),
    )


def _padded_id() -> Column:
    return cf.number_as_provider_id(F.col("provider_id"))


def hospital_outpatient_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital directory next to its 2013 outpatient services and payments."""
    hosp = hospital_directory_current(spark, data_dir).select("norm_provider_id", "state", "hospital_overall_rating")
    out13 = read_table(spark, data_dir, "outpatient_charges_2013").distinct()
    per_id = out13.groupBy(_padded_id().alias("norm_provider_id")).agg(
        F.sum("outpatient_services").alias("services_2013"),
        F.count_distinct("apc").alias("apcs_2013"),
        weighted_mean("outpatient_services", "average_total_payments").alias("avg_payment_2013"),
    )
    j = hosp.join(per_id, "norm_provider_id", "left")
    return j.select(
        "norm_provider_id",
        "state",
        "hospital_overall_rating",
        F.coalesce("services_2013", F.lit(0)).cast("bigint").alias("services_2013"),
        F.coalesce("apcs_2013", F.lit(0)).cast("bigint").alias("apcs_2013"),
        "avg_payment_2013",
    )


def unmatched_outpatient_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outpatient providers absent from the hospital sheet, per year."""
    rows = outpatient_years(spark, data_dir).withColumn("__id", _padded_id())
    ids = hospital_directory_current(spark, data_dir).select(F.col("norm_provider_id").alias("__id"))
    missing = rows.join(ids, "__id", "left_anti")
    return missing.groupBy("provider_id", "service_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("provider_name").alias("provider_name"),
        F.sum("outpatient_services").cast("bigint").alias("services"),
    )


def referral_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per referral region and year: providers, services and weighted payment."""
    d = _distinct_years(spark, data_dir)
    return d.groupBy("hospital_referral_region", "service_year").agg(
        F.count_distinct("provider_id").cast("bigint").alias("providers"),
        F.sum("outpatient_services").cast("bigint").alias("services"),
        weighted_mean("outpatient_services", "average_total_payments").alias("avg_payment"),
    )


def outpatient_state_payment_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of payments per state, class and year.

    A mergeable quantile summary per group (rank error at most
    ``rows / accuracy``) replaces a per-group sort.
    """
    d = _distinct_years(spark, data_dir).where(F.col("average_total_payments").isNotNull())
    g = d.groupBy("provider_state", "apc", "service_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.percentile_approx("average_total_payments", [0.5, 0.9], accuracy).alias("__q"),
    )
    return g.select(
        "provider_state",
        "apc",
        "service_year",
        "rows",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
    )


def outpatient_payment_model(
    spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """Expected outpatient payment per provider, class and year.

    A linear model of payment on service class, state, year (one-hot) and
    log volume is fit with Spark ML on a seeded 80% of the rows; the
    holdout error is saved with the model under ``out_dir``.  Returns every
    row's actual and expected payment.
    """
    out_dir = out_dir or run_folder(spark, "outpatient_payment_model")
    d = _distinct_years(spark, data_dir).where(
        F.col("average_total_payments").isNotNull() & (F.col("outpatient_services") > 0)
    )
    feats = d.select(
        "provider_id",
        "apc",
        cf.category("apc").alias("apc_category"),
        cf.category("provider_state").alias("state"),
        F.col("service_year").cast("string").alias("year"),
        F.col("service_year"),
        F.log("outpatient_services").alias("log_services"),
        F.col("average_total_payments").alias("label"),
    )
    cats = ["apc_category", "state", "year"]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats], handleInvalid="keep"),
            VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + ["log_services"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.01),
        ]
    )
    train, hold = feats.randomSplit([0.8, 0.2], seed=seed)
    model = pipeline.fit(train)
    rmse = RegressionEvaluator(labelCol="label", metricName="rmse").evaluate(model.transform(hold)) if hold.limit(
        1
    ).count() else None
    model.write().overwrite().save(f"{out_dir}/model")
    spark.createDataFrame([(rmse,)], "holdout_rmse double").write.mode("overwrite").parquet(f"{out_dir}/metrics")
    scored = model.transform(feats)
    return scored.select(
        "provider_id",
        "apc",
        "service_year",
        F.col("label").alias("average_total_payments"),
        F.col("prediction").alias("expected_payment"),
        (F.col("label") - F.col("prediction")).alias("residual"),
    )


def hospital_quality_vs_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and star rating: hospitals, those with 2013 outpatient
    activity, their services and the services-weighted average payment.

    Only rated hospitals (1 to 5) of the current directory count; outpatient
    rows are the distinct 2013 rows, matched on the id padded to six digits.
    Shows whether better rated hospitals are paid more for the same work.
    """
    hosp = hospital_directory_current(spark, data_dir).where(F.col("hospital_overall_rating").between(1, 5))
    out13 = read_table(spark, data_dir, "outpatient_charges_2013").distinct()
    rows = out13.select(
        _padded_id().alias("norm_provider_id"), "outpatient_services", "average_total_payments"
    )
    matched = hosp.select("norm_provider_id", "state", "hospital_overall_rating").join(rows, "norm_provider_id", "left")
    return matched.groupBy("state", "hospital_overall_rating").agg(
        F.count_distinct("norm_provider_id").cast("bigint").alias("hospitals"),
        F.count_distinct(F.when(F.col("outpatient_services").isNotNull(), F.col("norm_provider_id")))
        .cast("bigint")
        .alias("hospitals_with_outpatient"),
        F.coalesce(F.sum("outpatient_services"), F.lit(0)).cast("bigint").alias("services_2013"),
        weighted_mean("outpatient_services", "average_total_payments").alias("avg_payment_2013"),
    )
