"""Hospital mart: a dimension of hospitals and one fact table of the services they were paid for.

Inpatient and outpatient charges come in different shapes.  The mart brings
them to one row for each setting, provider, year and service.  Both tables are
bucketed by provider, so jobs that join or sum them by provider read them
without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestage import functions as cf
from carestage.plans.hospitals import hospital_directory_current
from carestage.plans.inpatient import unique_discharges
from carestage.plans.outpatient import outpatient_years
from carestage.session import run_folder

HOSPITALS, SERVICES = "mart.hospitals", "mart.hospital_services"
#: Buckets of both tables.  Facts are summed before they are bucketed, so a bucket holds few rows for each provider.
BUCKETS = 64
_BUCKETED_BY = {HOSPITALS: "norm_provider_id", SERVICES: "provider_id"}
_FACT = ["setting", "provider_id", "service_year", "service"]


def service_facts(discharges: DataFrame, outpatient: DataFrame) -> DataFrame:
    """Volume, paid volume, payments and charges of each setting, provider, year and service.

    ``discharges`` are distinct flat inpatient rows, ``outpatient`` distinct
    rows of the stacked yearly tables.  A sum leaves out rows where one of its
    factors is NULL, and is NULL if none is left.
    """

    def lines(rows: DataFrame, setting: str, provider: Column, service: str, n: str, charge: str) -> DataFrame:
        columns = {"service": service, "n": n, "charge": charge, "payment": "average_total_payments"}
        return rows.select(F.lit(setting).alias("setting"), provider.alias("provider_id"), "service_year", *(F.col(c).alias(name) for name, c in columns.items()))

    inpatient = lines(discharges, "inpatient", F.col("provider_id"), "drg_definition", "total_discharges", "average_covered_charges")
    outpatient = lines(outpatient, "outpatient", cf.number_as_provider_id("provider_id"), "apc", "outpatient_services", "average_estimated_submitted_charges")
    return inpatient.unionByName(outpatient).groupBy(*_FACT).agg(
        F.sum("n").alias("volume"),
        F.sum(F.when(F.col("payment").isNotNull(), F.col("n"))).alias("paid_volume"),
        F.sum(F.col("n") * F.col("payment")).alias("payments"),
        F.sum(F.col("n") * F.col("charge")).alias("charges"),
    )


def _write(df: DataFrame, name: str, folder: str, buckets: int) -> DataFrame:
    """Write one file for each bucket, and register the table."""
    spark, column = df.sparkSession, _BUCKETED_BY[name]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS mart LOCATION '{folder}/catalog'")
    spark.sql(f"DROP TABLE IF EXISTS {name}")  # the table is external: its files stay
    dealt = df.repartition(buckets, column)
    dealt.write.format("parquet").bucketBy(buckets, column).option("path", f"{folder}/{name.split('.')[1]}").saveAsTable(name)
    return spark.table(name)


def open_hospital_mart(spark: SparkSession, mart_dir: str, buckets: int = BUCKETS) -> None:
    """Register the tables that :func:`build_hospital_mart` wrote to ``mart_dir``, in another application."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS mart LOCATION '{mart_dir}/catalog'")
    for name, column in _BUCKETED_BY.items():
        path = f"{mart_dir}/{name.split('.')[1]}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema.fields)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({column}) INTO {buckets} BUCKETS LOCATION '{path}'")


# ---------------------------------------------------------------- jobs


def build_hospital_mart(spark: SparkSession, data_dir: str, mart_dir: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Write ``mart.hospitals`` and ``mart.hospital_services``; returns the latter.

    ``mart_dir`` must be a new folder.  Providers that the hospital sheet
    lacks stay in the facts, with ``known_hospital`` false.
    """
    folder = (mart_dir or run_folder(spark, "build_hospital_mart")).rstrip("/")
    hospitals = _write(hospital_directory_current(spark, data_dir), HOSPITALS, folder, buckets)
    facts = service_facts(unique_discharges(spark, data_dir), outpatient_years(spark, data_dir).distinct())
    known = hospitals.select(F.col("norm_provider_id").alias("provider_id"), F.lit(True).alias("known"))
    joined = facts.repartition(buckets, "provider_id").join(known, "provider_id", "left")
    return _write(joined.select(*_FACT, "volume", "paid_volume", "payments", "charges", F.coalesce("known", F.lit(False)).alias("known_hospital")), SERVICES, folder, buckets)


def paid_services(facts: DataFrame) -> DataFrame:
    """Facts that have a price: a provider, service, year, payments and a paid volume."""
    return facts.dropna(subset=["provider_id", "service", "service_year", "payments"]).where("paid_volume > 0")


def hospital_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each hospital was paid in a year, relative to the same services at national prices.

    A national price is what all hospitals were paid for a service in a year,
    by paid volume.  Hospitals with different services can so be compared:
    above 1, a hospital is dearer than the country.
    """
    return price_index(build_hospital_mart(spark, data_dir))


def price_index(facts: DataFrame) -> DataFrame:
    """See :func:`hospital_price_index`; ``facts`` are rows of the mart."""
    paid = paid_services(facts)
    service = ["setting", "service", "service_year"]
    prices = paid.groupBy(*service).agg((F.sum("payments") / F.sum("paid_volume")).alias("price"))
    sums = paid.join(prices, service).groupBy("provider_id", "service_year").agg(F.sum("payments").alias("actual_payments"), F.sum(F.col("paid_volume") * F.col("price")).alias("expected_payments"))
    return sums.withColumn("price_index", F.try_divide("actual_payments", "expected_payments"))


def payment_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each hospital's payments changed from the year before: volume, prices, services started or ended."""
    return payment_changes(build_hospital_mart(spark, data_dir))


def payment_changes(facts: DataFrame) -> DataFrame:
    """See :func:`payment_change_drivers`; ``facts`` are rows of the mart.

    Each fact counts in its own year and as the year before of the next.  All
    rows of a provider lie in one bucket, so nothing is shuffled.
    """
    paid = paid_services(facts)
    sides = [F.struct((F.col("service_year") + later).alias("service_year"), F.lit(later == 1).alias("earlier")) for later in (0, 1)]
    both = paid.select("provider_id", "setting", "service", "payments", "paid_volume", F.inline(F.array(*sides)))
    pick = {f"{c}_{when}": F.sum(F.when(F.col("earlier") == (when == "before"), F.col(c))) for c in ("payments", "paid_volume") for when in ("before", "now")}
    services = both.groupBy("provider_id", "service_year", "setting", "service").agg(*(v.alias(k) for k, v in pick.items()))
    before, now, n_before, n_now = map(F.col, pick)

    def cents(amount: Column) -> Column:
        return F.round(F.coalesce(F.sum(amount), F.lit(0.0)), 2) + F.lit(0.0)  # no negative zero

    amounts = {
        "payments_before": before,
        "payments_now": now,
        "volume_effect": (n_now - n_before) * before / n_before,
        "price_effect": n_now * (now / n_now - before / n_before),
        "started": F.when(before.isNull(), now),
        "ended": F.when(now.isNull(), -before),
    }
    sums = services.groupBy("provider_id", "service_year").agg(*(cents(v).alias(k) for k, v in amounts.items()), F.count(before).alias("n_before"), F.count(now).alias("n_now"))
    return sums.where("n_before > 0 AND n_now > 0").drop("n_before", "n_now")
