"""What care costs in each state, over all sources."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestage.plans.drugs import current_rows, states
from carestage.plans.inpatient import unique_discharges
from carestage.plans.outpatient import outpatient_years

#: Postal codes of the states and territories that the drug feed names in full.
STATE_CODES = {
    "Alabama": "AL", "Alaska": "AK", "Arizona": "AZ", "Arkansas": "AR", "California": "CA", "Colorado": "CO",
    "Connecticut": "CT", "Delaware": "DE", "District of Columbia": "DC", "Florida": "FL", "Georgia": "GA",
    "Guam": "GU", "Hawaii": "HI", "Idaho": "ID", "Illinois": "IL", "Indiana": "IN", "Iowa": "IA", "Kansas": "KS",
    "Kentucky": "KY", "Louisiana": "LA", "Maine": "ME", "Maryland": "MD", "Massachusetts": "MA", "Michigan": "MI",
    "Minnesota": "MN", "Mississippi": "MS", "Missouri": "MO", "Montana": "MT", "Nebraska": "NE", "Nevada": "NV",
    "New Hampshire": "NH", "New Jersey": "NJ", "New Mexico": "NM", "New York": "NY", "North Carolina": "NC",
    "North Dakota": "ND", "Ohio": "OH", "Oklahoma": "OK", "Oregon": "OR", "Pennsylvania": "PA", "Puerto Rico": "PR",
    "Rhode Island": "RI", "South Carolina": "SC", "South Dakota": "SD", "Tennessee": "TN", "Texas": "TX", "Utah": "UT",
    "Vermont": "VT", "Virgin Islands": "VI", "Virginia": "VA", "Washington": "WA", "West Virginia": "WV",
    "Wisconsin": "WI", "Wyoming": "WY",
}
AMOUNTS = ("drug_cost", "inpatient_payments", "outpatient_payments")


def state_code(name: Column) -> Column:
    """Postal code of a state's exact English name; any other text stays as it is."""
    codes = F.create_map(*map(F.lit, chain.from_iterable(STATE_CODES.items())))
    return F.coalesce(F.try_element_at(codes, name), name)


def state_care_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, what was paid in 2013 for drugs, inpatient stays and outpatient services.

    States come as names in the drug feed and as postal codes elsewhere.  Each
    source is summed as one column of a common table, so all are grouped at once.
    """
    drugs = states(current_rows(spark, data_dir, ["tot_drug_cst"]))
    inpatient = unique_discharges(spark, data_dir).where("service_year = 2013")
    outpatient = outpatient_years(spark, data_dir).where("service_year = 2013").distinct()
    payment = F.col("average_total_payments")
    parts = [
        drugs.select(state_code(F.col("geo_desc")).alias("state"), F.col("tot_drug_cst").alias("drug_cost")),
        inpatient.select(F.col("provider_state").alias("state"), (F.col("total_discharges") * payment).alias("inpatient_payments")),
        outpatient.select(F.col("provider_state").alias("state"), (F.col("outpatient_services") * payment).alias("outpatient_payments")),
    ]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    finite = {c: F.sum(F.when(F.abs(c) < float("inf"), F.col(c))).alias(c) for c in AMOUNTS}
    sums = rows.groupBy("state").agg(*finite.values())
    return sums.withColumn("total", sum((F.coalesce(c, F.lit(0.0)) for c in AMOUNTS), F.lit(0.0)))
