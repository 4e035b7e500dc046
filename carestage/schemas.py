"""Declared raw tables: audit columns and the business columns staging reads.

Raw business columns land as text; staging types them.  Names are the
source's own, case included (the hospital sheet spells one column
``MORTAILITY``).
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_ID = "_airbyte_raw_id"
EXTRACTED_AT = "_airbyte_extracted_at"
AUDIT_COLUMNS = (RAW_ID, EXTRACTED_AT)
AUDIT_TYPES = {RAW_ID: T.StringType(), EXTRACTED_AT: T.TimestampType()}

# Prescription drug feed columns, in the feed's own order.
MEDICARE_FEED_COLUMNS = (
    "brnd_name",
    "gnrc_name",
    "tot_clms",
    "tot_benes",
    "tot_drug_cst",
    "tot_prscrbrs",
    "tot_30day_fills",
    "ge65_tot_clms",
    "ge65_tot_benes",
    "ge65_sprsn_flag",
    "prscrbr_geo_lvl",
    "antbtc_drug_flag",
    "lis_bene_cst_shr",
    "opioid_drug_flag",
    "prscrbr_geo_desc",
    "ge65_tot_drug_cst",
    "antpsyct_drug_flag",
    "nonlis_bene_cst_shr",
    "opioid_la_drug_flag",
    "ge65_bene_sprsn_flag",
    "ge65_tot_30day_fills",
)

# The four columns that identify one drug in one geography.
DRUG_BUSINESS_KEY = ("prscrbr_geo_lvl", "prscrbr_geo_desc", "brnd_name", "gnrc_name")
DRUG_VALUE_COLUMNS = tuple(c for c in MEDICARE_FEED_COLUMNS if c not in DRUG_BUSINESS_KEY)

ICD_COLUMNS = (
    "CODE",
    "TITLE",
    "ISLEAF",
    "CHAPTERNO",
    "CLASSKIND",
    "GROUPING1",
    "GROUPING2",
    "ISRESIDUAL",
    "DEPTHINKIND",
    "FOUNDATION_URI",
    "LINEARIZATION_URI",
    "PRIMARY_TABULATION",
)

HOSPITAL_TEXT_COLUMNS = (
    "PROVIDER_ID",
    "HOSPITAL_NAME",
    "ADDRESS",
    "CITY",
    "STATE",
    "ZIP_CODE",
    "COUNTY_NAME",
    "PHONE_NUMBER",
    "HOSPITAL_TYPE",
    "HOSPITAL_OWNERSHIP",
)

# Raw measure-count column -> staged name, in staged output order.
HOSPITAL_COUNT_COLUMNS = (
    ("SAFETY_MEASURES_COUNT", "safety_measures_count"),
    ("READMISSION_MEASURES_COUNT", "readmission_measures_count"),
    ("SAFETY_MEASURES_WORSE_COUNT", "safety_measures_worse_count"),
    ("SAFETY_MEASURES_BETTER_COUNT", "safety_measures_better_count"),
    ("MORTALITY_GROUP_MEASURE_COUNT", "mortality_group_measure_count"),
    ("MORTALITY_MEASURES_WORSE_COUNT", "mortality_measures_worse_count"),
    ("MORTALITY_MEASURES_BETTER_COUNT", "mortality_measures_better_count"),
    ("READMISSION_MEASURES_WORSE_COUNT", "readmission_measures_worse_count"),
    ("PATIENT_EXPERIENCE_MEASURES_COUNT", "patient_experience_measures_count"),
    ("READMISSION_MEASURES_BETTER_COUNT", "readmission_measures_better_count"),
    ("FACILITY_MORTAILITY_MEASURES_COUNT", "facility_mortality_measures_count"),
    ("SAFETY_MEASURES_NO_DIFFERENT_COUNT", "safety_measures_no_different_count"),
    ("FACILITY_CARE_SAFETY_MEASURES_COUNT", "facility_care_safety_measures_count"),
    ("FACILITY_READMISSION_MEASURES_COUNT", "facility_readmission_measures_count"),
    ("MORTALITY_MEASURES_NO_DIFFERENT_COUNT", "mortality_measures_no_different_count"),
    ("READMISSION_MEASURES_NO_DIFFERENT_COUNT", "readmission_measures_no_different_count"),
    ("TIMELY_AND_EFFECTIVE_CARE_MEASURES_COUNT", "timely_care_measures_count"),
    ("FACILITY_PATIENT_EXPERIENCE_MEASURES_COUNT", "facility_patient_experience_measures_count"),
    (
        "FACILITY_TIMELY_AND_EFFECTIVE_CARE_MEASURES_COUNT",
        "facility_timely_care_measures_count",
    ),
)

HOSPITAL_FOOTNOTE_COLUMNS = (
    "HOSPITAL_OVERALL_RATING_FOOTNOTE",
    "PATIENT_EXPERIENCE_MEASURES_FOOTNOTE",
)

HOSPITAL_COLUMNS = (
    HOSPITAL_TEXT_COLUMNS
    + ("EMERGENCY_SERVICES", "MEETS_CRITERIA_FOR_PROMOTING_INTEROPERABILITY_OF_EHRS")
    + ("HOSPITAL_OVERALL_RATING",)
    + tuple(raw for raw, _ in HOSPITAL_COUNT_COLUMNS)
    + HOSPITAL_FOOTNOTE_COLUMNS
)

# Raw table name -> the business columns its staging model reads.
RAW_TABLES = {
    "medicare_data": MEDICARE_FEED_COLUMNS,
    "icd_11": ICD_COLUMNS,
    "hospital_general_info": HOSPITAL_COLUMNS,
}

OUTPATIENT_COLUMNS = (
    ("apc", T.StringType()),
    ("provider_id", T.LongType()),
    ("provider_name", T.StringType()),
    ("provider_street_address", T.StringType()),
    ("provider_city", T.StringType()),
    ("provider_state", T.StringType()),
    ("provider_zip_code", T.LongType()),
    ("hospital_referral_region", T.StringType()),
    ("outpatient_services", T.LongType()),
    ("average_estimated_submitted_charges", T.DoubleType()),
    ("average_total_payments", T.DoubleType()),
    ("average_medicare_payment_amount", T.DoubleType()),
)
OUTPATIENT_YEARS = (2011, 2012, 2013)


def raw_schema(table: str) -> T.StructType:
    """Declared schema of a raw table: audit columns, then text columns."""
    fields = [T.StructField(RAW_ID, T.StringType()), T.StructField(EXTRACTED_AT, T.TimestampType())]
    fields += [T.StructField(c, T.StringType()) for c in RAW_TABLES[table]]
    return T.StructType(fields)
