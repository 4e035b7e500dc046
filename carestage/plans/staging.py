"""Staging models: landed raw text to typed, cleaned rows.

Each model is one projection: one output row per raw row, no filter, no
deduplication, no shuffle.  The same function stages a batch table or a
streaming DataFrame.

Known behaviours kept on purpose:

* ``prescriber_geo_level``/``prescriber_geo_description`` are the constant
  ``NATIONAL`` for every row, although the feed also carries state rows;
  summing the staged view therefore counts national and state figures
  together.  ``current_drug_rows`` keeps the real geography.
* Flags are matched exactly: ``y``, `` Y`` or ``*`` decode to NULL.
* The interoperability flag is true for any non-NULL text, ``N`` included.
* Blank-to-null tests for ``''`` before trimming, so ``'  '`` stages as ``''``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestage import functions as cf
from carestage.operators.cleaning import project_with_audit
from carestage.schemas import HOSPITAL_COUNT_COLUMNS, HOSPITAL_TEXT_COLUMNS
from carestage.sources.catalog import publish_view, register_raw, scan_source
from carestage.sources.tables import read_table, table_path

PRESCRIPTIONS_VIEW = "stg_medicare_data"
DISEASE_CODES_VIEW = "stg_icd_11_codes"
HOSPITALS_VIEW = "stg_hospital_general_info"

# staged view -> raw table it reads
MODEL_SOURCES = {
    PRESCRIPTIONS_VIEW: "medicare_data",
    DISEASE_CODES_VIEW: "icd_11",
    HOSPITALS_VIEW: "hospital_general_info",
}

# Drug feed: staged measure name -> kind
_DRUG_MEASURES = (
    ("tot_clms", "int"),
    ("tot_benes", "int"),
    ("tot_prscrbrs", "int"),
    ("tot_30day_fills", "double"),
    ("tot_drug_cst", "double"),
    ("lis_bene_cst_shr", "double"),
    ("nonlis_bene_cst_shr", "double"),
    ("ge65_tot_clms", "int"),
    ("ge65_tot_benes", "int"),
    ("ge65_tot_30day_fills", "double"),
    ("ge65_tot_drug_cst", "double"),
)
# Drug feed: raw flag column -> staged name (Y/N tokens)
DRUG_FLAGS = (
    ("antbtc_drug_flag", "is_antibiotic_drug"),
    ("opioid_drug_flag", "is_opioid_drug"),
    ("opioid_la_drug_flag", "is_long_acting_opioid"),
    ("antpsyct_drug_flag", "is_antipsychotic_drug"),
    ("ge65_sprsn_flag", "is_ge65_suppressed"),
    ("ge65_bene_sprsn_flag", "is_ge65_beneficiary_suppressed"),
)
DRUG_INTEGER_MEASURES = tuple(n for n, k in _DRUG_MEASURES if k == "int")
DRUG_DOUBLE_MEASURES = tuple(n for n, k in _DRUG_MEASURES if k == "double")

# Disease codes: raw flag column -> staged name (TRUE/FALSE tokens)
ICD_FLAGS = (
    ("ISLEAF", "is_leaf_node"),
    ("ISRESIDUAL", "is_residual_category"),
    ("PRIMARY_TABULATION", "is_primary_tabulation"),
)
ICD_INTEGERS = (("CHAPTERNO", "chapter_number"), ("DEPTHINKIND", "hierarchy_depth"))

HOSPITAL_FLAGS = (
    ("EMERGENCY_SERVICES", "has_emergency_services"),
    ("MEETS_CRITERIA_FOR_PROMOTING_INTEROPERABILITY_OF_EHRS", "meets_ehr_interoperability_criteria"),
)


def _measure(name: str, kind: str):
    parse = cf.parse_integer if kind == "int" else cf.parse_double
    return parse(F.col(name)).alias(name)


def prescription_columns():
    """Staged business columns of the drug feed, in output order."""
    cols = [
        cf.hash_key("brnd_name", "gnrc_name").alias("drug_id"),
        cf.trim_spaces("brnd_name").alias("brnd_name"),
        cf.trim_spaces("gnrc_name").alias("gnrc_name"),
    ]
    cols += [_measure(n, k) for n, k in _DRUG_MEASURES]
    cols += [cf.decode_flag(raw, "Y", "N").alias(out) for raw, out in DRUG_FLAGS]
    cols += [
        F.lit("NATIONAL").alias("prescriber_geo_level"),
        F.lit("NATIONAL").alias("prescriber_geo_description"),
    ]
    return cols


def prescriptions_model(raw: DataFrame) -> DataFrame:
    """Stage the prescription drug feed (24 columns, one row per raw row)."""
    return project_with_audit(raw, prescription_columns())


def disease_code_columns():
    """Staged business columns of the disease code sheet, in output order."""
    return [
        cf.blank_to_null("CODE").alias("icd_code"),
        cf.trim_spaces("TITLE").alias("disease_title"),
        *[cf.decode_flag(raw, "TRUE", "FALSE").alias(out) for raw, out in ICD_FLAGS],
        *[cf.parse_integer(raw).alias(out) for raw, out in ICD_INTEGERS],
        cf.trim_spaces("CLASSKIND").alias("classification_kind"),
        cf.blank_to_null("GROUPING1").alias("primary_grouping"),
        cf.blank_to_null("GROUPING2").alias("secondary_grouping"),
        cf.blank_to_null("FOUNDATION_URI").alias("foundation_ontology_uri"),
        cf.trim_spaces("LINEARIZATION_URI").alias("linearization_uri"),
    ]


def disease_codes_model(raw: DataFrame) -> DataFrame:
    """Stage the disease classification sheet (14 columns)."""
    return project_with_audit(raw, disease_code_columns())


def hospital_columns():
    """Staged business columns of the hospital sheet, in output order."""
    cols = [cf.trim_spaces(c).alias(c.lower()) for c in HOSPITAL_TEXT_COLUMNS]
    cols.append(cf.flag_equals("EMERGENCY_SERVICES", "Yes").alias("has_emergency_services"))
    cols.append(
        cf.flag_present("MEETS_CRITERIA_FOR_PROMOTING_INTEROPERABILITY_OF_EHRS").alias(
            "meets_ehr_interoperability_criteria"
        )
    )
    cols.append(cf.parse_integer("HOSPITAL_OVERALL_RATING").alias("hospital_overall_rating"))
    cols += [cf.parse_integer(raw).alias(out) for raw, out in HOSPITAL_COUNT_COLUMNS]
    cols += [
        cf.blank_to_null("HOSPITAL_OVERALL_RATING_FOOTNOTE").alias("hospital_overall_rating_footnote"),
        cf.blank_to_null("PATIENT_EXPERIENCE_MEASURES_FOOTNOTE").alias(
            "patient_experience_measures_footnote"
        ),
    ]
    return cols


def hospitals_model(raw: DataFrame) -> DataFrame:
    """Stage the hospital sheet (36 columns)."""
    return project_with_audit(raw, hospital_columns())


MODELS = {
    PRESCRIPTIONS_VIEW: prescriptions_model,
    DISEASE_CODES_VIEW: disease_codes_model,
    HOSPITALS_VIEW: hospitals_model,
}


def staged_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged drug feed read straight from ``data_dir`` (no catalog)."""
    return prescriptions_model(read_table(spark, data_dir, "medicare_data"))


def staged_disease_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return disease_codes_model(read_table(spark, data_dir, "icd_11"))


def staged_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospitals_model(read_table(spark, data_dir, "hospital_general_info"))


def publish_model(spark: SparkSession, view: str) -> DataFrame:
    """Publish staging view ``view`` over its raw table in the catalog."""
    table = MODEL_SOURCES[view]
    return publish_view(MODELS[view](scan_source(spark, table)), view, source_table=table)


def _stage_job(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    from carestage.plans.profiling import require_raw_schema

    table = MODEL_SOURCES[view]
    register_raw(spark, table, table_path(data_dir, table))
    require_raw_schema(scan_source(spark, table), table)
    return publish_model(spark, view)


def stage_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``raw.medicare_data`` and publish view ``stg_medicare_data``."""
    return _stage_job(spark, data_dir, PRESCRIPTIONS_VIEW)


def stage_disease_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``raw.icd_11`` and publish view ``stg_icd_11_codes``."""
    return _stage_job(spark, data_dir, DISEASE_CODES_VIEW)


def stage_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``raw.hospital_general_info`` and publish ``stg_hospital_general_info``."""
    return _stage_job(spark, data_dir, HOSPITALS_VIEW)
