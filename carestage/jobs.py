"""Catalog of runnable jobs, each ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the landed tables as ``<name>.parquet``.
Run one from the command line with ``python -m carestage <job> <data_dir>``.
"""

from __future__ import annotations

from carestage.plans import disease_codes, drugs, feed, hospitals, inpatient, json_schema, loading, mart, outpatient, profiling, quality, spending, staging
from carestage.streaming import feed as feed_stream

JOBS = {
    "stage_prescriptions": staging.stage_prescriptions,
    "stage_disease_codes": staging.stage_disease_codes,
    "stage_hospitals": staging.stage_hospitals,
    "publish_staging_views": quality.publish_staging_views,
    "build_and_test_staging": quality.build_and_test_staging,
    "data_quality_report": quality.data_quality_report,
    "null_check_violations": quality.null_check_violations,
    "unique_check_violations": quality.unique_check_violations,
    "range_check_violations": quality.range_check_violations,
    "quarantine_staged_rows": quality.quarantine_staged_rows,
    "row_count_reconciliation": quality.row_count_reconciliation,
    "current_drug_rows": drugs.current_drug_rows,
    "national_state_reconciliation": drugs.national_state_reconciliation,
    "top_drugs_by_cost": drugs.top_drugs_by_cost,
    "drug_class_spend": drugs.drug_class_spend,
    "opioid_prescribing_by_state": drugs.opioid_prescribing_by_state,
    "state_top_drugs": drugs.state_top_drugs,
    "senior_share_by_drug": drugs.senior_share_by_drug,
    "generic_brand_counts": drugs.generic_brand_counts,
    "drug_cost_outliers": drugs.drug_cost_outliers,
    "duplicate_drug_deliveries": drugs.duplicate_drug_deliveries,
    "drug_name_variants": drugs.drug_name_variants,
    "drug_class_claims_by_state": drugs.drug_class_claims_by_state,
    "drug_cost_rollup": drugs.drug_cost_rollup,
    "approx_distinct_drugs_by_state": drugs.approx_distinct_drugs_by_state,
    "heavy_hitter_generics": drugs.heavy_hitter_generics,
    "stratified_review_sample": drugs.stratified_review_sample,
    "drug_cost_anomaly_model": drugs.drug_cost_anomaly_model,
    "hospital_directory_current": hospitals.hospital_directory_current,
    "hospitals_by_state": hospitals.hospitals_by_state,
    "hospital_type_ownership_cube": hospitals.hospital_type_ownership_cube,
    "hospital_measure_scores": hospitals.hospital_measure_scores,
    "top_hospitals_per_state": hospitals.top_hospitals_per_state,
    "conflicting_provider_records": hospitals.conflicting_provider_records,
    "hospital_geo_rollup": hospitals.hospital_geo_rollup,
    "hospital_entity_resolution": hospitals.hospital_entity_resolution,
    "predict_missing_ratings": hospitals.predict_missing_ratings,
    "hospital_peer_groups": hospitals.hospital_peer_groups,
    "codes_per_chapter": disease_codes.codes_per_chapter,
    "code_ancestry": disease_codes.code_ancestry,
    "disease_title_index": disease_codes.disease_title_index,
    "grouping_rollup": disease_codes.grouping_rollup,
    "title_near_duplicates": disease_codes.title_near_duplicates,
    "combine_outpatient_years": outpatient.combine_outpatient_years,
    "outpatient_apc_year_summary": outpatient.outpatient_apc_year_summary,
    "outpatient_payment_trend": outpatient.outpatient_payment_trend,
    "outpatient_charge_ratio_by_provider": outpatient.outpatient_charge_ratio_by_provider,
    "outpatient_price_outliers": outpatient.outpatient_price_outliers,
    "hospital_outpatient_profile": outpatient.hospital_outpatient_profile,
    "unmatched_outpatient_providers": outpatient.unmatched_outpatient_providers,
    "referral_region_summary": outpatient.referral_region_summary,
    "outpatient_state_payment_quantiles": outpatient.outpatient_state_payment_quantiles,
    "outpatient_payment_model": outpatient.outpatient_payment_model,
    "ingest_inpatient_json": inpatient.ingest_inpatient_json,
    "inpatient_drg_state_summary": inpatient.inpatient_drg_state_summary,
    "inpatient_provider_drg_rank": inpatient.inpatient_provider_drg_rank,
    "care_setting_totals": inpatient.care_setting_totals,
    "inpatient_quarantine_report": inpatient.inpatient_quarantine_report,
    "inpatient_duplicate_lines": inpatient.inpatient_duplicate_lines,
    "column_profile": profiling.column_profile,
    "source_freshness": profiling.source_freshness,
    "flag_token_profile": profiling.flag_token_profile,
    "numeric_parse_failures": profiling.numeric_parse_failures,
    "raw_schema_validation": profiling.raw_schema_validation,
    "feed_records": feed.feed_records,
    "read_drug_api": feed.read_drug_api,
    "sync_drug_feed": feed.sync_drug_feed,
    "upsert_drug_feed": feed.upsert_drug_feed,
    "drug_record_history": feed.drug_record_history,
    "withdraw_feed_delivery": loading.withdraw_feed_delivery,
    "adopt_classification_release": loading.adopt_classification_release,
    "stream_stage_prescriptions": feed_stream.stream_stage_prescriptions,
    "stream_drug_feed_dedup": feed_stream.stream_drug_feed_dedup,
    "stream_class_totals": feed_stream.stream_class_totals,
    "stream_daily_extraction_counts": feed_stream.stream_daily_extraction_counts,
    "drug_spend_by_state_and_class": drugs.drug_spend_by_state_and_class,
    "inpatient_outpatient_payment_gap": inpatient.inpatient_outpatient_payment_gap,
    "feed_delivery_reconciliation": feed.feed_delivery_reconciliation,
    "hospital_quality_vs_payment": outpatient.hospital_quality_vs_payment,
    "build_hospital_mart": mart.build_hospital_mart,
    "hospital_price_index": mart.hospital_price_index,
    "payment_change_drivers": mart.payment_change_drivers,
    "cheapest_brand_costs": drugs.cheapest_brand_costs,
    "drug_cost_as_reported": drugs.drug_cost_as_reported,
    "chapter_code_coverage": disease_codes.chapter_code_coverage,
    "discover_json_schema": json_schema.discover_json_schema,
    "state_care_spending": spending.state_care_spending,
}
