-- The three yearly outpatient tables stacked and labelled with the service year.
SELECT CAST(2011 AS BIGINT) AS service_year, apc, provider_id, provider_name, provider_street_address, provider_city,
    provider_state, provider_zip_code, hospital_referral_region, outpatient_services,
    average_estimated_submitted_charges, average_total_payments, CAST(NULL AS DOUBLE) AS average_medicare_payment_amount
FROM outpatient_charges_2011
UNION ALL
SELECT 2012, apc, provider_id, provider_name, provider_street_address, provider_city, provider_state,
    provider_zip_code, hospital_referral_region, outpatient_services, average_estimated_submitted_charges,
    average_total_payments, NULL
FROM outpatient_charges_2012
UNION ALL
SELECT 2013, apc, provider_id, provider_name, provider_street_address, provider_city, provider_state,
    provider_zip_code, hospital_referral_region, outpatient_services, average_estimated_submitted_charges,
    average_total_payments, average_medicare_payment_amount
FROM outpatient_charges_2013
