-- uses: current_drug_rows
-- The latest national row of each drug.
SELECT * FROM current_drug_rows WHERE geo_level = 'National'
QUALIFY row_number() OVER (PARTITION BY drug_id ORDER BY _airbyte_extracted_at DESC, _airbyte_raw_id DESC) = 1
