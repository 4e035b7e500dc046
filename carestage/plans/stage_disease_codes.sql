-- Staged disease classification sheet: one row per raw row.
SELECT
    _airbyte_raw_id,
    _airbyte_extracted_at,
    CASE WHEN CODE <> '' THEN trim(CODE, ' ') END AS icd_code,
    trim(TITLE, ' ') AS disease_title,
    CASE ISLEAF WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS is_leaf_node,
    CASE ISRESIDUAL WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS is_residual_category,
    CASE PRIMARY_TABULATION WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS is_primary_tabulation,
    try_cast(try_cast(CHAPTERNO AS DECIMAL(38, 0)) AS BIGINT) AS chapter_number,
    try_cast(try_cast(DEPTHINKIND AS DECIMAL(38, 0)) AS BIGINT) AS hierarchy_depth,
    trim(CLASSKIND, ' ') AS classification_kind,
    CASE WHEN GROUPING1 <> '' THEN trim(GROUPING1, ' ') END AS primary_grouping,
    CASE WHEN GROUPING2 <> '' THEN trim(GROUPING2, ' ') END AS secondary_grouping,
    CASE WHEN FOUNDATION_URI <> '' THEN trim(FOUNDATION_URI, ' ') END AS foundation_ontology_uri,
    trim(LINEARIZATION_URI, ' ') AS linearization_uri
FROM icd_11
