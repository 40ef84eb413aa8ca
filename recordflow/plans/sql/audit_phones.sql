-- One invalid_phone issue per applicant row (duplicates included) and per
-- non-header contact row whose phone text is neither null nor empty but does
-- not reduce to ten national digits.
WITH a AS (
  SELECT phone AS raw, 's1_' || CAST(row_number() OVER (ORDER BY row_pos) - 1 AS VARCHAR) AS row_id
  FROM applicant_rows
), c AS (
  SELECT phone_number AS raw, 's3_' || CAST(row_number() OVER (ORDER BY row_pos) - 1 AS VARCHAR) AS row_id
  FROM contact_rows
  WHERE NOT coalesce(name IS NOT DISTINCT FROM 'Name' AND phone_number IS NOT DISTINCT FROM 'Phone Number' AND city IS NOT DISTINCT FROM 'City' AND verified IS NOT DISTINCT FROM 'Verified' AND projects_completed IS NOT DISTINCT FROM 'Projects Completed', false)
)
SELECT 'applicants' AS source, 'invalid_phone' AS issue_type, 'phone' AS "column", row_id,
       CAST(NULL AS BIGINT) AS line, CAST(1 AS BIGINT) AS n_rows
FROM a WHERE raw IS NOT NULL AND raw <> '' AND (CASE WHEN length(CASE WHEN length(regexp_replace(raw, '[^0-9]', '', 'g')) = 12 AND starts_with(regexp_replace(raw, '[^0-9]', '', 'g'), '91') THEN substr(regexp_replace(raw, '[^0-9]', '', 'g'), 3) WHEN length(regexp_replace(raw, '[^0-9]', '', 'g')) = 11 AND starts_with(regexp_replace(raw, '[^0-9]', '', 'g'), '0') THEN substr(regexp_replace(raw, '[^0-9]', '', 'g'), 2) ELSE regexp_replace(raw, '[^0-9]', '', 'g') END) = 10 THEN 1 END) IS NULL
UNION ALL
SELECT 'contacts', 'invalid_phone', 'phone_number', row_id, CAST(NULL AS BIGINT), CAST(1 AS BIGINT)
FROM c WHERE raw IS NOT NULL AND raw <> '' AND (CASE WHEN length(CASE WHEN length(regexp_replace(raw, '[^0-9]', '', 'g')) = 12 AND starts_with(regexp_replace(raw, '[^0-9]', '', 'g'), '91') THEN substr(regexp_replace(raw, '[^0-9]', '', 'g'), 3) WHEN length(regexp_replace(raw, '[^0-9]', '', 'g')) = 11 AND starts_with(regexp_replace(raw, '[^0-9]', '', 'g'), '0') THEN substr(regexp_replace(raw, '[^0-9]', '', 'g'), 2) ELSE regexp_replace(raw, '[^0-9]', '', 'g') END) = 10 THEN 1 END) IS NULL
