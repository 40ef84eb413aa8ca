-- Values spelled in several letter cases. Status: among kept worker rows,
-- two different stripped non-empty texts equal after lower-casing; counts
-- rows not already lower case. Email: kept worker emails that differ from
-- their lower-case form; counts them. Verified: among non-header contact
-- rows that read as true or false, a value with more than one stripped
-- spelling; counts the distinct (value, spelling) pairs.
WITH kept_workers AS (
  SELECT email_id, regexp_replace(status, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s
  FROM worker_rows
  WHERE NOT (email_id IS NULL AND worker_name IS NULL AND rate IS NULL AND location IS NULL AND status IS NULL AND skill_tags IS NULL)
    AND NOT coalesce(email_id IS NOT NULL AND NOT regexp_full_match(email_id, '[^@\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+@[^@\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\.[^@\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), false)
), status_words AS (
  SELECT lower(s) AS k, count(DISTINCT s) AS spellings, count(*) FILTER (WHERE s <> lower(s)) AS not_lower
  FROM kept_workers WHERE s IS NOT NULL AND s <> ''
  GROUP BY lower(s)
), status_issue AS (
  SELECT max(spellings) AS v, sum(not_lower) AS n FROM status_words
), email_issue AS (
  SELECT count(*) FILTER (WHERE email_id IS NOT NULL AND email_id <> lower(email_id)) AS n FROM kept_workers
), verified_rows AS (
  SELECT DISTINCT
         CASE WHEN k IN ('y', 'yes', 'true') THEN true WHEN k IN ('n', 'no', 'false') THEN false END AS b,
         s
  FROM (SELECT regexp_replace(verified, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s,
               lower(regexp_replace(verified, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS k
        FROM contact_rows
        WHERE NOT coalesce(name IS NOT DISTINCT FROM 'Name' AND phone_number IS NOT DISTINCT FROM 'Phone Number' AND city IS NOT DISTINCT FROM 'City' AND verified IS NOT DISTINCT FROM 'Verified' AND projects_completed IS NOT DISTINCT FROM 'Projects Completed', false))
  WHERE k IN ('y', 'yes', 'true', 'n', 'no', 'false')
), verified_issue AS (
  SELECT count(*) AS n, count(DISTINCT b) AS values_ FROM verified_rows
)
SELECT 'workers' AS source, 'inconsistent_casing' AS issue_type, 'status' AS "column",
       CAST(NULL AS VARCHAR) AS row_id, CAST(NULL AS BIGINT) AS line, CAST(n AS BIGINT) AS n_rows
FROM status_issue WHERE v > 1
UNION ALL
SELECT 'workers', 'inconsistent_casing', 'email_id', CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(n AS BIGINT)
FROM email_issue WHERE n > 0
UNION ALL
SELECT 'contacts', 'inconsistent_casing', 'verified', CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(n AS BIGINT)
FROM verified_issue WHERE n > values_
