-- Every data-quality finding of the merge in one table: repeated header
-- lines (with their file line), the blank-row count, shifted worker rows,
-- and the date, phone, unit, casing, duplicate and name-collision audits
-- (each stated in its own statement beside this one).
SELECT 'contacts' AS source, 'duplicated_header_mid_file' AS issue_type,
       CAST(NULL AS VARCHAR) AS "column", CAST(NULL AS VARCHAR) AS row_id,
       CAST(line AS BIGINT) AS line, CAST(1 AS BIGINT) AS n_rows
FROM (SELECT row_number() OVER (ORDER BY row_pos) + 1 AS line, coalesce(name IS NOT DISTINCT FROM 'Name' AND phone_number IS NOT DISTINCT FROM 'Phone Number' AND city IS NOT DISTINCT FROM 'City' AND verified IS NOT DISTINCT FROM 'Verified' AND projects_completed IS NOT DISTINCT FROM 'Projects Completed', false) AS is_header
      FROM contact_rows)
WHERE is_header
UNION ALL
SELECT 'workers', 'blank_row', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT),
       CAST(n AS BIGINT)
FROM (SELECT count(*) AS n FROM worker_rows WHERE email_id IS NULL AND worker_name IS NULL AND rate IS NULL AND location IS NULL AND status IS NULL AND skill_tags IS NULL)
WHERE n > 0
UNION ALL
SELECT 'workers', 'column_shifted_row', 'email_id', row_id, CAST(NULL AS BIGINT), CAST(1 AS BIGINT)
FROM (SELECT 's2_' || CAST(row_number() OVER (ORDER BY row_pos) - 1 AS VARCHAR) AS row_id,
             NOT (email_id IS NULL AND worker_name IS NULL AND rate IS NULL AND location IS NULL AND status IS NULL AND skill_tags IS NULL) AND email_id IS NOT NULL
             AND NOT regexp_full_match(email_id, '[^@\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+@[^@\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\.[^@\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS is_shifted
      FROM worker_rows)
WHERE is_shifted
UNION ALL
SELECT * FROM (
-- One unparseable_date issue per applicant row (duplicates included) whose
-- date text is neither null nor empty but parses in none of the five layouts.
WITH t AS (
  SELECT applied_date AS raw,
         's1_' || CAST(row_number() OVER (ORDER BY row_pos) - 1 AS VARCHAR) AS row_id,
         regexp_replace(regexp_replace(applied_date, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s
  FROM applicant_rows
), p AS (
  SELECT raw, row_id, coalesce(
    CASE WHEN regexp_full_match(s, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(s, '%d-%m-%Y') AS DATE) END,
    CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(s, '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(s, '%m/%d/%Y') AS DATE) END,
    CASE WHEN regexp_full_match(s, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}') THEN CAST(try_strptime(s, '%d %b %Y') AS DATE) END,
    CASE WHEN regexp_full_match(s, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}') THEN CAST(try_strptime(s, '%d %B %Y') AS DATE) END
  ) AS d
  FROM t
)
SELECT 'applicants' AS source, 'unparseable_date' AS issue_type, 'applied_date' AS "column",
       row_id, CAST(NULL AS BIGINT) AS line, CAST(1 AS BIGINT) AS n_rows
FROM p
WHERE raw IS NOT NULL AND raw <> '' AND d IS NULL
)
UNION ALL
SELECT * FROM (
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
)
UNION ALL
SELECT * FROM (
-- Mixed pay units: salary when applicant rows (duplicates included) hold
-- both lakhs and rupees figures, counting the lakhs rows; rate when kept
-- worker rows hold both hourly and monthly rates, counting the monthly rows.
WITH sal AS (
  SELECT CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(s AS DOUBLE) END AS x
  FROM (SELECT regexp_replace(current_ctc, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s FROM applicant_rows)
), sal_counts AS (
  SELECT count(*) FILTER (WHERE x IS NOT NULL AND x <= 100) AS lpa,
         count(*) FILTER (WHERE x > 100) AS rupees
  FROM sal
), kept_workers AS (
  SELECT rate FROM worker_rows
  WHERE NOT (email_id IS NULL AND worker_name IS NULL AND rate IS NULL AND location IS NULL AND status IS NULL AND skill_tags IS NULL)
    AND NOT coalesce(email_id IS NOT NULL AND NOT regexp_full_match(email_id, '[^@\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+@[^@\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\.[^@\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), false)
), rate_counts AS (
  SELECT count(*) FILTER (WHERE regexp_full_match(s, '[0-9]+(?:\.[0-9]+)?[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*/[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*hr')) AS hourly,
         count(*) FILTER (WHERE regexp_full_match(s, '[0-9]+(?:\.[0-9]+)?k[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*/[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*month')) AS monthly
  FROM (SELECT lower(regexp_replace(rate, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS s FROM kept_workers)
)
SELECT 'applicants' AS source, 'inconsistent_units' AS issue_type, 'current_ctc' AS "column",
       CAST(NULL AS VARCHAR) AS row_id, CAST(NULL AS BIGINT) AS line, CAST(lpa AS BIGINT) AS n_rows
FROM sal_counts WHERE lpa > 0 AND rupees > 0
UNION ALL
SELECT 'workers', 'inconsistent_units', 'rate', CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(monthly AS BIGINT)
FROM rate_counts WHERE hourly > 0 AND monthly > 0
)
UNION ALL
SELECT * FROM (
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
)
UNION ALL
SELECT * FROM (
-- One duplicate_row_within_source issue per group of two or more applicant
-- rows with equal clean email and clean phone (null equal to null, rows with
-- neither left out): the earliest row's id and the group size.
WITH a AS (
  SELECT row_pos,
         's1_' || CAST(row_number() OVER (ORDER BY row_pos) - 1 AS VARCHAR) AS row_id,
         nullif(lower(regexp_replace(email, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS email,
         regexp_replace(phone, '[^0-9]', '', 'g') AS digits
  FROM applicant_rows
), keyed AS (
  SELECT row_pos, row_id, email,
         CASE WHEN length(national) = 10 THEN national END AS phone
  FROM (SELECT *, CASE WHEN length(digits) = 12 AND starts_with(digits, '91') THEN substr(digits, 3)
                       WHEN length(digits) = 11 AND starts_with(digits, '0') THEN substr(digits, 2)
                       ELSE digits END AS national
        FROM a)
)
SELECT 'applicants' AS source, 'duplicate_row_within_source' AS issue_type,
       CAST(NULL AS VARCHAR) AS "column", arg_min(row_id, row_pos) AS row_id,
       CAST(NULL AS BIGINT) AS line, CAST(count(*) AS BIGINT) AS n_rows
FROM keyed
WHERE email IS NOT NULL OR phone IS NOT NULL
GROUP BY email, phone
HAVING count(*) >= 2
)
UNION ALL
SELECT 'contacts', 'name_collision_different_people', 'name', first_row_id, CAST(NULL AS BIGINT),
       n_rows
FROM (
-- Contact names (cleaned; non-header rows) carried by rows with two or more
-- distinct ten-digit phones: the row count, the sorted distinct phones and
-- the earliest row's id.
WITH c AS (
  SELECT row_pos,
         's3_' || CAST(row_number() OVER (ORDER BY row_pos) - 1 AS VARCHAR) AS row_id,
         array_to_string(list_transform(regexp_extract_all(nullif(regexp_replace(regexp_replace(name, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), '(\p{L}+|\P{L}+)'),
                                        lambda x: upper(x[1]) || lower(x[2:])), '') AS clean_name,
         regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits
  FROM contact_rows
  WHERE NOT coalesce(name IS NOT DISTINCT FROM 'Name' AND phone_number IS NOT DISTINCT FROM 'Phone Number' AND city IS NOT DISTINCT FROM 'City' AND verified IS NOT DISTINCT FROM 'Verified' AND projects_completed IS NOT DISTINCT FROM 'Projects Completed', false)
), keyed AS (
  SELECT row_pos, row_id, clean_name,
         CASE WHEN length(national) = 10 THEN national END AS phone
  FROM (SELECT *, CASE WHEN length(digits) = 12 AND starts_with(digits, '91') THEN substr(digits, 3)
                       WHEN length(digits) = 11 AND starts_with(digits, '0') THEN substr(digits, 2)
                       ELSE digits END AS national
        FROM c)
)
SELECT clean_name AS name, CAST(count(*) AS BIGINT) AS n_rows,
       list_sort(list_distinct(list(phone))) AS phones,
       arg_min(row_id, row_pos) AS first_row_id
FROM keyed
WHERE clean_name IS NOT NULL AND clean_name <> ''
GROUP BY clean_name
HAVING count(DISTINCT phone) >= 2
)
