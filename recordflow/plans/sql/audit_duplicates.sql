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
