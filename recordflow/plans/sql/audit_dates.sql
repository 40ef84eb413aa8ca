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
