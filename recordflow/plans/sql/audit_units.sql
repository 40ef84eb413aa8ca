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
