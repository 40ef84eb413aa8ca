-- Fate of every raw row: applicants kept or dropped as a repeat of an
-- earlier row's clean email and phone; workers blank, shifted (email not
-- email-shaped) or kept; contacts a repeated header line (no row id) or kept.
WITH a AS (
  SELECT row_pos,
         's1_' || CAST(row_number() OVER (ORDER BY row_pos) - 1 AS VARCHAR) AS row_id,
         nullif(lower(regexp_replace(email, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS email,
         regexp_replace(phone, '[^0-9]', '', 'g') AS digits
  FROM applicant_rows
), a_keyed AS (
  SELECT row_pos, row_id, email,
         CASE WHEN length(national) = 10 THEN national END AS phone
  FROM (SELECT *, CASE WHEN length(digits) = 12 AND starts_with(digits, '91') THEN substr(digits, 3)
                       WHEN length(digits) = 11 AND starts_with(digits, '0') THEN substr(digits, 2)
                       ELSE digits END AS national
        FROM a)
), a_fates AS (
  SELECT 'applicants' AS source, row_pos, row_id,
         CASE WHEN (email IS NOT NULL OR phone IS NOT NULL)
                   AND row_number() OVER (PARTITION BY email, phone ORDER BY row_pos) > 1
              THEN 'duplicate' ELSE 'kept' END AS fate
  FROM a_keyed
), w_fates AS (
  SELECT 'workers' AS source, row_pos,
         's2_' || CAST(row_number() OVER (ORDER BY row_pos) - 1 AS VARCHAR) AS row_id,
         CASE WHEN email_id IS NULL AND worker_name IS NULL AND rate IS NULL AND location IS NULL
                   AND status IS NULL AND skill_tags IS NULL THEN 'blank'
              WHEN email_id IS NOT NULL AND NOT regexp_full_match(email_id, '[^@\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+@[^@\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\.[^@\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')
                THEN 'shifted'
              ELSE 'kept' END AS fate
  FROM worker_rows
), c AS (
  SELECT row_pos,
         coalesce(name IS NOT DISTINCT FROM 'Name' AND phone_number IS NOT DISTINCT FROM 'Phone Number'
                  AND city IS NOT DISTINCT FROM 'City' AND verified IS NOT DISTINCT FROM 'Verified'
                  AND projects_completed IS NOT DISTINCT FROM 'Projects Completed', false) AS is_header
  FROM contact_rows
), c_fates AS (
  SELECT 'contacts' AS source, row_pos,
         CASE WHEN NOT is_header
              THEN 's3_' || CAST(row_number() OVER (PARTITION BY is_header ORDER BY row_pos) - 1 AS VARCHAR)
         END AS row_id,
         CASE WHEN is_header THEN 'header' ELSE 'kept' END AS fate
  FROM c
)
SELECT * FROM a_fates
UNION ALL SELECT * FROM w_fates
UNION ALL SELECT * FROM c_fates
