-- Source prefix plus zero-based position; contacts numbered without header rows.
WITH a AS (
  SELECT row_pos, 's1_' || CAST(row_number() OVER (ORDER BY row_pos) - 1 AS VARCHAR) AS row_id,
         nullif(lower(regexp_replace(email, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS email, CASE WHEN length(CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 12 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '91') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 11 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '0') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 2) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END) = 10 THEN CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 12 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '91') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 11 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '0') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 2) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END END AS phone
  FROM applicant_rows),
a_kept AS (
  SELECT * FROM a WHERE email IS NULL AND phone IS NULL
  UNION ALL
  SELECT row_pos, row_id, email, phone FROM (
    SELECT *, row_number() OVER (PARTITION BY email, phone ORDER BY row_pos) AS k
    FROM a WHERE email IS NOT NULL OR phone IS NOT NULL) WHERE k = 1),
w AS (
  SELECT row_pos, 's2_' || CAST(row_number() OVER (ORDER BY row_pos) - 1 AS VARCHAR) AS row_id,
         email_id, nullif(lower(regexp_replace(email_id, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS email,
         (email_id IS NULL AND worker_name IS NULL AND rate IS NULL AND location IS NULL AND status IS NULL AND skill_tags IS NULL) AS is_blank, coalesce(NOT (email_id IS NULL AND worker_name IS NULL AND rate IS NULL AND location IS NULL AND status IS NULL AND skill_tags IS NULL) AND email_id IS NOT NULL AND NOT regexp_full_match(email_id, '[^@\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+@[^@\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\.[^@\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), false) AS is_shifted
  FROM worker_rows),
c AS (
  SELECT row_pos, 's3_' || CAST(row_number() OVER (ORDER BY row_pos) - 1 AS VARCHAR) AS row_id,
         CASE WHEN length(CASE WHEN length(regexp_replace(phone_number, '[^0-9]', '', 'g')) = 12 AND starts_with(regexp_replace(phone_number, '[^0-9]', '', 'g'), '91') THEN substr(regexp_replace(phone_number, '[^0-9]', '', 'g'), 3) WHEN length(regexp_replace(phone_number, '[^0-9]', '', 'g')) = 11 AND starts_with(regexp_replace(phone_number, '[^0-9]', '', 'g'), '0') THEN substr(regexp_replace(phone_number, '[^0-9]', '', 'g'), 2) ELSE regexp_replace(phone_number, '[^0-9]', '', 'g') END) = 10 THEN CASE WHEN length(regexp_replace(phone_number, '[^0-9]', '', 'g')) = 12 AND starts_with(regexp_replace(phone_number, '[^0-9]', '', 'g'), '91') THEN substr(regexp_replace(phone_number, '[^0-9]', '', 'g'), 3) WHEN length(regexp_replace(phone_number, '[^0-9]', '', 'g')) = 11 AND starts_with(regexp_replace(phone_number, '[^0-9]', '', 'g'), '0') THEN substr(regexp_replace(phone_number, '[^0-9]', '', 'g'), 2) ELSE regexp_replace(phone_number, '[^0-9]', '', 'g') END END AS phone
  FROM contact_rows WHERE NOT coalesce(name IS NOT DISTINCT FROM 'Name' AND phone_number IS NOT DISTINCT FROM 'Phone Number' AND city IS NOT DISTINCT FROM 'City' AND verified IS NOT DISTINCT FROM 'Verified' AND projects_completed IS NOT DISTINCT FROM 'Projects Completed', false)),
nodes AS (
  SELECT row_id, 'applicants' AS source, CAST(row_pos AS BIGINT) AS ord, email, phone FROM a_kept
  UNION ALL
  SELECT row_id, 'workers', 1000000000000000 + row_pos, email, CAST(NULL AS VARCHAR) FROM w
  WHERE NOT is_blank AND NOT is_shifted
  UNION ALL
  SELECT row_id, 'contacts', 2000000000000000 + row_pos, CAST(NULL AS VARCHAR), phone FROM c),
keys AS (
  SELECT ord, row_id, source, 'phone' AS key_type, phone AS key FROM nodes WHERE phone IS NOT NULL
  UNION ALL
  SELECT ord, row_id, source, 'email', email FROM nodes WHERE email IS NOT NULL),
firsts AS (
  SELECT key_type, key, min(ord) AS first_ord, arg_min(row_id, ord) AS first_row_id,
         count(*) AS n_rows, count(DISTINCT source) AS n_sources
  FROM keys GROUP BY key_type, key),
edges AS (
  SELECT k.ord, k.row_id, f.first_ord, f.first_row_id, k.key_type
  FROM keys k JOIN firsts f USING (key_type, key) WHERE k.ord <> f.first_ord)
SELECT 'applicants' AS source, row_pos, row_id FROM a
UNION ALL SELECT 'workers', row_pos, row_id FROM w
UNION ALL SELECT 'contacts', row_pos, row_id FROM c
