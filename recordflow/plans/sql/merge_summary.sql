-- Headline counts of a merge: kept rows per source, persons, persons in two or
-- more sources, and issues; counted over the row fates, persons and issue
-- ledger statements.
WITH fates AS (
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
), persons AS (
WITH RECURSIVE a AS (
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
  FROM keys k JOIN firsts f USING (key_type, key) WHERE k.ord <> f.first_ord),
adj AS (
  SELECT ord AS a, first_ord AS b FROM edges
  UNION ALL SELECT first_ord, ord FROM edges),
lab AS (
  SELECT ord AS node, ord AS root FROM nodes
  UNION
  SELECT adj.b, lab.root FROM lab JOIN adj ON adj.a = lab.node),
comp AS (SELECT node, min(root) AS root FROM lab GROUP BY node),
assigned AS (
  SELECT n.ord, n.row_id, n.source, comp.root, r.row_id AS cluster
  FROM nodes n JOIN comp ON comp.node = n.ord JOIN nodes r ON r.ord = comp.root),
persons AS (
  SELECT cluster, root, 'P' || lpad(CAST(row_number() OVER (ORDER BY root) AS VARCHAR),
         CAST(greatest(4, length(CAST(row_number() OVER (ORDER BY root) AS VARCHAR))) AS INTEGER), '0') AS person_id
  FROM (SELECT DISTINCT root, cluster FROM assigned)),
attrs AS (
  SELECT 's1_' || CAST(row_number() OVER (ORDER BY row_pos) - 1 AS VARCHAR) AS row_id,
         array_to_string(list_transform(regexp_extract_all(nullif(regexp_replace(regexp_replace(full_name, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), '(\p{L}+|\P{L}+)'), lambda x: upper(x[1]) || lower(x[2:])), '') AS name, CASE WHEN nullif(regexp_replace(city, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') IS NOT NULL THEN coalesce(CASE regexp_replace(lower(nullif(regexp_replace(city, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g') WHEN 'bangalore' THEN 'Bengaluru' WHEN 'bengaluru' THEN 'Bengaluru' WHEN 'gurgaon' THEN 'Gurugram' WHEN 'gurugram' THEN 'Gurugram' WHEN 'new delhi' THEN 'Delhi' WHEN 'delhi ncr' THEN 'Delhi' WHEN 'delhi' THEN 'Delhi' WHEN 'noida' THEN 'Noida' WHEN 'pune' THEN 'Pune' END, array_to_string(list_transform(regexp_extract_all(nullif(regexp_replace(city, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), '(\p{L}+|\P{L}+)'), lambda x: upper(x[1]) || lower(x[2:])), '')) END AS city, list_sort(list_distinct(list_filter(list_transform(string_split(coalesce(skills, ''), ','), lambda p: lower(regexp_replace(p, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))), lambda p: p <> ''))) AS skills
  FROM applicant_rows
  UNION ALL
  SELECT 's2_' || CAST(row_number() OVER (ORDER BY row_pos) - 1 AS VARCHAR),
         array_to_string(list_transform(regexp_extract_all(nullif(regexp_replace(regexp_replace(worker_name, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), '(\p{L}+|\P{L}+)'), lambda x: upper(x[1]) || lower(x[2:])), ''), CASE WHEN nullif(regexp_replace(location, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') IS NOT NULL THEN coalesce(CASE regexp_replace(lower(nullif(regexp_replace(location, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g') WHEN 'bangalore' THEN 'Bengaluru' WHEN 'bengaluru' THEN 'Bengaluru' WHEN 'gurgaon' THEN 'Gurugram' WHEN 'gurugram' THEN 'Gurugram' WHEN 'new delhi' THEN 'Delhi' WHEN 'delhi ncr' THEN 'Delhi' WHEN 'delhi' THEN 'Delhi' WHEN 'noida' THEN 'Noida' WHEN 'pune' THEN 'Pune' END, array_to_string(list_transform(regexp_extract_all(nullif(regexp_replace(location, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), '(\p{L}+|\P{L}+)'), lambda x: upper(x[1]) || lower(x[2:])), '')) END, list_sort(list_distinct(list_filter(list_transform(string_split(coalesce(skill_tags, ''), ','), lambda p: lower(regexp_replace(p, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))), lambda p: p <> '')))
  FROM worker_rows
  UNION ALL
  SELECT 's3_' || CAST(row_number() OVER (ORDER BY row_pos) - 1 AS VARCHAR),
         array_to_string(list_transform(regexp_extract_all(nullif(regexp_replace(regexp_replace(name, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), '(\p{L}+|\P{L}+)'), lambda x: upper(x[1]) || lower(x[2:])), ''), CASE WHEN nullif(regexp_replace(city, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') IS NOT NULL THEN coalesce(CASE regexp_replace(lower(nullif(regexp_replace(city, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g') WHEN 'bangalore' THEN 'Bengaluru' WHEN 'bengaluru' THEN 'Bengaluru' WHEN 'gurgaon' THEN 'Gurugram' WHEN 'gurugram' THEN 'Gurugram' WHEN 'new delhi' THEN 'Delhi' WHEN 'delhi ncr' THEN 'Delhi' WHEN 'delhi' THEN 'Delhi' WHEN 'noida' THEN 'Noida' WHEN 'pune' THEN 'Pune' END, array_to_string(list_transform(regexp_extract_all(nullif(regexp_replace(city, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), '(\p{L}+|\P{L}+)'), lambda x: upper(x[1]) || lower(x[2:])), '')) END, CAST([] AS VARCHAR[])
  FROM contact_rows WHERE NOT coalesce(name IS NOT DISTINCT FROM 'Name' AND phone_number IS NOT DISTINCT FROM 'Phone Number' AND city IS NOT DISTINCT FROM 'City' AND verified IS NOT DISTINCT FROM 'Verified' AND projects_completed IS NOT DISTINCT FROM 'Projects Completed', false)),
members AS (
  SELECT a.ord, a.source, p.person_id, n.email, n.phone, t.name, t.city, t.skills
  FROM assigned a JOIN persons p USING (root) JOIN nodes n ON n.ord = a.ord
  JOIN attrs t ON t.row_id = a.row_id)
SELECT person_id,
       arg_min(name, ord) FILTER (WHERE name IS NOT NULL) AS name,
       arg_min(email, ord) FILTER (WHERE email IS NOT NULL) AS email,
       arg_min(phone, ord) FILTER (WHERE phone IS NOT NULL) AS phone,
       arg_min(city, ord) FILTER (WHERE city IS NOT NULL) AS city,
       nullif(array_to_string(list_sort(list_distinct(flatten(list(skills)))), ', '), '') AS skills,
       array_to_string(list_sort(list_distinct(list(source))), ', ') AS sources,
       CAST(count(DISTINCT source) AS INTEGER) AS source_count
FROM members
GROUP BY person_id
), ledger AS (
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
)
SELECT (SELECT count(*) FROM fates WHERE source = 'applicants' AND fate = 'kept') AS applicants,
       (SELECT count(*) FROM fates WHERE source = 'workers' AND fate = 'kept') AS workers,
       (SELECT count(*) FROM fates WHERE source = 'contacts' AND fate = 'kept') AS contacts,
       (SELECT count(*) FROM persons) AS persons,
       (SELECT count(*) FROM persons WHERE source_count >= 2) AS multi_source_persons,
       (SELECT count(*) FROM ledger) AS issues
