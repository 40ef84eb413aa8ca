-- Master record of every person: name, email, phone and city, each the first
-- non-null cleaned value in (source priority, row order); the projection of the
-- persons statement.
SELECT person_id, name, email, phone, city FROM (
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
)
