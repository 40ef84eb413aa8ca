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
