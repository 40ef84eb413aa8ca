-- Sorted distinct lower-case skills of every applicant and worker row.
WITH t AS (
  SELECT 'applicants' AS source, row_pos, skills AS v FROM applicant_rows
  UNION ALL SELECT 'workers', row_pos, skill_tags FROM worker_rows)
SELECT source, row_pos,
       list_sort(list_distinct(list_filter(
         list_transform(string_split(coalesce(v, ''), ','), lambda p: lower(regexp_replace(p, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))),
         lambda p: p <> ''))) AS skills
FROM t
