-- Parsed application date of every applicant row: whitespace runs collapsed
-- and edges stripped, then the first of five layouts that matches in full
-- and gives a real calendar date; otherwise null.
WITH t AS (
  SELECT row_pos,
         regexp_replace(regexp_replace(applied_date, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s
  FROM applicant_rows
)
SELECT row_pos, coalesce(
  CASE WHEN regexp_full_match(s, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(s, '%d-%m-%Y') AS DATE) END,
  CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(s, '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(s, '%m/%d/%Y') AS DATE) END,
  CASE WHEN regexp_full_match(s, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}') THEN CAST(try_strptime(s, '%d %b %Y') AS DATE) END,
  CASE WHEN regexp_full_match(s, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}') THEN CAST(try_strptime(s, '%d %B %Y') AS DATE) END
) AS applied_date
FROM t
