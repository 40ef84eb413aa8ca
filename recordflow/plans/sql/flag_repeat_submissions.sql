-- Repeat number of every submission: 1 plus the earlier submissions (by
-- submitted_at, then submission_key) of the same submitter, who is the
-- cleaned name and the ten-digit phone; null without both. Cleaned names
-- are equal exactly when their lower-cased, space-collapsed, stripped
-- forms are.
WITH keyed AS (
  SELECT submission_key, submitted_at,
         nullif(lower(regexp_replace(regexp_replace(name, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS who,
         regexp_replace(phone, '[^0-9]', '', 'g') AS digits
  FROM recordings
), submitters AS (
  SELECT submission_key, submitted_at, who,
         CASE WHEN length(digits) = 12 AND starts_with(digits, '91') THEN substr(digits, 3)
              WHEN length(digits) = 11 AND starts_with(digits, '0') THEN substr(digits, 2)
              ELSE digits END AS national
  FROM keyed
), ranked AS (
  SELECT submission_key,
         CASE WHEN who IS NOT NULL AND length(national) = 10
              THEN CAST(row_number() OVER (PARTITION BY who, national
                                           ORDER BY submitted_at, submission_key) AS BIGINT)
         END AS repeat_no
  FROM submitters
)
SELECT submission_key, repeat_no, coalesce(repeat_no > 1, false) AS is_repeat FROM ranked
