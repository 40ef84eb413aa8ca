-- Hourly pay rate in rupees and the detected form, per worker row, from the
-- stripped lower-cased rate: 'N/hr' is N, 'Nk/month' is N * 1000 / 176
-- (spaces allowed around the slash); anything else is unparseable; blank is
-- (null, null). Two places, rounded as unify_salary.
WITH t AS (
  SELECT row_pos, rate AS raw,
         lower(regexp_replace(rate, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS s
  FROM worker_rows
), m AS (
  SELECT row_pos, raw, s,
         regexp_extract(s, '^([0-9]+(?:\.[0-9]+)?)[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*/[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*hr$', 1) AS hourly,
         regexp_extract(s, '^([0-9]+(?:\.[0-9]+)?)k[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*/[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*month$', 1) AS monthly
  FROM t
)
SELECT row_pos,
       CASE WHEN raw IS NULL OR s = '' THEN NULL
            WHEN hourly <> '' THEN CAST(printf('%.2f', CAST(hourly AS DOUBLE)) AS DOUBLE)
            WHEN monthly <> '' THEN CAST(printf('%.2f', CAST(monthly AS DOUBLE) * 1000.0 / 176.0) AS DOUBLE)
       END AS rate_hourly_inr,
       CASE WHEN raw IS NULL OR s = '' THEN NULL
            WHEN hourly <> '' THEN 'per_hour'
            WHEN monthly <> '' THEN 'per_month_k'
            ELSE 'unparseable' END AS scale
FROM m
