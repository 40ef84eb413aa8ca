-- Annual pay in lakhs and the detected unit, per applicant row. A plain
-- number above 100 is rupees (divided by 100,000), otherwise lakhs; text that
-- is not a plain number is unparseable; blank is (null, null). Two places,
-- rounded to the decimal nearest the stored double.
WITH t AS (
  SELECT row_pos, current_ctc AS raw,
         regexp_replace(current_ctc, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s
  FROM applicant_rows
), n AS (
  SELECT row_pos, raw, s,
         CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(s AS DOUBLE) END AS x
  FROM t
)
SELECT row_pos,
       CASE WHEN raw IS NULL OR s = '' OR x IS NULL THEN NULL
            WHEN x > 100 THEN CAST(printf('%.2f', x / 100000) AS DOUBLE)
            ELSE CAST(printf('%.2f', x) AS DOUBLE) END AS ctc_lpa,
       CASE WHEN raw IS NULL OR s = '' THEN NULL
            WHEN x IS NULL THEN 'unparseable'
            WHEN x > 100 THEN 'raw_rupees'
            ELSE 'lpa' END AS scale
FROM n
