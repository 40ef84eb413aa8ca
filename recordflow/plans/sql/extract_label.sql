-- Category text of each raw model reply and whether it is an allowed category.
WITH t AS (
  SELECT reply_id, person_id, name, skills,
         CASE WHEN json_valid(response) THEN regexp_replace(json_extract_string(response, '$.choices[0].message.content'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS label
  FROM model_replies)
SELECT reply_id, person_id, name, skills, label,
       coalesce(label IN ('automation-heavy', 'web dev', 'data'), false) AS label_valid
FROM t
