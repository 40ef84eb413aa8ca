-- Acceptance of every submitted recording: the first rule that rejects it,
-- in order file too large, missing name or phone (null or only whitespace),
-- no file, empty file name; accepted when none holds.
SELECT submission_key, reason IS NULL AS accepted, reason AS reject_reason
FROM (
  SELECT submission_key,
         CASE WHEN octet_length(content) > 26214400 THEN 'file_too_large'
              WHEN name IS NULL OR phone IS NULL
                   OR regexp_full_match(name, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
                   OR regexp_full_match(phone, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
                THEN 'missing_name_or_phone'
              WHEN content IS NULL THEN 'no_file'
              WHEN original_filename IS NULL OR original_filename = '' THEN 'empty_filename'
         END AS reason
  FROM recordings)
