-- Stored file name of every recording with a non-empty upload name: the md5
-- of the submission key, a dot, and the lower-cased last extension when it
-- is a safe audio type, else webm.
SELECT submission_key, ext AS extension, md5(submission_key) || '.' || ext AS stored_name
FROM (
  SELECT submission_key,
         CASE WHEN contains(original_filename, '.')
                   AND lower(string_split(original_filename, '.')[-1]) IN ('wav', 'mp3', 'webm', 'ogg', 'm4a')
              THEN lower(string_split(original_filename, '.')[-1])
              ELSE 'webm' END AS ext
  FROM recordings
  WHERE original_filename IS NOT NULL AND original_filename <> '')
