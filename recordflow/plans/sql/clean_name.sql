-- Name of every row of the three exports: whitespace runs collapsed, edges
-- stripped, then each letter run with its first letter upper case and the
-- rest lower case; empty gives null.
SELECT 'applicants' AS source, row_pos, array_to_string(list_transform(regexp_extract_all(nullif(regexp_replace(regexp_replace(full_name, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), '(\p{L}+|\P{L}+)'), lambda x: upper(x[1]) || lower(x[2:])), '') AS name FROM applicant_rows
UNION ALL
SELECT 'workers', row_pos, array_to_string(list_transform(regexp_extract_all(nullif(regexp_replace(regexp_replace(worker_name, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), '(\p{L}+|\P{L}+)'), lambda x: upper(x[1]) || lower(x[2:])), '') FROM worker_rows
UNION ALL
SELECT 'contacts', row_pos, array_to_string(list_transform(regexp_extract_all(nullif(regexp_replace(regexp_replace(name, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), '(\p{L}+|\P{L}+)'), lambda x: upper(x[1]) || lower(x[2:])), '') FROM contact_rows
