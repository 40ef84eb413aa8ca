-- Ten-digit phone of every applicant and contact row.
SELECT 'applicants' AS source, row_pos, CASE WHEN length(CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 12 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '91') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 11 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '0') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 2) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END) = 10 THEN CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 12 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '91') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 3) WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 11 AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '0') THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 2) ELSE regexp_replace(phone, '[^0-9]', '', 'g') END END AS phone FROM applicant_rows
UNION ALL
SELECT 'contacts', row_pos, CASE WHEN length(CASE WHEN length(regexp_replace(phone_number, '[^0-9]', '', 'g')) = 12 AND starts_with(regexp_replace(phone_number, '[^0-9]', '', 'g'), '91') THEN substr(regexp_replace(phone_number, '[^0-9]', '', 'g'), 3) WHEN length(regexp_replace(phone_number, '[^0-9]', '', 'g')) = 11 AND starts_with(regexp_replace(phone_number, '[^0-9]', '', 'g'), '0') THEN substr(regexp_replace(phone_number, '[^0-9]', '', 'g'), 2) ELSE regexp_replace(phone_number, '[^0-9]', '', 'g') END) = 10 THEN CASE WHEN length(regexp_replace(phone_number, '[^0-9]', '', 'g')) = 12 AND starts_with(regexp_replace(phone_number, '[^0-9]', '', 'g'), '91') THEN substr(regexp_replace(phone_number, '[^0-9]', '', 'g'), 3) WHEN length(regexp_replace(phone_number, '[^0-9]', '', 'g')) = 11 AND starts_with(regexp_replace(phone_number, '[^0-9]', '', 'g'), '0') THEN substr(regexp_replace(phone_number, '[^0-9]', '', 'g'), 2) ELSE regexp_replace(phone_number, '[^0-9]', '', 'g') END END FROM contact_rows
