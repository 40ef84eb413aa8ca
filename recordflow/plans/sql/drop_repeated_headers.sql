-- Contact rows that are not a repeated header line.
SELECT row_pos, name, phone_number, city, verified, projects_completed
FROM contact_rows WHERE NOT coalesce(name IS NOT DISTINCT FROM 'Name' AND phone_number IS NOT DISTINCT FROM 'Phone Number' AND city IS NOT DISTINCT FROM 'City' AND verified IS NOT DISTINCT FROM 'Verified' AND projects_completed IS NOT DISTINCT FROM 'Projects Completed', false)
