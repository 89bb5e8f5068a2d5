-- Growth-map documents whose title contains the text, ignoring case.
SELECT * FROM growth_map
WHERE title IS NOT NULL AND contains(lower(title), lower('Cohort 1'))
