-- Growth-map documents whose title matches the pattern, ignoring case.
SELECT * FROM growth_map
WHERE title IS NOT NULL AND regexp_matches(title, '(safety|efficacy) of', 'i')
