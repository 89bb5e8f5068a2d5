-- Growth-map documents of year 2023 and session type 'Poster' exactly.
SELECT * FROM growth_map WHERE year = 2023 AND session_type = 'Poster'
