-- Every growth-map document flagged by year 2023 and session type 'Oral'.
SELECT title, year, session_type, selected, CASE WHEN selected THEN CAST(1.0 AS DOUBLE) ELSE 0.05 END AS weight
FROM (
  SELECT title, year, session_type, coalesce(year = 2023 AND session_type = 'Oral', false) AS selected
  FROM growth_map
)
