-- Distinct non-null growth-map years in ascending order.
SELECT CAST(row_number() OVER (ORDER BY year) AS BIGINT) AS position, year
FROM (SELECT DISTINCT year FROM growth_map WHERE year IS NOT NULL)
