-- The 100 two-word phrases whose share of first metadata rows rose most, ranked by exact fractions.
WITH firsts AS (
  SELECT abstract, years FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY row_id) AS rn FROM abstract_meta)
  WHERE rn = 1
), docs AS (
  SELECT row_number() OVER () AS doc, trunc(years) AS year, regexp_extract_all(lower(abstract), '[\p{L}\p{Nd}]{2,}') AS words
  FROM firsts WHERE abstract IS NOT NULL AND trunc(years) IN (2019, 2023)
), totals AS (
  SELECT greatest(count(*) FILTER (year = 2019), 1) AS n, greatest(count(*) FILTER (year = 2023), 1) AS m FROM docs
), places AS (
  SELECT doc, year, words, unnest(range(1, len(words))) AS i FROM docs
), phrases AS (
  SELECT DISTINCT doc, year, words[i] || ' ' || words[i + 1] AS phrase FROM places
), counts AS (
  SELECT phrase, count(*) FILTER (year = 2019) AS p, count(*) FILTER (year = 2023) AS q FROM phrases GROUP BY phrase
)
SELECT row_number() OVER (ORDER BY q * n - p * m DESC, phrase) AS rank, phrase,
       p / n AS past_share, q / m AS present_share, q / m - p / n AS rise
FROM counts, totals WHERE q * n > p * m
QUALIFY rank <= 100
