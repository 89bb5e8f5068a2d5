-- The 20 metadata titles with most rows, ties by title with null first.
SELECT CAST(rank AS BIGINT) AS rank, title, rows, share FROM (
  SELECT row_number() OVER (ORDER BY rows DESC, title ASC NULLS FIRST) AS rank, title, rows,
         rows / sum(rows) OVER () AS share
  FROM (SELECT title, count(*) AS rows FROM abstract_meta GROUP BY title)
) WHERE rank <= 20
