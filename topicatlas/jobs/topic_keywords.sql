-- Per topic the ten words with the highest log-likelihood ratio against all other topics.
WITH each AS (
  SELECT topic_id, unnest(regexp_extract_all(lower(abstract), '[\p{L}\p{Nd}]{2,}')) AS word
  FROM map_points WHERE topic_id IS NOT NULL
), counts AS (
  SELECT topic_id, word, count(*) AS a FROM each GROUP BY ALL
), sums AS (
  SELECT *, sum(a) OVER (PARTITION BY word) - a AS b, sum(a) OVER (PARTITION BY topic_id) AS n, sum(a) OVER () AS total
  FROM counts
), scored AS (
  SELECT *, 2 * (a * ln(a / (n * ((a + b) / total)))
    + CASE WHEN b > 0 THEN b * ln(b / ((total - n) * ((a + b) / total))) ELSE 0 END) AS score
  FROM sums WHERE a * total > n * (a + b)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic_id ORDER BY round(score, 9) DESC, word) AS rank FROM scored
)
SELECT topic_id, rank, word, a AS occurrences, score FROM ranked WHERE rank <= 10
