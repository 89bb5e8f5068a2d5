-- The 1,000 pairs of words with the highest log-likelihood ratio of being used in the same abstracts.
WITH docs AS (
  SELECT sub_id, list_distinct(regexp_extract_all(lower(abstract), '[\p{L}\p{Nd}]{2,}')) AS words
  FROM submissions WHERE abstract IS NOT NULL
), total AS (
  SELECT count(*) AS n FROM docs
), held AS (
  SELECT sub_id, unnest(words) AS word FROM docs
), single AS (
  SELECT word, count(*) AS n FROM held GROUP BY word
), pairs AS (
  SELECT x.word AS word_a, y.word AS word_b, count(*) AS o
  FROM held x JOIN held y ON x.sub_id = y.sub_id AND x.word < y.word GROUP BY ALL
), counted AS (
  SELECT word_a, word_b, o, s.n AS a, t.n AS b, total.n AS n
  FROM pairs JOIN single s ON s.word = word_a JOIN single t ON t.word = word_b, total
  WHERE o * total.n > s.n * t.n
), scored AS (
  SELECT word_a, word_b, o AS together, 2 * (
    o * ln(o / (a * (b / n)))
    + CASE WHEN a > o THEN (a - o) * ln((a - o) / (a * ((n - b) / n))) ELSE 0 END
    + CASE WHEN b > o THEN (b - o) * ln((b - o) / ((n - a) * (b / n))) ELSE 0 END
    + CASE WHEN n - a - b + o > 0 THEN (n - a - b + o) * ln((n - a - b + o) / ((n - a) * ((n - b) / n))) ELSE 0 END) AS score
  FROM counted
)
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, word_a, word_b) AS rank, word_a, word_b, together, score
FROM scored QUALIFY rank <= 1000
