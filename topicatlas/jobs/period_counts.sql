-- Point-metadata pairs per topic (null a group) in 2019 and 2023.
SELECT topic_id, past_count, present_count, present_count - past_count AS growth
FROM (
  SELECT topic_id,
         count(*) FILTER (WHERE years = 2019) AS past_count,
         count(*) FILTER (WHERE years = 2023) AS present_count
  FROM join_points_metadata_left
  GROUP BY topic_id
)
