-- Present minus past count, raw (null when a count is null) and filled.
SELECT topic_id,
       present_count - past_count AS delta,
       CAST(coalesce(present_count - past_count, 0) AS BIGINT) AS growth
FROM topic_counts
