-- The lowest-row_id metadata row of each title, null titles as one title.
SELECT row_id, title, abstract,
       CASE WHEN CAST(years AS VARCHAR) = 'nan' THEN NULL ELSE years END AS years,
       session_title, session_type
FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY row_id) AS rn FROM abstract_meta)
WHERE rn = 1
